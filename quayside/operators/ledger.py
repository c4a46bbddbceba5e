"""Queries over the pipeline's own ledgers: what is pending, what to retry, how batches and
runs ended, which silver batches failed silently, and the alerts to send.

Ledgers are small next to the feeds (a row per table, batch and attempt), but nothing here
assumes that: every step is a combined aggregate, an anti-join or a window by batch.
Collected lists are bounded by the number of entities (five tables per batch).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SUCCESS, PARTIAL, FAILED = "SUCCESS", "PARTIAL_SUCCESS", "FAILED"
PHASES = {4: "label", 5: "split and gate", 6: "deduplicate", 7: "classify", 8: "merge",
          9: "finish"}
FIRST_PHASE, LAST_PHASE = 4, 9


def pending_partitions(found: DataFrame, attempts: DataFrame) -> DataFrame:
    """Dates with (table, date) pairs that have no successful bronze attempt.

    ``found`` has ``(table_name, partition_date)``; output ``(partition_date, tables)``
    with the sorted pending tables of each date.
    """
    done = (attempts.filter((F.col("layer") == "bronze") & (F.col("status") == SUCCESS))
            .select("table_name", "partition_date").distinct())
    pending = found.distinct().join(done, ["table_name", "partition_date"], "left_anti")
    return (pending.groupBy("partition_date")
            .agg(F.sort_array(F.collect_set("table_name")).alias("tables")))


def retry_candidates(pending: DataFrame, attempts: DataFrame) -> DataFrame:
    """Per pending date: open a NEW batch, or RETRY the date's latest bronze batch with the
    next attempt number. A date whose latest batch is STARTED or SUCCESS is retried too."""
    bronze = attempts.filter(F.col("layer") == "bronze")
    latest = (bronze.groupBy("partition_date")
              .agg(F.max_by("batch_id", F.struct("start_time", "batch_id")).alias("batch_id"),
                   F.max(F.coalesce(F.col("attempt"), F.lit(0))).alias("_attempts")))
    joined = pending.select("partition_date").join(latest, "partition_date", "left")
    seen = F.col("batch_id").isNotNull()
    return joined.select(
        "partition_date",
        F.when(seen, F.lit("RETRY")).otherwise(F.lit("NEW")).alias("action"),
        "batch_id",
        F.when(seen, F.lit("YES")).otherwise(F.lit("NO")).alias("is_retry"),
        F.when(seen, F.greatest(F.col("_attempts"), F.lit(0)) + 1).otherwise(F.lit(1))
        .cast("int").alias("no_of_attempts"))


def latest_attempts(attempts: DataFrame, group: list[str]) -> DataFrame:
    """Per ``group`` + table: the attempt with the highest number, then latest start."""
    order = F.struct(F.coalesce(F.col("attempt"), F.lit(-1)), "start_time", "status",
                     "error_message")
    return (attempts.groupBy(*group, "table_name")
            .agg(F.max_by(F.struct("status", "error_message", "partition_date",
                                   "start_time", "attempt"), order).alias("_latest"))
            .select(*group, "table_name", "_latest.*"))


def status_of(succeeded: Column, total: Column) -> Column:
    """SUCCESS when every table succeeded, PARTIAL_SUCCESS when some did, else FAILED; a batch
    of which no table was processed has failed."""
    return (F.when((succeeded == total) & (total > 0), F.lit(SUCCESS))
            .when(succeeded > 0, F.lit(PARTIAL))
            .otherwise(F.lit(FAILED)))


def batch_status_rollup(attempts: DataFrame, group: tuple[str, ...] = ("layer",)
                        ) -> DataFrame:
    """One status per (``group``, batch) from each table's latest attempt, with the
    batch's first start, last end and elapsed whole seconds."""
    keys = [*group, "batch_id"]
    latest = latest_attempts(attempts, keys)
    per_batch_tables = (latest.groupBy(*keys)
                        .agg(F.count(F.lit(1)).alias("tables_total"),
                             F.count_if(F.col("status") == SUCCESS)
                             .alias("tables_succeeded")))
    times = (attempts.groupBy(*keys)
             .agg(F.max("partition_date").alias("partition_date"),
                  F.min("start_time").alias("start_time"),
                  F.max("end_time").alias("end_time")))
    elapsed = (F.unix_seconds(F.col("end_time")) - F.unix_seconds(F.col("start_time")))
    return (per_batch_tables.join(times, keys)
            .select(*keys, "partition_date",
                    status_of(F.col("tables_succeeded"), F.col("tables_total")).alias("status"),
                    "start_time", "end_time", elapsed.cast("bigint").alias("elapsed_seconds"),
                    "tables_total", "tables_succeeded"))


def pending_silver_batches(attempts: DataFrame) -> DataFrame:
    """Bronze-complete batches not yet silver-complete, with the run of their latest bronze
    attempt and their sorted bronze tables. A partly successful bronze batch is held back
    whole."""
    rollup = batch_status_rollup(attempts)
    bronze_ok = rollup.filter((F.col("layer") == "bronze") & (F.col("status") == SUCCESS))
    silver_ok = rollup.filter((F.col("layer") == "silver") & (F.col("status") == SUCCESS))
    pending = bronze_ok.select("batch_id", "partition_date").join(
        silver_ok.select("batch_id"), "batch_id", "left_anti")
    info = (attempts.filter(F.col("layer") == "bronze").groupBy("batch_id")
            .agg(F.max_by("run_id", F.struct("start_time", "run_id")).alias("run_id"),
                 F.sort_array(F.collect_set("table_name")).alias("tables")))
    return pending.join(info, "batch_id").select("batch_id", "partition_date", "run_id",
                                                 "tables")


def batch_progress(metrics: DataFrame) -> DataFrame:
    """Per silver (batch, source): done when SUCCESS; otherwise the phase to resume at,
    the one after the last recorded ``PHASE_k`` (capped at 9), or 4 if none."""
    k = F.regexp_extract(F.col("last_completed_phase"), r"^PHASE_(\d+)$", 1)
    last = F.when(k != "", k.try_cast("int"))
    nxt = F.when(last.isNull(), F.lit(FIRST_PHASE)).otherwise(
        F.least(last + 1, F.lit(LAST_PHASE)))
    done = F.coalesce(F.col("status") == SUCCESS, F.lit(False))
    return metrics.select("batch_id", "source_name", done.alias("already_processed"),
                          F.when(done, F.lit(None)).otherwise(nxt).cast("int")
                          .alias("next_phase"))


def silver_starts(pending: DataFrame, run_id: Column, at: Column) -> DataFrame:
    """One start row per table of each pending silver batch."""
    return pending.select("batch_id", F.explode("tables").alias("source_name"),
                          run_id.alias("run_id"), at.alias("processed_at"))


METRIC_COUNTERS = ("bronze_rows_read", "after_business_validation", "deduplicated_rows",
                   "inserted_rows", "updated_rows", "stale_rows", "late_rows",
                   "quarantined_rows")


def batch_state_upsert(metrics: DataFrame, starts: DataFrame) -> DataFrame:
    """Upsert on ``(batch_id, source_name)``: matching rows become STARTED with the new run
    id and time and keep counters and phase; new pairs get NULL counters."""
    keys = ["batch_id", "source_name"]
    s = starts.select(*keys, F.col("run_id").alias("_run"),
                      F.col("processed_at").alias("_at")).dropDuplicates(keys)
    joined = metrics.join(s, keys, "full_outer")
    started = F.col("_run").isNotNull()
    out = [F.when(started, F.col("_run")).otherwise(F.col("run_id")).alias("run_id"), *keys]
    out += [F.col(c) for c in METRIC_COUNTERS]
    out += [F.when(started, F.col("_at")).otherwise(F.col("processed_at")).alias("processed_at"),
            F.when(started, F.lit("STARTED")).otherwise(F.col("status")).alias("status"),
            "processing_time_seconds", "last_completed_phase"]
    return joined.select(*out)


def finish_requests(metrics: DataFrame, requests: DataFrame) -> DataFrame:
    """Decide which ``requests`` (``requested_at, run_id, batch_id, source_name``) may finish
    their batch: those of the run that has it STARTED.

    Returns the requests with ``applied`` and ``processing_time_seconds``, whole seconds since
    the start, NULL if refused. If a run asks several times, its first request counts.
    """
    keys = ["batch_id", "source_name"]
    started = metrics.filter(F.col("status") == "STARTED").select(
        *keys, "run_id", F.col("processed_at").alias("_since"))
    turn = F.row_number().over(Window.partitionBy(*keys, "run_id").orderBy("requested_at"))
    joined = requests.withColumn("_turn", turn).join(started, [*keys, "run_id"], "left")
    applied = F.col("_since").isNotNull() & (F.col("_turn") == 1)
    seconds = F.unix_micros("requested_at") - F.unix_micros("_since")
    return joined.select("requested_at", "run_id", *keys, applied.alias("applied"),
                         F.when(applied, F.floor(seconds / 1_000_000).cast("double"))
                         .alias("processing_time_seconds"))


def with_finished(metrics: DataFrame, answers: DataFrame) -> DataFrame:
    """The metrics ledger after the applied requests: SUCCESS, at the last phase, with their
    seconds. Refused requests change nothing."""
    keys = ["batch_id", "source_name"]
    done = answers.filter("applied").select(*keys, F.col("processing_time_seconds").alias("_seconds"))
    finished = F.col("_seconds").isNotNull()
    changed = {"status": F.lit(SUCCESS), "last_completed_phase": F.lit(f"PHASE_{LAST_PHASE}"),
               "processing_time_seconds": F.col("_seconds")}
    return metrics.join(done, keys, "left").select(
        *[F.when(finished, changed[c]).otherwise(F.col(c)).alias(c) if c in changed else c
          for c in metrics.columns])


def run_summary(attempts: DataFrame) -> DataFrame:
    """Per bronze run: batches attempted, succeeded, partly succeeded, failed; the run's
    status and alert level. A batch's status in a run uses that run's attempts only."""
    per_run = batch_status_rollup(attempts.filter(F.col("layer") == "bronze"),
                                  group=("run_id",))
    s = F.col("status")
    agg = per_run.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("total_batches"),
        F.count_if(s == SUCCESS).alias("successful_batches"),
        F.count_if(s == PARTIAL).alias("partial_batches"),
        F.count_if(s == FAILED).alias("failed_batches"))
    status = (F.when(F.col("failed_batches") > 0, F.lit(FAILED))
              .when(F.col("partial_batches") > 0, F.lit(PARTIAL))
              .otherwise(F.lit(SUCCESS)))
    level = (F.when(status == FAILED, F.lit("ERROR"))
             .when(status == PARTIAL, F.lit("WARNING")).otherwise(F.lit("INFO")))
    return agg.select("*", status.alias("status"), level.alias("level"))


def run_failures(attempts: DataFrame) -> DataFrame:
    """Per bronze run, each table whose latest attempt in that run did not succeed."""
    latest = latest_attempts(attempts.filter(F.col("layer") == "bronze"),
                             ["run_id", "batch_id"])
    return (latest.filter(~F.coalesce(F.col("status") == SUCCESS, F.lit(False)))
            .select("run_id", "batch_id", "table_name", "partition_date", "status",
                    "error_message"))


def silent_failures(metrics: DataFrame, recorded: DataFrame | None = None) -> DataFrame:
    """Silver (batch, source) rows that failed or never finished and were not recorded by
    an earlier sweep, whatever its run id."""
    found = (metrics.filter(~F.coalesce(F.col("status") == SUCCESS, F.lit(False)))
             .select("run_id", "batch_id", F.col("source_name").alias("table_name"),
                     "status", F.lit("PENDING").alias("status_after_debug"),
                     F.lit("NA").alias("debug_notes")))
    if recorded is not None:
        found = found.join(recorded.select("batch_id", "table_name"),
                           ["batch_id", "table_name"], "left_anti")
    return found.select("run_id", "batch_id", "table_name", "status",
                        "status_after_debug", "debug_notes")


def ingest_run_status(outcomes: DataFrame) -> DataFrame:
    """One row from per-file outcomes (SUCCESS, FAILED, EMPTY, SKIPPED, MISSING): counts,
    overall status, severity and whether downstream work may continue."""
    st = F.col("status")
    counts = outcomes.agg(*[F.count_if(st == s).alias(s.lower())
                            for s in ("SUCCESS", "FAILED", "EMPTY", "SKIPPED", "MISSING")])
    success, failed, empty, missing = (F.col(c) for c in ("success", "failed", "empty",
                                                           "missing"))
    total = success + failed + empty
    status = (F.when((total > 0) & (success == total) & (missing == 0), "ALL_SUCCESS")
              .when((total == 0) & (missing == 0), "NO_NEW_DATA")
              .when((total > 0) & (failed == total), "FAILED")
              .when((success > 0) & (failed + empty + missing > 0), "PARTIAL_SUCCESS")
              .when(missing > 0, "DATA_ISSUE")
              .otherwise("PARTIAL"))
    with_status = counts.select("success", "failed", "empty", "skipped", "missing",
                                total.alias("total"), status.alias("status"))
    s = F.col("status")
    severity = (F.when(s.isin("ALL_SUCCESS", "NO_NEW_DATA"), "INFO")
                .when(s == "PARTIAL_SUCCESS", "WARNING").otherwise("CRITICAL"))
    return with_status.select("*", severity.alias("severity"),
                              (s == "ALL_SUCCESS").alias("continue_downstream"))


def _events(rows: DataFrame, step: Column, level: Column, at: Column, message: Column) -> DataFrame:
    """Audit rows with an id that follows from what happened, so recording it twice is noticed."""
    what = ["layer", "run_id", "batch_id", "table_name", "attempt", "step_name"]
    return (rows.withColumns({"step_name": step, "log_level": level, "log_ts": at, "message": message})
            .withColumn("event_id", F.sha2(F.to_json(F.struct(*what)), 256))
            .select("event_id", *what, "status", "message", "log_level", "log_ts"))


def attempt_events(attempts: DataFrame) -> DataFrame:
    """Audit events of every table's attempts: a start line (INFO, or RETRY after the first
    attempt), and once it ended a finish line (INFO or ERROR) and a row of the attempt with its
    duration. An attempt still running has its start line only."""
    rows = attempts.withColumn("attempt", F.coalesce("attempt", F.lit(1)))
    ended = rows.filter(F.col("status") != "STARTED")
    ok = F.col("status") == SUCCESS
    level = F.when(ok, F.lit("INFO")).otherwise(F.lit("ERROR"))
    end = F.coalesce("end_time", "start_time")
    seconds = F.unix_seconds(end) - F.unix_seconds("start_time")
    start = _events(rows.withColumn("status", F.lit("STARTED")), F.lit("start"),
                    F.when(F.col("attempt") > 1, F.lit("RETRY")).otherwise(F.lit("INFO")), F.col("start_time"),
                    F.format_string("attempt %d of %s for %s", "attempt", "table_name", "partition_date"))
    finish = _events(ended, F.lit("finish"), level, end, F.format_string(
        "%s %s: %s", "table_name", "status", F.coalesce("error_message", F.lit("-"))))
    summary = _events(ended, F.lit("attempt"), level, end, F.format_string(
        "%s of %s took %d s in attempt %d", "table_name", "partition_date", seconds, "attempt"))
    return start.unionByName(finish).unionByName(summary)


def phase_events(metrics_log: DataFrame) -> DataFrame:
    """Audit events of silver phases, from every row that the metrics log ever got: INFO for a
    completed phase, ERROR where the quality gate held a batch back."""
    failed = F.col("status") == FAILED
    phase = F.lower("last_completed_phase")
    rows = (metrics_log.withColumns({"layer": F.lit("silver"), "table_name": F.col("source_name"),
                                     "attempt": F.lit(1)})
            .withColumn("step_name", F.when(failed, F.lit("quality gate")).otherwise(phase)))
    # A run that repeats a phase completed it once: its first row counts.
    first = rows.groupBy("layer", "run_id", "batch_id", "table_name", "attempt", "step_name").agg(
        F.min_by("status", "_event").alias("status"), F.min("_event").alias("_event"))
    return _events(first, F.col("step_name"), F.when(F.col("status") == FAILED, F.lit("ERROR")).otherwise(F.lit("INFO")),
                   F.timestamp_micros(F.floor(F.col("_event") / 1000)),
                   F.format_string("%s %s: %s", "table_name", "step_name", "status"))
