"""One orchestrated run per layer, the alert digest and the audit log.

A run decides its work from the ledgers (what is pending, what to retry), runs the bronze
or silver job once per entity over all of that work, and rolls the outcome up per batch
and per run. Decisions are tables, not loops over collected rows: the only values brought
to the driver are one row per batch to drive the phases.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators import ledger
from quayside.plans import ledgers as ledger_plans
from quayside.plans.bronze import ATTEMPT_SCHEMA, Warehouse, ingest_bronze
from quayside.plans.reports import missing_feed_files, seen_pairs
from quayside.plans.silver import SilverRefine, bronze_valid_rows, metrics_view, run_stamp
from quayside.plans.validation import silver_quality_gate
from quayside.session import new_work_dir
from quayside.sinks.tables import append_evolving, append_new, read_or_empty
from quayside.sources.tables import read_feed, read_table
from quayside.specs import B_BATCH_ID, B_INGEST_DATE, ENTITIES, FILE_DATE


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _dates_of(date_col: str) -> Column:
    return F.date_format(F.col(date_col), "yyyy-MM-dd")


def bronze_orchestration_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find partitions not yet ingested, open new or retry batches per date, ingest every
    table, and roll up the run: one row per batch of this run with its action and status,
    beside the whole run's status, alert level and alert text."""
    wh = Warehouse(new_work_dir(spark, "bronze-run"))
    run_id, as_of = run_stamp()
    history = read_table(spark, tables_dir, "batch_attempts").select(*ATTEMPT_SCHEMA.names)
    append_evolving(history, wh.ledger("batch_attempts"))
    attempts = read_or_empty(spark, wh.ledger("batch_attempts"), ATTEMPT_SCHEMA)
    pending = ledger.pending_partitions(ledger_plans.found_partitions(spark, tables_dir),
                                        attempts).checkpoint()
    plan = ledger.retry_candidates(pending, attempts).withColumn(
        "batch_id", F.coalesce(F.col("batch_id"),
                               F.concat(F.lit("BATCH_"), F.col("partition_date")))).checkpoint()
    work = pending.select("partition_date", F.explode("tables").alias("table_name"))
    for name, spec in ENTITIES.items():
        dates = work.filter(F.col("table_name") == name).select("partition_date")
        # One row per pending date: a bounded broadcast.
        feed = (read_feed(spark, tables_dir, spec)
                .withColumn("partition_date", _dates_of(FILE_DATE))
                .join(F.broadcast(dates), "partition_date", "left_semi")
                .drop("partition_date"))
        ingest_bronze(spark, wh, feed, spec, run_id, as_of,
                      batch_ids=plan.select("partition_date", "batch_id"))
    this_run = read_or_empty(spark, wh.ledger("batch_attempts"), ATTEMPT_SCHEMA) \
        .filter(F.col("run_id") == run_id)
    rollup = ledger.batch_status_rollup(this_run)
    # One row for this run.
    run = F.broadcast(ledger.run_summary(this_run).select(
        "run_id", F.col("status").alias("run_status"), F.col("level").alias("alert_level"), _run_text("status")
        .alias("alert")))
    return (rollup.join(plan.select("batch_id", "action", "is_retry", "no_of_attempts"),
                        "batch_id", "left")
            .withColumn("run_id", F.lit(run_id)).join(run, "run_id")
            .select("run_id", "batch_id", "partition_date", "action",
                    "is_retry", "no_of_attempts", "status", "tables_total",
                    "tables_succeeded", "run_status", "alert_level", "alert"))


def _run_text(status: str) -> Column:
    return F.format_string("bronze run %s: %d batches, %d succeeded, %d partial, %d failed",
                           status, "total_batches", "successful_batches", "partial_batches", "failed_batches")


def silver_orchestration_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refine every bronze-complete batch not yet in silver, for all five entities; roll
    up each batch's status and sweep the silver ledger for silent failures."""
    wh = Warehouse(new_work_dir(spark, "silver-run"))
    run_id, as_of = run_stamp()
    attempts = read_table(spark, tables_dir, "batch_attempts")
    settings = read_table(spark, tables_dir, "threshold_settings")
    pending = ledger.pending_silver_batches(attempts).checkpoint()
    work = pending.select("batch_id", "partition_date", F.explode("tables").alias("table"))
    for name, spec in ENTITIES.items():
        mine = work.filter(F.col("table") == name).select(
            F.col("batch_id").alias("_bid"), F.col("partition_date").alias("_pd"))
        rows = (bronze_valid_rows(spark, tables_dir, spec)
                .withColumn("_pd", _dates_of(B_INGEST_DATE))
                .join(F.broadcast(mine), "_pd")
                .withColumn(B_BATCH_ID, F.col("_bid")).drop("_pd", "_bid"))
        SilverRefine(spark, wh, spec, settings, run_id, as_of).run(rows)
    done = metrics_view(spark, wh)
    per_batch = (done.groupBy("batch_id")
                 .agg(F.count(F.lit(1)).alias("tables_total"),
                      F.count_if(F.col("status") == "SUCCESS").alias("tables_succeeded")))
    history = read_table(spark, tables_dir, "silver_batch_metrics")
    merged = (history.join(done.select("batch_id", "source_name"),
                           ["batch_id", "source_name"], "left_anti")
              .unionByName(done, allowMissingColumns=True))
    silent = (ledger.silent_failures(merged).groupBy("batch_id")
              .agg(F.count(F.lit(1)).alias("silent_failures")))
    return (pending.select("batch_id", "partition_date")
            .join(per_batch, "batch_id", "left").join(silent, "batch_id", "left")
            .select(F.lit(run_id).alias("run_id"), "batch_id", "partition_date",
                    ledger.status_of(F.coalesce(F.col("tables_succeeded"), F.lit(0)),
                                     F.coalesce(F.col("tables_total"), F.lit(0)))
                    .alias("status"),
                    F.coalesce(F.col("tables_total"), F.lit(0)).alias("tables_total"),
                    F.coalesce(F.col("tables_succeeded"), F.lit(0)).alias("tables_succeeded"),
                    F.coalesce(F.col("silent_failures"), F.lit(0)).alias("silent_failures")))


def landing_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (source, date) outcome of a landing run over the listed files: SKIPPED when an
    earlier run landed the pair, else SUCCESS; plus MISSING for expected pairs with no
    file."""
    receipts = read_table(spark, tables_dir, "file_receipts")
    done = (receipts.filter(F.col("ingestion_status") == "SUCCESS")
            .select("source_name", "file_date").distinct().withColumn("_done", F.lit(True)))
    listed = (seen_pairs(spark, tables_dir).join(done, ["source_name", "file_date"], "left")
              .select("source_name", "file_date",
                      F.when(F.col("_done"), F.lit("SKIPPED")).otherwise(F.lit("SUCCESS"))
                      .alias("status")))
    missing = missing_feed_files(spark, tables_dir).withColumn("status", F.lit("MISSING"))
    return listed.unionByName(missing)


def ingest_run_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, overall status and severity of the landing run's outcomes."""
    return ledger.ingest_run_status(landing_outcomes(spark, tables_dir))


def _alert(kind: str, subject: Column, severity: Column, message: Column) -> list[Column]:
    return [F.lit(kind).alias("kind"), subject.cast("string").alias("subject"),
            severity.alias("severity"), message.alias("message")]


def alert_digest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One alert row per notable event: ingestion result, file arrival, bronze run
    summary, gate breaches, silent failures and silver starts."""
    status = ingest_run_status(spark, tables_dir)
    ingestion = status.select(*_alert(
        "ingestion", F.col("status"), F.col("severity"),
        F.format_string("landing %s: %d landed, %d skipped, %d empty, %d failed, %d missing",
                        "status", "success", "skipped", "empty", "failed", "missing")))
    pending = ledger_plans.pending_partitions(spark, tables_dir)
    arrival = pending.select(*_alert(
        "file_arrival", F.col("partition_date"), F.lit("WARNING"),
        F.format_string("%d table(s) not yet in bronze: %s", F.size("tables"),
                        F.array_join("tables", ", "))))
    summary = ledger_plans.run_summary(spark, tables_dir).select(*_alert(
        "bronze_summary", F.col("run_id"), F.col("level"), _run_text("status")))
    breaches = silver_quality_gate(spark, tables_dir).filter(~F.col("passed")).select(*_alert(
        "gate_breach", F.concat_ws(" ", "entity", F.col("file_date").cast("string")),
        F.lit("CRITICAL"),
        F.format_string("%s batch of %s held back: %d of %d rows invalid (%.2f%% > %d%%)",
                        "entity", F.col("file_date").cast("string"), "quarantined_rows",
                        "rows_read", "invalid_pct", F.coalesce("threshold_pct", F.lit(-1)))))
    silent = ledger_plans.silent_failures(spark, tables_dir).select(*_alert(
        "silent_failure", F.concat_ws(" ", "batch_id", "table_name"), F.lit("WARNING"),
        F.format_string("silver %s for %s stuck at %s", "table_name", "batch_id", "status")))
    starts = ledger_plans.pending_silver_batches(spark, tables_dir).select(*_alert(
        "silver_start", F.col("batch_id"), F.lit("INFO"),
        F.format_string("starting silver for %s (%s): %s", "batch_id", "partition_date",
                        F.array_join("tables", ", "))))
    return _union([ingestion, arrival, summary, breaches, silent, starts])


def audit_event_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The audit log of every recorded attempt, appended stage by stage."""
    path = Warehouse(new_work_dir(spark, "audit")).ledger("audit_log")
    attempts = read_table(spark, tables_dir, "batch_attempts")
    for layer in ("bronze", "silver"):
        append_new(ledger.attempt_events(attempts.filter(F.col("layer") == layer)), path, ["event_id"])
    return spark.read.parquet(path)
