"""Bronze ingest: landed feed rows to append-only bronze plus a quarantine, with lineage,
schema registry, contract check, write verification, metrics and attempt records.

All pending batches of one entity are ingested together, so the number of Spark jobs does
not grow with the number of batches. Labelling is a projection, so bronze, quarantine and the
counts each read the landed rows with only the columns they need.

A batch whose files lack a mandatory column is rejected whole; the others go on. New columns
widen bronze and its quarantine, and are NULL in earlier rows. Every batch's own columns are
recorded, so a change shows as drift.

Rerun guards (kept apart on purpose):

* bronze skips files whose ``_source_file`` it already holds, so a rerun appends nothing;
* quarantine is replaced per batch, so a rerun (or a stop between the two writes) neither
  loses nor repeats quarantined rows;
* metric, registry and attempt ledgers add only rows for files and batches they lack.

A corrected delivery replaces what its batches stored before. Its counts are appended, and of a
file's counts the newest are valid.
"""

from __future__ import annotations

import datetime as dt
import json
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quayside.operators import reports
from quayside.operators.ledger import attempt_events
from quayside.operators.monitoring import schema_drift
from quayside.operators.quality import contract_check, label_bronze, with_lineage
from quayside.plans import duckdb_sql
from quayside.session import new_work_dir
from quayside.sinks.tables import (
    append_evolving,
    append_new,
    read_evolving,
    read_if_exists,
    read_or_empty,
    replace_batches,
    replace_partitions,
    staged,
)
from quayside.sources.tables import read_feed
from quayside.specs import (
    B_BATCH_ID,
    B_INGEST_DATE,
    B_INGESTION_TS,
    B_SOURCE_FILE,
    BRONZE_LINEAGE,
    CUSTOMERS,
    DELIVERY_PARTNERS,
    ENTITIES,
    FILE_COLUMNS,
    ORDER_ITEMS,
    ORDERS,
    REASON,
    RESTAURANTS,
    EntitySpec,
)

ATTEMPT_SCHEMA = T.StructType([
    T.StructField("layer", T.StringType()), T.StructField("batch_id", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("partition_date", T.StringType()), T.StructField("status", T.StringType()),
    T.StructField("start_time", T.TimestampType()), T.StructField("end_time", T.TimestampType()),
    T.StructField("error_message", T.StringType()), T.StructField("run_id", T.StringType()),
    T.StructField("attempt", T.IntegerType())])

FILE_METRICS_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType()), T.StructField("table_name", T.StringType()),
    T.StructField("file_date", T.DateType()), T.StructField("source_rows", T.LongType()),
    T.StructField("ingested_rows", T.LongType()),
    T.StructField("quarantined_rows", T.LongType()),
    T.StructField("batch_id", T.StringType()), T.StructField("ingestion_ts", T.TimestampType())])

REGISTRY_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()), T.StructField("schema_json", T.StringType()),
    T.StructField("detected_at", T.TimestampType()), T.StructField("batch_id", T.StringType())])


@dataclass(frozen=True)
class Warehouse:
    """Where one pipeline keeps its tables, all under one root folder."""

    root: str

    def bronze(self, entity: str) -> str:
        return f"{self.root}/bronze/{entity}"

    def bronze_quarantine(self, entity: str) -> str:
        return f"{self.root}/bronze_quarantine/{entity}"

    def ledger(self, name: str) -> str:
        return f"{self.root}/ledger/{name}"

    def silver(self, entity: str) -> str:
        return f"{self.root}/silver/{entity}"

    def gold(self, mart: str) -> str:
        return f"{self.root}/gold/{mart}"


@dataclass(frozen=True)
class BronzeOutcome:
    """Per-batch result of one ingest: the contract check, the verification and status."""

    batches: DataFrame      # batch_id, partition_date, row_count, written_rows, status
    drift: DataFrame        # schema drift of the recorded schemas of this table
    accepted: list[str]     # the batches that passed the contract check


def _bronze_schema(spec: EntitySpec, columns: list[str] | None = None) -> T.StructType:
    """Bronze columns in their order; with ``columns``, of rows that have just these."""
    business = spec.columns if columns is None else [
        *[c for c in spec.columns if c in columns], *[c for c in columns if c not in spec.columns]]
    fields = [T.StructField(c, T.StringType()) for c in business]
    fields += [T.StructField("_source_file", T.StringType()),
               T.StructField("_ingestion_ts", T.TimestampType()),
               T.StructField("_ingest_date", T.DateType()),
               T.StructField("_batch_id", T.StringType())]
    return T.StructType(fields)


def _quarantine_schema(spec: EntitySpec) -> T.StructType:
    return T.StructType(_bronze_schema(spec).fields + [
        T.StructField(REASON, T.StringType()),
        T.StructField("quarantined_at", T.TimestampType())])


def read_bronze(spark: SparkSession, wh: Warehouse, spec: EntitySpec) -> DataFrame:
    """Stored bronze rows, with every column that any batch brought."""
    return read_evolving(spark, wh.bronze(spec.name), _bronze_schema(spec))


def read_bronze_quarantine(spark: SparkSession, wh: Warehouse, spec: EntitySpec
                           ) -> DataFrame:
    return read_evolving(spark, wh.bronze_quarantine(spec.name), _quarantine_schema(spec))


def schema_text(schema: T.StructType) -> str:
    """A schema as JSON in its own column order, without spaces: equal schemas, equal text."""
    return json.dumps(schema.jsonValue(), separators=(",", ":"), ensure_ascii=False)


def record_schemas(batches: DataFrame, path: str) -> None:
    """Append the schema of each batch (``REGISTRY_SCHEMA``) that the registry at ``path``
    lacks. Stored rows stay as they are, so a repeated run adds nothing."""
    append_new(batches.select(*REGISTRY_SCHEMA.names), path, ["table_name", "batch_id"])


class IngestHalt(Exception):
    """Raised when an ingest was asked to stop after a given write."""


def ingest_bronze(spark: SparkSession, wh: Warehouse, feed: DataFrame, spec: EntitySpec,
                  run_id: str, as_of: dt.datetime, halt_after: str | None = None,
                  batch_ids: DataFrame | None = None,
                  batch_label: str | None = None,
                  file_batch_ids: DataFrame | None = None,
                  corrected: bool = False) -> BronzeOutcome:
    """Ingest every batch present in ``feed`` (landed rows of one entity).

    ``batch_ids`` (``partition_date`` text, ``batch_id``) names the batch of each date,
    e.g. the id of a batch being retried; dates not in it get ``BATCH_<date>``.
    ``batch_label`` names one batch for all rows. ``file_batch_ids`` (``source_file``,
    ``batch_id``) names the batch of each file instead (a streamed file is its own batch).
    ``corrected`` says that the feed replaces what its batches stored before, instead of adding
    the files that bronze lacks. A rejected batch keeps its stored rows.
    ``halt_after="bronze"`` stops right after the bronze append (a staged run or a
    recovery drill); the next run completes the rest.
    """
    started = F.lit(as_of).cast("timestamp")
    rows = with_lineage(feed, spec)
    if batch_ids is not None:
        # One row per partition date: a bounded broadcast.
        named = batch_ids.select(F.col("partition_date").alias("_pd"),
                                 F.col("batch_id").alias("_bid"))
        rows = (rows.withColumn("_pd", F.date_format(B_INGEST_DATE, "yyyy-MM-dd"))
                .join(F.broadcast(named), "_pd", "left")
                .withColumn(B_BATCH_ID, F.coalesce(F.col("_bid"), F.col(B_BATCH_ID)))
                .drop("_pd", "_bid"))
    if batch_label is not None:
        rows = rows.withColumn(B_BATCH_ID, F.lit(batch_label))
    if file_batch_ids is not None:
        # One row per file of a micro-batch: bounded by the files taken per trigger.
        per_file = file_batch_ids.select(F.col("source_file").alias("_sf"),
                                         F.col("batch_id").alias("_fbid"))
        rows = (rows.join(F.broadcast(per_file), F.col(B_SOURCE_FILE) == F.col("_sf"), "left")
                .withColumn(B_BATCH_ID, F.coalesce(F.col("_fbid"), F.col(B_BATCH_ID)))
                .drop("_sf", "_fbid"))
    landed = rows.groupBy(B_BATCH_ID, B_INGEST_DATE).agg(F.max(B_INGESTION_TS).alias("_landed"))
    # One row per batch: what it holds and whether it may be written.
    found = contract_check(rows, spec).join(landed, B_BATCH_ID).collect()
    record_schemas(spark.createDataFrame(
        [(spec.name, schema_text(_bronze_schema(spec, r["columns"])), r["_landed"], r[B_BATCH_ID])
         for r in found], REGISTRY_SCHEMA), wh.ledger("schema_registry"))
    rejected = [r[B_BATCH_ID] for r in found if not r["passed"]]
    accepted = [r[B_BATCH_ID] for r in found if r["passed"]]

    labelled = label_bronze(_with_all(rows, spec), spec).drop(FILE_COLUMNS)
    if rejected:
        labelled = labelled.filter(~F.col(B_BATCH_ID).isin(rejected))

    bronze_path = wh.bronze(spec.name)
    existing = read_if_exists(spark, bronze_path, _bronze_schema(spec))
    good = labelled.filter(F.col(REASON).isNull()).drop(REASON)
    if corrected:
        replace_batches(good, bronze_path, B_BATCH_ID, accepted)
    else:
        if existing is not None:
            # One row per file already stored in these batches, from their partitions only.
            known = existing.filter(F.col(B_BATCH_ID).isin(accepted)).select(B_SOURCE_FILE).distinct()
            good = good.join(known, B_SOURCE_FILE, "left_anti")
        append_evolving(good, bronze_path, [B_BATCH_ID])
    if halt_after == "bronze":
        raise IngestHalt("stopped after the bronze write")

    counts = _write_metrics(spark, wh, spec, labelled, started, accepted if corrected else [])
    bad = labelled.filter(F.col(REASON).isNotNull()).withColumn("quarantined_at", started)
    replace_batches(bad, wh.bronze_quarantine(spec.name), B_BATCH_ID, accepted,
                    [batch for batch, n in counts.items() if n])

    # Verify: recount what bronze holds for these batches after the write.
    written = {r[B_BATCH_ID]: r["count"] for r in read_bronze(spark, wh, spec).filter(
        F.col(B_BATCH_ID).isin(accepted)).groupBy(B_BATCH_ID).count().collect()}
    checked = []
    for r in found:
        stored = written.get(r[B_BATCH_ID], 0)
        error = ("missing columns: " + ", ".join(r["missing_columns"]) if r["missing_columns"]
                 else None if stored else "no rows written")
        checked.append((r[B_BATCH_ID], r[B_INGEST_DATE], r["row_count"], stored, error))
    return _record(spark, wh, spec, spark.createDataFrame(
        checked, f"{B_BATCH_ID} string, {B_INGEST_DATE} date, row_count long, written_rows long, error string"),
        run_id, started, accepted)


def _with_all(rows: DataFrame, spec: EntitySpec) -> DataFrame:
    """Add the mandatory columns that no row has: only batches that are rejected lack them."""
    return rows.withColumns({c: F.lit(None).cast("string") for c in spec.mandatory if c not in rows.columns})


def file_counts(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """The newest recorded counts of every file."""
    log = read_or_empty(spark, wh.ledger("bronze_file_metrics"), FILE_METRICS_SCHEMA)
    keys = ["source_file", "table_name"]
    newest = F.max_by(F.struct(*[c for c in log.columns if c not in keys]), "ingestion_ts")
    return log.groupBy(*keys).agg(newest.alias("_newest")).select(*keys, "_newest.*")


def _write_metrics(spark: SparkSession, wh: Warehouse, spec: EntitySpec,
                   labelled: DataFrame, started, corrected: list[str]) -> dict[str, int]:
    """Add the counts of files that the ledger lacks, and of all files of ``corrected`` batches;
    return quarantined rows per batch."""
    path = wh.ledger("bronze_file_metrics")
    with staged(reports.file_metrics(labelled, spec.name, B_BATCH_ID)
                .withColumnRenamed(B_BATCH_ID, "batch_id").withColumn("ingestion_ts", started),
                "file-metrics") as fm:
        known = file_counts(spark, wh)
        replaced = known.filter((F.col("table_name") == spec.name) & F.col("batch_id").isin(corrected))
        kept = known.join(replaced, ["table_name", "source_file"], "left_anti")
        new = fm.join(kept, ["table_name", "source_file"], "left_anti").select(*FILE_METRICS_SCHEMA.names)
        if corrected:
            # A file that the corrected delivery left out has no rows any more.
            gone = replaced.join(fm, ["table_name", "source_file"], "left_anti").withColumns({
                **{c: F.lit(0).cast("long") for c in ("source_rows", "ingested_rows", "quarantined_rows")},
                "ingestion_ts": started})
            new = new.unionByName(gone.select(*new.columns)).checkpoint()
        dates = [r["file_date"] for r in new.select("file_date").distinct().collect()]
        append_evolving(new, path)
        quarantined = {r["batch_id"]: r["n"] for r in fm.groupBy("batch_id").agg(
            F.sum("quarantined_rows").alias("n")).collect()}
    totals = reports.batch_metrics(file_counts(spark, wh).filter(
        (F.col("table_name") == spec.name) & F.col("file_date").isin(dates)))
    # Totals of the dates touched are replaced: a file sent again changes them.
    replace_partitions(totals, wh.ledger("bronze_batch_metrics"), ["table_name", "file_date"])
    return quarantined


def _record(spark: SparkSession, wh: Warehouse, spec: EntitySpec, checked: DataFrame,
            run_id: str, started, accepted: list[str]) -> BronzeOutcome:
    """Append one attempt row per batch and table; report per-batch outcome and drift."""
    path = wh.ledger("batch_attempts")
    prior = read_or_empty(spark, path, ATTEMPT_SCHEMA)
    tries = (prior.filter((F.col("layer") == "bronze") & (F.col("table_name") == spec.name))
             .groupBy("batch_id").agg(F.max("attempt").alias("_prev")))
    outcome = checked.select(
        F.col(B_BATCH_ID).alias("batch_id"),
        F.date_format(B_INGEST_DATE, "yyyy-MM-dd").alias("partition_date"),
        "row_count", "written_rows",
        F.when(F.col("error").isNull(), F.lit("SUCCESS")).otherwise(F.lit("FAILED"))
        .alias("status"), F.col("error").alias("error_message")).checkpoint()
    attempts = (outcome.join(tries, "batch_id", "left")
                .select(F.lit("bronze").alias("layer"), "batch_id",
                        F.lit(spec.name).alias("table_name"), "partition_date", "status",
                        started.alias("start_time"),
                        F.current_timestamp().alias("end_time"), "error_message",
                        F.lit(run_id).alias("run_id"),
                        (F.coalesce(F.col("_prev"), F.lit(0)) + 1).cast("int")
                        .alias("attempt")))
    with staged(attempts, "attempts") as recorded:
        append_evolving(recorded, path)
        append_new(attempt_events(recorded), wh.ledger("audit_log"), ["event_id"])
    registry = read_or_empty(spark, wh.ledger("schema_registry"), REGISTRY_SCHEMA)
    drift = schema_drift(registry.filter(F.col("table_name") == spec.name))
    return BronzeOutcome(outcome, drift, accepted)


def recover_file_metrics(spark: SparkSession, wh: Warehouse, spec: EntitySpec) -> DataFrame:
    """Rebuild file metrics missing from the ledger from stored bronze and quarantine rows,
    under each file's original batch, and append them (and their batch totals).

    Files already in the ledger are neither repeated nor changed. Returns the rows added.
    """
    stored = bronze_rows(spark, wh, spec)
    rebuilt = (reports.file_metrics(stored, spec.name)
               .join(stored.select(F.col(B_SOURCE_FILE).alias("source_file"),
                                   F.col(B_BATCH_ID).alias("batch_id"),
                                   F.col(B_INGESTION_TS).alias("ingestion_ts")).distinct(),
                     "source_file"))
    path = wh.ledger("bronze_file_metrics")
    known = read_or_empty(spark, path, FILE_METRICS_SCHEMA)
    missing = (rebuilt.join(known.filter(F.col("table_name") == spec.name)
                            .select("table_name", "source_file"),
                            ["table_name", "source_file"], "left_anti")
               .select(*FILE_METRICS_SCHEMA.names).checkpoint())
    append_evolving(missing, path)
    batch_path = wh.ledger("bronze_batch_metrics")
    totals = reports.batch_metrics(
        file_counts(spark, wh).filter(F.col("table_name") == spec.name)
        .join(missing.select("file_date").distinct(), "file_date", "left_semi"))
    # Totals of the dates touched are replaced: a file sent again changes them.
    replace_partitions(totals, batch_path, ["table_name", "file_date"])
    return missing


def bronze_rows(spark: SparkSession, wh: Warehouse, spec: EntitySpec) -> DataFrame:
    """Stored bronze and quarantine rows together, ``quarantine_reason`` NULL for bronze."""
    good, bad = read_bronze(spark, wh, spec), read_bronze_quarantine(spark, wh, spec).drop("quarantined_at")
    both = good.withColumn(REASON, F.lit(None).cast("string")).unionByName(bad, allowMissingColumns=True)
    return both.select(*spec.columns, *[c for c in both.columns
                                        if c not in (*spec.columns, *BRONZE_LINEAGE, REASON)],
                       B_SOURCE_FILE, B_INGESTION_TS, B_INGEST_DATE, B_BATCH_ID, REASON)


def bronze_job(spark: SparkSession, tables_dir: str, spec: EntitySpec) -> DataFrame:
    """Ingest a whole landed feed into a new warehouse and return what bronze and its
    quarantine hold afterwards."""
    wh = Warehouse(new_work_dir(spark, f"bronze-{spec.name}"))
    as_of = dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
    run_id = "RUN_" + as_of.strftime("%Y%m%d_%H%M%S")
    ingest_bronze(spark, wh, read_feed(spark, tables_dir, spec), spec, run_id, as_of)
    return bronze_rows(spark, wh, spec)


def bronze_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bronze_job(spark, tables_dir, CUSTOMERS)


def bronze_restaurants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bronze_job(spark, tables_dir, RESTAURANTS)


def bronze_partners(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bronze_job(spark, tables_dir, DELIVERY_PARTNERS)


def bronze_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bronze_job(spark, tables_dir, ORDERS)


def bronze_order_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bronze_job(spark, tables_dir, ORDER_ITEMS)


def bronze_write_verification(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest all feeds and recount per batch what bronze stored. A batch that stored no row
    fails."""
    wh = Warehouse(new_work_dir(spark, "bronze-verification"))
    as_of = dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
    run_id = "RUN_" + as_of.strftime("%Y%m%d_%H%M%S")
    checked = []
    for spec in ENTITIES.values():
        outcome = ingest_bronze(spark, wh, read_feed(spark, tables_dir, spec), spec, run_id, as_of)
        checked.append(outcome.batches.select(
            F.lit(spec.name).alias("entity"), F.to_date("partition_date").alias("file_date"),
            F.col("written_rows").cast("bigint").alias("written_rows"),
            (F.col("status") == "SUCCESS").alias("passed")))
    return reduce(DataFrame.unionByName, checked)


# Reference SQL (DuckDB), used by the tests as an independent check.
BRONZE_WRITE_VERIFICATION_SQL = " UNION ALL ".join(f"""
SELECT '{s.name}' AS entity, file_date, count(*) FILTER (WHERE reason IS NULL) AS written_rows,
       count(*) FILTER (WHERE reason IS NULL) > 0 AS passed
FROM (SELECT file_date, {duckdb_sql.case(duckdb_sql.bronze_rules(s))} AS reason FROM {s.feed_table})
GROUP BY file_date""" for s in ENTITIES.values())
