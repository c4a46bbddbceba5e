"""Feed-level reports from a tables folder: bronze file and batch metrics, the file
manifest, pending and missing files, arrival delays, back-dated orders, duplicates and the
bronze contract check per batch."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators import reports
from quayside.operators.quality import contract_check, with_lineage
from quayside.plans import duckdb_sql
from quayside.plans.replay import bronze_labelled
from quayside.sources.tables import feed_files, read_feed, read_table
from quayside.specs import B_BATCH_ID, B_INGEST_DATE, ENTITIES, ORDERS, REASON


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def bronze_file_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed file of the five feeds: rows seen, ingested and quarantined by bronze."""
    return _union([reports.file_metrics(
        bronze_labelled(read_feed(spark, tables_dir, spec), spec), name)
        for name, spec in ENTITIES.items()])


def bronze_batch_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The file counts summed per table and batch date."""
    return reports.batch_metrics(bronze_file_metrics(spark, tables_dir))


def feed_file_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed file with the source name and date read from its name, and its rows."""
    return reports.file_manifest(feed_files(spark, tables_dir))


def pending_feed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed files still to land (PENDING) and those already landed (SKIPPED)."""
    manifest = feed_file_manifest(spark, tables_dir)
    return reports.pending_files(manifest, read_table(spark, tables_dir, "file_receipts"))


def seen_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct ``(source_name, file_date)`` with at least one feed row."""
    files = feed_files(spark, tables_dir)
    return files.select(F.col("entity").alias("source_name"), "file_date").distinct()


def missing_feed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected daily files (every source on every date of the span) that never came."""
    return reports.missing_files(seen_pairs(spark, tables_dir), list(ENTITIES))


def file_arrival_delays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minutes from the end of each file's business day to its landing."""
    return reports.arrival_delays(feed_files(spark, tables_dir))


def order_date_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file date: bronze-valid orders dated before, on and after it."""
    labelled = bronze_labelled(read_feed(spark, tables_dir, ORDERS), ORDERS)
    return reports.order_date_drift(labelled.filter(F.col(REASON).isNull()))


def feed_duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed and file date: rows, exact repeats and keys seen more than once."""
    frames = []
    for spec in ENTITIES.values():
        feed = read_table(spark, tables_dir, spec.feed_table)
        frames.append(reports.duplicate_report(
            feed, bronze_labelled(read_feed(spark, tables_dir, spec), spec), spec))
    return _union(frames)


# ---- reference SQL (DuckDB) --------------------------------------------------------------

def _bronze_case(name: str) -> str:
    return duckdb_sql.case(duckdb_sql.bronze_rules(ENTITIES[name]))


BRONZE_FILE_METRICS_SQL = " UNION ALL ".join(
    f"SELECT source_file, '{name}' AS table_name, file_date, count(*) AS source_rows, "
    f"count(*) FILTER (WHERE r IS NULL) AS ingested_rows, "
    f"count(*) FILTER (WHERE r IS NOT NULL) AS quarantined_rows FROM "
    f"(SELECT *, {_bronze_case(name)} AS r FROM {spec.feed_table}) GROUP BY ALL"
    for name, spec in ENTITIES.items())

BRONZE_BATCH_METRICS_SQL = (
    "SELECT table_name, file_date, CAST(sum(source_rows) AS BIGINT) AS source_rows, "
    "CAST(sum(ingested_rows) AS BIGINT) AS ingested_rows, "
    "CAST(sum(quarantined_rows) AS BIGINT) AS quarantined_rows "
    f"FROM ({BRONZE_FILE_METRICS_SQL}) GROUP BY ALL")

_ALL_FILES = " UNION ALL ".join(
    f"SELECT '{name}' AS entity, source_file, file_date, landed_at FROM {spec.feed_table}"
    for name, spec in ENTITIES.items())

FEED_FILE_MANIFEST_SQL = f"""
SELECT source_file AS path,
       regexp_extract(source_file, '([^/]+)_([^_/]+)\\.csv$', 1) AS source_name,
       TRY_CAST(regexp_extract(source_file, '([^/]+)_([^_/]+)\\.csv$', 2) AS DATE) AS file_date,
       count(*) AS rows
FROM ({_ALL_FILES}) GROUP BY source_file
"""

PENDING_FEED_FILES_SQL = f"""
SELECT m.path, m.source_name, m.file_date,
       CASE WHEN EXISTS (SELECT 1 FROM file_receipts r WHERE r.source_name = m.source_name
                         AND r.file_date = m.file_date AND r.ingestion_status = 'SUCCESS')
            THEN 'SKIPPED' ELSE 'PENDING' END AS status
FROM ({FEED_FILE_MANIFEST_SQL}) m
"""

MISSING_FEED_FILES_SQL = f"""
WITH f AS ({_ALL_FILES}),
d AS (SELECT CAST(unnest(generate_series(min(file_date), max(file_date), INTERVAL 1 DAY)) AS DATE) AS file_date FROM f),
s AS (SELECT unnest(['customers','restaurants','delivery_partners','orders','order_items']) AS source_name)
SELECT s.source_name, d.file_date FROM s, d
WHERE NOT EXISTS (SELECT 1 FROM f WHERE f.entity = s.source_name AND f.file_date = d.file_date)
"""

FILE_ARRIVAL_DELAYS_SQL = f"""
SELECT source_file, entity, file_date, min(landed_at) AS landed_at,
       CAST(floor((epoch(min(landed_at)) - epoch(timezone('UTC', CAST(file_date + 1 AS TIMESTAMP)))) / 60) AS BIGINT) AS delay_minutes
FROM ({_ALL_FILES}) GROUP BY source_file, entity, file_date
"""

ORDER_DATE_DRIFT_REPORT_SQL = f"""
SELECT file_date, count(*) FILTER (WHERE d < file_date) AS back_dated,
       count(*) FILTER (WHERE d = file_date) AS same_day,
       count(*) FILTER (WHERE d > file_date) AS future_dated,
       CAST(coalesce(max(file_date - d) FILTER (WHERE d < file_date), 0) AS INTEGER) AS max_days_back
FROM (SELECT file_date, {duckdb_sql.iso_date('order_date')} AS d FROM order_feed
      WHERE {_bronze_case('orders')} IS NULL)
WHERE d IS NOT NULL GROUP BY file_date
"""


def _dup_sql(name: str) -> str:
    spec = ENTITIES[name]
    keys = ", ".join(spec.keys)
    return f"""
SELECT '{name}' AS entity, a.file_date, a.rows, a.rows - a.distinct_rows AS exact_repeats,
       coalesce(k.repeated_keys, 0) AS repeated_keys
FROM (SELECT file_date, count(*) AS rows,
             (SELECT count(*) FROM (SELECT DISTINCT * FROM {spec.feed_table} x
                                    WHERE x.file_date = f.file_date)) AS distinct_rows
      FROM {spec.feed_table} f GROUP BY file_date) a
LEFT JOIN (SELECT file_date, count(*) AS repeated_keys FROM (
             SELECT file_date, {keys} FROM {spec.feed_table} WHERE {_bronze_case(name)} IS NULL
             GROUP BY file_date, {keys} HAVING count(*) > 1) GROUP BY file_date) k
  ON a.file_date = k.file_date"""


FEED_DUPLICATE_REPORT_SQL = " UNION ALL ".join(_dup_sql(n) for n in ENTITIES)


def bronze_contract_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed and batch date, the bronze contract check: rows in the batch, mandatory
    columns the batch lacks (comma-separated, empty when none) and whether the batch may
    be written. An empty batch or one missing a mandatory column fails; extra columns
    pass."""
    frames = []
    for name, spec in ENTITIES.items():
        rows = with_lineage(read_feed(spark, tables_dir, spec), spec)
        checked = contract_check(rows, spec)
        dates = rows.groupBy(B_BATCH_ID).agg(F.min(B_INGEST_DATE).alias("file_date"))
        frames.append(checked.join(dates, B_BATCH_ID).select(
            F.lit(name).alias("entity"), F.col(B_BATCH_ID).alias("batch_id"), "file_date",
            "row_count", F.array_join("missing_columns", ",").alias("missing_columns"),
            "passed"))
    return _union(frames)


BRONZE_CONTRACT_REPORT_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS entity, 'BATCH_' || strftime(file_date, '%Y-%m-%d') AS batch_id,
       file_date, count(*) AS row_count, '' AS missing_columns, count(*) > 0 AS passed
FROM {spec.feed_table} GROUP BY file_date""" for name, spec in ENTITIES.items())
