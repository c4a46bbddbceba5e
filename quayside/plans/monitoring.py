"""Pipeline-health queries from a tables folder (silver metrics, bronze attempts, schema
history)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside.operators import monitoring
from quayside.sources.tables import read_table


def _metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "silver_batch_metrics")


def silver_batch_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.silver_batch_view(_metrics(spark, tables_dir))


def silver_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.silver_health(_metrics(spark, tables_dir))


def quality_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.quality_trend(silver_batch_view(spark, tables_dir))


def change_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.change_trend(_metrics(spark, tables_dir))


def throughput_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.throughput_trend(silver_batch_view(spark, tables_dir))


def bronze_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.bronze_health(read_table(spark, tables_dir, "batch_attempts"))


def schema_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.schema_drift(read_table(spark, tables_dir, "schema_history"))


# ---- reference SQL (DuckDB) --------------------------------------------------------------

SILVER_BATCH_VIEW_SQL = """
SELECT batch_id, source_name, status, processed_at, bronze_rows_read,
       after_business_validation, quarantined_rows, inserted_rows, updated_rows, stale_rows,
       late_rows, CAST(processing_time_seconds AS DOUBLE) AS processing_time_seconds,
       quarantined_rows * 100.0 / nullif(bronze_rows_read, 0) AS invalid_pct,
       updated_rows * 100.0 / nullif(deduplicated_rows, 0) AS update_ratio,
       bronze_rows_read / nullif(processing_time_seconds, 0) AS rows_per_second
FROM silver_batch_metrics
"""

SILVER_HEALTH_SQL = "SELECT status, count(*) AS batches FROM silver_batch_metrics GROUP BY status"

QUALITY_TREND_SQL = f"""
SELECT processed_at, nullif(avg(invalid_pct), 0) AS invalid_pct
FROM ({SILVER_BATCH_VIEW_SQL}) GROUP BY processed_at
"""

CHANGE_TREND_SQL = """
SELECT processed_at, CAST(sum(inserted_rows) AS BIGINT) AS inserted_rows,
       CAST(sum(updated_rows) AS BIGINT) AS updated_rows,
       CAST(sum(stale_rows) AS BIGINT) AS stale_rows,
       CAST(sum(late_rows) AS BIGINT) AS late_rows
FROM silver_batch_metrics GROUP BY processed_at
"""

THROUGHPUT_TREND_SQL = f"""
SELECT CAST(timezone('UTC', processed_at) AS DATE) AS processed_date,
       avg(rows_per_second) AS rows_per_second
FROM ({SILVER_BATCH_VIEW_SQL}) GROUP BY 1
"""

BRONZE_HEALTH_SQL = """
SELECT status, count(*) AS total_count FROM batch_attempts WHERE layer = 'bronze'
GROUP BY status
"""
