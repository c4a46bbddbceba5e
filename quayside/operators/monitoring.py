"""Pipeline-health queries over the silver metrics ledger, the bronze attempt ledger and
the schema history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _ratio(num: Column, den: Column) -> Column:
    """``num / den`` as double; NULL when either is NULL or the divisor is 0."""
    return F.try_divide(num.cast("double"), F.when(den != 0, den.cast("double")))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def silver_batch_view(metrics: DataFrame) -> DataFrame:
    """The silver ledger with invalid percentage, update ratio and rows per second."""
    return (metrics.select(
        "batch_id", "source_name", "status", "processed_at", "bronze_rows_read",
        "after_business_validation", "quarantined_rows", "inserted_rows", "updated_rows",
        "stale_rows", "late_rows",
        F.col("processing_time_seconds").cast("double").alias("processing_time_seconds"),
        _ratio(F.col("quarantined_rows") * 100, F.col("bronze_rows_read")).alias("invalid_pct"),
        _ratio(F.col("updated_rows") * 100, F.col("deduplicated_rows")).alias("update_ratio"),
        _ratio(F.col("bronze_rows_read"), F.col("processing_time_seconds"))
        .alias("rows_per_second"))
        .orderBy("processed_at", "batch_id", "source_name"))


def silver_health(metrics: DataFrame) -> DataFrame:
    """Batch-table rows per status (not distinct batches)."""
    return metrics.groupBy("status").agg(F.count(F.lit(1)).alias("batches"))


def quality_trend(view: DataFrame) -> DataFrame:
    """Mean invalid percentage per exact processing timestamp; a mean of 0 is NULL."""
    return (view.groupBy("processed_at")
            .agg(F.nullif(F.avg("invalid_pct"), F.lit(0.0)).alias("invalid_pct")))


def change_trend(metrics: DataFrame) -> DataFrame:
    """Inserted, updated, stale and late rows summed per exact processing timestamp."""
    cols = ("inserted_rows", "updated_rows", "stale_rows", "late_rows")
    return metrics.groupBy("processed_at").agg(*[F.sum(c).cast("bigint").alias(c)
                                                 for c in cols])


def throughput_trend(view: DataFrame) -> DataFrame:
    """Per UTC calendar date, the unweighted mean of batch rows per second."""
    day = utc_date(F.col("processed_at"))
    return (view.groupBy(day.alias("processed_date"))
            .agg(F.avg("rows_per_second").alias("rows_per_second")))


def bronze_health(attempts: DataFrame) -> DataFrame:
    """Bronze attempt rows per status, as recorded."""
    return (attempts.filter(F.col("layer") == "bronze").groupBy("status")
            .agg(F.count(F.lit(1)).alias("total_count")))


_FIELDS = "struct<fields:array<struct<name:string>>>"


def _field_names(schema_json: Column) -> Column:
    return F.from_json(schema_json, _FIELDS).getField("fields").getField("name")


def schema_drift(history: DataFrame) -> DataFrame:
    """Each recorded schema against the same table's previous one (latest earlier
    ``detected_at``): baseline flag, drift (any text difference) and sorted added and
    removed field names. Repeated rows are kept; rows with equal times are peers, so the
    range frame excludes them."""
    t = F.unix_micros(F.col("detected_at"))
    w = (Window.partitionBy("table_name").orderBy(t)
         .rangeBetween(Window.unboundedPreceding, -1))
    prev = F.max_by(F.col("schema_json"), t).over(w)
    with_prev = history.select("table_name", "batch_id", "detected_at", "schema_json",
                               prev.alias("_prev"), F.count(F.lit(1)).over(w).alias("_n"))
    baseline = F.col("_n") == 0
    now, before = _field_names(F.col("schema_json")), _field_names(F.col("_prev"))
    empty = F.array().cast("array<string>")
    return with_prev.select(
        "table_name", "batch_id", "detected_at", baseline.alias("is_baseline"),
        F.when(baseline, F.lit(False))
        .otherwise(~F.col("schema_json").eqNullSafe(F.col("_prev"))).alias("drifted"),
        F.when(baseline, empty).otherwise(F.array_sort(F.array_except(now, before)))
        .alias("added"),
        F.when(baseline, empty).otherwise(F.array_sort(F.array_except(before, now)))
        .alias("removed"))
