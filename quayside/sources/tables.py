"""Reading the pipeline's input tables: landed feeds and ledgers, one Parquet table each.

A *tables folder* holds ``<name>.parquet`` per table: the five landed feeds
(``customer_feed`` ... ``order_item_feed``) and the ledgers (``batch_attempts``,
``silver_batch_metrics``, ``schema_history``, ``file_receipts``, ``threshold_settings``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.specs import ENTITIES, FILE_DATE, LANDED_AT, SOURCE_FILE, EntitySpec


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def read_feed(spark: SparkSession, tables_dir: str, spec: EntitySpec) -> DataFrame:
    """A landed feed: its business text columns plus ``source_file``, ``file_date`` and
    ``landed_at``. Only these columns are read from the scan."""
    df = read_table(spark, tables_dir, spec.feed_table)
    cols = [c for c in spec.columns if c in df.columns] + [SOURCE_FILE, FILE_DATE, LANDED_AT]
    return df.select(*cols)


def feed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(entity, source_file, file_date, landed_at, rows)`` per landed file of all feeds.

    Each feed is aggregated on its own before the union, so only one row per file moves.
    """
    parts = []
    for name, spec in ENTITIES.items():
        df = read_table(spark, tables_dir, spec.feed_table)
        parts.append(df.groupBy(SOURCE_FILE, FILE_DATE)
                     .agg(F.min(LANDED_AT).alias(LANDED_AT), F.count(F.lit(1)).alias("rows"))
                     .withColumn("entity", F.lit(name)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("entity", SOURCE_FILE, FILE_DATE, LANDED_AT, "rows")
