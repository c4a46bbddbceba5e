"""End-to-end jobs: CSV files into bronze, and landed feeds through bronze and silver into the
gold marts.

Bronze, silver and gold are written in that order into one warehouse. Silver reads only
bronze batches whose ingest succeeded; a batch that fails its quality gate leaves silver,
and so gold, untouched. Gold is recomputed whole from the stored silver tables and
published, one table per mart.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators import ledger, marts
from quayside.plans.bronze import (
    ATTEMPT_SCHEMA,
    BronzeOutcome,
    Warehouse,
    file_counts,
    ingest_bronze,
    read_bronze,
)
from quayside.plans.silver import SilverRefine, empty_silver, metrics_view, read_silver, run_stamp
from quayside.session import new_work_dir
from quayside.sinks.tables import publish, read_or_empty
from quayside.sources.landing import RECEIPT_SCHEMA, land_feeds, read_raw
from quayside.sources.tables import read_feed, read_table
from quayside.specs import B_BATCH_ID, B_SOURCE_FILE, FILE_DATE, ORDER_ITEMS, ORDERS, EntitySpec

MARTS = ("orders_summary", "restaurant_performance", "item_performance",
         "daily_business_summary", "customer_activity")


def files_to_bronze(spark: SparkSession, wh: Warehouse, landing_root: str,
                    specs: tuple[EntitySpec, ...], run_id: str, as_of: dt.datetime
                    ) -> tuple[DataFrame, dict[str, BronzeOutcome]]:
    """Land the CSV files under ``landing_root`` as raw Parquet, then ingest what bronze lacks.

    Returns the landing outcomes and each ingested entity's bronze outcome. Raw dates without a
    successful bronze batch are ingested, whichever run landed them, so a run that stopped in
    between loses nothing and a rejected batch is tried again.
    """
    raw, tracker = f"{wh.root}/raw", wh.ledger("file_tracker")
    landed = land_feeds(spark, landing_root, raw, tracker, None, as_of, wh.ledger("landing_runs"))
    pending = ledger.pending_partitions(
        read_or_empty(spark, tracker, RECEIPT_SCHEMA).filter(F.col("ingestion_status") == "SUCCESS").select(
            F.col("source_name").alias("table_name"), F.col("file_date").cast("string").alias("partition_date")),
        read_or_empty(spark, wh.ledger("batch_attempts"), ATTEMPT_SCHEMA)).collect()   # one row per date
    outcomes = {}
    for spec in specs:
        dates = [dt.date.fromisoformat(r["partition_date"]) for r in pending if spec.name in r["tables"]]
        if dates:
            feed = read_raw(spark, raw, spec).filter(F.col(FILE_DATE).isin(dates))
            outcomes[spec.name] = ingest_bronze(spark, wh, feed, spec, run_id, as_of)
    return landed, outcomes


def refine_bronze(spark: SparkSession, wh: Warehouse, spec: EntitySpec, settings: DataFrame,
                  run_id: str, as_of: dt.datetime) -> None:
    """Take to silver the stored bronze batches whose latest bronze attempt succeeded and that
    silver hasn't finished. The ledgers name them, so other batches' rows aren't read."""
    attempts = read_or_empty(spark, wh.ledger("batch_attempts"), ATTEMPT_SCHEMA)
    latest = (attempts.filter((F.col("layer") == "bronze") & (F.col("table_name") == spec.name))
              .groupBy("batch_id")
              .agg(F.max_by(F.struct("status", "partition_date"), F.struct("attempt", "start_time")).alias("last")))
    done = metrics_view(spark, wh).filter(
        (F.col("source_name") == spec.name) & (F.col("status") == "SUCCESS")).select("batch_id")
    due = (latest.filter("last.status = 'SUCCESS'").join(done, "batch_id", "left_anti")
           .select("last.partition_date", "batch_id").collect())      # one row per batch
    if due:
        rows = read_bronze(spark, wh, spec).filter(F.col(B_BATCH_ID).isin([r["batch_id"] for r in due]))
        SilverRefine(spark, wh, spec, settings, run_id, as_of).run(rows, batches=[tuple(r) for r in due])


def correct_batches(spark: SparkSession, wh: Warehouse, feed: DataFrame, spec: EntitySpec, dates: list[dt.date],
                    settings: DataFrame, run_id: str, as_of: dt.datetime) -> None:
    """Take the corrected files of ``dates`` through bronze and silver in place of the wrong ones.

    ``feed`` holds the landed rows, each date being one batch. Other dates' rows stay as they are in
    bronze; silver ends as if the right files had come first. A date without rows in ``feed``, or
    whose files lack a column, keeps what it has. Run again with the same dates if it stops.
    """
    attempts = read_or_empty(spark, wh.ledger("batch_attempts"), ATTEMPT_SCHEMA)
    known = (attempts.filter((F.col("layer") == "bronze") & (F.col("table_name") == spec.name))
             .groupBy("partition_date").agg(F.max_by("batch_id", "start_time").alias("batch_id")))
    ids = ingest_bronze(spark, wh, feed.filter(F.col(FILE_DATE).isin(dates)), spec, run_id, as_of,
                        batch_ids=known, corrected=True).accepted
    if ids:
        others = file_counts(spark, wh).filter((F.col("table_name") == spec.name) & ~F.col("batch_id").isin(ids))
        SilverRefine(spark, wh, spec, settings, run_id, as_of).correct(
            read_bronze(spark, wh, spec), ids, others.select(F.col("source_file").alias(B_SOURCE_FILE)))


def correct_orders(spark: SparkSession, wh: Warehouse, feed: DataFrame, dates: list[dt.date], settings: DataFrame,
                   run_id: str, as_of: dt.datetime) -> DataFrame:
    """Correct the orders of some dates, publish the marts that orders alone decide, and return
    the corrected silver orders."""
    correct_batches(spark, wh, feed, ORDERS, dates, settings, run_id, as_of)
    stored = read_silver(spark, wh, ORDERS)
    orders = stored if stored is not None else empty_silver(spark, ORDERS)
    publish(marts.orders_summary(orders), wh.gold("orders_summary"))
    publish(marts.restaurant_performance(orders), wh.gold("restaurant_performance"))
    return orders


def refresh_gold(spark: SparkSession, wh: Warehouse, orders: DataFrame, items: DataFrame
                 ) -> dict[str, str]:
    """Recompute the five marts from silver and replace each published table whole."""
    tables = {
        "orders_summary": marts.orders_summary(orders),
        "restaurant_performance": marts.restaurant_performance(orders),
        "item_performance": marts.item_performance(items),
        "daily_business_summary": marts.daily_business_summary(orders, items),
        "customer_activity": marts.customer_activity(orders),
    }
    paths = {}
    for name, df in tables.items():
        paths[name] = wh.gold(name)
        publish(df, paths[name])
    return paths


def run_pipeline(spark: SparkSession, wh: Warehouse, tables_dir: str,
                 specs: tuple[EntitySpec, ...] = (ORDERS, ORDER_ITEMS)) -> dict[str, str]:
    """Bronze, then silver, then gold for the given entities' landed feeds."""
    run_id, as_of = run_stamp()
    settings = read_table(spark, tables_dir, "threshold_settings")
    for spec in specs:
        ingest_bronze(spark, wh, read_feed(spark, tables_dir, spec), spec, run_id, as_of)
    for spec in specs:
        refine_bronze(spark, wh, spec, settings, run_id, as_of)
    orders = read_silver(spark, wh, ORDERS)
    items = read_silver(spark, wh, ORDER_ITEMS)
    orders = orders if orders is not None else empty_silver(spark, ORDERS)
    items = items if items is not None else empty_silver(spark, ORDER_ITEMS)
    return refresh_gold(spark, wh, orders, items)


def feeds_to_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order and item feeds through bronze and silver into the published daily summary."""
    wh = Warehouse(new_work_dir(spark, "pipeline"))
    paths = run_pipeline(spark, wh, tables_dir)
    return spark.read.parquet(paths["daily_business_summary"])


def gold_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish all five marts from silver; report each published table's row count."""
    wh = Warehouse(new_work_dir(spark, "gold"))
    paths = run_pipeline(spark, wh, tables_dir)
    counts = [spark.read.parquet(p).agg(F.count(F.lit(1)).alias("rows"))
              .select(F.lit(name).alias("mart"), F.lit(p).alias("path"), "rows")
              for name, p in paths.items()]
    return reduce(lambda a, b: a.unionByName(b), counts)
