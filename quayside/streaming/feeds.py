"""Continuous ingestion: feed files streamed through bronze (and silver) as they arrive.

The file source takes up to ``files_per_trigger`` arriving files per micro-batch and each
micro-batch runs the same jobs as the batch pipeline inside ``foreachBatch``. Every file
stays its own batch: it gets its own batch id and a sequence number in arrival order
(``landed_at``, then path), and the silver job replays the files of one micro-batch in
that order in a single plan, so the result is the same as one micro-batch per file while
the fixed cost of a micro-batch is paid once per trigger. Exactly-once across restarts
comes from two layers:

* the stream checkpoint records which files each micro-batch took, and a restarted query
  replays an unfinished micro-batch with the same files and the same id;
* every write the jobs make is idempotent for a replayed batch: bronze skips files it
  holds, quarantine and stage outputs are replaced per batch, a batch already SUCCESS in
  silver is not processed again, and running totals are versioned per micro-batch.

Silver is the state, so no watermark or state store is needed.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quayside.operators.marts import orders_summary
from quayside.plans.bronze import Warehouse, ingest_bronze, read_bronze
from quayside.plans.silver import SilverRefine, current_snapshot
from quayside.sinks.tables import publish, read_if_exists
from quayside.specs import B_BATCH_ID, FILE_DATE, LANDED_AT, ORDERS, SOURCE_FILE, EntitySpec


def feed_schema(spec: EntitySpec) -> T.StructType:
    """Schema of landed feed files of one entity (business text plus file columns)."""
    return T.StructType([T.StructField(c, T.StringType()) for c in spec.columns] + [
        T.StructField(SOURCE_FILE, T.StringType()), T.StructField(FILE_DATE, T.DateType()),
        T.StructField(LANDED_AT, T.TimestampType())])


FILES_PER_TRIGGER = 16


def file_stream(spark: SparkSession, folder: str, spec: EntitySpec,
                files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """Arriving Parquet feed files, oldest first, at most ``files_per_trigger`` per
    micro-batch."""
    return (spark.readStream.schema(feed_schema(spec))
            .option("maxFilesPerTrigger", files_per_trigger).parquet(folder))


def stream_batch_id(spec: EntitySpec, epoch_id: int, file_no: int = 0) -> str:
    """The batch id of one file of a micro-batch; the zero-padded micro-batch and file
    numbers order the batches."""
    return f"STREAM_{spec.name}_{epoch_id:010d}_{file_no:04d}"


SEQ_PATTERN = r"(\d{10}_\d{4})$"


def file_batches(spark: SparkSession, batch: DataFrame, spec: EntitySpec,
                 epoch_id: int) -> DataFrame:
    """``(source_file, batch_id)``: each file of the micro-batch as its own batch, numbered
    in arrival order. One row per file, bounded by the files taken per trigger."""
    files = (batch.groupBy(SOURCE_FILE).agg(F.min(LANDED_AT).alias("_t"))
             .orderBy("_t", SOURCE_FILE).collect())
    return spark.createDataFrame(
        [(r[SOURCE_FILE], stream_batch_id(spec, epoch_id, i)) for i, r in enumerate(files)],
        f"{SOURCE_FILE} string, batch_id string")


def run_bronze_stream(spark: SparkSession, folder: str, wh: Warehouse, spec: EntitySpec,
                      checkpoint: str, run_id: str,
                      files_per_trigger: int = FILES_PER_TRIGGER) -> None:
    """Append arriving files of one feed to bronze and quarantine until none is left."""
    def process(batch: DataFrame, epoch_id: int) -> None:
        now = dt.datetime.now(dt.timezone.utc)
        ingest_bronze(spark, wh, batch, spec, run_id, now,
                      file_batch_ids=file_batches(spark, batch, spec, epoch_id))

    (file_stream(spark, folder, spec, files_per_trigger).writeStream.foreachBatch(process)
     .option("checkpointLocation", checkpoint).trigger(availableNow=True)
     .start().awaitTermination())


def run_order_silver_stream(spark: SparkSession, folder: str, wh: Warehouse,
                            settings: DataFrame, checkpoint: str, run_id: str,
                            files_per_trigger: int = FILES_PER_TRIGGER) -> None:
    """Arriving order files through bronze into silver, one batch per file, keeping the
    daily order totals of silver up to date."""
    spec = ORDERS

    def process(batch: DataFrame, epoch_id: int) -> None:
        now = dt.datetime.now(dt.timezone.utc)
        files = file_batches(spark, batch, spec, epoch_id)
        ids = [r["batch_id"] for r in files.select("batch_id").collect()]
        if not ids:
            return
        ingest_bronze(spark, wh, batch, spec, run_id, now, file_batch_ids=files)
        rows = (read_bronze(spark, wh, spec).filter(F.col(B_BATCH_ID).isin(ids))
                .withColumn("_seq", F.regexp_extract(B_BATCH_ID, SEQ_PATTERN, 1)))
        SilverRefine(spark, wh, spec, settings, run_id, now).run(
            rows, seq_col="_seq", batches=[(re.search(SEQ_PATTERN, b)[1], b) for b in ids])
        update_daily_totals(spark, wh, epoch_id)

    (file_stream(spark, folder, spec, files_per_trigger).writeStream.foreachBatch(process)
     .option("checkpointLocation", checkpoint).trigger(availableNow=True)
     .start().awaitTermination())


def _totals_root(wh: Warehouse) -> str:
    return f"{wh.root}/gold/daily_order_totals"


def daily_totals(spark: SparkSession, wh: Warehouse) -> DataFrame | None:
    """The newest version of the running totals."""
    versions = read_if_exists(spark, _totals_root(wh))
    if versions is None:
        return None
    # One row per version: a small list read on the driver to pick the newest.
    top = versions.agg(F.max("version").alias("v")).collect()[0]["v"]
    if top is None:
        return None
    return versions.filter(F.col("version").cast("long") == int(top)).drop("version")


def update_daily_totals(spark: SparkSession, wh: Warehouse, epoch_id: int) -> None:
    """Total the orders that silver holds after a micro-batch, in one pass over three of its
    columns. Finding the changed dates first would read the table as well, and join it.

    The new version is written under the micro-batch number, so a replayed micro-batch rewrites
    the same version. While silver is empty, there is none."""
    orders = current_snapshot(spark, wh, ORDERS)
    if orders is not None:
        publish(orders_summary(orders), f"{_totals_root(wh)}/version={epoch_id:010d}")


def read_daily_totals(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """``(order_date, total_orders, total_revenue)`` of the newest totals version."""
    totals = daily_totals(spark, wh)
    if totals is None:
        return spark.createDataFrame([], "order_date date, total_orders bigint, "
                                         "total_revenue double")
    return totals.select("order_date", "total_orders", "total_revenue")
