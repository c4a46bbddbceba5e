"""Per-file and per-batch counts over landed feeds: bronze ingestion metrics, the file
manifest, missing and pending files, arrival delays, back-dated orders and duplicates.

All are combined aggregates per file or per date, so a file or date holding most rows
costs one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.parsing import date_start_utc, parse_iso_date
from quayside.specs import (
    B_INGEST_DATE,
    B_SOURCE_FILE,
    FILE_DATE,
    LANDED_AT,
    REASON,
    SOURCE_FILE,
    EntitySpec,
)

FILE_NAME = r"([^/]+)_([^_/]+)\.csv$"


def source_name_of(path: Column) -> Column:
    """The file name before its last '_' (entity names may contain '_')."""
    return F.regexp_extract(path, FILE_NAME, 1)


def file_date_of(path: Column) -> Column:
    """The date between the last '_' and '.csv', parsed as ``yyyy-MM-dd``."""
    return parse_iso_date(F.regexp_extract(path, FILE_NAME, 2))


def file_metrics(labelled: DataFrame, table_name: str, *kept: str) -> DataFrame:
    """Per file: rows seen, ingested into bronze and quarantined (bronze-labelled rows), and
    the ``kept`` columns, of which every file has a single value."""
    bad = F.col(REASON).isNotNull()
    return (labelled.groupBy(B_SOURCE_FILE, B_INGEST_DATE, *kept)
            .agg(F.count(F.lit(1)).alias("source_rows"),
                 F.count_if(~bad).alias("ingested_rows"),
                 F.count_if(bad).alias("quarantined_rows"))
            .select(F.col(B_SOURCE_FILE).alias("source_file"),
                    F.lit(table_name).alias("table_name"),
                    F.col(B_INGEST_DATE).alias("file_date"),
                    "source_rows", "ingested_rows", "quarantined_rows", *kept))


def batch_metrics(file_metrics_df: DataFrame) -> DataFrame:
    """File counts summed per table and batch date."""
    return (file_metrics_df.groupBy("table_name", "file_date")
            .agg(*[F.sum(c).cast("bigint").alias(c)
                   for c in ("source_rows", "ingested_rows", "quarantined_rows")]))


def file_manifest(files: DataFrame) -> DataFrame:
    """``(path, source_name, file_date, rows)`` from per-file rows ``(source_file, rows)``;
    the source and date are read from the file name."""
    path = F.col(SOURCE_FILE)
    return files.select(path.alias("path"), source_name_of(path).alias("source_name"),
                        file_date_of(path).alias("file_date"), "rows")


def pending_files(manifest: DataFrame, receipts: DataFrame) -> DataFrame:
    """SKIPPED when an earlier run landed the (source, date) successfully, else PENDING."""
    done = (receipts.filter(F.col("ingestion_status") == "SUCCESS")
            .select("source_name", "file_date").distinct()
            .withColumn("_done", F.lit(True)))
    joined = manifest.join(done, ["source_name", "file_date"], "left")
    return joined.select("path", "source_name", "file_date",
                         F.when(F.col("_done"), F.lit("SKIPPED")).otherwise(F.lit("PENDING"))
                         .alias("status"))


def missing_files(seen: DataFrame, sources: list[str]) -> DataFrame:
    """Expected (source, date) pairs with no file: every source on every date from the
    earliest to the latest seen date. ``seen`` has ``(source_name, file_date)``."""
    span = seen.agg(F.min("file_date").alias("lo"), F.max("file_date").alias("hi"))
    dates = span.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY")))
                        .alias("file_date"))
    names = F.array(*[F.lit(s) for s in sources])
    expected = dates.select(F.explode(names).alias("source_name"), "file_date")
    return expected.join(seen.select("source_name", "file_date").distinct(),
                         ["source_name", "file_date"], "left_anti")


def arrival_delays(files: DataFrame) -> DataFrame:
    """Whole minutes (rounded down) from the end of the file's business day, 00:00 UTC of
    the next day, to when it landed."""
    day_end = date_start_utc(F.date_add(F.col(FILE_DATE), 1))
    seconds = F.unix_seconds(F.col(LANDED_AT)) - F.unix_seconds(day_end)
    return files.select(SOURCE_FILE, "entity", FILE_DATE, LANDED_AT,
                        F.floor(seconds / 60).cast("bigint").alias("delay_minutes"))


def order_date_drift(bronze_valid: DataFrame) -> DataFrame:
    """Per file date: rows dated before, on and after it, and the most days back."""
    d = parse_iso_date(F.col("order_date"))
    rows = bronze_valid.select(F.col(B_INGEST_DATE).alias("file_date"), d.alias("d")) \
        .filter(F.col("d").isNotNull())
    back = F.datediff(F.col("file_date"), F.col("d"))
    return (rows.groupBy("file_date")
            .agg(F.count_if(back > 0).alias("back_dated"),
                 F.count_if(back == 0).alias("same_day"),
                 F.count_if(back < 0).alias("future_dated"),
                 F.coalesce(F.max(F.when(back > 0, back)), F.lit(0)).cast("int")
                 .alias("max_days_back")))


def duplicate_report(feed: DataFrame, bronze_labelled: DataFrame, spec: EntitySpec
                     ) -> DataFrame:
    """Per file date: rows, exact repeats (rows minus distinct rows over all columns) and
    keys that occur in more than one bronze-valid row."""
    distinct_rows = feed.groupBy(*feed.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_date = (distinct_rows.groupBy(FILE_DATE)
                .agg(F.sum("_n").cast("bigint").alias("rows"),
                     (F.sum("_n") - F.count(F.lit(1))).cast("bigint").alias("exact_repeats")))
    keys = (bronze_labelled.filter(F.col(REASON).isNull())
            .groupBy(F.col(B_INGEST_DATE).alias(FILE_DATE), *spec.keys)
            .agg(F.count(F.lit(1)).alias("_n"))
            .groupBy(FILE_DATE).agg(F.count_if(F.col("_n") > 1).alias("repeated_keys")))
    return (per_date.join(keys, FILE_DATE, "left")
            .select(F.lit(spec.name).alias("entity"), FILE_DATE, "rows", "exact_repeats",
                    F.coalesce(F.col("repeated_keys"), F.lit(0)).cast("bigint")
                    .alias("repeated_keys")))
