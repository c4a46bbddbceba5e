"""Landing: daily CSV feed files to date-partitioned raw Parquet, with a file tracker.

Files sit at ``<root>/.../<date>/<entity>_<date>.csv`` (a re-sent copy may sit in a
sub-folder). The source name is the file name before its last '_' (entity names contain
'_'); the date follows it.

* Of each new file the header is read first, and nothing else. Spark binds CSV columns by
  position, so files with equal headers are read together and all are aligned by name.
* Every value lands as text exactly as in the file, with its quotes, commas and line breaks;
  empty fields read as NULL. ``file_columns`` keeps the header that a row's file had.
* A (source, date) pair already tracked as SUCCESS is SKIPPED. Otherwise its files are
  landed together, replacing that date's partition, then recounted. If one of them is broken
  the pair is FAILED with a reason and none of its rows is stored. Only landed and verified
  pairs are tracked, so EMPTY and FAILED pairs are tried again on the next run.
"""

from __future__ import annotations

import csv
import datetime as dt
import re
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quayside.functions.parsing import parse_iso_date
from quayside.operators.ledger import ingest_run_status
from quayside.sinks.tables import (
    append_evolving,
    open_partitions,
    read_evolving,
    read_or_empty,
    replace_partitions,
    staged,
)
from quayside.specs import ENTITIES, FILE_COLUMNS, LANDED_AT, SOURCE_FILE, EntitySpec

FILE_NAME = r"([^/]+)_([^_/]+)\.csv$"
BROKEN = "_broken_row"
#: Dates that a task writes side by side. Its rows come file by file, so large dates are few.
OPEN_DATES = 8
#: Names that landed rows use themselves, so no feed column may have them.
RESERVED = (SOURCE_FILE, LANDED_AT, FILE_COLUMNS, BROKEN, "date", "file_date")

RECEIPT_SCHEMA = T.StructType([
    T.StructField("source_name", T.StringType()), T.StructField("file_date", T.DateType()),
    T.StructField("ingestion_status", T.StringType()),
    T.StructField("rows_ingested", T.LongType()), T.StructField("raw_path", T.StringType()),
    T.StructField("ingestion_ts", T.TimestampType())])

OUTCOME_SCHEMA = T.StructType([
    T.StructField("source_name", T.StringType()), T.StructField("file_date", T.DateType()),
    T.StructField("status", T.StringType()), T.StructField("rows_landed", T.LongType()),
    T.StructField("reason", T.StringType())])


class FeedFile(NamedTuple):
    path: str
    source_name: str
    file_date: dt.date
    length: int


def list_feed_files(spark: SparkSession, landing_root: str) -> list[FeedFile]:
    """Every feed file under the root, also those without content.

    Files whose name holds no known source or no date are not feed files and are left out.
    """
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(landing_root)
    statuses = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(place, True)
    found = []
    while statuses.hasNext():
        status = statuses.next()
        path = status.getPath().toString()
        name = re.search(FILE_NAME, path)
        if name and name[1] in ENTITIES and re.fullmatch(r"\d{4}-\d\d-\d\d", name[2]):
            try:
                day = dt.date.fromisoformat(name[2])
            except ValueError:
                continue
            found.append(FeedFile(path, name[1], day, status.getLen()))
    return found


def read_header(spark: SparkSession, path: str) -> list[str]:
    """The column names in a CSV file's first record. Only the start of the file is read."""
    jvm = spark.sparkContext._jvm
    place = jvm.org.apache.hadoop.fs.Path(path)
    stream = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).open(place)
    lines = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
    text = lines.readLine() or ""
    while text.count('"') % 2 and (more := lines.readLine()) is not None:   # a quoted line break
        text += "\n" + more
    lines.close()
    return next(csv.reader([text.removeprefix("﻿")], strict=False), [])


def header_fault(header: list[str], spec: EntitySpec) -> str | None:
    """Why a file with this header can't be landed, or None."""
    if absent := [c for c in spec.keys if c not in header]:
        return "the header lacks " + ", ".join(absent)
    folded = [c.lower() for c in header]
    if twice := sorted({c for c in folded if folded.count(c) > 1}):
        return "the header repeats " + ", ".join(twice)
    if taken := [c for c in folded if c in RESERVED or not c.strip()]:
        return "the header has a name that can't be used: " + ", ".join(map(repr, taken))
    return None


def _name_below(spark: SparkSession, landing_root: str) -> Column:
    """The file's path from the landing folder on, so that names survive a move of the root."""
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(landing_root).toUri().getPath()
    path = F.col("_metadata.file_path")
    at = F.instr(path, root + "/")
    return F.when(at > 0, F.substr(path, at + F.lit(root.rindex("/") + 1))).otherwise(path)


def read_feed_csv(spark: SparkSession, landing_root: str, files: dict[tuple[str, ...], list[str]],
                  spec: EntitySpec) -> DataFrame:
    """Rows of one entity's CSV files, which are grouped by header: every column as text,
    exactly as in the file, plus ``source_file`` (from the landing folder on), ``landed_at`` (the file's modification time),
    ``file_columns`` and ``_broken_row``, true for a row whose fields don't match the header.

    Business columns that a file lacks are NULL, further ones are kept.
    """
    frames = []
    for header, paths in files.items():
        schema = T.StructType([T.StructField(c, T.StringType()) for c in (*header, BROKEN)])
        df = (spark.read.schema(schema).option("header", "true").option("enforceSchema", "true")
              .option("multiLine", "true").option("escape", '"')
              .option("columnNameOfCorruptRecord", BROKEN).csv(paths))
        frames.append(df.select(
            *[F.nullif(F.col(f"`{c}`"), F.lit("")).alias(c) for c in header],
            *[F.lit(None).cast("string").alias(c) for c in spec.columns if c not in header],
            F.array(*map(F.lit, header)).alias(FILE_COLUMNS), F.col(BROKEN).isNotNull().alias(BROKEN),
            _name_below(spark, landing_root).alias(SOURCE_FILE),
            F.col("_metadata.file_modification_time").alias(LANDED_AT)))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def _land_entity(spark: SparkSession, landing_root: str, spec: EntitySpec, files: list[FeedFile], target: str
                 ) -> list[tuple]:
    """Land the files of one entity; one ``OUTCOME_SCHEMA`` row per date."""
    faults: dict[dt.date, list[str]] = {}
    groups: dict[tuple[str, ...], list[str]] = {}
    with ThreadPoolExecutor(16) as pool:
        filled = [f for f in files if f.length]
        for file, header in zip(filled, pool.map(lambda f: read_header(spark, f.path), filled)):
            if fault := header_fault(header, spec):
                faults.setdefault(file.file_date, []).append(f"{file.path}: {fault}")
            else:
                groups.setdefault(tuple(header), []).append(file.path)
    landed: dict[dt.date, int] = {}
    if groups:
        rows = read_feed_csv(spark, landing_root, groups, spec).withColumn(
            "date", parse_iso_date(F.regexp_extract(SOURCE_FILE, FILE_NAME, 2)))
        with staged(rows, f"landing-{spec.name}") as parsed:
            broken = (parsed.filter(BROKEN).groupBy("date", SOURCE_FILE)
                      .agg(F.count(F.lit(1)).alias("n")).collect())     # one row per broken file
            for row in broken:
                faults.setdefault(row["date"], []).append(
                    f"{row[SOURCE_FILE]}: {row['n']} row(s) with other fields than the header")
            with open_partitions(spark, OPEN_DATES):
                replace_partitions(parsed.filter(~F.col("date").isin(list(faults))).drop(BROKEN),
                                   target, ["date"])
        dates = {f.file_date for f in files} - set(faults)
        stored = read_or_empty(spark, target, T.StructType([T.StructField("date", T.DateType())]))
        landed = {r["date"]: r["count"] for r in
                  stored.filter(F.col("date").isin(list(dates))).groupBy("date").count().collect()}
    return [(spec.name, day, "FAILED", None, "; ".join(sorted(faults[day]))) if day in faults
            else (spec.name, day, "SUCCESS", landed[day], None) if landed.get(day)
            else (spec.name, day, "EMPTY", None, None)
            for day in sorted({f.file_date for f in files})]


def land_feeds(spark: SparkSession, landing_root: str, raw_root: str,
               tracker_path: str, earlier_receipts: DataFrame | None,
               run_ts: dt.datetime, runs_path: str | None = None) -> DataFrame:
    """Land every listed file not yet tracked; return one outcome per listed (source, date):
    ``status`` SKIPPED, FAILED with its ``reason``, EMPTY, or SUCCESS with ``rows_landed``.

    Failed files don't stop the others. With ``runs_path``, the run's counts, overall status
    and severity are appended there, and its outcomes to ``<runs_path>_outcomes``.
    """
    receipts = read_or_empty(spark, tracker_path, RECEIPT_SCHEMA)
    if earlier_receipts is not None:
        receipts = receipts.unionByName(earlier_receipts.select(*RECEIPT_SCHEMA.names))
    # One row per feed file and per landed pair: the work list of this run.
    done = {(r["source_name"], r["file_date"]) for r in receipts.filter(F.col("ingestion_status") == "SUCCESS")
            .select("source_name", "file_date").distinct().collect()}
    listed = list_feed_files(spark, landing_root)
    outcomes = [(*pair, "SKIPPED", None, None) for pair in sorted({(f.source_name, f.file_date) for f in listed} & done)]
    for name, spec in ENTITIES.items():
        files = [f for f in listed if f.source_name == name and (name, f.file_date) not in done]
        if not files:
            continue
        found = _land_entity(spark, landing_root, spec, files, f"{raw_root}/{name}")
        outcomes += found
        tracked = [(name, day, status, rows, f"{raw_root}/{name}/date={day}", run_ts)
                   for _, day, status, rows, _ in found if status == "SUCCESS"]
        if tracked:
            append_evolving(spark.createDataFrame(tracked, RECEIPT_SCHEMA), tracker_path)
    result = spark.createDataFrame(outcomes, OUTCOME_SCHEMA)
    if runs_path is not None:
        at = F.lit(run_ts).cast("timestamp").alias("run_ts")
        append_evolving(result.select(at, "*"), f"{runs_path}_outcomes")
        append_evolving(ingest_run_status(result).select(at, "*"), runs_path)
    return result


def read_raw(spark: SparkSession, raw_root: str, spec: EntitySpec) -> DataFrame:
    """Landed raw Parquet of one entity in landed-feed shape (``source_file``, ``file_date``,
    ``landed_at``, ``file_columns``), with every column its files ever had: ready for bronze."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in spec.columns] + [
        T.StructField(SOURCE_FILE, T.StringType()), T.StructField("date", T.DateType()),
        T.StructField(LANDED_AT, T.TimestampType()),
        T.StructField(FILE_COLUMNS, T.ArrayType(T.StringType()))])
    return (read_evolving(spark, f"{raw_root}/{spec.name}", schema)
            .withColumnRenamed("date", "file_date"))
