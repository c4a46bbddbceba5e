"""Writing and reading the pipeline's Parquet tables.

Plain Parquet has no MERGE or transaction log, so writes follow four patterns:

* append (bronze, ledgers): new rows only;
* replace partitions (quarantine, stage checkpoints): dynamic partition overwrite of exactly
  the batches being written, so a rerun replaces its own batches and leaves others alone;
* publish (gold marts): a whole table written to its own path;
* update (the ledger that runs share): numbered versions, so that of two runs one comes first.

A table may gain columns. Each write notes the columns it had in ``_columns`` beside the data,
so :func:`read_evolving` knows them all without opening every file, and rows written before a
column came read as NULL there.

Tables are written under a root the caller chooses (normally under ``spark.checkpoint.dir``),
so every executor can reach them and a lost executor's work is simply recomputed.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from typing import TypeVar

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

from quayside.session import new_work_dir

T = TypeVar("T")
#: For tables that jobs write anew again and again: they consist mostly of ids, whose digits it packs well.
COMPRESSION = "zstd"


def _path_on(spark: SparkSession, path: str) -> tuple:
    """``path`` and its file system (any Hadoop-compatible store)."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place, place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def append_evolving(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Append rows; new columns widen the table (see :func:`read_evolving`)."""
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    _note_columns(df, path)


def append_new(df: DataFrame, path: str, keys: Sequence[str]) -> None:
    """Append the rows whose ``keys`` the table lacks, so a repeated append adds nothing."""
    known = read_if_exists(df.sparkSession, path, df.schema)
    append_evolving(df if known is None else df.join(known.select(*keys), list(keys), "left_anti")
                    .select(*df.columns), path)


@contextmanager
def open_partitions(spark: SparkSession, most: int) -> Iterator[None]:
    """Within it, a task keeps the files of up to ``most`` partitions open while it writes, so
    it needn't hold and sort its rows first. Only rows from the next partition on are sorted.

    This suits rows that come partition by partition, or few partitions in a task."""
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name)
    spark.conf.set(name, most)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def replace_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Overwrite exactly the partitions present in ``df``; other partitions stay."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("compression", COMPRESSION)
     .partitionBy(*partition_by).parquet(path))
    _note_columns(df, path)


def _note_columns(df: DataFrame, path: str) -> None:
    """Keep the columns of ``df`` in a small file of their own, once per set of columns."""
    text = df.schema.json()
    note, files = _path_on(df.sparkSession, f"{path}/_columns/{hashlib.sha256(text.encode()).hexdigest()}")
    if not files.exists(note):
        out = files.create(note, True)
        out.write(bytearray(text.encode()))
        out.close()


def noted_columns(spark: SparkSession, path: str) -> StructType:
    """All columns that the table at ``path`` was ever written with, first noted first."""
    folder, files = _path_on(spark, f"{path}/_columns")
    columns: dict[str, object] = {}
    if files.exists(folder):
        for status in sorted(files.listStatus(folder), key=lambda s: (s.getModificationTime(), s.getPath().getName())):
            for field in StructType.fromJson(json.loads(_text_of(spark, files, status.getPath()))).fields:
                known = columns.setdefault(field.name, field)
                if known.dataType != field.dataType:
                    raise ValueError(f"column {field.name} of {path} was written both as "
                                     f"{known.dataType.simpleString()} and {field.dataType.simpleString()}")
    return StructType(list(columns.values()))


def read_evolving(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The table at ``path`` with the columns of ``schema``, then all that it gained since."""
    gained = [f for f in noted_columns(spark, path).fields if f.name not in schema.names]
    return read_or_empty(spark, path, StructType(schema.fields + gained))


@contextmanager
def staged(df: DataFrame, label: str) -> Iterator[DataFrame]:
    """``df`` written once to a work folder of its own, which is deleted afterwards."""
    spark = df.sparkSession
    path = new_work_dir(spark, label)
    df.write.parquet(path)
    try:
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        folder, files = _path_on(spark, path)
        files.delete(folder, True)


def replace_batches(df: DataFrame, path: str, column: str, batches: Iterable[str],
                    filled: Iterable[str] | None = None) -> None:
    """Replace exactly the partitions of ``batches``, also of those without rows in ``df``.

    ``filled`` names the batches that have some; if the caller doesn't know, ``df`` tells."""
    replace_partitions(df, path, [column])
    if filled is None:
        filled = [r[0] for r in df.select(column).distinct().collect()]   # one row per batch
    for batch in set(batches) - set(filled):
        folder = f"{path}/{column}={batch}"
        if path_exists(df.sparkSession, folder):
            df.limit(0).drop(column).write.mode("overwrite").parquet(folder)


def publish(df: DataFrame, path: str) -> None:
    """Replace a whole table at ``path`` (schema included)."""
    df.write.mode("overwrite").parquet(path)


def update_table(spark: SparkSession, path: str, change: Callable[[DataFrame | None], tuple[DataFrame, T]]) -> T:
    """Replace the table at ``path`` by what ``change`` makes of it, as if no one else wrote.

    ``change`` gets the current table (None at first) and returns the new one and an answer,
    which is returned. Versions are numbered, and a number can be taken only once. If another
    run took it meanwhile, its version is read and ``change`` decides again.
    """
    while True:
        number, current = _current_version(spark, path)
        table, answer = change(spark.read.parquet(current) if current else None)
        data = f"{path}/data/{uuid.uuid4().hex}"
        table.write.parquet(data)
        note, files = _path_on(spark, f"{path}/_versions/{number + 1:010d}")
        try:
            out = files.create(note, False)
        except Py4JJavaError as exc:
            if not files.exists(note):
                raise exc
            continue
        out.write(bytearray(data.encode()))
        out.close()
        return answer


def _current_version(spark: SparkSession, path: str) -> tuple[int, str | None]:
    folder, files = _path_on(spark, f"{path}/_versions")
    if not files.exists(folder):
        return 0, None
    last = max(files.listStatus(folder), key=lambda s: s.getPath().getName()).getPath()
    return int(last.getName()), _text_of(spark, files, last)


def read_updated(spark: SparkSession, path: str) -> DataFrame | None:
    """The table that :func:`update_table` keeps at ``path``."""
    _, current = _current_version(spark, path)
    return spark.read.parquet(current) if current else None


def _text_of(spark: SparkSession, files, place) -> str:
    stream = files.open(place)
    text = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    stream.close()
    return text


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system."""
    place, files = _path_on(spark, path)
    return bool(files.exists(place))


def read_if_exists(spark: SparkSession, path: str, schema: StructType | None = None,
                   merge_schema: bool = False) -> DataFrame | None:
    """The table at ``path``, or None when nothing has been written there yet."""
    if not path_exists(spark, path):
        return None
    reader = spark.read.option("mergeSchema", str(merge_schema).lower())
    if schema is not None:
        reader = reader.schema(schema)
    try:
        return reader.parquet(path)
    except AnalysisException as exc:
        if "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


def read_or_empty(spark: SparkSession, path: str, schema: StructType,
                  merge_schema: bool = False) -> DataFrame:
    """The table at ``path`` read with ``schema``, or an empty frame of that schema."""
    df = read_if_exists(spark, path, schema, merge_schema)
    return df if df is not None else spark.createDataFrame([], schema)
