"""Intermediate tables of multi-step jobs, kept in the cluster's shared work folder."""

from __future__ import annotations

from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.session import new_work_dir

_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def staged(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet under ``spark.checkpoint.dir`` and read it back.

    The table cuts the lineage, so a lost executor costs only the tasks it ran, and a join
    with it can split skewed partitions at run time (an aggregate below the join could not).
    """
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    _folders[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Delete tables that :func:`staged` has written in this process and nothing reads any more."""
    for table in tables:
        context = table.sparkSession.sparkContext
        folder = context._jvm.org.apache.hadoop.fs.Path(_folders.pop(table))
        folder.getFileSystem(context._jsc.hadoopConfiguration()).delete(folder, True)


def selected(docs: DataFrame, ids: DataFrame, max_broadcast: int = 4_000_000) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` is among the distinct ``ids``.

    Up to ``max_broadcast`` ids (8 bytes each) are sent to every executor, so that the texts
    needn't move; more are joined by shuffling both sides.
    """
    ids = staged(ids, "ids")
    return docs.join(F.broadcast(ids) if ids.count() <= max_broadcast else ids, "doc_id", "left_semi")
