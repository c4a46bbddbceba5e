"""Union-find over links that are too many for one machine, as joins and grouped minima."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.staging import staged


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``: the smallest node it reaches.

    Every pass unites each node with the neighbour of smallest hash (itself included) and
    points the links at those parents; links inside one set vanish. Hash order keeps chains
    short, so the links shrink by a constant factor a pass whatever their shape.
    """
    spark = links.sparkSession
    edges = staged(links.select("a", "b").where("a <> b").distinct(), "links")
    labels = None
    while not edges.isEmpty():
        ends = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        rank = lambda c: F.struct(F.xxhash64(c).alias("h"), F.col(c).alias("id"))
        parents = staged(
            ends.groupBy("a").agg(F.min(rank("b")).alias("near"))
            .select(F.col("a").alias("node"), F.least(rank("a"), "near")["id"].alias("parent")),
            "parents")
        pa = parents.select(F.col("node").alias("a"), F.col("parent").alias("pa"))
        pb = parents.select(F.col("node").alias("b"), F.col("parent").alias("pb"))
        edges = staged(
            edges.join(pa, "a").join(pb, "b").where("pa <> pb")
            .select(F.least("pa", "pb").alias("a"), F.greatest("pa", "pb").alias("b"))
            .distinct(), "links")
        if labels is None:
            labels = parents
        else:
            up = parents.select(F.col("node").alias("parent"), F.col("parent").alias("top"))
            labels = staged(
                labels.join(up, "parent", "left")
                .select("node", F.coalesce("top", "parent").alias("parent")), "labels")
    if labels is None:
        return spark.createDataFrame([], "node long, component long")
    smallest = staged(labels.groupBy("parent").agg(F.min("node").alias("component")), "smallest")
    return labels.join(smallest, "parent").select("node", "component")
