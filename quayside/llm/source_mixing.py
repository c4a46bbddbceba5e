"""Mixing sources to target weights with Sainte-Lague apportionment of equal word blocks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.llm.staging import staged

WORD = r"[^\x20\x09-\x0D]+"
BLOCK_WORDS = 32
#: Documents in one shard, about: a shard is ordered as a whole.
SHARD_DOCS = 4096


def apportion(parties: DataFrame, groups: Sequence[str], votes: Column, seats: Column,
              order: Column) -> DataFrame:
    """Add ``blocks``: the Sainte-Lague share of ``seats`` that each party of a group gets.

    Seats go to the highest quotients ``votes / (2k + 1)``. Every party's share is known
    beforehand to within a few seats, because a common divisor exists; only quotients in that
    range are listed and ranked, so the work grows with the parties and not with the seats.
    """
    group = Window.partitionBy(*groups)
    half = F.count(F.lit(1)).over(group) / 2 + 1
    all_votes = F.greatest(F.sum("votes").over(group), F.lit(1e-9))
    ranged = (
        parties.withColumns({"votes": votes.cast("double"), "seats": seats, "party_order": order})
        .withColumn("sure", F.when(F.col("votes") > 0, F.greatest(F.lit(0), F.ceil(
            F.col("votes") * (F.col("seats") - half) / all_votes - 0.5))).otherwise(0))
        .withColumn("most", F.when(F.col("votes") > 0, F.greatest("sure", F.floor(
            F.col("votes") * (F.col("seats") + half) / all_votes + 0.5))).otherwise(0))
        .withColumn("open", F.col("seats") - F.sum("sure").over(group)))
    by_quotient = group.orderBy(F.desc("quotient"), "party_order", "k")
    listed = ranged.withColumn("k", F.explode_outer(F.when(
        F.col("most") > F.col("sure"), F.sequence("sure", F.col("most") - 1))))
    won = (listed.withColumn("quotient", F.col("votes") / (2 * F.col("k") + 1))
           .withColumn("won", (F.col("k").isNotNull()
                               & (F.row_number().over(by_quotient) <= F.col("open"))).cast("long")))
    return (won.groupBy(*parties.columns).agg((F.first("sure") + F.sum("won")).alias("blocks")))


def source_targets(totals: DataFrame, weights: Sequence[float], max_repeats: int) -> DataFrame:
    """Add each source's ``target`` words to ``totals(source, source_size)``.

    Sources in code-point order, null last, take the weights in turn and share the words of
    all sources. No target exceeds ``max_repeats`` times its source; the excess is shared by
    weight among the others. There is one row per source, so one task orders them.
    """
    turn = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weighted = (totals.withColumn("turn", turn)
                .withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))),
                                                   (F.col("turn") % len(weights) + 1).cast("int")))
                .withColumn("cap", (max_repeats * F.col("source_size")).cast("double"))
                .withColumn("all_words", F.sum("source_size").over(Window.partitionBy())))
    filling = Window.orderBy(F.col("cap") / F.col("weight"), "turn")
    capped = F.coalesce(F.sum("cap").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    others = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    level = ((F.col("all_words") - capped) / others).alias("level")
    return (weighted.withColumn("level", level)
            .withColumn("first_below", F.row_number().over(filling))
            .withColumn("level", F.min(F.when(F.col("level") <= F.col("cap") / F.col("weight") + 1e-9,
                                              F.struct("first_below", "level")))
                        .over(Window.partitionBy())["level"])
            .withColumn("target", F.least("cap", F.col("level") * F.col("weight")))
            .select("source", "source_size", "docs", "target", "turn", "all_words"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), max_repeats: int = 3,
                block_words: int = BLOCK_WORDS, seed: int = 1) -> DataFrame:
    """How many words of each row of ``docs(doc_id, text, source)`` a weighted mix takes.

    Returns ``doc_id, size, source_size, target, taken``. Blocks of equal size are apportioned
    to sources by their targets, then to each source's shards by their words. A shard's rows
    are laid out in an order drawn from ``seed``; the mix repeats whole shards as often as the
    quota allows and then takes blocks from the front, so at most one document of a shard is
    taken in part. No row gives more than ``max_repeats`` times its size, and reruns agree.
    A null text has size 0; rows with a null source are a source of their own.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sized = staged(docs.select(F.col("doc_id"), F.col("source").cast("string"), size.alias("size")),
                   "sizes")
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("docs"))
    targets = source_targets(totals, weights, max_repeats)
    seats = F.round(F.col("all_words") / block_words).cast("long")
    quotas = staged(apportion(targets, [], F.col("target"), seats, F.col("turn")), "quotas")

    q = quotas.withColumnRenamed("source", "of").withColumnRenamed("blocks", "quota")
    shard = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.ceil(F.col("docs") / SHARD_DOCS))
    placed = (sized.join(q, F.col("source").eqNullSafe(F.col("of")))
              .select("doc_id", "size", "source_size", "target", "turn", "quota", shard.alias("shard")))
    shards = placed.groupBy("turn", "quota", "shard").agg(F.sum("size").alias("shard_size"))
    shares = staged(apportion(shards, ["turn"], F.col("shard_size"), F.col("quota"), F.col("shard"))
                    .select("turn", "shard", "shard_size", "blocks"), "shares")

    layout = Window.partitionBy("turn", "shard").orderBy(F.xxhash64("doc_id", F.lit(seed + 1)), "doc_id", "size")
    before = F.sum("size").over(layout.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    words = F.col("blocks") * block_words
    whole = F.floor(words / F.greatest("shard_size", F.lit(1)))
    part = F.greatest(F.lit(0), F.least("size", words - whole * F.col("shard_size") - F.col("before")))
    return (placed.withColumn("before", before).join(shares, ["turn", "shard"])
            .select("doc_id", "size", "source_size", "target",
                    F.least(whole * F.col("size") + part, max_repeats * F.col("size"))
                    .cast("long").alias("taken")))


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The weighted mix of the whole ``documents`` table."""
    return mix_sources(spark.read.parquet(f"{tables_dir}/documents.parquet"))
