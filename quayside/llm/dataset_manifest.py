"""A Merkle manifest of a document collection: one root hash, and a proof for every row.

Documents of one source are the leaves of a tree in the order of their ids; the roots of all
sources are the leaves of the top tree. A leaf's place comes from the source's bitmap of ids:
the ids before it are counted, so leaves are never sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.llm.staging import staged

#: Children of one node.
FANOUT = 16
#: 64-bit words of a bitmap that one entry of the directory covers.
BLOCK_WORDS = 1024
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def leaf_hash(**changed: Column) -> Column:
    """The hash of a document row: every field as its byte count and value, ``-`` if null."""
    fields = [changed.get(name, F.col(name)).cast("string") for name in FIELDS]
    return F.sha2(F.concat(*[
        F.coalesce(F.concat(F.octet_length(f).cast("string"), F.lit(":"), f), F.lit("-")) for f in fields]), 256)


def numbered_sources(leaves: DataFrame) -> DataFrame:
    """Number the distinct sources from 0, null first, then by their bytes: ``source, tree``.

    Ranges of sources are sorted apart from each other, and one count per range is added up,
    so a source per web host is no burden on any task.
    """
    ordered = staged(leaves.select("source").distinct().repartitionByRange("source")
                     .sortWithinPartitions("source")
                     .select("source", F.monotonically_increasing_id().alias("at"))
                     .withColumn("part", F.expr("shiftright(at, 33)")), "sources")
    starts = ordered.groupBy("part").agg(F.count("*").alias("n")).select(
        "part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("start"))
    return (ordered.join(F.broadcast(starts), "part")
            .select("source", F.expr(f"start + (at & {(1 << 33) - 1})").alias("tree")))


def placed(leaves: DataFrame) -> DataFrame:
    """Add each leaf's ``place`` in its tree, from 0, and the tree's ``size``.

    A tree's ids are a bitmap in 64-bit words, of which only those with a bit are stored. Tasks
    build their own and merge them by OR. A directory has the bits counted up to each block of
    words; a rank query adds the bits before the id in its block and in its word.
    """
    words = staged(
        leaves.groupBy("tree", F.expr("shiftright(doc_id, 6)").alias("word"))
        .agg(F.expr("bit_or(shiftleft(1L, int(doc_id & 63)))").alias("bits"))
        .withColumns({"block": F.floor(F.col("word") / BLOCK_WORDS), "ones": F.bit_count("bits")}), "bitmap")
    earlier = lambda key, order: F.coalesce(F.sum("ones").over(
        Window.partitionBy(*key).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    directory = (words.groupBy("tree", "block").agg(F.sum("ones").alias("ones"))
                 .select("tree", "block", earlier(["tree"], "block").alias("before_block"),
                         F.sum("ones").over(Window.partitionBy("tree")).alias("size")))
    ranks = (words.withColumn("before_word", earlier(["tree", "block"], "word"))
             .join(directory, ["tree", "block"])
             .select("tree", "word", "bits", "size", F.expr("before_block + before_word").alias("rank")))
    return (leaves.withColumn("word", F.expr("shiftright(doc_id, 6)")).join(ranks, ["tree", "word"])
            .withColumn("place", F.expr("rank + bit_count(bits & ~shiftleft(-1L, int(doc_id & 63)))"))
            .drop("word", "bits", "rank"))


def runs_by_level(leaves: DataFrame, label: str) -> list[DataFrame]:
    """The runs of all trees, level by level, from ``leaves(tree, place, hash, size)`` upwards.

    A run ``(tree, place, slots, hash, size)`` has the hashes of up to ``FANOUT`` consecutive
    nodes in slots keyed by their place, and its own hash, which is a node of the next level.
    The last run of a tree is alone in its level; a tree of one leaf has no run.
    """
    biggest = leaves.agg(F.max("size")).first()[0] or 0
    levels, nodes = [], leaves
    while FANOUT ** len(levels) < biggest:
        slots = [F.min(F.when(F.col("place") % FANOUT == slot, F.col("hash"))).alias(f"slot{slot}")
                 for slot in range(FANOUT)]
        nodes = staged(
            nodes.where(F.col("size") > FANOUT ** len(levels))
            .groupBy("tree", F.expr(f"place div {FANOUT}").alias("place"), "size").agg(*slots)
            .select("tree", "place", "size",
                    F.array_compact(F.array(*[f"slot{slot}" for slot in range(FANOUT)])).alias("slots"))
            .withColumn("hash", F.sha2(F.array_join("slots", ""), 256)), f"{label}-level")
        levels.append(nodes)
    return levels


def tree_roots(leaves: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """``tree, root``: the hash that remains of each tree."""
    roots = leaves.where("size = 1").groupBy("tree").agg(F.min("hash").alias("root"))
    for level, runs in enumerate(levels):
        roots = roots.unionByName(runs.where(F.col("size") <= FANOUT ** (level + 1))
                                  .select("tree", F.col("hash").alias("root")))
    return roots


def _path(slots: str) -> Column:
    """What stands left and right of the node at ``place`` in its run, then the steps ``above``."""
    step = (f"struct(array_join(slice({slots}, 1, int(place % {FANOUT})), '') as left, "
            f"array_join(slice({slots}, int(place % {FANOUT}) + 2, {FANOUT}), '') as right)")
    return F.expr(f"concat(array({step}), above)")


def with_paths(leaves: DataFrame, levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """Add to each leaf its ``path`` to the root of all, and the other columns of ``tops``.

    ``tops(tree, above, ...)`` has the steps that lead on from each tree's own root. Paths are
    handed down level by level, so a long path is written once per run and not per leaf.
    """
    extra = [c for c in tops.columns if c not in ("tree", "above")]
    lower, upper = [*reversed(levels), leaves], None
    for depth, nodes in enumerate(lower):
        own = nodes.columns if nodes is leaves else ["tree", "place", "slots"]
        alone = F.col("size") <= FANOUT ** (len(levels) - depth)
        found = nodes.where(alone).join(tops, "tree").select(*own, "above", *extra)
        if upper is not None:
            runs = upper.select("tree", F.col("place").alias("run"), F.col("slots").alias("siblings"),
                                "above", *extra)
            found = found.unionByName(
                nodes.where(~alone).withColumn("run", F.expr(f"place div {FANOUT}")).join(runs, ["tree", "run"])
                .select(*own, _path("siblings").alias("above"), *extra))
        upper = found if nodes is leaves else staged(found, "paths")
    return upper.withColumnRenamed("above", "path")


def dataset_manifest(docs: DataFrame, received_text: Column | None = None) -> DataFrame:
    """Hash ``docs(doc_id, text, lang, source, n_chars)`` to one root and check every row by it.

    ``received_text`` is the text as it arrived, an expression over the row; by default the text
    itself. Returns per row ``doc_id, leaf, subroot`` (its source's root)``, root, proof_sha256``
    (over all siblings on its way up)``, folded_root`` (what follows from the row as received and
    these siblings) and ``verified``, whether that is the root.

    Null fields have a mark of their own, unlike empty ones; a null source is a source. Rows
    without a ``doc_id`` have no place and take no part. Rows that share source and id share a
    leaf, the smallest hash of theirs; of these rows only equals of that leaf can be verified.
    Other columns are ignored, and an empty table gives no rows.
    """
    rows = docs.where("doc_id is not null").withColumns(
        {"doc_id": F.col("doc_id").cast("long"), "source": F.col("source").cast("string")})
    received = leaf_hash(text=received_text) if received_text is not None else F.lit(None).cast("string")
    hashed = staged(rows.select("doc_id", "source", leaf_hash().alias("hash"), received.alias("received")), "leaves")
    trees = numbered_sources(hashed).withColumnRenamed("source", "of")
    leaves = hashed.join(trees, F.col("source").eqNullSafe(F.col("of"))).drop("source", "of")
    leaves = staged(placed(leaves), "placed")
    levels = runs_by_level(leaves, "source")

    subroots = staged(
        tree_roots(leaves, levels).select(F.lit(0).alias("tree"), F.col("tree").alias("place"),
                                          F.col("root").alias("hash")), "subroots")
    subroots = subroots.withColumn("size", F.lit(subroots.count()))
    top_levels = runs_by_level(subroots, "top")
    root = tree_roots(subroots, top_levels).first()
    no_steps = F.expr("cast(array() as array<struct<left: string, right: string>>)")
    end = docs.sparkSession.range(1).select(F.col("id").alias("tree"), no_steps.alias("above"))
    tops = staged(with_paths(subroots, top_levels, end).select(
        F.col("place").alias("tree"), F.col("path").alias("above"), F.col("hash").alias("subroot")), "tops")

    fold = "aggregate(path, coalesce(received, hash), (h, s) -> sha2(concat(s.left, h, s.right), 256))"
    siblings = "array_join(transform(path, s -> concat(s.left, s.right)), '')"
    return with_paths(leaves, levels, tops).select(
        "doc_id", F.col("hash").alias("leaf"), "subroot", F.lit(root and root.root).alias("root"),
        F.expr(f"sha2({siblings}, 256)").alias("proof_sha256"), F.expr(fold).alias("folded_root")
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def audited_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The manifest of the whole ``documents`` table, checked against a damaged copy.

    In the copy, every fifth document by hashed id has lost its capitals A-Z.
    """
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    damaged = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    return dataset_manifest(docs, F.when(damaged, F.translate("text", letters, letters.lower()))
                            .otherwise(F.col("text")))
