"""Near-duplicate documents: SuperMinHash signatures, banding, full verification, union-find.

Two documents are linked when the Jaccard similarity of their word shingle sets reaches the
threshold. Signatures only propose pairs; every link is confirmed on the full sets.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.llm.components import connected_components
from quayside.llm.staging import discard, selected, staged
from quayside.llm.words import mix, shingles_of, text_slices, words_of

SHINGLE_WORDS = 5
#: Chance that a pair exactly at the threshold shares no band.
MISS_RATE = 1e-4
_STEP = np.uint64(0x9E3779B97F4A7C15)


def super_minhash(items: np.ndarray, bounds: np.ndarray, slots: int) -> np.ndarray:
    """SuperMinHash signatures, one row of ``slots`` values per text.

    Every item draws its own permutation of the slots and offers, in the order of that
    permutation, the value ``rank + random fraction``; a slot keeps its smallest offer. Ranks
    are thus correlated across the slots of one item, which lowers the variance. A text is
    finished when no slot can still improve: after one or two ranks for long texts.
    """
    texts = len(bounds) - 1
    signature = np.full((texts, slots), np.uint64(2**64 - 1))
    flat = signature.reshape(-1)
    owner = np.repeat(np.arange(texts), np.diff(bounds))
    state, order = items.copy(), None
    for rank in range(slots):
        if not len(owner):
            break
        state += _STEP
        draw = mix(state)
        pick = rank + (mix(draw) % np.uint64(slots - rank)).astype(np.int64)
        rows = np.arange(len(owner))
        if rank == 0:
            slot = pick
        else:
            slot = order[rows, pick].astype(np.int64)
            order[rows, pick] = order[:, rank]
        offer = np.uint64(rank << 52) | (draw >> np.uint64(12))
        np.minimum.at(flat, owner * slots + slot, offer)
        open_text = signature.max(axis=1) >= np.uint64((rank + 1) << 52)
        live = open_text[owner]
        owner, state = owner[live], state[live]
        if rank == 0:
            order = np.tile(np.arange(slots, dtype=np.uint16), (len(owner), 1))
            order[np.arange(len(owner)), pick[live]] = 0
        elif not live.all():
            order = order[live]
    return signature


def band_plan(threshold: float) -> tuple[int, np.ndarray]:
    """Number of signature slots, and which slots make up each band.

    A band is long enough that about one pair in seven at the threshold agrees on it, and
    bands are many enough that such a pair misses all of them once in ``1 / MISS_RATE``.
    Several shuffles of the same slots are cut into bands.
    """
    rows = max(2, round(math.log(0.14) / math.log(threshold)))
    bands = math.ceil(math.log(MISS_RATE) / math.log(1 - threshold**rows))
    a_shuffle = math.ceil(bands / 3)
    slots, rng = a_shuffle * rows, np.random.default_rng(7)
    plan = np.concatenate([rng.permutation(slots).reshape(a_shuffle, rows) for _ in range(3)])
    return slots, plan[:bands]


def _sketcher(threshold: float, shingle_words: int):
    slots, plan = band_plan(threshold)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_slices(batch.column(1)):
                items, bounds = shingles_of(words_of(data, offsets, lower=True), shingle_words)
                signature = super_minhash(items, bounds, slots)
                keys = np.zeros((end - first, len(plan)), np.uint64)
                for k in range(plan.shape[1]):
                    keys = mix(keys * _STEP + signature[:, plan[:, k]])
                keys = mix(keys + np.arange(len(plan), dtype=np.uint64))
                sets = [np.unique(items[a:b]) for a, b in zip(bounds, bounds[1:])]
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(first, end - first),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest()
                              if len(s) else None for s in sets], pa.binary()),
                    pa.array([k if len(s) else [] for s, k in zip(sets, keys.view(np.int64))],
                             pa.list_(pa.int64())),
                ], names=["doc_id", "n_shingles", "content", "bands"])

    return sketch


def _confirmer(threshold: float, shingle_words: int):
    percent = round(threshold * 100)

    def shingle_sets(column: pa.Array) -> Iterator[np.ndarray]:
        for _, _, data, offsets in text_slices(column):
            items, bounds = shingles_of(words_of(data, offsets, lower=True), shingle_words)
            for a, b in zip(bounds, bounds[1:]):
                yield np.unique(items[a:b])

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for x, y in zip(shingle_sets(batch.column(2)), shingle_sets(batch.column(3))):
                common = len(np.intersect1d(x, y, assume_unique=True))
                linked.append(100 * common >= percent * (len(x) + len(y) - common) > 0)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1)], names=["a", "b"]).filter(pa.array(linked, pa.bool_()))

    return confirm


def near_duplicates(docs: DataFrame, threshold: float = 0.8,
                    shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Group ``docs(doc_id, text)`` into near-duplicate components.

    Returns ``doc_id, n_shingles, component_id, kept``: the size of the document's shingle
    set, the smallest ``doc_id`` reachable over links, and whether the document is that one.
    Words are lower-cased (A-Z) and split at ASCII blanks. A text with fewer words than a
    shingle has its whole word sequence as its one shingle; a null, empty or blank text has
    none and is linked with nothing. Rows without a ``doc_id`` take no part, a repeated row stays
    repeated, and other columns of ``docs`` are ignored.

    Documents with equal sets form one class, which only its smallest document represents.
    Within each band's bucket every representative is first compared with the member that
    shares most buckets with others; union-find then joins what is linked. Documents of buckets
    that are still apart are compared where one of their rarest shingles is the same, which
    every link needs. No bucket is capped.
    """
    docs = (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .where("doc_id is not null"))
    sketches = staged(docs.mapInArrow(
        _sketcher(threshold, shingle_words),
        "doc_id long, n_shingles long, content binary, bands array<long>"), "sketches")
    classes = staged(sketches.where("content is not null").groupBy("content")
                     .agg(F.min("doc_id").alias("doc")), "classes")

    heads = staged(sketches.join(classes.select(F.col("doc").alias("doc_id")), "doc_id", "left_semi")
                   .select(F.col("doc_id").alias("doc"), "bands"), "heads")
    sketched = sketches
    sketches = staged(sketched.select("doc_id", "n_shingles", "content"), "sketches")
    discard(sketched)
    entries = heads.select("doc", F.explode("bands").alias("bucket"))
    shared = staged(entries.groupBy("bucket").count().where("count > 1"), "buckets")
    members = staged(entries.join(shared, "bucket"), "members")
    discard(heads, shared)

    reach = members.groupBy("doc").agg(F.sum("count").alias("reach"))
    hubs = staged(members.join(reach, "doc").groupBy("bucket")
                  .agg(F.max(F.struct("reach", (-F.col("doc")).alias("doc"))).alias("top"))
                  .select("bucket", (-F.col("top.doc")).alias("hub")), "hubs")
    tried = staged(members.join(hubs, "bucket").where("doc <> hub")
                   .select(F.col("hub").alias("a"), F.col("doc").alias("b")).distinct(), "pairs")
    texts = staged(selected(docs, members.select(F.col("doc").alias("doc_id")).distinct()), "texts")
    links = staged(_confirmed(tried, texts, threshold, shingle_words), "confirmed")

    sets = staged(connected_components(links), "components")
    labelled = staged(
        members.join(sets.withColumnRenamed("node", "doc"), "doc", "left")
        .select("bucket", "doc", F.coalesce("component", "doc").alias("label")), "labelled")
    apart = (labelled.groupBy("bucket").agg(F.min("label").alias("x"), F.max("label").alias("y"))
             .where("x <> y").select("bucket"))
    rest = staged(labelled.join(staged(apart, "apart"), "bucket", "left_semi")
                  .select("doc", "label").distinct(), "rest")
    pairs = prefix_pairs(rest, texts, threshold, shingle_words)
    late = staged(_confirmed(pairs, texts, threshold, shingle_words), "confirmed")
    if not late.isEmpty():
        sets = connected_components(links.unionAll(late))

    groups = staged(classes.join(sets.withColumnRenamed("node", "doc"), "doc", "left")
                    .select("content", F.coalesce("component", "doc").alias("component")), "groups")
    component = F.coalesce("component", "doc_id")
    return (sketches.select("doc_id", "n_shingles", "content").join(groups, "content", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"),
                    (component == F.col("doc_id")).alias("kept")))


def prefix_pairs(nodes: DataFrame, texts: DataFrame, threshold: float,
                 shingle_words: int) -> DataFrame:
    """Pairs ``(a, b)`` of ``nodes(doc, label)`` with different labels that may be linked.

    With all shingles in one order from rare to frequent, the first one that two linked sets
    share has at least their whole overlap from there on in both. Pairs thus meet at their
    rare shingles only, and what a large group of variants has in common pairs none of them.
    """
    percent = round(threshold * 100)

    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_slices(batch.column(2)):
                items, bounds = shingles_of(words_of(data, offsets, lower=True), shingle_words)
                sets = [np.unique(items[a:b]).view(np.int64) for a, b in zip(bounds, bounds[1:])]
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(first, end - first),
                    batch.column(1).slice(first, end - first),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array(sets, pa.list_(pa.int64()))], names=["doc", "label", "size", "shingles"])

    sets = staged(
        nodes.join(texts.withColumnRenamed("doc_id", "doc"), "doc").select("doc", "label", "text")
        .mapInArrow(shingles, "doc long, label long, size long, shingles array<long>"), "sets")
    entries = sets.select("doc", "label", "size", F.explode("shingles").alias("shingle"))
    shared = staged(entries.groupBy("shingle").count().where("count > 1"), "shared")
    from_last = Window.partitionBy("doc").orderBy(F.desc("count"), "shingle")
    prefixes = staged(entries.join(shared, "shingle").withColumn("left", F.row_number().over(from_last))
                      .where(f"100 * left >= {percent} * size").drop("count"), "prefixes")
    shorter = prefixes.where(f"{100 + percent} * left >= {2 * percent} * size").alias("s")
    return (shorter.join(prefixes.alias("l"), F.expr(
                "s.shingle = l.shingle and s.label <> l.label and (s.size, s.doc) < (l.size, l.doc) "
                f"and {100 + percent} * least(s.left, l.left) >= {percent} * (s.size + l.size)"))
            .select(F.col("s.doc").alias("a"), F.col("l.doc").alias("b")).distinct())


def _confirmed(pairs: DataFrame, texts: DataFrame, threshold: float,
               shingle_words: int) -> DataFrame:
    side = lambda c: texts.select(F.col("doc_id").alias(c), F.col("text").alias(f"text_{c}"))
    return (pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "text_a", "text_b")
            .mapInArrow(_confirmer(threshold, shingle_words), "a long, b long"))


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table at a similarity of 0.85."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"), threshold=0.85)
