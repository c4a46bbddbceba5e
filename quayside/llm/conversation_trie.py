"""The prefix tree of conversations that share heads, without writing out the joined texts.

A conversation may begin with turns of another one, as regenerated or forked chats do. Turns
are stored once under a content address. A prefix has a fingerprint from a monoid: composing
the fingerprints of two runs of turns gives that of the joined run. The fingerprints of the
borrowed head and of the own rest are therefore combined as numbers, for every prefix.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.llm.staging import discard, staged

PRIME = (1 << 31) - 1
#: Numbers per fingerprint, each below ``PRIME`` and with a base of its own.
LANES = 4
#: Nodes of one chain that a task sums up at once.
CHAIN_BLOCK = 4096
#: Conversation ids joined to one piece of text before a node's ids are hashed in order.
ID_CHUNK = 8192
KEY = ["depth", "mark_a", "mark_b"]
_MARKED = "mark_a long, mark_b long, ref_a long, ref_b long, size long"


class PrefixMonoid:
    """Fingerprints of turn sequences: pairs of a length and of ``LANES`` polynomial sums.

    The turn at position ``i`` adds ``turn * base ** i``, so the run ``y`` after a run ``x`` of
    length ``n`` contributes ``y * base ** n``, whatever the turns are.
    """

    def __init__(self, seed: int, lanes: int = LANES):
        drawn = np.random.default_rng(seed).integers(1 << 20, PRIME - 1, LANES)
        self._bases = np.where(np.arange(LANES) < lanes, drawn, 0)

    def shifted(self, sums: np.ndarray, by: np.ndarray) -> np.ndarray:
        """``sums`` moved ``by`` positions each, which may be negative."""
        by, power = by[:, None] % (PRIME - 1), self._bases[None, :]
        while by.any():
            sums = np.where(by & 1, sums * power % PRIME, sums)
            by, power = by >> 1, power * power % PRIME
        return sums

    def terms(self, refs: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """What turns with the given addresses add at the given positions (from 1)."""
        halves = np.stack([refs >> 32 & 0x7FFFFFFF, refs & 0x7FFFFFFF], axis=2)
        return self.shifted(halves.reshape(-1, LANES) % PRIME, positions)

    @staticmethod
    def packed(sums: np.ndarray) -> list[np.ndarray]:
        return [sums[:, 0] << 31 | sums[:, 1], sums[:, 2] << 31 | sums[:, 3]]

    @staticmethod
    def unpacked(*marks: np.ndarray) -> np.ndarray:
        return np.stack([part for m in marks for part in (m >> 31, m & PRIME)], axis=1)


def _columns(batch: pa.RecordBatch, *names: str) -> list[np.ndarray]:
    return [batch.column(name).to_numpy(zero_copy_only=False) for name in names]


def _batch(**columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({name: pa.array(c) for name, c in columns.items()})


def _addressed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace role and text by a content address (128 bits of SHA-256) and the text's size."""
    for batch in batches:
        roles, texts = (batch.column(name).to_pylist() for name in ("role", "text"))
        digests = b"".join(hashlib.sha256(b"%d:%b%b" % (len(role), role, text)).digest()[:16]
                           for role, text in zip(roles, texts))
        refs = np.frombuffer(digests, np.int64).reshape(-1, 2)
        yield pa.RecordBatch.from_arrays(
            [batch.column("conv_id"), batch.column("turn"), pa.array(refs[:, 0]), pa.array(refs[:, 1]),
             pa.array([len(text) for text in texts], pa.int64())],
            names=["conv_id", "turn", "ref_a", "ref_b", "size"])


def _scan(monoid: PrefixMonoid) -> Callable:
    """Number the turns of sorted conversations and fingerprint each prefix, within one task.

    A last row, marked ``closing``, tells how far the task's last conversation came.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        conv, length, sums = None, 0, np.zeros(LANES, np.int64)
        for batch in batches:
            if not batch.num_rows:
                continue
            ids, ref_a, ref_b, size = _columns(batch, "conv_id", "ref_a", "ref_b", "size")
            starts = np.flatnonzero(np.concatenate([[True], ids[1:] != ids[:-1]]))
            run = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(ids))))
            at = np.arange(len(ids)) - starts[run] + 1
            goes_on = conv == ids[0]
            if goes_on:
                at[run == 0] += length
            total = np.cumsum(monoid.terms(np.stack([ref_a, ref_b], axis=1), at), axis=0)
            before = np.concatenate([np.zeros((1, LANES), np.int64), total])[starts]
            if goes_on:
                before[0] -= sums
            total = (total - before[run]) % PRIME
            conv, length, sums = ids[-1], at[-1], total[-1]
            mark_a, mark_b = monoid.packed(total)
            yield _batch(conv_id=ids, position=at, mark_a=mark_a, mark_b=mark_b, ref_a=ref_a, ref_b=ref_b,
                         size=size, part=np.full(len(ids), part), closing=np.zeros(len(ids), bool))
        if conv is not None:
            (mark_a,), (mark_b,) = monoid.packed(sums[None, :])
            yield _batch(conv_id=[int(conv)], position=[int(length)], mark_a=[int(mark_a)],
                         mark_b=[int(mark_b)], ref_a=[0], ref_b=[0], size=[0], part=[part], closing=[True])
    return scan


def _prefixes(turns: DataFrame, monoid: PrefixMonoid) -> DataFrame:
    """Every turn's position in its conversation and the fingerprint of the turns up to it.

    Turns are dealt by ranges, so that one long conversation spreads over many tasks. What a
    task's first conversation has from earlier tasks is composed afterwards: one row per task.
    """
    order = ["conv_id", "turn", "ref_a", "ref_b"]
    scanned = staged(
        turns.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
            _scan(monoid), f"conv_id long, position long, {_MARKED}, part long, closing boolean"), "scan")
    carried, last = {}, None
    for row in scanned.where("closing").orderBy("part").collect():
        length, sums = row.position, monoid.unpacked(*np.array([[row.mark_a], [row.mark_b]]))
        if last is not None:
            carried[row.part] = last
            if last[0] == row.conv_id:
                sums = (last[2] + monoid.shifted(sums, np.array([last[1]]))) % PRIME
                length += last[1]
        last = row.conv_id, length, sums

    def go_on(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, at, mark_a, mark_b, part = _columns(batch, "conv_id", "position", "mark_a", "mark_b", "part")
            sums, at = monoid.unpacked(mark_a, mark_b), at.copy()
            for p in np.unique(part):
                conv, length, before = carried.get(int(p), (None, 0, None))
                mine = np.flatnonzero((part == p) & (ids == conv)) if before is not None else []
                if len(mine):
                    sums[mine] = (before + monoid.shifted(sums[mine], np.full(len(mine), length))) % PRIME
                    at[mine] += length
            mark_a, mark_b = monoid.packed(sums)
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), pa.array(at), pa.array(mark_a), pa.array(mark_b),
                 *(batch.column(name) for name in ("ref_a", "ref_b", "size"))],
                names=["conv_id", "position", "mark_a", "mark_b", "ref_a", "ref_b", "size"])

    return scanned.where("not closing").mapInArrow(go_on, f"conv_id long, position long, {_MARKED}")


def _spliced(monoid: PrefixMonoid) -> Callable:
    """Fingerprints of rebuilt prefixes: the head's, then the own turns after the cut."""
    def splice(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, cut, joint = (monoid.unpacked(*_columns(batch, f"{name}_a", f"{name}_b"))
                               for name in ("mark", "cut", "joint"))
            moved, = _columns(batch, "moved")
            mark_a, mark_b = monoid.packed((joint + monoid.shifted((own - cut) % PRIME, moved)) % PRIME)
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), batch.column("depth"), pa.array(mark_a), pa.array(mark_b),
                 *(batch.column(name) for name in ("ref_a", "ref_b", "size", "last"))],
                names=["conv_id", *KEY, "ref_a", "ref_b", "size", "last"])
    return splice


def _paths(turns: DataFrame, base: Column, n_head: Column, monoid: PrefixMonoid) -> DataFrame:
    """One row per rebuilt conversation and depth, from 0: fingerprint, last turn, whether it ends."""
    prefixes = _prefixes(turns, monoid)
    at_cut = lambda mark: F.coalesce(F.max(F.when(F.col("position") == n_head, F.col(mark))), F.lit(0))
    convs = staged(prefixes.groupBy("conv_id").agg(
        F.max("position").alias("own"), at_cut("mark_a").alias("cut_a"), at_cut("mark_b").alias("cut_b"))
        .withColumns({"base": base.cast("long"), "n_head": n_head.cast("long")}), "conversations")
    bases = convs.select(F.col("conv_id").alias("base"), F.col("own").alias("base_length"))
    forks = staged(convs.join(bases, "base", "left").select(
        "*", F.least("n_head", F.coalesce("base_length", F.lit(0))).alias("head"),
        (F.col("own") <= F.col("n_head")).alias("only_head")), "forks")
    path = ["conv_id", *KEY, "ref_a", "ref_b", "size", "last"]
    heads = staged(
        forks.where("head > 0").select("conv_id", "base", "head", "only_head")
        .join(prefixes.withColumnRenamed("conv_id", "base"), "base").where("position <= head")
        .withColumns({"depth": F.col("position"), "at_joint": F.expr("position = head"),
                      "last": F.expr("only_head and position = head")}).select(*path, "at_joint"), "heads")
    joints = heads.where("at_joint").select("conv_id", F.col("mark_a").alias("joint_a"),
                                            F.col("mark_b").alias("joint_b"))
    tails = (prefixes.where(F.col("position") > n_head)
             .join(forks.join(joints, "conv_id", "left").fillna(0, ["joint_a", "joint_b"]), "conv_id")
             .withColumns({"moved": F.expr("head - n_head"), "depth": F.expr("position + head - n_head"),
                           "last": F.expr("position = own")})
             .mapInArrow(_spliced(monoid), f"conv_id long, depth long, {_MARKED}, last boolean"))
    zero = F.lit(0).cast("long")
    roots = forks.select("conv_id", *[zero.alias(c) for c in path[1:-1]],
                         F.expr("only_head and head = 0").alias("last"))
    paths = staged(heads.select(*path).unionByName(tails).unionByName(roots), "paths")
    discard(convs, forks, heads)
    return paths


def _id_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the sorted conversation ids of each node to texts of ``ID_CHUNK`` ids at most."""
    for batch in batches:
        columns = _columns(batch, *KEY, "conv_id")
        if not batch.num_rows:
            continue
        new = np.any([c[1:] != c[:-1] for c in columns[:3]], axis=0)
        starts = np.concatenate([[0], np.flatnonzero(new) + 1, [batch.num_rows]])
        starts = np.unique(np.concatenate([np.arange(a, b, ID_CHUNK) for a, b in zip(starts, starts[1:])]))
        ids = columns[3].tolist()
        texts = [",".join(map(str, ids[a:b])) for a, b in zip(starts, [*starts[1:], len(ids)])]
        yield _batch(**{name: c[starts] for name, c in zip([*KEY, "first_id"], columns)}, ids=texts)


def _hashed_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's chunks in order; only the running hash is held."""
    at, running = None, None
    for batch in batches:
        done = []
        for *key, ids in zip(*(batch.column(name).to_pylist() for name in (*KEY, "ids"))):
            if key == at:
                running.update(b"," + ids.encode())
                continue
            if at is not None:
                done.append((*at, running.hexdigest()))
            at, running = key, hashlib.sha256(ids.encode())
        if done:
            yield _batch(**dict(zip([*KEY, "ends_sha256"], map(list, zip(*done)))))
    if at is not None:
        yield _batch(**dict(zip([*KEY, "ends_sha256"], [[value] for value in (*at, running.hexdigest())])))


def _ends(paths: DataFrame) -> DataFrame:
    """Per node at which conversations end: the hash of their ids, ascending, joined by commas.

    Ids come in order over ranges, so that tasks join even one node's ids to chunks together;
    hashing a node's chunks one after the other is all that the hash leaves to a single task.
    """
    order = [*KEY, "conv_id"]
    ended = paths.where("last").select(*order)
    chunks = ended.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        _id_chunks, "depth long, mark_a long, mark_b long, first_id long, ids string")
    return (chunks.repartition(*KEY).sortWithinPartitions(*KEY, "first_id")
            .mapInArrow(_hashed_ids, "depth long, mark_a long, mark_b long, ends_sha256 string"))


def conversation_trie(turns: DataFrame, base: str, n_head: str, lanes: int = LANES) -> DataFrame:
    """The prefix tree of all rebuilt conversations of ``turns(conv_id, turn, role, text)``.

    A conversation is rebuilt as the first ``n_head`` turns of conversation ``base`` (fewer if
    it has fewer, none if it is absent), then its own turns after its first ``n_head``. Both are
    SQL expressions over ``conv_id``. Every distinct sequence of first turns is a node; the root has
    none. Returns per node: ``conv_id`` (the smallest conversation through it), ``depth``,
    ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves`` and ``saved_tokens`` (bytes of
    turns that other conversations repeat) of its subtree, and ``ends_sha256``, the hash of the
    ids of the conversations that end there.

    A null role or text is empty. A null turn number comes first; rows with equal numbers, also
    repeated rows, are turns of their own in the order of their content addresses. Rows without
    a ``conv_id`` take no part, and other columns are ignored. No turns give no nodes.

    Prefixes with equal fingerprints are equal: each node's last turns are compared by address,
    so by induction all turns are. On a mismatch the tree is built again from another seed.
    ``lanes`` below its default makes fingerprints weaker, for tests.

    Every conversation owns the nodes of which it is the smallest member: a chain from some depth
    to its end. Subtree sums are chain sums, added to the nodes above each chain in one join, so
    the number of steps doesn't depend on the depth.
    """
    text = lambda c: F.coalesce(F.col(c).cast("string"), F.lit("")).cast("binary").alias(c)
    stored = staged(
        turns.where("conv_id is not null")
        .select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), text("role"), text("text"))
        .mapInArrow(_addressed, "conv_id long, turn long, ref_a long, ref_b long, size long"), "turns")
    seed = 1
    while True:
        monoid = PrefixMonoid(seed, lanes)
        paths = _paths(stored, F.expr(base), F.expr(n_head), monoid)
        nodes = staged(
            paths.groupBy(*KEY).agg(
                F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id"),
                F.expr("(count(*) - 1) * max(size)").alias("saved"),
                F.expr("min(int(last))").cast("long").alias("leaves"),
                F.expr("min(ref_a) <> max(ref_a) or min(ref_b) <> max(ref_b)").alias("mixed"))
            .withColumn("block", F.expr(f"depth div {CHAIN_BLOCK}")), "nodes")
        if nodes.where("mixed").isEmpty():
            break
        discard(paths, nodes)
        seed, lanes = seed + 1, LANES

    chains = staged(nodes.groupBy("conv_id").agg(
        F.min("depth").alias("top"), F.max("depth").alias("bottom"),
        F.sum("leaves").alias("chain_leaves"), F.sum("saved").alias("chain_saved")), "chains")
    above = staged(paths.select("conv_id", *KEY).join(chains, "conv_id").where("depth < top"), "above")
    gained = above.groupBy(*KEY).agg(
        F.sum("chain_leaves").alias("more_leaves"), F.sum("chain_saved").alias("more_saved"),
        F.expr("count_if(depth = top - 1)").alias("branches"))
    parents = (above.where("depth = top - 1").select(*KEY, F.col("conv_id").alias("child"))
               .join(nodes.select(*KEY, F.col("conv_id").alias("parent")), KEY)
               .select(F.col("child").alias("conv_id"), "parent"))

    downwards = Window.partitionBy("conv_id", "block").orderBy(F.desc("depth"))
    deeper = (nodes.where(F.col("block") > 0).groupBy("conv_id", (F.col("block") - 1).alias("block"))
              .agg(F.sum("saved").alias("block_saved"))
              .select("conv_id", "block", F.sum("block_saved").over(
                  Window.partitionBy("conv_id").orderBy(F.desc("block"))).alias("deeper_saved")))
    return (
        nodes.withColumn("own_saved", F.sum("saved").over(downwards))
        .join(deeper, ["conv_id", "block"], "left")
        .join(chains.join(parents, "conv_id", "left"), "conv_id")
        .join(gained, KEY, "left").join(_ends(paths), KEY, "left")
        .fillna(0, ["deeper_saved", "more_leaves", "more_saved", "branches"])
        .select("conv_id", "depth",
                F.expr("case when depth > top then conv_id else parent end").alias("parent_conv_id"),
                "n_convs", F.expr("branches + if(depth < bottom, 1, 0)").alias("n_children"),
                F.expr("chain_leaves + more_leaves").alias("n_leaves"),
                F.expr("own_saved + deeper_saved + more_saved").alias("saved_tokens"),
                F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))


def forked_conversations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The prefix tree of the whole ``conversations`` table.

    Conversations come in families of five. Each takes its first 0 to 8 turns, by hashed id,
    from the first of its family.
    """
    return conversation_trie(spark.read.parquet(f"{tables_dir}/conversations.parquet"),
                             base="conv_id - conv_id % 5",
                             n_head="crc32(cast(string(conv_id) as binary)) % 9")
