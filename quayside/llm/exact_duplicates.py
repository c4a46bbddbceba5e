"""Exact duplicate documents, found with a cuckoo-filter index of text digests."""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.staging import staged

SLOTS = 4
MAX_MOVES = 200
#: Digests one task holds at a time; what is complete goes out when the index is full.
MAX_LIVE = 200_000
_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


class CuckooIndex:
    """A map from digests to values behind a cuckoo filter, with insertion and deletion.

    Each digest has a 16-bit fingerprint and two possible buckets of four slots. A fingerprint
    hit is verified against the whole digest stored in the same slot, so there are no false
    hits. When moving entries finds no free slot, the index doubles and every stored digest
    is inserted anew.
    """

    def __init__(self, buckets: int = 1 << 10):
        self._reset(buckets)

    def _reset(self, buckets: int) -> None:
        self._mask = buckets - 1
        self._prints = array("H", bytes(2 * SLOTS * buckets))
        self._stored: list[tuple[bytes, object] | None] = [None] * (SLOTS * buckets)
        self._size = 0

    def __len__(self) -> int:
        return self._size

    def _places(self, digest: bytes) -> tuple[int, int, int]:
        fingerprint = int.from_bytes(digest[8:10], "big") or 1
        bucket = int.from_bytes(digest[:8], "big") & self._mask
        return fingerprint, bucket, self._other(bucket, fingerprint)

    def _other(self, bucket: int, fingerprint: int) -> int:
        return bucket ^ (fingerprint * 0x5BD1E995 & self._mask)

    def _slot(self, digest: bytes) -> int:
        fingerprint, *buckets = self._places(digest)
        for bucket in buckets:
            for slot in range(SLOTS * bucket, SLOTS * bucket + SLOTS):
                if self._prints[slot] == fingerprint and self._stored[slot][0] == digest:
                    return slot
        return -1

    def get(self, digest: bytes):
        """The value stored for a live digest, or None."""
        slot = self._slot(digest)
        return None if slot < 0 else self._stored[slot][1]

    def delete(self, digest: bytes) -> None:
        """Remove a live digest; an unknown one is ignored."""
        slot = self._slot(digest)
        if slot >= 0:
            self._prints[slot], self._stored[slot] = 0, None
            self._size -= 1

    def insert(self, digest: bytes, value: object) -> None:
        """Store a digest that isn't live yet."""
        entry = (digest, value)
        fingerprint, bucket, other = self._places(digest)
        for move in range(MAX_MOVES):
            for place in (bucket, other):
                for slot in range(SLOTS * place, SLOTS * place + SLOTS):
                    if not self._prints[slot]:
                        self._prints[slot], self._stored[slot] = fingerprint, entry
                        self._size += 1
                        return
            slot = SLOTS * other + move % SLOTS
            self._prints[slot], fingerprint = fingerprint, self._prints[slot]
            self._stored[slot], entry = entry, self._stored[slot]
            bucket, other = other, self._other(other, fingerprint)
        live = [entry, *self.items()]
        self._reset(2 * (self._mask + 1))
        for stored in live:
            self.insert(*stored)

    def items(self) -> Iterator[tuple[bytes, object]]:
        return (entry for entry in self._stored if entry is not None)


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column(1).cast(pa.large_binary())
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(
            [hashlib.sha256((text.as_py() or b"").translate(_LOWER)).digest() for text in texts],
            pa.binary())], names=["doc_id", "digest"])


def _survivors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per digest seen: the live document (the largest id) and the copies counted.

    Rows of one digest either come together or may come out in several parts, so the index
    can be emptied whenever it is full, but for the digest at hand.
    """
    index = CuckooIndex()

    def emptied() -> pa.RecordBatch:
        rows = [(digest, *live) for digest, live in index.items()]
        columns = zip(*rows) if rows else ((), (), ())
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, (pa.binary(), pa.int64(), pa.int64()))],
            names=["digest", "keep_id", "group_size"])

    for batch in batches:
        for digest, doc, copies in zip(*(c.to_pylist() for c in batch.columns)):
            live = index.get(digest)
            if live is not None:
                index.delete(digest)
                doc, copies = max(doc, live[0]), copies + live[1]
            elif len(index) >= MAX_LIVE:
                yield emptied()
                index = CuckooIndex()
            index.insert(digest, (doc, copies))
    yield emptied()


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Group ``docs(doc_id, text)`` by equal text, ignoring the case of A-Z only.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256`` with one row per document: the
    largest ``doc_id`` of its group, the group's size, whether the document is the one that
    stays, and the SHA-256 of the normalised text. A null text counts as empty, and empty
    texts are equal. Rows without a ``doc_id`` take no part, a repeated row stays repeated, and
    other columns of ``docs`` are ignored.

    Each task first reduces its own rows through an index, so a text that fills a third of
    the table sends one row per task. A second pass over digest-sorted rows completes groups.
    """
    docs = (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .where("doc_id is not null"))
    digests = staged(docs.mapInArrow(_digest, "doc_id long, digest binary"), "digests")
    schema = "digest binary, keep_id long, group_size long"
    groups = staged(
        digests.select("digest", "doc_id", F.lit(1).cast("long")).mapInArrow(_survivors, schema)
        .repartition("digest").sortWithinPartitions("digest").mapInArrow(_survivors, schema),
        "groups")
    return digests.join(groups, "digest").select(
        "doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def document_exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact duplicate groups of the whole ``documents`` table."""
    return exact_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"))
