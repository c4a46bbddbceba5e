"""Removing passages that earlier documents already have, by difference-cover anchors.

A passage is a window of 50 consecutive words. Hashing every window of every document would be
costly, so shorter windows are hashed at some positions only: those whose index modulo a period
lies in a difference cover. Wherever two documents share 50 words, some shift below the period
brings both to a covered position, so they also share an anchor there. Shared anchors are then
extended to the full windows around them, and only those are compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.staging import discard, selected, staged
from quayside.llm.words import run_hashes, text_slices, words_of

WINDOW_WORDS = 50
#: Every residue modulo PERIOD is a difference of two members of COVER.
PERIOD = 31
COVER = (1, 5, 11, 24, 25, 27)


def _anchors(words: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of a text's anchors, and their hashes; none if no window fits."""
    if len(words) < window:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    hashes = run_hashes(words, window - PERIOD + 1)
    at = np.flatnonzero(np.isin(np.arange(PERIOD), COVER)[np.arange(len(hashes)) % PERIOD])
    return at, hashes[at]


def _long_lists(rows: list[np.ndarray]) -> pa.Array:
    bounds = np.cumsum([0, *map(len, rows)], dtype=np.int32)
    flat = np.concatenate(rows) if rows else np.empty(0)
    return pa.ListArray.from_arrays(bounds, flat.astype(np.uint64).view(np.int64))


def _outline(window: int):
    def outline(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_slices(batch.column(1)):
                words = words_of(data, offsets)
                raw = data.tobytes()
                own = [words.hashes[a:b] for a, b in zip(words.bounds, words.bounds[1:])]
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(first, end - first),
                    pa.array(list(map(len, own)), pa.int64()),
                    pa.array([hashlib.sha256(b" ".join(raw[a:b].split())).digest()
                              for a, b in zip(offsets, offsets[1:])], pa.binary()),
                    _long_lists([np.unique(_anchors(w, window)[1]) for w in own]),
                ], names=["doc_id", "n_words", "content", "anchors"])

    return outline


def _extend(window: int):
    """All windows that hold a shared anchor: their start positions and hashes."""

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_slices(batch.column(1)):
                words, starts, found = words_of(data, offsets), [], []
                for row, (a, b) in enumerate(zip(words.bounds, words.bounds[1:]), first):
                    at, anchors = _anchors(words.hashes[a:b], window)
                    shared = batch.column(2)[row].values.to_numpy().view(np.uint64)
                    at = at[np.isin(anchors, shared)]
                    edges = np.zeros(b - a + 1, np.int64)
                    np.add.at(edges, np.maximum(at - PERIOD + 1, 0), 1)
                    np.add.at(edges, at + 1, -1)
                    hashes = run_hashes(words.hashes[a:b], window)
                    starts.append(np.flatnonzero(np.cumsum(edges)[:len(hashes)]))
                    found.append(hashes[starts[-1]])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, end - first), _long_lists(starts),
                     _long_lists(found)], names=["doc_id", "starts", "windows"])

    return extend


def _remove(window: int):
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            removed, kept = [], []
            for text, starts in zip(batch.column(1), batch.column(2)):
                words = np.array(text.as_py().encode().split(), object)
                edges = np.zeros(len(words) + 1, np.int64)
                at = starts.values.to_numpy()
                np.add.at(edges, at, 1)
                np.add.at(edges, at + window, -1)
                stay = np.cumsum(edges[:-1]) == 0
                removed.append(len(words) - int(stay.sum()))
                kept.append(b" ".join(words[stay]).decode())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                names=["doc_id", "n_removed", "kept_text"])

    return remove


def repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS) -> tuple[DataFrame, DataFrame]:
    """Find the words of ``docs(doc_id, text)`` covered by passages of earlier documents.

    A word goes when a window of ``window`` consecutive words around it also starts in a
    document with a smaller ``doc_id``. Words are compared as they are. Returns two tables:

    * ``doc_id, n_words, n_removed, content``: one row per document; ``content`` is the
      SHA-256 of the words that stay, joined by one blank;
    * ``doc_id, kept_text``: the text left of the documents that lose some of their words.

    Null and empty texts have no words and lose none. Documents with the same words as an
    earlier one lose all of them (if a window fits) without further search, however many
    there are. Rows without a ``doc_id`` take no part, a repeated row stays repeated, and other
    columns of ``docs`` are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")).where("doc_id is not null")
    outlines = staged(docs.mapInArrow(
        _outline(window), "doc_id long, n_words long, content binary, anchors array<long>"), "outlines")
    originals = staged(outlines.where(F.col("n_words") >= window).groupBy("content")
                       .agg(F.min("doc_id").alias("original")), "originals")

    anchors = (outlines.join(originals.select(F.col("original").alias("doc_id")), "doc_id", "left_semi")
               .select("doc_id", F.explode("anchors").alias("anchor")))
    shared = staged(anchors.groupBy("anchor").count().where("count > 1").select("anchor"), "anchors")
    marked = staged(anchors.join(shared, "anchor").groupBy("doc_id")
                    .agg(F.collect_list("anchor").alias("anchors")), "marked")
    outlined = outlines
    outlines = staged(outlined.select("doc_id", "n_words", "content"), "outlines")
    discard(outlined, shared)
    windows = staged(
        selected(docs, marked.select("doc_id")).join(marked, "doc_id").select("doc_id", "text", "anchors")
        .mapInArrow(_extend(window), "doc_id long, starts array<long>, windows array<long>")
        .select("doc_id", F.explode(F.arrays_zip("starts", "windows")).alias("w"))
        .select("doc_id", F.col("w.starts").alias("start"), F.col("w.windows").alias("hash")), "windows")
    earliest = staged(windows.groupBy("hash").agg(F.min("doc_id").alias("earliest"), F.max("doc_id").alias("latest"))
                      .where("earliest < latest").select("hash", "earliest"), "earliest")
    covered = staged(windows.join(earliest, "hash").where("earliest < doc_id").groupBy("doc_id")
                     .agg(F.collect_list("start").alias("starts")), "covered")
    discard(windows, earliest, marked)
    cut = staged(selected(docs, covered.select("doc_id")).join(covered, "doc_id")
                 .select("doc_id", "text", "starts")
                 .mapInArrow(_remove(window), "doc_id long, n_removed long, kept_text string"), "cut")

    changed = cut.select("doc_id", "n_removed", F.unhex(F.sha2(F.col("kept_text").cast("binary"), 256)).alias("kept")).dropDuplicates(["doc_id"])
    copy = F.col("original") < F.col("doc_id")
    nothing = F.unhex(F.sha2(F.lit("").cast("binary"), 256))
    report = (outlines.select("doc_id", "n_words", "content").join(originals, "content", "left")
              .join(changed, "doc_id", "left")
              .select("doc_id", "n_words",
                      F.when(copy, F.col("n_words")).otherwise(F.coalesce("n_removed", F.lit(0))).alias("n_removed"),
                      F.when(copy, nothing).otherwise(F.coalesce("kept", "content")).alias("content")))
    return report, cut.select("doc_id", "kept_text")


def document_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words removed from, and a digest of those kept in, each row of ``documents``."""
    report, _ = repeated_passages(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return report.select("doc_id", "n_words", "n_removed", F.lower(F.hex("content")).alias("kept_sha256"))
