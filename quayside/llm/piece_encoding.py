"""Subword encoding and decoding with a SentencePiece merge-type (BPE) vocabulary.

The encoding is exact: the ids are those that merging the best-scored neighbours would give.
Instead of replaying all merges, pieces are matched from left to right and a piece is accepted
after another only if merging the two texts afresh gives back just these two pieces.
"""

from __future__ import annotations

import os
import re
import string
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SPACE = "▁"
UNKNOWN_TEXT = " ⁇ "
#: Encoded chunks, and pairs of pieces, that a worker remembers before it starts over.
MAX_REMEMBERED = 200_000
SLICE_CHARS = 1 << 20


class Vocabulary(NamedTuple):
    """Pieces with their scores; kinds are ``n``ormal, ``b``yte, ``c``ontrol, ``u``nknown."""

    pieces: tuple[str, ...]
    scores: tuple[float, ...]
    kinds: str


def read_vocabulary(model_path: str) -> Vocabulary:
    """The vocabulary of a merge-type model with byte fallback and no text normalisation."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    ids = range(model.vocab_size())
    kind = lambda i: ("b" if model.is_byte(i) else "c" if model.is_control(i)
                      else "u" if model.is_unknown(i) else "n")
    return Vocabulary(tuple(map(model.id_to_piece, ids)), tuple(map(model.get_score, ids)),
                      "".join(map(kind, ids)))


class PieceEncoder:
    """Encodes and decodes texts; remembers the ids of chunks it has met."""

    def __init__(self, vocabulary: Vocabulary):
        rows = list(zip(vocabulary.pieces, vocabulary.scores, vocabulary.kinds))
        self._ids = {p.replace(SPACE, " "): i for i, (p, _, k) in enumerate(rows) if k == "n"}
        self._scores = {p.replace(SPACE, " "): s for p, s, k in rows if k == "n"}
        self._bytes = {int(p[1:-1], 16): i for i, (p, _, k) in enumerate(rows) if k == "b"}
        self._texts = [
            bytes([int(p[1:-1], 16)]) if k == "b" else b"" if k == "c"
            else UNKNOWN_TEXT.encode() if k == "u" else p.replace(SPACE, " ").encode()
            for p, _, k in rows]
        self._alphabet = {c for piece in self._ids for c in piece}
        self._matches = ahocorasick.Automaton()
        for piece in self._ids:
            self._matches.add_word(piece, piece)
        self._matches.make_automaton()
        self._shorter = {piece: next((piece[:n] for n in range(len(piece) - 1, 0, -1)
                                      if piece[:n] in self._ids), "") for piece in self._ids}
        self._chunks = re.compile(self._chunk_pattern()).findall
        self._remembered: dict[str, tuple[int, ...]] = {}
        self._pairs: dict[tuple[str, str], bool] = {}

    def _chunk_pattern(self) -> str:
        """A pattern that cuts texts only where no piece reaches across.

        That is before a blank, around a line feed, and between a letter and a punctuation
        mark that no piece has after a letter. Words then recur whatever follows them.
        """
        inner = {pair for piece in self._ids for pair in zip(piece, piece[1:])}
        if any("\n" in pair or pair[1] == " " != pair[0] for pair in inner):
            return "(?s).+"
        after_letters = {b for a, b in inner if a.isalpha()}
        marks = re.escape("".join(sorted(set(string.punctuation) - after_letters)))
        word = rf" *[^\W\d_]+(?=[{marks}])|" if marks else ""
        return word + r" *[^ \n]+| +|\n"

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text, without begin or end ids."""
        if not text:
            return np.empty(0, np.int32)
        chunks = self._chunks(" " + text.replace(SPACE, " "))
        known = self._remembered
        for chunk in set(chunks).difference(known):
            known[chunk] = tuple(self._encode_chunk(chunk))
        ids = np.fromiter(chain.from_iterable(map(known.__getitem__, chunks)), np.int32)
        if len(known) > MAX_REMEMBERED:
            known.clear()
        if len(self._pairs) > MAX_REMEMBERED:
            self._pairs.clear()
        return ids

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids; the blank put before the first word on encoding goes again."""
        text = b"".join(map(self._texts.__getitem__, ids.tolist())).decode("utf-8", "replace")
        return text[1:] if len(ids) and self._texts[ids[0]][:1] == b" " else text

    def _encode_chunk(self, chunk: str) -> Iterator[int]:
        if self._alphabet.issuperset(chunk):
            yield from map(self._ids.__getitem__, self._split(chunk))
            return
        known = ""
        for char in chunk:
            if char in self._alphabet:
                known += char
                continue
            yield from map(self._ids.__getitem__, self._split(known))
            known = ""
            yield from map(self._bytes.__getitem__, char.encode())
        yield from map(self._ids.__getitem__, self._split(known))

    def _split(self, text: str) -> list[str]:
        """Longest piece first, backtracking where no piece fits after the last one.

        The pieces up to a position are the encoding of the text before it, which is unique:
        a position that failed once always fails.
        """
        longest = [""] * (len(text) + 1)
        for last, piece in self._matches.iter(text):
            longest[last + 1 - len(piece)] = piece
        failed = bytearray(len(text) + 1)
        pieces, known = [""], self._pairs
        at, piece = 0, longest[0]
        while at < len(text):
            before = pieces[-1]
            while piece:
                end = at + len(piece)
                if not failed[end]:
                    fits = known.get((before, piece))
                    if fits or fits is None and self._fits(before, piece):
                        pieces.append(piece)
                        at, piece = end, longest[end]
                        break
                piece = self._shorter[piece]
            else:
                failed[at] = 1
                at -= len(before)
                piece = self._shorter[pieces.pop()]
        return pieces[1:]

    def _fits(self, before: str, piece: str) -> bool:
        pair = before, piece
        if pair not in self._pairs:
            self._pairs[pair] = self._merged(before + piece) == [p for p in pair if p]
        return self._pairs[pair]

    def _merged(self, text: str) -> list[str]:
        """Merge the neighbours that make the best-scored piece, leftmost first, to the end."""
        parts = list(text)
        while True:
            best = max(((self._scores[a + b], -i) for i, (a, b) in enumerate(zip(parts, parts[1:]))
                        if a + b in self._scores), default=None)
            if best is None:
                return parts
            i = -best[1]
            parts[i:i + 2] = [parts[i] + parts[i + 1]]


@lru_cache(maxsize=2)
def encoder_for(vocabulary: Vocabulary) -> PieceEncoder:
    """One encoder per worker process and vocabulary, shared by its tasks."""
    return PieceEncoder(vocabulary)


def encode_texts(docs: DataFrame, model_path: str) -> DataFrame:
    """Encode and decode the whole ``text`` of every row of ``docs``.

    Returns the row's columns but ``text``, then ``ids array<int>`` and ``decoded string``, which
    take the place of columns of the same name.
    A null or empty text has no ids and decodes to the empty text.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(read_vocabulary(model_path))
    others = [F.col(f"`{c}`") for c in docs.columns if c not in ("text", "ids", "decoded")]
    rows = docs.select(F.struct(*others).alias("row"), F.col("text").cast("string"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_for(vocabulary.value)
        for batch in batches:
            first, size, found, decoded = 0, 0, [], []
            for at in range(batch.num_rows):
                text = batch.column(1)[at].as_py() or ""
                found.append(encoder.encode(text))
                decoded.append(encoder.decode(found[-1]))
                size += len(text)
                if size >= SLICE_CHARS or at + 1 == batch.num_rows:
                    bounds = np.cumsum([0, *map(len, found)], dtype=np.int32)
                    yield pa.RecordBatch.from_arrays([
                        batch.column(0).slice(first, at + 1 - first),
                        pa.ListArray.from_arrays(bounds, np.concatenate(found)),
                        pa.array(decoded, pa.string())], names=["row", "ids", "decoded"])
                    first, size, found, decoded = at + 1, 0, [], []

    schema = f"row {rows.schema['row'].dataType.simpleString()}, ids array<int>, decoded string"
    return rows.mapInArrow(encode, schema).select("row.*", "ids", "decoded")


def document_pieces(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Token counts and digests of ids and decoded text, for the whole ``documents`` table."""
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    listed = F.array_join(F.col("ids").cast("array<string>"), ",")
    return encode_texts(docs, path).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(listed.cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
