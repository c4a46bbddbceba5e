"""Word and shingle hashing over whole Arrow text columns, vectorised with numpy.

A word is a maximal run of bytes other than blank, tab, line feed, vertical tab, form feed
and carriage return. Each word gets a 64-bit hash of its bytes, and each run of consecutive
words a 64-bit hash of its word hashes, so equal hashes stand for equal words and runs.
Texts are handled in slices of a few hundred thousand bytes: memory depends on the slice and
on the longest single text, never on the number of rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLANKS = b"\x09\x0a\x0b\x0c\x0d\x20"
SLICE_BYTES = 1 << 20

_rng = np.random.default_rng(20240607)
_ODD = np.uint64(0x9E3779B97F4A7C15)
_BASE = int(_rng.integers(1 << 62)) * 2 + 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_CODES = _rng.integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_IS_BLANK = np.zeros(256, bool)
_IS_BLANK[list(BLANKS)] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


class Words(NamedTuple):
    """The words of a slice of texts: hashes, and per text where its words begin."""

    hashes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit integers (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


_tables: dict[str, np.ndarray] = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_tables["up"]) < n:
        size = max(n, 2 * SLICE_BYTES)
        up, down = _powers(_BASE, size), _powers(_BASE_INVERSE, size)
        if size > 2 * SLICE_BYTES:  # of one very long text: not kept
            return up, down
        _tables.update(up=up, down=down)
    return _tables["up"], _tables["down"]


def text_slices(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """``(first row, end row, bytes, byte offsets)`` of consecutive rows; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:][:len(column) + 1]
    raw = column.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.empty(0, np.uint8)
    at = 0
    while at < len(column):
        end = int(np.searchsorted(offsets, offsets[at] + SLICE_BYTES, "right")) - 1
        end = min(max(end, at + 1), len(column))
        yield at, end, data[offsets[at]:offsets[end]], offsets[at:end + 1] - offsets[at]
        at = end


def words_of(data: np.ndarray, offsets: np.ndarray, lower: bool = False) -> Words:
    """Split a slice into words and hash each one (A-Z folded to a-z first if ``lower``)."""
    if lower:
        data = _LOWER[data]
    if not len(data):
        none = np.empty(0, np.int64)
        return Words(np.empty(0, np.uint64), np.zeros(len(offsets), np.int64), none, none, data)
    blank = _IS_BLANK[data]
    first = np.ones(len(data), bool)
    first[1:] = blank[:-1]
    first[offsets[:-1][offsets[:-1] < len(data)]] = True
    starts = np.flatnonzero(first & ~blank)
    last = np.ones(len(data), bool)
    last[:-1] = first[1:] | blank[1:]
    ends = np.flatnonzero(last & ~blank) + 1
    up, down = _power_tables(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * up[:len(data)], out=total[1:])
    hashes = mix((total[ends] - total[starts]) * down[starts])
    return Words(hashes, np.searchsorted(starts, offsets), starts, ends, data)


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` consecutive entries of ``words`` (none if fewer)."""
    n = len(words) - length + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    up, down = _power_tables(len(words) + 1)
    total = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * up[:len(words)], out=total[1:])
    return mix((total[length:] - total[:n]) * down[:n])


def shingles_of(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Shingle hashes of each text and their bounds per text, repeats included.

    A text with fewer words than ``size`` has one shingle, its whole word sequence; a text
    without words has none.
    """
    counts = np.diff(words.bounds)
    long = counts >= size
    per_text = np.where(long, counts - size + 1, np.minimum(counts, 1))
    bounds = np.concatenate([[0], np.cumsum(per_text)])
    owner = np.repeat(np.arange(len(counts)), per_text)
    at = np.arange(bounds[-1]) - bounds[owner] + words.bounds[owner]
    end = words.bounds[owner + 1]
    padded = np.concatenate([words.hashes, np.zeros(size, np.uint64)])
    total = np.zeros(len(at), np.uint64)
    for k in range(size):
        total = total * _ODD + np.where(at + k < end, padded[at + k], np.uint64(0))
    return mix(total), bounds
