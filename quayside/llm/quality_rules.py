"""Document quality from a sparse ensemble of rules over text statistics.

Small trees are grown on labelled rows, every path from a root becomes a conjunction of
threshold tests, a lasso logistic regression keeps the few rules that matter, and these are
compiled to one Spark column expression.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.staging import staged
from quayside.llm.words import text_slices, words_of

ACCEPT_SCORE = 0.3
#: Labelled rows that a model is fitted on, at most: those of smallest hashed id.
MAX_LABELLED = 20_000
TREES, DEPTH, TREE_ROWS, LASSO = 24, 3, 4000, 2e-3
STATISTICS = ("log_words", "word_length", "distinct_words", "repeated_words", "capitals",
              "digits", "marks", "marked_words", "bare_marks", "wide_chars", "line_words")


class Rule(NamedTuple):
    """A conjunction of ``(statistic, is_above, threshold)`` tests, and its weight."""

    tests: tuple[tuple[str, bool, float], ...]
    weight: float


class RuleModel(NamedTuple):
    intercept: float
    rules: tuple[Rule, ...]


def _class_of_bytes(chars: str) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(chars.encode())] = True
    return table


_CAPITAL = _class_of_bytes("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_DIGIT = _class_of_bytes("0123456789")
_LETTER = _class_of_bytes("abcdefghijklmnopqrstuvwxyz") | _CAPITAL | (np.arange(256) >= 128)
_SENTENCE_MARK = _class_of_bytes(".,;:?!'\")")
_BLANK = _class_of_bytes(" \t\n\r\v\f")


def text_statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Statistics of whole texts; shares are 0 for a text without words."""
    for batch in batches:
        for first, end, data, offsets in text_slices(batch.column(1)):
            words = words_of(data, offsets)

            def count(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
                total = np.concatenate([[0], np.cumsum(flags)])
                return (total[bounds[1:]] - total[bounds[:-1]]).astype(float)

            n = np.diff(words.bounds).astype(float)
            per_word, per_char = np.maximum(n, 1), np.maximum(np.diff(offsets), 1)
            same = np.zeros(len(words.hashes), bool)
            same[1:] = words.hashes[1:] == words.hashes[:-1]
            same[words.bounds[:-1][words.bounds[:-1] < len(same)]] = False
            letters = np.concatenate([[0], np.cumsum(_LETTER[data])])
            no_letter = letters[words.ends] == letters[words.starts]
            last = data[words.ends - 1]
            odd_end = ~(_LETTER | _DIGIT | _SENTENCE_MARK)[last]
            after_mark = _SENTENCE_MARK[last] & _SENTENCE_MARK[data[np.maximum(words.ends - 2, 0)]]
            distinct = [len(np.unique(words.hashes[a:b])) for a, b in zip(words.bounds, words.bounds[1:])]
            columns = [
                np.log1p(n),
                count(~_BLANK[data], offsets) / per_word,
                np.array(distinct) / np.sqrt(per_word),
                count(same, words.bounds) / per_word,
                count(_CAPITAL[data], offsets) / per_char,
                count(_DIGIT[data], offsets) / per_char,
                count(~(_LETTER | _DIGIT | _BLANK)[data], offsets) / per_char,
                count(odd_end | after_mark, words.bounds) / per_word,
                count(no_letter, words.bounds) / per_word,
                count(data >= 128, offsets) / per_char,
                np.log1p(n / (1 + count(data == 10, offsets))),
            ]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(first, end - first), *map(pa.array, columns)],
                names=["row", *STATISTICS])


def _grow(x: np.ndarray, y: np.ndarray, rng: np.random.Generator, depth: int,
          path: tuple = ()) -> Iterator[tuple]:
    """Paths of a tree whose splits reduce the squared error most, over random statistics."""
    if depth == 0 or len(y) < 20 or y.min() == y.max():
        return
    best = (1e-9, None)
    for j in rng.choice(x.shape[1], 5, replace=False):
        for cut in np.unique(np.quantile(x[:, j], np.linspace(0.02, 0.98, 25))):
            above = x[:, j] > cut
            k = above.sum()
            if 5 <= k <= len(y) - 5:
                gain = k * (len(y) - k) / len(y) * (y[above].mean() - y[~above].mean()) ** 2
                if gain > best[0]:
                    best = gain, (int(j), float(cut))
    if best[1] is None:
        return
    j, cut = best[1]
    for above in (True, False):
        side = (x[:, j] > cut) == above
        longer = (*path, (j, above, cut))
        yield longer
        yield from _grow(x[side], y[side], rng, depth - 1, longer)


def fit_rules(x: np.ndarray, y: np.ndarray, seed: int = 5) -> RuleModel:
    """Fit a sparse rule ensemble to statistics ``x`` and labels ``y`` (0 or 1).

    Without rows of both labels there are no rules, only the smoothed share of ones.
    """
    share = (y.sum() + 1) / (len(y) + 2)
    start = float(np.log(share / (1 - share)))
    if len(np.unique(y)) < 2:
        return RuleModel(start, ())
    rng = np.random.default_rng(seed)
    paths: dict[bytes, tuple] = {}
    meets = lambda path: np.all([(x[:, j] > cut) == above for j, above, cut in path], axis=0)
    ones, zeros = np.flatnonzero(y == 1), np.flatnonzero(y == 0)
    for _ in range(TREES):
        rows = np.concatenate([rng.choice(side, min(len(side), TREE_ROWS // 2)) for side in (ones, zeros)])
        for path in _grow(x[rows], y[rows], rng, DEPTH):
            column = meets(path)
            if 0 < column.sum() < len(y):
                paths.setdefault(min(column.tobytes(), (~column).tobytes()), path)
    kept = list(paths.values())
    if not kept:
        return RuleModel(start, ())
    r = np.stack([meets(path) for path in kept], axis=1).astype(float)
    weights, bias = np.zeros(r.shape[1]), start
    ahead, ahead_bias, t = weights, bias, 1.0
    rate = 4 / (1 + np.linalg.norm(r, 2) ** 2 / len(y))
    for _ in range(600):  # accelerated proximal gradient steps
        error = 1 / (1 + np.exp(-(r @ ahead + ahead_bias))) - y
        step = ahead - rate * (r.T @ error) / len(y)
        new = np.sign(step) * np.maximum(np.abs(step) - rate * LASSO, 0)
        new_bias = ahead_bias - rate * error.mean()
        t_new = (1 + np.sqrt(1 + 4 * t * t)) / 2
        ahead = new + (t - 1) / t_new * (new - weights)
        ahead_bias = new_bias + (t - 1) / t_new * (new_bias - bias)
        weights, bias, t = new, new_bias, t_new
    return RuleModel(float(bias), tuple(
        Rule(tuple((STATISTICS[j], above, cut) for j, above, cut in path), float(w))
        for path, w in zip(kept, weights) if w))


def compiled(model: RuleModel) -> Column:
    """The model's score, between 0 and 1, as an expression over the statistics columns."""
    logit = F.lit(model.intercept)
    for rule in model.rules:
        met = F.lit(True)
        for name, above, cut in rule.tests:
            met = met & (F.col(name) > cut if above else F.col(name) <= cut)
        logit = logit + F.when(met, rule.weight).otherwise(0.0)
    return 1 / (1 + F.exp(-logit))


def _held_out(doc_id: Column) -> Column:
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every row of ``docs`` by the quality that ``labels(doc_id, quality)`` marks.

    Returns the row's columns but ``text``, then ``held_out``, ``score`` (higher: likelier of
    quality 1) and ``predicted`` (1 from a score of 0.3), which take the place of columns of the
    same name. Every fifth document by hashed id is
    held out: its label is never learned from. Scores depend on the text only. Null and empty
    texts have zero statistics and are scored like others. Without usable labels every
    document gets the same score. Fitting takes at most ``MAX_LABELLED`` rows.
    """
    others = [F.col(f"`{c}`") for c in docs.columns if c not in ("text", "held_out", "score", "predicted")]
    rows = docs.select(F.struct(*others).alias("row"), F.col("text").cast("string"))
    schema = f"row {rows.schema['row'].dataType.simpleString()}, " + ", ".join(f"{s} double" for s in STATISTICS)
    measured = staged(rows.mapInArrow(text_statistics, schema), "statistics")
    marks = labels.where("quality in (0, 1)").select(F.col("doc_id").alias("labelled"), "quality")
    sample = (measured.where(~_held_out(F.col("row.doc_id")))
              .join(marks, F.col("row.doc_id") == F.col("labelled"))
              .orderBy(F.xxhash64("labelled"), *STATISTICS).limit(MAX_LABELLED)
              .select(*STATISTICS, F.col("quality").cast("double")).toArrow())
    table = np.array([c.to_numpy() for c in sample.columns]).reshape(len(STATISTICS) + 1, -1).T
    model = fit_rules(table[:, :-1], table[:, -1])
    return (measured.withColumn("score", compiled(model))
            .select("row.*", _held_out(F.col("row.doc_id")).alias("held_out"),
                    "score", (F.col("score") >= ACCEPT_SCORE).cast("int").alias("predicted")))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality scores of the whole ``documents`` table."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return score_quality(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
