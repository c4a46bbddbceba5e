"""Document quality rules whose thresholds follow each language and source.

Word length, symbols and repetition differ between languages and kinds of text, so a document
is measured against its like: it fails a rule if it lies far outside the middle half of the
documents of its language and source. The quartiles come from mergeable sketches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.llm.staging import staged
from quayside.llm.words import mix, run_hashes, text_slices, words_of

WINDOW = 3
#: What is measured, and the least distance between quartiles that is assumed.
RULES = {
    "word_length": ("word_chars / n_words", 0.1),
    "symbols": ("n_symbols / n_words", 0.01),
    "repeated_lines": ("n_dup_lines / n_lines", 0.06),
    "repeated_words": ("n_repeat_words / n_words", 0.06),
}
#: How many times the distance between the quartiles a document may lie outside them.
REACH = 5
#: Documents that a language and source needs for thresholds of its own.
MIN_DOCS = 100
#: Ratio of neighbouring bucket bounds in a sketch: quartiles are right to 1%.
GAMMA = 1.02
COUNTS = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")
_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True


def _repeated_lines(text: bytes) -> tuple[int, int]:
    """Lines with a word, and those of them that equal an earlier line."""
    lines = [line for line in text.split(b"\n") if line.strip(b" \t\r\v\f")]
    return len(lines), len(lines) - len(set(lines))


def text_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count words, characters, symbols, lines and repetitions of whole texts."""
    for batch in batches:
        for first, end, data, offsets in text_slices(batch.column(1)):
            words = words_of(data, offsets)

            def count(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
                total = np.concatenate([[0], np.cumsum(flags)])
                return total[bounds[1:]] - total[bounds[:-1]]

            inside = np.zeros(len(data) + 1, np.int8)
            inside[words.starts] += 1
            inside[words.ends] -= 1
            in_word = np.cumsum(inside[:-1]) > 0
            n = np.diff(words.bounds)
            owner = np.repeat(np.arange(len(n), dtype=np.uint64), n)
            runs = run_hashes(words.hashes, WINDOW)
            whole = np.flatnonzero(owner[:len(runs)] == owner[WINDOW - 1:])
            _, which, times = np.unique(mix(runs[whole] ^ mix(owner[whole] + np.uint64(1))),
                                        return_inverse=True, return_counts=True)
            again = np.zeros(len(owner), bool)
            for k in range(WINDOW):
                again[whole[times[which] > 1] + k] = True
            lines = [_repeated_lines(data[a:b].tobytes()) for a, b in zip(offsets, offsets[1:])]
            columns = [n, count(in_word & (data & 0xC0 != 0x80), offsets), count(_SYMBOL[data], offsets),
                       *np.array(lines, np.int64).reshape(-1, 2).T, count(again, words.bounds)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(first, end - first), *(pa.array(c.astype(np.int64)) for c in columns)],
                names=["row", *COUNTS])


def quantile_sketches(measured: DataFrame) -> DataFrame:
    """Sketches of every rule's values per language and source: ``lang, source, rule, bucket, n``.

    A sketch counts values in buckets of growing width. Counts add up, so tasks sketch their own
    rows first and sketches of several sources merge into one; its size depends on the range of
    values, not on the number of documents.
    """
    values = F.explode(F.array(*[F.struct(F.lit(name).alias("rule"), F.expr(value).alias("value"))
                                 for name, (value, _) in RULES.items()]))
    bucket = F.floor(F.ln(F.greatest("v.value", F.lit(1e-4))) / float(np.log(GAMMA)))
    return (measured.select("lang", "source", values.alias("v"))
            .groupBy("lang", "source", "v.rule", bucket.alias("bucket")).agg(F.count("*").alias("n")))


def fences(sketches: DataFrame, *keys: str) -> DataFrame:
    """Merge the sketches of equal ``keys`` and derive ``docs`` and ``fences``, by rule the bounds."""
    rule = Window.partitionBy(*keys, "rule")
    at = lambda share: F.pow(F.lit(GAMMA), F.min(F.when(F.col("upto") >= share * F.col("docs"), F.col("bucket"))) + 0.5)
    least = F.create_map(*[F.lit(x) for name, (_, spread) in RULES.items() for x in (name, spread)])
    spread = REACH * F.greatest(F.col("q3") - F.col("q1"), least[F.col("rule")])
    bounds = F.struct("rule", F.struct((F.col("q1") - spread).alias("low"), (F.col("q3") + spread).alias("high")))
    return (sketches.groupBy(*keys, "rule", "bucket").agg(F.sum("n").alias("n"))
            .withColumns({"upto": F.sum("n").over(rule.orderBy("bucket")), "docs": F.sum("n").over(rule)})
            .groupBy(*keys, "rule", "docs").agg(at(0.25).alias("q1"), at(0.75).alias("q3"))
            .groupBy(*keys).agg(F.max("docs").alias("docs"),
                                F.map_from_entries(F.collect_list(bounds)).alias("fences")))


def adaptive_quality(docs: DataFrame) -> DataFrame:
    """Judge ``docs(doc_id, text, lang, source)`` by counts over whole texts.

    Returns ``doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed``
    and ``kept``. A document fails at once with fewer than 50 words, or if over half of its words
    are in repeated windows of three. Others are kept if every rule finds them within the fences
    of their language and source. With fewer than ``MIN_DOCS`` such documents there, those of the
    language count, and with too few of these, all.

    A null text has no words. A null language or source is one of its own. Repeated rows and rows
    without a ``doc_id`` are judged like others, and other columns are ignored.
    """
    rows = docs.select(F.expr("struct(doc_id, string(lang) as lang, string(source) as source) as row"),
                       F.col("text").cast("string"))
    schema = f"row {rows.schema['row'].dataType.simpleString()}, " + ", ".join(f"{c} long" for c in COUNTS)
    counted = staged(rows.mapInArrow(text_counts, schema).select("row.*", *COUNTS).withColumn(
        "base_failed", F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words")), "counts")
    sketches = staged(quantile_sketches(counted.where("not base_failed")), "sketches")

    overall = fences(sketches).select("fences")
    by_lang = fences(sketches, "lang").where(F.col("docs") >= MIN_DOCS).select(
        F.col("lang").alias("of_lang"), F.col("fences").alias("lang_fences"))
    limits = staged(
        fences(sketches, "lang", "source").select(
            F.col("lang").alias("for_lang"), F.col("source").alias("for_source"),
            F.when(F.col("docs") >= MIN_DOCS, F.col("fences")).alias("own_fences"))
        .join(by_lang, F.col("for_lang").eqNullSafe(F.col("of_lang")), "left")
        .select("for_lang", "for_source", F.coalesce("own_fences", "lang_fences").alias("fences")), "limits")
    widest = overall.first()
    fallback = F.create_map(*[x for name, bounds in (widest.fences if widest else {}).items()
                              for x in (F.lit(name), F.struct(F.lit(bounds.low).alias("low"),
                                                              F.lit(bounds.high).alias("high")))])
    limit = F.coalesce("fences", fallback) if widest else F.col("fences")
    inside = F.lit(True)
    for name, (value, _) in RULES.items():
        inside = inside & F.expr(value).between(limit[name]["low"], limit[name]["high"])
    return (counted.join(limits, F.col("lang").eqNullSafe(F.col("for_lang"))
                         & F.col("source").eqNullSafe(F.col("for_source")), "left")
            .select("doc_id", *[c for c in COUNTS if c != "n_lines"], "base_failed",
                    F.when(F.col("base_failed"), False).otherwise(inside).alias("kept")))


def rule_filtered_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdicts on the whole ``documents`` table."""
    return adaptive_quality(spark.read.parquet(f"{tables_dir}/documents.parquet"))
