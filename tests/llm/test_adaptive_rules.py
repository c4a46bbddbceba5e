"""Adaptive quality rules: counts against brute force, verdicts on texts made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter

from quayside.llm import adaptive_rules
from quayside.llm.adaptive_rules import adaptive_quality, fences, quantile_sketches

DOCS = "doc_id long, text string, lang string, source string, n_words string, fences string"


def _frame(spark, rows):
    """Documents with columns whose names clash with those used inside."""
    return spark.createDataFrame([(*r, "n", "f") for r in rows], DOCS).repartition(3)


def _prose(rng, n, letters=5, mark=""):
    return " ".join("".join(rng.choices("abcdefghijklmnop", k=letters + rng.choice([-1, 0, 1]))) + mark
                    for _ in range(n))


def _counts(text):
    words = re.findall("[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    times = Counter(windows)
    again = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if re.search("[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(again), len(words) < 50 or 100 * len(again) > 50 * len(words))


def test_counts_equal_brute_force(spark):
    rng = random.Random(2)
    texts = [None, "", " \n\t\n", "a b a b a b", "é € ß x | <b>", "x\nx \nx\n\n\ny\nx\r\nx\r", "a b c\na b c d",
             _prose(rng, 49), _prose(rng, 50), _prose(rng, 90_000)]
    texts += ["\n".join(rng.choices(["é one two", "three|four", " ", "", "five"], k=rng.randrange(1, 60))) for _ in range(40)]
    rows = [(i, t, None, "s") for i, t in enumerate(texts)] + [(None, "a", "en", None), (3, texts[3], None, "s")]
    got = adaptive_quality(_frame(spark, rows)).collect()
    assert len(got) == len(rows)
    expected = Counter((i, *_counts(t)) for i, t, *_ in rows)
    assert Counter(tuple(r)[:7] for r in got) == expected
    assert not any(r.kept for r in got if r.base_failed)


def test_thresholds_follow_language_and_source(spark):
    rng = random.Random(5)
    code = lambda: _prose(rng, 60, mark="|")
    rows = [("en", "code", code()) for _ in range(120)] + [("en", "news", _prose(rng, 60)) for _ in range(120)]
    rows += [("fi", "news", _prose(rng, 60, letters=11)) for _ in range(120)]
    odd = [("en", "news", code()), ("en", "news", _prose(rng, 60, letters=11)), ("fi", "code", code())]
    rare = [("fi", "blog", _prose(rng, 60, letters=11)), (None, None, _prose(rng, 60))]
    docs = [(i, text, lang, source) for i, (lang, source, text) in enumerate(rows + odd + rare)]
    dropped = {r.doc_id for r in adaptive_quality(_frame(spark, docs)).collect() if not r.kept}
    assert dropped == {360, 361, 362}


def test_merged_sketches_give_the_quartiles_of_all(spark):
    rng = random.Random(8)
    rows = [("en", str(i % 7), 100, rng.randrange(300, 900), 0, 1, 0, 0) for i in range(2000)]
    counted = spark.createDataFrame(rows, "lang string, source string, n_words long, word_chars long, "
                                          "n_symbols long, n_lines long, n_dup_lines long, n_repeat_words long")
    bounds = fences(quantile_sketches(counted)).first()
    lengths = sorted(r[3] / 100 for r in rows)
    q1, q3 = lengths[499], lengths[1499]
    assert bounds.docs == 2000
    assert abs(bounds.fences["word_length"].high - (q3 + adaptive_rules.REACH * (q3 - q1))) < 0.5


def test_no_rows_and_only_failing_rows(spark):
    assert adaptive_quality(_frame(spark, [])).collect() == []
    assert [r.kept for r in adaptive_quality(_frame(spark, [(1, "too short", "en", "a")])).collect()] == [False]
