"""Encoding, search, mixing and the trained operators on small rows made up for the test."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

import corpus_pipeline
from quayside.llm import language_id
from quayside.llm.language_id import UNDETERMINED, Identifier, identify_languages
from quayside.llm.language_id import train as fit_languages
from quayside.llm.license_scan import scan_licenses, train
from quayside.llm.piece_encoding import PieceEncoder, encode_texts, read_vocabulary
from quayside.llm.quality_rules import score_quality
from quayside.llm.site_boilerplate import drop_site_boilerplate
from quayside.llm.source_mixing import apportion, mix_sources
from quayside.llm.topk_search import sorted_lists, threshold_top, top_k

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")


@pytest.mark.skipif(not os.path.exists(MODEL), reason="TOKENIZER_DIR holds no model")
def test_encoding_equals_the_library(spark):
    library, encoder = sentencepiece.SentencePieceProcessor(model_file=MODEL), PieceEncoder(read_vocabulary(MODEL))
    rng = random.Random(2)
    parts = [*"  \n\t▁aetionrsé梦ß.,!01ñ😀<>s/()'\"&;:$", "the ", "ing", "    ", "();", "e.g.", "..."]
    texts = ["", " ", "a" * 5000, *("".join(rng.choices(parts, k=rng.randint(0, 40))) for _ in range(3000))]
    for text in texts:
        ids = library.encode(text)
        assert encoder.encode(text).tolist() == ids
        assert encoder.decode(encoder.encode(text)) == library.decode(ids)
    docs = spark.createDataFrame([(1, None, "x"), (2, "Hello  world", "y")], "doc_id long, text string, ids string")
    rows = encode_texts(docs.withColumnRenamed("ids", "row"), MODEL).collect()
    assert {(r.doc_id, r.row, tuple(r.ids), r.decoded) for r in rows} == {
        (1, "x", (), ""), (2, "y", tuple(library.encode("Hello  world")), "Hello  world")}


def test_top_k_equals_full_scoring(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(0, 0.2, (600, 6)).round(2)
    vectors[50:60] = vectors[40:50]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1100, [None] * 6), (1200, [float("nan")] * 6), (1300, [1.0])]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    scaled, expected = np.floor(1024 * vectors), set()
    for q in range(0, 600, 100):
        scores = scaled @ scaled[q]
        best = sorted((-s, i) for i, s in enumerate(scores) if i != q)[:10]
        expected |= {(q, rank, i, int(-s)) for rank, (s, i) in enumerate(best, 1)}
    assert {tuple(r) for r in top_k(df, F.col("vec_id") % 100 == 0).collect()} == expected


def test_top_k_of_rows_without_id_or_with_equal_ids(spark):
    """Equal ids are one candidate and one query, also across blocks; rows without an id take no part."""
    rows = [(100, [1.0, 0.0]), (100, [1.0, 0.0]), (None, [9.0, 9.0]), (1, [2.0, 0.0]), (1, [2.0, 0.0]), (1, [0.5, 0.0]),
            (2, [1.0, 5.0]), (3, [-1.0, 0.0])]
    df = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, score string")
    for parts in (1, 8):
        got = top_k(df.repartition(parts), F.col("vec_id") % 100 == 0, k=3).collect()
        assert sorted(map(tuple, got)) == [(100, 1, 1, 2 << 20), (100, 2, 2, 1 << 20), (100, 3, 3, -1 << 20)]
    assert top_k(df.where("vec_id = 7"), F.col("vec_id") % 100 == 0).collect() == []


def test_search_stops_early_where_lists_allow_it():
    rng = np.random.default_rng(1)
    for values in (np.floor(rng.pareto(1.5, (4000, 3)) * 1024), np.floor(rng.normal(0, 300, (4000, 8)) * rng.pareto(1, (4000, 1)))):
        ids, lists = np.arange(4000), sorted_lists(values)
        for query in values[:20]:
            full = sorted((-s, i) for i, s in enumerate(values @ query) if i != 5)[:10]
            top, kth, scored = threshold_top(ids, values, lists, query, 5, 10)
            assert top == [(int(-s), i) for s, i in full]
            assert scored < 2000
            above, _, fewer = threshold_top(ids, values, lists, query, 5, 10, floor=kth)
            assert above == top and fewer <= scored
            assert threshold_top(ids, values, lists, query, 5, 10, floor=np.inf)[::2] == ([], 0)


def test_apportionment_gives_seats_to_the_highest_quotients(spark):
    votes = {"a": 53, "b": 24, "c": 23, "d": 0, "e": 1}
    for seats in (0, 1, 7, 100):
        won = Counter()
        for _ in range(seats):
            won[max(votes, key=lambda p: (votes[p] / (2 * won[p] + 1), -ord(p)))] += 1
        df = spark.createDataFrame(list(votes.items()), "party string, n long")
        got = apportion(df, [], F.col("n"), F.lit(seats), F.col("party")).collect()
        assert {r.party: r.blocks for r in got} == {p: won[p] for p in votes}


def test_mix_meets_targets(spark):
    rng = random.Random(3)
    rows = [(i, " ".join(["w"] * rng.randint(0, 400)), rng.choice(["a", "a", "a", "b", "c", None])) for i in range(900)]
    docs = spark.createDataFrame([*rows, (900, None, "a")], "doc_id long, text string, source string")
    got = mix_sources(docs).collect()
    assert len(got) == 901 and got == mix_sources(docs).collect()
    source = {i: s for i, _, s in rows} | {900: "a"}
    taken, targets = Counter(), {}
    for r in got:
        assert 0 <= r.taken <= 3 * r.size
        taken[source[r.doc_id]] += r.taken
        targets[source[r.doc_id]] = r.target
    assert abs(sum(targets.values()) - sum(r.size for r in got)) < 1
    assert all(abs(taken[s] - target) <= 64 for s, target in targets.items())


def test_mixed_documents_stay_whole(spark):
    texts = [" ".join([f"w{i}"] * (50 + i)) for i in range(40)]
    rows = [(i, text, "en", f"s{i % 9}", len(text)) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    mixed = corpus_pipeline.mix(spark, docs, "").collect()
    assert mixed and {tuple(r) for r in mixed} <= set(rows)
    times = Counter(r.doc_id for r in mixed)
    assert all(abs(times[r.doc_id] * r.size - r.taken) <= r.size / 2 for r in mix_sources(docs).collect())


def test_site_boilerplate_goes(spark):
    page = lambda i: f"<nav>Menu</nav><script>x='<p>'</script><p>Text <b>{i}</b></p><footer>Foot</footer>"
    rows = [(i, "http://A.example/x", page(i)) for i in range(5)] + [(9, "http://b.example", page(9)), (10, None, None)]
    got = {r.page_id: (r.host, r.n_dropped, r.text) for r in drop_site_boilerplate(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[3] == ("a.example", 2, "Text 3")
    assert got[9] == ("b.example", 0, "Menu\nText 9\nFoot") and got[10] == ("", 0, "")


def test_quality_is_learned_from_other_documents(spark):
    rng = random.Random(1)
    good = lambda: " ".join(rng.choices(["plain", "words", "make", "a", "sentence."], k=60))
    bad = lambda: " ".join(w + "$$$" for w in rng.choices(["junk", "spam", "x"], k=60))
    docs = spark.createDataFrame([(i, good() if i % 2 else bad()) for i in range(400)] + [(500, None), (501, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(400)], "doc_id long, quality int")
    rows = score_quality(docs, labels).collect()
    assert all(r.predicted == r.doc_id % 2 for r in rows if r.held_out and r.doc_id < 400)
    assert len(rows) == 402 and all(0 <= r.score <= 1 for r in rows)
    assert score_quality(docs.limit(0), labels.limit(0)).count() == 0


def test_languages_are_told_apart(spark):
    rng = random.Random(1)
    words = {"en": ["the", "house", "with", "they", "which"], "de": ["über", "Straße", "nicht", "zwischen", "ich"]}
    rows = [(i, " ".join(rng.choices(words[lang], k=30)), lang) for i in range(200) for lang in [rng.choice(["en", "de"])]]
    docs = spark.createDataFrame([*rows, (300, None, "en"), (301, "12 !", "de"), (302, "which", None)], "doc_id long, text string, lang string")
    got = {r.doc_id: r for r in identify_languages(docs).collect()}
    assert all(got[i].lang_pred == lang for i, _, lang in rows)
    assert got[300].lang_pred == got[301].lang_pred == UNDETERMINED and got[302].lang_pred == "en"


def test_a_language_without_words_does_not_stop_the_others():
    texts, labels = ["the house with they which"] * 5 + ["über nicht zwischen ich"] * 5 + [" ", ""], ["en"] * 5 + ["de"] * 5 + ["fr"] * 2
    network = fit_languages(texts, labels)
    assert network.languages == ("de", "en")
    assert [found for found, _ in Identifier(network)(["they house", "ich nicht"])] == ["en", "de"]


def test_a_rare_language_is_learned(spark, monkeypatch):
    monkeypatch.setattr(language_id, "MAX_TRAINING", 20)
    rare = {7, 150, 290, 291, 292, 293}
    rows = [(i, "über nicht zwischen ich" if i in rare else "the house with they which", "de" if i in rare else "en")
            for i in range(300)]
    docs = spark.createDataFrame([*rows, (300, " ", "fr")], "doc_id long, text string, lang string")
    assert {r.doc_id for r in identify_languages(docs).collect() if r.lang_pred == "de"} == rare


def test_licences_are_found_and_talk_about_them_is_not(spark):
    lines = ["Some words.\nReleased under the MIT License.", "Licensed under the Apache License, Version 2.0.", "",
             "He lost his driving license and the public asked for software.", None]
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    ordinary = ["The weather was fine that day.", "Numbers rose by four percent.", "Mit ihm kam der Regen."] * 20
    got = scan_licenses(docs, train(ordinary)).collect()
    assert {(r.doc_id, r.line, r.family) for r in got} == {(0, 1, "mit"), (1, 0, "apache")}


ORDINARY = ["The weather was fine that day.", "Numbers rose by four percent.", "Mit ihm kam der Regen."] * 20


def _families(spark, lines):
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    found = {}
    for r in scan_licenses(docs, train(ORDINARY)).collect():
        found.setdefault(r.doc_id, set()).add(r.family)
    return [found.get(i, set()) for i in range(len(lines))]


def test_reserved_rights_and_unlisted_licences_are_found(spark):
    lines = {"All rights reserved.": "all-rights-reserved", "Licensed under the Eclipse Public License 2.0.": "epl",
             "Released under the ISC License.": "isc", "Licensed under the Frobnitz Public License 2.0.": "unknown",
             "Licensed under the GNU Free Documentation License.": "gfdl", "All seats were reserved.": None,
             "This work is licensed under the GNU General Public License, version 3.": "gpl",
             "SPDX-License-Identifier: LicenseRef-Frobnitz": "unknown", "Licensed under CC BY-NC 4.0.": "creative-commons"}
    assert _families(spark, lines) == [{family} if family else set() for family in lines.values()]


def test_headings_tags_and_short_forms_are_found(spark):
    lines = {"SPDX-License-Identifier: MIT": "mit", "# SPDX-License-Identifier: Apache-2.0": "apache", "MIT License": "mit",
             "Apache License\nVersion 2.0, January 2004": "apache", "Licensed under GPLv3": "gpl", "License: BSD-3-Clause": "bsd",
             "GNU AFFERO GENERAL PUBLIC LICENSE\nVersion 3, 19 November 2007": "agpl",
             "This program is licensed under the GNU Affero General Public License.": "agpl",
             "GNU LESSER GENERAL PUBLIC LICENSE": "lgpl", "SPDX-License-Identifier: LGPL-2.1-or-later": "lgpl",
             "Distributed under the Boost Software License, Version 1.0.": "boost", "He came with a license to fish.": None}
    assert _families(spark, lines) == [{family} if family else set() for family in lines.values()]


def test_a_notice_wrapped_word_by_word_is_found(spark):
    notice = "This work is licensed under the GNU General Public License, version 3."
    assert _families(spark, ["Intro.\n" + notice.replace(" ", "\n") + "\nMore text.", notice.replace(" the ", "\nthe "),
                             "\n".join(" ".join(notice.split()[i:i + 2]) for i in range(0, 12, 2))]) == [{"gpl"}] * 3


def test_wrapped_notices_are_found_once(spark):
    texts = ["Some words.\nThis work is licensed under the GNU General\nPublic License, version 3.\nMore words.",
             "Released under the MIT License.\nLicensed under the Apache License,\nVersion 2.0.\nAll rights reserved.",
             "This work is licensed under the GNU\n\nGeneral talk about version 3."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    ordinary = ["The weather was fine that day.", "Numbers rose by four percent.", "Mit ihm kam der Regen."] * 20
    got = [(r.doc_id, r.line, r.family) for r in scan_licenses(docs, train(ordinary)).collect()]
    assert sorted(got) == [(0, 1, "gpl"), (1, 0, "mit"), (1, 1, "apache"), (1, 3, "all-rights-reserved"), (2, 0, "unknown")]
