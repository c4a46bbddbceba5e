"""Exact, near and passage duplicates against brute force on small rows made up for the test."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import combinations

import numpy as np
import pytest

from quayside.llm.exact_duplicates import CuckooIndex, exact_duplicates
from quayside.llm.near_duplicates import near_duplicates, prefix_pairs, super_minhash
from quayside.llm.repeated_passages import COVER, PERIOD, repeated_passages

WORD = "[^\x20\x09-\x0D]+"
DOCS = "doc_id long, text string, kept string, count long, component long"


def _lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def _texts():
    rng = random.Random(4)
    words = [f"w{i}" for i in range(300)] + ["É", "Straße", "the", "The"]
    base = rng.choices(words, k=120)
    texts = [None, "", " \n\t", "one two", "One  two", "one two three", " ".join(base * 40)]
    for edits in (0, 0, 1, 1, 2, 3, 5, 30):
        copy = list(base)
        for at in rng.sample(range(len(copy)), edits):
            copy[at] = rng.choice(words)
        texts.append(" ".join(copy))
    passage = rng.choices(words, k=60)
    for size in (49, 50, 60):
        texts += [" ".join(rng.choices(words, k=30) + passage[:size] + rng.choices(words, k=30)) for _ in range(2)]
    texts += [" ".join(rng.choices(words, k=80)) for _ in range(5)]
    return texts + [texts[7].upper(), texts[3]]


@pytest.fixture(scope="module")
def docs(spark):
    """Documents with columns whose names clash with those used inside."""
    return spark.createDataFrame([(i, t, "x", 1, 2) for i, t in enumerate(_texts(), 10)] + [(None, "a", "x", 1, 2)], DOCS)


def test_cuckoo_index_inserts_deletes_and_grows():
    index, keys = CuckooIndex(buckets=2), [hashlib.sha256(bytes([i % 256, i // 256])).digest() for i in range(3000)]
    for i, key in enumerate(keys):
        assert index.get(key) is None
        index.insert(key, i)
    for key in keys[::2]:
        index.delete(key)
    index.delete(keys[0])
    assert len(index) == 1500
    assert [index.get(k) for k in keys] == [i if i % 2 else None for i in range(3000)]


def test_exact_duplicates(docs):
    groups: dict[str, list[int]] = {}
    for i, text in enumerate(_texts(), 10):
        groups.setdefault(_lower(text), []).append(i)
    expected = {(i, max(ids), len(ids), i == max(ids), hashlib.sha256(text.encode()).hexdigest())
                for text, ids in groups.items() for i in ids}
    assert {tuple(r) for r in exact_duplicates(docs).collect()} == expected


def test_signatures_estimate_similarity():
    rng = np.random.default_rng(1)
    items = rng.integers(0, 2**63, 900).astype(np.uint64)
    a, b = super_minhash(np.concatenate([items[:600], items[300:]]), np.array([0, 600, 1200]), 1024)
    assert abs((a == b).mean() - 1 / 3) < 0.06


def _near_groups(texts):
    """``(doc_id, n_shingles, component_id, kept)`` of ``{doc_id: text}``, and all linked pairs."""
    def shingles(text):
        words = re.findall(WORD, _lower(text))
        return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = {i: shingles(t) for i, t in texts.items()}
    component = {i: i for i in sets}
    links = [(a, b) for a, b in combinations(sets, 2)
             if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) > 0]
    for _ in sets:
        for a, b in links:
            component[a] = component[b] = min(component[a], component[b])
    return {(i, len(sets[i]), c, i == c) for i, c in component.items()}, links


def test_near_duplicates(docs):
    expected, _ = _near_groups(dict(enumerate(_texts(), 10)))
    assert {tuple(r) for r in near_duplicates(docs, threshold=0.85).collect()} == expected


def test_near_duplicates_among_many_variants(spark):
    """Chains of small edits from several variants of one text, most of them not linked."""
    rng, texts = random.Random(8), {}
    base = [f"w{i}" for i in range(150)]
    for _ in range(30):
        words = list(base)
        for edits in (4, 1, 2, 2):
            for at in rng.sample(range(len(words)), edits):
                words[at:at + 1] = rng.choice([[], [f"x{rng.randrange(400)}"], [words[at], "and"]])
            texts[len(texts)] = " ".join(words)
    expected, links = _near_groups(texts)
    assert 5 < sum(kept for *_, kept in expected) < len(texts) - 20
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert {tuple(r) for r in near_duplicates(docs, threshold=0.85).collect()} == expected

    nodes = docs.selectExpr("doc_id as doc", "doc_id as label")
    pairs = {tuple(sorted(r)) for r in prefix_pairs(nodes, docs, 0.85, 5).collect()}
    assert pairs.issuperset(links) and len(pairs) < len(texts) ** 2 / 8


def test_anchor_positions_cover_every_shift():
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))


def test_repeated_passages(docs):
    first, expected, left = {}, set(), {}
    for i, text in enumerate(_texts(), 10):
        words = re.findall(WORD, text or "")
        gone = set()
        for k in range(len(words) - 49):
            if first.setdefault(tuple(words[k:k + 50]), i) < i:
                gone.update(range(k, k + 50))
        kept = " ".join(w for k, w in enumerate(words) if k not in gone)
        expected.add((i, len(words), len(gone), hashlib.sha256(kept.encode()).digest()))
        left[i] = kept
    report, texts = repeated_passages(docs)
    assert {(*r[:3], bytes(r[3])) for r in report.collect()} == expected
    assert all(left[r.doc_id] == r.kept_text for r in texts.collect())


def test_empty_tables(spark):
    none = spark.createDataFrame([], DOCS)
    assert exact_duplicates(none).count() == near_duplicates(none).count() == repeated_passages(none)[0].count() == 0
