"""The Merkle manifest against brute force on small documents made up for the test."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from quayside.llm.dataset_manifest import dataset_manifest

DOCS = "place long, doc_id long, text string, lang string, source string, n_chars long, size string, hash string"


def _h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(doc):
    fields = (doc[0], doc[3], doc[2], doc[4], doc[1])
    return _h(*["-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields])


def _tree(nodes):
    """The root of the nodes, and per node the siblings left and right of it, upwards."""
    at, paths = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        for leaf, node in enumerate(at):
            run = nodes[node // 16 * 16:node // 16 * 16 + 16]
            paths[leaf].append(("".join(run[:node % 16]), "".join(run[node % 16 + 1:])))
        at = [node // 16 for node in at]
        nodes = [_h(*nodes[i:i + 16]) for i in range(0, len(nodes), 16)]
    return nodes[0], paths


def _brute_force(docs, received):
    sources = sorted({d[3] for d in docs}, key=lambda s: (s is not None, (s or "").encode()))
    by_source = [sorted(d for d in docs if d[3] == s) for s in sources]
    trees = [_tree([_leaf(d) for d in group]) for group in by_source]
    root, tops = _tree([subroot for subroot, _ in trees])
    rows = []
    for group, (subroot, paths), top in zip(by_source, trees, tops):
        for doc, path in zip(group, paths):
            steps = path + top
            fold = _leaf((doc[0], received(doc[1]), *doc[2:]))
            for left, right in steps:
                fold = _h(left, fold, right)
            rows.append((doc[0], _leaf(doc), subroot, root, _h(*[a + b for a, b in steps]), fold, fold == root))
    return sorted(rows)


def _frame(spark, docs):
    """Documents with columns whose names clash with those used inside, and one without an id."""
    rows = [(7, *d, "s", "h") for d in reversed(docs)]
    return spark.createDataFrame([*rows, (7, None, "a", "en", "a", 1, "s", "h")], DOCS).repartition(3)


def _docs(sizes):
    texts = ["A b", "", None, "plain", "É Z", "x" * 100_000]
    doc_id = -70
    for source, n in sizes.items():
        for k in range(n):
            doc_id += 1 + k % 3 * 40
            yield doc_id, texts[doc_id % 6], [None, "en"][k % 2], source, None if k % 7 == 0 else k


@pytest.mark.parametrize("sizes", [
    {"b": 1}, {"b": 17}, {None: 3, "": 1, "a": 16, "É": 18, "Z": 300}, {f"host{i}": 1 + i % 3 for i in range(40)}])
def test_equals_brute_force(spark, sizes):
    docs = list(_docs(sizes))
    got = dataset_manifest(_frame(spark, docs), F.translate("text", "AZ", "az"))
    lower = lambda text: text and text.replace("A", "a").replace("Z", "z")
    assert sorted(map(tuple, got.collect())) == _brute_force(docs, lower)


def test_rows_as_received_are_verified_and_conflicting_ones_are_not(spark):
    docs = list(_docs({"a": 20}))
    other = (docs[3][0], "other text", *docs[3][2:])
    got = dataset_manifest(_frame(spark, [*docs, docs[0], other])).collect()
    assert len(got) == 22
    assert sum(not row.verified for row in got) == 1


def test_no_rows(spark):
    assert dataset_manifest(_frame(spark, [])).collect() == []
