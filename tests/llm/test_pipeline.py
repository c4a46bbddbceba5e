"""The corpus pipeline from end to end, and every operator on tables without rows.

Documents and labels are made up for the tests.
"""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline
from quayside.llm import (
    exact_duplicates, language_id, license_scan, near_duplicates, piece_encoding, quality_rules, repeated_passages,
    site_boilerplate, source_mixing, topk_search,
)

HAS_MODEL = os.path.exists(os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model"))
DOCS = "doc_id long, text string, lang string, source string, n_chars long"
#: Extra columns that the stages use for results of their own.
CLASHES = "copies string, ids string, decoded string, score string, predicted string, taken long, kept string"


def _write(spark, folder, documents, labels, extra=""):
    schema = DOCS + (", " + extra if extra else "")
    spark.createDataFrame(documents, schema).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")


@pytest.mark.skipif(not HAS_MODEL, reason="TOKENIZER_DIR holds no model")
def test_pipeline_keeps_good_documents_once(spark, tmp_path):
    rng = random.Random(9)
    words = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 9))) for _ in range(400)]
    prose = lambda: " ".join(rng.choices(words, k=120)).capitalize() + "."
    texts = {i: prose() for i in range(200)}
    junk = {i: " ".join(w + "%%%" for w in rng.choices(words, k=120)) for i in range(200, 300)}
    texts |= junk | {300: texts[0], 301: texts[0].upper(), 302: texts[1].replace(texts[1].split()[60], "x", 1)}
    extra = ("c", "i", "d", "s", "p", 7, "k")
    _write(spark, tmp_path, [(i, t, "en", f"s{i % 2}", len(t), *extra) for i, t in texts.items()],
           [(i, int(i < 200), 0) for i in range(300)], CLASHES)
    rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    kept = {r.doc_id for r in rows}
    assert not kept & set(junk)
    assert len(kept & {0, 300, 301}) <= 1 and len(kept & {1, 302}) <= 1
    assert len(kept) > 100
    assert all(r.decoded.lower() == texts[r.doc_id].lower() and len(r.ids) and r.copies == "c" and r.taken == 7
               for r in rows)


@pytest.mark.skipif(not HAS_MODEL, reason="TOKENIZER_DIR holds no model")
def test_pipeline_without_documents(spark, tmp_path):
    _write(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


@pytest.mark.parametrize("query,table,schema", [
    (near_duplicates.document_near_duplicates, "documents", DOCS),
    (topk_search.embedding_neighbours, "embeddings", "vec_id long, embedding array<float>"),
    (exact_duplicates.document_exact_duplicates, "documents", DOCS),
    (quality_rules.document_quality, "documents", DOCS),
    (repeated_passages.document_repeated_passages, "documents", DOCS),
    (site_boilerplate.page_main_text, "pages", "page_id long, url string, html string"),
    pytest.param(piece_encoding.document_pieces, "documents", DOCS,
                 marks=pytest.mark.skipif(not HAS_MODEL, reason="TOKENIZER_DIR holds no model")),
    (source_mixing.document_mix, "documents", DOCS),
    (language_id.document_languages, "documents", DOCS),
    (license_scan.document_licenses, "documents", DOCS)], ids=lambda q: getattr(q, "__name__", ""))
def test_tables_without_rows_give_none(spark, tmp_path, query, table, schema):
    _write(spark, tmp_path, [], [])
    if table != "documents":
        spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/{table}.parquet")
    assert query(spark, str(tmp_path)).collect() == []
