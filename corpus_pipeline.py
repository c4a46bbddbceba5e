"""From raw documents to encoded training text, in five stages.

Each stage takes ``(spark, docs, tables_dir)`` and works on all that the stage before it kept.
``docs`` has the columns of ``documents`` (doc_id, text, lang, source, n_chars); so does every
stage's result but the last's, which holds token ids.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.exact_duplicates import exact_duplicates
from quayside.llm.near_duplicates import near_duplicates
from quayside.llm.piece_encoding import encode_texts
from quayside.llm.quality_rules import score_quality
from quayside.llm.source_mixing import mix_sources
from quayside.llm.staging import selected, staged


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    scored = score_quality(docs.select("doc_id", "text"), spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return selected(docs, scored.where("predicted = 1").select("doc_id"))


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of equal texts: the one with the largest id."""
    return selected(docs, exact_duplicates(docs).where("kept").select("doc_id"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of similar texts: the one with the smallest id."""
    return selected(docs, near_duplicates(docs).where("kept").select("doc_id"))


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Sources in their target proportions.

    Texts stay whole: a document comes as often as the mix takes all of it, and once more if
    the mix takes at least half of it again. Documents not taken are absent.
    """
    copies = F.floor(F.col("taken") / F.greatest("size", F.lit(1)) + 0.5)
    taken = (mix_sources(docs).select("doc_id", copies.alias("copies")).where("copies > 0")
             .dropDuplicates(["doc_id"]))
    # The document travels as one value, so that its columns may have any name.
    rows = docs.select("doc_id", F.struct("*").alias("document"))
    return (rows.join(taken, "doc_id")
            .select("document", F.explode(F.sequence(F.lit(1).cast("long"), "copies")))
            .select("document.*"))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every text, and the text that they decode to."""
    return encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("quality", keep_good),
    ("exact_duplicates", drop_copies),
    ("near_duplicates", drop_near_copies),
    ("source_mix", mix),
    ("encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the whole ``documents`` table."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, tables_dir), name)
    return docs
