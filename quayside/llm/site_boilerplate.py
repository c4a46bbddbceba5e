"""Dropping lines that most pages of a web site share, such as menus and footers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.staging import staged

MAX_RATIO = 0.3
MIN_PAGES = 3
INLINE_TAG = r"(?i)</?(?:a|abbr|b|code|em|i|mark|q|s|small|span|strong|sub|sup|u)(?:\s[^>]*)?>"
BREAK = (r"(?is)\s*(?:<script\b.*?</script\s*>|<style\b.*?</style\s*>|<!--.*?-->|<[^>]*>|[\r\n])\s*")


def drop_site_boilerplate(pages: DataFrame, max_ratio: float = MAX_RATIO,
                          min_pages: int = MIN_PAGES) -> DataFrame:
    """Drop the lines of ``pages(page_id, url, html)`` that are frequent on their own site.

    A line is the text between two block tags or line breaks, without scripts and comments.
    It is boilerplate if more than ``max_ratio`` of its host's pages have it and at least
    ``min_pages`` do. Returns ``page_id, host, n_lines, n_dropped, text`` with one row per
    page; ``text`` holds the other lines in order. A null or empty page has no lines and an
    empty text. Pages whose url is null or names no host are a site of their own.

    On average a page has fewer than ``lines / max_ratio`` boilerplate lines for its host, so
    a host's list stays small however many pages it has; pages are never gathered by host.
    """
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[^/?#]*//(?:[^/?#@]*@)?([^/?#:]+)", 1))
    lines = F.filter(F.split(F.regexp_replace(F.coalesce("html", F.lit("")), INLINE_TAG, ""), BREAK),
                     lambda line: F.trim(line) != "")
    cut = staged(pages.select("page_id", host.alias("host"), lines.alias("lines")), "lines")

    sites = cut.groupBy("host").agg(F.count("*").alias("pages")).where(F.col("pages") >= min_pages)
    counts = staged(
        cut.select("host", F.explode(F.array_distinct(F.transform("lines", lambda x: F.xxhash64(x)))).alias("line"))
        .groupBy("host", "line").count().where(F.col("count") >= min_pages), "counts")
    frequent = staged(
        counts.join(staged(sites, "sites"), "host").where(F.col("count") > max_ratio * F.col("pages"))
        .groupBy("host").agg(F.collect_set("line").alias("boilerplate")), "frequent")

    known = F.coalesce("boilerplate", F.array().cast("array<bigint>"))
    kept = F.filter("lines", lambda line: ~F.array_contains(known, F.xxhash64(line)))
    return (cut.join(frequent, "host", "left").withColumn("kept", kept)
            .select("page_id", "host", F.size("lines").alias("n_lines"),
                    (F.size("lines") - F.size("kept")).alias("n_dropped"),
                    F.array_join("kept", "\n").alias("text")))


def page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole ``pages`` table without the boilerplate of each site."""
    return drop_site_boilerplate(spark.read.parquet(f"{tables_dir}/pages.parquet"))
