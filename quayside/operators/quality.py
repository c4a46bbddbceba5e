"""Bronze and silver validation: ordered rules, quarantine split and the quality gate.

A row is labelled with the *first* rule that holds, in one CASE expression; rules that
evaluate to NULL never fire. Labelling is a narrow projection (no shuffle); the gate is a
partial/final aggregate per batch joined back through a broadcast of one row per batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.parsing import parse_version
from quayside.functions.text import first_failure
from quayside.specs import (
    B_BATCH_ID,
    B_INGEST_DATE,
    B_INGESTION_TS,
    B_SOURCE_FILE,
    BRONZE_LINEAGE,
    FILE_COLUMNS,
    FILE_DATE,
    LANDED_AT,
    REASON,
    SOURCE_FILE,
    VERSION,
    VERSION_TEXT,
    EntitySpec,
)


def batch_label(file_date: Column) -> Column:
    """The batch id of one partition date: ``BATCH_<yyyy-MM-dd>``.

    Deterministic, so a retry of the same date reuses the same id.
    """
    return F.concat(F.lit("BATCH_"), file_date.cast("date").cast("string"))


def with_lineage(feed: DataFrame, spec: EntitySpec) -> DataFrame:
    """Landed feed rows to bronze shape: business columns as text plus four lineage columns.

    The spec's columns come first, then further ones of the feed. All are cast to string;
    nothing is trimmed or case-folded. ``file_columns`` is kept if the feed has it.
    """
    present = [c for c in feed.columns if c not in (SOURCE_FILE, LANDED_AT, FILE_DATE, FILE_COLUMNS)]
    business = [c for c in spec.columns if c in present] + [c for c in present if c not in spec.columns]
    return feed.select(
        *[F.col(f"`{c}`").cast("string").alias(c) for c in business],
        *[c for c in feed.columns if c == FILE_COLUMNS],
        F.col(SOURCE_FILE).alias(B_SOURCE_FILE),
        F.col(LANDED_AT).alias(B_INGESTION_TS),
        F.col(FILE_DATE).alias(B_INGEST_DATE),
        batch_label(F.col(FILE_DATE)).alias(B_BATCH_ID),
    )


def label_bronze(bronze_rows: DataFrame, spec: EntitySpec) -> DataFrame:
    """Add ``quarantine_reason``: the first structural rule that holds, else NULL."""
    return bronze_rows.withColumn(REASON, first_failure(spec.bronze_rules()))


def contract_check(bronze_rows: DataFrame, spec: EntitySpec, expected: DataFrame | None = None
                   ) -> DataFrame:
    """Per batch: ``row_count``, ``columns`` (all that its files have), ``missing_columns`` (the
    mandatory ones that one of its files lacks) and ``passed``, whether it may be written.

    An empty batch or one lacking a mandatory column fails; extra columns pass. A batch without
    rows only appears if ``expected`` (``_batch_id``) names it.
    """
    mandatory = F.array(*map(F.lit, spec.mandatory))
    if FILE_COLUMNS in bronze_rows.columns:
        # One set of columns per distinct header: a few per batch.
        checked = (bronze_rows.groupBy(B_BATCH_ID, FILE_COLUMNS).agg(F.count(F.lit(1)).alias("_rows"))
                   .groupBy(B_BATCH_ID).agg(F.sum("_rows").alias("row_count"),
                                            F.collect_set(FILE_COLUMNS).alias("_headers")))
    else:
        held = F.array(*[F.lit(c) for c in bronze_rows.columns if c not in BRONZE_LINEAGE])
        checked = (bronze_rows.groupBy(B_BATCH_ID).agg(F.count(F.lit(1)).alias("row_count"))
                   .withColumn("_headers", F.array(held)))
    if expected is not None:
        checked = expected.select(B_BATCH_ID).distinct().join(checked, B_BATCH_ID, "left").fillna(0, ["row_count"])
    lacking = F.transform("_headers", lambda header: F.array_except(mandatory, header))
    columns = lambda lists: F.coalesce(F.array_sort(F.array_distinct(F.flatten(lists))),
                                       F.array().cast("array<string>"))
    return (checked.select(B_BATCH_ID, "row_count", columns(F.col("_headers")).alias("columns"),
                           columns(lacking).alias("missing_columns"))
            .withColumn("passed", (F.col("row_count") > 0) & (F.size("missing_columns") == 0)))


def label_silver(bronze_valid: DataFrame, spec: EntitySpec) -> DataFrame:
    """Add ``version`` (the parsed ``updated_at``) and ``quarantine_reason``: the first
    business rule that holds, else NULL."""
    with_version = bronze_valid.withColumn(VERSION, parse_version(F.col(VERSION_TEXT))).drop(REASON)
    typed = with_version.withColumns({f"_typed_{c}": value for c, value in spec.typed().items()})
    # Exploded from one element, the reason is worked out once per row. Spark would move a filter on a
    # plain column below it, and there repeat all rules and parse the version anew in each.
    reason = F.explode(F.array(first_failure(spec.all_silver_rules())))
    return typed.select(*with_version.columns, reason.alias(REASON))


def gate_decision(counts: DataFrame, threshold: Column) -> DataFrame:
    """Add ``invalid_pct``, ``threshold_pct`` and ``passed``.

    ``passed`` is false only when ``100 * quarantined > threshold * read`` (compared in
    integers, so equality passes). A missing threshold gives ``passed`` NULL, which callers
    treat as a failure: an unconfigured pipeline holds its batches back.
    """
    read, bad = F.col("rows_read"), F.col("quarantined_rows")
    return (counts
            .withColumn("invalid_pct",
                        F.when(read == 0, F.lit(0.0))
                        .otherwise(bad.cast("double") * 100.0 / read.cast("double")))
            .withColumn("threshold_pct", threshold.cast("int"))
            .withColumn("passed", ~(bad * 100 > F.col("threshold_pct").cast("long") * read)))
