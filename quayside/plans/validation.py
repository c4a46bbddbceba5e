"""Validation and change queries over a tables folder: version parsing, rule labels, the
per-batch quality gate, deduplicated versions, change classes and their counts.

Every function takes ``(spark, tables_dir)`` and returns a lazy DataFrame; all five
entities share the same generic operators, driven by their specs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.parsing import parse_version
from quayside.operators.changes import change_counts
from quayside.operators.config import threshold_lookup as _threshold_lookup
from quayside.plans import duckdb_sql
from quayside.plans.replay import (
    BRONZE_REASON,
    change_rows,
    labelled_all,
    replay,
)
from quayside.sources.tables import read_feed, read_table
from quayside.specs import (
    B_INGEST_DATE,
    B_INGESTION_TS,
    B_SOURCE_FILE,
    CUSTOMERS,
    DELIVERY_PARTNERS,
    ENTITIES,
    ORDER_ITEMS,
    ORDERS,
    REASON,
    RESTAURANTS,
    VERSION,
    EntitySpec,
)


def _settings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "threshold_settings")


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def version_parsing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order feed row with its ``updated_at`` text read as a UTC version."""
    feed = read_feed(spark, tables_dir, ORDERS)
    return feed.select("source_file", "order_id", "updated_at",
                       parse_version(F.col("updated_at")).alias("version"))


# ---- rule labels -------------------------------------------------------------------------

def rule_labels(spark: SparkSession, tables_dir: str, spec: EntitySpec,
                text_columns: tuple[str, ...]) -> DataFrame:
    """Bronze-valid rows of one feed with their version and first failing silver rule."""
    rows = labelled_all(read_feed(spark, tables_dir, spec), spec)
    return (rows.filter(F.col(BRONZE_REASON).isNull())
            .select(F.col(B_SOURCE_FILE).alias("source_file"), *text_columns,
                    VERSION, F.col(REASON).alias("reason")))


def customer_rule_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rule_labels(spark, tables_dir, CUSTOMERS, ("customer_id", "updated_at"))


def restaurant_rule_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rule_labels(spark, tables_dir, RESTAURANTS, ("restaurant_id", "updated_at"))


def partner_rule_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rule_labels(spark, tables_dir, DELIVERY_PARTNERS, ("partner_id", "updated_at"))


def order_rule_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rule_labels(spark, tables_dir, ORDERS, ("order_id", "updated_at"))


def order_item_rule_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rule_labels(spark, tables_dir, ORDER_ITEMS, ("order_item_id", "order_id"))


# ---- deduplicated versions and change classes --------------------------------------------

def _replay(spark: SparkSession, tables_dir: str, spec: EntitySpec):
    return replay(read_feed(spark, tables_dir, spec), _settings(spark, tables_dir), spec)


def latest_versions(spark: SparkSession, tables_dir: str, spec: EntitySpec) -> DataFrame:
    """Per batch and key the newest valid row (whatever the gate decides), as text."""
    w = _replay(spark, tables_dir, spec).winners
    payload = [c for c in spec.payload]
    return w.select(F.col(B_INGEST_DATE).alias("file_date"), *spec.keys, *payload,
                    VERSION, F.col(B_INGESTION_TS).alias("landed_at"),
                    F.col(B_SOURCE_FILE).alias("source_file"))


def order_latest_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_versions(spark, tables_dir, ORDERS)


def order_item_latest_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_versions(spark, tables_dir, ORDER_ITEMS).drop("source_file")


def order_change_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return change_rows(_replay(spark, tables_dir, ORDERS))


def order_item_change_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return change_rows(_replay(spark, tables_dir, ORDER_ITEMS))


# ---- per-batch gate and change counts ----------------------------------------------------

def silver_quality_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per entity and batch date: rows read, valid, quarantined and the gate decision."""
    frames = []
    for name, spec in ENTITIES.items():
        gate = _replay(spark, tables_dir, spec).gate
        frames.append(gate.select(F.lit(name).alias("entity"),
                                  F.col(B_INGEST_DATE).alias("file_date"),
                                  "rows_read", "valid_rows", "quarantined_rows",
                                  "invalid_pct", "threshold_pct",
                                  F.coalesce(F.col("passed"), F.lit(False)).alias("passed")))
    return _union(frames)


def silver_change_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per entity and passing batch: deduplicated rows by operation, zero-filled."""
    frames = []
    counters = ["deduplicated_rows", "inserted_rows", "updated_rows", "stale_rows",
                "late_rows"]
    for name, spec in ENTITIES.items():
        r = _replay(spark, tables_dir, spec)
        counts = change_counts(r.changes, [B_INGEST_DATE])
        # One row per batch on both sides.
        passing = r.gate.filter(F.col("passed")).select(B_INGEST_DATE)
        joined = passing.join(counts, B_INGEST_DATE, "left")
        frames.append(joined.select(
            F.lit(name).alias("entity"), F.col(B_INGEST_DATE).alias("file_date"),
            *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counters]))
    return _union(frames)


def threshold_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current integer invalid-row threshold per pipeline."""
    return _threshold_lookup(_settings(spark, tables_dir))


def quarantine_reason_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined rows per layer, entity and reason (silver counts ignore the gate)."""
    frames = []
    for name, spec in ENTITIES.items():
        rows = labelled_all(read_feed(spark, tables_dir, spec), spec)
        reason = (F.when(F.col(BRONZE_REASON).isNotNull(),
                         F.struct(F.lit("bronze").alias("layer"),
                                  F.col(BRONZE_REASON).alias("reason")))
                  .when(F.col(REASON).isNotNull(),
                        F.struct(F.lit("silver").alias("layer"),
                                 F.col(REASON).alias("reason"))))
        tagged = rows.select(reason.alias("r")).filter(F.col("r").isNotNull())
        frames.append(tagged.groupBy(F.col("r.layer").alias("layer"),
                                     F.col("r.reason").alias("reason"))
                      .agg(F.count(F.lit(1)).alias("rows"))
                      .select("layer", F.lit(name).alias("entity"), "reason", "rows"))
    return _union(frames)


# ---- reference SQL (DuckDB) --------------------------------------------------------------

def _labels_sql(spec: EntitySpec, cols: str) -> str:
    return f"SELECT source_file, {cols}, version, reason FROM ({duckdb_sql.labelled(spec)})"


ORDER_RULE_LABELS_SQL = _labels_sql(ORDERS, "order_id, updated_at")
CUSTOMER_RULE_LABELS_SQL = _labels_sql(CUSTOMERS, "customer_id, updated_at")
RESTAURANT_RULE_LABELS_SQL = _labels_sql(RESTAURANTS, "restaurant_id, updated_at")
PARTNER_RULE_LABELS_SQL = _labels_sql(DELIVERY_PARTNERS, "partner_id, updated_at")
ORDER_ITEM_RULE_LABELS_SQL = _labels_sql(ORDER_ITEMS, "order_item_id, order_id")

VERSION_PARSING_SQL = (f"SELECT source_file, order_id, updated_at, {duckdb_sql.version()} "
                       f"AS version FROM order_feed")

ORDER_CHANGE_CLASSES_SQL = duckdb_sql.change_classes(ORDERS)
ORDER_ITEM_CHANGE_CLASSES_SQL = duckdb_sql.change_classes(ORDER_ITEMS)

ORDER_LATEST_VERSIONS_SQL = (
    "SELECT file_date, order_id, customer_id, order_date, amount, payment_status, "
    "order_status, restaurant_id, partner_id, version, landed_at, source_file FROM ("
    + duckdb_sql.winners(ORDERS) + ")")
ORDER_ITEM_LATEST_VERSIONS_SQL = (
    "SELECT file_date, order_item_id, order_id, restaurant_id, item_name, quantity, price, "
    "version, landed_at FROM (" + duckdb_sql.winners(ORDER_ITEMS) + ")")

THRESHOLD_LOOKUP_SQL = """
SELECT pipeline_name, arg_max(v, (updated_at, coalesce(v, -2147483648))) AS threshold_pct
FROM (SELECT pipeline_name, updated_at, TRY_CAST(trim(config_value, ' ') AS INTEGER) AS v
      FROM threshold_settings WHERE config_key = 'invalid_threshold_pct')
GROUP BY pipeline_name
"""


def _gate_sql(spec: EntitySpec) -> str:
    return f"""
SELECT '{spec.name}' AS entity, file_date, rows_read, rows_read - bad AS valid_rows,
       bad AS quarantined_rows,
       CASE WHEN rows_read = 0 THEN 0.0 ELSE bad * 100.0 / rows_read END AS invalid_pct,
       t AS threshold_pct, coalesce(NOT (100 * bad > t * rows_read), false) AS passed
FROM (SELECT file_date,
             count(*) FILTER (WHERE b IS NULL) AS rows_read,
             count(*) FILTER (WHERE b IS NULL AND reason IS NOT NULL) AS bad,
             {duckdb_sql.threshold(spec)} AS t
      FROM (SELECT file_date, b, CASE WHEN b IS NULL THEN
                {duckdb_sql.case(duckdb_sql.silver_rules(spec))} END AS reason
            FROM (SELECT *, {duckdb_sql.case(duckdb_sql.bronze_rules(spec))} AS b,
                         {duckdb_sql.version()} AS version FROM {spec.feed_table}))
      GROUP BY file_date)"""


SILVER_QUALITY_GATE_SQL = " UNION ALL ".join(_gate_sql(s) for s in ENTITIES.values())


def _change_counts_sql(spec: EntitySpec) -> str:
    return f"""
SELECT '{spec.name}' AS entity, g.file_date,
       count(c.operation) AS deduplicated_rows,
       count(*) FILTER (WHERE c.operation = 'INSERT') AS inserted_rows,
       count(*) FILTER (WHERE c.operation = 'UPDATE') AS updated_rows,
       count(*) FILTER (WHERE c.operation = 'STALE') AS stale_rows,
       count(*) FILTER (WHERE c.operation = 'LATE') AS late_rows
FROM (SELECT file_date FROM ({_gate_sql(spec)}) WHERE passed) g
LEFT JOIN ({duckdb_sql.change_classes(spec)}) c ON g.file_date = c.file_date
GROUP BY g.file_date"""


SILVER_CHANGE_COUNTS_SQL = " UNION ALL ".join(_change_counts_sql(s)
                                              for s in ENTITIES.values())
