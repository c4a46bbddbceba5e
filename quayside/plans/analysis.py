"""Queries for analysts and operators over a tables folder: order details, missing
references, restated daily totals and the silver quarantine.

Each function takes ``(spark, tables_dir)`` and replays the landed feeds into silver first.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators import analysis
from quayside.plans import duckdb_sql
from quayside.plans.replay import SilverReplay, replay, silver_labelled
from quayside.session import new_work_dir
from quayside.sinks.tables import replace_batches
from quayside.sources.tables import read_feed, read_table
from quayside.specs import ENTITIES, ORDERS, REASON, EntitySpec


def _replay(spark: SparkSession, tables_dir: str, spec: EntitySpec) -> SilverReplay:
    settings = read_table(spark, tables_dir, "threshold_settings")
    return replay(read_feed(spark, tables_dir, spec), settings, spec)


def _silver(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return {name: _replay(spark, tables_dir, spec).snapshot for name, spec in ENTITIES.items()}


def order_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One wide row per current order."""
    silver = _silver(spark, tables_dir)
    return analysis.order_details(silver["orders"], silver["customers"], silver["restaurants"],
                                  silver["delivery_partners"], silver["order_items"])


def missing_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids that silver rows name and silver does not hold, with the money at stake."""
    return analysis.missing_references(_silver(spark, tables_dir))


def daily_total_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each order batch changed the totals of the business days it touched."""
    return analysis.daily_total_restatements(_replay(spark, tables_dir, ORDERS).changes)


def unresolved_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected records of which no version ever reached silver."""
    found = []
    for spec in ENTITIES.values():
        done = _replay(spark, tables_dir, spec)
        found.append(analysis.unresolved_records(done.quarantine, done.snapshot, spec))
    return reduce(DataFrame.unionByName, found)


def write_quarantine(rejected: DataFrame, spec: EntitySpec, path: str, batches: list[str]) -> None:
    """Store an entity's rejected rows with the time of quarantine. The rows of ``batches``
    are replaced, also when none is left."""
    rows = (analysis.readable_quarantine(rejected, spec)
            .withColumn("quarantined_at", F.current_timestamp())
            .withColumn("batch", F.col("file_date").cast("string")))
    replace_batches(rows, path, "batch", batches)


def silver_quarantine_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row that a business rule rejects, as the quarantine stores it."""
    root = new_work_dir(spark, "silver-quarantine")
    stored = []
    for spec in ENTITIES.values():
        feed = read_feed(spark, tables_dir, spec)
        rejected = silver_labelled(feed, spec).filter(F.col(REASON).isNotNull())
        dates = feed.select(F.col("file_date").cast("string")).distinct().collect()   # one row per batch
        write_quarantine(rejected, spec, f"{root}/{spec.name}", [r[0] for r in dates])
        schema = analysis.readable_quarantine(rejected, spec).schema
        stored.append(spark.read.schema(schema).parquet(f"{root}/{spec.name}"))
    every = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), stored)
    return every.select("entity", "file_date", *QUARANTINE_COLUMNS, "bronze_updated_at", REASON,
                        "_bronze_ingestion_ts", "_source_file")


QUARANTINE_COLUMNS = (
    "customer_id", "customer_name", "city", "phone", "restaurant_id", "restaurant_name", "cuisine",
    "partner_id", "partner_name", "rating", "order_id", "order_date", "amount", "payment_status",
    "order_status", "order_item_id", "item_name", "quantity", "price")


# ---- reference SQL (DuckDB), used by the tests as an independent check ---------------

_SILVER = "WITH " + ", ".join(f"{name} AS MATERIALIZED ({sql})"
                              for name, sql in duckdb_sql.SILVER_SQL.items())

ORDER_DETAILS_SQL = f"""
{_SILVER}
SELECT o.order_id, o.order_date, o.order_status, o.payment_status, o.amount,
       o.customer_id, c.customer_name, c.city, o.restaurant_id, r.restaurant_name, r.city, r.cuisine,
       o.partner_id, p.partner_name, p.rating,
       CAST(coalesce((SELECT sum(quantity) FROM order_items i WHERE i.order_id = o.order_id), 0) AS BIGINT),
       CAST(coalesce((SELECT sum(quantity * CAST(price AS DECIMAL(28,10))) FROM order_items i
                      WHERE i.order_id = o.order_id), 0) AS DOUBLE)
FROM orders o LEFT JOIN customers c ON c.customer_id = o.customer_id
LEFT JOIN restaurants r ON r.restaurant_id = o.restaurant_id
LEFT JOIN delivery_partners p ON p.partner_id = o.partner_id
"""

MISSING_REFERENCES_SQL = f"{_SILVER}, named AS (" + " UNION ALL ".join(
    f"SELECT '{child}' AS child, '{parent}' AS parent, {key} AS missing_id, "
    + ("CAST(amount AS DECIMAL(38,10))" if child == "orders"
       else "quantity * CAST(price AS DECIMAL(28,10))")
    + f" AS value FROM {child} WHERE {key} NOT IN (SELECT {key} FROM {parent})"
    for child, parent, key in analysis.REFERENCES) + """)
SELECT child, parent, missing_id, count(*) AS child_rows, CAST(sum(value) AS DOUBLE) AS value
FROM named WHERE trim(missing_id, ' ') <> '' GROUP BY ALL
"""

# The stored table is rebuilt as of each batch: per order the highest version so far.
DAILY_TOTAL_RESTATEMENTS_SQL = f"""
WITH p AS MATERIALIZED (
  SELECT file_date, order_id, version, {duckdb_sql.iso_date('order_date')} AS d,
         CAST({duckdb_sql.finite_number('amount')} AS DECIMAL(38,10)) AS a
  FROM ({duckdb_sql.passing_winners(ORDERS)})),
batches AS (SELECT DISTINCT file_date AS f FROM p),
after AS (SELECT * FROM p JOIN batches ON file_date <= f
          QUALIFY row_number() OVER (PARTITION BY f, order_id ORDER BY version DESC, file_date) = 1),
before AS (SELECT * FROM p JOIN batches ON file_date < f
           QUALIFY row_number() OVER (PARTITION BY f, order_id ORDER BY version DESC, file_date) = 1),
touched AS (SELECT f, d FROM after WHERE file_date = f
            UNION SELECT f, before.d FROM before JOIN after USING (f, order_id) WHERE after.file_date = f),
x AS (SELECT f, d, count(*) AS n, sum(a) AS s FROM before GROUP BY f, d),
y AS (SELECT f, d, count(*) AS n, sum(a) AS s FROM after GROUP BY f, d)
SELECT f AS file_date, d AS order_date, coalesce(x.n, 0) AS orders_before, coalesce(y.n, 0) AS orders_after,
       CAST(coalesce(x.s, 0) AS DOUBLE) AS revenue_before, CAST(coalesce(y.s, 0) AS DOUBLE) AS revenue_after,
       d < f AS is_restatement
FROM touched LEFT JOIN x USING (f, d) LEFT JOIN y USING (f, d)
"""

UNRESOLVED_QUARANTINE_SQL = " UNION ALL ".join(f"""
SELECT '{s.name}' AS entity, {s.keys[0]} AS record_id,
       {s.keys[1] if len(s.keys) > 1 else 'NULL'} AS item_order_id, count(*) AS rejected_rows,
       min(file_date) AS first_file_date, max(file_date) AS last_file_date,
       list_sort(list(DISTINCT reason)) AS reasons
FROM ({duckdb_sql.labelled(s)}) WHERE reason IS NOT NULL
AND ({', '.join(s.keys)}) NOT IN (SELECT ({', '.join(s.keys)}) FROM ({duckdb_sql.silver_table(s)}))
GROUP BY {', '.join(s.keys)}""" for s in ENTITIES.values())


def _quarantine_sql(spec: EntitySpec) -> str:
    def shown(column: str) -> str:
        if column not in spec.columns:
            return "NULL"
        if column == "order_date":
            return duckdb_sql.iso_date(column)
        if column == "quantity":
            return (r"CASE WHEN regexp_matches(quantity, '^\s*[+-]?[0-9]+\s*$') "
                    "THEN TRY_CAST(trim(quantity) AS INTEGER) END")
        return duckdb_sql.finite_number(column) if column in analysis.READABLE else column

    columns = ", ".join(f"{shown(c)} AS {c}" for c in QUARANTINE_COLUMNS)
    return (f"SELECT '{spec.name}' AS entity, file_date, {columns}, updated_at AS bronze_updated_at, "
            f"reason AS quarantine_reason, landed_at AS _bronze_ingestion_ts, source_file AS _source_file "
            f"FROM ({duckdb_sql.labelled(spec)}) WHERE reason IS NOT NULL")


SILVER_QUARANTINE_ROWS_SQL = " UNION ALL ".join(map(_quarantine_sql, ENTITIES.values()))
