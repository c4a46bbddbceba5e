"""What keeps the work in proportion to the input: nothing done twice, no task that gets it all."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from quayside.functions.parsing import VERSION_FORMS, parse_version
from quayside.operators.analysis import missing_references
from quayside.operators.quality import contract_check, label_silver
from quayside.sinks.tables import replace_partitions
from quayside.specs import ORDER_ITEMS, ORDERS, REASON


def test_version_is_parsed_once_when_labelled_rows_are_filtered(spark):
    rows = spark.createDataFrame([], ", ".join(f"{c} string" for c in ORDER_ITEMS.columns) + ", _ingestion_ts timestamp")
    valid = label_silver(rows, ORDER_ITEMS).filter(F.col(REASON).isNull())
    plan = valid._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("RLIKE(updated_at") == len(VERSION_FORMS)


def test_amount_and_date_are_read_once_for_all_rules(spark):
    rows = spark.createDataFrame([], ", ".join(f"{c} string" for c in ORDERS.columns) + ", _ingestion_ts timestamp")
    labelled = label_silver(rows, ORDERS)
    plan = labelled._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("RLIKE(amount") == plan.count("RLIKE(order_date") == 1
    assert labelled.columns == [*rows.columns, "version", REASON]


def test_versions_are_read_without_an_offset(spark):
    rows = spark.createDataFrame([("2026-03-01 10:20:30",), ("01/03/2026",)], "updated_at string")
    read = rows.select(F.unix_seconds(parse_version(F.col("updated_at"))).alias("s"))
    assert "+00:00" not in read._jdf.queryExecution().optimizedPlan().toString()
    assert [r["s"] for r in read.collect()] == [1772360430, 1772323200]


def test_rewritten_tables_pack_their_ids(spark, tmp_path):
    replace_partitions(spark.range(10).withColumn("part", F.lit(1)), str(tmp_path / "t"), ["part"])
    assert list((tmp_path / "t").glob("part=1/*.zstd.parquet"))


def test_contract_check_collects_no_columns_per_row(spark):
    rows = spark.createDataFrame([("a", "B1"), ("b", "B1")], "order_item_id string, _batch_id string")
    checked = contract_check(rows, ORDER_ITEMS)
    assert "collect_set" not in checked._jdf.queryExecution().optimizedPlan().toString()
    found, = checked.collect()
    assert (found["row_count"], found["columns"], found["passed"]) == (2, ["order_item_id"], False)


def test_missing_references_read_each_table_once(spark):
    def table(schema, *rows):
        return spark.createDataFrame(rows, schema)

    silver = {
        "customers": table("customer_id string", ("C1",), ("C1",), (None,), (" ",)),
        "restaurants": table("restaurant_id string", ("R1",)),
        "delivery_partners": table("partner_id string"),
        "orders": table("order_id string, customer_id string, restaurant_id string, partner_id string, amount double",
                        ("O1", "C1", "R1", None, 1.0), ("O1", "c1", "R2", " ", 0.1), ("O2", "c1", "R2", "\t", 0.2),
                        (None, "C1", "R2", "", None)),
        "order_items": table("order_id string, restaurant_id string, quantity int, price double",
                             ("O1", "R2", 2, 1.5), ("O3", "R1", None, 1.0), (None, None, 1, 1.0), (" ", "R2", 1, 1.0))}
    missing = missing_references(silver)
    assert sorted(map(tuple, missing.collect())) == [
        ("order_items", "orders", "O3", 1, None), ("order_items", "restaurants", "R2", 2, 4.0),
        ("orders", "customers", "c1", 2, 0.3), ("orders", "delivery_partners", "\t", 1, 0.2),
        ("orders", "restaurants", "R2", 3, 0.3)]
    plan = missing._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("LogicalRDD") + plan.count("LocalRelation") == 5 and "Join" not in plan
