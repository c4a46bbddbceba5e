"""Golden tests of the ordered rules: one built row per reachable reason, including rows
that break two rules, blanks made of spaces and tabs, and unparseable text."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from quayside.operators.quality import label_bronze, label_silver, with_lineage
from quayside.specs import CUSTOMERS, DELIVERY_PARTNERS, ORDER_ITEMS, ORDERS, REASON

LANDED = dt.datetime(2026, 3, 5, 6, 0)
FILE_DATE = dt.date(2026, 3, 5)
OK_TS = "2026-03-04 10:00:00"


def _labels(spark, spec, rows, silver=True):
    cols = ", ".join(f"{c} string" for c in spec.columns)
    feed = (spark.createDataFrame(rows, cols)
            .withColumn("source_file", F.lit("landing/2026-03-05/x_2026-03-05.csv"))
            .withColumn("file_date", F.lit(FILE_DATE))
            .withColumn("landed_at", F.lit(LANDED)))
    labelled = label_bronze(with_lineage(feed, spec), spec)
    if silver:
        labelled = label_silver(labelled.drop(REASON), spec)
    return [r[REASON] for r in labelled.collect()]


def test_bronze_customer_rules(spark):
    rows = [
        (None, "n", "Pune", "9876543210", OK_TS),
        (" ", "n", "Pune", "9876543210", OK_TS),
        ("C1", "n", "Pune", "9876543210", None),
        ("C1", "n", "Pune", "9876543210", "  "),
        ("C1", "n", "Pune", "123", OK_TS),
        ("C1", "n", "Pune", None, OK_TS),                   # NULL phone passes the length rule
        ("\t", "n", "Pune", "9876543210", OK_TS),           # a tab is not blank
    ]
    assert _labels(spark, CUSTOMERS, rows, silver=False) == [
        "NULL_CUSTOMER_ID", "EMPTY_CUSTOMER_ID", "NULL_UPDATED_AT", "EMPTY_UPDATED_AT",
        "INVALID_PHONE", None, None]


def test_bronze_item_rules_check_both_keys_in_order(spark):
    rows = [
        (None, None, "R", "Tea", "1", "50.00", OK_TS),
        ("I1", None, "R", "Tea", "1", "50.00", OK_TS),
        ("I1", " ", "R", "Tea", "1", "50.00", OK_TS),
    ]
    assert _labels(spark, ORDER_ITEMS, rows, silver=False) == [
        "NULL_ORDER_ITEM_ID", "NULL_ORDER_ID", "EMPTY_ORDER_ID"]


def test_silver_order_rules(spark):
    def order(**kw):
        base = dict(order_id="O1", customer_id="C1", order_date="2026-03-04",
                    amount="100.00", payment_status="SUCCESS", order_status="COMPLETED",
                    updated_at=OK_TS, restaurant_id="R1", partner_id="P1")
        base.update(kw)
        return tuple(base[c] for c in ORDERS.columns)
    rows = [
        order(),
        order(updated_at="soon"),
        order(updated_at="31/02/2026"),
        order(updated_at="2027-01-01 00:00:00"),
        order(customer_id=None, amount="-100"),               # two rules: the first wins
        order(customer_id=" "),
        order(order_date=" "),
        order(order_date="2026-03-06"),
        order(amount=" "),
        order(amount="0"),
        order(payment_status="\t"),                            # a tab is not blank
        order(order_status=None),
        order(restaurant_id=" "),
        order(partner_id=None),
        order(partner_id=None, order_status="PLACED"),         # only completed needs one
        order(order_date="junk"),
        order(amount="abc"),
        order(amount="NaN"),
        order(updated_at="04/03/2026"),                        # day-first with slashes
        order(updated_at="03-04-2026"),                        # month-first with dashes
    ]
    assert _labels(spark, ORDERS, rows) == [
        None, "invalid date format", "invalid date format", "updated_at is in future",
        "customer_id is null", "customer_id is empty", "order_date is empty",
        "order_date is in future", "amount is empty", "amount is invalid", None,
        "order_status is null", "restaurant_id is empty", "partner_id is null", None,
        "order_date is not parseable", "amount is not parseable", "amount is not parseable",
        None, None]


def test_silver_item_and_partner_rules(spark):
    def item(q, p):
        return ("I1", "O1", "R1", "Tea", q, p, OK_TS)
    rows = [item("2", "50.00"), item(" ", "1"), item(None, "1"), item("two", "1"),
            item("-1", "1"), item("2.0", "1"), item("0", "1"), item("1", None),
            item("1", "-45.00"), item("1", "0"), item("1", "₹250")]
    assert _labels(spark, ORDER_ITEMS, rows) == [
        None, "quantity is empty", "quantity is null", "non-digit quantity",
        "non-digit quantity", "non-digit quantity", None, "price is null", "negative price",
        None, "price is not parseable"]

    def partner(r):
        return ("P1", "n", "Pune", r, OK_TS)
    rows = [partner("4.5"), partner("5.5"), partner("-1"), partner("abc"), partner(None),
            partner("5"), partner("4.5 ")]
    got = _labels(spark, DELIVERY_PARTNERS, rows)
    assert got[:6] == [None, "non-digit rating", "non-digit rating", "rating is null",
                       "rating is null", None]
