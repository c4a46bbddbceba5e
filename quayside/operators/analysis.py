"""Tables for analysts and operators: orders with all their parties, ids that name nobody,
restated daily totals and rejected records that never got through.

Children are summed per id before they meet their parents, so a hot restaurant or a key
with many rejected versions joins as one row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.parsing import parse_finite_number, parse_iso_date
from quayside.functions.text import is_blank
from quayside.operators.changes import OPERATION, SEQ
from quayside.operators.marts import MONEY, money_total
from quayside.specs import (
    B_INGEST_DATE,
    B_INGESTION_TS,
    B_SOURCE_FILE,
    REASON,
    VERSION_TEXT,
    EntitySpec,
)


def order_details(orders: DataFrame, customers: DataFrame, restaurants: DataFrame,
                  partners: DataFrame, items: DataFrame) -> DataFrame:
    """Every order with its customer, restaurant and partner (NULL where silver has none)
    and the quantity and value of its items (0 without items)."""
    sold = items.groupBy("order_id").agg(
        F.sum("quantity").cast("bigint").alias("items_sold"),
        money_total(F.col("quantity") * F.col("price")).alias("items_value"))
    customer = customers.select("customer_id", "customer_name",
                                F.col("city").alias("customer_city"))
    restaurant = restaurants.select("restaurant_id", "restaurant_name",
                                    F.col("city").alias("restaurant_city"), "cuisine")
    partner = partners.select("partner_id", "partner_name",
                              F.col("rating").alias("partner_rating"))
    return (orders.join(sold, "order_id", "left")
            .join(customer, "customer_id", "left")
            .join(restaurant, "restaurant_id", "left")
            .join(partner, "partner_id", "left")
            .select("order_id", "order_date", "order_status", "payment_status", "amount",
                    "customer_id", "customer_name", "customer_city",
                    "restaurant_id", "restaurant_name", "restaurant_city", "cuisine",
                    "partner_id", "partner_name", "partner_rating",
                    F.coalesce("items_sold", F.lit(0)).cast("bigint").alias("items_sold"),
                    F.coalesce("items_value", F.lit(0.0)).alias("items_value")))


# Which id of which silver table must exist in which other one.
REFERENCES = (
    ("orders", "customers", "customer_id"),
    ("orders", "restaurants", "restaurant_id"),
    ("orders", "delivery_partners", "partner_id"),
    ("order_items", "orders", "order_id"),
    ("order_items", "restaurants", "restaurant_id"),
)


def missing_references(silver: dict[str, DataFrame]) -> DataFrame:
    """Per child table, parent table and id that the parent lacks: the rows naming the id
    and their value. NULL and blank ids name nobody.

    Each table is read once. Of every reference it gives the ids that it names or holds, and
    these meet in one aggregate; an id is missing when all its rows name it.
    """
    value = {"orders": F.col("amount"), "order_items": F.col("quantity") * F.col("price")}
    ids = []
    for table in dict.fromkeys(t for child, parent, _ in REFERENCES for t in (child, parent)):
        entries = [F.struct(F.lit(i).alias("reference"), F.col(key).alias("missing_id"),
                            F.lit(table == child).alias("is_named"),
                            (value[child] if table == child else F.lit(None).cast("double")).alias("value"))
                   for i, (child, parent, key) in enumerate(REFERENCES) if table in (child, parent)]
        ids.append(silver[table].select(F.inline(F.array(*entries))))
    missing = (reduce(DataFrame.unionByName, ids).filter(~is_blank(F.col("missing_id")))
               .groupBy("reference", "missing_id")
               .agg(F.count(F.lit(1)).alias("child_rows"), money_total(F.col("value")).alias("value"),
                    F.bool_and("is_named").alias("is_missing"))
               .filter("is_missing"))

    def name(part: int) -> Column:
        return F.array(*[F.lit(reference[part]) for reference in REFERENCES])[F.col("reference")]

    return missing.select(name(0).alias("child"), name(1).alias("parent"), "missing_id", "child_rows", "value")


def daily_total_restatements(changes: DataFrame) -> DataFrame:
    """Order count and revenue of each business day before and after every batch that
    touched it, from the classified order rows of all batches.

    An inserted order enters its day. An updated one leaves the day of the row it replaces
    and enters its own, which may be the same. Totals then run over one row per batch and
    day, not over orders.
    """
    by_order = Window.partitionBy("order_id").orderBy(SEQ)
    stored = changes.filter(F.col(OPERATION).isin("INSERT", "UPDATE")).select(
        B_INGEST_DATE, "order_date", "amount",
        F.lag("order_date").over(by_order).alias("old_date"),
        F.lag("amount").over(by_order).alias("old_amount"))

    def move(day: str, orders: int, amount: str) -> Column:
        return F.struct(F.col(day).alias("order_date"), F.lit(orders).alias("orders"),
                        (F.col(amount) * orders).alias("amount"))

    moves = (stored.select(F.col(B_INGEST_DATE).alias("file_date"), F.inline(F.array(
                 move("order_date", 1, "amount"), move("old_date", -1, "old_amount"))))
             .filter(F.col("order_date").isNotNull()))
    exact = F.col("amount").try_cast(MONEY)
    # Amounts too large for the decimal type are summed apart, as doubles.
    moved = moves.groupBy("file_date", "order_date").agg(
        F.sum("orders").alias("orders"),
        F.coalesce(F.sum(exact), F.lit(0).cast(MONEY)).alias("money"),
        F.coalesce(F.sum(F.when(exact.isNull(), F.col("amount"))), F.lit(0.0)).alias("large"))
    until = Window.partitionBy("order_date").orderBy("file_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    before = until.rowsBetween(Window.unboundedPreceding, -1)

    def count(frame) -> Column:
        return F.coalesce(F.sum("orders").over(frame), F.lit(0)).cast("bigint")

    def revenue(frame) -> Column:
        return F.coalesce(F.sum("money").over(frame).cast("double")
                          + F.sum("large").over(frame), F.lit(0.0))

    return moved.select(
        "file_date", "order_date",
        count(before).alias("orders_before"), count(until).alias("orders_after"),
        revenue(before).alias("revenue_before"), revenue(until).alias("revenue_after"),
        (F.col("order_date") < F.col("file_date")).alias("is_restatement"))


def unresolved_records(rejected: DataFrame, silver: DataFrame, spec: EntitySpec) -> DataFrame:
    """Keys that have rejected rows and no row in silver, with the reasons and dates."""
    lost = (rejected.groupBy(*spec.keys)
            .agg(F.count(F.lit(1)).alias("rejected_rows"),
                 F.min(B_INGEST_DATE).alias("first_file_date"),
                 F.max(B_INGEST_DATE).alias("last_file_date"),
                 F.array_sort(F.collect_set(REASON)).alias("reasons"))
            .join(silver.select(*spec.keys), list(spec.keys), "left_anti"))
    order = F.col(spec.keys[1]) if len(spec.keys) > 1 else F.lit(None).cast("string")
    return lost.select(F.lit(spec.name).alias("entity"), F.col(spec.keys[0]).alias("record_id"),
                       order.alias("item_order_id"), "rejected_rows", "first_file_date",
                       "last_file_date", "reasons")


def _whole_number(text: Column) -> Column:
    return F.when(text.rlike(r"^\s*[+-]?[0-9]+\s*\z"), text.try_cast("int"))


# Readers of the typed quarantine columns: text that can't be read is NULL.
READABLE = {"order_date": parse_iso_date, "amount": parse_finite_number,
            "rating": parse_finite_number, "price": parse_finite_number,
            "quantity": _whole_number}


def readable_quarantine(rejected: DataFrame, spec: EntitySpec) -> DataFrame:
    """Rejected rows with typed columns where their text is readable, the version text,
    the reason and lineage."""
    business = [READABLE[c](F.col(c)).alias(c) if c in READABLE else F.col(c)
                for c in spec.columns if c != VERSION_TEXT]
    return rejected.select(
        F.lit(spec.name).alias("entity"), F.col(B_INGEST_DATE).alias("file_date"), *business,
        F.col(VERSION_TEXT).alias("bronze_updated_at"), REASON,
        F.col(B_INGESTION_TS).alias("_bronze_ingestion_ts"), B_SOURCE_FILE)
