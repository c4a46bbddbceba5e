"""One declarative spec per entity.

A spec names the entity's landed text columns, its key, the ordered bronze and silver
rules and the typed silver projection. Generic operators read everything they need from
the spec, so no operator names a business column.

Column naming through the layers:

* landed feed: business text columns + ``source_file``, ``file_date``, ``landed_at``;
* bronze: business text columns + ``_source_file``, ``_ingestion_ts``, ``_ingest_date``,
  ``_batch_id`` (and ``quarantine_reason`` in quarantine);
* silver: typed business columns + ``updated_at`` (the parsed version),
  ``_bronze_ingestion_ts``, ``_source_file``.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

from quayside.functions.parsing import (
    date_start_utc,
    parse_finite_number,
    parse_iso_date,
    try_double,
)
from quayside.functions.text import is_ascii_digits, is_blank

Rules = list[tuple[Column, str]]

# Lineage column names of a landed feed and of bronze.
SOURCE_FILE, FILE_DATE, LANDED_AT = "source_file", "file_date", "landed_at"
# Optional in a landed feed: the columns that the row's own file had.
FILE_COLUMNS = "file_columns"
B_SOURCE_FILE, B_INGESTION_TS, B_INGEST_DATE, B_BATCH_ID = (
    "_source_file", "_ingestion_ts", "_ingest_date", "_batch_id")
BRONZE_LINEAGE = (B_SOURCE_FILE, B_INGESTION_TS, B_INGEST_DATE, B_BATCH_ID)
VERSION_TEXT = "updated_at"
VERSION = "version"
REASON = "quarantine_reason"


def _null_blank(column: str, null_reason: str, blank_reason: str) -> Rules:
    c = F.col(column)
    return [(c.isNull(), null_reason), (is_blank(c), blank_reason)]


def _silver_null_blank(column: str) -> Rules:
    return _null_blank(column, f"{column} is null", f"{column} is empty")


def _common_silver_rules() -> Rules:
    v = F.col(VERSION)
    return [(v.isNull(), "invalid date format"),
            (v > F.col(B_INGESTION_TS), "updated_at is in future")]


def typed_value(column: str) -> Column:
    """In a silver rule, the typed value of a column. It is read once per row, before the rules."""
    return F.col(f"_typed_{column}")


@dataclass(frozen=True)
class EntitySpec:
    """Everything the generic operators need to know about one entity."""

    name: str
    feed_table: str
    keys: tuple[str, ...]
    columns: tuple[str, ...]
    extra_bronze_rules: Callable[[], Rules] = field(default=lambda: [])
    silver_rules: Callable[[], Rules] = field(default=lambda: [])
    typed: Callable[[], dict[str, Column]] = field(default=lambda: {})

    @property
    def threshold_pipeline(self) -> str:
        return f"{self.name}_silver"

    @property
    def payload(self) -> tuple[str, ...]:
        """Business columns other than the key and the version text."""
        return tuple(c for c in self.columns if c not in self.keys and c != VERSION_TEXT)

    @property
    def mandatory(self) -> tuple[str, ...]:
        """Columns a bronze batch must carry (every business column)."""
        return self.columns

    def bronze_rules(self) -> Rules:
        """Structural rules: each key column in turn, then the version text, NULL before
        blank; then any entity-specific rule."""
        rules: Rules = []
        for col in (*self.keys, VERSION_TEXT):
            up = col.upper()
            rules += _null_blank(col, f"NULL_{up}", f"EMPTY_{up}")
        return rules + self.extra_bronze_rules()

    def all_silver_rules(self) -> Rules:
        return _common_silver_rules() + self.silver_rules()

    def silver_projection(self) -> list[Column]:
        """Typed silver columns in output order, from labelled bronze rows."""
        typed = self.typed()
        cols = [typed.get(c, F.col(c)).alias(c) for c in self.columns if c != VERSION_TEXT]
        return cols + [F.col(VERSION).alias("updated_at"),
                       F.col(B_INGESTION_TS).alias("_bronze_ingestion_ts"),
                       F.col(B_SOURCE_FILE).alias("_source_file")]


# ---- customers -------------------------------------------------------------------------

def _customer_bronze_extra() -> Rules:
    phone = F.col("phone")
    return [(phone.isNotNull() & (F.length(phone) != 10), "INVALID_PHONE")]


def _customer_silver() -> Rules:
    phone = F.col("phone")
    return ([(phone.isNotNull() & ~is_ascii_digits(phone), "non-digit phone number")]
            + _silver_null_blank("city"))


# ---- restaurants -----------------------------------------------------------------------

def _restaurant_silver() -> Rules:
    return _silver_null_blank("cuisine")


# ---- delivery partners -----------------------------------------------------------------

def _partner_silver() -> Rules:
    rating = typed_value("rating")
    return [(rating.isNull(), "rating is null"),
            ((rating < 0) | (rating > 5) | F.isnan(rating), "non-digit rating")]


def _partner_typed() -> dict[str, Column]:
    return {"rating": try_double(F.col("rating"))}


# ---- orders ----------------------------------------------------------------------------

def _order_silver() -> Rules:
    order_date, amount = typed_value("order_date"), typed_value("amount")
    status = F.col("order_status")
    partner = F.col("partner_id")
    completed = status == F.lit("COMPLETED")
    return (
        _silver_null_blank("customer_id")
        + [(is_blank(F.col("order_date")), "order_date is empty"),
           (F.col("order_date").isNull(), "order_date is null"),
           (date_start_utc(order_date) > F.col(VERSION), "order_date is in future")]
        + _silver_null_blank("amount")
        + [(amount <= 0, "amount is invalid")]
        + _silver_null_blank("payment_status")
        + _silver_null_blank("order_status")
        + _silver_null_blank("restaurant_id")
        + [(completed & partner.isNull(), "partner_id is null"),
           (completed & is_blank(partner), "partner_id is empty"),
           (order_date.isNull(), "order_date is not parseable"),
           (amount.isNull(), "amount is not parseable")]
    )


def _order_typed() -> dict[str, Column]:
    return {"order_date": parse_iso_date(F.col("order_date")),
            "amount": parse_finite_number(F.col("amount"))}


# ---- order items -----------------------------------------------------------------------

def _item_silver() -> Rules:
    quantity = F.col("quantity")
    price = typed_value("price")
    return ([(is_blank(quantity), "quantity is empty"),
             (quantity.isNull(), "quantity is null"),
             (~is_ascii_digits(quantity), "non-digit quantity")]
            + _silver_null_blank("price")
            + [(price < 0, "negative price"),
               (price.isNull(), "price is not parseable")])


def _item_typed() -> dict[str, Column]:
    return {"quantity": F.col("quantity").try_cast("int"),
            "price": parse_finite_number(F.col("price"))}


CUSTOMERS = EntitySpec(
    name="customers", feed_table="customer_feed", keys=("customer_id",),
    columns=("customer_id", "customer_name", "city", "phone", "updated_at"),
    extra_bronze_rules=_customer_bronze_extra, silver_rules=_customer_silver)

RESTAURANTS = EntitySpec(
    name="restaurants", feed_table="restaurant_feed", keys=("restaurant_id",),
    columns=("restaurant_id", "restaurant_name", "city", "cuisine", "updated_at"),
    silver_rules=_restaurant_silver)

DELIVERY_PARTNERS = EntitySpec(
    name="delivery_partners", feed_table="partner_feed", keys=("partner_id",),
    columns=("partner_id", "partner_name", "city", "rating", "updated_at"),
    silver_rules=_partner_silver, typed=_partner_typed)

ORDERS = EntitySpec(
    name="orders", feed_table="order_feed", keys=("order_id",),
    columns=("order_id", "customer_id", "order_date", "amount", "payment_status",
             "order_status", "updated_at", "restaurant_id", "partner_id"),
    silver_rules=_order_silver, typed=_order_typed)

ORDER_ITEMS = EntitySpec(
    name="order_items", feed_table="order_item_feed", keys=("order_item_id", "order_id"),
    columns=("order_item_id", "order_id", "restaurant_id", "item_name", "quantity", "price",
             "updated_at"),
    silver_rules=_item_silver, typed=_item_typed)

ENTITIES: dict[str, EntitySpec] = {
    s.name: s for s in (CUSTOMERS, RESTAURANTS, DELIVERY_PARTNERS, ORDERS, ORDER_ITEMS)}


def entity(name: str) -> EntitySpec:
    try:
        return ENTITIES[name]
    except KeyError:
        raise KeyError(f"unknown entity {name!r}; expected one of {sorted(ENTITIES)}") from None
