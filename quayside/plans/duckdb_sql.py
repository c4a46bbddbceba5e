"""Reference SQL in DuckDB's dialect over the same tables, used as an independent check.

Each feed and ledger is expected as a view named after its table. These fragments restate
the rules in SQL from their definitions (not from the Spark code) and are composed into
one top-level constant per query, placed beside that query's code.

The replay here is formulated differently from the Spark operator on purpose: the stored
row of a key is taken as the row with the highest version, earliest batch among equals.
"""

from __future__ import annotations

from quayside.specs import ENTITIES, EntitySpec

_NUM = r"'^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$'"
_WS = r"' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"


def blank(c: str) -> str:
    return f"(trim({c}, ' ') = '')"


def finite_number(c: str) -> str:
    """A finite decimal number as DOUBLE, else NULL."""
    v = f"TRY_CAST(trim({c}, {_WS}) AS DOUBLE)"
    return (f"(CASE WHEN regexp_matches({c}, {_NUM}) AND isfinite({v}) "
            f"THEN {v} END)")


def plain_double(c: str) -> str:
    """Text read as a double with surrounding white space ignored; NaN/Infinity read."""
    return f"TRY_CAST(trim({c}, {_WS}) AS DOUBLE)"


def version(c: str = "updated_at") -> str:
    forms = [
        (r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$", "%Y-%m-%d %H:%M:%S"),
        (r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}$", "%Y-%m-%dT%H:%M:%S"),
        (r"^\d{4}-\d{2}-\d{2}$", "%Y-%m-%d"),
        (r"^\d{2}/\d{2}/\d{4}$", "%d/%m/%Y"),
        (r"^\d{2}-\d{2}-\d{4}$", "%m-%d-%Y"),
        (r"^\d{4}/\d{2}/\d{2}$", "%Y/%m/%d"),
    ]
    parts = [f"CASE WHEN regexp_matches({c}, '{rx}') THEN try_strptime({c}, '{fmt}') END"
             for rx, fmt in forms]
    return f"timezone('UTC', coalesce({', '.join(parts)}))"


def iso_date(c: str) -> str:
    return (f"(CASE WHEN regexp_matches({c}, '^\\d{{4}}-\\d{{2}}-\\d{{2}}$') "
            f"THEN TRY_CAST(try_strptime({c}, '%Y-%m-%d') AS DATE) END)")


def _null_blank(col: str, null_r: str, blank_r: str) -> list[tuple[str, str]]:
    return [(f"{col} IS NULL", null_r), (blank(col), blank_r)]


def bronze_rules(spec: EntitySpec) -> list[tuple[str, str]]:
    rules: list[tuple[str, str]] = []
    for col in (*spec.keys, "updated_at"):
        rules += _null_blank(col, f"NULL_{col.upper()}", f"EMPTY_{col.upper()}")
    if spec.name == "customers":
        rules.append(("phone IS NOT NULL AND length(phone) <> 10", "INVALID_PHONE"))
    return rules


def silver_rules(spec: EntitySpec) -> list[tuple[str, str]]:
    rules = [("version IS NULL", "invalid date format"),
             ("version > landed_at", "updated_at is in future")]

    def nb(col: str) -> list[tuple[str, str]]:
        return _null_blank(col, f"{col} is null", f"{col} is empty")

    if spec.name == "customers":
        rules += [("phone IS NOT NULL AND NOT regexp_matches(phone, '^[0-9]+$')",
                   "non-digit phone number")] + nb("city")
    elif spec.name == "restaurants":
        rules += nb("cuisine")
    elif spec.name == "delivery_partners":
        r = plain_double("rating")
        rules += [(f"{r} IS NULL", "rating is null"),
                  (f"({r} < 0 OR {r} > 5 OR isnan({r}))", "non-digit rating")]
    elif spec.name == "orders":
        d, a = iso_date("order_date"), finite_number("amount")
        rules += nb("customer_id") + [
            (blank("order_date"), "order_date is empty"),
            ("order_date IS NULL", "order_date is null"),
            (f"timezone('UTC', CAST({d} AS TIMESTAMP)) > version", "order_date is in future"),
        ] + nb("amount") + [(f"{a} <= 0", "amount is invalid")] \
            + nb("payment_status") + nb("order_status") + nb("restaurant_id") + [
            ("order_status = 'COMPLETED' AND partner_id IS NULL", "partner_id is null"),
            (f"order_status = 'COMPLETED' AND {blank('partner_id')}", "partner_id is empty"),
            (f"{d} IS NULL", "order_date is not parseable"),
            (f"{a} IS NULL", "amount is not parseable")]
    elif spec.name == "order_items":
        p = finite_number("price")
        rules += [(blank("quantity"), "quantity is empty"),
                  ("quantity IS NULL", "quantity is null"),
                  ("NOT regexp_matches(quantity, '^[0-9]+$')", "non-digit quantity")] \
            + nb("price") + [(f"{p} < 0", "negative price"),
                             (f"{p} IS NULL", "price is not parseable")]
    return rules


def case(rules: list[tuple[str, str]]) -> str:
    whens = " ".join(f"WHEN coalesce({c}, false) THEN '{r}'" for c, r in rules)
    return f"(CASE {whens} END)"


def typed(spec: EntitySpec) -> list[str]:
    out = []
    for c in spec.columns:
        if c == "updated_at":
            continue
        if spec.name == "orders" and c == "order_date":
            out.append(f"{iso_date(c)} AS {c}")
        elif spec.name == "orders" and c == "amount":
            out.append(f"{finite_number(c)} AS {c}")
        elif spec.name == "order_items" and c == "price":
            out.append(f"{finite_number(c)} AS {c}")
        elif spec.name == "order_items" and c == "quantity":
            out.append(f"TRY_CAST({c} AS INTEGER) AS {c}")
        elif spec.name == "delivery_partners" and c == "rating":
            out.append(f"{plain_double(c)} AS {c}")
        else:
            out.append(c)
    return out + ["version AS updated_at", "landed_at AS _bronze_ingestion_ts",
                  "source_file AS _source_file"]


def labelled(spec: EntitySpec) -> str:
    """Bronze-valid feed rows with ``version`` and silver ``reason``."""
    return (f"SELECT *, {case(silver_rules(spec))} AS reason FROM ("
            f"SELECT *, {version()} AS version FROM {spec.feed_table} "
            f"WHERE {case(bronze_rules(spec))} IS NULL)")


def threshold(spec: EntitySpec) -> str:
    return (f"(SELECT TRY_CAST(trim(config_value, ' ') AS INTEGER) FROM threshold_settings "
            f"WHERE pipeline_name = '{spec.threshold_pipeline}' AND config_key = "
            f"'invalid_threshold_pct' ORDER BY updated_at DESC, "
            f"TRY_CAST(trim(config_value, ' ') AS INTEGER) DESC NULLS LAST LIMIT 1)")


def passing_dates(spec: EntitySpec) -> str:
    return (f"SELECT file_date FROM ({labelled(spec)}) GROUP BY file_date "
            f"HAVING NOT (100 * count(*) FILTER (WHERE reason IS NOT NULL) "
            f"> {threshold(spec)} * count(*))")


def winners(spec: EntitySpec) -> str:
    """Per (file_date, key) the latest valid row, any gate outcome."""
    keys = ", ".join(spec.keys)
    rest = [c for c in spec.columns if c not in spec.keys and c != "updated_at"]
    order = ", ".join(["version DESC", "landed_at DESC"]
                      + [f"{c} ASC NULLS LAST" for c in rest + ["source_file", "updated_at"]])
    return (f"SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY "
            f"file_date, {keys} ORDER BY {order}) AS rn FROM ({labelled(spec)}) "
            f"WHERE reason IS NULL) WHERE rn = 1")


def passing_winners(spec: EntitySpec) -> str:
    return (f"SELECT * FROM ({winners(spec)}) WHERE file_date IN "
            f"({passing_dates(spec)})")


def change_classes(spec: EntitySpec) -> str:
    keys = ", ".join(spec.keys)
    prior = (f"OVER (PARTITION BY {keys} ORDER BY file_date "
             f"ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)")
    return (f"SELECT file_date, {keys}, version, stored_version, CASE WHEN seen = 0 THEN "
            f"'INSERT' WHEN version > stored_version THEN 'UPDATE' WHEN version < "
            f"stored_version THEN 'LATE' ELSE 'STALE' END AS operation FROM (SELECT *, "
            f"max(version) {prior} AS stored_version, count(*) {prior} AS seen "
            f"FROM ({passing_winners(spec)}))")


def silver_table(spec: EntitySpec) -> str:
    keys = ", ".join(spec.keys)
    return (f"SELECT {', '.join(typed(spec))} FROM (SELECT *, row_number() OVER "
            f"(PARTITION BY {keys} ORDER BY version DESC, file_date ASC) AS rn2 FROM "
            f"({passing_winners(spec)})) WHERE rn2 = 1")


SILVER_SQL: dict[str, str] = {name: silver_table(s) for name, s in ENTITIES.items()}
SILVER_ORDERS_SQL = SILVER_SQL["orders"]


def mean_half_up(decimal_sum: str, count: str) -> str:
    """Mean of non-negative decimals rounded half up to 2 places, exact: integer units of
    1e-10, then ``(2*units + 1e8*n) // (2e8*n)`` hundredths."""
    units = f"CAST(({decimal_sum}) * 10000000000 AS HUGEINT)"
    return (f"CAST(((2 * {units} + 100000000 * ({count})) // (200000000 * ({count}))) "
            f"AS DOUBLE) / 100.0")
