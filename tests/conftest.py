"""Shared fixtures: one local Spark session, the test-data folder, DuckDB views."""

from __future__ import annotations

import datetime
import os
from collections import Counter

import duckdb
import pytest

from quayside.session import build_session

TABLES = ("customer_feed", "restaurant_feed", "partner_feed", "order_feed",
          "order_item_feed", "batch_attempts", "silver_batch_metrics", "schema_history",
          "file_receipts", "threshold_settings")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def tables_dir(scale: str) -> str:
    return os.path.join(data_root(), scale)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", extra={
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
    })
    yield session
    session.stop()


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        return None if v != v else round(v, 6)
    if isinstance(v, list):
        return tuple(v)
    return v


def _key(row):
    return tuple((x is None, type(x).__name__, x if x is not None else 0) for x in row)


def rows_of(records) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in records), key=_key)


def assert_same_rows(spark_df, duck_rows, columns=None):
    got = rows_of(spark_df.collect())
    exp = rows_of(duck_rows)
    if columns is not None:
        assert spark_df.columns == columns
    counted = Counter(map(repr, got)), Counter(map(repr, exp))
    only_spark, only_duck = (list(a - b)[:3] for a, b in (counted, counted[::-1]))
    assert got == exp, f"{len(got)} and {len(exp)} rows, spark-only {only_spark} duckdb-only {only_duck}"
