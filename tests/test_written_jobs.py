"""Jobs that write tables: landing odd files, and batches released after a failed gate."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from quayside.functions.parsing import try_double
from quayside.functions.text import is_ascii_digits
from quayside.operators.config import config_upsert
from quayside.operators.marts import orders_summary
from quayside.plans.bronze import Warehouse
from quayside.plans.silver import SilverRefine, metrics_view, read_silver
from quayside.session import new_work_dir
from quayside.sources.landing import land_feeds
from quayside.specs import DELIVERY_PARTNERS, RESTAURANTS

AS_OF = dt.datetime(2026, 3, 9, tzinfo=dt.timezone.utc)
SETTINGS = "pipeline_name string, config_key string, config_value string, updated_at timestamp"


def _restaurants(spark, rows):
    """Bronze-valid restaurant rows made up for the test: (day, id, cuisine, version)."""
    return spark.createDataFrame(
        [(i, "Name", "City", cuisine, version, f"f{day}", AS_OF, dt.date(2026, 3, day), f"BATCH_{day}")
         for day, i, cuisine, version in rows],
        "restaurant_id string, restaurant_name string, city string, cuisine string, updated_at string,"
        "_source_file string, _ingestion_ts timestamp, _ingest_date date, _batch_id string")


def test_released_batches_reach_silver(spark):
    rows = _restaurants(spark, [
        (1, "REST_00000001", "Thai", "2026-03-01 10:00:00"),
        (2, "REST_00000002", "Thai", "2026-03-02 10:00:00"), (2, "REST_00000009", None, "2026-03-02 10:00:00"),
        (3, "REST_00000001", "Greek", "2026-03-03 10:00:00"),
        (4, "REST_00000004", "Thai", "2026-03-04 10:00:00"), (4, "REST_00000009", None, "2026-03-04 10:00:00")])
    wh = Warehouse(new_work_dir(spark, "test-release"))
    settings = spark.createDataFrame([("restaurants_silver", "invalid_threshold_pct", "60", AS_OF)], SETTINGS)

    def run(held_to):
        SilverRefine(spark, wh, RESTAURANTS, settings, "RUN", AS_OF, held_to=held_to).run(rows)
        status = {r.batch_id: r.status for r in metrics_view(spark, wh).collect()}
        return {r.restaurant_id[-1]: r.cuisine for r in read_silver(spark, wh, RESTAURANTS).collect()}, status

    stored, status = run({"BATCH_2": 0, "BATCH_4": 0})
    assert stored == {"1": "Greek"}
    assert status == {"BATCH_1": "SUCCESS", "BATCH_2": "FAILED", "BATCH_3": "SUCCESS", "BATCH_4": "FAILED"}
    stored, status = run({"BATCH_4": 0})
    assert stored == {"1": "Greek", "2": "Thai"}
    stored, status = run({})
    assert stored == {"1": "Greek", "2": "Thai", "4": "Thai"}
    assert set(status.values()) == {"SUCCESS"}


def test_landing_keeps_text_and_survives_odd_files(spark, tmp_path):
    header = ",".join(DELIVERY_PARTNERS.columns)
    files = {
        "2026-03-01": header + '\nDP_0000001,"a ""b"" c, d",City,4.5,2026-03-01\n',
        "2026-03-02": header + ",tier\nDP_0000002,Name,City,4.5,2026-03-02,gold\n",
        "2026-03-03": header + "\n",
        "2026-03-04": "no header here\n",
    }
    for day, text in files.items():
        folder = tmp_path / "landing" / day
        folder.mkdir(parents=True)
        (folder / f"delivery_partners_{day}.csv").write_text(text)
    out = land_feeds(spark, str(tmp_path / "landing"), str(tmp_path / "raw"), str(tmp_path / "tracker"), None, AS_OF)
    assert {(str(r.file_date), r.status, r.rows_landed) for r in out.collect()} == {
        ("2026-03-01", "SUCCESS", 1), ("2026-03-02", "SUCCESS", 1), ("2026-03-03", "EMPTY", None),
        ("2026-03-04", "FAILED", None)}
    raw = spark.read.option("mergeSchema", "true").parquet(str(tmp_path / "raw" / "delivery_partners"))
    assert {(r.partner_name, r.tier) for r in raw.collect()} == {('a "b" c, d', None), ("Name", "gold")}


def test_digit_and_number_edges(spark):
    df = spark.createDataFrame([("12\n",), ("12",), ("4.5d",), ("4.5 ",), ("Infinity",)], "t string")
    got = df.select(is_ascii_digits(F.col("t")), try_double(F.col("t"))).collect()
    assert [tuple(r) for r in got] == [
        (False, 12.0), (True, 12.0), (False, None), (False, 4.5), (False, float("inf"))]


def test_amounts_beyond_the_decimal_type(spark):
    orders = spark.createDataFrame([("a", 1e30, 1), ("b", 0.1, 2), ("c", 0.2, 2)], "order_id string, amount double, order_date int")
    assert {r.order_date: r.total_revenue for r in orders_summary(orders).collect()} == {1: 1e30, 2: 0.3}


def test_settings_upsert_takes_the_latest_change(spark):
    at = lambda h: AS_OF + dt.timedelta(hours=h)
    stored = spark.createDataFrame([("p", "k", "1", at(0)), ("p", "k", "2", at(5)), ("q", "k", "7", at(1))], SETTINGS)
    changes = spark.createDataFrame([("p", "k", "3", at(1)), ("p", "k", None, at(2)), ("p", "k", None, at(2)), ("r", "k", " 9", at(0))], SETTINGS)
    once = config_upsert(stored, changes)
    assert {(r.pipeline_name, r.config_value) for r in once.collect()} == {("p", None), ("q", "7"), ("r", " 9")}
    assert sorted(map(str, config_upsert(once, changes).collect())) == sorted(map(str, once.collect()))
