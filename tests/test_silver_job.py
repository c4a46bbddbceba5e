"""The staged silver job, its bucketed table and the shared ledger, on rows made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest

from quayside.operators import ledger
from quayside.plans.bronze import Warehouse, file_counts, ingest_bronze
from quayside.plans.pipeline import correct_batches, refine_bronze
from quayside.plans.silver import PhaseHalt, SilverRefine, metrics_view, read_silver, silver_table
from quayside.session import new_work_dir
from quayside.sinks import tables
from quayside.specs import ORDERS, RESTAURANTS
from quayside.streaming import feeds
from quayside.streaming.feeds import feed_schema, read_daily_totals, run_order_silver_stream

AS_OF = dt.datetime(2026, 3, 9, tzinfo=dt.timezone.utc)
SETTINGS = "pipeline_name string, config_key string, config_value string, updated_at timestamp"
BRONZE = ("restaurant_id string, restaurant_name string, city string, cuisine string, updated_at string,"
          "_source_file string, _ingestion_ts timestamp, _ingest_date date, _batch_id string")


def _rows(spark, day, ids, cuisine="Thai", broken=0):
    rows = [(f"REST_{i}", "Name", "City", cuisine if k >= broken else None, f"2026-03-{day:02} 10:00:00", f"f{day}",
             AS_OF, dt.date(2026, 3, day), f"BATCH_{day}") for k, i in enumerate(ids)]
    return spark.createDataFrame(rows, BRONZE)


def _settings(spark, percent, entity="restaurants"):
    return spark.createDataFrame([(f"{entity}_silver", "invalid_threshold_pct", str(percent), AS_OF)], SETTINGS)


@pytest.mark.parametrize("phase", [5, 6, 7])
def test_a_batch_past_the_gate_isnt_judged_again(spark, phase):
    wh = Warehouse(new_work_dir(spark, "test-gate"))
    rows = _rows(spark, 1, range(10), broken=3)
    with pytest.raises(PhaseHalt):
        SilverRefine(spark, wh, RESTAURANTS, _settings(spark, 50), "A", AS_OF, halt_after=phase).run(rows)
    SilverRefine(spark, wh, RESTAURANTS, _settings(spark, 0), "B", AS_OF).run(rows)
    state = metrics_view(spark, wh).first()
    assert (state.status, state.last_completed_phase, state.inserted_rows, state.quarantined_rows) == (
        "SUCCESS", "PHASE_9", 7, 3)
    assert read_silver(spark, wh, RESTAURANTS).count() == 7


def test_corrected_files_leave_no_trace_of_the_wrong_ones(spark):
    wh = Warehouse(new_work_dir(spark, "test-correct"))
    schema = ("restaurant_id string, restaurant_name string, city string, cuisine string, updated_at string,"
              "source_file string, file_date date, landed_at timestamp")

    def feed(*rows):
        """Rows of (day, id, cuisine, hour of the version on the first of the month)."""
        return spark.createDataFrame([(key, "Name", "City", cuisine, f"2026-03-01 {hour:02}:00:00", f"f{day}",
                                       dt.date(2026, 3, day), AS_OF) for day, key, cuisine, hour in rows], schema)

    first = (1, "both", "Thai", 3), (1, "early", "Thai", 5), (3, "both", "Greek", 4), (3, "late", "Greek", 1)
    wrong = (2, "both", "Wrong", 9), (2, "late", "Wrong", 8), (2, "only wrong", "Wrong", 7)
    ingest_bronze(spark, wh, feed(*first, *wrong), RESTAURANTS, "A", AS_OF)
    refine_bronze(spark, wh, RESTAURANTS, _settings(spark, 40), "A", AS_OF)
    stored = lambda: {r.restaurant_id: r.cuisine for r in read_silver(spark, wh, RESTAURANTS).collect()}
    assert stored() == {"both": "Wrong", "early": "Thai", "late": "Wrong", "only wrong": "Wrong"}

    def correct(run, *rows):
        correct_batches(spark, wh, feed(*rows), RESTAURANTS, [dt.date(2026, 3, 2)], _settings(spark, 40), run,
                        AS_OF + dt.timedelta(hours=ord(run)))
        state = {r.batch_id: r for r in metrics_view(spark, wh).collect()}["BATCH_2026-03-02"]
        counts, = file_counts(spark, wh).filter("source_file = 'f2'").collect()
        return (state.status, state.bronze_rows_read, state.inserted_rows, state.updated_rows, state.late_rows,
                counts.source_rows, counts.quarantined_rows)

    # Equal versions: the row of the earlier date counts, though the later one was stored first.
    right = (2, "both", "Right", 4), (2, "new", "Right", 2), (2, "early", "Right", 1), (2, None, "Right", 1)
    for run in "BC":    # a repeated correction changes nothing
        assert correct(run, *right) == ("SUCCESS", 3, 1, 1, 1, 4, 1)
        assert stored() == {"both": "Right", "early": "Thai", "late": "Greek", "new": "Right"}
    # Held back by the gate, then without a valid row in bronze: the date adds nothing to silver.
    without = {"both": "Greek", "early": "Thai", "late": "Greek"}
    assert correct("D", (2, "both", None, 9), (2, "new", "Right", 2))[:3] == ("FAILED", 2, None)
    assert stored() == without
    refine_bronze(spark, wh, RESTAURANTS, _settings(spark, 60), "E", AS_OF)
    assert stored() == without | {"new": "Right"}
    assert correct("F", (2, None, "Right", 9)) == ("FAILED", None, None, None, None, 1, 1)
    assert stored() == without


def test_stream_goes_on_when_the_gate_holds_all_files_back(spark, tmp_path):
    wh = Warehouse(new_work_dir(spark, "test-stream"))

    def arrive(day, amount):
        row = ("ORD_1", "C", "2026-03-01", amount, "SUCCESS", "PLACED", f"2026-03-0{day} 10:00:00", "R", None,
               f"f{day}", dt.date(2026, 3, day), AS_OF)
        spark.createDataFrame([row], feed_schema(ORDERS)).coalesce(1).write.mode("append").parquet(f"{tmp_path}/in")
        run_order_silver_stream(spark, f"{tmp_path}/in", wh, _settings(spark, 0, "orders"), f"{tmp_path}/stream", "RUN")
        return [tuple(r)[1:] for r in read_daily_totals(spark, wh).collect()]

    assert arrive(2, "-100") == []
    assert read_silver(spark, wh, ORDERS) is None
    assert arrive(3, "1e30") == [(1, 1e30)]
    assert arrive(4, "-100") == [(1, 1e30)]
    assert arrive(5, "12.5") == [(1, 12.5)]


def test_daily_totals_of_a_stream_read_silver_once(spark, tmp_path, monkeypatch):
    wh, plans = Warehouse(new_work_dir(spark, "test-totals")), []

    def publish(df, path):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        tables.publish(df, path)

    monkeypatch.setattr(feeds, "publish", publish)

    def arrive(day, *orders):
        rows = [(order, "C", date, amount, "SUCCESS", "PLACED", f"2026-03-0{day} 10:00:00", "R", None,
                 f"f{day}", dt.date(2026, 3, day), AS_OF) for order, date, amount in orders]
        spark.createDataFrame(rows, feed_schema(ORDERS)).coalesce(1).write.mode("append").parquet(f"{tmp_path}/in")
        run_order_silver_stream(spark, f"{tmp_path}/in", wh, _settings(spark, 100, "orders"), f"{tmp_path}/stream", "RUN")
        return {str(r.order_date): tuple(r)[1:] for r in read_daily_totals(spark, wh).collect()}

    first = arrive(2, ("A", "2026-03-01", "0.1"), ("A", "2026-03-01", "0.1"), ("B", "2026-03-01", "0.2"),
                   ("C", "2026-03-02", "5"), (None, "2026-03-02", "7"))
    assert first == {"2026-03-01": (2, 0.3), "2026-03-02": (1, 5.0)}
    # C leaves its date empty, and B is paid anew.
    assert arrive(3, ("C", "2026-03-01", "1"), ("B", "2026-03-01", "0.4")) == {"2026-03-01": (3, 1.5)}
    assert len(plans) == 2 and all(p.count("Relation") == 1 and "Join" not in p for p in plans)


METRICS = ("run_id string, batch_id string, source_name string, bronze_rows_read long, processed_at timestamp,"
           "status string, processing_time_seconds double, last_completed_phase string")


def test_a_batch_without_tables_has_not_succeeded(spark):
    counts = spark.createDataFrame([(0, 0), (2, 2), (1, 2), (0, 2)], "done int, total int")
    assert [r[0] for r in counts.select(ledger.status_of(counts.done, counts.total)).collect()] == [
        "FAILED", "SUCCESS", "PARTIAL_SUCCESS", "FAILED"]
