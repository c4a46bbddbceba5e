"""Run records against rows worked out by hand. All ledgers and feeds are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from quayside.operators import ledger
from quayside.operators.monitoring import schema_drift
from quayside.plans.bronze import (
    ATTEMPT_SCHEMA, FILE_METRICS_SCHEMA, IngestHalt, Warehouse, bronze_rows, ingest_bronze, read_bronze,
    read_bronze_quarantine, recover_file_metrics,
)
from quayside.plans.silver import SilverRefine
from quayside.session import new_work_dir
from quayside.sinks.tables import append_new, replace_batches
from quayside.specs import RESTAURANTS

AT = dt.datetime(2026, 3, 9, tzinfo=dt.timezone.utc)
FEED = ("restaurant_id string, restaurant_name string, city string, cuisine string, updated_at string,"
        "source_file string, file_date date, landed_at timestamp")


def _feed(spark, *rows):
    return spark.createDataFrame([(i, "n", "c", "Thai", version, f"f{day}", dt.date(2026, 3, day), AT)
                                  for day, i, version in rows], FEED)


def test_repeated_and_resumed_ingest_adds_nothing_twice(spark):
    wh = Warehouse(new_work_dir(spark, "test-rerun"))
    feed = _feed(spark, (1, "R1", "v"), (1, "R1", "v"), (1, None, "v"), (2, "R2", " "))
    with pytest.raises(IngestHalt):
        ingest_bronze(spark, wh, feed, RESTAURANTS, "A", AT, halt_after="bronze")
    for run in ("B", "B", "C"):
        outcome = ingest_bronze(spark, wh, feed, RESTAURANTS, run, AT)
    stored = sorted((r._batch_id, str(r.restaurant_id), r.quarantine_reason) for r in bronze_rows(spark, wh, RESTAURANTS).collect())
    assert stored == [("BATCH_2026-03-01", "None", "NULL_RESTAURANT_ID"), ("BATCH_2026-03-01", "R1", None),
                      ("BATCH_2026-03-01", "R1", None), ("BATCH_2026-03-02", "R2", "EMPTY_UPDATED_AT")]
    assert {(r.batch_id, r.row_count, r.written_rows, r.status, r.error_message) for r in outcome.batches.collect()} == {
        ("BATCH_2026-03-01", 3, 2, "SUCCESS", None), ("BATCH_2026-03-02", 1, 0, "FAILED", "no rows written")}
    metrics = lambda: sorted(tuple(r)[:6] for r in spark.read.schema(FILE_METRICS_SCHEMA).parquet(
        wh.ledger("bronze_file_metrics")).collect())
    expected = [("f1", "restaurants", dt.date(2026, 3, 1), 3, 2, 1), ("f2", "restaurants", dt.date(2026, 3, 2), 1, 0, 1)]
    assert metrics() == expected

    # The audit log has each attempt's events once: three runs were recorded, of two batches each.
    log = spark.read.parquet(wh.ledger("audit_log")).collect()
    assert len(log) == len({r.event_id for r in log}) == 3 * 2 * 3
    assert {(r.attempt, r.log_level) for r in log if r.step_name == "start"} == {(1, "INFO"), (2, "RETRY"), (3, "RETRY")}


def test_lost_file_metrics_are_recovered_from_stored_rows(spark):
    wh = Warehouse(new_work_dir(spark, "test-recover"))
    feed = _feed(spark, (1, "R1", "v"), (1, None, "v"), (2, "R2", "v"))
    ingest_bronze(spark, wh, feed.filter("file_date = '2026-03-01'"), RESTAURANTS, "A", AT)
    lost = Warehouse(new_work_dir(spark, "test-recover"))
    read_bronze(spark, wh, RESTAURANTS).write.partitionBy("_batch_id").parquet(lost.bronze("restaurants"))
    read_bronze_quarantine(spark, wh, RESTAURANTS).write.partitionBy("_batch_id").parquet(lost.bronze_quarantine("restaurants"))
    found = [tuple(r)[:7] for r in recover_file_metrics(spark, lost, RESTAURANTS).collect()]
    assert found == [("f1", "restaurants", dt.date(2026, 3, 1), 2, 1, 1, "BATCH_2026-03-01")]
    assert recover_file_metrics(spark, lost, RESTAURANTS).collect() == []


def test_replaced_batch_left_without_rows_is_empty(spark, tmp_path):
    path = str(tmp_path / "t")
    rows = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "id int, batch string")
    replace_batches(rows, path, "batch", ["a", "b", "c"])
    replace_batches(rows.filter("id = 1"), path, "batch", ["a", "b"])
    assert sorted(map(tuple, spark.read.schema(rows.schema).parquet(path).collect())) == [(1, "a"), (3, "c")]


def test_audit_events_of_attempts_and_phases(spark):
    at = lambda s: AT + dt.timedelta(seconds=s)
    attempts = spark.createDataFrame([
        ("bronze", "b1", "orders", "2026-03-01", "FAILED", at(0), at(9), "lost disk", "A", 1),
        ("bronze", "b1", "orders", "2026-03-01", "STARTED", at(20), None, None, "B", 2)], ATTEMPT_SCHEMA)
    events = ledger.attempt_events(attempts)
    assert {(r.run_id, r.step_name, r.log_level, r.message) for r in events.collect()} == {
        ("A", "start", "INFO", "attempt 1 of orders for 2026-03-01"), ("A", "finish", "ERROR", "orders FAILED: lost disk"),
        ("A", "attempt", "ERROR", "orders of 2026-03-01 took 9 s in attempt 1"),
        ("B", "start", "RETRY", "attempt 2 of orders for 2026-03-01")}

    wh = Warehouse(new_work_dir(spark, "test-events"))
    settings = spark.createDataFrame([("restaurants_silver", "invalid_threshold_pct", "50", AT)],
                                     "pipeline_name string, config_key string, config_value string, updated_at timestamp")
    bronze = spark.createDataFrame(
        [(f"R{k}", "n", "c", cuisine, "2026-03-01", f"f{day}", AT, dt.date(2026, 3, day), f"b{day}")
         for day, cuisine in ((1, "Thai"), (2, None)) for k in range(2)],
        "restaurant_id string, restaurant_name string, city string, cuisine string, updated_at string,"
        "_source_file string, _ingestion_ts timestamp, _ingest_date date, _batch_id string")
    for _ in range(2):
        SilverRefine(spark, wh, RESTAURANTS, settings, "A", AT).run(bronze)
    log = sorted((r.batch_id, r.step_name, r.log_level) for r in spark.read.parquet(wh.ledger("audit_log")).collect())
    assert log == [*[("b1", f"phase_{k}", "INFO") for k in range(4, 10)],
                   ("b2", "phase_4", "INFO"), ("b2", "quality gate", "ERROR")]


def test_append_new_skips_known_keys(spark, tmp_path):
    for rows in ([(1, "a")], [(1, "b"), (2, "c")]):
        append_new(spark.createDataFrame(rows, "id int, v string"), str(tmp_path / "t"), ["id"])
    assert sorted(map(tuple, spark.read.parquet(str(tmp_path / "t")).collect())) == [(1, "a"), (2, "c")]


@pytest.mark.parametrize("statuses,status,severity,goes_on", [
    (["SUCCESS", "SKIPPED"], "ALL_SUCCESS", "INFO", True), (["SKIPPED"], "NO_NEW_DATA", "INFO", False),
    (["FAILED", "FAILED"], "FAILED", "CRITICAL", False), (["SUCCESS", "EMPTY"], "PARTIAL_SUCCESS", "WARNING", False),
    (["MISSING"], "DATA_ISSUE", "CRITICAL", False), (["EMPTY"], "PARTIAL", "CRITICAL", False)])
def test_landing_run_status(spark, statuses, status, severity, goes_on):
    row = ledger.ingest_run_status(spark.createDataFrame([(s,) for s in statuses], "status string")).first()
    assert (row.status, row.severity, row.continue_downstream) == (status, severity, goes_on)


def test_schema_drift_names_added_and_removed_columns(spark):
    schema = lambda *names: '{"fields":[' + ",".join(f'{{"name":"{n}"}}' for n in names) + "]}"
    history = spark.createDataFrame(
        [("t", schema("a", "b"), AT, "1"), ("t", schema("b", "c"), AT + dt.timedelta(1), "2"),
         ("t", schema("b", "c"), AT + dt.timedelta(2), "3"), ("u", schema("x"), AT, "1")],
        "table_name string, schema_json string, detected_at timestamp, batch_id string")
    assert {(r.table_name, r.batch_id): (r.is_baseline, r.drifted, r.added, r.removed) for r in schema_drift(history).collect()} == {
        ("t", "1"): (True, False, [], []), ("t", "2"): (False, True, ["c"], ["a"]), ("t", "3"): (False, False, [], []),
        ("u", "1"): (True, False, [], [])}


def test_batch_start_keeps_counters(spark):
    columns = ["run_id", "batch_id", "source_name", *ledger.METRIC_COUNTERS, "processed_at", "status",
               "processing_time_seconds", "last_completed_phase"]
    types = ["string"] * 3 + ["long"] * 8 + ["timestamp", "string", "double", "string"]
    metrics = spark.createDataFrame([("A", b, "orders", *range(8), AT, "FAILED", 2.0, "PHASE_6") for b in ("1", "2")],
                                    ", ".join(f"{c} {t}" for c, t in zip(columns, types)))
    later = AT + dt.timedelta(1)
    starts = spark.createDataFrame([("1", "orders", "B", later), ("3", "orders", "B", later)],
                                   "batch_id string, source_name string, run_id string, processed_at timestamp")
    got = {r.batch_id: (r.run_id, r.bronze_rows_read, r.quarantined_rows, r.status, r.last_completed_phase)
           for r in ledger.batch_state_upsert(metrics, starts).collect()}
    assert got == {"1": ("B", 0, 7, "STARTED", "PHASE_6"), "2": ("A", 0, 7, "FAILED", "PHASE_6"),
                   "3": ("B", None, None, "STARTED", None)}
