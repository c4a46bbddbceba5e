"""CSV files through landing into bronze. All files are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from quayside.plans.bronze import REGISTRY_SCHEMA, Warehouse, bronze_rows, read_bronze
from quayside.plans.pipeline import files_to_bronze
from quayside.session import new_work_dir
from quayside.sinks.tables import append_evolving, read_evolving, read_or_empty
from quayside.sources import landing
from quayside.sources.landing import land_feeds, read_raw
from quayside.specs import DELIVERY_PARTNERS

AS_OF = dt.datetime(2026, 3, 9, tzinfo=dt.timezone.utc)
HEADER = "partner_id,partner_name,city,rating,updated_at"


@pytest.fixture
def drop(tmp_path):
    """Write one day's partner file; an earlier file of the day is replaced."""
    def write(day: int, text: str, resend: bool = False) -> None:
        folder = tmp_path / "landing" / f"2026-03-{day:02}" / ("resend" if resend else "")
        folder.mkdir(parents=True, exist_ok=True)
        (folder / f"delivery_partners_2026-03-{day:02}.csv").write_bytes(text.encode())
    return write


def _land(spark, tmp_path):
    out = land_feeds(spark, str(tmp_path / "landing"), str(tmp_path / "raw"), str(tmp_path / "tracker"),
                     None, AS_OF, str(tmp_path / "runs"))
    return {r.file_date.day: (r.status, r.rows_landed, r.reason) for r in out.collect()}


def test_text_lands_unchanged(spark, tmp_path, drop):
    name = 'a "b"\r\n, c\nd'
    drop(1, f'"partner_id","partner_name",city,rating,updated_at\nDP_1,"a ""b""\r\n, c\nd", x ,,\t\nDP_2,"",City,4.5,v\n')
    assert _land(spark, tmp_path) == {1: ("SUCCESS", 2, None)}
    rows = {r.partner_id: r for r in read_raw(spark, str(tmp_path / "raw"), DELIVERY_PARTNERS).collect()}
    assert tuple(rows["DP_1"])[:5] == ("DP_1", name, " x ", None, "\t")
    assert tuple(rows["DP_2"])[:5] == ("DP_2", None, "City", "4.5", "v")
    assert rows["DP_1"].source_file == "landing/2026-03-01/delivery_partners_2026-03-01.csv"


def test_broken_files_fail_with_a_reason_and_land_once_mended(spark, tmp_path, drop):
    good = f"{HEADER}\nDP_1,n,c,4,v\n"
    drop(1, good)
    drop(2, good + "DP_2,n,c,4,v,surplus\n")
    drop(3, good)
    drop(3, good + "DP_3,n\n", resend=True)
    drop(4, HEADER)
    drop(5, "")
    drop(6, "DP_1,n,c,4,v\n")
    drop(7, f"{HEADER},City\nDP_1,n,c,4,v,w\n")
    drop(8, f"{HEADER},landed_at\nDP_1,n,c,4,v,w\n")
    first = _land(spark, tmp_path)
    assert {day: status for day, (status, *_) in first.items()} == {
        1: "SUCCESS", 2: "FAILED", 3: "FAILED", 4: "EMPTY", 5: "EMPTY", 6: "FAILED", 7: "FAILED", 8: "FAILED"}
    for day, words in ((2, "1 row(s) with other fields"), (3, "resend"), (6, "lacks partner_id"),
                       (7, "repeats city"), (8, "'landed_at'")):
        assert words in first[day][2]
    raw = lambda: read_raw(spark, str(tmp_path / "raw"), DELIVERY_PARTNERS)
    assert [r.file_date.day for r in raw().collect()] == [1]

    for day in (2, 3, 4):
        drop(day, good)
    drop(3, good, resend=True)
    second = _land(spark, tmp_path)
    assert second[1] == ("SKIPPED", None, None)
    assert second[2] == second[4] == ("SUCCESS", 1, None)
    assert second[3] == ("SUCCESS", 2, None)
    assert sorted(r.file_date.day for r in raw().collect()) == [1, 2, 3, 3, 4]
    runs = spark.read.parquet(str(tmp_path / "runs")).orderBy("success").collect()
    assert [(r.success, r.failed, r.empty, r.skipped, r.status, r.severity) for r in runs] == [
        (1, 5, 2, 0, "PARTIAL_SUCCESS", "WARNING"), (3, 3, 1, 1, "PARTIAL_SUCCESS", "WARNING")]


def test_rows_are_landed_without_sorting_them_by_date(spark, tmp_path, drop, monkeypatch):
    days, plans, write = range(1, landing.OPEN_DATES + 5), [], landing.replace_partitions

    def explained(df, path, partition_by):
        df.createOrReplaceTempView("landed_rows")
        df.limit(0).write.partitionBy(*partition_by).option("path", str(tmp_path / "copy")).saveAsTable("landed_copy")
        plans.append(spark.sql("EXPLAIN INSERT INTO landed_copy SELECT * FROM landed_rows").first()[0])
        spark.sql("DROP TABLE landed_copy")
        write(df, path, partition_by)

    monkeypatch.setattr(landing, "replace_partitions", explained)
    for day in days:
        drop(day, f"{HEADER}\nDP_1,n,c,{day},v\nDP_1,n,c,{day},v\nDP_{day},,c,4,\n")
    assert _land(spark, tmp_path) == {day: ("SUCCESS", 3, None) for day in days}
    assert len(plans) == 1 and "InsertInto" in plans[0] and "Sort" not in plans[0]
    rows = read_raw(spark, str(tmp_path / "raw"), DELIVERY_PARTNERS).collect()
    assert sorted((r.file_date.day, r.partner_id, r.rating, r.updated_at) for r in rows) == sorted(
        row for day in days for row in [(day, "DP_1", str(day), "v")] * 2 + [(day, f"DP_{day}", "4", None)])


def test_changing_columns_reach_bronze(spark, tmp_path, drop):
    wh = Warehouse(new_work_dir(spark, "test-columns"))

    def run():
        return files_to_bronze(spark, wh, str(tmp_path / "landing"), (DELIVERY_PARTNERS,), "RUN", AS_OF)[1]

    drop(1, f"{HEADER}\nDP_1,n,c,4,v\n")
    run()
    drop(2, "tier,updated_at,rating,city,partner_name,partner_id\ngold,v,4,c,n,DP_2\n,v,4,c,n,\n")
    drop(3, "partner_id,partner_name,city,updated_at\nDP_3,n,c,v\n")
    outcome = run()["delivery_partners"]
    assert {(r.partition_date, r.status, r.error_message) for r in outcome.batches.collect()} == {
        ("2026-03-02", "SUCCESS", None), ("2026-03-03", "FAILED", "missing columns: rating")}
    assert {(r._ingest_date.day, r.partner_id, r.city, r.rating, r.tier, r.quarantine_reason)
            for r in bronze_rows(spark, wh, DELIVERY_PARTNERS).collect()} == {
        (1, "DP_1", "c", "4", None, None), (2, "DP_2", "c", "4", "gold", None),
        (2, None, "c", "4", None, "NULL_PARTNER_ID")}
    drift = {r.batch_id[-2:]: (r.is_baseline, r.drifted, r.added, r.removed) for r in outcome.drift.collect()}
    assert drift["01"] == (True, False, [], [])
    changed = [d for d in drift.values() if not d[0]]
    assert all(d[1] for d in changed) and ["tier"] in [d[2] for d in changed]
    assert "rating" in [name for d in changed for name in d[2] + d[3]]

    # The mended file is landed and ingested; days already in bronze are left alone.
    registry = read_or_empty(spark, wh.ledger("schema_registry"), REGISTRY_SCHEMA)
    assert registry.select("schema_json").distinct().count() == 3
    assert {r.partition_date for r in run()["delivery_partners"].batches.collect()} == {"2026-03-03"}
    assert read_bronze(spark, wh, DELIVERY_PARTNERS).count() == 2


def test_appended_columns_widen_a_table(spark, tmp_path):
    path = str(tmp_path / "table")
    first = spark.createDataFrame([(1, "x")], "id long, a string")
    append_evolving(first, path)
    append_evolving(spark.createDataFrame([("y", 2)], "b string, id long"), path)
    assert sorted(map(tuple, read_evolving(spark, path, first.schema).collect())) == [(1, "x", None), (2, None, "y")]
    append_evolving(spark.createDataFrame([(3, 4)], "id long, b long"), path)
    with pytest.raises(ValueError, match="column b"):
        read_evolving(spark, path, first.schema)
