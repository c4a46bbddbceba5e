"""Deduplication, change classes and the strictly-newer merge against a brute-force
Python version, on small rows built here (ties, repeated keys, NULL payloads)."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from quayside.operators.changes import (
    OPERATION,
    SEQ,
    apply_batches,
    changes_of,
    latest_per_key,
    merge_scd1,
    snapshot_of,
)
from quayside.plans.replay import replay
from quayside.specs import ORDERS, RESTAURANTS

BASE = dt.datetime(2026, 3, 1)
SILVER_SCHEMA = ("restaurant_id string, restaurant_name string, city string, cuisine string, "
                 "updated_at timestamp, _bronze_ingestion_ts timestamp, _source_file string, "
                 f"{SEQ} string")


def _batches(seed: int, n_batches: int = 5, n_keys: int = 12):
    """One row per key and batch (as after deduplication); few versions, so ties occur."""
    rnd = random.Random(seed)
    rows = []
    for b in range(n_batches):
        for k in rnd.sample(range(n_keys), rnd.randint(3, n_keys)):
            version = BASE + dt.timedelta(hours=rnd.randint(0, 4))
            cuisine = rnd.choice(["Thai", "thai ", None, "\t", "Indian"])
            rows.append((f"REST_{k:08d}", f"name {k}", "Pune", cuisine, version,
                         BASE + dt.timedelta(days=b), f"landing/{b}/restaurants.csv",
                         f"{b:04d}"))
    return rows


def _brute(rows):
    """Apply batches in order: insert new keys, replace only on a strictly newer version."""
    stored, classes = {}, {}
    for r in sorted(rows, key=lambda r: r[7]):
        key, version = r[0], r[4]
        if key not in stored:
            op = "INSERT"
        elif version > stored[key][4]:
            op = "UPDATE"
        elif version < stored[key][4]:
            op = "LATE"
        else:
            op = "STALE"
        classes[(r[7], key)] = op
        if op in ("INSERT", "UPDATE"):
            stored[key] = r
    return stored, classes


def test_replay_matches_brute_force(spark):
    for seed in range(3):
        rows = _batches(seed)
        applied = apply_batches(None, spark.createDataFrame(rows, SILVER_SCHEMA), RESTAURANTS)
        stored, classes = _brute(rows)
        got_classes = {(r[SEQ], r["restaurant_id"]): r[OPERATION]
                       for r in changes_of(applied).collect()}
        assert got_classes == classes
        snap = {r["restaurant_id"]: tuple(r) for r in snapshot_of(applied, RESTAURANTS).collect()}
        assert snap == {k: v[:7] for k, v in stored.items()}


def test_merge_twice_changes_nothing(spark):
    rows = _batches(7, n_batches=1)
    batch = spark.createDataFrame(rows, SILVER_SCHEMA)
    once = merge_scd1(None, batch.drop(SEQ), RESTAURANTS)
    twice = merge_scd1(once, batch.drop(SEQ), RESTAURANTS)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_merge_keeps_newer_stored_row_and_whole_row_replace(spark):
    old = BASE
    new = BASE + dt.timedelta(hours=1)
    stored = spark.createDataFrame([
        ("R1", "a", "Pune", "Thai", new, old, "f0"),
        ("R2", "b", "Pune", "Thai", old, old, "f0"),
    ], SILVER_SCHEMA.rsplit(",", 1)[0])
    incoming = spark.createDataFrame([
        ("R1", "a2", "Goa", None, old, new, "f1"),     # older: ignored (LATE)
        ("R2", "b2", None, None, new, new, "f1"),      # newer: replaces NULLs included
        ("R3", "c", "Goa", "Thai", new, new, "f1"),    # new key: inserted
    ], SILVER_SCHEMA.rsplit(",", 1)[0])
    out = {r["restaurant_id"]: tuple(r) for r in merge_scd1(stored, incoming, RESTAURANTS)
           .collect()}
    assert out["R1"][1] == "a"
    assert out["R2"][1:4] == ("b2", None, None)
    assert out["R3"][1] == "c"


def test_latest_per_key_prefers_version_then_ingestion_then_columns(spark):
    t0, t1 = BASE, BASE + dt.timedelta(minutes=5)
    rows = [
        # key, name, city, cuisine, version text, version, ingested, file, batch
        ("R1", "x", "Pune", "Thai", "v", t0, t0, "f", "B1"),
        ("R1", "y", "Pune", "Thai", "v", t1, t0, "f", "B1"),   # newest version wins
        ("R2", "b", "Pune", "Thai", "v", t0, t0, "f", "B1"),
        ("R2", "a", "Pune", "Thai", "v", t0, t0, "f", "B1"),   # full tie: name ascending
        ("R2", "z", "Pune", "Thai", "v", t0, t1, "f", "B2"),   # other batch: kept apart
        ("R3", None, "Pune", "Thai", "v", t0, t0, "f", "B1"),
        ("R3", "n", "Pune", "Thai", "v", t0, t0, "f", "B1"),   # NULLs sort last
    ]
    df = spark.createDataFrame(rows, "restaurant_id string, restaurant_name string, "
                                     "city string, cuisine string, updated_at string, "
                                     "version timestamp, _ingestion_ts timestamp, "
                                     "_source_file string, _batch_id string")
    got = {(r["_batch_id"], r["restaurant_id"]): r["restaurant_name"]
           for r in latest_per_key(df, RESTAURANTS).collect()}
    assert got == {("B1", "R1"): "y", ("B1", "R2"): "a", ("B2", "R2"): "z",
                   ("B1", "R3"): "n"}


def test_change_classes_cover_every_incoming_row(spark):
    rows = _batches(11)
    applied = apply_batches(None, spark.createDataFrame(rows, SILVER_SCHEMA), RESTAURANTS)
    counts = changes_of(applied).groupBy(OPERATION).count().collect()
    assert sum(r["count"] for r in counts) == len(rows)
    assert applied.filter(F.col("_is_final")).groupBy("restaurant_id").count() \
        .filter("count > 1").count() == 0


def test_replay_sorts_the_rows_of_a_feed_once(spark):
    feed = spark.createDataFrame([], ", ".join(f"{c} string" for c in ORDERS.columns)
                                 + ", source_file string, file_date date, landed_at timestamp")
    settings = spark.createDataFrame([], "pipeline_name string, config_key string, config_value string, "
                                         "updated_at timestamp")
    plan = replay(feed, settings, ORDERS).snapshot._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Sort [order_id") + plan.count("Sort [_batch_id") == 1
