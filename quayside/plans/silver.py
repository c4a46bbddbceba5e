"""Silver refine: a staged, resumable job that takes bronze batches to the typed silver table.

Phases (numbers as recorded in the metrics ledger):

3. reset     - of corrected batches only: forget the counts of the wrong files;
4. label     - parse versions, label the first failing business rule; stage checkpoint;
5. gate      - count read/valid/quarantined per batch, replace the batch's quarantine,
               decide the gate against the newest threshold;
6. dedup     - keep the newest valid row per key and batch; stage checkpoint;
7. classify  - INSERT / UPDATE / STALE / LATE against the stored table; counts. Only the
               buckets that the batch's keys fall into are read, and written anew beside them;
8. merge     - commit the new buckets;
9. finish    - status SUCCESS and elapsed time.

All pending batches of an entity go through the phases together (a daily run has one,
a backfill many), so the job's cost in Spark jobs does not grow with the number of
batches. Every phase reads the previous phase's checkpoint and replaces its own output per
batch, so rerunning any phase is harmless: a stopped run restarts at the phase after the
last recorded one and ends with the same tables as an uninterrupted run. The gate is decided
once: a batch that passed it goes on, whatever the threshold becomes meanwhile.

When delivered files turn out wrong, :meth:`SilverRefine.correct` refines their batches again and
leaves the table as if the right files had come first.

The metrics ledger is append-only: each phase appends the full current row per batch and
the ledger's view is the newest row per (batch, source).
"""

from __future__ import annotations

import datetime as dt
import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quayside.operators.changes import (
    OPERATION,
    SEQ,
    apply_batches,
    change_counts,
    changes_of,
    latest_per_key,
    typed_silver_rows,
)
from quayside.operators.ledger import METRIC_COUNTERS, batch_progress, phase_events
from quayside.operators.quality import label_silver
from quayside.plans.bronze import Warehouse
from quayside.plans.replay import bronze_labelled, threshold_for
from quayside.session import new_work_dir
from quayside.sources.tables import read_feed, read_table
from quayside.sinks.buckets import BUCKET, CURRENT_ROW, BucketedTable
from quayside.sinks.tables import append_evolving, append_new, read_if_exists, read_or_empty
from quayside.sinks.tables import replace_batches, replace_partitions, staged
from quayside.specs import (
    B_BATCH_ID,
    B_INGEST_DATE,
    B_INGESTION_TS,
    B_SOURCE_FILE,
    REASON,
    VERSION,
    VERSION_TEXT,
    CUSTOMERS,
    DELIVERY_PARTNERS,
    ORDER_ITEMS,
    ORDERS,
    RESTAURANTS,
    EntitySpec,
)

METRICS_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()), T.StructField("batch_id", T.StringType()),
    T.StructField("source_name", T.StringType()),
    *[T.StructField(c, T.LongType()) for c in (
        "bronze_rows_read", "after_business_validation", "deduplicated_rows",
        "inserted_rows", "updated_rows", "stale_rows", "late_rows", "quarantined_rows")],
    T.StructField("processed_at", T.TimestampType()), T.StructField("status", T.StringType()),
    T.StructField("processing_time_seconds", T.DoubleType()),
    T.StructField("last_completed_phase", T.StringType()),
    T.StructField("_event", T.LongType())])

class PhaseHalt(Exception):
    """Raised when a run was asked to stop after a given phase."""


@dataclass(frozen=True)
class SilverOutcome:
    gate: DataFrame         # per batch: counts, threshold, passed


def metrics_view(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """The silver metrics ledger: newest recorded row per (batch, source)."""
    log = read_or_empty(spark, wh.ledger("silver_batch_metrics"), METRICS_SCHEMA)
    latest = F.max_by(F.struct(*[c for c in METRICS_SCHEMA.names if c not in
                                 ("batch_id", "source_name")]), F.col("_event"))
    return (log.groupBy("batch_id", "source_name").agg(latest.alias("m"))
            .select("m.run_id", "batch_id", "source_name",
                    *[f"m.{c}" for c in METRICS_SCHEMA.names[3:-1]]))


def silver_table(spark: SparkSession, wh: Warehouse, spec: EntitySpec) -> BucketedTable:
    return BucketedTable(spark, wh.silver(spec.name), spec.keys, empty_silver(spark, spec).schema)


def current_snapshot(spark: SparkSession, wh: Warehouse, spec: EntitySpec,
                     excluding: list[str] | None = None) -> DataFrame | None:
    """The silver table as committed last, ignoring commits that contain any of ``excluding``
    (so a rerun of a group never reads its own output)."""
    table = silver_table(spark, wh, spec)
    commit = table.current(excluding or ())
    return table.read(commit) if commit else None


def read_silver(spark: SparkSession, wh: Warehouse, spec: EntitySpec) -> DataFrame | None:
    return current_snapshot(spark, wh, spec)


class SilverRefine:
    """One staged run of one entity over a group of bronze batches."""

    def __init__(self, spark: SparkSession, wh: Warehouse, spec: EntitySpec,
                 settings: DataFrame, run_id: str, as_of: dt.datetime,
                 halt_after: int | None = None, held_to: dict[str, int] | None = None):
        self.spark, self.wh, self.spec = spark, wh, spec
        self.settings, self.run_id, self.as_of = settings, run_id, as_of
        self.halt_after = halt_after
        self.held_to = held_to or {}    # thresholds of single batches, before the setting
        self.stage = f"{wh.root}/stage/{spec.name}"
        self.table = silver_table(spark, wh, spec)
        self.passed_before: list[str] = []
        self.started = time.time()

    # -- ledger ------------------------------------------------------------------------------
    def _record(self, per_batch: DataFrame, phase: int, status: str | None = None,
                extra: dict | None = None) -> None:
        """Append the full current metrics row for each batch in ``per_batch``."""
        view = metrics_view(self.spark, self.wh).filter(
            F.col("source_name") == self.spec.name)
        updates = per_batch.select(F.col(B_BATCH_ID).alias("batch_id"),
                                   *[c for c in per_batch.columns if c != B_BATCH_ID])
        joined = updates.join(view, "batch_id", "left")
        cols = []
        for c in METRICS_SCHEMA.names:
            if c == "run_id":
                cols.append(F.lit(self.run_id).alias(c))
            elif c == "source_name":
                cols.append(F.lit(self.spec.name).alias(c))
            elif c == "processed_at":
                cols.append(F.lit(self.as_of).cast("timestamp").alias(c))
            elif c == "status":
                cols.append((F.lit(status) if status else F.col("_status")
                             if "_status" in joined.columns else F.lit("STARTED")).alias(c))
            elif c == "last_completed_phase":
                cols.append((F.col("_phase") if "_phase" in joined.columns
                             else F.lit(f"PHASE_{phase}")).alias(c))
            elif c == "processing_time_seconds":
                cols.append(F.lit(float(round(time.time() - self.started))).alias(c))
            elif c == "_event":
                cols.append(F.lit(time.time_ns()).alias(c))
            elif extra and c in extra:
                cols.append(extra[c].alias(c))
            elif f"_new_{c}" in joined.columns:
                cols.append(F.coalesce(F.col(f"_new_{c}"), F.col(c)).cast("long").alias(c))
            else:
                cols.append(F.col(c).cast(METRICS_SCHEMA[c].dataType).alias(c))
        append_evolving(joined.select(*cols), self.wh.ledger("silver_batch_metrics"))
        if self.halt_after == phase:
            raise PhaseHalt(f"stopped after phase {phase}")

    # -- phases ------------------------------------------------------------------------------
    def run(self, bronze: DataFrame, seq_col: str = B_INGEST_DATE,
            batches: list[tuple[str, str]] | None = None) -> SilverOutcome:
        """Refine the bronze-valid rows in ``bronze`` (any number of batches); ``seq_col``
        orders the batches. ``batches`` lists the ``(sequence, batch id)`` that it holds, if a
        ledger tells; otherwise the rows are read for it."""
        rows = bronze.withColumn(SEQ, F.col(seq_col).cast("string"))
        if batches is None:
            batches = [(r[SEQ], r[B_BATCH_ID]) for r in rows.select(B_BATCH_ID, SEQ).distinct().collect()]
        progress = {r["batch_id"]: r for r in batch_progress(metrics_view(self.spark, self.wh)
                    .filter(F.col("source_name") == self.spec.name)).collect()}
        ids = [b for _, b in sorted(batches) if not (b in progress and progress[b]["already_processed"])]
        if not ids:
            return SilverOutcome(self._gate_table(ids))
        due = {b: progress[b]["next_phase"] if b in progress else 4 for b in ids}
        self.passed_before = [b for b in ids if due[b] > 5]

        def at(phase: int, among: list[str]) -> list[str]:
            """The batches that haven't completed ``phase`` yet: each resumes at its own."""
            return [b for b in among if due[b] <= phase]

        if to_label := at(4, ids):
            self._label(rows.filter(F.col(B_BATCH_ID).isin(to_label)), to_label)
        if to_gate := at(5, ids):
            self._gate(to_gate)
        passed = [r[B_BATCH_ID] for r in self._gate_table(ids).filter("passed").collect()]
        self._dedup(at(6, passed))
        # A batch's changes depend on the others merged with it, so both steps take them all.
        if to_merge := at(8, passed):
            self._merge(to_merge, *self._classify(to_merge))
        self._finish(passed)
        self._audit()
        return SilverOutcome(self._gate_table(ids))

    def _audit(self) -> None:
        """The metrics log has every phase, also those of a run that stopped: one append for all."""
        log = read_or_empty(self.spark, self.wh.ledger("silver_batch_metrics"), METRICS_SCHEMA)
        append_new(phase_events(log.filter(F.col("source_name") == self.spec.name)),
                   self.wh.ledger("audit_log"), ["event_id"])

    def correct(self, bronze: DataFrame, ids: list[str], other_files: DataFrame) -> SilverOutcome:
        """Refine batches again whose bronze rows were replaced, as if these had come first.

        ``bronze`` holds the valid rows of all batches, ``other_files`` the ``_source_file`` of
        every file outside ``ids``. A key can change only if its current row came from the
        replaced files or the new ones have a valid row of it. The history of these keys is
        replayed from the deduplicated checkpoint, and only their buckets are written anew. If a
        run stops, another with the same batches completes it.
        """
        rows = bronze.withColumn(SEQ, F.col(B_INGEST_DATE).cast("string"))
        base = self.table.current()
        if base:
            # Name the table's state without its batches: a later run of these must build on it.
            self.table.commit(base, None, base["n_buckets"], [])
        self._record(self._ids_frame(ids), 3, extra={
            c: F.lit(None).cast("long") for c in METRIC_COUNTERS})
        mine = rows.filter(F.col(B_BATCH_ID).isin(ids))
        self._label(mine, ids, [r[0] for r in mine.select(B_BATCH_ID).distinct().collect()])
        self._gate(ids)
        gate = self._gate_table(ids).filter("passed").collect()     # one row per batch
        passed = [r[B_BATCH_ID] for r in gate]
        self._dedup(passed, [r[B_BATCH_ID] for r in gate if r["valid_rows"]])

        keys = list(self.spec.keys)
        merged = [r["batch_id"] for r in metrics_view(self.spark, self.wh).filter(
            (F.col("source_name") == self.spec.name) & (F.col("status") == "SUCCESS")).collect()]
        taken_back = self.table.read(base).join(other_files, B_SOURCE_FILE, "left_anti").select(*keys)
        changing = taken_back.union(self._stage("deduplicated", passed).select(*keys) if passed else
                                    taken_back.limit(0)).distinct()
        n_buckets = base["n_buckets"] if base else self.table.layout(None, mine.count())
        bucket = self.table.bucket(n_buckets)
        with staged(changing, f"corrected-{self.spec.name}") as changing:
            touched = [r[BUCKET] for r in changing.select(bucket).distinct().collect()]
            if touched:
                # Only few of the keys change, so the joins hash these instead of sorting all rows.
                history = (self._stage("deduplicated", merged + passed)
                           .withColumn(SEQ, F.col(B_INGEST_DATE).cast("string"))
                           .join(changing.hint("shuffle_hash"), keys, "left_semi"))
                replayed = apply_batches(None, typed_silver_rows(history, self.spec, extra=[B_BATCH_ID, SEQ])
                                         .withColumn(BUCKET, bucket), self.spec, within=[BUCKET])
                # Rows taken back stay in the bucket's files as a record, so no bucket is left out.
                stored = (self.table.read(base, touched)
                          .join(changing.withColumn("_changing", F.lit(True)).hint("shuffle_hash"), keys, "left")
                          .withColumns({BUCKET: bucket, CURRENT_ROW: F.col("_changing").isNull()})
                          .drop("_changing").repartition(BUCKET))
                folder = self.table.write(replayed.unionByName(stored, allowMissingColumns=True))
                self.table.commit(base, folder, n_buckets, [])
                self._record_changes(folder, passed)
        self._finish(passed)
        if held := sorted(set(ids) - set(passed)):
            self._record(self._ids_frame(held), 4, status="FAILED")
        self._audit()
        return SilverOutcome(self._gate_table(ids))

    def _stage(self, name: str, ids: list[str]) -> DataFrame:
        return (self.spark.read.parquet(f"{self.stage}/{name}")
                .filter(F.col(B_BATCH_ID).isin(ids)))

    def _label(self, rows: DataFrame, ids: list[str], filled: list[str] | None = None) -> None:
        """``filled`` names the batches that have rows, if not all do."""
        labelled = label_silver(rows, self.spec)
        replace_batches(labelled, f"{self.stage}/labelled", B_BATCH_ID, ids, ids if filled is None else filled)
        self._record(self._ids_frame(ids), 4)

    def _ids_frame(self, ids: list[str]) -> DataFrame:
        return self.spark.createDataFrame([(b,) for b in ids], f"{B_BATCH_ID} string")

    def _gate_table(self, ids: list[str]) -> DataFrame:
        """Per batch gate decision from the labelled checkpoint. A batch that passed in an
        earlier run has passed."""
        threshold = threshold_for(self.settings, self.spec).select("threshold_pct").scalar()
        if not ids:
            labelled = self.spark.createDataFrame([], f"{B_BATCH_ID} string, {REASON} string")
        else:
            labelled = self._stage("labelled", ids)
        counts = labelled.groupBy(B_BATCH_ID).agg(
            F.count(F.lit(1)).alias("rows_read"),
            F.count_if(F.col(REASON).isNull()).alias("valid_rows"),
            F.count_if(F.col(REASON).isNotNull()).alias("quarantined_rows"))
        bad, read = F.col("quarantined_rows"), F.col("rows_read")
        if self.held_to:
            own = F.create_map(*[F.lit(x) for pair in self.held_to.items() for x in pair])
            threshold = F.coalesce(F.try_element_at(own, F.col(B_BATCH_ID)), threshold)
        return counts.withColumn("threshold_pct", threshold).withColumn(
            "passed", F.col(B_BATCH_ID).isin(self.passed_before)
            | F.coalesce(~(bad * 100 > F.col("threshold_pct").cast("long") * read), F.lit(False)))

    def _gate(self, ids: list[str]) -> None:
        labelled = self._stage("labelled", ids)
        quarantine = labelled.filter(F.col(REASON).isNotNull()).select(
            *[c for c in self.spec.columns if c != VERSION_TEXT],
            F.col(VERSION_TEXT).alias("bronze_updated_at"), REASON,
            F.col(B_BATCH_ID).alias("_bronze_batch_id"),
            F.col(B_INGESTION_TS).alias("_bronze_ingestion_ts"), B_SOURCE_FILE,
            F.lit(self.as_of).cast("timestamp").alias("_silver_quarantined_ts"))
        gate = self._gate_table(ids).checkpoint()
        filled = [r[B_BATCH_ID] for r in gate.filter("quarantined_rows > 0").collect()]
        replace_batches(quarantine, f"{self.wh.root}/silver_quarantine/{self.spec.name}",
                        "_bronze_batch_id", ids, filled)
        per_batch = gate.select(
            B_BATCH_ID, F.col("rows_read").alias("_new_bronze_rows_read"),
            F.col("valid_rows").alias("_new_after_business_validation"),
            F.col("quarantined_rows").alias("_new_quarantined_rows"),
            F.when(F.col("passed"), F.lit("STARTED")).otherwise(F.lit("FAILED"))
            .alias("_status"),
            # A failed gate did not complete phase 5: a rerun gates the batch again.
            F.when(F.col("passed"), F.lit("PHASE_5")).otherwise(F.lit("PHASE_4"))
            .alias("_phase"))
        self._record(per_batch, 5)

    def _dedup(self, passed: list[str], filled: list[str] | None = None) -> None:
        if passed:
            valid = self._stage("labelled", passed).filter(F.col(REASON).isNull()).drop(REASON)
            replace_batches(latest_per_key(valid, self.spec), f"{self.stage}/deduplicated", B_BATCH_ID,
                            passed, passed if filled is None else filled)
            counts = (self._stage("deduplicated", passed).groupBy(B_BATCH_ID)
                      .agg(F.count(F.lit(1)).alias("_new_deduplicated_rows")))
            self._record(self._ids_frame(passed).join(counts, B_BATCH_ID, "left"), 6)

    def _classify(self, passed: list[str]) -> tuple[T.Row | None, str, int]:
        """Apply the batches to the buckets that they touch. Returns what a commit needs: the
        commit built on, the folder of the new buckets and the number of buckets."""
        typed = typed_silver_rows(self._stage("deduplicated", passed), self.spec, extra=[B_BATCH_ID, SEQ])
        base = self.table.current(excluding=passed)
        n_buckets = self.table.layout(base, typed.count())
        typed = typed.withColumn(BUCKET, self.table.bucket(n_buckets))
        touched = None      # a new layout rewrites all
        if base and base["n_buckets"] == n_buckets:
            touched = [r[BUCKET] for r in typed.select(BUCKET).distinct().collect()]
        stored = self.table.read(base, touched).withColumn(BUCKET, self.table.bucket(n_buckets))
        folder = self.table.write(apply_batches(stored, typed, self.spec, within=[BUCKET]))
        self._record_changes(folder, passed)
        return base, folder, n_buckets

    def _record_changes(self, folder: str, passed: list[str]) -> None:
        """Keep and count what became of the rows of ``passed`` in newly written buckets."""
        changes = changes_of(self.spark.read.parquet(f"{self.table.root}/{folder}")).filter(
            F.col(B_BATCH_ID).isin(passed)).select(
            B_BATCH_ID, *self.spec.keys, F.col("updated_at").alias(VERSION),
            "stored_version", OPERATION)
        replace_partitions(changes, f"{self.stage}/classified", [B_BATCH_ID])
        counts = change_counts(self._stage("classified", passed), [B_BATCH_ID])
        renamed = counts.select(B_BATCH_ID, *[F.col(c).alias(f"_new_{c}") for c in (
            "inserted_rows", "updated_rows", "stale_rows", "late_rows")])
        self._record(self._ids_frame(passed).join(renamed, B_BATCH_ID, "left")
                     .fillna(0), 7)

    def _merge(self, passed: list[str], base: T.Row | None, folder: str, n_buckets: int) -> None:
        self.table.commit(base, folder, n_buckets, passed)
        self._record(self._ids_frame(passed), 8)

    def _finish(self, passed: list[str]) -> None:
        if passed:
            self._record(self._ids_frame(passed), 9, status="SUCCESS")


def silver_quarantine(spark: SparkSession, wh: Warehouse, spec: EntitySpec) -> DataFrame | None:
    return read_if_exists(spark, f"{wh.root}/silver_quarantine/{spec.name}")


def bronze_valid_rows(spark: SparkSession, tables_dir: str, spec: EntitySpec) -> DataFrame:
    """Bronze-valid rows of a landed feed, in bronze shape (computed, not stored)."""
    labelled = bronze_labelled(read_feed(spark, tables_dir, spec), spec)
    return labelled.filter(F.col(REASON).isNull()).drop(REASON)


def run_stamp() -> tuple[str, dt.datetime]:
    """A run id ``RUN_<yyyyMMdd_HHmmss>`` and its start time (UTC)."""
    now = dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
    return "RUN_" + now.strftime("%Y%m%d_%H%M%S"), now


def empty_silver(spark: SparkSession, spec: EntitySpec) -> DataFrame:
    probe = typed_silver_rows(spark.createDataFrame(
        [], ", ".join(f"{c} string" for c in spec.columns)
        + f", {VERSION} timestamp, {B_INGESTION_TS} timestamp, {B_SOURCE_FILE} string"), spec)
    return probe


def silver_job(spark: SparkSession, tables_dir: str, spec: EntitySpec) -> DataFrame:
    """Refine every batch of a landed feed into a new warehouse; return the stored silver
    table (quarantine, stage checkpoints and metrics are written beside it)."""
    wh = Warehouse(new_work_dir(spark, f"silver-{spec.name}"))
    run_id, as_of = run_stamp()
    settings = read_table(spark, tables_dir, "threshold_settings")
    SilverRefine(spark, wh, spec, settings, run_id, as_of).run(
        bronze_valid_rows(spark, tables_dir, spec))
    stored = read_silver(spark, wh, spec)
    return stored if stored is not None else empty_silver(spark, spec)


def silver_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return silver_job(spark, tables_dir, CUSTOMERS)


def silver_restaurants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return silver_job(spark, tables_dir, RESTAURANTS)


def silver_partners(spark: SparkSession, tables_dir: str) -> DataFrame:
    return silver_job(spark, tables_dir, DELIVERY_PARTNERS)


def silver_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return silver_job(spark, tables_dir, ORDERS)


def silver_order_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return silver_job(spark, tables_dir, ORDER_ITEMS)
