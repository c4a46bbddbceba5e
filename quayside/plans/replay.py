"""Set-based silver replay: bronze labels, silver labels, gate, deduplication and merge for
any number of batches in one Spark plan.

Batches are partition dates applied in order. Because every step is either row-wise, a
per-batch aggregate or a window by key, the replay of N batches costs the same number of
shuffles as one batch: labels are a projection, the gate is a combined aggregate joined
back by broadcast (one row per batch), deduplication and the merge each a window by key.
The incremental job in :mod:`quayside.plans.silver` applies the same operators to one
batch at a time on top of a stored table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.operators.changes import (
    OPERATION,
    SEQ,
    STORED_VERSION,
    apply_batches,
    changes_of,
    latest_per_key,
    silver_columns,
    snapshot_of,
    typed_silver_rows,
)
from quayside.operators.config import threshold_lookup
from quayside.operators.quality import gate_decision, label_bronze, label_silver, with_lineage
from quayside.specs import B_BATCH_ID, B_INGEST_DATE, REASON, EntitySpec

BRONZE_REASON = "_bronze_reason"


def bronze_labelled(feed: DataFrame, spec: EntitySpec) -> DataFrame:
    """Landed feed rows in bronze shape with ``quarantine_reason`` (structural rules)."""
    return label_bronze(with_lineage(feed, spec), spec)


def silver_labelled(feed: DataFrame, spec: EntitySpec) -> DataFrame:
    """Bronze-valid rows with ``version`` and the silver ``quarantine_reason``."""
    bronze = bronze_labelled(feed, spec)
    valid = bronze.filter(F.col(REASON).isNull()).drop(REASON)
    return label_silver(valid, spec)


def threshold_for(settings: DataFrame, spec: EntitySpec) -> DataFrame:
    """One row ``(pipeline_name, threshold_pct)`` for the entity (none if unconfigured)."""
    return threshold_lookup(settings).filter(
        F.col("pipeline_name") == F.lit(spec.threshold_pipeline))


def labelled_all(feed: DataFrame, spec: EntitySpec) -> DataFrame:
    """Every landed row with its bronze reason (``_bronze_reason``), ``version`` and silver
    ``quarantine_reason``. The gate and the winners both read this one frame."""
    bronze = bronze_labelled(feed, spec).withColumnRenamed(REASON, BRONZE_REASON)
    return label_silver(bronze, spec)


def gate_of(labelled: DataFrame, settings: DataFrame, spec: EntitySpec) -> DataFrame:
    """Per batch with feed rows, from :func:`labelled_all`: rows read (bronze-valid), valid
    and quarantined by silver rules, the invalid percentage, threshold and decision."""
    ok = F.col(BRONZE_REASON).isNull()
    counts = (labelled.groupBy(B_BATCH_ID, B_INGEST_DATE)
              .agg(F.count_if(ok).alias("rows_read"),
                   F.count_if(ok & F.col(REASON).isNull()).alias("valid_rows"),
                   F.count_if(ok & F.col(REASON).isNotNull()).alias("quarantined_rows")))
    return gate_decision(counts, threshold_value(settings, spec))


def threshold_value(settings: DataFrame, spec: EntitySpec) -> Column:
    """The entity's current threshold as a scalar subquery (NULL when unconfigured), so
    it is computed once and joins nothing."""
    return threshold_for(settings, spec).select("threshold_pct").scalar()


def quality_gate(feed: DataFrame, settings: DataFrame, spec: EntitySpec) -> DataFrame:
    """The per-batch gate of a landed feed (see :func:`gate_of`)."""
    return gate_of(labelled_all(feed, spec), settings, spec)


@dataclass(frozen=True)
class SilverReplay:
    """Lazy frames of one replay. Nothing runs until an action is called on one of them."""

    spec: EntitySpec
    labelled: DataFrame   # bronze-valid rows with version and silver reason
    gate: DataFrame       # one row per batch
    winners: DataFrame    # valid rows deduplicated per (batch, key), any gate outcome
    applied: DataFrame    # classified rows of passing batches (+ stored rows)

    @property
    def changes(self) -> DataFrame:
        """Per passing batch and key: version, stored_version and operation."""
        return changes_of(self.applied)

    @property
    def snapshot(self) -> DataFrame:
        """The silver table after all batches: one row per key."""
        return snapshot_of(self.applied, self.spec)

    @property
    def quarantine(self) -> DataFrame:
        """Rows failing a silver rule, with raw version text and lineage."""
        return self.labelled.filter(F.col(REASON).isNotNull())


def replay(feed: DataFrame, settings: DataFrame, spec: EntitySpec,
           stored: DataFrame | None = None, seq_col: str = B_INGEST_DATE) -> SilverReplay:
    """Replay every batch of ``feed`` in ``seq_col`` order on top of ``stored``.

    ``feed`` holds landed rows (business text plus ``source_file``, ``file_date``,
    ``landed_at``). Batches failing the gate change nothing.
    """
    every = labelled_all(feed, spec)
    gate = gate_of(every, settings, spec)
    labelled = every.filter(F.col(BRONZE_REASON).isNull()).drop(BRONZE_REASON)
    # Hash-partitioning by the key alone satisfies both the deduplication window (by batch
    # and key) and the merge window (by key), so valid rows are shuffled once, not twice.
    valid = labelled.filter(F.col(REASON).isNull()).drop(REASON).repartition(*spec.keys)
    # A batch is a partition date, so one sort by key and date serves both windows, too.
    winners = latest_per_key(valid, spec, B_INGEST_DATE, key_first=True)
    # One row per batch: bounded by the number of partition dates, safe to broadcast.
    passing = F.broadcast(gate.filter(F.col("passed")).select(B_BATCH_ID))
    kept = winners.join(passing, B_BATCH_ID, "left_semi")
    typed = typed_silver_rows(kept, spec, extra=[B_BATCH_ID, B_INGEST_DATE]) \
        .withColumn(SEQ, F.col(seq_col))
    return SilverReplay(spec, labelled, gate, winners, apply_batches(stored, typed, spec))


def change_rows(r: SilverReplay) -> DataFrame:
    """``(file_date, keys..., version, stored_version, operation)`` per passing batch."""
    keys = list(r.spec.keys)
    return r.changes.select(F.col(B_INGEST_DATE).alias("file_date"), *keys,
                            F.col("updated_at").alias("version"), STORED_VERSION, OPERATION)


__all__ = ["SilverReplay", "replay", "quality_gate", "silver_labelled", "bronze_labelled",
           "change_rows", "silver_columns", "threshold_for"]
