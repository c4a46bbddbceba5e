"""Deduplication, change classification and the strictly-newer merge (SCD type 1).

The merge is expressed set-based, so one operator serves a daily run (one batch on top of
the stored table) and a backfill (any number of batches replayed in order):

* the stored version of a key is a running maximum, because a row is replaced only by a
  strictly newer one; so the version a batch meets is ``max(version)`` over the stored
  row and every earlier applied batch row of that key;
* the class follows from comparing with it: INSERT when there is none, UPDATE when newer,
  LATE when older, STALE when equal;
* the row that ends up stored is the last INSERT or UPDATE of the key.

All of it is one shuffle by key (a window partitioned by the key and ordered by batch
sequence). After deduplication a key has at most one row per batch, so a hot key costs at
most one row per batch in its partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.specs import (
    B_BATCH_ID,
    B_INGESTION_TS,
    B_SOURCE_FILE,
    VERSION,
    VERSION_TEXT,
    EntitySpec,
)

SEQ = "_batch_seq"
OPERATION = "operation"
STORED_VERSION = "stored_version"
CURRENT = "CURRENT"
OPERATIONS = ("INSERT", "UPDATE", "STALE", "LATE")


def tie_break_columns(spec: EntitySpec) -> list[str]:
    """Columns ordered ascending (NULLs last) after version and ingestion time."""
    return [*spec.payload, B_SOURCE_FILE, VERSION_TEXT]


def latest_per_key(valid: DataFrame, spec: EntitySpec, batch_col: str = B_BATCH_ID,
                   key_first: bool = False) -> DataFrame:
    """One row per (batch, key): latest version, then latest ingestion time, then the
    remaining columns ascending with NULLs last.

    Only valid rows should be passed in, so an invalid newer row never hides a valid older
    one. ``row_number() == 1`` is planned as a WindowGroupLimit on both sides of the
    shuffle, so duplicates of a hot key are cut map-side before they move.

    With ``key_first`` the rows come sorted by key, then ``batch_col``, as :func:`apply_batches`
    needs them; otherwise by batch, as a table stored by batch does.
    """
    return (valid.withColumn("_rank", rank_in_batch(spec, batch_col, key_first))
            .filter(F.col("_rank") == 1).drop("_rank"))


def rank_in_batch(spec: EntitySpec, batch_col: str = B_BATCH_ID, key_first: bool = False) -> Column:
    """The place of a valid row among those of its batch and key; the first is kept."""
    order = [F.col(VERSION).desc_nulls_last(), F.col(B_INGESTION_TS).desc_nulls_last()]
    order += [F.col(c).asc_nulls_last() for c in tie_break_columns(spec)]
    groups = [*spec.keys, batch_col] if key_first else [batch_col, *spec.keys]
    return F.row_number().over(Window.partitionBy(*groups).orderBy(*order))


def typed_silver_rows(winners: DataFrame, spec: EntitySpec, extra: Sequence[str] = ()
                      ) -> DataFrame:
    """Typed silver projection of deduplicated rows, keeping ``extra`` columns."""
    return winners.select(*spec.silver_projection(), *[F.col(c) for c in extra])


def apply_batches(stored: DataFrame | None, incoming: DataFrame, spec: EntitySpec,
                  seq_col: str = SEQ, within: Sequence[str] = ()) -> DataFrame:
    """Classify ``incoming`` rows against the stored table and earlier incoming batches.

    ``stored`` is a typed silver table (or None for an empty one). ``incoming`` holds typed
    silver rows of *passing* batches, at most one per key and batch, with ``seq_col``
    giving the batch order. Returns the union with ``operation`` (CURRENT for stored rows,
    else INSERT/UPDATE/STALE/LATE), ``stored_version`` (the version the row met, NULL for
    INSERT) and ``_is_final`` (the row the key holds after all batches).

    ``within`` names columns of both that follow from the key, such as its bucket: rows are
    then shuffled by these alone, and each task gets whole buckets.
    """
    keys = [*within, *spec.keys]
    rows = incoming
    if stored is not None:
        base = stored.select(*[F.col(c) for c in incoming.columns if c != seq_col
                               and c in stored.columns])
        missing = [c for c in incoming.columns if c not in base.columns and c != seq_col]
        for c in missing:
            base = base.withColumn(c, F.lit(None).cast(incoming.schema[c].dataType))
        base = base.withColumn(seq_col, F.lit(None).cast(incoming.schema[seq_col].dataType))
        rows = base.select(*incoming.columns).unionByName(incoming)
    if within:
        rows = rows.repartition(*within)
    is_base = F.col(seq_col).isNull()
    by_key = Window.partitionBy(*keys).orderBy(F.col(seq_col).asc_nulls_first())
    before = by_key.rowsBetween(Window.unboundedPreceding, -1)
    after = by_key.rowsBetween(1, Window.unboundedFollowing)
    v = F.col("updated_at")
    classified = (rows
                  .withColumn(STORED_VERSION, F.max(v).over(before))
                  .withColumn("_seen", F.count(F.lit(1)).over(before)))
    op = (F.when(is_base, F.lit(CURRENT))
          .when(F.col("_seen") == 0, F.lit("INSERT"))
          .when(v > F.col(STORED_VERSION), F.lit("UPDATE"))
          .when(v < F.col(STORED_VERSION), F.lit("LATE"))
          .otherwise(F.lit("STALE")))
    classified = classified.withColumn(OPERATION, op).drop("_seen")
    applied = F.col(OPERATION).isin(CURRENT, "INSERT", "UPDATE")
    later = F.count(F.when(applied, F.lit(1))).over(after)
    return classified.withColumn("_is_final", applied & (later == 0))


def changes_of(applied: DataFrame) -> DataFrame:
    """The classified incoming rows (stored rows excluded)."""
    return applied.filter(F.col(OPERATION) != F.lit(CURRENT))


def snapshot_of(applied: DataFrame, spec: EntitySpec) -> DataFrame:
    """The table after all batches: one row per key, typed silver columns only."""
    return applied.filter(F.col("_is_final")).select(*_silver_columns(spec))


def _silver_columns(spec: EntitySpec) -> list[str]:
    return [c for c in spec.columns if c != VERSION_TEXT] + [
        "updated_at", "_bronze_ingestion_ts", "_source_file"]


def silver_columns(spec: EntitySpec) -> list[str]:
    """Column names of the typed silver table, in order."""
    return _silver_columns(spec)


def change_counts(changes: DataFrame, group: Sequence[str]) -> DataFrame:
    """Per group: deduplicated rows and how many were inserted, updated, stale or late.

    The four counts are zero-filled and sum to ``deduplicated_rows``.
    """
    op = F.col(OPERATION)
    return changes.groupBy(*group).agg(
        F.count(F.lit(1)).alias("deduplicated_rows"),
        F.count_if(op == "INSERT").alias("inserted_rows"),
        F.count_if(op == "UPDATE").alias("updated_rows"),
        F.count_if(op == "STALE").alias("stale_rows"),
        F.count_if(op == "LATE").alias("late_rows"),
    )


def merge_scd1(target: DataFrame, source: DataFrame, spec: EntitySpec,
               seq_col: str = SEQ) -> DataFrame:
    """Merge one batch of deduplicated typed rows into ``target``: insert new keys, replace
    a row whole only when the source version is strictly newer, never delete."""
    incoming = source if seq_col in source.columns else source.withColumn(seq_col, F.lit(1))
    return snapshot_of(apply_batches(target, incoming, spec, seq_col), spec)
