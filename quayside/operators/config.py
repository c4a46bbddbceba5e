"""Pipeline settings: a history of string values keyed by ``(pipeline_name, config_key)``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

THRESHOLD_KEY = "invalid_threshold_pct"


def threshold_lookup(settings: DataFrame, key: str = THRESHOLD_KEY) -> DataFrame:
    """Current integer value of ``key`` per pipeline: ``(pipeline_name, threshold_pct)``.

    The newest row by ``updated_at`` wins; ties take the larger integer. The text is
    trimmed of spaces and read as an integer, NULL when it is not one.
    """
    rows = (settings.filter(F.col("config_key") == key)
            .select("pipeline_name", "updated_at",
                    F.trim(F.col("config_value")).try_cast("int").alias("value")))
    newest = F.max_by(F.col("value"),
                      F.struct(F.col("updated_at"), F.coalesce(F.col("value"),
                                                               F.lit(-2 ** 31))))
    return rows.groupBy("pipeline_name").agg(newest.alias("threshold_pct"))


def config_upsert(config: DataFrame, changes: DataFrame) -> DataFrame:
    """Unconditional upsert on ``(pipeline_name, config_key)``: a change replaces the
    stored row whole, new pairs are added, others are kept.

    Both inputs may have several rows for a pair: the latest counts, ties to the larger
    integer value and then to the larger text.
    """
    keys = ["pipeline_name", "config_key"]
    latest_change = _latest_setting(changes)
    return (_latest_setting(config).join(latest_change.select(*keys), keys, "left_anti")
            .unionByName(latest_change))


def _latest_setting(rows: DataFrame) -> DataFrame:
    number = F.trim(F.col("config_value")).try_cast("bigint")
    order = F.struct("updated_at", number.isNotNull(), number, F.col("config_value"))
    return (rows.groupBy("pipeline_name", "config_key")
            .agg(F.max_by(F.struct("config_value", "updated_at"), order).alias("row"))
            .select("pipeline_name", "config_key", "row.config_value", "row.updated_at"))
