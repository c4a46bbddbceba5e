"""Spark session settings the pipeline expects, and the shared work folder it writes to."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings for a pipeline session. Adaptive execution re-plans joins and coalesces
# partitions at run time, and splits skewed join partitions; UTC pins date arithmetic.
PIPELINE_CONF: dict[str, str] = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.mergeSchema": "false",
}


def build_session(master: str | None = None, app_name: str = "quayside",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with :data:`PIPELINE_CONF` applied (and the web UI off)."""
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    if master:
        builder = builder.master(master)
    for k, v in {**PIPELINE_CONF, **(extra or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the pipeline relies on to an existing session."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    return spark


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set to storage every executor can reach. Only a local-mode
    session without the setting gets a fresh folder of its own (as in tests).
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running "
                               "pipeline jobs on a cluster")
        root = tempfile.mkdtemp(prefix="quayside-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the shared root for one run of one job."""
    return f"{shared_root(spark)}/quayside/{label}-{uuid.uuid4().hex[:12]}"
