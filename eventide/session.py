"""Session settings and the shared work folder.

Jobs keep their state (landing objects, raw log, published tables, stream
checkpoints) under a folder that every executor can reach. That folder is
the cluster's ``spark.checkpoint.dir``; a caller may pass another one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

SESSION_SETTINGS = {
    # Event times are UTC text; dates and hours are taken in UTC.
    "spark.sql.session.timeZone": "UTC",
    # Runtime re-planning: coalesce small shuffles, split skewed partitions,
    # and turn a join into a broadcast only once its measured size is small.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # The tables consist mostly of event text, which this codec stores in about half the space.
    "spark.sql.parquet.compression.codec": "zstd",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs rely on (UTC clock, adaptive execution)."""
    for key, value in SESSION_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, read from the session.

    Raises when neither ``spark.checkpoint.dir`` nor a SparkContext
    checkpoint folder is set: state written to a machine-local folder would
    not survive the loss of an executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder shared by the cluster; "
            "jobs keep their tables and stream checkpoints under it"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, purpose: str, root: str | None = None) -> str:
    """A fresh folder for one run of a job, under ``root`` or the shared folder."""
    base = (root or shared_dir(spark)).rstrip("/")
    return f"{base}/eventide/{purpose}/{uuid.uuid4().hex}"
