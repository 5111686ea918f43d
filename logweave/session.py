"""Session settings the jobs rely on, and where jobs keep their working files."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job needs: UTC so that hours, dates and 5-minute buckets are
# UTC; microsecond timestamps in Parquet so row-group statistics on
# ``timestamp`` can skip data; adaptive execution for runtime re-planning,
# partition coalescing and skew-join splitting.
JOB_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply :data:`JOB_SETTINGS` to a running session and return it."""
    for key, value in JOB_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs keep stores, archives, quarantines and streaming checkpoints below
    it.  On a cluster the setting must be present, because executors can be
    lost and a machine-local folder would lose their output.  Only a local
    session without the setting (tests, notebooks) gets a fresh folder of its
    own.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder on shared storage"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="logweave-"))
        root = spark.sparkContext.getCheckpointDir()
    return root


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unused folder below :func:`checkpoint_root` for one run."""
    return f"{checkpoint_root(spark).rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"


def spread_for_cpu(df: DataFrame) -> DataFrame:
    """Spread a CPU-heavy input over all cores when its scan yields fewer splits.

    A large input already has many more splits than cores and is returned
    as is (no shuffle); a small, unsplittable file is redistributed
    round-robin so that parsing is not left to a single task.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
