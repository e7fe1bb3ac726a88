"""Session set-up shared by every job.

All jobs work in UTC: hour-of-day labels, day and month buckets are UTC. ``use_utc``
pins the session time zone so the same input gives the same output on any cluster.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

# Settings that every job benefits from at scale: adaptive execution re-plans joins and
# partition counts from runtime sizes and splits skewed join partitions.
SCALE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, **extra: str) -> SparkSession:
    """A session with the settings the jobs assume (UTC, adaptive execution, UI off)."""
    builder = (
        SparkSession.builder.master(master)
        .appName("eventide")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in {**SCALE_SETTINGS, **extra}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC (all calendar buckets are UTC)."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and staged tables.

    Uses ``spark.checkpoint.dir`` as the cluster names it. Only when the session has
    none (a local session, as in tests) a fresh local folder is made and recorded.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir() if hasattr(spark.sparkContext, "getCheckpointDir") else None
    if not root:
        root = tempfile.mkdtemp(prefix="eventide-ckpt-")
        spark.conf.set("spark.checkpoint.dir", root)
    try:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(root)
    except Exception:
        pass
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique sub-folder of the checkpoint root for one run of one job."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{name}-{os.getpid()}-{next(_counter)}-{os.urandom(4).hex()}"


def _count():
    n = 0
    while True:
        n += 1
        yield n


_counter = _count()
