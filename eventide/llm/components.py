"""Connected components of a graph that is given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.session import scratch_path


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared scratch folder and read it back; this cuts its lineage."""
    path = scratch_path(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def in_small_batches(frame: DataFrame, name: str, size: int = 16 << 20) -> DataFrame:
    """``stored``, with at most ``size`` bytes (or one row) handed to Python at once on the way."""
    conf, key = frame.sparkSession.conf, "spark.sql.execution.arrow.maxBytesPerBatch"
    before = conf.get(key)
    conf.set(key, str(size))
    try:
        return stored(frame, name)
    finally:
        conf.set(key, before)


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (columns ``a`` and ``b``, both long).

    The root is the smallest node of the component. Every round links each node's larger
    neighbours, then its smaller ones, to the smallest node that it knows. Links never
    outnumber those given, and stars remain after a few rounds. Only a row of totals
    reaches the driver.
    """
    now = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        # Large star: each node points its larger neighbours to its smallest neighbour.
        both = now.select("a", "b").union(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        # Small star: each node points its smaller neighbours, and itself, to the smallest.
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a")
        small = small.select(F.col("b").alias("a"), F.col("least").alias("b")).where("a != b").union(least.select("a", F.col("least")))
        now = stored(small.distinct(), "links")
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return now.select(F.col("a").alias("node"), F.col("b").alias("root")).union(now.select("b", "b").distinct())
