"""Small keyed operators: custom partitioning, count batches, ranks, latest entries,
keyed lists and counters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.operators.scan import Running, block_of_position, running


def partition_by_expr(df: DataFrame, n: int, expr: Column) -> DataFrame:
    """Places each row in the partition ``expr`` (an integer in ``[0, n)``) names, e.g.
    even and odd ids in partitions 0 and 1."""
    return df.repartitionById(n, expr.cast("int"))


def count_batch_average(
    df: DataFrame, keys: Sequence[str], value: str, order: str, n: int = 2, block_rows: int = 1 << 22
) -> DataFrame:
    """Per key in ``order``, the truncating mean of each complete batch of ``n`` records;
    an incomplete last batch emits nothing."""
    d = running(df, keys, [order], block_of_position(order, block_rows), [Running("__n", "count", F.lit(1))])
    g = d.groupBy(*keys, F.floor((F.col("__n") - 1) / n).alias("batch")).agg(
        F.sum(value).alias("s"), F.count(F.lit(1)).alias("c")
    )
    return g.where(F.col("c") == n).select(*keys, "batch", F.expr(f"s div {n}").alias("average"))


def rank_within(df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int | None = None) -> DataFrame:
    """``row_number`` per key by ``order``; with ``n``, only the first ``n`` per key
    (planned as a limited window group)."""
    d = df.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))
    return d.where(F.col("rank") <= n) if n else d


def latest_entries(df: DataFrame, key: str, entry: str, value: str, order: str) -> DataFrame:
    """Latest ``value`` per (key, entry) by ``order``, with the number of entries per key."""
    latest = df.groupBy(key, entry).agg(F.max_by(value, order).alias(value))
    per_key = latest.groupBy(key).agg(F.count(F.lit(1)).alias("entries"))
    return latest.join(per_key, key)


def append_list(df: DataFrame, key: str, value: str, order: str, newest_first: bool = False) -> DataFrame:
    """Per key, its values as one list in ``order`` (push right), or newest first
    (push left)."""
    lst = F.sort_array(F.collect_list(F.struct(order, value)), asc=not newest_first)
    return df.groupBy(key).agg(lst.alias("l")).select(key, F.col(f"l.{value}").alias("values"))


def increment_counters(batch: DataFrame, keys: Sequence[str], batch_id: int) -> DataFrame:
    """One micro-batch's counter deltas per key, tagged with the batch id, so a replayed
    batch overwrites its own deltas; current counters are the sum over batches."""
    return batch.groupBy(*keys).agg(F.count(F.lit(1)).alias("delta")).withColumn("batch_id", F.lit(batch_id))


def read_counters(deltas: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Current counters from per-batch deltas."""
    return deltas.groupBy(*keys).agg(F.sum("delta").alias("count"))
