"""Sequence operators: as-of lookups of the latest broadcast value, and "first then
second" patterns in strict contiguity. All run on the block scans, so a busy key is
split across tasks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.operators.scan import Running, block_of_time, previous, running


def asof_lookup(
    facts: DataFrame, updates: DataFrame, key: str, ts: str, value: str, out: str, block_seconds: int = 86400
) -> DataFrame:
    """Each fact gets the latest update value of its key with ``updates.ts <= facts.ts``
    (updates at the same time come first), or null when there is none."""
    u = updates.select(key, ts, F.col(value).alias("__v"), F.lit(0).alias("__fact"))
    f = facts.withColumn("__fact", F.lit(1)).withColumn("__v", F.lit(None).cast(updates.schema[value].dataType))
    both = f.unionByName(u, allowMissingColumns=True)
    latest = F.when(F.col("__fact") == 0, F.struct(F.col(ts).alias("t"), F.col("__v").alias("v")))
    d = running(both, [key], [ts, "__fact"], block_of_time(ts, block_seconds), [Running("__last", "max", latest)])
    return d.where(F.col("__fact") == 1).withColumn(out, F.col("__last.v")).drop("__fact", "__v", "__last")


def strict_followed_by(
    df: DataFrame, key: str, order: str, kind: str, first: str, second: str, ts: str, within_micros: int,
    block: Column | None = None,
) -> DataFrame:
    """Rows of kind ``first`` whose very next row of the same key (in ``order``) is of
    kind ``second`` within ``within`` of time: the strict-contiguity pattern."""
    b = block if block is not None else F.floor(F.col(order) / F.lit(1 << 22)).cast("long")
    nxt = F.struct(F.col(order).alias("o"), F.col(kind).alias("k"), F.col(ts).alias("t"))
    d = previous(df, [key], [F.col(order).desc()], -b, nxt, "__next")
    hit = (
        (F.col(kind) == first)
        & (F.col("__next.k") == second)
        & (F.unix_micros("__next.t") - F.unix_micros(ts) >= 0)
        & (F.unix_micros("__next.t") - F.unix_micros(ts) < F.lit(within_micros))
    )
    return d.where(hit).select(
        key, F.col(order).alias("first_order"), F.col("__next.o").alias("second_order"),
        F.col(ts).alias("first_ts"), F.col("__next.t").alias("second_ts"),
    )
