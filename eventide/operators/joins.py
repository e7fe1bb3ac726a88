"""Join helpers: checked broadcasts, window joins and interval joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.operators.windows import floor_time

# Largest dimension, in rows, that a job broadcasts to every task.
BROADCAST_ROW_LIMIT = 2_000_000


def broadcast_if_small(dim: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Marks ``dim`` for broadcast only after checking it holds at most ``max_rows`` rows.

    Beyond the limit the join stays a shuffle join (sort-merge, with adaptive skew
    splitting), so a dimension that grows never floods executor memory.
    """
    n = dim.limit(max_rows + 1).count()
    return F.broadcast(dim) if n <= max_rows else dim


def window_join(left: DataFrame, right: DataFrame, key: str, ts: str, size_micros: int) -> DataFrame:
    """Inner equi-join of rows sharing ``key`` and the same tumbling window of ``ts``;
    every pair is emitted. Returns both sides' columns prefixed ``l_`` and ``r_``."""
    lw = left.select(*[F.col(c).alias(f"l_{c}") for c in left.columns], floor_time(ts, size_micros).alias("window_start"))
    rw = right.select(*[F.col(c).alias(f"r_{c}") for c in right.columns], floor_time(ts, size_micros).alias("window_start"))
    return lw.join(rw, (lw[f"l_{key}"] == rw[f"r_{key}"]) & (lw["window_start"] == rw["window_start"])).drop(
        rw["window_start"]
    )


def interval_join(
    left: DataFrame, right: DataFrame, key: str, ts: str, lower_micros: int, upper_micros: int
) -> DataFrame:
    """Pairs with equal ``key`` and ``right.ts - left.ts`` in ``[lower, upper]``.

    The key is extended with a time bucket as wide as the interval, so a hot key is cut
    into bounded join groups: each left row is matched against the right rows of the
    buckets its interval touches.
    """
    width = max(upper_micros - lower_micros, 1)
    lt = left.select(*[F.col(c).alias(f"l_{c}") for c in left.columns])
    rt = right.select(*[F.col(c).alias(f"r_{c}") for c in right.columns])
    r_us = F.unix_micros(F.col(f"r_{ts}"))
    rt = rt.withColumn("bucket", F.floor(r_us / F.lit(width)).cast("long"))
    l_us = F.unix_micros(F.col(f"l_{ts}"))
    first = F.floor((l_us + F.lit(lower_micros)) / F.lit(width)).cast("long")
    last = F.floor((l_us + F.lit(upper_micros)) / F.lit(width)).cast("long")
    lt = lt.withColumn("bucket", F.explode(F.sequence(first, last)))
    cond = (
        (lt[f"l_{key}"] == rt[f"r_{key}"])
        & (lt["bucket"] == rt["bucket"])
        & (F.unix_micros(rt[f"r_{ts}"]) - F.unix_micros(lt[f"l_{ts}"]) >= F.lit(lower_micros))
        & (F.unix_micros(rt[f"r_{ts}"]) - F.unix_micros(lt[f"l_{ts}"]) <= F.lit(upper_micros))
    )
    return lt.join(rt, cond).drop(lt["bucket"]).drop(rt["bucket"])
