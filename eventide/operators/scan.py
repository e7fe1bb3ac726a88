"""Keyed prefix scans that stay parallel when one key holds much of the data.

Running totals, record numbers, previous values and watermarks are prefix scans in an
order. ``Window.partitionBy(key).orderBy(order)`` would put each key in one task, so a
key with a third of all rows would land in a single task. Here the order is first cut
into blocks (a monotone function of the order, e.g. ``arrival_id div 2^22`` or an hour of
event time). Each ``(key, block)`` is scanned on its own, every block is reduced to one
summary row, the summaries are scanned per key (a table with one row per key and block),
and the result is joined back on ``(key, block)``. Every task is bounded by the block
size, whatever the key distribution; all of it is JVM-side window and aggregate code.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows per block when the order is a unique, dense integer such as an arrival position.
DEFAULT_BLOCK_ROWS = 1 << 22

_BLOCK = "__scan_block"


@dataclass(frozen=True)
class Running:
    """One running aggregate: ``fn`` of ``value`` over the key's rows up to this row.

    ``fn`` is ``sum``, ``count``, ``max`` or ``min``. ``inclusive=False`` leaves the row
    itself out (the aggregate over strictly earlier rows; null when there are none,
    except ``count`` which gives 0).
    """

    out: str
    fn: str
    value: Column
    inclusive: bool = True


_LOCAL = {"sum": F.sum, "count": F.count, "max": F.max, "min": F.min}
# How block totals combine across blocks: counts add up like sums.
_COMBINE = {"sum": F.sum, "count": F.sum, "max": F.max, "min": F.min}


def block_of_position(col: str | Column, block_rows: int | None = None) -> Column:
    """Block of a dense integer position: ``position div block_rows`` (default
    :data:`DEFAULT_BLOCK_ROWS`, read at call time)."""
    block_rows = block_rows or DEFAULT_BLOCK_ROWS
    c = F.col(col) if isinstance(col, str) else col
    return F.floor(c / F.lit(block_rows)).cast("long")


def block_of_time(col: str | Column, width_seconds: int = 3600) -> Column:
    """Block of a timestamp: its bucket of ``width_seconds`` since the epoch."""
    c = F.col(col) if isinstance(col, str) else col
    return F.floor(F.unix_micros(c) / F.lit(width_seconds * 1_000_000)).cast("long")


def _null_safe_join(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Left join on ``cols`` where null keys match null keys."""
    r = right
    renamed = {c: f"__r_{c}" for c in cols}
    for c, rc in renamed.items():
        r = r.withColumnRenamed(c, rc)
    cond = [left[c].eqNullSafe(r[rc]) for c, rc in renamed.items()]
    return left.join(r, cond, "left").drop(*renamed.values())


def _combine(fn: str, prior: Column, local: Column) -> Column:
    """Folds the summary of earlier blocks into the within-block running value."""
    if fn == "count":
        return F.coalesce(prior, F.lit(0)) + F.coalesce(local, F.lit(0))
    if fn == "sum":
        joined = prior + local
    elif fn == "max":
        joined = F.greatest(prior, local)
    else:
        joined = F.least(prior, local)
    return F.when(prior.isNull(), local).when(local.isNull(), prior).otherwise(joined)


def running(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    block: Column,
    aggs: Sequence[Running],
) -> DataFrame:
    """Adds one column per :class:`Running` aggregate, computed per key in ``order``.

    ``order`` must be a total order within a key for row frames to be deterministic, and
    ``block`` must be monotone in ``order`` (rows equal in order share a block).
    """
    keys = list(keys)
    d = df.withColumn(_BLOCK, block)
    w_local = Window.partitionBy(*keys, _BLOCK).orderBy(*order)
    for a in aggs:
        frame = w_local.rowsBetween(Window.unboundedPreceding, 0 if a.inclusive else -1)
        d = d.withColumn(f"__loc_{a.out}", _LOCAL[a.fn](a.value).over(frame))
    totals = d.groupBy(*keys, _BLOCK).agg(*[_LOCAL[a.fn](a.value).alias(f"__tot_{a.out}") for a in aggs])
    w_blocks = (Window.partitionBy(*keys) if keys else Window.partitionBy()).orderBy(_BLOCK).rowsBetween(
        Window.unboundedPreceding, -1
    )
    totals = totals.select(
        *keys, _BLOCK, *[_COMBINE[a.fn](f"__tot_{a.out}").over(w_blocks).alias(f"__pri_{a.out}") for a in aggs]
    )
    d = _null_safe_join(d, totals, [*keys, _BLOCK])
    for a in aggs:
        d = d.withColumn(a.out, _combine(a.fn, F.col(f"__pri_{a.out}"), F.col(f"__loc_{a.out}")))
    return d.drop(_BLOCK, *[f"__loc_{a.out}" for a in aggs], *[f"__pri_{a.out}" for a in aggs])


def previous(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    block: Column,
    value: Column,
    out: str,
    default: Column | None = None,
) -> DataFrame:
    """Adds ``out`` = ``value`` of the key's preceding row in ``order``.

    The first row of a key gets ``default`` (null if not given). A preceding row whose
    value is null gives null, distinct from having no preceding row.
    """
    keys = list(keys)
    d = df.withColumn(_BLOCK, block).withColumn("__prev_val", F.struct(value.alias("v")))
    w_local = Window.partitionBy(*keys, _BLOCK).orderBy(*order)
    d = d.withColumn("__prev_loc", F.lag("__prev_val").over(w_local))
    d = d.withColumn("__prev_rn", F.row_number().over(w_local)).withColumn(
        "__prev_n", F.count(F.lit(1)).over(Window.partitionBy(*keys, _BLOCK))
    )
    last = d.where(F.col("__prev_rn") == F.col("__prev_n")).select(
        *keys, _BLOCK, F.col("__prev_val").alias("__prev_last")
    )
    w_blocks = (Window.partitionBy(*keys) if keys else Window.partitionBy()).orderBy(_BLOCK)
    last = last.select(*keys, _BLOCK, F.lag("__prev_last").over(w_blocks).alias("__prev_pri"))
    d = _null_safe_join(d, last, [*keys, _BLOCK])
    got = F.coalesce(F.col("__prev_loc"), F.col("__prev_pri"))
    result = F.when(got.isNull(), default if default is not None else F.lit(None)).otherwise(got["v"])
    return d.withColumn(out, result).drop(_BLOCK, "__prev_val", "__prev_loc", "__prev_pri", "__prev_rn", "__prev_n")
