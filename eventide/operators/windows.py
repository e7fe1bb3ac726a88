"""Event-time window expressions: tumbling, sliding and trailing windows.

Windows are half-open ``[start, start + size)`` and aligned to the epoch. The helpers
return plain column expressions, so a tumbling window is a projection inside
whole-stage code generation, and a sliding window is one ``explode`` of a short array.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MICROS = 1_000_000


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def floor_time(ts: str | Column, size_micros: int, offset_micros: int = 0) -> Column:
    """Start of the epoch-aligned window of ``size_micros`` holding ``ts``."""
    us = F.unix_micros(_c(ts)) - F.lit(offset_micros)
    return F.timestamp_micros(F.floor(us / F.lit(size_micros)).cast("long") * F.lit(size_micros) + F.lit(offset_micros))


def tumble_start(ts: str | Column, seconds: float) -> Column:
    return floor_time(ts, int(round(seconds * MICROS)))


def plus_micros(ts: str | Column, micros: int) -> Column:
    return F.timestamp_micros(F.unix_micros(_c(ts)) + F.lit(micros))


def hop_starts(ts: str | Column, size_micros: int, slide_micros: int) -> Column:
    """Array of the starts of every sliding window holding ``ts``.

    A row lies in ``ceil(size / slide)`` windows; the last start is the slide-aligned
    floor of ``ts`` and earlier ones step back by ``slide`` while the window still
    covers ``ts``.
    """
    us = F.unix_micros(_c(ts))
    last = F.floor(us / F.lit(slide_micros)).cast("long") * F.lit(slide_micros)
    n = -(-size_micros // slide_micros)
    starts = F.transform(F.sequence(F.lit(0), F.lit(n - 1)), lambda k: last - k * F.lit(slide_micros))
    return F.transform(F.filter(starts, lambda s: s + F.lit(size_micros) > us), lambda s: F.timestamp_micros(s))


def trailing_count(
    df: DataFrame, keys: Sequence[str], ts: str, span_micros: int, out: str, weight: Column | None = None
) -> DataFrame:
    """Per row, the number (or ``weight`` sum) of the key's rows with time in ``[ts - span, ts]``.

    Rows with an equal time count, whatever their arrival. A row enters the count at its own
    time and leaves it once the span is over, so one running sum answers all rows, however many
    of them the span holds. Time is cut into buckets one span wide. A row stands in its own
    bucket, where it cannot leave, and is copied into the next one, where it does. No task holds
    more than two spans of a key.
    """
    at = F.unix_micros(F.col(ts))
    w = F.lit(1).cast("long") if weight is None else weight
    base = df.withColumns({"__tb": F.floor(at / F.lit(span_micros)).cast("long"), "__at": at, "__tw": w, "__own": F.lit(True)})
    enters = F.struct(F.col("__at").alias("__at"), F.col("__tw").alias("__tw"))
    leaves = F.struct((F.col("__at") + span_micros + 1).alias("__at"), (-F.col("__tw")).alias("__tw"))
    before = base.select(*keys, (F.col("__tb") + 1).alias("__tb"), F.lit(False).alias("__own"), F.inline(F.array(enters, leaves)))
    both = base.unionByName(before, allowMissingColumns=True)
    frame = Window.partitionBy(*keys, "__tb").orderBy("__at").rangeBetween(Window.unboundedPreceding, 0)
    return (
        both.withColumn(out, F.sum("__tw").over(frame))
        .where("__own")
        .drop("__tb", "__at", "__tw", "__own")
    )
