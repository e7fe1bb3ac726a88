"""User extension points: Python functions run by Spark over Arrow batches.

The library's own jobs use built-in expressions wherever they can; these helpers let a
user plug in logic of their own with vectorised (pandas) functions rather than
row-at-a-time ones.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.windows import MICROS, floor_time, plus_micros


def register_scalar(spark: SparkSession, name: str, fn: Callable[..., pd.Series | pd.DataFrame], return_type: str):
    """Registers a vectorised scalar function (a struct ``return_type`` gives a row per
    input) for use from SQL and the DataFrame API; returns the column function."""
    udf = F.pandas_udf(fn, return_type)
    spark.udf.register(name, udf)
    return udf


def aggregate_udf(fn: Callable[[pd.Series], object], return_type: str):
    """A custom reduce over a group's values (grouped-aggregate pandas function); for
    ``groupBy().agg`` in batch jobs. Spark cannot merge partial results of such a
    function, so prefer built-in aggregates on hot groups."""

    def reduce_group(values: pd.Series) -> float:
        return fn(values)

    return F.pandas_udf(reduce_group, return_type)


def window_apply(
    df: DataFrame, keys: Sequence[str], ts: str, size_seconds: float, fn: Callable[[pd.DataFrame], pd.DataFrame],
    schema: str,
) -> DataFrame:
    """Runs ``fn`` over all rows of each key's tumbling window (columns ``window_start``
    and ``window_end`` added), one call per window."""
    size = int(size_seconds * MICROS)
    d = df.withColumn("window_start", floor_time(ts, size)).withColumn("window_end", plus_micros("window_start", size))
    return d.groupBy(*keys, "window_start").applyInPandas(fn, schema)


def flat_map(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str, setup=None) -> DataFrame:
    """Zero or more output rows per input row; ``setup()`` runs once per task and its
    result is passed to every call as ``fn(batch, state)``."""

    def run(batches):
        state = setup() if setup else None
        for b in batches:
            out = fn(b, state) if setup else fn(b)
            if len(out):
                yield out

    return df.mapInPandas(run, schema)
