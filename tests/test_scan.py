"""Block-decomposed scans equal plain per-key windows, whatever the block size."""

from __future__ import annotations

import random

import pandas as pd
from pyspark.sql import Window
from pyspark.sql import functions as F

from eventide.operators.scan import Running, block_of_position, previous, running


def _rows(n=400, seed=7):
    rnd = random.Random(seed)
    # Made-up keyed rows: one hot key, null keys and null values included.
    out = []
    for pos in range(n):
        key = None if rnd.random() < 0.05 else (1 if rnd.random() < 0.5 else rnd.randint(2, 9))
        val = None if rnd.random() < 0.1 else rnd.randint(-5, 20)
        out.append((pos * 3, key, val))
    return out


def test_running_and_previous_match_windows(spark):
    df = spark.createDataFrame(_rows(), "pos LONG, k INT, v INT")
    for block_rows in (4, 17, 1 << 22):
        block = block_of_position("pos", block_rows)
        got = running(
            df, ["k"], ["pos"], block,
            [Running("s", "sum", F.col("v")), Running("c", "count", F.lit(1)), Running("m", "max", F.col("v"), False)],
        )
        got = previous(got, ["k"], ["pos"], block, F.col("v"), "p", default=F.lit(-1))
        w = Window.partitionBy("k").orderBy("pos")
        want = df.select(
            "pos",
            F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("s"),
            F.count(F.lit(1)).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("c"),
            F.max("v").over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("m"),
            F.when(F.row_number().over(w) == 1, F.lit(-1)).otherwise(F.lag("v").over(w)).alias("p"),
        )
        a = got.select("pos", "s", "c", "m", "p").toPandas().sort_values("pos").reset_index(drop=True)
        b = want.toPandas().sort_values("pos").reset_index(drop=True)
        pd.testing.assert_frame_equal(a, b, check_dtype=False)


def test_global_scan_without_keys(spark):
    df = spark.createDataFrame(_rows(), "pos LONG, k INT, v INT")
    got = running(df, [], ["pos"], block_of_position("pos", 8), [Running("m", "max", F.col("v"), False)])
    w = Window.orderBy("pos").rowsBetween(Window.unboundedPreceding, -1)
    want = df.select("pos", F.max("v").over(w).alias("m"))
    a = got.select("pos", "m").toPandas().sort_values("pos").reset_index(drop=True)
    b = want.toPandas().sort_values("pos").reset_index(drop=True)
    pd.testing.assert_frame_equal(a, b, check_dtype=False)
