"""Extension points: registered scalar, aggregate, window and flat-map functions."""

from __future__ import annotations

import datetime as dt

import pandas as pd
from pyspark.sql import functions as F

from eventide.functions import udf


def test_extension_points(spark):
    T0 = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame(
        [(1, T0 + dt.timedelta(seconds=s), float(s)) for s in (0, 1, 2, 5, 6)], "k INT, ts TIMESTAMP, v DOUBLE"
    )
    double = udf.register_scalar(spark, "double_it", lambda s: s * 2, "double")
    assert [r[0] for r in df.select(double("v")).orderBy(1).collect()] == [0, 2, 4, 10, 12]
    assert spark.sql("SELECT double_it(CAST(3 AS DOUBLE))").first()[0] == 6.0
    mean = udf.aggregate_udf(lambda s: float(s.mean()), "double")
    assert df.groupBy("k").agg(mean("v")).first()[1] == 2.8

    def count_window(pdf: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"k": [pdf.k.iloc[0]], "window_start": [pdf.window_start.iloc[0]], "n": [len(pdf)]})

    w = udf.window_apply(df, ["k"], "ts", 5, count_window, "k INT, window_start TIMESTAMP, n LONG")
    assert sorted(r.n for r in w.collect()) == [2, 3]
    words = udf.flat_map(
        df.select(F.lit("a b").alias("t")), lambda b: pd.DataFrame({"w": [x for t in b.t for x in t.split()]}), "w STRING"
    )
    assert words.count() == 10
