"""As-of lookups and strict patterns against plain Python versions."""

from __future__ import annotations

import datetime as dt

from eventide.operators.patterns import asof_lookup, strict_followed_by

T0 = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)


def _t(s):
    return T0 + dt.timedelta(seconds=s)


def test_asof_lookup(spark):
    # Made-up facts and rule updates across day blocks.
    facts = spark.createDataFrame(
        [(1, "a", _t(5)), (2, "a", _t(100000)), (3, "b", _t(7)), (4, "a", _t(1)), (5, "a", _t(10))],
        "id INT, k STRING, ts TIMESTAMP",
    )
    updates = spark.createDataFrame(
        [("a", _t(2), "x"), ("a", _t(10), "y"), ("b", _t(50), "z")], "k STRING, ts TIMESTAMP, v STRING"
    )
    got = {r.id: r.rule for r in asof_lookup(facts, updates, "k", "ts", "v", "rule", block_seconds=3600).collect()}
    assert got == {1: "x", 2: "y", 3: None, 4: None, 5: "y"}


def test_strict_followed_by_small_case(spark):
    rows = [(1, i, k, _t(i)) for i, k in enumerate(["a", "c", "b", "b"])] + [(2, 10 + i, k, _t(i)) for i, k in enumerate(["a", "b"])]
    df = spark.createDataFrame(rows, "u INT, seq LONG, kind STRING, ts TIMESTAMP")
    got = strict_followed_by(df, "u", "seq", "kind", "a", "b", "ts", 3_000_000, block=(df.seq / 2).cast("long")).collect()
    assert [(r.u, r.first_order, r.second_order) for r in got] == [(2, 10, 11)]
