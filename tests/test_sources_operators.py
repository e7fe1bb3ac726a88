"""File sources and sinks round trips, and the small keyed operators."""

from __future__ import annotations

import os
import random
import tempfile
from bisect import bisect_left, bisect_right

from pyspark.sql import functions as F

from eventide.operators import basic
from eventide.operators.windows import trailing_count
from eventide.plans.orders import flatten_nested_orders
from eventide.sources import files


def test_csv_and_text_round_trip(spark):
    d = tempfile.mkdtemp(prefix="eventide-files-")
    rows = [(1, "a", 2.5), (2, None, 1.0), (3, "c|d", None)]
    df = files.from_rows(spark, rows, "id INT, name STRING, score DOUBLE")
    files.write_csv(df, os.path.join(d, "csv"), sep="^")
    back = files.read_csv(spark, os.path.join(d, "csv"), "id INT, name STRING, score DOUBLE", sep="^")
    assert sorted(back.collect()) == sorted(df.collect())
    files.write_text(df.select(F.concat_ws(",", "id", "name").alias("value")), os.path.join(d, "txt"))
    assert files.read_text(spark, os.path.join(d, "txt")).count() == 3
    files.write_bucketed(df, os.path.join(d, "b"), "id")
    assert {"id=1", "id=2", "id=3"} <= set(os.listdir(os.path.join(d, "b")))


def test_json_in_and_out(spark):
    # Made-up messages, one truncated on purpose.
    raw = spark.createDataFrame([('{"a": 1, "b": "x"}',), ('{"a": 2',), ('{"a": null, "b": "y"}',)], "value STRING")
    typed = files.ingest_json(raw, "a INT, b STRING")
    assert sorted(typed.collect(), key=str) == sorted([(1, "x"), (None, "y")], key=str)
    out = files.export_json(typed).collect()
    assert any('"a":null' in r.value for r in out)


def test_records_that_do_not_fit_keep_their_text_and_a_reason(spark):
    # Made-up records, most of them broken on purpose.
    records = ['{"a": 1, "b": "x"}', '{"a": 2', '{"a": "q", "b": "z"}', '{"b": "y"}', "[1]", " ", None]
    parsed = files.parse_json(spark.createDataFrame([(t,) for t in records], "value STRING"), "a INT, b STRING", required=["a"])
    assert [tuple(r) for r in parsed.collect()] == [
        (1, "x", None, None),
        (None, None, '{"a": 2', "not JSON"),
        (None, "z", '{"a": "q", "b": "z"}', "a value of another type"),
        (None, "y", '{"b": "y"}', "missing a"),
        (None, None, "[1]", "a value of another type"),
        (None, None, " ", "empty record"),
        (None, None, None, "null record"),
    ]
    lines = ["1;a;2.5", "2;;1", '3;"a;b";1', "4;b", "x;b;1", "1;2;3;4", "", None]
    parsed = files.parse_csv(spark.createDataFrame([(t,) for t in lines], "value STRING"), "id INT, name STRING, score DOUBLE", sep=";")
    assert [tuple(r) for r in parsed.where("reject_reason IS NULL").collect()] == [
        (1, "a", 2.5, None, None), (2, None, 1.0, None, None), (3, "a;b", 1.0, None, None),
    ]
    rejected = parsed.where("reject_reason IS NOT NULL").select("rejected_text", "reject_reason").collect()
    assert [tuple(r) for r in rejected] == [
        ("4;b", "another number of fields"), ("x;b;1", "a value of another type"), ("1;2;3;4", "another number of fields"),
        ("", "empty record"), (None, "null record"),
    ]


def test_rejected_nested_orders_keep_their_text(spark):
    # Made-up order messages: a paid one, an unpaid one, and three that must be rejected.
    item = '{"order_item_id": "i", "price": 2.50, "item_link_ids": {"link_id": "l", "price": null}}'
    messages = [
        '{"transaction_id": "1", "order_time": "2024-03-01T00:00:00Z", "order_items": %s}' % item,
        '{"transaction_id": "2", "order_time": "2024-03-01T00:00:00Z", "order_items": null}',
        '{"transaction_id": "3"}', '{"order_time": "2024-03-01T00:00:00Z"}', '{"transaction_id": ',
    ]
    flat = flatten_nested_orders(spark.createDataFrame([(m,) for m in messages], "value STRING")).collect()
    assert [(r.transaction_id, r.order_item_id, str(r.item_price), r.link_id, r.link_price) for r in flat[:2]] == [
        ("1", "i", "2.50", "l", None), ("2", None, "None", None, None),
    ]
    assert [r.reject_reason for r in flat] == [None, None, "missing order_time", "missing transaction_id", "not JSON"]
    assert [r.rejected_text for r in flat] == [None, None, *messages[2:]]


def test_cells_to_rows(spark):
    cells = spark.createDataFrame(
        [("r1", "user", "1"), ("r1", "score", "4.5"), ("r2", "user", "2"), ("r2", "score", "bad"), ("r3", "user", "3")],
        "row_key STRING, qualifier STRING, value STRING",
    )
    got = {r.row_key: r for r in files.cells_to_rows(cells, {"user": "bigint", "score": "double"}).collect()}
    assert got["r1"].score == 4.5 and got["r2"].score == 0.0 and "r3" not in got


def test_count_batch_average_small_case(spark):
    df = spark.createDataFrame([(1, i, v) for i, v in enumerate([3, 5, 7, 4, 2])], "k INT, seq LONG, v INT")
    got = [r.average for r in basic.count_batch_average(df, ["k"], "v", "seq", 2, block_rows=2).orderBy("batch").collect()]
    assert got == [4, 5]


def test_partition_rank_latest_lists_counters(spark):
    df = spark.createDataFrame([(i, i % 3, f"v{i}") for i in range(12)], "id LONG, k INT, v STRING")
    parts = basic.partition_by_expr(df, 2, F.col("id") % 2).select("id", F.spark_partition_id().alias("p")).collect()
    assert all(r.p == r.id % 2 for r in parts)
    top = basic.rank_within(df, ["k"], [F.col("id").desc()], 1).collect()
    assert sorted(r.id for r in top) == [9, 10, 11]
    latest = {r.k: (r.v, r.entries) for r in basic.latest_entries(df, "k", "k", "v", "id").collect()}
    assert latest[0] == ("v9", 1)
    lists = {r.k: r.values for r in basic.append_list(df, "k", "v", "id", newest_first=True).collect()}
    assert lists[1] == ["v10", "v7", "v4", "v1"]
    deltas = basic.increment_counters(df, ["k"], 0).unionByName(basic.increment_counters(df, ["k"], 1))
    assert {r.k: r["count"] for r in basic.read_counters(deltas, ["k"]).collect()} == {0: 8, 1: 8, 2: 8}


def test_async_enrichment_order_and_timeout(spark):
    import time

    from eventide.plans.words import enrich_async

    def lookup(v):
        # Made-up remote call: slow for one key, instant for the rest.
        if v == 3:
            time.sleep(0.5)
        return f"r{v}"

    df = spark.createDataFrame([(i,) for i in range(8)], "k INT").coalesce(1)
    ordered = enrich_async(df, lookup, "k", "r", capacity=4, timeout_seconds=5).collect()
    assert [r.k for r in ordered] == list(range(8)) and ordered[3].r == "r3"
    unordered = enrich_async(df, lookup, "k", "r", capacity=4, timeout_seconds=5, ordered=False).collect()
    assert sorted(r.k for r in unordered) == list(range(8))
    timed_out = {r.k: r.r for r in enrich_async(df, lookup, "k", "r", capacity=4, timeout_seconds=0.1).collect()}
    assert timed_out[3] is None and timed_out[0] == "r0"


def test_calls_that_hang_hold_up_nothing():
    import threading
    import time

    from eventide.plans.words import answers_in_time

    def lookup(v):
        # Made-up remote call that never answers for odd values.
        return threading.Event().wait() if v % 2 else v * 10

    start = time.monotonic()
    got = dict(answers_in_time(lookup, list(range(8)), 2, 0.1))
    assert got == {i: None if i % 2 else i * 10 for i in range(8)} and time.monotonic() - start < 2


def test_upsert_tells_no_table_from_a_failed_read(spark, tmp_path):
    import pytest

    from eventide.sources.sinks import upsert_parquet

    new = spark.createDataFrame([(1, "b", 2)], "k int, v string, version int")
    assert upsert_parquet(new, str(tmp_path / "none"), ["k"], "version").count() == 1
    (tmp_path / "broken").mkdir()
    (tmp_path / "broken" / "part-0.parquet").write_text("not a table")
    with pytest.raises(Exception):
        upsert_parquet(new, str(tmp_path / "broken"), ["k"], "version").count()


def test_occurrences_expand_in_blocks(spark):
    from eventide.plans.words import expand_occurrences

    totals = spark.createDataFrame([("a", 37), ("b", 5)], "word string, c long")
    got = sorted(map(tuple, expand_occurrences(totals, 5, block=2).collect()))
    assert got == [("a", n) for n in range(5, 38, 5)] + [("b", 5)]


def test_trailing_counts_of_a_busy_key(spark):
    """Made-up rows: one key has thousands within the span, ties and rows right at its edge included."""
    rng = random.Random(8)
    times = [rng.randrange(12) * 500_000 for _ in range(3000)] + [10_000_000, 10_000_001, 25_000_000, -3]
    rows = [(i, "busy" if i % 50 else None, t) for i, t in enumerate(times)]
    df = spark.createDataFrame(rows, "id long, key string, t long").withColumn("ts", F.timestamp_micros("t"))
    got = {r.id: r.n for r in trailing_count(df, ["key"], "ts", 5_000_000, "n").collect()}
    by_key = {k: sorted(t for _, key, t in rows if key == k) for k in ("busy", None)}
    assert got == {i: bisect_right(by_key[k], t) - bisect_left(by_key[k], t - 5_000_000) for i, k, t in rows}
