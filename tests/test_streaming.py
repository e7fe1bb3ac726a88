"""Streaming jobs: a stream fed in two parts, stopped and restarted on the same
checkpoint in between, ends with the batch answer."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from eventide.plans import devices, sequences, traffic
from eventide.streaming import jobs, windows
from tests.conftest import sf_dir


def _feed(spark, name, order_col, parts=2):
    """Copies one table into a fresh folder as ``parts`` files in arrival order;
    returns the folder and a function that lands the next part."""
    root = tempfile.mkdtemp(prefix="eventide-stream-")
    src = os.path.join(root, "in")
    table = os.path.join(src, f"{name}.parquet")
    os.makedirs(table)
    data = pq.read_table(os.path.join(sf_dir("0.01"), f"{name}.parquet")).sort_by(order_col)
    n = data.num_rows
    chunks = [data.slice(i * n // parts, (i + 1) * n // parts - i * n // parts) for i in range(parts)]
    state = {"i": 0}

    def land():
        pq.write_table(chunks[state["i"]], os.path.join(table, f"part-{state['i']:03d}.parquet"))
        state["i"] += 1

    return root, src, land


def test_record_numbers_survive_restart(spark):
    root, src, land = _feed(spark, "sequence_events", "arrival_id")
    out, ck = os.path.join(root, "out"), os.path.join(root, "ck")
    land()
    jobs.record_numbers_stream(spark, src, out, ck)
    land()
    jobs.record_numbers_stream(spark, src, out, ck)
    got = spark.read.parquet(out).toPandas().sort_values("arrival_id").reset_index(drop=True)
    want = sequences.running_record_numbers(spark, sf_dir("0.01")).toPandas().sort_values("arrival_id")
    assert got.n.tolist() == want.n.tolist()


def test_state_machine_stream_survives_restart(spark):
    root, src, land = _feed(spark, "machine_events", "seq")
    alerts, quarantine, ck = (os.path.join(root, x) for x in ("alerts", "quarantine", "ck"))
    land()
    jobs.state_machine_stream(spark, src, alerts, quarantine, ck)
    land()
    jobs.state_machine_stream(spark, src, alerts, quarantine, ck)
    got = sorted(map(tuple, spark.read.parquet(alerts).toPandas()[["seq", "source_address", "state", "event_type"]].values.tolist()))
    want = devices.state_machine_alerts_job(spark, sf_dir("0.01")).toPandas()
    assert got == sorted(map(tuple, want[["seq", "source_address", "state", "event_type"]].values.tolist()))
    assert spark.read.parquet(quarantine).count() > 0


def test_item_counts_stream_and_lookup(spark):
    root, src, land = _feed(spark, "user_behavior", "arrival_id")
    table, ck = os.path.join(root, "table"), os.path.join(root, "ck")
    land()
    jobs.item_counts_stream(spark, src, table, ck)
    land()
    jobs.item_counts_stream(spark, src, table, ck)
    got = jobs.read_item_counts(spark, table).toPandas().set_index("item_id").events.sort_index()
    want = traffic.item_event_counts(spark, sf_dir("0.01")).toPandas().set_index("item_id").events.sort_index()
    assert got.equals(want)
    some = want.index[:3].tolist() + [-12345]
    looked = {r.item_id: r.events for r in jobs.lookup_items(spark, table, some).collect()}
    assert looked[-12345] == 0 and all(looked[i] == want[i] for i in some[:3])


@pytest.mark.parametrize("name", ["HOURLY_BUYS", "USER_WINDOWS"])
def test_window_streams_equal_the_batch_answer_over_restarts(spark, name):
    """Fed in four parts with a stop after each; late rows and the last windows included."""
    windowed = getattr(windows, name)
    root, src, land = _feed(spark, "user_behavior", "arrival_id", parts=4)
    out, ck = os.path.join(root, "out"), os.path.join(root, "ck")
    for _ in range(4):
        land()
        windowed.start(spark, src, out, ck)
    closed, got = windows.read_windows(spark, out, ck), windows.read_windows(spark, out, ck, with_open=True)
    assert 0 < closed.count() <= got.count() == got.select(*windowed.keys, "window_start").distinct().count()
    if name == "HOURLY_BUYS":
        assert sorted(windows.hourly_purchases(got).collect()) == sorted(traffic.hourly_buy_counts(spark, sf_dir("0.01")).select("window_start", "hour_of_day", "buy_cnt").collect())
        return
    want = traffic.late_behavior_split(spark, sf_dir("0.01"))
    on_time = want.where("route = 'on_time'").select("user_id", "window_start", "on_time_count").distinct()
    assert sorted(got.select("user_id", "window_start", "count").collect()) == sorted(on_time.collect())
    late = spark.read.parquet(f"{out}-late").select("arrival_id", "watermark")
    assert late.count() > 0
    assert sorted(late.collect()) == sorted(traffic.late_behavior_side_output(spark, sf_dir("0.01")).select("arrival_id", "watermark").collect())


def test_a_repeated_batch_changes_nothing(spark, tmp_path):
    """A batch that runs again after a failure reads the same state and writes the same windows."""
    log = traffic._behavior(spark, sf_dir("0.001"))
    cut = log.agg(F.max("arrival_id")).first()[0] // 2
    parts = [log.where(F.col("arrival_id") <= cut), log.where(F.col("arrival_id") > cut)]
    out, state = str(tmp_path / "out"), str(tmp_path / "ck/windows")
    answers = []
    for number in (0, 0, 1, 1):
        windows.HOURLY_BUYS.advance(parts[number], number, out, state)
        answers.append(sorted(windows.read_windows(spark, out, str(tmp_path / "ck"), with_open=True).collect()))
    assert answers[0] == answers[1] and answers[2] == answers[3]


def test_fraud_stream_equals_batch_over_restart(spark):
    from eventide.streaming import fraud as fraud_stream

    root, src, land = _feed(spark, "transactions", "ingestion_ts", parts=3)
    alerts, hist, ck = (os.path.join(root, x) for x in ("alerts", "history", "ck"))
    for _ in range(3):
        land()
        fraud_stream.fraud_alerts_stream(spark, src, sf_dir("0.01"), alerts, hist, ck)
    cols = ["rule_change_id", "transaction_id", "value_cents"]
    got = sorted(map(tuple, fraud_stream.read_stream_alerts(spark, alerts).toPandas()[cols].values.tolist()))
    want = sorted(map(tuple, fraud_stream.batch_alerts(spark, sf_dir("0.01")).toPandas()[cols].values.tolist()))
    assert got == want


def test_rating_store_counts_each_rating_once(spark):
    from eventide.plans import recommend

    root, src, land = _feed(spark, "ratings", "rated_at", parts=2)
    store, counters, ck = (os.path.join(root, x) for x in ("store", "counters", "ck"))
    land()
    jobs.rating_store_stream(spark, src, store, counters, ck)
    land()
    jobs.rating_store_stream(spark, src, store, counters, ck)
    got = jobs.read_interactions(spark, counters).toPandas().sort_values(["user_id", "product_id"]).reset_index(drop=True)
    want = recommend.rating_interactions(spark, sf_dir("0.01")).toPandas().sort_values(["user_id", "product_id"])
    assert got.ratings.tolist() == want.ratings.tolist()
    assert got.first_rated_at.tolist() == want.first_rated_at.tolist()


def test_trending_stream_closed_windows_equal_batch(spark):
    from eventide.plans import recommend

    root, src, land = _feed(spark, "ratings", "rated_at", parts=2)
    out, ck = os.path.join(root, "out"), os.path.join(root, "ck")
    land()
    jobs.trending_products_stream(spark, src, out, ck)
    land()
    jobs.trending_products_stream(spark, src, out, ck)
    got = spark.read.parquet(out).drop("batch_id").toPandas()
    assert len(got) > 0
    want = recommend.trending_products(spark, sf_dir("0.01")).toPandas()
    closed = want[want.window_start.isin(set(got.window_start))]
    key = ["window_start", "rank", "product_id", "ratings"]
    assert sorted(map(tuple, got[key].values.tolist())) == sorted(map(tuple, closed[key].values.tolist()))


def test_category_ranking_stream_equals_batch(spark):
    root, src, land = _feed(spark, "user_behavior", "arrival_id")
    table, ck = os.path.join(root, "table"), os.path.join(root, "ck")
    land()
    jobs.category_ranking_stream(spark, src, sf_dir("0.01"), table, ck)
    land()
    jobs.category_ranking_stream(spark, src, sf_dir("0.01"), table, ck)
    got = {r.category_name: r.buy_cnt for r in jobs.read_category_ranking(spark, table).collect()}
    want = {r.category_name: r.buy_cnt for r in traffic.category_purchase_ranking(spark, sf_dir("0.01")).collect()}
    assert got == want


def test_word_counts_stream_equals_batch(spark):
    from eventide.plans import words

    root, src, land = _feed(spark, "text_lines", "line_id")
    table, ck = os.path.join(root, "table"), os.path.join(root, "ck")
    land()
    jobs.word_counts_stream(spark, src, table, ck)
    land()
    jobs.word_counts_stream(spark, src, table, ck)
    got = {r.word: r["count"] for r in jobs.read_word_counts(spark, table).collect()}
    want = {r.word: r["count"] for r in words.word_counts(spark, sf_dir("0.01")).collect()}
    assert got == want


def test_sliding_word_count_stream_restart(spark):
    from eventide.plans import words

    root, src, land = _feed(spark, "text_lines", "received_at")
    out, ck = os.path.join(root, "out"), os.path.join(root, "ck")
    land()
    jobs.sliding_word_count_stream(spark, src, out, ck, lateness="1 hour")
    land()
    jobs.sliding_word_count_stream(spark, src, out, ck, lateness="1 hour")
    got = spark.read.parquet(out).toPandas()
    assert len(got) > 0 and not got.duplicated(["window_start", "word"]).any()
    want = words.checkpointed_window_word_count(spark, sf_dir("0.01")).toPandas()
    closed = want[want.window_start.isin(set(got.window_start))]
    key = ["window_start", "window_end", "word", "count"]
    assert sorted(map(tuple, got[key].values.tolist())) == sorted(map(tuple, closed[key].values.tolist()))
