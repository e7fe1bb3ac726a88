"""Device codecs, the state machine and car folds against plain Python versions."""

from __future__ import annotations

import struct

import pandas as pd
from pyspark.sql import functions as F

from eventide.plans import cars, devices
from tests.conftest import sf_dir

TRANSITIONS = {"Initial": {"a": "W", "c": "X"}, "W": {"b": "Y"}, "X": {"b": "Y", "d": "Z"}, "Y": {"e": "Z"},
               "Z": {"g": "Terminal"}}


def _decode(p):
    if p is None or len(p) != 8:
        return None
    a, o = struct.unpack("<ii", p)
    return (a, "abcdefg"[o]) if 0 <= o <= 6 else None


def test_decode_encode_round_trip(spark):
    base = sf_dir("0.01")
    raw = pd.read_parquet(f"{base}/machine_events.parquet")
    want = {s: _decode(p) for s, p in zip(raw.seq, raw.payload)}
    got = devices.machine_event_decode(spark, base).toPandas()
    for r in got.itertuples():
        w = want[r.seq]
        if w is None:
            assert r.reject_reason is not None and pd.isna(r.source_address)
        else:
            assert r.reject_reason is None and (int(r.source_address), r.event_type) == w
    enc = devices.machine_event_encode(spark, base).toPandas().merge(raw, on="seq")
    assert (enc.payload_x.apply(bytes) == enc.payload_y.apply(bytes)).all()


def test_address_text(spark):
    df = spark.createDataFrame([(167772161,), (-1,), (0,), (-2147483648,)], "a INT")
    from eventide.functions.codec import ipv4_text

    got = [r[0] for r in df.select(ipv4_text(F.col("a"))).collect()]
    assert got == ["10.0.0.1", "255.255.255.255", "0.0.0.0", "128.0.0.0"]


def test_state_machine_matches_loop_with_small_blocks(spark):
    base = sf_dir("0.01")
    valid = devices.machine_event_decode(spark, base).where(F.col("reject_reason").isNull())
    got = devices.state_machine_alerts(valid, block_rows=64).toPandas()
    v = valid.toPandas().sort_values("seq")
    state, want = {}, []
    for seq, a, e in zip(v.seq, v.source_address, v.event_type):
        cur = state.get(a, "Initial")
        nxt = TRANSITIONS[cur].get(e)
        if nxt is None:
            want.append((seq, a, cur, e))
        else:
            state[a] = "Initial" if nxt == "Terminal" else nxt
    assert sorted(want) == sorted(map(tuple, got[["seq", "source_address", "state", "event_type"]].values.tolist()))


def test_state_machine_small_case(spark):
    rows = [(i, 1, e, None) for i, e in enumerate("afbegg")]
    df = spark.createDataFrame(rows, "seq LONG, source_address INT, event_type STRING, reject_reason STRING")
    got = devices.state_machine_alerts(df, block_rows=2).orderBy("seq").collect()
    assert [(r.state, r.event_type) for r in got] == [("W", "f"), ("Initial", "g")]


def test_top_speed_matches_loop(spark):
    base = sf_dir("0.01")
    v = cars.car_feed_ingest(spark, base).where("reject_reason IS NULL").toPandas()
    v["ms"] = v.ts.astype("int64") // 1000 if v.ts.dtype.kind == "M" else v.ts
    v = v.sort_values(["car_id", "ts", "line_id"])
    want = []
    for car, g in v.groupby("car_id"):
        ts, d, sp, li = g.ts.tolist(), g.distance.tolist(), g.speed.tolist(), g.line_id.tolist()
        anchor = d[0]
        for i in range(1, len(g)):
            if d[i] - anchor > 50:
                anchor = d[i]
                best = None
                for j in range(i + 1):
                    if ts[j] > ts[i] - pd.Timedelta(seconds=10) and (best is None or sp[j] > sp[best]):
                        best = j
                want.append((car, li[i], li[best], sp[best]))
    got = cars.top_speed_by_distance(spark, base).toPandas()
    assert sorted(want) == sorted(map(tuple, got[["car_id", "fired_line_id", "top_line_id", "speed"]].values.tolist()))


def test_car_lines_quarantine(spark):
    # Made-up telemetry lines, some malformed on purpose.
    lines = ["(1,50,10.5,1709764551599)", "1,50,10.5,1709764551599", "(1, 50, 10.5, 1709764551599)",
             "(1,50,10.5)", "(1,fast,10.5,1709764551599)", "(99999999999,5,1.0,1)"]
    df = spark.createDataFrame(list(enumerate(lines)), "line_id LONG, line STRING")
    got = cars.parse_readings(df).orderBy("line_id").collect()
    assert got[0].reject_reason is None and got[0].car_id == 1 and got[0].distance == 10.5
    assert all(r.reject_reason is not None and r.car_id is None for r in got[1:])


def test_reading_time_beyond_timestamps_is_rejected(spark):
    from eventide.plans.cars import parse_readings

    raw = spark.createDataFrame([(1, "(1,50,2.5,17092512000000000)"), (2, "(1,50,2.5,1709251200000)")], "line_id long, line string")
    got = {r.line_id: (r.reject_reason, r.ts) for r in parse_readings(raw).collect()}
    assert got[1] == ("bad timestamp", None) and got[2][0] is None
