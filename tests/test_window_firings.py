"""Window firings with allowed lateness against a loop over the arrivals."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

from eventide.plans import traffic


def firings(rows: list[tuple]) -> list[tuple]:
    """Arrival by arrival: (user, window start, arrival that fired or None, count), in seconds."""
    counts, unfired, out, high = defaultdict(int), {}, [], None
    for arrival, user, second in rows:
        start, before = second // 3 * 3, high
        high = second if high is None else max(high, second)
        kept = before is None or start + 3 - 0.001 + 2 > before
        if kept:
            counts[user, start] += 1
            if counts[user, start] == 1:
                unfired[user, start] = None
            elif (user, start) not in unfired:
                out.append((user, start, arrival, counts[user, start]))
        for key in [k for k in unfired if high >= k[1] + 3 - 0.001]:
            del unfired[key]
            out.append((*key, arrival, counts[key]))
    return out + [(*key, None, counts[key]) for key in unfired]


def test_firings_equal_a_loop(spark, tmp_path):
    """Made-up arrivals of three users with late rows, a leap of years and windows that are late from their first row."""
    rng, start = random.Random(4), dt.datetime(2024, 3, 1, tzinfo=dt.UTC)
    rows = [(i, rng.randrange(3), max(0, i // 4 + rng.choice([0, 0, 0, -2, -4, -5, -9]))) for i in range(400)]
    rows.append((400, 1, 10**9))
    table = [(a, u, start + dt.timedelta(seconds=s)) for a, u, s in rows] + [(401, None, start)]
    spark.createDataFrame(table, "arrival_id long, user_id long, ts timestamp").selectExpr(
        "arrival_id", "user_id", "0L item_id", "0L category_id", "'pv' behavior", "ts"
    ).write.parquet(f"{tmp_path}/user_behavior.parquet")
    got = traffic.window_refirings(spark, str(tmp_path)).selectExpr(
        "user_id", f"unix_seconds(window_start) - {int(start.timestamp())}", "fired_at_arrival_id", "count"
    )
    assert sorted(map(tuple, got.collect()), key=str) == sorted(firings(rows), key=str)
