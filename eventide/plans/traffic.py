"""Shop traffic jobs over the behaviour log (``user_behavior``).

Per-user windows, keyed state tables, behaviour patterns, watermarks and late data,
sessions, page views and unique visitors. Arrival order is ``arrival_id``; event time
is ``ts``. Order-dependent jobs use the block-decomposed scans of
:mod:`eventide.operators.scan`, so the crawler account that sends a large share of all
rows is split across tasks instead of landing in one.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.operators.joins import broadcast_if_small
from eventide.operators.scan import Running, block_of_position, previous, running
from eventide.operators.windows import MICROS, floor_time, plus_micros, trailing_count
from eventide.plans.inputs import load
from eventide.sources.sinks import publish

SECOND = MICROS
HOUR = 3600 * MICROS


def _behavior(spark: SparkSession, base: str) -> DataFrame:
    return load(spark, base, "user_behavior")


def _arrival_block() -> F.Column:
    return block_of_position("arrival_id")


# ---------------------------------------------------------------------------
# Per-user windows
# ---------------------------------------------------------------------------


def user_window_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per user and 3-second window: row count, first and last event time seen."""
    ub = _behavior(spark, base).where(F.col("user_id").isNotNull())
    start = floor_time("ts", 3 * SECOND)
    return (
        ub.groupBy("user_id", start.alias("window_start"))
        .agg(F.count(F.lit(1)).alias("events"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
        .select(
            "user_id",
            "window_start",
            plus_micros("window_start", 3 * SECOND).alias("window_end"),
            "events",
            "first_ts",
            "last_ts",
        )
    )


USER_WINDOW_SUMMARY_SQL = """
SELECT user_id,
       to_timestamp(floor(epoch_ms(ts) / 3000) * 3) AS window_start,
       to_timestamp(floor(epoch_ms(ts) / 3000) * 3 + 3) AS window_end,
       count(*) AS events, min(ts) AS first_ts, max(ts) AS last_ts
FROM user_behavior WHERE user_id IS NOT NULL
GROUP BY 1, 2, 3
"""


def latest_item_behavior(spark: SparkSession, base: str) -> DataFrame:
    """Latest behaviour per (user, item) by arrival, with the user's distinct item count.

    This is the keyed map state of a user's items: one entry per item, overwritten by
    each later arrival. The per-user count is an aggregate joined back, not a window over
    the user, so a user with very many items is split by adaptive skew handling.
    """
    ub = _behavior(spark, base).where(F.col("user_id").isNotNull())
    latest = ub.groupBy("user_id", "item_id").agg(
        F.max_by(F.struct("behavior", "ts"), "arrival_id").alias("l")
    )
    per_user = latest.groupBy("user_id").agg(F.count("item_id").alias("items_of_user"))
    return latest.join(per_user, "user_id").select(
        "user_id",
        "item_id",
        F.col("l.behavior").alias("latest_behavior"),
        F.col("l.ts").alias("latest_ts"),
        "items_of_user",
    )


LATEST_ITEM_BEHAVIOR_SQL = """
WITH kept AS (SELECT * FROM user_behavior WHERE user_id IS NOT NULL),
latest AS (
  SELECT user_id, item_id, arg_max(behavior, arrival_id) AS latest_behavior,
         arg_max(ts, arrival_id) AS latest_ts
  FROM kept GROUP BY 1, 2),
per_user AS (SELECT user_id, count(DISTINCT item_id) AS items_of_user FROM kept GROUP BY 1)
SELECT l.user_id, l.item_id, l.latest_behavior, l.latest_ts, p.items_of_user
FROM latest l JOIN per_user p USING (user_id)
"""


def item_event_counts(spark: SparkSession, base: str) -> DataFrame:
    """Event count per item over the whole log (the final state of the live counter)."""
    return item_counts(_behavior(spark, base))


def item_counts(events: DataFrame) -> DataFrame:
    """Count per item; on a stream this is an update-mode aggregate (see streaming jobs)."""
    return events.groupBy("item_id").agg(F.count(F.lit(1)).alias("events"))


def lookup_item_counts(counts: DataFrame, item_ids: DataFrame) -> DataFrame:
    """Point lookups: each requested ``item_id`` with its count, 0 when never seen."""
    return item_ids.join(counts, "item_id", "left").select(
        "item_id", F.coalesce(F.col("events"), F.lit(0)).cast("long").alias("events")
    )


ITEM_EVENT_COUNTS_SQL = """
SELECT item_id, count(*) AS events FROM user_behavior GROUP BY 1
"""


def item_count_lookups(
    spark: SparkSession, base: str, item_ids: Sequence[int] = (1000000, 1000038, 1000078, 999999, -1)
) -> DataFrame:
    """Event counts of the requested items, once per distinct id; 0 for an unseen one."""
    wanted = spark.createDataFrame([(i,) for i in dict.fromkeys(item_ids)], "item_id long")
    return lookup_item_counts(item_event_counts(spark, base), wanted)


ITEM_COUNT_LOOKUPS_SQL = """
SELECT r.item_id, (SELECT count(*) FROM user_behavior b WHERE b.item_id = r.item_id) AS events
FROM (VALUES (1000000), (1000038), (1000078), (999999), (-1)) r(item_id)
"""


# ---------------------------------------------------------------------------
# Behaviour patterns
# ---------------------------------------------------------------------------

DEFAULT_PATTERN_CHANGES = (
    (datetime(2024, 2, 29, 0, 0), "cart", "buy"),
    (datetime(2024, 3, 15, 0, 0), "fav", "buy"),
)


def _pattern_in_force(ts: F.Column, changes: Sequence[tuple[datetime, str, str]]) -> tuple[F.Column, F.Column]:
    """(first, second) of the pattern change with the largest effective time <= ts."""
    first = F.lit(None).cast("string")
    second = F.lit(None).cast("string")
    for eff, a, b in sorted(changes, key=lambda c: c[0]):
        at = F.lit(eff.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp")
        first = F.when(ts >= at, F.lit(a)).otherwise(first)
        second = F.when(ts >= at, F.lit(b)).otherwise(second)
    return first, second


def match_dynamic_pattern(
    actions: DataFrame, changes: Sequence[tuple[datetime, str, str]] = DEFAULT_PATTERN_CHANGES
) -> DataFrame:
    """Rows whose previous action (per user, arrival order) and own action form the
    pattern in force at the row's time. The previous action survives pattern changes."""
    kept = actions.where(F.col("user_id").isNotNull())
    with_prev = previous(kept, ["user_id"], ["arrival_id"], _arrival_block(), F.col("behavior"), "prev")
    first, second = _pattern_in_force(F.col("ts"), changes)
    return with_prev.where((F.col("prev") == first) & (F.col("behavior") == second)).select(
        "arrival_id", "user_id", F.col("prev").alias("first_action"), F.col("behavior").alias("second_action")
    )


def dynamic_pattern_matches(spark: SparkSession, base: str) -> DataFrame:
    """Alerts when a user's previous and current actions form the pattern in force."""
    return match_dynamic_pattern(_behavior(spark, base))


DYNAMIC_PATTERN_MATCHES_SQL = """
WITH kept AS (
  SELECT arrival_id, user_id, behavior, ts,
         lag(behavior) OVER (PARTITION BY user_id ORDER BY arrival_id) AS prev
  FROM user_behavior WHERE user_id IS NOT NULL),
pat AS (
  SELECT *, CASE WHEN ts >= TIMESTAMPTZ '2024-03-15 00:00:00+00' THEN 'fav'
                 WHEN ts >= TIMESTAMPTZ '2024-02-29 00:00:00+00' THEN 'cart' END AS f,
            CASE WHEN ts >= TIMESTAMPTZ '2024-02-29 00:00:00+00' THEN 'buy' END AS s
  FROM kept)
SELECT arrival_id, user_id, prev AS first_action, behavior AS second_action
FROM pat WHERE prev = f AND behavior = s
"""

DEFAULT_PAIR_RULES = (("cart_buy", "cart", "buy"), ("buy_buy", "buy", "buy"))


def match_buffered_pairs(
    actions: DataFrame, rules: Sequence[tuple[str, str, str]] = DEFAULT_PAIR_RULES
) -> DataFrame:
    """Per user and rule, pairs each buffered ``first`` row with the next ``second`` row.

    A ``second`` row drains the buffer, so every ``first`` row pairs with the nearest
    strictly later ``second`` row of its user, if any. That is a reversed running
    minimum, computed with the block scan (no per-user buffer to hold in one task).
    """
    rules_df = actions.sparkSession.createDataFrame(list(rules), "rule_name STRING, first STRING, second STRING")
    kept = actions.where(F.col("user_id").isNotNull()).select("arrival_id", "user_id", "behavior")
    tagged = kept.join(F.broadcast(rules_df), (kept["behavior"] == rules_df["first"]) | (kept["behavior"] == rules_df["second"]))
    tagged = tagged.select(
        "rule_name",
        "user_id",
        "arrival_id",
        (F.col("behavior") == F.col("first")).alias("is_first"),
        F.when(F.col("behavior") == F.col("second"), F.col("arrival_id")).alias("second_at"),
    )
    nxt = running(
        tagged,
        ["rule_name", "user_id"],
        [F.col("arrival_id").desc()],
        -block_of_position("arrival_id"),
        [Running("next_second", "min", F.col("second_at"), inclusive=False)],
    )
    return nxt.where(F.col("is_first") & F.col("next_second").isNotNull()).select(
        "rule_name",
        "user_id",
        F.col("arrival_id").alias("first_arrival_id"),
        F.col("next_second").alias("second_arrival_id"),
    )


def buffered_pair_matches(spark: SparkSession, base: str) -> DataFrame:
    """Pairs each user's buffered first-kind actions with the next second-kind action."""
    return match_buffered_pairs(_behavior(spark, base))


BUFFERED_PAIR_MATCHES_SQL = """
WITH rules(rule_name, f, s) AS (VALUES ('cart_buy', 'cart', 'buy'), ('buy_buy', 'buy', 'buy')),
kept AS (SELECT arrival_id, user_id, behavior FROM user_behavior WHERE user_id IS NOT NULL),
firsts AS (SELECT r.rule_name, r.s, k.user_id, k.arrival_id FROM kept k JOIN rules r ON k.behavior = r.f),
seconds AS (SELECT r.rule_name, k.user_id, k.arrival_id FROM kept k JOIN rules r ON k.behavior = r.s)
SELECT f.rule_name, f.user_id, f.arrival_id AS first_arrival_id, min(s.arrival_id) AS second_arrival_id
FROM firsts f JOIN seconds s
  ON s.rule_name = f.rule_name AND s.user_id = f.user_id AND s.arrival_id > f.arrival_id
GROUP BY 1, 2, 3
"""


def unified_user_actions(spark: SparkSession, base: str) -> DataFrame:
    """The behaviour log and the order actions mapped to one action schema and merged."""
    ub = _behavior(spark, base).select(
        F.lit("behavior").alias("source"),
        F.col("arrival_id").alias("record_id"),
        F.col("user_id").cast("string").alias("user_id"),
        F.col("behavior").alias("action"),
        "ts",
    )
    oa = load(spark, base, "order_actions").select(
        F.lit("order").alias("source"),
        F.col("action_id").alias("record_id"),
        "user_id",
        F.col("behave").alias("action"),
        "ts",
    )
    return ub.unionByName(oa)


UNIFIED_USER_ACTIONS_SQL = """
SELECT 'behavior' AS source, arrival_id AS record_id, CAST(user_id AS VARCHAR) AS user_id,
       behavior AS action, ts FROM user_behavior
UNION ALL
SELECT 'order', action_id, user_id, behave, ts FROM order_actions
"""


# ---------------------------------------------------------------------------
# Watermarks, late data and window firings
# ---------------------------------------------------------------------------


def with_watermark_column(
    df: DataFrame, ts: str = "ts", order: str = "arrival_id", delay_micros: int = 0, out: str = "watermark"
) -> DataFrame:
    """Adds the event-time watermark seen by each row on arrival.

    Watermark = largest ``ts`` among rows that arrived earlier, minus ``delay``; null for
    the first row. A global prefix maximum, done block-wise so no task sees more than
    one block of arrivals.
    """
    d = running(df, [], [order], block_of_position(order), [Running("__wm_max", "max", F.col(ts), inclusive=False)])
    return d.withColumn(out, plus_micros("__wm_max", -delay_micros)).drop("__wm_max")


def event_time_watermarks(spark: SparkSession, base: str) -> DataFrame:
    """Per-row watermark (5 s delay) at each arrival, and whether the row is behind it."""
    ub = _behavior(spark, base).select("arrival_id", "ts")
    d = with_watermark_column(ub, delay_micros=5 * SECOND)
    return d.select(
        "arrival_id",
        "ts",
        "watermark",
        F.coalesce(F.col("ts") <= F.col("watermark"), F.lit(False)).alias("behind"),
    )


EVENT_TIME_WATERMARKS_SQL = """
SELECT arrival_id, ts,
       max(ts) OVER (ORDER BY arrival_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
         - INTERVAL 5 SECOND AS watermark,
       coalesce(ts <= max(ts) OVER (ORDER BY arrival_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
         - INTERVAL 5 SECOND, false) AS behind
FROM user_behavior
"""


def first_arrival_reaching(df: DataFrame, ts: str, size_micros: int, lead_micros: int) -> DataFrame:
    """For each end ``E`` of a window that holds rows, the first arrival whose running
    maximum of ``ts`` reaches ``E - lead``.

    The running maximum first reaches a level at the earliest-arriving row whose own
    time reaches it, so this is a minimum of ``arrival_id`` over rows with
    ``ts >= E - lead``: a suffix minimum over windows.
    """
    reached = F.floor((F.unix_micros(F.col(ts)) + F.lit(lead_micros)) / F.lit(size_micros)).cast("long")
    own = (F.floor(F.unix_micros(F.col(ts)) / F.lit(size_micros)) + 1).cast("long")
    nothing = F.lit(None).cast("long")
    ends = F.array(F.struct(reached.alias("k"), F.col("arrival_id").alias("m")), F.struct(own.alias("k"), nothing.alias("m")))
    per = df.where(F.col(ts).isNotNull()).select(F.inline(ends)).groupBy("k").agg(F.min("m").alias("m"))
    # Suffix minimum over windows, as a block scan in falling window order.
    blocks = -F.floor(F.col("k") / F.lit(4096)).cast("long")
    table = running(per, [], [F.col("k").desc()], blocks, [Running("first_arrival", "min", F.col("m"))])
    return table.select(F.timestamp_micros(F.col("k") * F.lit(size_micros)).alias("window_end"), "first_arrival")


def hourly_buy_counts(spark: SparkSession, base: str) -> DataFrame:
    """Purchases per hour window, labelled by hour of day, with late purchases dropped.

    A purchase is late when, at its arrival, the watermark (largest earlier ``ts`` minus
    5 s) has passed its window end: equivalently some earlier arrival has
    ``ts >= end + 5 s``. That needs one small table of first arrivals per hour, joined
    to purchases; the log itself is never sorted.
    """
    ub = _behavior(spark, base).select("arrival_id", "behavior", "ts")
    reach = first_arrival_reaching(ub, "ts", HOUR, -5 * SECOND)
    buys = ub.where(F.col("behavior") == "buy").select(
        "arrival_id", floor_time("ts", HOUR).alias("window_start")
    ).withColumn("window_end", plus_micros("window_start", HOUR))
    kept = buys.join(reach, "window_end", "left").where(
        F.col("first_arrival").isNull() | (F.col("first_arrival") > F.col("arrival_id"))
    )
    return kept.groupBy("window_start").agg(F.count(F.lit(1)).alias("buy_cnt")).select(
        "window_start",
        (F.floor(F.unix_seconds("window_start") / 3600) % 24).cast("long").alias("hour_of_day"),
        "buy_cnt",
    )


HOURLY_BUY_COUNTS_SQL = """
WITH wm AS (
  SELECT arrival_id, behavior, ts,
         max(ts) OVER (ORDER BY arrival_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           - INTERVAL 5 SECOND AS watermark
  FROM user_behavior),
buys AS (
  SELECT to_timestamp(floor(epoch_ms(ts) / 3600000) * 3600) AS window_start, watermark
  FROM wm WHERE behavior = 'buy')
SELECT window_start, CAST(floor(epoch(window_start) / 3600) % 24 AS BIGINT) AS hour_of_day,
       count(*) AS buy_cnt
FROM buys
WHERE watermark IS NULL OR window_start + INTERVAL 1 HOUR > watermark
GROUP BY 1
"""


def late_behavior_split(spark: SparkSession, base: str, late_output_path: str | None = None) -> DataFrame:
    """Per-user 3 s window counts, with rows that arrive after their window closed
    routed to a late output (watermark = largest earlier ``ts``, no delay). With
    ``late_output_path`` the late rows are also written there as their own table."""
    ub = _behavior(spark, base).where(F.col("user_id").isNotNull()).select("arrival_id", "user_id", "ts")
    d = with_watermark_column(ub)
    d = d.withColumn("window_start", floor_time("ts", 3 * SECOND))
    late = plus_micros("window_start", 3 * SECOND - 1000) <= F.col("watermark")
    d = d.withColumn("route", F.when(late, F.lit("late")).otherwise(F.lit("on_time")))
    on_time = F.sum(F.when(F.col("route") == "on_time", 1).otherwise(0)).over(
        Window.partitionBy("user_id", "window_start")
    )
    out = d.select(
        "arrival_id",
        "user_id",
        "window_start",
        "route",
        F.when(F.col("route") == "on_time", on_time).cast("long").alias("on_time_count"),
    )
    if late_output_path:
        d.where(F.col("route") == "late").select("arrival_id", "user_id", "ts", "window_start", "watermark").write.mode(
            "overwrite"
        ).parquet(late_output_path)
    return out


LATE_BEHAVIOR_SPLIT_SQL = """
WITH kept AS (
  SELECT arrival_id, user_id, ts,
         to_timestamp(floor(epoch_ms(ts) / 3000) * 3) AS window_start,
         max(ts) OVER (ORDER BY arrival_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS watermark
  FROM user_behavior WHERE user_id IS NOT NULL),
routed AS (
  SELECT *, CASE WHEN watermark IS NOT NULL
                  AND window_start + INTERVAL 3 SECOND - INTERVAL 1 MILLISECOND <= watermark
                 THEN 'late' ELSE 'on_time' END AS route
  FROM kept)
SELECT arrival_id, user_id, window_start, route,
       CASE WHEN route = 'on_time'
            THEN CAST(sum(CASE WHEN route = 'on_time' THEN 1 ELSE 0 END) OVER (PARTITION BY user_id, window_start)
                      AS BIGINT)
       END AS on_time_count
FROM routed
"""


def late_behavior_side_output(spark: SparkSession, base: str, output_path: str | None = None) -> DataFrame:
    """The rows that missed their user's 3 s window, with the watermark they arrived behind."""
    d = with_watermark_column(_behavior(spark, base).where(F.col("user_id").isNotNull()))
    d = d.withColumn("window_start", floor_time("ts", 3 * SECOND))
    late = d.where(plus_micros("window_start", 3 * SECOND - 1000) <= F.col("watermark"))
    columns = ["arrival_id", "user_id", "item_id", "category_id", "behavior", "ts", "window_start", "watermark"]
    return publish(late.select(*columns), output_path)


LATE_BEHAVIOR_SIDE_OUTPUT_SQL = """
WITH w AS (
  SELECT arrival_id, user_id, item_id, category_id, behavior, ts,
         to_timestamp(floor(epoch_ms(ts) / 3000) * 3) AS window_start,
         max(ts) OVER (ORDER BY arrival_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS watermark
  FROM user_behavior WHERE user_id IS NOT NULL)
SELECT * FROM w WHERE window_start + INTERVAL 3 SECOND - INTERVAL 1 MILLISECOND <= watermark
"""


def window_refirings(spark: SparkSession, base: str) -> DataFrame:
    """Firings of per-user 3 s windows with 2 s allowed lateness.

    A window exists from its first row that is not too late. It fires first at the next
    arrival (that row's own included) at which the watermark, the largest ``ts`` so far, has
    reached its last millisecond, then once more for each later row that is not too late.
    Windows the watermark never reaches fire once at the end of the input, shown with a
    null ``fired_at_arrival_id``.
    """
    size, lateness = 3 * SECOND, 2 * SECOND
    ub = _behavior(spark, base).where(F.col("user_id").isNotNull()).select("arrival_id", "user_id", "ts")
    d = with_watermark_column(ub, out="wm_before")
    d = d.withColumn("window_start", floor_time("ts", size)).withColumn(
        "window_end", plus_micros("window_start", size)
    )
    dropped = plus_micros("window_end", lateness - 1000) <= F.col("wm_before")
    kept = d.where(~F.coalesce(dropped, F.lit(False)))
    reach = first_arrival_reaching(ub, "ts", size, 1000)
    kept = kept.join(reach, "window_end", "left")
    w = Window.partitionBy("user_id", "window_start").orderBy("arrival_id")
    first_row = F.min("arrival_id").over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    kept = kept.withColumn("first_arrival", F.when(F.col("first_arrival").isNotNull(), F.greatest("first_arrival", first_row)))
    kept = kept.withColumn("n", F.count(F.lit(1)).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    first_fire = kept.groupBy("user_id", "window_start", "first_arrival").agg(
        F.count(F.when(F.col("first_arrival").isNull() | (F.col("arrival_id") <= F.col("first_arrival")), 1)).alias(
            "count"
        )
    ).select("user_id", "window_start", F.col("first_arrival").alias("fired_at_arrival_id"), "count")
    refires = kept.where(F.col("arrival_id") > F.col("first_arrival")).select(
        "user_id", "window_start", F.col("arrival_id").alias("fired_at_arrival_id"), F.col("n").alias("count")
    )
    return first_fire.unionByName(refires)


WINDOW_REFIRINGS_SQL = """
WITH kept0 AS (
  SELECT arrival_id, user_id, ts,
         to_timestamp(floor(epoch_ms(ts) / 3000) * 3) AS window_start,
         max(ts) OVER (ORDER BY arrival_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm_before,
         max(ts) OVER (ORDER BY arrival_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS wm_after
  FROM user_behavior WHERE user_id IS NOT NULL),
kept AS (
  SELECT * FROM kept0
  WHERE wm_before IS NULL
     OR window_start + INTERVAL 3 SECOND - INTERVAL 1 MILLISECOND + INTERVAL 2 SECOND > wm_before),
firsts AS (SELECT user_id, window_start, min(arrival_id) AS first_row FROM kept GROUP BY ALL),
wins AS (
  SELECT k.user_id, k.window_start,
         (SELECT min(a.arrival_id) FROM kept0 a WHERE a.arrival_id >= k.first_row
             AND a.wm_after >= k.window_start + INTERVAL 3 SECOND - INTERVAL 1 MILLISECOND) AS first_fire
  FROM firsts k)
SELECT w.user_id, w.window_start, w.first_fire AS fired_at_arrival_id,
       (SELECT count(*) FROM kept k WHERE k.user_id = w.user_id AND k.window_start = w.window_start
          AND (w.first_fire IS NULL OR k.arrival_id <= w.first_fire)) AS count
FROM wins w
UNION ALL
SELECT k.user_id, k.window_start, k.arrival_id,
       (SELECT count(*) FROM kept k2 WHERE k2.user_id = k.user_id AND k2.window_start = k.window_start
          AND k2.arrival_id <= k.arrival_id)
FROM kept k JOIN wins w ON w.user_id = k.user_id AND w.window_start = k.window_start
WHERE k.arrival_id > w.first_fire
"""


# ---------------------------------------------------------------------------
# Sessions and trailing activity
# ---------------------------------------------------------------------------


def sessionize(df: DataFrame, keys: Sequence[str], ts: str, gap_micros: int, tie: str) -> DataFrame:
    """Gap sessions per key: a new session starts when ``ts`` exceeds the previous row's
    ``ts`` by more than ``gap``. Returns key, session_start, session_end (last + gap),
    events. Previous times and session numbers come from block scans over day blocks."""
    block = F.floor(F.unix_micros(F.col(ts)) / F.lit(24 * HOUR)).cast("long")
    d = previous(df, keys, [ts, tie], block, F.col(ts), "__prev_ts")
    d = d.withColumn(
        "__new",
        F.when(
            F.col("__prev_ts").isNull()
            | (F.unix_micros(F.col(ts)) - F.unix_micros(F.col("__prev_ts")) > F.lit(gap_micros)),
            1,
        ).otherwise(0),
    )
    d = running(d, keys, [ts, tie], block, [Running("__sid", "sum", F.col("__new"))])
    return d.groupBy(*keys, "__sid").agg(
        F.min(ts).alias("session_start"),
        plus_micros(F.max(ts), gap_micros).alias("session_end"),
        F.count(F.lit(1)).alias("events"),
    ).drop("__sid")


def user_sessions(spark: SparkSession, base: str) -> DataFrame:
    """Per-user sessions split by a 12-hour event-time gap."""
    ub = _behavior(spark, base).where(F.col("user_id").isNotNull()).select("arrival_id", "user_id", "ts")
    return sessionize(ub, ["user_id"], "ts", 12 * HOUR, "arrival_id")


USER_SESSIONS_SQL = """
WITH kept AS (
  SELECT user_id, ts,
         CASE WHEN lag(ts) OVER (PARTITION BY user_id ORDER BY ts, arrival_id) IS NULL
                OR ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts, arrival_id) > INTERVAL 12 HOUR
              THEN 1 ELSE 0 END AS new
  FROM user_behavior WHERE user_id IS NOT NULL),
num AS (
  SELECT *, sum(new) OVER (PARTITION BY user_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS sid FROM kept)
SELECT user_id, min(ts) AS session_start, max(ts) + INTERVAL 12 HOUR AS session_end, count(*) AS events
FROM num GROUP BY user_id, sid
"""


def trailing_user_activity(spark: SparkSession, base: str) -> DataFrame:
    """For every row, the rows of the same user in the 10 s of event time up to it."""
    ub = _behavior(spark, base).where(F.col("user_id").isNotNull()).select("arrival_id", "user_id", "ts")
    return trailing_count(ub, ["user_id"], "ts", 10 * SECOND, "cnt").select("arrival_id", "user_id", "ts", "cnt")


TRAILING_USER_ACTIVITY_SQL = """
SELECT arrival_id, user_id, ts,
       count(*) OVER (PARTITION BY user_id ORDER BY ts
                      RANGE BETWEEN INTERVAL 10 SECOND PRECEDING AND CURRENT ROW) AS cnt
FROM user_behavior WHERE user_id IS NOT NULL
"""


# ---------------------------------------------------------------------------
# Dashboards: purchases, visitors, page views
# ---------------------------------------------------------------------------

# Names of the parent categories of the shop's category tree, by parent id; any other
# parent id (or none) is shown as the last name, "other".
PARENT_CATEGORY_NAMES = {
    1: "服饰鞋包",
    2: "家装家饰",
    3: "家电",
    4: "美妆",
    5: "母婴",
    6: "3C数码",
    7: "运动户外",
    8: "食品",
}
OTHER_CATEGORY_NAME = "其他"


def category_name(parent: F.Column) -> F.Column:
    expr = F.lit(OTHER_CATEGORY_NAME)
    for pid, name in sorted(PARENT_CATEGORY_NAMES.items(), reverse=True):
        expr = F.when(parent == F.lit(pid), F.lit(name)).otherwise(expr)
    return expr


def with_category_names(events: DataFrame, dim: DataFrame) -> DataFrame:
    """Events with the name of their parent category: one row per listing of the category
    in the dimension, or one with the name for others when it is not listed."""
    joined = events.join(broadcast_if_small(dim), F.col("category_id") == F.col("sub_category_id"), "left")
    return joined.withColumn("category_name", category_name(F.col("parent_category_id")))


def category_purchase_ranking(spark: SparkSession, base: str) -> DataFrame:
    """Purchases per named parent category, via a lookup join to the category dimension."""
    buys = _behavior(spark, base).where(F.col("behavior") == "buy").select("category_id")
    named = with_category_names(buys, load(spark, base, "category_dim"))
    return named.groupBy("category_name").agg(F.count(F.lit(1)).alias("buy_cnt"))


CATEGORY_PURCHASE_RANKING_SQL = """
SELECT CASE d.parent_category_id WHEN 1 THEN '服饰鞋包' WHEN 2 THEN '家装家饰' WHEN 3 THEN '家电'
         WHEN 4 THEN '美妆' WHEN 5 THEN '母婴' WHEN 6 THEN '3C数码' WHEN 7 THEN '运动户外'
         WHEN 8 THEN '食品' ELSE '其他' END AS category_name,
       count(*) AS buy_cnt
FROM user_behavior b LEFT JOIN category_dim d ON b.category_id = d.sub_category_id
WHERE b.behavior = 'buy'
GROUP BY 1
"""


def cumulative_unique_visitors(spark: SparkSession, base: str) -> DataFrame:
    """Distinct visitors so far at the end of every 10-minute bucket of the data's span.

    Each user counts once, in the bucket of their first event, so the job reduces the
    log to one row per user, then to one row per bucket; only the bucket table (one row
    per 10 minutes of span) is scanned in order.
    """
    size = 600 * MICROS
    ub = _behavior(spark, base).select("user_id", "ts")
    bucket = F.floor(F.unix_micros("ts") / F.lit(size)).cast("long")
    firsts = ub.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.min(bucket).alias("b"))
    new_per_bucket = firsts.groupBy("b").agg(F.count(F.lit(1)).alias("new_users"))
    span = ub.agg(F.min(bucket).alias("lo"), F.max(bucket).alias("hi"))
    buckets = span.select(F.explode(F.sequence("lo", "hi")).alias("b"))
    table = running(
        buckets.join(new_per_bucket, "b", "left"),
        [],
        ["b"],
        F.floor(F.col("b") / F.lit(4096)).cast("long"),
        [Running("uv", "sum", F.coalesce(F.col("new_users"), F.lit(0)).cast("long"))],
    )
    return table.select(F.timestamp_micros(F.col("b") * F.lit(size)).alias("bucket_start"), "uv")


CUMULATIVE_UNIQUE_VISITORS_SQL = """
WITH b AS (SELECT user_id, CAST(floor(epoch_ms(ts) / 600000) AS BIGINT) AS b FROM user_behavior),
span AS (SELECT min(b) AS lo, max(b) AS hi FROM b),
buckets AS (SELECT range AS b FROM span, range(span.lo, span.hi + 1)),
firsts AS (SELECT user_id, min(b) AS b FROM b WHERE user_id IS NOT NULL GROUP BY 1)
SELECT to_timestamp(bk.b * 600) AS bucket_start,
       (SELECT count(*) FROM firsts f WHERE f.b <= bk.b) AS uv
FROM buckets bk
"""


def page_views_visitors(events: DataFrame, size_micros: int, slide_micros: int) -> DataFrame:
    """Views and exact distinct visitors per sliding window.

    Rows are first reduced per slide (views) and to distinct (slide, user) pairs, and
    only those reduced rows are copied into the ``size / slide`` windows that cover them.
    """
    slide_start = F.floor(F.unix_micros("ts") / F.lit(slide_micros)).cast("long") * F.lit(slide_micros)
    per_slide = events.groupBy(slide_start.alias("s")).agg(F.count(F.lit(1)).alias("v"))
    users = events.where(F.col("user_id").isNotNull()).select(slide_start.alias("s"), "user_id").distinct()
    n = -(-size_micros // slide_micros)
    expand = F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias("k")
    pv = (
        per_slide.select("s", "v", expand)
        .groupBy((F.col("s") - F.col("k") * F.lit(slide_micros)).alias("w"))
        .agg(F.sum("v").alias("pv"))
    )
    uv = (
        users.select("s", "user_id", expand)
        .groupBy((F.col("s") - F.col("k") * F.lit(slide_micros)).alias("w"))
        .agg(F.count_distinct("user_id").alias("uv"))
    )
    return pv.join(uv, "w", "left").select(
        F.timestamp_micros("w").alias("window_start"),
        F.timestamp_micros(F.col("w") + F.lit(size_micros)).alias("window_end"),
        F.col("pv").cast("long").alias("pv"),
        F.coalesce(F.col("uv"), F.lit(0)).cast("long").alias("uv"),
    )


def sliding_page_views_visitors(spark: SparkSession, base: str) -> DataFrame:
    """Page views and exact distinct visitors per 5 s window sliding by 1 s."""
    ub = _behavior(spark, base).select("user_id", "ts")
    return page_views_visitors(ub, 5 * SECOND, 1 * SECOND)


SLIDING_PAGE_VIEWS_VISITORS_SQL = """
WITH secs AS (SELECT CAST(floor(epoch_ms(ts) / 1000) AS BIGINT) AS s, user_id FROM user_behavior),
exp AS (SELECT s - k AS w, user_id FROM secs, range(0, 5) t(k))
SELECT to_timestamp(w) AS window_start, to_timestamp(w + 5) AS window_end,
       count(*) AS pv, count(DISTINCT user_id) AS uv
FROM exp GROUP BY w
"""


def approx_hourly_unique_visitors(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct visitors per hour, from mergeable HyperLogLog sketches.

    Sketches (``lg_k = 16``, about 0.4% standard error once dense) are built map-side,
    so the shuffle carries one small sketch per task and hour whatever the number of
    visitors; small hours stay in the sketch's exact list mode. Hourly sketches can be
    unioned into days or weeks for dashboards without re-reading the log.
    """
    ub = _behavior(spark, base).where(F.col("user_id").isNotNull())
    return ub.groupBy(floor_time("ts", HOUR).alias("window_start")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", 16)).cast("double").alias("uv_estimate")
    )


def hourly_visitor_sketches(events: DataFrame) -> DataFrame:
    """One mergeable HyperLogLog sketch of visitors per hour (binary), for dashboards
    that roll hours up into days or weeks without re-reading the log."""
    ub = events.where(F.col("user_id").isNotNull())
    return ub.groupBy(floor_time("ts", HOUR).alias("window_start")).agg(
        F.hll_sketch_agg("user_id", 16).alias("sketch")
    )


def daily_unique_visitors(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct visitors per UTC day, from the union of that day's hourly
    sketches (a visitor seen in several hours counts once)."""
    hourly = hourly_visitor_sketches(_behavior(spark, base))
    return hourly.groupBy(floor_time("window_start", 24 * HOUR).alias("day_start")).agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("double").alias("uv_estimate")
    )
