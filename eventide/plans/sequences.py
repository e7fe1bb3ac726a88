"""Keyed sequence jobs over ``sequence_events``: sequence audits, keyed list and
counter state, sliding window lists and a chained streaming SQL check.

Arrival order is ``arrival_id``; event time is ``event_time``. Key 1 carries a large
share of rows, so per-key running state uses the block scans of
:mod:`eventide.operators.scan`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.operators.joins import interval_join
from eventide.operators.scan import Running, block_of_position, block_of_time, previous, running
from eventide.operators.windows import MICROS, floor_time, hop_starts, plus_micros, trailing_count
from eventide.plans.inputs import load
from eventide.sources.sinks import publish

SECOND = MICROS
MILLI = 1000


def _seq(spark: SparkSession, base: str) -> DataFrame:
    return load(spark, base, "sequence_events")


def audit_sequence(df: DataFrame) -> DataFrame:
    """Per key in arrival order, reports steps other than +1 (exactly once) and steps
    above +1 (at least once); the first predecessor is 0."""
    d = previous(
        df, ["key"], ["arrival_id"], block_of_position("arrival_id"), F.col("sequence_number"), "previous",
        default=F.lit(0).cast("long"),
    )
    exactly = d.where(F.col("sequence_number") != F.col("previous") + 1).select(
        F.lit("exactly_once").alias("mode"), "arrival_id", "key", "previous", F.col("sequence_number").alias("current")
    )
    at_least = d.where(F.col("sequence_number") > F.col("previous") + 1).select(
        F.lit("at_least_once").alias("mode"), "arrival_id", "key", "previous", F.col("sequence_number").alias("current")
    )
    return exactly.unionByName(at_least)


def sequence_step_audit(spark: SparkSession, base: str) -> DataFrame:
    """Repeats and gaps of each key's sequence numbers, under both delivery modes."""
    return audit_sequence(_seq(spark, base))


SEQUENCE_STEP_AUDIT_SQL = """
WITH p AS (SELECT arrival_id, key, sequence_number AS current,
                  coalesce(lag(sequence_number) OVER (PARTITION BY key ORDER BY arrival_id), 0) AS previous
           FROM sequence_events)
SELECT 'exactly_once' AS mode, arrival_id, key, previous, current FROM p WHERE current <> previous + 1
UNION ALL
SELECT 'at_least_once', arrival_id, key, previous, current FROM p WHERE current > previous + 1
"""


def _sliding(df: DataFrame, size_micros: int, slide_micros: int) -> DataFrame:
    return df.withColumn("window_start", F.explode(hop_starts("event_time", size_micros, slide_micros)))


def audit_window_coverage(df: DataFrame, size_micros: int = 750 * MILLI, slide_micros: int = 250 * MILLI) -> DataFrame:
    """Per key and sliding window: gaps between neighbouring sequence numbers, and
    windows whose largest number falls below the previous window's largest."""
    w = _sliding(df.select("key", "sequence_number", "event_time"), size_micros, slide_micros)
    by_number = Window.partitionBy("key", "window_start").orderBy("sequence_number")
    gaps = (
        w.withColumn("prev", F.lag("sequence_number").over(by_number))
        .where(F.col("prev").isNotNull() & (F.col("sequence_number") - F.col("prev") != 1))
        .select("key", "window_start", F.lit("gap").alias("kind"), F.col("sequence_number").alias("detail"))
    )
    maxima = w.groupBy("key", "window_start").agg(F.max("sequence_number").alias("top"))
    maxima = previous(maxima, ["key"], ["window_start"], block_of_time("window_start", 86400), F.col("top"), "prev_top")
    falls = maxima.where(F.col("top") < F.col("prev_top")).select(
        "key", "window_start", F.lit("fall").alias("kind"), F.col("top").alias("detail")
    )
    return gaps.unionByName(falls)


def window_coverage_audit(spark: SparkSession, base: str) -> DataFrame:
    """Gap and fall reports of 750 ms windows sliding by 250 ms, per key."""
    return audit_window_coverage(_seq(spark, base))


WINDOW_COVERAGE_AUDIT_SQL = """
WITH r AS (SELECT key, sequence_number, CAST(floor(epoch_ms(event_time) / 250) AS BIGINT) AS s FROM sequence_events),
w AS (SELECT key, sequence_number, s - k AS ws FROM r, range(0, 3) t(k)),
g AS (SELECT key, ws, sequence_number,
             lag(sequence_number) OVER (PARTITION BY key, ws ORDER BY sequence_number) AS prev FROM w),
m AS (SELECT key, ws, max(sequence_number) AS top FROM w GROUP BY 1, 2),
f AS (SELECT key, ws, top, lag(top) OVER (PARTITION BY key ORDER BY ws) AS prev_top FROM m)
SELECT key, make_timestamp(ws * 250000) AT TIME ZONE 'UTC' AS window_start, 'gap' AS kind, sequence_number AS detail
FROM g WHERE prev IS NOT NULL AND sequence_number - prev <> 1
UNION ALL
SELECT key, make_timestamp(ws * 250000) AT TIME ZONE 'UTC', 'fall', top FROM f WHERE top < prev_top
"""


def keyed_payload_history(spark: SparkSession, base: str) -> DataFrame:
    """Each key's payloads as one list, newest first, with the number of entries.

    The output row of a key holds all of that key's payloads by definition, so this
    list is as large as the key; it is built by one sort of the key's entries.
    """
    s = _seq(spark, base)
    return s.groupBy("key").agg(
        F.sort_array(F.collect_list(F.struct("arrival_id", "payload")), asc=False).alias("h"),
        F.count(F.lit(1)).alias("entries"),
    ).select("key", F.col("h.payload").alias("payloads"), "entries")


KEYED_PAYLOAD_HISTORY_SQL = """
SELECT key, list(payload ORDER BY arrival_id DESC) AS payloads, count(*) AS entries
FROM sequence_events GROUP BY key
"""


def running_payload_length(spark: SparkSession, base: str) -> DataFrame:
    """Per event, its key's running total of payload length so far."""
    s = _seq(spark, base).select("arrival_id", "key", "payload")
    d = running(
        s, ["key"], ["arrival_id"], block_of_position("arrival_id"),
        [Running("running_length", "sum", F.coalesce(F.length("payload"), F.lit(0)).cast("long"))],
    )
    return d.select("arrival_id", "key", "running_length")


RUNNING_PAYLOAD_LENGTH_SQL = """
SELECT arrival_id, key,
       CAST(sum(coalesce(length(payload), 0)) OVER (PARTITION BY key ORDER BY arrival_id ROWS UNBOUNDED PRECEDING)
         AS BIGINT) AS running_length
FROM sequence_events
"""


def running_record_numbers(spark: SparkSession, base: str) -> DataFrame:
    """Numbers each key's records in arrival order (the per-key counter state)."""
    s = _seq(spark, base).select("arrival_id", "key")
    d = running(s, ["key"], ["arrival_id"], block_of_position("arrival_id"), [Running("n", "count", F.lit(1))])
    return d.select("arrival_id", "key", F.col("n").cast("long"))


RUNNING_RECORD_NUMBERS_SQL = """
SELECT arrival_id, key, row_number() OVER (PARTITION BY key ORDER BY arrival_id) AS n FROM sequence_events
"""


def window_record_lists(spark: SparkSession, base: str) -> DataFrame:
    """All records of each key's 750 ms window sliding by 250 ms, as ordered lists."""
    s = _seq(spark, base).select("key", "sequence_number", "arrival_id", "event_time")
    w = _sliding(s, 750 * MILLI, 250 * MILLI)
    g = w.groupBy("key", "window_start").agg(
        F.sort_array(F.collect_list(F.struct("event_time", "arrival_id", "sequence_number"))).alias("r")
    )
    return g.select(
        "key",
        "window_start",
        plus_micros("window_start", 750 * MILLI).alias("window_end"),
        F.col("r.sequence_number").alias("sequence_numbers"),
        F.col("r.arrival_id").alias("arrival_ids"),
    )


WINDOW_RECORD_LISTS_SQL = """
WITH r AS (SELECT key, sequence_number, arrival_id, event_time,
                  CAST(floor(epoch_ms(event_time) / 250) AS BIGINT) AS s FROM sequence_events),
w AS (SELECT r.*, s - k AS ws FROM r, range(0, 3) t(k))
SELECT key, make_timestamp(ws * 250000) AT TIME ZONE 'UTC' AS window_start,
       make_timestamp(ws * 250000 + 750000) AT TIME ZONE 'UTC' AS window_end,
       list(sequence_number ORDER BY event_time, arrival_id) AS sequence_numbers,
       list(arrival_id ORDER BY event_time, arrival_id) AS arrival_ids
FROM w GROUP BY key, ws
"""


def chained_check(rows: DataFrame) -> DataFrame:
    """Chained windows: trailing 10 s counts per key; per key and 10 s tumble a check
    flag (1 when the integer mean count is 101, else 99) stamped at the window's last
    millisecond; every row joined to the flags of its key within 10 s after that stamp;
    the flags summed per 20 s tumble of the stamp."""
    step1 = trailing_count(rows.select("key", "event_time"), ["key"], "event_time", 10 * SECOND, "cnt")
    step2 = step1.groupBy("key", floor_time("event_time", 10 * SECOND).alias("w")).agg(
        F.sum("cnt").alias("s"), F.count(F.lit(1)).alias("n")
    ).select(
        "key",
        F.when(F.floor(F.col("s") / F.col("n")) == 101, F.lit(1)).otherwise(F.lit(99)).alias("correct"),
        plus_micros("w", 10 * SECOND - MILLI).alias("rowtime"),
    )
    step3 = interval_join(step2, rows.select("key", F.col("event_time").alias("rowtime")), "key", "rowtime", 0, 10 * SECOND)
    return step3.groupBy(floor_time("l_rowtime", 20 * SECOND).alias("window_start")).agg(
        F.sum("l_correct").cast("long").alias("correct_sum")
    )


def chained_window_check(spark: SparkSession, base: str, output_path: str | None = None) -> DataFrame:
    """The chained streaming SQL check over keyed rows (see :func:`chained_check`),
    written to a folder bucketed by window start at ``output_path``."""
    return publish(chained_check(_seq(spark, base)), output_path, partition_by="window_start")


CHAINED_WINDOW_CHECK_SQL = """
WITH s1 AS (
  SELECT key, event_time,
         count(*) OVER (PARTITION BY key ORDER BY event_time
                        RANGE BETWEEN INTERVAL 10 SECOND PRECEDING AND CURRENT ROW) AS cnt
  FROM sequence_events),
s2 AS (
  SELECT key, CASE WHEN floor(sum(cnt) / count(*)) = 101 THEN 1 ELSE 99 END AS correct,
         to_timestamp(floor(epoch_ms(event_time) / 10000) * 10 + 10) - INTERVAL 1 MILLISECOND AS rowtime
  FROM s1 GROUP BY key, floor(epoch_ms(event_time) / 10000)),
s3 AS (
  SELECT w.correct, w.rowtime FROM sequence_events r JOIN s2 w
    ON r.key = w.key AND r.event_time >= w.rowtime AND r.event_time <= w.rowtime + INTERVAL 10 SECOND)
SELECT to_timestamp(floor(epoch_ms(rowtime) / 20000) * 20) AS window_start, sum(correct) AS correct_sum
FROM s3 GROUP BY 1
"""


def dynamic_hop(
    df: DataFrame,
    keys: list[str],
    ts: str,
    size_col: str,
    slide_col: str,
    default_size_micros: int,
    default_slide_micros: int,
    offset_micros: int = 0,
) -> DataFrame:
    """Sliding windows whose size and slide (in microseconds) come from each row, with a
    0 meaning the default. Returns the row's columns plus window_start and window_end,
    one row per window holding it. Requires ``abs(offset) < slide`` and ``size > 0``."""
    size = F.when(F.col(size_col) == 0, F.lit(default_size_micros)).otherwise(F.col(size_col)).cast("long")
    slide = F.when(F.col(slide_col) == 0, F.lit(default_slide_micros)).otherwise(F.col(slide_col)).cast("long")
    d = df.withColumn("__size", size).withColumn("__slide", slide)
    d = d.where((F.col("__size") > 0) & (F.abs(F.lit(offset_micros)) < F.col("__slide")))
    us = F.unix_micros(F.col(ts))
    last = us - F.pmod(us - F.lit(offset_micros), F.col("__slide"))
    first = last - F.floor((F.col("__size") - 1) / F.col("__slide")).cast("long") * F.col("__slide")
    d = d.withColumn("__start", F.explode(F.sequence(first, last, F.col("__slide"))))
    d = d.where(F.col("__start") + F.col("__size") > us)
    return d.withColumn("window_start", F.timestamp_micros("__start")).withColumn(
        "window_end", F.timestamp_micros(F.col("__start") + F.col("__size"))
    ).drop("__size", "__slide", "__start")


def dynamic_window_counts(
    rows: DataFrame, size_col: str = "size_us", slide_col: str = "slide_us",
    default_size_micros: int = 3 * SECOND, default_slide_micros: int = SECOND,
) -> DataFrame:
    """Rows and sequence-number span per key and dynamic window."""
    w = dynamic_hop(rows, ["key"], "event_time", size_col, slide_col, default_size_micros, default_slide_micros)
    return w.groupBy("key", "window_start", "window_end").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("sequence_number").alias("first_number"),
        F.max("sequence_number").alias("last_number"),
    )
