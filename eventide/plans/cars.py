"""Car telemetry (``car_feed``): parsing bracketed readings with quarantine, pairwise
speed averages and the distance-triggered top-speed report."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.folds import keyed_fold
from eventide.operators.scan import Running, block_of_time, running
from eventide.operators.windows import MICROS
from eventide.plans.inputs import load

# Epoch milliseconds of the years 1 to 9999, the range of a timestamp.
FIRST_MS, LAST_MS = -62_135_596_800_000, 253_402_300_799_999
# A reading: "(car_id,speed,distance,epoch_ms)" with no spaces.
READING = r"^\((-?[0-9]+),(-?[0-9]+),(-?[0-9]+(\.[0-9]+)?),(-?[0-9]+)\)$"


def parse_readings(raw: DataFrame) -> DataFrame:
    """Typed readings; lines of the wrong shape or type keep a reject reason."""
    line = F.col("line")
    shaped = line.rlike(READING)
    car = F.regexp_extract(line, READING, 1).try_cast("int")
    speed = F.regexp_extract(line, READING, 2).try_cast("int")
    dist = F.regexp_extract(line, READING, 3).try_cast("double")
    ms = F.regexp_extract(line, READING, 5).try_cast("long")
    reason = (
        F.when(~line.startswith("(") | ~line.endswith(")"), F.lit("not bracketed"))
        .when(F.size(F.split(F.expr("substr(line, 2, length(line) - 2)"), ",", -1)) != 4, F.lit("wrong field count"))
        .when(~shaped, F.lit("bad field format"))
        .when(car.isNull() | speed.isNull(), F.lit("integer out of range"))
        .when(ms.isNull() | ~ms.between(FIRST_MS, LAST_MS), F.lit("bad timestamp"))
    )
    d = raw.withColumn("reject_reason", reason)
    ok = F.col("reject_reason").isNull()
    return d.select(
        "line_id",
        F.when(ok, car).alias("car_id"),
        F.when(ok, speed).alias("speed"),
        F.when(ok, dist).alias("distance"),
        F.when(ok, F.timestamp_millis(ms)).alias("ts"),
        "reject_reason",
    )


def car_feed_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Parsed car readings with invalid lines quarantined."""
    return parse_readings(load(spark, base, "car_feed"))


def _valid(spark: SparkSession, base: str) -> DataFrame:
    return car_feed_ingest(spark, base).where(F.col("reject_reason").isNull()).drop("reject_reason")


def pairwise_average(readings: DataFrame) -> DataFrame:
    """Per car, in (ts, line_id) order, the truncated mean speed of readings 1-2, 3-4, ..."""
    n = running(readings, ["car_id"], ["ts", "line_id"], block_of_time("ts", 86400), [Running("n", "count", F.lit(1))])
    pairs = n.groupBy("car_id", F.floor((F.col("n") + 1) / 2).cast("long").alias("pair_no")).agg(
        F.sum("speed").alias("s"), F.count(F.lit(1)).alias("c")
    )
    return pairs.where(F.col("c") == 2).select("car_id", "pair_no", F.expr("CAST(s div 2 AS INT)").alias("avg_speed"))


def pairwise_speed_average(spark: SparkSession, base: str) -> DataFrame:
    """Integer mean speed of each consecutive pair of a car's readings."""
    return pairwise_average(_valid(spark, base))


PAIRWISE_SPEED_AVERAGE_SQL = """
WITH v AS (
  SELECT line_id,
         TRY_CAST(regexp_extract(line, '^\\((-?[0-9]+),(-?[0-9]+),(-?[0-9]+(\\.[0-9]+)?),(-?[0-9]+)\\)$', 1) AS INTEGER) AS car_id,
         TRY_CAST(regexp_extract(line, '^\\((-?[0-9]+),(-?[0-9]+),(-?[0-9]+(\\.[0-9]+)?),(-?[0-9]+)\\)$', 2) AS INTEGER) AS speed,
         TRY_CAST(regexp_extract(line, '^\\((-?[0-9]+),(-?[0-9]+),(-?[0-9]+(\\.[0-9]+)?),(-?[0-9]+)\\)$', 5) AS BIGINT) AS ms
  FROM car_feed
  WHERE regexp_matches(line, '^\\((-?[0-9]+),(-?[0-9]+),(-?[0-9]+(\\.[0-9]+)?),(-?[0-9]+)\\)$')),
n AS (SELECT *, row_number() OVER (PARTITION BY car_id ORDER BY ms, line_id) AS n
      FROM v WHERE car_id IS NOT NULL AND speed IS NOT NULL AND ms IS NOT NULL)
SELECT car_id, CAST((n + 1) // 2 AS BIGINT) AS pair_no, CAST(trunc(sum(speed) / 2) AS INTEGER) AS avg_speed
FROM n GROUP BY car_id, (n + 1) // 2 HAVING count(*) = 2
"""


def _top_speed(g: dict) -> list[tuple]:
    """Anchor fold of one car in (ts, line_id) order: a reading more than ``delta``
    metres past the anchor fires and becomes the anchor; each firing reports the fastest
    reading of the trailing 10 s up to it (earliest on ties)."""
    ts = g["ts_us"].astype(np.int64)
    dist = g["distance"].astype(np.float64)
    speed = g["speed"].astype(np.int64)
    lines = g["line_id"].astype(np.int64)
    car = int(g["car_id"][0])
    out = []
    anchor = dist[0]
    for i in range(1, len(ts)):
        if dist[i] - anchor > 50.0:
            anchor = dist[i]
            lo = np.searchsorted(ts, ts[i] - 10 * MICROS, "right")
            j = lo + int(np.argmax(speed[lo : i + 1]))
            out.append((car, int(lines[i]), int(lines[j]), int(speed[j]), float(dist[j]), int(ts[j])))
    return out


def top_speed_by_distance(spark: SparkSession, base: str) -> DataFrame:
    """Per car, each time it has driven over 50 m past the last firing point, the top
    speed of the last 10 s.

    The anchor moves only at firings, so the fold is sequential per car; it runs as a
    keyed fold over sorted partitions (a car reports about once a second, which bounds
    one car's rows by the span of the data).
    """
    v = _valid(spark, base).withColumn("ts_us", F.unix_micros("ts"))
    r = keyed_fold(
        v, ["car_id"], ["ts_us", "line_id"], _top_speed,
        "car_id INT, fired_line_id LONG, top_line_id LONG, speed INT, distance DOUBLE, ts_us LONG",
        ["car_id", "ts_us", "distance", "speed", "line_id"],
    )
    return r.withColumn("ts", F.timestamp_micros("ts_us")).drop("ts_us")


CAR_FEED_INGEST_SQL = """
WITH p AS (
  SELECT line_id, line,
         regexp_full_match(line, '\\((-?[0-9]+),(-?[0-9]+),(-?[0-9]+(\\.[0-9]+)?),(-?[0-9]+)\\)') AS shaped,
         TRY_CAST(regexp_extract(line, '^\\((-?[0-9]+),', 1) AS INTEGER) AS car,
         TRY_CAST(regexp_extract(line, '^\\((-?[0-9]+),(-?[0-9]+),', 2) AS INTEGER) AS speed,
         TRY_CAST(regexp_extract(line, '^\\((-?[0-9]+),(-?[0-9]+),(-?[0-9]+(\\.[0-9]+)?),', 3) AS DOUBLE) AS dist,
         TRY_CAST(regexp_extract(line, ',(-?[0-9]+)\\)$', 1) AS BIGINT) AS ms
  FROM car_feed),
r AS (
  SELECT *, CASE WHEN NOT (starts_with(line, '(') AND ends_with(line, ')')) THEN 'not bracketed'
                 WHEN len(string_split(substr(line, 2, length(line) - 2), ',')) <> 4 THEN 'wrong field count'
                 WHEN NOT shaped THEN 'bad field format'
                 WHEN car IS NULL OR speed IS NULL THEN 'integer out of range'
                 WHEN ms IS NULL THEN 'bad timestamp' END AS reason
  FROM p)
SELECT line_id, CASE WHEN reason IS NULL THEN car END AS car_id, CASE WHEN reason IS NULL THEN speed END AS speed,
       CASE WHEN reason IS NULL THEN dist END AS distance,
       CASE WHEN reason IS NULL THEN make_timestamp(ms * 1000) END AS ts, reason AS reject_reason
FROM r
"""
