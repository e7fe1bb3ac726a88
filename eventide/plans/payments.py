"""Payment windows, routing and metrics over ``transactions``.

Money is summed as exact decimals. Redelivered payments count each time they arrive,
as a stream processor without deduplication would count them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from eventide.operators.windows import MICROS, floor_time, plus_micros
from eventide.plans.inputs import load
from eventide.sources.sinks import staged

SECOND = MICROS
HOUR = 3600 * MICROS
DAY = 24 * HOUR


def _tx(spark: SparkSession, base: str) -> DataFrame:
    return load(spark, base, "transactions")


def payee_tumbling_sums(spark: SparkSession, base: str) -> DataFrame:
    """Amount paid per payee per 5 s event-time window, with bounds and row time."""
    tx = _tx(spark, base).where(F.col("payment_amount").isNotNull())
    return (
        tx.groupBy("payee_id", floor_time("event_time", 5 * SECOND).alias("window_start"))
        .agg(F.sum("payment_amount").alias("total"), F.count(F.lit(1)).alias("payments"))
        .select(
            "payee_id",
            "window_start",
            plus_micros("window_start", 5 * SECOND).alias("window_end"),
            plus_micros("window_start", 5 * SECOND - 1000).alias("window_rowtime"),
            F.col("total").cast("decimal(28,2)").alias("total"),
            "payments",
        )
    )


PAYEE_TUMBLING_SUMS_SQL = """
SELECT payee_id, to_timestamp(floor(epoch_ms(event_time) / 5000) * 5) AS window_start,
       to_timestamp(floor(epoch_ms(event_time) / 5000) * 5 + 5) AS window_end,
       to_timestamp(floor(epoch_ms(event_time) / 5000) * 5 + 5) - INTERVAL 1 MILLISECOND AS window_rowtime,
       CAST(sum(payment_amount) AS DECIMAL(28,2)) AS total, count(*) AS payments
FROM transactions WHERE payment_amount IS NOT NULL
GROUP BY 1, 2, 3, 4
"""


def sliding_beneficiary_sums(spark: SparkSession, base: str) -> DataFrame:
    """Amount received per beneficiary over 1-day windows sliding by 1 hour.

    Payments are first summed per (beneficiary, hour); only those partial sums are
    copied into the 24 windows covering each hour, so the expansion never multiplies
    raw rows, and the hot beneficiary is combined map-side before any shuffle.
    """
    tx = _tx(spark, base).where(F.col("payment_amount").isNotNull())
    hour = F.floor(F.unix_micros("event_time") / F.lit(HOUR)).cast("long")
    hourly = tx.groupBy("beneficiary_id", hour.alias("h")).agg(
        F.sum("payment_amount").alias("t"), F.count(F.lit(1)).alias("n")
    )
    expanded = hourly.select(
        "beneficiary_id", "t", "n", "h", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("k")
    ).withColumn("w", F.col("h") - F.col("k"))
    return expanded.groupBy("beneficiary_id", "w").agg(
        F.sum("t").cast("decimal(28,2)").alias("total"), F.sum("n").cast("long").alias("payments")
    ).select(
        "beneficiary_id",
        F.timestamp_micros(F.col("w") * F.lit(HOUR)).alias("window_start"),
        F.timestamp_micros(F.col("w") * F.lit(HOUR) + F.lit(DAY)).alias("window_end"),
        "total",
        "payments",
    )


SLIDING_BENEFICIARY_SUMS_SQL = """
WITH h AS (SELECT beneficiary_id, payment_amount, CAST(floor(epoch_ms(event_time) / 3600000) AS BIGINT) AS h
           FROM transactions WHERE payment_amount IS NOT NULL)
SELECT beneficiary_id, to_timestamp((h - k) * 3600) AS window_start, to_timestamp((h - k) * 3600 + 86400) AS window_end,
       CAST(sum(payment_amount) AS DECIMAL(28,2)) AS total, count(*) AS payments
FROM h, range(0, 24) t(k)
GROUP BY 1, 2, 3
"""


def global_payment_totals(spark: SparkSession, base: str) -> DataFrame:
    """Total and largest payment across all accounts per 2 s window."""
    tx = _tx(spark, base).where(F.col("payment_amount").isNotNull())
    return tx.groupBy(floor_time("event_time", 2 * SECOND).alias("window_start")).agg(
        F.sum("payment_amount").cast("decimal(28,2)").alias("total"), F.max("payment_amount").alias("largest")
    )


GLOBAL_PAYMENT_TOTALS_SQL = """
SELECT to_timestamp(floor(epoch_ms(event_time) / 2000) * 2) AS window_start,
       CAST(sum(payment_amount) AS DECIMAL(28,2)) AS total, max(payment_amount) AS largest
FROM transactions WHERE payment_amount IS NOT NULL GROUP BY 1
"""


def stamp_ingestion(df: DataFrame, col: str = "ingestion_ts") -> DataFrame:
    """Stamps the arrival time on records that carry none (the query's processing time)."""
    if col in df.columns:
        return df.withColumn(col, F.coalesce(F.col(col), F.current_timestamp()))
    return df.withColumn(col, F.current_timestamp())


def payee_daily_ingest_sums(spark: SparkSession, base: str) -> DataFrame:
    """Amount paid per payee per UTC day of arrival time."""
    tx = stamp_ingestion(_tx(spark, base)).where(F.col("payment_amount").isNotNull())
    return tx.groupBy("payee_id", floor_time("ingestion_ts", DAY).alias("day_start")).agg(
        F.sum("payment_amount").cast("decimal(28,2)").alias("total")
    )


PAYEE_DAILY_INGEST_SUMS_SQL = """
SELECT payee_id, to_timestamp(floor(epoch_ms(ingestion_ts) / 86400000) * 86400) AS day_start,
       CAST(sum(payment_amount) AS DECIMAL(28,2)) AS total
FROM transactions WHERE payment_amount IS NOT NULL GROUP BY 1, 2
"""


def route_payments(tx: DataFrame, selected: Sequence[str] = ("odd", "CSH")) -> DataFrame:
    """Tags each payment with its routes (parity, then type) and keeps those on a
    selected route."""
    parity = F.when(F.col("transaction_id") % 2 == 0, F.lit("even")).otherwise(F.lit("odd"))
    kind = F.coalesce(F.col("payment_type"), F.lit("unknown"))
    chosen = F.array(*[F.lit(s) for s in selected])
    return tx.select("transaction_id", F.array(parity, kind).alias("routes")).where(
        F.arrays_overlap("routes", chosen)
    )


def payment_routes(spark: SparkSession, base: str) -> DataFrame:
    """Payments on the 'odd' or 'CSH' routes, with all their route names."""
    return route_payments(_tx(spark, base))


PAYMENT_ROUTES_SQL = """
WITH r AS (SELECT transaction_id,
                  [CASE WHEN transaction_id % 2 = 0 THEN 'even' ELSE 'odd' END,
                   coalesce(payment_type, 'unknown')] AS routes
           FROM transactions)
SELECT * FROM r WHERE list_has_any(routes, ['odd', 'CSH'])
"""


def filtered_payment_union(spark: SparkSession, base: str) -> DataFrame:
    """Bag union of large card payments and tiny cash payments."""
    tx = _tx(spark, base).select("transaction_id", "payment_type", "payment_amount")
    big_card = tx.where((F.col("payment_type") == "CRD") & (F.col("payment_amount") > 2000))
    tiny_cash = tx.where((F.col("payment_type") == "CSH") & (F.col("payment_amount") < 2))
    return big_card.unionByName(tiny_cash)


FILTERED_PAYMENT_UNION_SQL = """
SELECT transaction_id, payment_type, payment_amount FROM transactions
WHERE payment_type = 'CRD' AND payment_amount > 2000
UNION ALL
SELECT transaction_id, payment_type, payment_amount FROM transactions
WHERE payment_type = 'CSH' AND payment_amount < 2
"""


def account_triangles(pairs: DataFrame) -> DataFrame:
    """(span, x, y, z): every three accounts that all dealt with each other in a time span.

    ``pairs`` holds (span, a, b) with a < b, once each. A pair points from the account with
    fewer partners to the one with more, so that hubs start few of the paths to be closed.
    """
    ends = pairs.select("span", F.explode(F.array("a", "b")).alias("account"))
    partners = ends.groupBy("span", "account").agg(F.count(F.lit(1)).alias("n"))
    of_a = partners.select("span", F.col("account").alias("a"), F.struct("n", "account").alias("rank_a"))
    of_b = partners.select("span", F.col("account").alias("b"), F.struct("n", "account").alias("rank_b"))
    ranked = pairs.join(of_a, ["span", "a"]).join(of_b, ["span", "b"])
    first, last = F.least("rank_a", "rank_b")["account"], F.greatest("rank_a", "rank_b")["account"]
    pointed = ranked.select("span", first.alias("x"), last.alias("a"))
    paths = pointed.join(pointed.withColumnRenamed("a", "b"), ["span", "x"]).where("a < b")
    return paths.join(pairs, ["span", "a", "b"]).select("span", "x", F.col("a").alias("y"), F.col("b").alias("z"))


def payment_circles(tx: DataFrame, within_micros: int = DAY) -> DataFrame:
    """Money sent from A to B, on to C and back to A, in this order and within the time.

    Spans are two periods long and overlap, so each circle lies in the span in which it
    starts. Accounts in a circle are found first, and only their payments are joined.
    """
    period = F.floor(F.unix_micros("at") / F.lit(within_micros)).cast("long")
    paid = tx.where("payee_id != beneficiary_id").dropDuplicates(["transaction_id"]).select(
        F.col("transaction_id").alias("id"), F.col("payee_id").alias("source"),
        F.col("beneficiary_id").alias("target"), F.col("event_time").alias("at"),
    )
    paid = staged(paid.withColumn("period", period), "payments").withColumn(
        "span", F.explode(F.array(F.col("period") - 1, F.col("period")))
    )
    pairs = paid.select("span", F.least("source", "target").alias("a"), F.greatest("source", "target").alias("b")).distinct()
    orders = [("x", "y", "z"), ("y", "z", "x"), ("z", "x", "y"), ("x", "z", "y"), ("z", "y", "x"), ("y", "x", "z")]
    ways = F.array(*[F.struct(*[F.col(c).alias(f"account_{n}") for c, n in zip(way, "abc")]) for way in orders])
    circles = account_triangles(pairs).select("span", F.inline(ways))

    def leg(source: str, target: str, name: str, at: str) -> DataFrame:
        return paid.select(
            "span", F.col("source").alias(source), F.col("target").alias(target), F.col("id").alias(name),
            F.col("at").alias(at), F.col("period").alias(f"{name}_period"),
        )

    first = leg("account_a", "account_b", "first_id", "started_at").where("first_id_period = span")
    second = leg("account_b", "account_c", "second_id", "passed_at")
    third = leg("account_c", "account_a", "third_id", "ended_at")
    begun = circles.join(first, ["span", "account_a", "account_b"]).join(second, ["span", "account_b", "account_c"])
    closed = begun.where("started_at < passed_at").join(third, ["span", "account_c", "account_a"])
    took = F.unix_micros("ended_at") - F.unix_micros("started_at")
    return closed.where((F.col("passed_at") < F.col("ended_at")) & (took <= within_micros)).select(
        "first_id", "second_id", "third_id", "account_a", "account_b", "account_c", "started_at", "ended_at"
    )


def circular_payments(spark: SparkSession, base: str) -> DataFrame:
    """Money that returns to its sender through two other accounts within a day."""
    return payment_circles(_tx(spark, base))


CIRCULAR_PAYMENTS_SQL = """
WITH p AS (SELECT DISTINCT transaction_id AS id, payee_id AS s, beneficiary_id AS t, event_time AS at FROM transactions)
SELECT a.id AS first_id, b.id AS second_id, c.id AS third_id, a.s AS account_a, b.s AS account_b, c.s AS account_c,
       a.at AS started_at, c.at AS ended_at
FROM p a JOIN p b ON a.t = b.s AND a.at < b.at JOIN p c ON b.t = c.s AND c.t = a.s AND b.at < c.at
WHERE a.s <> a.t AND b.s <> b.t AND c.s <> c.t AND c.at <= a.at + INTERVAL 24 HOUR
"""


def pass_through_with_mean(tx: DataFrame, sink_format: str = "noop", path: str | None = None) -> dict:
    """Writes payments through unchanged while an observation gathers the row count, the
    count of amounts and their mean in the same pass; returns the metric."""
    obs = Observation("payment_amount_mean")
    observed = tx.observe(
        obs,
        F.count(F.lit(1)).alias("rows"),
        F.count("payment_amount").alias("amounts"),
        F.avg(F.col("payment_amount").cast("double")).alias("mean_amount"),
    )
    writer = observed.write.format(sink_format).mode("overwrite")
    writer.save(path) if path else writer.save()
    return obs.get


def payment_amount_mean(spark: SparkSession, base: str) -> DataFrame:
    """The metric gathered alongside the pass-through: rows, amounts, mean amount.

    The observed pass runs in a sibling session (same cluster and data): a session that
    has used observations cannot later ship MLlib training summaries to tasks.
    """
    m = pass_through_with_mean(_tx(spark.newSession(), base))
    return spark.createDataFrame(
        [(m["rows"], m["amounts"], m["mean_amount"])], "rows BIGINT, amounts BIGINT, mean_amount DOUBLE"
    )


PAYMENT_AMOUNT_MEAN_SQL = """
SELECT count(*) AS rows, count(payment_amount) AS amounts, avg(CAST(payment_amount AS DOUBLE)) AS mean_amount
FROM transactions
"""
