"""Order and payment actions (``order_actions``): window and interval joins, order
counts, and the order-then-pay pattern with its timeouts.

Only exact ``behave`` values take part: ``'order'`` and ``'pay'``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.joins import interval_join, window_join
from eventide.operators.windows import MICROS, floor_time, plus_micros
from eventide.plans.inputs import load
from eventide.sources.files import parse_json

SECOND = MICROS
HOUR = 3600 * MICROS


def _actions(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    a = load(spark, base, "order_actions")
    return a.where(F.col("behave") == "order"), a.where(F.col("behave") == "pay")


def same_window_order_payments(spark: SparkSession, base: str) -> DataFrame:
    """Orders joined to payments of the same order id in the same 2 s window."""
    orders, pays = _actions(spark, base)
    j = window_join(orders, pays, "order_id", "ts", 2 * SECOND)
    return j.select(
        "window_start",
        F.col("l_order_id").alias("order_id"),
        F.col("l_action_id").alias("order_action_id"),
        F.col("r_action_id").alias("pay_action_id"),
    )


SAME_WINDOW_ORDER_PAYMENTS_SQL = """
WITH o AS (SELECT *, floor(epoch_ms(ts) / 2000) AS w FROM order_actions WHERE behave = 'order'),
     p AS (SELECT *, floor(epoch_ms(ts) / 2000) AS w FROM order_actions WHERE behave = 'pay')
SELECT to_timestamp(o.w * 2) AS window_start, o.order_id, o.action_id AS order_action_id, p.action_id AS pay_action_id
FROM o JOIN p ON o.order_id = p.order_id AND o.w = p.w
"""


def order_payment_interval_join(spark: SparkSession, base: str) -> DataFrame:
    """Orders joined to payments of the same order id within 10 s after, both ends in."""
    orders, pays = _actions(spark, base)
    j = interval_join(orders, pays, "order_id", "ts", 0, 10 * SECOND)
    return j.select(
        F.col("l_order_id").alias("order_id"),
        F.col("l_action_id").alias("order_action_id"),
        F.col("r_action_id").alias("pay_action_id"),
        F.col("l_ts").alias("order_ts"),
        F.col("r_ts").alias("pay_ts"),
    )


ORDER_PAYMENT_INTERVAL_JOIN_SQL = """
WITH o AS (SELECT * FROM order_actions WHERE behave = 'order'),
     p AS (SELECT * FROM order_actions WHERE behave = 'pay')
SELECT o.order_id, o.action_id AS order_action_id, p.action_id AS pay_action_id, o.ts AS order_ts, p.ts AS pay_ts
FROM o JOIN p ON o.order_id = p.order_id AND p.ts >= o.ts AND p.ts <= o.ts + INTERVAL 10 SECOND
"""


def hourly_order_counts(spark: SparkSession, base: str) -> DataFrame:
    """Orders per user per hour window, stamped with the window's last millisecond."""
    orders, _ = _actions(spark, base)
    return orders.where(F.col("user_id").isNotNull()).groupBy(
        "user_id", plus_micros(floor_time("ts", HOUR), HOUR - 1000).alias("window_last_ms")
    ).agg(F.count(F.lit(1)).alias("orders"))


HOURLY_ORDER_COUNTS_SQL = """
SELECT user_id, to_timestamp(floor(epoch_ms(ts) / 3600000) * 3600 + 3600) - INTERVAL 1 MILLISECOND AS window_last_ms,
       count(*) AS orders
FROM order_actions WHERE behave = 'order' AND user_id IS NOT NULL GROUP BY 1, 2
"""


def order_then_pay(orders: DataFrame, pays: DataFrame, within_micros: int = 3 * SECOND) -> DataFrame:
    """All (order, payment) pairs of one user with ``0 <= pay.ts - order.ts < within``;
    at equal times the payment must arrive later. The order id is not compared."""
    o = orders.where(F.col("user_id").isNotNull())
    p = pays.where(F.col("user_id").isNotNull())
    j = interval_join(o, p, "user_id", "ts", 0, within_micros)
    j = j.where(
        (F.unix_micros("r_ts") - F.unix_micros("l_ts") < F.lit(within_micros))
        & ((F.col("r_ts") > F.col("l_ts")) | (F.col("r_action_id") > F.col("l_action_id")))
    )
    return j.select(
        F.col("l_user_id").alias("user_id"),
        F.col("l_action_id").alias("order_action_id"),
        F.col("r_action_id").alias("pay_action_id"),
        F.col("l_order_id").alias("order_id"),
        F.col("r_order_id").alias("pay_order_id"),
        F.col("l_ts").alias("order_ts"),
        F.col("r_ts").alias("pay_ts"),
    )


def order_pay_matches(spark: SparkSession, base: str) -> DataFrame:
    """Every order followed by a payment of the same user within 3 s."""
    return order_then_pay(*_actions(spark, base))


ORDER_PAY_MATCHES_SQL = """
WITH o AS (SELECT * FROM order_actions WHERE behave = 'order' AND user_id IS NOT NULL),
     p AS (SELECT * FROM order_actions WHERE behave = 'pay' AND user_id IS NOT NULL)
SELECT o.user_id, o.action_id AS order_action_id, p.action_id AS pay_action_id, o.order_id,
       p.order_id AS pay_order_id, o.ts AS order_ts, p.ts AS pay_ts
FROM o JOIN p ON o.user_id = p.user_id AND p.ts >= o.ts AND p.ts < o.ts + INTERVAL 3 SECOND
 AND (p.ts > o.ts OR p.action_id > o.action_id)
"""


def order_pay_first_matches(spark: SparkSession, base: str) -> DataFrame:
    """For each order, only its first matching payment (smallest time, then id)."""
    m = order_then_pay(*_actions(spark, base))
    first = m.groupBy("order_action_id").agg(
        F.min_by(F.struct(*[c for c in m.columns if c != "order_action_id"]), F.struct("pay_ts", "pay_action_id")).alias("f")
    )
    return first.select(
        "f.user_id", "order_action_id", "f.pay_action_id", "f.order_id", "f.pay_order_id", "f.order_ts", "f.pay_ts"
    )


ORDER_PAY_FIRST_MATCHES_SQL = """
WITH o AS (SELECT * FROM order_actions WHERE behave = 'order' AND user_id IS NOT NULL),
     p AS (SELECT * FROM order_actions WHERE behave = 'pay' AND user_id IS NOT NULL),
     m AS (
SELECT o.user_id, o.action_id AS order_action_id, p.action_id AS pay_action_id, o.order_id,
       p.order_id AS pay_order_id, o.ts AS order_ts, p.ts AS pay_ts,
       row_number() OVER (PARTITION BY o.action_id ORDER BY p.ts, p.action_id) AS rn
FROM o JOIN p ON o.user_id = p.user_id AND p.ts >= o.ts AND p.ts < o.ts + INTERVAL 3 SECOND
 AND (p.ts > o.ts OR p.action_id > o.action_id))
SELECT user_id, order_action_id, pay_action_id, order_id, pay_order_id, order_ts, pay_ts FROM m WHERE rn = 1
"""


def order_pay_timeouts(spark: SparkSession, base: str) -> DataFrame:
    """Orders with no matching payment within 3 s, with their deadline (side output)."""
    orders, pays = _actions(spark, base)
    matched = order_then_pay(orders, pays).select(F.col("order_action_id").alias("action_id")).distinct()
    o = orders.where(F.col("user_id").isNotNull())
    return o.join(matched, "action_id", "left_anti").select(
        "user_id",
        F.col("action_id").alias("order_action_id"),
        "order_id",
        F.col("ts").alias("order_ts"),
        plus_micros("ts", 3 * SECOND).alias("deadline"),
    )


ORDER_PAY_TIMEOUTS_SQL = """
WITH o AS (SELECT * FROM order_actions WHERE behave = 'order' AND user_id IS NOT NULL),
     p AS (SELECT * FROM order_actions WHERE behave = 'pay' AND user_id IS NOT NULL)
SELECT o.user_id, o.action_id AS order_action_id, o.order_id, o.ts AS order_ts, o.ts + INTERVAL 3 SECOND AS deadline
FROM o WHERE NOT EXISTS (
  SELECT 1 FROM p WHERE o.user_id = p.user_id AND p.ts >= o.ts AND p.ts < o.ts + INTERVAL 3 SECOND
   AND (p.ts > o.ts OR p.action_id > o.action_id))
"""


def order_settlement(spark: SparkSession, base: str) -> DataFrame:
    """Every order id with its orders and payments over the whole log, and whether it is
    paid, unpaid, paid more than once, or paid without an order."""
    ordered, paid = F.col("behave") == "order", F.col("behave") == "pay"
    per_id = load(spark, base, "order_actions").where(ordered | paid).groupBy("order_id").agg(
        F.count_if(ordered).alias("orders"),
        F.count_if(paid).alias("payments"),
        F.min(F.when(ordered, F.col("ts"))).alias("first_order_ts"),
        F.min(F.when(paid, F.col("ts"))).alias("first_pay_ts"),
    )
    status = (
        F.when(F.col("orders") == 0, "no_order")
        .when(F.col("payments") == 0, "unpaid")
        .when(F.col("payments") == 1, "paid")
        .otherwise("overpaid")
    )
    return per_id.withColumn("status", status)


ORDER_SETTLEMENT_SQL = """
WITH c AS (
  SELECT order_id, count(*) FILTER (behave = 'order') AS orders, count(*) FILTER (behave = 'pay') AS payments,
         min(ts) FILTER (behave = 'order') AS first_order_ts, min(ts) FILTER (behave = 'pay') AS first_pay_ts
  FROM order_actions WHERE behave IN ('order', 'pay') GROUP BY 1)
SELECT *, CASE WHEN orders = 0 THEN 'no_order' WHEN payments = 0 THEN 'unpaid' WHEN payments = 1 THEN 'paid'
               ELSE 'overpaid' END AS status
FROM c
"""

# Layout of a nested order message: an order with one nullable item holding a nullable link.
NESTED_ORDER_SCHEMA = (
    "transaction_id STRING, order_time TIMESTAMP, "
    "order_items STRUCT<order_item_id: STRING, price: DECIMAL(18,2), "
    "item_link_ids: STRUCT<link_id: STRING, price: DECIMAL(18,2)>>"
)


def flatten_nested_orders(raw_json: DataFrame, col: str = "value") -> DataFrame:
    """Parses nested order messages and flattens them; nested nulls stay null.

    Messages that do not parse or miss a required field (transaction id, order time) carry a
    reason and their text.
    """
    return parse_json(raw_json, NESTED_ORDER_SCHEMA, col, required=["transaction_id", "order_time"]).select(
        "transaction_id",
        "order_time",
        F.col("order_items.order_item_id").alias("order_item_id"),
        F.col("order_items.price").alias("item_price"),
        F.col("order_items.item_link_ids.link_id").alias("link_id"),
        F.col("order_items.item_link_ids.price").alias("link_price"),
        "reject_reason",
        "rejected_text",
    )
