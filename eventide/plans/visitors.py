"""Whole-log visitor jobs over the behaviour log: a clean copy by day, the purchase funnel
per category, and daily retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.plans.inputs import load
from eventide.plans.traffic import with_category_names
from eventide.session import scratch_path

BEHAVIORS = ["pv", "cart", "fav", "buy"]


def clean_behavior(log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Clean events and rejected rows of a behaviour log.

    Behaviours lose outer white space and case. Rows equal in all but their arrival are
    one event, named by its first arrival, with the number of ``copies``. Rejected rows
    stay as they came, with a ``reason``.
    """
    kind = F.lower(F.btrim("behavior", F.lit(" \t\n\r")))
    reason = (
        F.when(F.col("user_id").isNull(), "missing user")
        .when(F.col("item_id").isNull(), "missing item")
        .when(kind.isNull() | ~kind.isin(BEHAVIORS), "unknown behaviour")
    )
    judged = log.withColumn("reason", reason)
    events = (
        judged.where(F.col("reason").isNull())
        .groupBy("user_id", "item_id", "category_id", kind.alias("behavior"), "ts")
        .agg(F.min("arrival_id").alias("arrival_id"), F.count(F.lit(1)).alias("copies"))
    )
    clean = events.select("arrival_id", "user_id", "item_id", "category_id", "behavior", "ts", "copies")
    return clean, judged.where(F.col("reason").isNotNull())


def behavior_log_cleaning(spark: SparkSession, base: str, output_path: str | None = None) -> DataFrame:
    """Write the clean log by UTC day to ``clean`` and rejected rows to ``quarantine``.

    Both are folders of ``output_path``, or of a new scratch folder; what a run before
    wrote there is replaced. Returns the clean log as written.
    """
    target = output_path or scratch_path(spark, "behavior-log")
    clean, rejected = clean_behavior(load(spark, base, "user_behavior"))
    rejected.write.mode("overwrite").parquet(f"{target}/quarantine")
    by_day = clean.withColumn("day", F.to_date("ts"))
    # Ranges of (day, arrival) give few files per day and split a busy day over tasks.
    by_day.repartitionByRange("day", "arrival_id").write.mode("overwrite").partitionBy("day").parquet(f"{target}/clean")
    return spark.read.schema(by_day.schema).parquet(f"{target}/clean").drop("day")


BEHAVIOR_LOG_CLEANING_SQL = """
WITH n AS (SELECT *, lower(trim(behavior, ' \t\n\r')) AS kind FROM user_behavior)
SELECT min(arrival_id) AS arrival_id, user_id, item_id, category_id, kind AS behavior, ts, count(*) AS copies
FROM n WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND kind IN ('pv', 'cart', 'fav', 'buy')
GROUP BY user_id, item_id, category_id, kind, ts
"""


def category_funnel(spark: SparkSession, base: str) -> DataFrame:
    """Users who viewed, then put something in the cart, then bought, per category name.

    Each step must not come before the first time of the step before it. Only a user's
    times of each kind are needed, and they are reduced step by step.
    """
    log = load(spark, base, "user_behavior").where(F.col("user_id").isNotNull() & F.col("behavior").isin("pv", "cart", "buy"))
    named = with_category_names(log, load(spark, base, "category_dim")).select("category_name", "user_id", "behavior", "ts")
    keys = ["category_name", "user_id"]
    viewed = named.where("behavior = 'pv'").groupBy(*keys).agg(F.min("ts").alias("viewed_at"))
    carted = (
        named.where("behavior = 'cart'").join(viewed, keys).where("ts >= viewed_at")
        .groupBy(*keys).agg(F.min("ts").alias("carted_at"))
    )
    last_buy = named.where("behavior = 'buy'").groupBy(*keys).agg(F.max("ts").alias("bought_at"))
    users = viewed.join(carted, keys, "left").join(last_buy, keys, "left")
    return users.groupBy("category_name").agg(
        F.count(F.lit(1)).alias("viewers"),
        F.count("carted_at").alias("carters"),
        F.count_if(F.col("bought_at") >= F.col("carted_at")).alias("buyers"),
    )


CATEGORY_FUNNEL_SQL = """
WITH named AS (
  SELECT CASE d.parent_category_id WHEN 1 THEN '服饰鞋包' WHEN 2 THEN '家装家饰' WHEN 3 THEN '家电'
           WHEN 4 THEN '美妆' WHEN 5 THEN '母婴' WHEN 6 THEN '3C数码' WHEN 7 THEN '运动户外'
           WHEN 8 THEN '食品' ELSE '其他' END AS category_name, b.user_id, b.behavior, b.ts
  FROM user_behavior b LEFT JOIN category_dim d ON b.category_id = d.sub_category_id
  WHERE b.user_id IS NOT NULL),
v AS (SELECT category_name, user_id, min(ts) AS t FROM named WHERE behavior = 'pv' GROUP BY 1, 2),
c AS (SELECT n.category_name, n.user_id, min(n.ts) AS t FROM named n JOIN v USING (category_name, user_id)
      WHERE n.behavior = 'cart' AND n.ts >= v.t GROUP BY 1, 2),
b AS (SELECT DISTINCT n.category_name, n.user_id FROM named n JOIN c USING (category_name, user_id)
      WHERE n.behavior = 'buy' AND n.ts >= c.t)
SELECT category_name, count(*) AS viewers,
       (SELECT count(*) FROM c WHERE c.category_name = v.category_name) AS carters,
       (SELECT count(*) FROM b WHERE b.category_name = v.category_name) AS buyers
FROM v GROUP BY category_name
"""


def visitor_retention(spark: SparkSession, base: str) -> DataFrame:
    """Of the visitors first seen on a day, how many have a row on each later day."""
    log = load(spark, base, "user_behavior").where(F.col("user_id").isNotNull())
    days = log.select("user_id", F.to_date("ts").alias("day")).distinct()
    cohort = F.min("day").over(Window.partitionBy("user_id"))  # over one row per day of the user
    visits = days.withColumn("cohort_day", cohort).groupBy(
        "cohort_day", F.date_diff("day", "cohort_day").alias("day_number")
    ).agg(F.count(F.lit(1)).alias("visitors"))
    size = F.max(F.when(F.col("day_number") == 0, F.col("visitors"))).over(Window.partitionBy("cohort_day"))
    return visits.withColumn("cohort_size", size).withColumn("retention", F.col("visitors") / F.col("cohort_size"))


VISITOR_RETENTION_SQL = """
WITH d AS (SELECT DISTINCT user_id, CAST(ts AS DATE) AS day FROM user_behavior WHERE user_id IS NOT NULL),
f AS (SELECT user_id, min(day) AS cohort_day FROM d GROUP BY 1),
s AS (SELECT cohort_day, count(*) AS cohort_size FROM f GROUP BY 1)
SELECT cohort_day, CAST(day - cohort_day AS INTEGER) AS day_number, count(*) AS visitors, cohort_size,
       count(*) / cohort_size AS retention
FROM d JOIN f USING (user_id) JOIN s USING (cohort_day) GROUP BY cohort_day, day_number, cohort_size
"""
