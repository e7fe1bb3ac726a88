"""Machine learning jobs on MLlib: rating factorisation, impression clustering, boosted
trees and logistic regression for clicks, click feature scaling and hashing, and quality
metrics of predictions.

Models are fitted on Spark; only model summaries (centres, means, deviations) reach the
driver. Click features: eight numeric fields standardised with the whole table's mean
and sample deviation, and nineteen fields hashed into 30,000 slots (``name=value`` for
categorical fields with value 1, the field name for numeric ones with the scaled value,
summed on collisions). The slot arrays use Spark SQL's Murmur3 hash; model vectors use
MLlib's ``FeatureHasher`` over the same fields and values, whose Murmur3 variant places
some names in other slots.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import FeatureHasher, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.operators.scan import Running, running
from eventide.plans.inputs import load
from eventide.plans.recommend import rating_split

NUMERIC = ["c14", "c15", "c16", "c17", "c18", "c19", "c20", "c21"]
CATEGORICAL = [
    "c1", "banner_pos", "site_category", "app_domain", "app_category", "device_type", "device_conn_type",
    "site_id", "site_domain", "device_id", "device_model",
]
SLOTS = 30_000
SPLIT_HOUR = "24032500"
SEED = 42


def _impressions(spark: SparkSession, base: str) -> DataFrame:
    return load(spark, base, "ad_impressions")


# ---------------------------------------------------------------------------
# Ratings
# ---------------------------------------------------------------------------


def dense_numbers(df: DataFrame, column: str, number: str, buckets: int = 4096) -> DataFrame:
    """(column, number): the distinct non-null values numbered 0, 1, 2, ... as integers.

    Values are numbered within hash buckets, each of which starts where the one before
    ends, so no task orders them all. The same values always get the same numbers.
    """
    bucket = F.pmod(F.xxhash64(column), F.lit(buckets)).alias("bucket")
    values = df.where(F.col(column).isNotNull()).select(column, bucket).distinct()
    sizes = values.groupBy("bucket").agg(F.count(F.lit(1)).alias("size"))
    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("bucket", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("start"))
    place = F.row_number().over(Window.partitionBy("bucket").orderBy(column))
    # One row per bucket: a fixed bound.
    return values.withColumn("place", place).join(F.broadcast(starts), "bucket").select(
        column, (F.col("start") + F.col("place") - 1).cast("int").alias(number)
    )


def als_predictions(ratings: DataFrame) -> DataFrame:
    """Explicit ALS (rank 10, 10 iterations, regularisation 0.1) fitted on the train
    side of the stable split, predicting test rows whose user and product were seen.

    The factorisation needs 32-bit ids, so users and products are numbered first."""
    r = rating_split(ratings.where(F.col("score").isNotNull()))
    r = r.join(dense_numbers(r, "user_id", "u"), "user_id").join(dense_numbers(r, "product_id", "p"), "product_id")
    train, test = r.where(F.col("split") == "train"), r.where(F.col("split") == "test")
    als = ALS(
        rank=10, maxIter=10, regParam=0.1, userCol="u", itemCol="p", ratingCol="score",
        coldStartStrategy="drop", seed=SEED, nonnegative=False,
    )
    model = als.fit(train)
    pred = model.transform(test)
    return pred.where(~F.isnan("prediction")).select(
        "user_id", "product_id", "rated_at", "score", F.col("prediction").cast("double")
    )


def als_rating_prediction(spark: SparkSession, base: str) -> DataFrame:
    """ALS predictions on the 20% hold-out of the ratings."""
    return als_predictions(load(spark, base, "ratings"))


# ---------------------------------------------------------------------------
# Clustering and boosted trees
# ---------------------------------------------------------------------------


def kmeans_clusters(df: DataFrame, cols: list[str], k: int = 3, max_iter: int = 100) -> DataFrame:
    """k-means on unscaled numeric columns; each row's cluster and its Euclidean distance
    to the cluster's centre (the mean of the cluster's members)."""
    kept = df.where(F.greatest(*[F.col(c).isNull() for c in cols]) == F.lit(False))
    vec = VectorAssembler(inputCols=cols, outputCol="features").transform(
        kept.select("impression_id", *[F.col(c).cast("double").alias(c) for c in cols])
    )
    model = KMeans(k=k, maxIter=max_iter, seed=SEED, featuresCol="features", predictionCol="cluster").fit(vec)
    assigned = model.transform(vec).select("impression_id", *cols, F.col("cluster").cast("int"))
    centres = assigned.groupBy("cluster").agg(*[F.avg(c).alias(f"m_{c}") for c in cols])
    joined = assigned.join(F.broadcast(centres), "cluster")
    dist = F.sqrt(sum((F.col(c) - F.col(f"m_{c}")) ** 2 for c in cols))
    return joined.select("impression_id", "cluster", dist.alias("distance"))


def impression_kmeans(spark: SparkSession, base: str) -> DataFrame:
    """Impressions in three clusters on c14, c17, c19, c21."""
    return kmeans_clusters(_impressions(spark, base), ["c14", "c17", "c19", "c21"])


def gbdt_clicks(df: DataFrame, trees: int = 20) -> DataFrame:
    """Boosted trees on four numeric and four categorical fields; train before the
    split hour, score the rest."""
    numeric = ["c14", "c17", "c19", "c21"]
    cats = ["site_category", "app_category", "device_type", "device_conn_type"]
    d = df.select(
        "impression_id", "click", "dt",
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in numeric],
        *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in cats],
    )
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in cats]
    assembler = VectorAssembler(inputCols=numeric + [f"{c}_ix" for c in cats], outputCol="features")
    train, test = d.where(F.col("dt") < SPLIT_HOUR), d.where(F.col("dt") >= SPLIT_HOUR)
    # Categorical features need a bin per category (plus one for unseen values).
    levels = train.agg(*[F.count_distinct(c).alias(c) for c in cats]).first()
    bins = max(64, max(levels) + 2)
    gbt = GBTClassifier(labelCol="click", featuresCol="features", maxIter=trees, maxBins=bins, seed=SEED)
    model = Pipeline(stages=[*indexers, assembler, gbt]).fit(train)
    return _scored(model.transform(test))


def _scored(pred: DataFrame) -> DataFrame:
    p = vector_to_array("probability")[1]
    return pred.select(
        "impression_id", "click", p.alias("probability"), (p >= 0.5).cast("int").alias("prediction")
    )


def gbdt_click_classifier(spark: SparkSession, base: str) -> DataFrame:
    """Click probability from 20 boosted trees for impressions after the split hour."""
    return gbdt_clicks(_impressions(spark, base))


# ---------------------------------------------------------------------------
# Click features
# ---------------------------------------------------------------------------


@dataclass
class ClickFeatures:
    """Fitted click features: per numeric field its mean and sample deviation. Applied
    unchanged to later data (batch or stream); saved and loaded as JSON."""

    means: dict[str, float] = field(default_factory=dict)
    stds: dict[str, float] = field(default_factory=dict)

    @classmethod
    def fit(cls, df: DataFrame) -> ClickFeatures:
        row = df.agg(
            *[F.avg(F.col(c).cast("double")).alias(f"m_{c}") for c in NUMERIC],
            *[F.stddev_samp(F.col(c).cast("double")).alias(f"s_{c}") for c in NUMERIC],
        ).first()
        return cls({c: row[f"m_{c}"] for c in NUMERIC}, {c: row[f"s_{c}"] for c in NUMERIC})

    def to_json(self) -> str:
        return json.dumps({"means": self.means, "stds": self.stds})

    @classmethod
    def from_json(cls, text: str) -> ClickFeatures:
        d = json.loads(text)
        return cls(d["means"], d["stds"])

    def scaled(self, c: str) -> Column:
        m, s = self.means.get(c), self.stds.get(c)
        v = F.col(c).cast("double")
        if m is None or not s:
            return F.when(v.isNotNull(), F.lit(0.0))
        return (v - F.lit(m)) / F.lit(s)

    def with_scaled(self, df: DataFrame) -> DataFrame:
        return df.withColumns({f"{c}_scaled": self.scaled(c) for c in NUMERIC})

    def slots(self) -> Column:
        """Sorted, collision-summed (slot, value) entries of the hashed features."""
        entries = [
            F.when(
                F.col(c).isNotNull(),
                F.struct(
                    F.pmod(F.hash(F.concat(F.lit(f"{c}="), F.col(c).cast("string"))), F.lit(SLOTS)).alias("i"),
                    F.lit(1.0).alias("v"),
                ),
            )
            for c in CATEGORICAL
        ] + [
            F.when(
                F.col(f"{c}_scaled").isNotNull(),
                F.struct(F.pmod(F.hash(F.lit(c)), F.lit(SLOTS)).alias("i"), F.col(f"{c}_scaled").alias("v")),
            )
            for c in NUMERIC
        ]
        present = F.array_sort(F.filter(F.array(*entries), lambda e: e.isNotNull()))
        empty = F.array().cast("array<struct<i:int,v:double>>")

        def merge(acc: Column, x: Column) -> Column:
            last = F.element_at(acc, -1)
            same = (F.size(acc) > 0) & (last["i"] == x["i"])
            summed = F.struct(x["i"].alias("i"), (last["v"] + x["v"]).alias("v"))
            return F.when(same, F.concat(F.slice(acc, 1, F.size(acc) - 1), F.array(summed))).otherwise(
                F.concat(acc, F.array(x))
            )

        return F.aggregate(present, empty, merge)

    def hasher(self) -> FeatureHasher:
        """MLlib's hasher over the same fields, for model vectors."""
        return FeatureHasher(
            inputCols=CATEGORICAL + [f"{c}_scaled" for c in NUMERIC],
            categoricalCols=["banner_pos"],
            outputCol="features",
            numFeatures=SLOTS,
        )

    def vectors(self, df: DataFrame) -> DataFrame:
        """Adds the hashed sparse feature vector (numeric fields under their own names)."""
        d = self.with_scaled(df)
        renamed = d.select(
            *[c for c in d.columns if not c.endswith("_scaled") and c not in NUMERIC],
            *[F.col(f"{c}_scaled").alias(c) for c in NUMERIC],
        )
        hasher = FeatureHasher(
            inputCols=CATEGORICAL + NUMERIC, categoricalCols=["banner_pos"], outputCol="features", numFeatures=SLOTS
        )
        return hasher.transform(renamed)


def click_feature_scaling(spark: SparkSession, base: str) -> DataFrame:
    """Standardised numeric fields and hashed feature slots of every impression."""
    imp = _impressions(spark, base)
    model = ClickFeatures.fit(imp)
    d = model.with_scaled(imp).withColumn("slots", model.slots())
    return d.select(
        "impression_id",
        *[f"{c}_scaled" for c in NUMERIC],
        F.col("slots.i").alias("slot_indices"),
        F.col("slots.v").alias("slot_values"),
    )


def logistic_clicks(df: DataFrame, max_iter: int = 10) -> DataFrame:
    """Logistic regression with intercept on the hashed click features; trained before
    the split hour and scoring the rest."""
    model = ClickFeatures.fit(df)
    v = model.vectors(df)
    train, test = v.where(F.col("dt") < SPLIT_HOUR), v.where(F.col("dt") >= SPLIT_HOUR)
    lr = LogisticRegression(
        labelCol="click", featuresCol="features", maxIter=max_iter, fitIntercept=True, regParam=0.01
    )
    return _scored(lr.fit(train).transform(test))


def click_logistic_regression(spark: SparkSession, base: str) -> DataFrame:
    """Batch logistic regression (the warm start of online learning)."""
    return logistic_clicks(_impressions(spark, base))


# ---------------------------------------------------------------------------
# Quality of predictions
# ---------------------------------------------------------------------------


def binary_metrics(scored: DataFrame, group: Column) -> DataFrame:
    """Rows, confusion counts, accuracy and AUC (ties counted half) per ``group``.

    AUC comes from rank sums over (group, probability) totals, so rows are reduced to
    one per distinct probability before any ordering, and the ordered pass is a block
    scan over probability bins.
    """
    g = scored.select(group.alias("g"), "probability", "click", "prediction")
    counts = g.groupBy("g").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when((F.col("prediction") == 1) & (F.col("click") == 1), 1)).alias("tp"),
        F.count(F.when((F.col("prediction") == 1) & (F.col("click") == 0), 1)).alias("fp"),
        F.count(F.when((F.col("prediction") == 0) & (F.col("click") == 0), 1)).alias("tn"),
        F.count(F.when((F.col("prediction") == 0) & (F.col("click") == 1), 1)).alias("fn"),
    )
    per_p = g.groupBy("g", "probability").agg(
        F.sum(F.when(F.col("click") == 1, 1).otherwise(0)).alias("pos"),
        F.sum(F.when(F.col("click") == 0, 1).otherwise(0)).alias("neg"),
    )
    # Negatives below each probability: a block scan over probability bins, so a day with
    # very many distinct scores is not sorted in one task.
    bins = F.floor(F.col("probability") * F.lit(1 << 20)).cast("long")
    per_p = running(per_p, ["g"], ["probability"], bins, [Running("neg_below", "sum", F.col("neg"), inclusive=False)])
    per_p = per_p.withColumn("neg_below", F.coalesce(F.col("neg_below"), F.lit(0)))
    auc = per_p.groupBy("g").agg(
        F.sum(F.col("pos") * (F.col("neg_below") + F.col("neg") * 0.5)).alias("u"),
        F.sum("pos").alias("P"),
        F.sum("neg").alias("N"),
    ).select("g", F.when((F.col("P") > 0) & (F.col("N") > 0), F.col("u") / (F.col("P") * F.col("N"))).alias("auc"))
    return counts.join(auc, "g").withColumn(
        "accuracy", (F.col("tp") + F.col("tn")) / F.col("rows")
    )


def scored_metrics_by_day(scored: DataFrame) -> DataFrame:
    """Metrics per scoring day and cumulatively over all days up to each day."""
    day = F.substring("dt", 1, 6)
    daily = binary_metrics(scored, day).withColumn("scope", F.lit("day"))
    days = scored.select(day.alias("d")).distinct()
    # Each row counts for its own day and every later day: at most the days of the data.
    cum_rows = scored.withColumn("rd", day).join(F.broadcast(days), F.col("d") >= F.col("rd"))
    cumulative = binary_metrics(cum_rows, F.col("d")).withColumn("scope", F.lit("cumulative"))
    cols = ["scope", F.col("g").alias("day"), "rows", "tp", "fp", "tn", "fn", "accuracy", "auc"]
    return daily.select(*cols).unionByName(cumulative.select(*cols))
