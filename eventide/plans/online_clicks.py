"""Online click learning: a batch warm start, a new model after every hour, and scores from
the newest earlier model.

Impressions before the stream's first hour fit the scaling of the features and a logistic
regression, whose weights start the online model. The stream then updates it by
FTRL-Proximal in steps of a few impressions. One learner reads about a million impressions in
order of time; a longer stream is dealt over several learners that run side by side, and the
model of an hour is the mean of theirs. Every hour's model is written to a table. To score an
impression, its hour's rows meet the one model that they need.

A model has one weight per feature slot and one intercept, however long the stream is.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.plans.inputs import load
from eventide.plans.ml import SLOTS, ClickFeatures, binary_metrics, scored_metrics_by_day
from eventide.sources.sinks import staged

#: The stream's first hour; all before it is the batch part.
ONLINE_START_HOUR = "24030800"
FTRL_ALPHA, FTRL_BETA, FTRL_L1, FTRL_L2 = 0.1, 0.1, 0.01, 0.01
#: Version of the starting model; it sorts before every hour.
START = ""
#: Impressions per update, per learner, and scored by one task at once.
STEP, LEARNER_ROWS, SCORED_ROWS = 32, 1_000_000, 100_000
#: Slots of one row of the model table.
RUN = 512
SIZE = SLOTS + 1


@dataclass
class Features:
    """Sparse rows: entry ``i`` adds ``value[i] * weight[slot[i]]`` to the margin of ``row[i]``."""

    row: np.ndarray
    slot: np.ndarray
    value: np.ndarray
    rows: int

    @classmethod
    def of(cls, vectors: pa.Array) -> Features:
        """From a column of sparse model vectors; the last slot is the intercept."""
        slots, values = vectors.field("indices"), vectors.field("values")
        n, lengths = len(vectors), slots.value_lengths().to_numpy(zero_copy_only=False)
        return cls(
            np.concatenate((np.repeat(np.arange(n), lengths), np.arange(n))),
            np.concatenate((slots.flatten().to_numpy(), np.full(n, SLOTS))),
            np.concatenate((values.flatten().to_numpy(), np.ones(n))),
            n,
        )

    def probability(self, weights: np.ndarray) -> np.ndarray:
        margin = np.bincount(self.row, self.value * weights[self.slot], self.rows)
        return 1 / (1 + np.exp(-np.clip(margin, -35, 35)))


@dataclass
class Ftrl:
    """FTRL-Proximal state: per slot the adjusted gradient sum and the sum of squared gradients."""

    z: np.ndarray
    n: np.ndarray

    @staticmethod
    def pull(n: np.ndarray) -> np.ndarray:
        return (FTRL_BETA + np.sqrt(n)) / FTRL_ALPHA + FTRL_L2

    @classmethod
    def starting_at(cls, weights: np.ndarray, squares: np.ndarray) -> Ftrl:
        """The state whose weights are these, after gradients with these sums of squares."""
        return cls(-weights * cls.pull(squares) - np.sign(weights) * FTRL_L1, squares)

    def weights(self, slots: np.ndarray | slice = slice(None)) -> np.ndarray:
        z = self.z[slots]
        return np.where(np.abs(z) <= FTRL_L1, 0.0, -(z - np.sign(z) * FTRL_L1) / self.pull(self.n[slots]))

    def learn(self, features: Features, click: np.ndarray) -> np.ndarray:
        """One update from a few impressions; returns the slots that it touched."""
        slots, at = np.unique(features.slot, return_inverse=True)
        now = self.weights(slots)
        p = Features(features.row, at, features.value, features.rows).probability(now)
        slope = (p - click)[features.row] * features.value
        total, squares = np.bincount(at, slope), np.bincount(at, slope**2)
        before = self.n[slots]
        self.z[slots] += total - (np.sqrt(before + squares) - np.sqrt(before)) / FTRL_ALPHA * now
        self.n[slots] = before + squares
        return slots


def squared_gradients(weights: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Per slot, the squared gradients of labelled impressions summed up."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SIZE)
        for batch in batches:
            f = Features.of(batch["features"])
            slope = (f.probability(weights) - batch["click"].to_numpy())[f.row] * f.value
            total += np.bincount(f.slot, slope**2, SIZE)
        slots = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(total[slots])], ["slot", "total"])

    return run


def starting_state(batch: DataFrame) -> Ftrl:
    """FTRL state with the weights of a logistic regression on the batch part (``click``, ``features``).

    Without examples of both labels the weights are zero.
    """
    weights, squares = np.zeros(SIZE), np.zeros(SIZE)
    if batch.select("click").distinct().count() > 1:
        # The penalty falls on weights as they are, so features with few examples stay small.
        fitted = LogisticRegression(labelCol="click", maxIter=10, regParam=0.01, standardization=False).fit(batch)
        weights[:SLOTS], weights[SLOTS] = fitted.coefficients.toArray(), fitted.intercept
        sums = batch.select("click", "features").mapInArrow(squared_gradients(weights), "slot long, total double")
        sums = sums.groupBy("slot").agg(F.sum("total").alias("total")).toArrow()
        squares[sums["slot"].to_numpy()] = sums["total"].to_numpy()
    return Ftrl.starting_at(weights, squares)


def hourly_changes(start: Ftrl) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Learn from impressions in order of time; per hour, the slots whose weights changed and by how much."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = Ftrl(start.z.copy(), start.n.copy())
        written, touched, hour = state.weights(), np.zeros(SIZE, bool), None

        def changes() -> pa.RecordBatch:
            slots = np.flatnonzero(touched)
            change = state.weights(slots) - written[slots]
            written[slots] += change
            touched[:] = False
            return pa.RecordBatch.from_arrays([pa.array([hour] * len(slots), pa.string()), pa.array(slots), pa.array(change)], ["version", "slot", "change"])

        for batch in batches:
            hours = np.array(batch["dt"].to_pylist(), object)
            cuts = [0, *(np.flatnonzero(hours[1:] != hours[:-1]) + 1), len(hours)]
            for first, end in zip(cuts, cuts[1:]):
                if hour is not None and hours[first] != hour:
                    yield changes()
                hour = hours[first]
                for at in range(first, end, STEP):
                    part = batch.slice(at, min(STEP, end - at))
                    touched[state.learn(Features.of(part["features"]), part["click"].to_numpy())] = True
        if hour is not None:
            yield changes()

    return run


def runs_of_models(start: np.ndarray, versions: list[str]) -> Callable[[pa.Table], pa.Table]:
    """All versions of one run of slots from its changes."""

    def build(changes: pa.Table) -> pa.Table:
        run = changes["run"][0].as_py()
        weights = np.zeros((len(versions), RUN))
        own = start[run * RUN : (run + 1) * RUN]
        weights[0, : len(own)] = own
        at = np.searchsorted(versions, changes["version"].to_pylist())
        np.add.at(weights, (at, changes["slot"].to_numpy() - run * RUN), changes["change"].to_numpy())
        rows = pa.FixedSizeListArray.from_arrays(pa.array(weights.cumsum(axis=0).ravel()), RUN).cast(pa.list_(pa.float64()))
        return pa.table({"version": pa.array(versions), "run": pa.array([run] * len(versions), pa.int64()), "weights": rows})

    return build


def hourly_models(batch: DataFrame, stream: DataFrame) -> tuple[DataFrame, list[str]]:
    """The model after each hour of ``stream`` as a written table (version, run, weights), and the versions.

    Both inputs have ``impression_id``, ``dt``, ``click`` and ``features``. A version is the hour
    after which a model holds; the starting model has the empty version.
    """
    spark = stream.sparkSession
    start = starting_state(batch)
    hours = stream.groupBy("dt").count().collect()
    learners = 1 + sum(r["count"] for r in hours) // LEARNER_ROWS
    dealt = stream.repartition(learners, F.xxhash64("impression_id")).sortWithinPartitions("dt", "impression_id")
    changes = dealt.select("dt", "click", "features").mapInArrow(hourly_changes(start), "version string, slot long, change double")
    changes = changes.groupBy("version", "slot").agg((F.sum("change") / learners).alias("change"))
    # Every run of slots has a row, also where nothing changed.
    idle = spark.range(-(-SIZE // RUN)).select(F.lit(START).alias("version"), (F.col("id") * RUN).alias("slot"), F.lit(0.0).alias("change"))
    versions = [START, *sorted(r.dt for r in hours)]
    models = changes.union(idle).withColumn("run", F.floor(F.col("slot") / RUN)).groupBy("run")
    models = models.applyInArrow(runs_of_models(start.weights(), versions), "version string, run long, weights array<double>")
    return staged(models, "click-models"), versions


def scored_group(impressions: pa.Table, model: pa.Table) -> pa.Table:
    """Probabilities of some impressions that share a model."""
    weights = np.concatenate(model.sort_by("run")["weights"].to_pylist() or [np.zeros(SIZE)])
    features = impressions["features"].combine_chunks()
    features = features if isinstance(features, pa.Array) else pa.concat_arrays(features.chunks)
    p = Features.of(features).probability(weights) if len(features) else np.zeros(0)
    return impressions.select(["impression_id", "dt", "click"]).append_column("probability", pa.array(p))


def scores(impressions: DataFrame, models: DataFrame, versions: list[str]) -> DataFrame:
    """Each impression's click probability by the newest model of a strictly earlier hour."""
    spark = impressions.sparkSession
    counts = impressions.groupBy("dt").count().collect()
    # One row per hour of the data's span.
    newest = [(r.dt, versions[max(bisect_left(versions, r.dt) - 1, 0)]) for r in counts]
    newest = spark.createDataFrame(newest, "dt string, version string")
    shares = 1 + max((r["count"] for r in counts), default=0) // SCORED_ROWS
    share = F.pmod(F.xxhash64("impression_id"), F.lit(shares)).cast("int").alias("share")
    asked = impressions.join(newest, "dt").select("version", share, "impression_id", "dt", "click", "features")
    served = models.join(newest.select("version").distinct(), "version")
    served = served.withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(shares - 1))))
    scored = asked.groupBy("version", "share").cogroup(served.groupBy("version", "share")).applyInArrow(
        scored_group, "impression_id long, dt string, click int, probability double"
    )
    return scored.withColumn("prediction", (F.col("probability") >= 0.5).cast("int"))


def learn_and_score(df: DataFrame, trains: Column, scored: Column, start_hour: str = ONLINE_START_HOUR) -> DataFrame:
    """Scores of the stream's impressions where ``scored`` holds, learned from those where ``trains`` does.

    The stream starts at ``start_hour``; all before it is the batch part. Impressions without
    a label are scored, but teach nothing; those without an hour are left out.
    """
    batch, stream = batch_and_stream(df, start_hour)
    models, versions = hourly_models(batch.where("click is not null"), stream.where(trains & F.col("click").isNotNull()))
    return scores(stream.where(scored), models, versions)


def batch_and_stream(df: DataFrame, start_hour: str) -> tuple[DataFrame, DataFrame]:
    """Both parts with their feature vectors; the scaling is that of the batch part."""
    features = ClickFeatures.fit(df.where(F.col("dt") < start_hour)).vectors(df)
    features = staged(features.select("impression_id", "dt", "click", "features"), "click-features")
    return features.where(F.col("dt") < start_hour), features.where(F.col("dt") >= start_hour)


def ftrl_click_scoring(spark: SparkSession, base: str) -> DataFrame:
    """Odd impressions train the online model, even ones are scored by it."""
    odd = F.pmod("impression_id", F.lit(2)) == 1
    return learn_and_score(load(spark, base, "ad_impressions"), odd, ~odd)


def ftrl_click_report(spark: SparkSession, base: str) -> DataFrame:
    """Accuracy, AUC and confusion counts of the scored half, per day and up to each day."""
    return scored_metrics_by_day(staged(ftrl_click_scoring(spark, base), "click-scores"))


def online_click_prediction(spark: SparkSession, base: str) -> DataFrame:
    """Every impression of the stream is scored first and trains the model of later hours."""
    return learn_and_score(load(spark, base, "ad_impressions"), F.lit(True), F.lit(True))


def scored_click_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Accuracy, AUC and confusion counts of the online predictions per day and up to each day."""
    return scored_metrics_by_day(staged(online_click_prediction(spark, base), "click-scores"))


def click_metrics_stream(spark: SparkSession, base: str) -> DataFrame:
    """Quality of the online predictions per hour (one window of the stream) and up to the end of each day."""
    scored = staged(online_click_prediction(spark, base), "click-scores")
    cols = ["rows", "tp", "fp", "tn", "fn", "accuracy", "auc"]
    hourly = binary_metrics(scored, F.col("dt")).select(F.lit("window").alias("scope"), F.col("g").alias("period"), *cols)
    daily = scored_metrics_by_day(scored).where("scope = 'cumulative'")
    return hourly.unionByName(daily.select("scope", F.col("day").alias("period"), *cols))


def online_click_learning(spark: SparkSession, base: str) -> DataFrame:
    """The newest model after the whole stream: its non-zero weights, and the number of models written."""
    batch, stream = batch_and_stream(load(spark, base, "ad_impressions").where("click is not null"), ONLINE_START_HOUR)
    models, versions = hourly_models(batch, stream)
    last = models.where(F.col("version") == versions[-1]).select("run", F.posexplode("weights").alias("at", "weight"))
    slot = (F.col("run") * RUN + F.col("at")).cast("int").alias("slot")
    return last.where("weight != 0").select(slot, "weight", F.lit(len(versions)).alias("versions"))
