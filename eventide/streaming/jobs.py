"""Restartable streaming jobs.

Every job reads its table as a file stream, keeps its state and progress under a
checkpoint location, and writes through a sink that a replayed micro-batch cannot
double: Spark's file sink (exactly once through its commit log), or ``foreachBatch``
writing each batch under its own ``batch_id`` with overwrite. A stopped job restarted
on the same checkpoint continues where it stopped.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from eventide.functions.text import space_pieces
from eventide.plans.devices import STATES, _EVENT_INDEX, _NEXT, decode_events
from eventide.sources.tables import has_files, stream_table


def _run(query_builder, trigger_once: bool) -> StreamingQuery:
    q = query_builder.trigger(availableNow=True).start() if trigger_once else query_builder.start()
    if trigger_once:
        q.awaitTermination()
    return q


def sliding_word_count_stream(
    spark: SparkSession, source: str, out: str, checkpoint: str, trigger_once: bool = True,
    lateness: str = "1 day",
) -> StreamingQuery:
    """Counts of white-space pieces per 2 s window sliding by 1 s of arrival time,
    appended to ``out`` as windows close; state and progress live in ``checkpoint``."""
    lines = stream_table(spark, source, "text_lines").where(F.col("line").isNotNull())
    pieces = lines.select("received_at", F.explode(space_pieces(F.col("line"))).alias("word"))
    counts = (
        pieces.withWatermark("received_at", lateness)
        .groupBy(F.window("received_at", "2 seconds", "1 second"), "word")
        .agg(F.count(F.lit(1)).alias("count"))
        .select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "word", "count")
    )
    w = counts.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint).option(
        "path", out
    )
    return _run(w, trigger_once)


def item_counts_stream(
    spark: SparkSession, source: str, table: str, checkpoint: str, trigger_once: bool = True
) -> StreamingQuery:
    """Live count per item. Each micro-batch's updated counts are written under its own
    ``batch_id`` (overwrite, so a replayed batch rewrites the same files); readers take
    the latest batch per item (:func:`read_item_counts`)."""
    ub = stream_table(spark, source, "user_behavior")
    counts = ub.groupBy("item_id").agg(F.count(F.lit(1)).alias("events"))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(
            f"{table}/batch_id={batch_id}"
        )

    w = counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(upsert)
    return _run(w, trigger_once)


def read_item_counts(spark: SparkSession, table: str) -> DataFrame:
    """Current count per item from the upserted table: the newest batch wins."""
    t = spark.read.parquet(table)
    return t.groupBy("item_id").agg(F.max_by("events", "batch_id").alias("events"))


def lookup_items(spark: SparkSession, table: str, item_ids: list[int]) -> DataFrame:
    """Point lookups while the job runs: each requested id with its count, 0 if unseen."""
    wanted = spark.createDataFrame([(i,) for i in item_ids], "item_id BIGINT")
    return wanted.join(read_item_counts(spark, table), "item_id", "left").select(
        "item_id", F.coalesce("events", F.lit(0)).cast("long").alias("events")
    )


def _number_records(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Per key: numbers the batch's records after the count kept in state."""
    seen = state.get[0] if state.exists else 0
    pdf = pd.concat(list(batches)).sort_values("arrival_id")
    pdf = pdf.assign(n=range(seen + 1, seen + 1 + len(pdf)))
    state.update((seen + len(pdf),))
    yield pdf[["arrival_id", "key", "n"]]


def record_numbers_stream(
    spark: SparkSession, source: str, out: str, checkpoint: str, trigger_once: bool = True
) -> StreamingQuery:
    """Numbers each key's records in arrival order with a checkpointed per-key counter;
    a restart resumes the counters. Within a micro-batch rows are sorted by arrival."""
    rows = stream_table(spark, source, "sequence_events").select("arrival_id", "key")
    numbered = rows.groupBy("key").applyInPandasWithState(
        _number_records,
        "arrival_id LONG, key INT, n LONG",
        "seen LONG",
        "append",
        GroupStateTimeout.NoTimeout,
    )
    w = numbered.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint).option(
        "path", out
    )
    return _run(w, trigger_once)


def _machine_step(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Per address: runs the batch's events in ``seq`` order from the stored state."""
    s = state.get[0] if state.exists else 0
    pdf = pd.concat(list(batches)).sort_values("seq")
    out = []
    for seq, e in zip(pdf["seq"].tolist(), pdf["event_type"].tolist()):
        n = _NEXT[s, _EVENT_INDEX[e]]
        if n < 0:
            out.append((seq, int(key[0]), STATES[s], e))
        else:
            s = int(n)
    state.update((s,))
    yield pd.DataFrame(out, columns=["seq", "source_address", "state", "event_type"])


def state_machine_stream(
    spark: SparkSession, source: str, alerts: str, quarantine: str, checkpoint: str, trigger_once: bool = True
) -> tuple[StreamingQuery, StreamingQuery]:
    """The device job as a stream: decodes events, quarantines malformed ones to
    ``quarantine``, and keeps each address's state across micro-batches and restarts,
    appending invalid transitions to ``alerts``."""
    decoded = decode_events(stream_table(spark, source, "machine_events"))
    bad = decoded.where(F.col("reject_reason").isNotNull())
    good = decoded.where(F.col("reject_reason").isNull()).select("seq", "source_address", "event_type")
    flagged = good.groupBy("source_address").applyInPandasWithState(
        _machine_step,
        "seq LONG, source_address INT, state STRING, event_type STRING",
        "state INT",
        "append",
        GroupStateTimeout.NoTimeout,
    )
    q1 = _run(
        bad.writeStream.format("parquet").option("checkpointLocation", f"{checkpoint}/quarantine").option(
            "path", quarantine
        ),
        trigger_once,
    )
    q2 = _run(
        flagged.writeStream.format("parquet").outputMode("append").option(
            "checkpointLocation", f"{checkpoint}/alerts"
        ).option("path", alerts),
        trigger_once,
    )
    return q1, q2


def rating_store_stream(
    spark: SparkSession, source: str, store: str, counters: str, checkpoint: str, trigger_once: bool = True
) -> StreamingQuery:
    """Loads ratings into a store keyed by (user, product, time), once each, and keeps
    user-product interaction counters, incremented once per new rating.

    Each micro-batch is made unique on the key, compared with the store (an anti join),
    and only new keys are written, under the batch id; the counter deltas of those new
    ratings go under the same batch id. A replayed batch overwrites its own folders, so
    nothing is counted twice. The same counter serves both directions (user to product
    and product to user).
    """
    ratings = stream_table(spark, source, "ratings")
    keys = ["user_id", "product_id", "rated_at"]

    def run_batch(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        fresh = batch.dropDuplicates(keys)
        if has_files(s, store):
            known = s.read.parquet(store).where(F.col("batch_id") < batch_id).select(*keys)
            fresh = fresh.join(known, keys, "left_anti")
        fresh = fresh.persist()
        fresh.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(
            f"{store}/batch_id={batch_id}"
        )
        deltas = fresh.groupBy("user_id", "product_id").agg(
            F.count(F.lit(1)).alias("delta"), F.min("rated_at").alias("first_at"), F.max("rated_at").alias("last_at")
        )
        deltas.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(
            f"{counters}/batch_id={batch_id}"
        )
        fresh.unpersist()

    q = ratings.writeStream.option("checkpointLocation", checkpoint).foreachBatch(run_batch)
    return _run(q, trigger_once)


def read_interactions(spark: SparkSession, counters: str) -> DataFrame:
    """Current interaction counters from the per-batch deltas."""
    d = spark.read.parquet(counters)
    return d.groupBy("user_id", "product_id").agg(
        F.sum("delta").alias("ratings"),
        F.timestamp_seconds(F.min("first_at")).alias("first_rated_at"),
        F.timestamp_seconds(F.max("last_at")).alias("last_rated_at"),
    )


def trending_products_stream(
    spark: SparkSession, source: str, out: str, checkpoint: str, delay: str = "1 hour", n: int = 10,
    trigger_once: bool = True,
) -> StreamingQuery:
    """Top ``n`` products per 60-minute window sliding by 1 minute, from the rating log as
    a stream. Counts per (window, product) are kept as streaming state and emitted once
    the watermark (latest rating time minus ``delay``) closes the window; every closed
    window is ranked and its list written under the batch id."""
    ratings = stream_table(spark, source, "ratings").withColumn("ts", F.timestamp_seconds("rated_at"))
    counts = (
        ratings.withWatermark("ts", delay)
        .groupBy(F.window("ts", "60 minutes", "1 minute"), "product_id")
        .agg(F.count(F.lit(1)).alias("ratings"))
    )

    def run_batch(batch: DataFrame, batch_id: int) -> None:
        from pyspark.sql import Window

        rank = F.row_number().over(Window.partitionBy("window").orderBy(F.col("ratings").desc(), "product_id")) - 1
        top = batch.withColumn("rank", rank.cast("int")).where(F.col("rank") < n).select(
            F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
            "rank", "product_id", "ratings",
        )
        top.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    q = counts.writeStream.outputMode("append").option("checkpointLocation", checkpoint).foreachBatch(run_batch)
    return _run(q, trigger_once)


def category_ranking_stream(
    spark: SparkSession, source: str, dim_base: str, table: str, checkpoint: str, trigger_once: bool = True
) -> StreamingQuery:
    """Purchases per named parent category as a stream. Each micro-batch's purchases are
    joined to the category dimension as it stands when the batch runs (re-read every
    batch, so dimension edits apply from then on), and the batch's counts per category
    are written under the batch id; the current ranking sums them
    (:func:`read_category_ranking`)."""
    from eventide.plans.traffic import category_name

    buys = stream_table(spark, source, "user_behavior").where(F.col("behavior") == "buy").select("category_id")

    def run_batch(batch: DataFrame, batch_id: int) -> None:
        from eventide.operators.joins import broadcast_if_small
        from eventide.sources.tables import read_table

        dim = broadcast_if_small(read_table(batch.sparkSession, dim_base, "category_dim"))
        joined = batch.join(dim, batch["category_id"] == dim["sub_category_id"], "left")
        deltas = joined.groupBy(category_name(F.col("parent_category_id")).alias("category_name")).agg(
            F.count(F.lit(1)).alias("delta")
        )
        deltas.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(
            f"{table}/batch_id={batch_id}"
        )

    q = buys.writeStream.option("checkpointLocation", checkpoint).foreachBatch(run_batch)
    return _run(q, trigger_once)


def read_category_ranking(spark: SparkSession, table: str) -> DataFrame:
    """Current purchases per category from the per-batch counts, most bought first."""
    return (
        spark.read.parquet(table)
        .groupBy("category_name")
        .agg(F.sum("delta").alias("buy_cnt"))
        .orderBy(F.col("buy_cnt").desc(), "category_name")
    )


def word_counts_stream(
    spark: SparkSession, source: str, table: str, checkpoint: str, trigger_once: bool = True
) -> StreamingQuery:
    """Running count per word over the text stream (update mode): each micro-batch
    writes the words whose counts changed, with their new totals, under its batch id;
    the latest batch per word is its current count (:func:`read_word_counts`)."""
    from eventide.functions.text import word_tokens

    lines = stream_table(spark, source, "text_lines").where(F.col("line").isNotNull())
    counts = lines.select(F.explode(word_tokens(F.col("line"))).alias("word")).groupBy("word").agg(
        F.count(F.lit(1)).alias("count")
    )

    def upsert(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(
            f"{table}/batch_id={batch_id}"
        )

    q = counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(upsert)
    return _run(q, trigger_once)


def read_word_counts(spark: SparkSession, table: str) -> DataFrame:
    """Current count per word: the newest batch wins."""
    return spark.read.parquet(table).groupBy("word").agg(F.max_by("count", "batch_id").alias("count"))
