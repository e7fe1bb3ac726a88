"""Windows on a stream that equal the batch answer row for row.

A row is late when the watermark at its own arrival has passed its window. Spark's watermark
only moves between micro-batches, so these streams keep their own: the largest event time of
all earlier batches is stored, and within a batch every row sees the largest time before it.
A window is appended to the results when no later row can still count for it. Open windows and
the stored time lie beside the checkpoint under the number of their batch; a batch that runs
again after a failure reads the same state and overwrites its own output.

Rows must reach the stream in the order of ``arrival_id``; within a batch any order will do.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventide.operators.windows import floor_time, plus_micros
from eventide.plans.traffic import HOUR, SECOND, with_watermark_column
from eventide.session import scratch_path, use_utc
from eventide.sources.tables import has_files, stream_table


@dataclass
class CountedWindows:
    """Counts per window and ``keys`` of the rows where ``counts`` holds, over ``size`` microseconds.

    The watermark trails the largest time by ``delay``; it closes a window ``early``
    microseconds before its end. Rows where ``reads`` does not hold are ignored altogether,
    also by the watermark. With ``late_rows`` the late rows go to a table of their own.
    """

    size: int
    delay: int = 0
    early: int = 0
    keys: list[str] = field(default_factory=list)
    reads: str = "true"
    counts: str = "true"
    late_rows: bool = False

    def advance(self, batch: DataFrame, number: int, out: str, state: str) -> None:
        """Take in one micro-batch; writes closed windows, late rows and the new state."""
        spark = batch.sparkSession
        before = None
        batch = batch.where(self.reads)
        rows = with_watermark_column(batch, delay_micros=self.delay)
        if number > 0:
            before = spark.read.parquet(f"{state}/times/batch={number - 1}").first().high
            open_windows = spark.read.parquet(f"{state}/open/batch={number - 1}")
        if before is not None:
            rows = rows.withColumn("watermark", F.greatest("watermark", F.timestamp_micros(F.lit(before - self.delay))))
        rows = rows.where(self.counts).withColumn("window_start", floor_time("ts", self.size)).persist()
        try:
            late = F.coalesce(plus_micros("window_start", self.size - self.early) <= F.col("watermark"), F.lit(False))
            counts = rows.where(~late & F.col("ts").isNotNull()).groupBy(*self.keys, "window_start").agg(F.count("*").alias("count"))
            if number > 0:
                counts = counts.unionByName(open_windows).groupBy(*self.keys, "window_start").agg(F.sum("count").alias("count"))
            newest = batch.agg(F.unix_micros(F.max("ts"))).first()[0]
            high = max((t for t in (before, newest) if t is not None), default=None)
            # Closed: the next row's watermark will have passed the window.
            closed = F.unix_micros("window_start") + (self.size - self.early + self.delay) <= F.lit(high).cast("long")
            closed = F.coalesce(closed, F.lit(False))
            counts = counts.persist()
            try:
                counts.where(closed).write.mode("overwrite").parquet(f"{out}/batch={number}")
                counts.where(~closed).write.mode("overwrite").parquet(f"{state}/open/batch={number}")
            finally:
                counts.unpersist()
            if self.late_rows:
                rows.where(late).write.mode("overwrite").parquet(f"{out}-late/batch={number}")
            spark.createDataFrame([(high,)], "high long").write.mode("overwrite").parquet(f"{state}/times/batch={number}")
        finally:
            rows.unpersist()

    def start(self, spark: SparkSession, source: str, out: str, checkpoint: str, trigger_once: bool = True, files: int | None = None) -> StreamingQuery:
        """Run over the behaviour log at ``source``; start again on the same checkpoint to go on."""
        use_utc(spark)
        step = lambda batch, number: self.advance(batch, number, out, f"{checkpoint}/windows")
        writer = stream_table(spark, source, "user_behavior", files).writeStream.foreachBatch(step).option("checkpointLocation", checkpoint)
        query = (writer.trigger(availableNow=True) if trigger_once else writer).start()
        if trigger_once:
            query.awaitTermination()
        return query


def read_windows(spark: SparkSession, out: str, checkpoint: str, with_open: bool = False) -> DataFrame:
    """The closed windows so far; ``with_open`` adds those that were open after the last batch.

    A log that has ended closes no more windows, so its complete answer includes the open ones.
    """
    closed = spark.read.parquet(out).drop("batch")
    if not with_open:
        return closed
    times = spark.read.parquet(f"{checkpoint}/windows/times")
    last = times.agg(F.max("batch")).first()[0]
    return closed.unionByName(spark.read.parquet(f"{checkpoint}/windows/open/batch={last}"))


#: Purchases per hour behind a watermark of 5 s.
HOURLY_BUYS = CountedWindows(HOUR, delay=5 * SECOND, counts="behavior = 'buy'")
#: Rows per user and 3 s, with the rows that came too late.
USER_WINDOWS = CountedWindows(3 * SECOND, early=1000, keys=["user_id"], reads="user_id is not null", late_rows=True)


def hourly_purchases(windows: DataFrame) -> DataFrame:
    """Purchase windows labelled by their hour of day (UTC)."""
    hour = (F.floor(F.unix_seconds("window_start") / 3600) % 24).cast("long")
    return windows.select("window_start", hour.alias("hour_of_day"), F.col("count").alias("buy_cnt"))


def hourly_buy_counts(spark: SparkSession, base: str) -> DataFrame:
    """Purchases per hour, from the behaviour log read as a stream to its end."""
    out, checkpoint = scratch_path(spark, "hourly-buys"), scratch_path(spark, "hourly-buys-state")
    HOURLY_BUYS.start(spark, base, out, checkpoint)
    if not has_files(spark, out):
        return hourly_purchases(spark.createDataFrame([], "window_start timestamp, count long"))
    return hourly_purchases(read_windows(spark, out, checkpoint, with_open=True))
