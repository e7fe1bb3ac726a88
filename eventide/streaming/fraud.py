"""The fraud rule engine as a stream.

Payments arrive as files; rule changes are a small changelog table that people edit
while the job runs and that is re-read for every micro-batch (a stream-static join would
not see new rule files). Each micro-batch is evaluated as new payments over the retained
history of earlier batches, so trailing windows see every payment that arrived before,
exactly as the batch job does. History older than the widest rule window (by event time,
relative to the batch) is not read again. Alerts are written under the batch id with
overwrite, and the batch joins the history under its batch id, so a replayed batch
rewrites the same files. Counter-with-reset rules need the reset point carried across
batches and are left to the batch job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventide.plans import fraud
from eventide.plans.inputs import load
from eventide.sources.tables import SCHEMAS, has_files, stream_table


def _history(spark: SparkSession, path: str, before: int) -> DataFrame | None:
    if not has_files(spark, path):
        return None
    h = spark.read.schema(SCHEMAS["transactions"] + ", batch_id LONG").parquet(path)
    return h.where(F.col("batch_id") < before).drop("batch_id")


def fraud_alerts_stream(
    spark: SparkSession,
    source: str,
    rules_base: str,
    alerts: str,
    history: str,
    checkpoint: str,
    trigger_once: bool = True,
) -> StreamingQuery:
    """Streams payments from ``source`` and writes the alerts of the amount and counter
    rules in ``rules_base/rule_changes.parquet`` to ``alerts`` (one folder per batch)."""
    payments = stream_table(spark, source, "transactions")

    def run_batch(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        changes = fraud._changes(s, rules_base)
        versions = fraud.version_table(changes)
        widest = versions.agg(F.max("window_minutes")).first()[0] or 0
        new = batch.withColumn("is_new", F.lit(True))
        old = _history(s, history, batch_id)
        if old is not None:
            low = new.agg(F.min("event_time")).first()[0]
            if low is not None:
                old = old.where(F.col("event_time") >= F.lit(low) - F.expr(f"INTERVAL {int(widest)} MINUTES"))
            new = new.unionByName(old.withColumn("is_new", F.lit(False)))
        out = fraud.evaluate_rules(new, versions, fraud.clear_epochs(changes), ("amount", "count"))
        out.write.mode("overwrite").parquet(f"{alerts}/batch_id={batch_id}")
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(
            f"{history}/batch_id={batch_id}"
        )

    q = payments.writeStream.option("checkpointLocation", checkpoint).foreachBatch(run_batch)
    if trigger_once:
        q = q.trigger(availableNow=True).start()
        q.awaitTermination()
        return q
    return q.start()


def read_stream_alerts(spark: SparkSession, alerts: str) -> DataFrame:
    """All alerts written so far, one row per alert."""
    return spark.read.parquet(alerts).drop("batch_id")


def batch_alerts(spark: SparkSession, base: str) -> DataFrame:
    """The batch job's amount and counter alerts, in the stream's columns, for checks."""
    changes = fraud._changes(spark, base)
    return fraud.evaluate_rules(
        load(spark, base, "transactions"), fraud.version_table(changes), fraud.clear_epochs(changes), ("amount", "count")
    )
