"""Sinks: batched sends with dead letters, upserts and appends.

External stores are reached through a ``send`` callable, so the same job writes to a
search index, a queue or a test double.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.session import scratch_path
from eventide.sources.tables import has_files

# ``send`` receives one batch and returns, per row, an error text or None on success.
Send = Callable[[pd.DataFrame], "pd.Series"]


def write_batched(df: DataFrame, send: Send, size: int = 500) -> DataFrame:
    """Sends rows in groups of ``size`` per task and returns the dead letters: the rows
    ``send`` refused (or whole groups whose send raised), wrapped with the error and the
    group number. Runs where the data lives; nothing is gathered on the driver."""
    schema = f"{', '.join(f'`{c}` {t}' for c, t in df.dtypes)}, `error` string, `batch_no` long"

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pending: pd.DataFrame | None = None
        n = 0

        def flush(group: pd.DataFrame, no: int) -> pd.DataFrame:
            try:
                errors = pd.Series(send(group), index=group.index)
            except Exception as exc:
                errors = pd.Series([f"send failed: {exc}"] * len(group), index=group.index)
            failed = group[errors.notna()].copy()
            failed["error"] = errors[errors.notna()].astype(str)
            failed["batch_no"] = no
            return failed

        for pdf in batches:
            pending = pdf if pending is None else pd.concat([pending, pdf], ignore_index=True)
            while pending is not None and len(pending) >= size:
                group, pending = pending.iloc[:size], pending.iloc[size:].reset_index(drop=True)
                out = flush(group, n)
                n += 1
                if len(out):
                    yield out
        if pending is not None and len(pending):
            out = flush(pending, n)
            if len(out):
                yield out

    return df.mapInPandas(run, schema)


def upsert_parquet(df: DataFrame, path: str, keys: list[str], version: str) -> DataFrame:
    """Last write wins per key: merges ``df`` into the Parquet table at ``path`` (if any)
    keeping, per key, the row with the largest ``version``; returns the merged table
    (written by the caller, e.g. per micro-batch)."""
    spark = df.sparkSession
    merged = spark.read.parquet(path).unionByName(df) if has_files(spark, path) else df
    cols = [c for c in merged.columns if c not in keys]
    latest = merged.groupBy(*keys).agg(F.max_by(F.struct(*cols), F.col(version)).alias("r"))
    return latest.select(*keys, *[F.col(f"r.{c}").alias(c) for c in cols])


def staged(df: DataFrame, name: str) -> DataFrame:
    """Writes an intermediate table to the scratch folder and reads it back: it is computed
    once, and the plans that follow know its size when they choose a join."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def publish(df: DataFrame, path: str | None, partition_by: str | None = None) -> DataFrame:
    """Writes a job's result as a Parquet table at ``path`` (replacing the previous
    result) and returns the table read back, so the result is computed once; without a
    path the result is returned as it is."""
    if not path:
        return df
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path).select(*df.columns)
