"""Loading inputs for the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventide.session import use_utc
from eventide.sources.tables import read_table


def load(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Reads one input table with its declared schema, in a UTC session."""
    use_utc(spark)
    return read_table(spark, base, name)
