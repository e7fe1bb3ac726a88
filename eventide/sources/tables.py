"""Declared schemas of the shop's raw tables, and their batch and stream readers.

Nothing is inferred from data: every table is read with the schema declared here, so a
stream and a batch read of the same folder give the same columns and types.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

SCHEMAS: dict[str, str] = {
    "user_behavior": "arrival_id BIGINT, user_id BIGINT, item_id BIGINT, category_id BIGINT, "
    "behavior STRING, ts TIMESTAMP",
    "category_dim": "sub_category_id BIGINT, parent_category_id BIGINT",
    "transactions": "transaction_id BIGINT, event_time TIMESTAMP, payee_id BIGINT, beneficiary_id BIGINT, "
    "payment_amount DECIMAL(18,2), payment_type STRING, ingestion_ts TIMESTAMP",
    "rule_changes": "change_id BIGINT, effective_at TIMESTAMP, message STRING",
    "ratings": "user_id BIGINT, product_id BIGINT, score DOUBLE, rated_at BIGINT",
    "products": "product_id BIGINT, name STRING, category_ids STRING, external_id STRING, image_url STRING, "
    "categories STRING, tags STRING",
    "machine_events": "seq BIGINT, received_at TIMESTAMP, payload BINARY",
    "sequence_events": "arrival_id BIGINT, key INT, sequence_number BIGINT, event_time TIMESTAMP, payload STRING",
    "order_actions": "action_id BIGINT, user_id STRING, order_id STRING, behave STRING, ts TIMESTAMP",
    "text_lines": "line_id BIGINT, received_at TIMESTAMP, line STRING",
    "car_feed": "line_id BIGINT, line STRING",
    "ad_impressions": "impression_id BIGINT, click INT, dt STRING, c1 STRING, banner_pos INT, site_id STRING, "
    "site_domain STRING, site_category STRING, app_id STRING, app_domain STRING, app_category STRING, "
    "device_id STRING, device_ip STRING, device_model STRING, device_type STRING, device_conn_type STRING, "
    "c14 INT, c15 INT, c16 INT, c17 INT, c18 INT, c19 INT, c20 INT, c21 INT",
}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def has_files(spark: SparkSession, path: str) -> bool:
    """Whether anything is stored at a path, on any file system that Spark reads.

    Readers ask this to tell "nothing yet" from a failed read, which must not pass for it.
    """
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return files.exists(target) and (files.getFileStatus(target).isFile() or len(files.listStatus(target)) > 0)


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Batch read of one table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


def stream_table(spark: SparkSession, base: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of one table's files with its declared schema.

    ``base`` may hold a single ``name.parquet`` file or a ``name.parquet`` folder of
    files that keeps growing; new files are picked up as they land.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(base, name)
    if os.path.isfile(path):
        # A single file: watch its folder for files of that name only.
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return reader.parquet(path)
