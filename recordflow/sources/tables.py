"""Readers for the landed tables, always with explicit schemas.

Every table is a Parquet file or directory ``<tables_dir>/<name>.parquet``.
Schemas are fixed, never inferred, so a stream and a batch read of the same
data plan the same way and column pruning reaches the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Raw envelope of a topic, with the column names of Spark's Kafka source.
TOPIC_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
])

MESSAGE_POSTS_SCHEMA = T.StructType([
    T.StructField("post_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("content_type", T.StringType()),
    T.StructField("body", T.StringType()),
])

MESSAGE_STORE_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("from", T.StringType()),
    T.StructField("to", T.StringType()),
    T.StructField("text", T.StringType()),
])

STORE_SEED_SCHEMA = T.StructType([
    T.StructField("seed_id", T.IntegerType()),
    T.StructField("document", T.StringType()),
])

AVRO_SCHEMAS_SCHEMA = T.StructType([
    T.StructField("schema_id", T.IntegerType()),
    T.StructField("subject", T.StringType()),
    T.StructField("version", T.IntegerType()),
    T.StructField("schema_json", T.StringType()),
])

SEND_LOG_SCHEMA = T.StructType([
    T.StructField("send_id", T.LongType()),
    T.StructField("topic", T.StringType()),
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("sent_at", T.TimestampType()),
])

LOOKUP_KEYS_SCHEMA = T.StructType([
    T.StructField("lookup_id", T.LongType()),
    T.StructField("store_name", T.StringType()),
    T.StructField("key", T.StringType()),
])

SCHEMAS = {
    "text_topic": TOPIC_SCHEMA,
    "person_topic": TOPIC_SCHEMA,
    "subscriber_topic": TOPIC_SCHEMA,
    "message_topic": TOPIC_SCHEMA,
    "message_posts": MESSAGE_POSTS_SCHEMA,
    "message_store": MESSAGE_STORE_SCHEMA,
    "store_seed": STORE_SEED_SCHEMA,
    "avro_schemas": AVRO_SCHEMAS_SCHEMA,
    "send_log": SEND_LOG_SCHEMA,
    "lookup_keys": LOOKUP_KEYS_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Batch read of a landed table with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_table_stream(spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of a directory of Parquet files holding a landed table.

    Files are taken oldest first, so a source that lands files in offset order
    is replayed in that order.
    """
    reader = spark.readStream.schema(SCHEMAS[name]).option("pathGlobFilter", "*.parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)
