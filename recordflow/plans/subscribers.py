"""Jobs over the subscribers topic: decode with a reject list, and encode back to frames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.functions.avro import decode_frames, encode_frame
from recordflow.functions.frames import OK
from recordflow.functions.utf8 import decode_utf8
from recordflow.plans.avro_sql import decoded_topic_sql
from recordflow.plans.text_sql import utf8_text_sql
from recordflow.sources.records import SUBSCRIBER_FIELDS, avro_records
from recordflow.sources.registry import read_registry, subject_schemas
from recordflow.sources.topics import read_topic

SUBSCRIBER = [name for name, _ in SUBSCRIBER_FIELDS]
SUBSCRIBER_SCHEMA_ID = 5


def subscriber_avro_consume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every non-tombstone position with its status; fields are set for 'ok' rows only."""
    df = avro_records(spark, tables_dir, "subscriber_topic", ["key_text", "status", *SUBSCRIBER], only_ok=False)
    return df.select("partition", "offset", F.col("key_text").alias("key"), "status", *SUBSCRIBER)


def subscriber_current_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The topic as a table: the last readable record of every key, without keys whose last one is a tombstone."""
    schemas = subject_schemas(read_registry(spark, tables_dir), "subscribers-v1-value")
    raw = read_topic(spark, tables_dir, "subscriber_topic").where(F.col("key").isNotNull())
    decoded = decode_frames(raw, schemas, SUBSCRIBER_FIELDS).withColumn("key", decode_utf8("key"))
    # A tombstone has no status.
    readable = decoded.where(F.col("status").isNull() | (F.col("status") == OK))
    last = readable.groupBy("key").agg(F.max(F.struct("offset", "partition", "status", *SUBSCRIBER)).alias("r"))
    return last.where("r.status is not null").select("key", *[F.col(f"r.{c}").alias(c) for c in [*SUBSCRIBER, "partition", "offset"]])


def subscriber_avro_produce(spark: SparkSession, tables_dir: str, schema_id: int = SUBSCRIBER_SCHEMA_ID) -> DataFrame:
    """Typed subscriber records encoded as framed Avro values under ``schema_id``."""
    registry = read_registry(spark, tables_dir)
    schema = next(s for s in subject_schemas(registry, "subscribers-v1-value") if s.schema_id == schema_id)
    typed = avro_records(
        spark, tables_dir, "subscriber_topic", ["key_text", "schema_id", *SUBSCRIBER], registry=registry
    ).where(F.col("schema_id") == schema_id)
    frame = encode_frame(schema, {f: F.col(f) for f in SUBSCRIBER})
    return typed.select("partition", "offset", F.col("key_text").alias("key"), F.hex(frame).alias("frame_hex"))


# Reference SQL (DuckDB) for the jobs above, over views named after the tables.
_SUBSCRIBERS_SQL = decoded_topic_sql("subscriber_topic", "subscribers-v1-value", SUBSCRIBER_FIELDS)

SUBSCRIBER_AVRO_CONSUME_SQL = _SUBSCRIBERS_SQL + f"""
SELECT "partition", "offset", {utf8_text_sql('key')} AS key, status, id, name, age, is_qa_automation FROM decoded
"""
SUBSCRIBER_CURRENT_TABLE_SQL = _SUBSCRIBERS_SQL + f""",
readable AS (
  SELECT key, id, name, age, is_qa_automation, "partition", "offset", true AS there FROM decoded WHERE status = 'ok'
  UNION ALL
  SELECT DISTINCT key, NULL, NULL, NULL, NULL, "partition", "offset", false FROM subscriber_topic WHERE value IS NULL
),
keyed AS (SELECT * REPLACE ({utf8_text_sql('key')} AS key) FROM readable WHERE key IS NOT NULL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY key ORDER BY "offset" DESC, "partition" DESC) AS n FROM keyed)
SELECT key, id, name, age, is_qa_automation, "partition", "offset" FROM ranked WHERE n = 1 AND there
"""
# Encoding a decoded frame must give back its bytes, so the input value is the expected frame.
SUBSCRIBER_AVRO_PRODUCE_SQL = _SUBSCRIBERS_SQL + f"""
SELECT "partition", "offset", {utf8_text_sql('key')} AS key, hex(value) AS frame_hex
FROM decoded WHERE status = 'ok' AND schema_id = 5
"""
