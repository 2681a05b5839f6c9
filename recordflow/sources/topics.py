"""Topics: keyed records with their position (topic, partition, offset).

Order inside a landed file means nothing; a record's position does.  Rows
equal in (topic, partition, offset) are at-least-once redeliveries of one
record, so every job counts a position once.  ``distinct_positions`` is meant
to run after a job has projected the few columns it needs, so the shuffle it
causes carries those columns and not the whole value bytes.

Order-sensitive jobs use (offset, partition): it keeps each partition's order,
which is all a topic guarantees, and interleaves partitions deterministically.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.sources.tables import TOPIC_SCHEMA, read_table

POSITION = ("topic", "partition", "offset")
ORDER = ("offset", "partition")

# Landed table of each topic, with the topic name its records carry.
TOPIC_TABLES = {
    "text_topic": "words-v1",
    "person_topic": "persons-v1",
    "subscriber_topic": "subscribers-v1",
    "message_topic": "events-message-v1",
}


def read_topic(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    """The raw envelope of a landed topic: key, value, topic, partition, offset, timestamp."""
    return read_table(spark, tables_dir, table)


def kafka_options(bootstrap_servers: str, topic: str) -> dict[str, str]:
    """Options of Spark's Kafka source for a whole topic from its earliest record, for batches and streams."""
    return {"kafka.bootstrap.servers": bootstrap_servers, "subscribe": topic, "startingOffsets": "earliest"}


def read_kafka_topic(spark: SparkSession, bootstrap_servers: str, topic: str, stream: bool = True) -> DataFrame:
    """A topic on a broker, in the columns of a landed one; needs Spark's Kafka connector."""
    reader = (spark.readStream if stream else spark.read).format("kafka").options(**kafka_options(bootstrap_servers, topic))
    return reader.load().select(TOPIC_SCHEMA.names)


def read_topics(spark: SparkSession, tables_dir: str, tables=tuple(TOPIC_TABLES)) -> DataFrame:
    """Several landed topics as one envelope table; the topic column tells them apart."""
    frames = [read_topic(spark, tables_dir, t) for t in tables]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def distinct_positions(df: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset): redelivered copies are identical, so any one is kept."""
    return df.dropDuplicates(list(POSITION))


def subject_of(topic: str) -> str:
    """Registry subject of a topic's values."""
    return f"{topic}-value"
