"""Streaming forms of the jobs: the same transforms over ``readStream`` sources.

Every job reads a topic directory from the earliest file, keeps its progress
and state in a checkpoint, and resumes from it after a stop.  Keyed state
(running counts, first and last record per id) is readable afterwards with
``state_lookup``.

Redelivered copies: files can land in any order, so only a position that was
read before marks a copy.  Jobs that count or copy records remember positions
as bits (``keyed.new_positions``).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from recordflow.functions.avro import decode_frames, encode_frame, long_be
from recordflow.functions.frames import OK
from recordflow.functions.text import anagram_key, trace_line, upper_text
from recordflow.functions.utf8 import decode_utf8, encode_utf8
from recordflow.plans.ingest import MESSAGE_SCHEMA_ID, MESSAGE_TOPIC, validate_posts
from recordflow.sources.records import MESSAGE_FIELDS, PERSON_FIELDS, SUBSCRIBER_FIELDS
from recordflow.sources.registry import subject_schemas
from recordflow.sources.tables import read_table_stream
from recordflow.streaming.keyed import keyed_transform, new_positions, running_counts, start_ordered, state_table
from recordflow.streaming.store import VersionedTable, add_messages
from recordflow.streaming.sinks import http_sink, topic_writer, write_batch_table

TRACED = "traced_persons"


def _begin(writer: DataStreamWriter, trigger: dict) -> StreamingQuery:
    """Start a job; without a trigger it reads what is there and stops."""
    return start_ordered(writer.trigger(**(trigger or {"availableNow": True})))


def running_count_stream(keyed: DataFrame, counted: Column | None = None) -> DataFrame:
    """(partition, offset, key, count) after every new position of a stream with a ``key`` column.

    ``counted`` picks the records that count, all by default.
    """
    rows = keyed.where(counted) if counted is not None else keyed
    return running_counts(new_positions(rows.select("topic", "partition", "offset", "key")))


def count_topic_records(counts: DataFrame, topic: str) -> DataFrame:
    """Count updates as count-topic records: UTF-8 key, 8-byte big-endian count."""
    return counts.select(
        encode_utf8("key").alias("key"), long_be(F.col("count")).alias("value"), F.lit(topic).alias("topic"),
        "partition", "offset", F.current_timestamp().alias("timestamp"), F.col("count").alias("running_count"),
    )


def words_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The words topic as a stream of decoded, non-tombstone records."""
    raw = read_table_stream(spark, source, "text_topic", max_files_per_trigger)
    return raw.where(F.col("value").isNotNull()).withColumns(
        {"key_text": decode_utf8("key"), "value_text": decode_utf8("value")}
    )


def start_uppercase_text(spark: SparkSession, source: str, sink: str, checkpoint: str, **trigger) -> StreamingQuery:
    """Upper-case every word and append it to the sink topic, key and position kept."""
    words = new_positions(words_stream(spark, source))
    out = words.select(
        "key", encode_utf8(upper_text("value_text")).alias("value"), "topic", "partition", "offset", "timestamp"
    )
    return _begin(topic_writer(out, sink, checkpoint), trigger)


def start_anagram_counts(spark: SparkSession, source: str, sink: str, checkpoint: str, **trigger) -> StreamingQuery:
    """Emit the running count of each word's anagram key to the count topic, with counts kept in state."""
    keyed = words_stream(spark, source).withColumn("key", anagram_key("value_text"))
    out = count_topic_records(running_count_stream(keyed), "word-counts-v1")
    return _begin(topic_writer(out, sink, checkpoint), trigger)


def person_stream(spark: SparkSession, source: str, registry: DataFrame) -> DataFrame:
    """The persons topic as a stream of decoded records with a ``status``."""
    schemas = subject_schemas(registry, "persons-v1-value")
    raw = read_table_stream(spark, source, "person_topic").where(F.col("value").isNotNull())
    return decode_frames(raw, schemas, PERSON_FIELDS).withColumn("key_text", decode_utf8("key"))


def start_name_counts(
    spark: SparkSession, source: str, registry: DataFrame, sink: str, checkpoint: str, **trigger
) -> StreamingQuery:
    """Emit the running count of each decodable person's name to the count topic."""
    keyed = person_stream(spark, source, registry).withColumn("key", F.col("name"))
    out = count_topic_records(running_count_stream(keyed, F.col("status") == OK), "name-counts-v1")
    return _begin(topic_writer(out, sink, checkpoint), trigger)


def valid_persons_stream(persons: DataFrame) -> DataFrame:
    """Decoded persons whose key equals their id."""
    valid = persons.where((F.col("status") == OK) & (F.col("key_text") == F.col("id")))
    return valid.select("topic", "partition", "offset", "id", "name", "lastname")


def keep_first(state, record):
    if state:
        return state, None
    first = record["name"], record["lastname"], record["partition"], record["offset"]
    return first, (record["id"], *first)


def first_valid_person_stream(persons: DataFrame) -> DataFrame:
    """The first valid record per id of a decoded person stream; the state holds it for lookups."""
    fields = "name string, lastname string, partition int, offset long"
    return keyed_transform(valid_persons_stream(persons), "id", keep_first, fields, f"id string, {fields}")


def report_change(state, record):
    now = record["name"], record["lastname"]
    if now == state:
        return state, None
    return now, (record["partition"], record["offset"], record["id"], *now, *(state or (None, None)))


def start_person_changes(
    spark: SparkSession, source: str, registry: DataFrame, sink: str, checkpoint: str, **trigger
) -> StreamingQuery:
    """Append a person's valid record when its name or lastname differs from the one before, with the old values."""
    persons = new_positions(valid_persons_stream(person_stream(spark, source, registry)))
    names = "name string, lastname string"
    changes = keyed_transform(
        persons, "id", report_change, names,
        f"partition int, offset long, id string, {names}, previous_name string, previous_lastname string",
    )
    writer = changes.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint)
    return _begin(writer, trigger)


def start_person_dedup(
    spark: SparkSession, source: str, registry: DataFrame, sink: str, checkpoint: str, **trigger
) -> StreamingQuery:
    """Append each person id's first valid record, once, to the sink table."""
    firsts = first_valid_person_stream(person_stream(spark, source, registry))
    writer = firsts.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint)
    return _begin(writer, trigger)


def start_message_materialize(
    spark: SparkSession, source: str, registry: DataFrame, table: str, rejects: str, checkpoint: str, **trigger
) -> StreamingQuery:
    """Append every decodable message, resends included, to the message table; bad frames go to rejects."""
    schemas = subject_schemas(registry, f"{MESSAGE_TOPIC}-value")
    raw = read_table_stream(spark, source, "message_topic").where(F.col("value").isNotNull())
    decoded = new_positions(decode_frames(raw, schemas, MESSAGE_FIELDS))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.cache()
        ok = batch.where(F.col("status") == OK).select("partition", "offset", "id", "from", "to", "text")
        bad = batch.where(F.col("status") != OK).select(
            "topic", "partition", "offset", F.col("status").alias("reason"), F.hex("value").alias("value_hex")
        )
        write_batch_table(ok, table, batch_id)
        write_batch_table(bad, rejects, batch_id)
        batch.unpersist()

    writer = decoded.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return _begin(writer, trigger)


def start_message_delivery(
    spark: SparkSession, source: str, registry: DataFrame, transport_factory: Callable[[], Callable[[str], int]],
    outcome_log: str, checkpoint: str, **trigger,
) -> StreamingQuery:
    """POST every decodable message to the REST store in offset order, until the store refuses one.

    A refusal stops its topic partition, and fails the job when the others have
    had their turn.  Started again, the job goes on with the refused message.
    """
    schemas = subject_schemas(registry, f"{MESSAGE_TOPIC}-value")
    raw = read_table_stream(spark, source, "message_topic").where(F.col("value").isNotNull())
    decoded = decode_frames(raw, schemas, MESSAGE_FIELDS).where(F.col("status") == OK)
    messages = new_positions(decoded.select("topic", "partition", "offset", *[f for f, _ in MESSAGE_FIELDS]))
    writer = messages.writeStream.foreachBatch(http_sink(transport_factory, outcome_log))
    return _begin(writer.option("checkpointLocation", checkpoint), trigger)


def start_store_fill(
    spark: SparkSession, source: str, registry: DataFrame, store: VersionedTable, checkpoint: str, **trigger
) -> StreamingQuery:
    """Add the topic's messages to the store, the first of every id by time and offset; stored ones never change."""
    schemas = subject_schemas(registry, f"{MESSAGE_TOPIC}-value")
    raw = read_table_stream(spark, source, "message_topic").where(F.col("value").isNotNull())
    messages = decode_frames(raw, schemas, MESSAGE_FIELDS).where(F.col("status") == OK)

    def fill(batch: DataFrame, batch_id: int) -> None:
        writer = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        add_messages(store, batch, ("timestamp", "offset", "partition"), writer, batch_id)

    writer = messages.writeStream.foreachBatch(fill).option("checkpointLocation", checkpoint)
    return _begin(writer, trigger)


def start_message_ingest(
    spark: SparkSession, posts: str, registry: DataFrame, topic: str, rejects: str, checkpoint: str, **trigger
) -> StreamingQuery:
    """Validate posted bodies: accepted ones go to the message topic as Avro keyed by id, rejects to a table.

    A post's id is its record's offset, so a restarted job gives every message
    the same position again and readers can tell copies from new records.
    """
    schema = next(s for s in subject_schemas(registry, f"{MESSAGE_TOPIC}-value") if s.schema_id == MESSAGE_SCHEMA_ID)
    validated = validate_posts(read_table_stream(spark, posts, "message_posts"))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.cache()
        accepted = batch.where(F.col("status") == 202).select(
            encode_utf8("id").alias("key"),
            encode_frame(schema, {f: F.col(f) for f, _ in MESSAGE_FIELDS}).alias("value"),
            F.lit(MESSAGE_TOPIC).alias("topic"),
            F.lit(0).alias("partition"),
            F.col("post_id").alias("offset"),
            F.col("received_at").alias("timestamp"),
        )
        rejected = batch.where(F.col("status") != 202).select("post_id", "received_at", "status", "error_field", "body")
        write_batch_table(accepted, topic, batch_id)
        write_batch_table(rejected, rejects, batch_id)
        batch.unpersist()

    writer = validated.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return _begin(writer, trigger)


def state_lookup(spark: SparkSession, checkpoint: str, keys: DataFrame, key_col: str = "key", batch_id: int | None = None) -> DataFrame:
    """``keys`` with what a stateful job holds for each: its count or record; absent keys give nulls.

    ``batch_id`` asks for the state as it was after that micro-batch.
    """
    state = state_table(spark, checkpoint, batch_id)
    held = state.withColumnRenamed(state.columns[0], "__key")
    return keys.join(held, keys[key_col] == held["__key"], "left").drop("__key")


def state_size(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Exact number of keys held in a stateful job's state."""
    return state_table(spark, checkpoint).agg(F.count(F.lit(1)).alias("entries"))


def start_uppercase_persons(
    spark: SparkSession, source: str, registry: DataFrame, sink: str, rejects: str, checkpoint: str,
    schema_id: int = 1, **trigger,
) -> StreamingQuery:
    """Upper-case id, name and lastname of each decodable person and write it back as Avro under ``schema_id``.

    The record key is kept as it is; undecodable values go to the reject table
    with their reason.  Every written record carries the trace line of the decoded
    one, and the metric ``TRACED`` in the query's progress counts them.
    """
    schema = next(s for s in subject_schemas(registry, "persons-v1-value") if s.schema_id == schema_id)
    decoded = new_positions(person_stream(spark, source, registry))
    decoded = decoded.observe(TRACED, F.count_if(F.col("status") == OK).alias("records"))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.cache()
        upper = batch.where(F.col("status") == OK).select(
            "key", "topic", "partition", "offset", "timestamp", *[upper_text(f).alias(f) for f, _ in PERSON_FIELDS],
            trace_line(*[f for f, _ in PERSON_FIELDS]).alias("trace"),
        )
        out = upper.select(
            "key", encode_frame(schema, {f: F.col(f) for f, _ in PERSON_FIELDS}).alias("value"), "topic", "partition",
            "offset", "timestamp", "trace",
        )
        bad = batch.where(F.col("status") != OK).select(
            "topic", "partition", "offset", F.col("status").alias("reason"), F.hex("value").alias("value_hex")
        )
        write_batch_table(out, sink, batch_id)
        write_batch_table(bad, rejects, batch_id)
        batch.unpersist()

    writer = decoded.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return _begin(writer, trigger)


def start_subscriber_consume(
    spark: SparkSession, source: str, registry: DataFrame, typed: str, rejects: str, checkpoint: str, **trigger
) -> StreamingQuery:
    """Decode the subscribers topic: 'ok' rows to a typed table, bad frames with their reason to a reject table."""
    schemas = subject_schemas(registry, "subscribers-v1-value")
    raw = read_table_stream(spark, source, "subscriber_topic").where(F.col("value").isNotNull())
    decoded = new_positions(decode_frames(raw, schemas, SUBSCRIBER_FIELDS).withColumn("key_text", decode_utf8("key")))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.cache()
        ok = batch.where(F.col("status") == OK).select(
            "partition", "offset", F.col("key_text").alias("key"), *[f for f, _ in SUBSCRIBER_FIELDS]
        )
        bad = batch.where(F.col("status") != OK).select(
            "partition", "offset", F.col("key_text").alias("key"), F.col("status").alias("reason"),
            F.hex("value").alias("value_hex"),
        )
        write_batch_table(ok, typed, batch_id)
        write_batch_table(bad, rejects, batch_id)
        batch.unpersist()

    writer = decoded.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return _begin(writer, trigger)
