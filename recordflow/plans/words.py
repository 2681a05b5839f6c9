"""Jobs over the words topic: upper-casing, anagram counts and delivery checks.

Every job counts a (topic, partition, offset) position once and skips
tombstones unless it says otherwise.  Values are decoded from UTF-8 with
invalid sequences replaced, so no record can fail a job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.functions.avro import from_long_be, long_be
from recordflow.functions.text import anagram_key, upper_text
from recordflow.functions.utf8 import decode_utf8, encode_utf8, is_valid_utf8
from recordflow.operators.ordering import first_by, running_count
from recordflow.operators.sketches import approx_distinct
from recordflow.plans.text_sql import upper_sql, utf8_text_sql, utf8_valid_sql
from recordflow.session import written
from recordflow.sources.records import text_records
from recordflow.sources.tables import read_table
from recordflow.sources.topics import read_topic


def anagram_keyed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(partition, offset, value_text, anagram_key) per non-tombstone position."""
    words = text_records(spark, tables_dir, ["value_text"])
    return words.withColumn("anagram_key", anagram_key("value_text"))


def uppercase_text_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every non-tombstone record with its value upper-cased; key and position kept."""
    words = text_records(spark, tables_dir, ["key_text", "value_text"])
    return words.select(
        "partition", "offset", F.col("key_text").alias("key"), upper_text("value_text").alias("value")
    )


def anagram_count_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per anagram key: the contents of the anagram count store."""
    return anagram_keyed(spark, tables_dir).groupBy("anagram_key").agg(F.count(F.lit(1)).alias("count"))


def anagram_count_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The running count of each record's anagram key, as a count topic emits it after every record."""
    keyed = anagram_keyed(spark, tables_dir).select("partition", "offset", "anagram_key")
    return running_count(keyed, ["anagram_key"]).select("partition", "offset", "anagram_key", "count")


def count_topic_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The count topic written, one record per update, and read back into keys and counts."""
    counts = anagram_count_topic(spark, tables_dir)
    topic, _ = written(counts.select("partition", "offset", encode_utf8("anagram_key").alias("key"), long_be(F.col("count")).alias("value")))
    return topic.select(decode_utf8("key").alias("anagram_key"), from_long_be(F.col("value")).alias("count"), F.hex("value").alias("value_hex"))


def anagram_group_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each anagram key, the exact values that produce it and how often each occurs."""
    keyed = anagram_keyed(spark, tables_dir)
    return keyed.groupBy("anagram_key", F.col("value_text").alias("value")).agg(
        F.count(F.lit(1)).alias("occurrences")
    )


def anagram_key_cardinality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate number of distinct anagram keys (HyperLogLog++, within 5%)."""
    return anagram_keyed(spark, tables_dir).agg(approx_distinct("anagram_key").alias("estimate"))


def encode_count_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Anagram counts as count-topic records: UTF-8 key bytes and an 8-byte big-endian count."""
    totals = anagram_count_totals(spark, tables_dir)
    return totals.select(
        F.hex(encode_utf8("anagram_key")).alias("key_hex"), F.hex(long_be(F.col("count"))).alias("value_hex")
    )


def convert_primitive_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every position with string key and value, flagging values that are not valid UTF-8."""
    words = text_records(spark, tables_dir, ["key_text", "value_text", "value"], keep_tombstones=True)
    return words.select(
        "partition",
        "offset",
        F.col("key_text").alias("key"),
        F.col("value_text").alias("value"),
        is_valid_utf8("value").alias("valid_utf8"),
    )


def find_first_record(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """The first record, in (offset, partition) order, whose decoded value equals ``target`` exactly.

    Without a target, looks for the value of the earliest logged send, as a
    producer checks that its first message arrived.
    """
    raw = read_topic(spark, tables_dir, "text_topic")  # copies of a record do not change which is first
    words = raw.withColumns({"key_text": decode_utf8("key"), "value_text": decode_utf8("value")})
    if target is None:
        first_send = read_table(spark, tables_dir, "send_log").orderBy("send_id").select("value").limit(1)
        wanted = F.col("value_text") == first_send.scalar()
    else:
        wanted = F.col("value_text") == F.lit(target)
    return (
        words.where(wanted)
        .orderBy("offset", "partition")
        .limit(1)
        .select("partition", "offset", "timestamp", F.col("key_text").alias("key"), F.col("value_text").alias("value"))
    )


def delivery_receipts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every logged send, whether it reached the topic and at which position.

    The first record matching (topic, key, value) is an aggregate over the
    topic, so common words collapse map-side; sends then join it on those
    three columns, null keys matching null keys.
    """
    raw = read_topic(spark, tables_dir, "text_topic")
    decoded = raw.select(
        "topic", "partition", "offset", "timestamp",
        F.make_valid_utf8(F.col("key").cast("string")).alias("r_key"),
        F.make_valid_utf8(F.col("value").cast("string")).alias("r_value"),
    ).where(F.col("r_value").isNotNull())
    firsts = first_by(decoded, ["topic", "r_key", "r_value"], ["timestamp"])
    sends = read_table(spark, tables_dir, "send_log")
    f = firsts.withColumnRenamed("topic", "r_topic")
    joined = sends.join(
        f,
        (sends["topic"] == f["r_topic"]) & sends["key"].eqNullSafe(f["r_key"]) & (sends["value"] == f["r_value"]),
        "left",
    )
    return joined.select(
        "send_id",
        F.col("r_topic").isNotNull().alias("delivered"),
        f["partition"].alias("partition"),
        f["offset"].alias("offset"),
        f["timestamp"].alias("timestamp"),
    )


# Reference SQL (DuckDB) for the jobs above, over views named after the tables.
_WORDS_CTES = f"""
tpos AS (SELECT DISTINCT topic, "partition", "offset", "timestamp", key, value FROM text_topic),
w AS (
  SELECT topic, "partition", "offset", "timestamp", value IS NULL AS tombstone,
         {utf8_text_sql('key')} AS key_text, {utf8_text_sql('value')} AS value_text,
         {utf8_valid_sql('value')} AS valid_utf8
  FROM tpos
),
a AS (
  SELECT *, array_to_string(list_sort(string_split(replace(value_text, ' ', ''), '')), '') AS anagram_key
  FROM w WHERE NOT tombstone
)
"""
_WORDS_SQL = "WITH " + _WORDS_CTES

UPPERCASE_TEXT_TOPIC_SQL = _WORDS_SQL + f"""
SELECT "partition", "offset", key_text AS key, {upper_sql('value_text')} AS value FROM w WHERE NOT tombstone
"""
ANAGRAM_COUNT_TOPIC_SQL = _WORDS_SQL + """
SELECT "partition", "offset", anagram_key,
       row_number() OVER (PARTITION BY anagram_key ORDER BY "offset", "partition") AS count
FROM a
"""
COUNT_TOPIC_DECODE_SQL = _WORDS_SQL + """,
counts AS (
  SELECT anagram_key, row_number() OVER (PARTITION BY anagram_key ORDER BY "offset", "partition") AS count FROM a
)
SELECT anagram_key, count, printf('%016X', count) AS value_hex FROM counts
"""
ANAGRAM_COUNT_TOTALS_SQL = _WORDS_SQL + "SELECT anagram_key, count(*) AS count FROM a GROUP BY anagram_key"
ANAGRAM_GROUP_MEMBERS_SQL = _WORDS_SQL + """
SELECT anagram_key, value_text AS value, count(*) AS occurrences FROM a GROUP BY anagram_key, value_text
"""
CONVERT_PRIMITIVE_RECORDS_SQL = _WORDS_SQL + """
SELECT "partition", "offset", key_text AS key, value_text AS value, valid_utf8 FROM w
"""
ENCODE_COUNT_RECORDS_SQL = _WORDS_SQL + """
SELECT hex(encode(anagram_key)) AS key_hex, printf('%016X', count(*)) AS value_hex FROM a GROUP BY anagram_key
"""
FIND_FIRST_RECORD_SQL = _WORDS_SQL + """
SELECT "partition", "offset", "timestamp", key_text AS key, value_text AS value
FROM w WHERE value_text = (SELECT value FROM send_log ORDER BY send_id LIMIT 1)
ORDER BY "offset", "partition" LIMIT 1
"""
DELIVERY_RECEIPTS_SQL = _WORDS_SQL + """,
f AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY topic, key_text, value_text ORDER BY "offset", "partition") AS rn
    FROM w WHERE NOT tombstone
  ) WHERE rn = 1
)
SELECT s.send_id, f.topic IS NOT NULL AS delivered, f."partition", f."offset", f."timestamp"
FROM send_log s
LEFT JOIN f ON s.topic = f.topic AND s.key IS NOT DISTINCT FROM f.key_text AND s.value = f.value_text
"""
