"""Health reports over all landed topics: positions, gaps, lateness, copies, skew and frames.

These read only the envelope (and the frame header for Avro topics), so the
Parquet scan prunes the value bytes wherever a report does not need them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.functions.avro import header_schema_id
from recordflow.functions.frames import OK
from recordflow.operators.ordering import next_in_group, prior_max
from recordflow.plans.avro_sql import decoded_topic_cte
from recordflow.plans.text_sql import utf8_text_sql
from recordflow.sources.records import READER_FIELDS, avro_records
from recordflow.sources.registry import read_registry, registered_ids
from recordflow.sources.topics import distinct_positions, read_topics

AVRO_TOPIC_TABLES = ("person_topic", "subscriber_topic", "message_topic")


def topic_partition_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic partition: positions, null keys, tombstones, offset and time ranges, missing offsets."""
    env = read_topics(spark, tables_dir).select(
        "topic", "partition", "offset", "timestamp",
        F.col("key").isNull().alias("null_key"), F.col("value").isNull().alias("tombstone"),
    )
    pos = distinct_positions(env)

    def n(c):
        return F.sum(F.col(c).cast("bigint"))

    s = pos.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"), n("null_key").alias("null_keys"), n("tombstone").alias("tombstones"),
        F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"),
        F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts"),
    )
    return s.withColumn("missing_offsets", F.col("max_offset") - F.col("min_offset") + 1 - F.col("records"))


def offset_gap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every maximal run of absent offsets between two present offsets of a partition."""
    pos = read_topics(spark, tables_dir).select("topic", "partition", "offset").distinct()
    nxt = next_in_group(pos, ["topic", "partition"], "next_offset")
    gaps = nxt.where(F.col("next_offset") - F.col("offset") > 1)
    return gaps.select(
        "topic", "partition",
        (F.col("offset") + 1).alias("gap_start"), (F.col("next_offset") - 1).alias("gap_end"),
        (F.col("next_offset") - F.col("offset") - 1).alias("missing"),
    )


def late_record_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records whose timestamp is below the largest timestamp earlier in their partition."""
    pos = distinct_positions(read_topics(spark, tables_dir).select("topic", "partition", "offset", "timestamp"))
    withmax = prior_max(pos, ["topic", "partition"], "timestamp", "prior_max_ts")
    late = withmax.where(F.col("timestamp") < F.col("prior_max_ts"))
    lateness = (F.unix_micros("prior_max_ts") - F.unix_micros("timestamp")) / F.lit(1_000_000.0)
    return late.select("topic", "partition", "offset", "timestamp", "prior_max_ts", lateness.alias("lateness_seconds"))


def redelivery_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positions that occur in more than one row, with their number of copies."""
    env = read_topics(spark, tables_dir).select("topic", "partition", "offset")
    return env.groupBy("topic", "partition", "offset").agg(F.count(F.lit(1)).alias("copies")).where(
        F.col("copies") > 1
    )


def hot_key_report(spark: SparkSession, tables_dir: str, min_share: float = 0.01) -> DataFrame:
    """Record keys holding at least ``min_share`` of their topic's positions; null keys form one group."""
    env = read_topics(spark, tables_dir).select(
        "topic", "partition", "offset", F.make_valid_utf8(F.col("key").cast("string")).alias("key")
    )
    per_key = distinct_positions(env).groupBy("topic", "key").agg(F.count(F.lit(1)).alias("records"))
    per_topic = per_key.groupBy(F.col("topic").alias("t")).agg(F.sum("records").alias("positions"))
    j = per_key.join(per_topic, per_key["topic"] == per_topic["t"])
    share = F.col("records") / F.col("positions")
    return j.where(share >= min_share).select("topic", "key", "records", share.cast("double").alias("share"))


def schema_id_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writer schema ids per Avro topic: records, time range, and whether the registry knows them."""
    env = read_topics(spark, tables_dir, AVRO_TOPIC_TABLES).select(
        "topic", "partition", "offset", "timestamp", header_schema_id(F.col("value")).alias("schema_id")
    )
    framed = distinct_positions(env).where(F.col("schema_id").isNotNull())
    usage = framed.groupBy("topic", "schema_id").agg(
        F.count(F.lit(1)).alias("records"), F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts")
    )
    reg = registered_ids(read_registry(spark, tables_dir)).select(
        F.col("schema_id").alias("r_id"), F.col("subject").alias("r_subject")
    )
    # The registry is a fixed-size table of schemas, not data that grows with the topics.
    j = usage.join(
        F.broadcast(reg),
        (usage["schema_id"] == reg["r_id"]) & (F.concat(usage["topic"], F.lit("-value")) == reg["r_subject"]),
        "left",
    )
    return j.select("topic", "schema_id", "records", "first_ts", "last_ts", F.col("r_id").isNotNull().alias("registered"))


def bad_frame_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every non-tombstone Avro record that does not decode, with its reason and bytes."""
    registry = read_registry(spark, tables_dir)
    parts = []
    for table in AVRO_TOPIC_TABLES:
        bad_value = F.when(F.col("status") != OK, F.col("value")).alias("value")
        df = avro_records(
            spark, tables_dir, table, ["status", bad_value], only_ok=False, registry=registry,
            where=F.col("status") != OK,
        )
        parts.append(df.select(
            "topic", "partition", "offset", F.col("status").alias("reason"), F.hex("value").alias("value_hex")
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out



# Reference SQL (DuckDB) for the jobs above, over views named after the tables.
_ALL_TOPICS = """(
  SELECT * FROM text_topic UNION ALL SELECT * FROM person_topic
  UNION ALL SELECT * FROM subscriber_topic UNION ALL SELECT * FROM message_topic
)"""
_AVRO_TOPICS = """(
  SELECT * FROM person_topic UNION ALL SELECT * FROM subscriber_topic UNION ALL SELECT * FROM message_topic
)"""

TOPIC_PARTITION_SUMMARY_SQL = f"""
WITH pos AS (
  SELECT DISTINCT topic, "partition", "offset", "timestamp", key IS NULL AS null_key, value IS NULL AS tombstone
  FROM {_ALL_TOPICS}
)
SELECT topic, "partition", count(*) AS records,
       count(*) FILTER (WHERE null_key) AS null_keys, count(*) FILTER (WHERE tombstone) AS tombstones,
       min("offset") AS min_offset, max("offset") AS max_offset,
       min("timestamp") AS first_ts, max("timestamp") AS last_ts,
       max("offset") - min("offset") + 1 - count(*) AS missing_offsets
FROM pos GROUP BY topic, "partition"
"""
OFFSET_GAP_REPORT_SQL = f"""
WITH pos AS (SELECT DISTINCT topic, "partition", "offset" FROM {_ALL_TOPICS}),
n AS (SELECT *, lead("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS next_offset FROM pos)
SELECT topic, "partition", "offset" + 1 AS gap_start, next_offset - 1 AS gap_end, next_offset - "offset" - 1 AS missing
FROM n WHERE next_offset - "offset" > 1
"""
LATE_RECORD_REPORT_SQL = f"""
WITH pos AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM {_ALL_TOPICS}),
m AS (
  SELECT *, max("timestamp") OVER (
    PARTITION BY topic, "partition" ORDER BY "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
  ) AS prior_max_ts
  FROM pos
)
SELECT topic, "partition", "offset", "timestamp", prior_max_ts,
       (epoch_us(prior_max_ts) - epoch_us("timestamp")) / 1000000.0 AS lateness_seconds
FROM m WHERE "timestamp" < prior_max_ts
"""
REDELIVERY_REPORT_SQL = f"""
SELECT topic, "partition", "offset", count(*) AS copies FROM {_ALL_TOPICS}
GROUP BY topic, "partition", "offset" HAVING count(*) > 1
"""
HOT_KEY_REPORT_SQL = f"""
WITH pos AS (SELECT DISTINCT topic, "partition", "offset", key FROM {_ALL_TOPICS}),
c AS (SELECT topic, key_text AS key, count(*) AS records
      FROM (SELECT topic, {utf8_text_sql('key')} AS key_text FROM pos) GROUP BY topic, key_text),
t AS (SELECT topic, sum(records) AS positions FROM c GROUP BY topic)
SELECT c.topic, c.key, c.records, c.records / t.positions AS share
FROM c JOIN t USING (topic) WHERE c.records / t.positions >= 0.01
"""
SCHEMA_ID_USAGE_SQL = f"""
WITH pos AS (SELECT DISTINCT topic, "partition", "offset", "timestamp", value FROM {_AVRO_TOPICS}),
h AS (
  SELECT topic, "timestamp",
         CASE WHEN octet_length(value) >= 5 AND substr(hex(value), 1, 2) = '00'
              THEN CAST(('0x' || substr(hex(value), 3, 8)) AS BIGINT) END AS uid
  FROM pos
),
s AS (
  SELECT topic, "timestamp", CAST(CASE WHEN uid >= 2147483648 THEN uid - 4294967296 ELSE uid END AS INTEGER) AS schema_id
  FROM h WHERE uid IS NOT NULL
)
SELECT topic, schema_id, count(*) AS records, min("timestamp") AS first_ts, max("timestamp") AS last_ts,
       EXISTS (SELECT 1 FROM avro_schemas a WHERE a.schema_id = s.schema_id AND a.subject = s.topic || '-value')
         AS registered
FROM s GROUP BY topic, schema_id
"""
BAD_FRAME_QUARANTINE_SQL = (
    "WITH RECURSIVE "
    + decoded_topic_cte("person_topic", "persons-v1-value", READER_FIELDS["person_topic"], "_p") + ","
    + decoded_topic_cte("subscriber_topic", "subscribers-v1-value", READER_FIELDS["subscriber_topic"], "_s") + ","
    + decoded_topic_cte("message_topic", "events-message-v1-value", READER_FIELDS["message_topic"], "_m")
    + """
SELECT topic, "partition", "offset", status AS reason, hex(value) AS value_hex FROM decoded_p WHERE status <> 'ok'
UNION ALL
SELECT topic, "partition", "offset", status, hex(value) FROM decoded_s WHERE status <> 'ok'
UNION ALL
SELECT topic, "partition", "offset", status, hex(value) FROM decoded_m WHERE status <> 'ok'
"""
)
