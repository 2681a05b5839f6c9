"""Jobs over raw ``POST /messages`` bodies: validation, profiling and Avro encoding.

A post is accepted (202) when its body is one strict JSON object whose id,
from, to and text are present and neither JSON null nor an object or array;
numbers and booleans become their JSON text as written.  Otherwise it is rejected (400)
with the first failing field, or 'body' when the body is not such an object.
The content type is ignored.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.functions.avro import decode_frames, encode_frame
from recordflow.functions.json_body import MESSAGE_FIELDS, parse_message
from recordflow.functions.utf8 import decode_utf8, encode_utf8
from recordflow.plans.messages import _STORED_CTES, _ranked_union, _seed_part, _store_part
from recordflow.session import checkpoint_dir
from recordflow.sources.records import MESSAGE_FIELDS as MESSAGE_READER
from recordflow.sources.registry import read_registry, subject_schemas
from recordflow.sources.tables import read_table
from recordflow.streaming.topic_log import TopicLog

MESSAGE = list(MESSAGE_FIELDS)
MESSAGE_SCHEMA_ID = 6
MESSAGE_TOPIC = "events-message-v1"


def validated_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(post_id, received_at, body, status, error_field, id, from, to, text) for every post."""
    posts = read_table(spark, tables_dir, "message_posts")
    return validate_posts(posts)


def validate_posts(posts: DataFrame) -> DataFrame:
    """Validate a DataFrame of posts (batch or stream) with a ``body`` column."""
    parsed = posts.withColumn("__m", parse_message(F.col("body")))
    return parsed.select(
        *[c for c in posts.columns],
        F.when(F.col("__m.error_field").isNull(), F.lit(202)).otherwise(F.lit(400)).alias("status"),
        F.col("__m.error_field").alias("error_field"),
        *[F.col(f"__m.{f}").alias(f) for f in MESSAGE],
    )


def message_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every post with its status, rejection reason and message fields."""
    v = validated_posts(spark, tables_dir)
    return v.select("post_id", "status", "error_field", *MESSAGE)


def accepted_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validated_posts(spark, tables_dir).where(F.col("status") == 202)


def ingest_reject_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected posts per failing field, with their share of all posts."""
    v = validated_posts(spark, tables_dir)
    per_reason = v.groupBy("error_field").agg(F.count(F.lit(1)).alias("posts"))
    total = v.agg(F.count(F.lit(1))).scalar()
    return per_reason.where(F.col("error_field").isNotNull()).select(
        "error_field", "posts", (F.col("posts") / total).cast("double").alias("share")
    )


def post_field_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per message field, over object bodies: missing, JSON null, non-string and string counts."""
    posts = read_table(spark, tables_dir, "message_posts")
    parsed = posts.select(parse_message(F.col("body")).alias("m")).where("m.is_object")
    fields = [F.struct(F.lit(f).alias("field"), F.col("m.kinds")[n].alias("kind"), F.col(f"m.{f}").alias("text")) for n, f in enumerate(MESSAGE)]
    rows = parsed.select(F.explode(F.array(*fields)).alias("p")).select("p.*")

    def n(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")

    is_string = F.col("kind") == "string"
    return rows.groupBy("field").agg(
        n(F.col("kind") == "absent").alias("missing"),
        n(F.col("kind") == "null").alias("null_value"),
        n(F.col("kind").isin("scalar", "nested")).alias("non_string"),
        n(is_string).alias("string_value"),
        n(is_string & (F.col("text") == "")).alias("empty"),
        n(is_string & (F.col("text") == "null")).alias("null_string"),
    )


def duplicate_message_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids accepted in more than one post, with distinct bodies and the time range."""
    a = accepted_posts(spark, tables_dir)
    return (
        a.groupBy("id")
        .agg(
            F.count(F.lit(1)).alias("posts"),
            F.count_distinct("body").alias("distinct_bodies"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
        )
        .where(F.col("posts") > 1)
    )


def message_frames(spark: SparkSession, tables_dir: str, accepted: DataFrame, schema_id: int = MESSAGE_SCHEMA_ID):
    """Accepted messages as Avro frames under the registered message schema ``schema_id``."""
    registry = read_registry(spark, tables_dir)
    schema = next(s for s in subject_schemas(registry, f"{MESSAGE_TOPIC}-value") if s.schema_id == schema_id)
    if [n for n, _ in schema.fields] != [n for n, _ in MESSAGE_READER]:
        raise ValueError(f"schema {schema_id} is not the message schema id, from, to, text")
    return encode_frame(schema, {f: F.col(f) for f in MESSAGE})


def message_avro_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted posts as the ingest job writes them: keyed by message id, framed under schema 6."""
    a = accepted_posts(spark, tables_dir)
    frame = message_frames(spark, tables_dir, a)
    return a.select("post_id", F.col("id").alias("key"), F.hex(frame).alias("frame_hex"))


def message_end_to_end(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The store after posts flow through validation, the topic and materialization.

    The store keeps what it holds, then seed messages, then accepted posts in
    arrival order; the first row for an id wins.
    """
    posts = accepted_posts(spark, tables_dir).select(
        F.lit(2).alias("priority"), F.unix_micros("received_at").alias("seq1"), F.col("post_id").alias("seq2"),
        *MESSAGE, F.lit("post").alias("source"),
    )
    return _ranked_union([_store_part(spark, tables_dir), _seed_part(spark, tables_dir), posts])


def publish_posts(spark: SparkSession, tables_dir: str, log: TopicLog) -> None:
    """Write accepted posts to a topic of one partition in order of arrival, as Avro keyed by id."""
    accepted = accepted_posts(spark, tables_dir)
    log.append(
        accepted.select(
            F.col("post_id").alias("send_id"), encode_utf8("id").alias("key"),
            message_frames(spark, tables_dir, accepted).alias("value"), F.lit(0).alias("partition"), F.col("received_at").alias("timestamp"),
        ),
        ["timestamp", "send_id"],
    )


def message_publish_receipts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every accepted post landed on a new message topic, with what the topic holds there."""
    log = TopicLog(spark, f"{checkpoint_dir(spark).rstrip('/')}/topic-{uuid4().hex}", MESSAGE_TOPIC)
    publish_posts(spark, tables_dir, log)
    schemas = subject_schemas(read_registry(spark, tables_dir), f"{MESSAGE_TOPIC}-value")
    held = decode_frames(log.read(), schemas, MESSAGE_READER).select("partition", "offset", decode_utf8("key").alias("key"), "text")
    receipts = log.receipts().select(F.col("send_id").alias("post_id"), "partition", "offset", "timestamp")
    return receipts.join(held, ["partition", "offset"]).select("post_id", "partition", "offset", "timestamp", "key", "text")


def posts_read_back(posts: DataFrame, store: DataFrame) -> DataFrame:
    """For every post whether it put its id into the store, and whether the store serves what it posted.

    ``store`` has the position of each message on the topic, where an accepted
    post's offset is its id.  Rejected posts have neither answer.
    """
    served = store.select("id", *[F.col(f).alias(f"stored_{f}") for f in MESSAGE[1:]], "offset")
    found = validate_posts(posts).join(served, "id", "left")
    accepted = F.col("status") == 202
    same = F.lit(True)
    for f in MESSAGE[1:]:
        same = same & F.coalesce(F.col(f) == F.col(f"stored_{f}"), F.lit(False))
    return found.select(
        "post_id", "status", F.when(accepted, F.col("id")).alias("id"),
        F.when(accepted, F.coalesce(F.col("offset") == F.col("post_id"), F.lit(False))).alias("stored"),
        F.when(accepted, same).alias("same_content"),
    )


# Reference SQL (DuckDB) for the jobs above, over views named after the tables.
def _kind_sql(field: str) -> str:
    t = f"json_type(body, '$.{field}')"
    return (
        f"CASE WHEN NOT is_obj THEN NULL WHEN {t} IS NULL THEN 'absent' WHEN {t} = 'NULL' THEN 'null' "
        f"WHEN {t} = 'VARCHAR' THEN 'string' WHEN {t} IN ('OBJECT', 'ARRAY') THEN 'nested' ELSE 'scalar' END"
    )


def _varint_hex_sql(z: str) -> str:
    parts = []
    for k in range(5):
        low = f"(({z} >> {7 * k}) & 127)"
        more = f"CASE WHEN {z} >= {1 << (7 * (k + 1))} THEN 128 ELSE 0 END" if k < 4 else "0"
        byte = f"printf('%02X', {low} | {more})"
        parts.append(byte if k == 0 else f"CASE WHEN {z} >= {1 << (7 * k)} THEN {byte} ELSE '' END")
    return " || ".join(parts)


def _string_hex_sql(col: str) -> str:
    return f"{_varint_hex_sql(f'(2 * octet_length(encode({col})))')} || hex(encode({col}))"


_POSTS_SQL = f"""
WITH p AS (
  SELECT post_id, received_at, body,
         CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS is_obj
  FROM message_posts
),
kinds AS (
  SELECT *, {_kind_sql('id')} AS k_id, {_kind_sql('from')} AS k_from,
            {_kind_sql('to')} AS k_to, {_kind_sql('text')} AS k_text
  FROM p
),
k AS (
  SELECT *,
    CASE WHEN k_id IN ('string', 'scalar') THEN json_extract_string(body, '$.id') END AS v_id,
    CASE WHEN k_from IN ('string', 'scalar') THEN json_extract_string(body, '$.from') END AS v_from,
    CASE WHEN k_to IN ('string', 'scalar') THEN json_extract_string(body, '$.to') END AS v_to,
    CASE WHEN k_text IN ('string', 'scalar') THEN json_extract_string(body, '$.text') END AS v_text
  FROM kinds
),
v AS (
  SELECT *,
    CASE WHEN NOT is_obj THEN 'body' WHEN v_id IS NULL THEN 'id' WHEN v_from IS NULL THEN 'from'
         WHEN v_to IS NULL THEN 'to' WHEN v_text IS NULL THEN 'text' END AS error_field
  FROM k
)
"""

MESSAGE_INGEST_SQL = _POSTS_SQL + """
SELECT post_id, CASE WHEN error_field IS NULL THEN 202 ELSE 400 END AS status, error_field,
       v_id AS id, v_from AS "from", v_to AS "to", v_text AS text
FROM v
"""
INGEST_REJECT_SUMMARY_SQL = _POSTS_SQL + """
SELECT error_field, count(*) AS posts, count(*) / (SELECT count(*) FROM message_posts) AS share
FROM v WHERE error_field IS NOT NULL GROUP BY error_field
"""
POST_FIELD_PROFILE_SQL = _POSTS_SQL + """,
f AS (
  SELECT 'id' AS field, k_id AS kind, v_id AS text FROM v WHERE is_obj
  UNION ALL SELECT 'from', k_from, v_from FROM v WHERE is_obj
  UNION ALL SELECT 'to', k_to, v_to FROM v WHERE is_obj
  UNION ALL SELECT 'text', k_text, v_text FROM v WHERE is_obj
)
SELECT field,
       count(*) FILTER (WHERE kind = 'absent') AS missing,
       count(*) FILTER (WHERE kind = 'null') AS null_value,
       count(*) FILTER (WHERE kind IN ('scalar', 'nested')) AS non_string,
       count(*) FILTER (WHERE kind = 'string') AS string_value,
       count(*) FILTER (WHERE kind = 'string' AND text = '') AS empty,
       count(*) FILTER (WHERE kind = 'string' AND text = 'null') AS null_string
FROM f GROUP BY field
"""
DUPLICATE_MESSAGE_IDS_SQL = _POSTS_SQL + """
SELECT v_id AS id, count(*) AS posts, count(DISTINCT body) AS distinct_bodies,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM v WHERE error_field IS NULL GROUP BY v_id HAVING count(*) > 1
"""
MESSAGE_AVRO_ENCODE_SQL = _POSTS_SQL + f"""
SELECT post_id, v_id AS key,
       '0000000006' || {_string_hex_sql('v_id')} || {_string_hex_sql('v_from')}
         || {_string_hex_sql('v_to')} || {_string_hex_sql('v_text')} AS frame_hex
FROM v WHERE error_field IS NULL
"""
#: Without the timestamp, which is the written record's own.
MESSAGE_PUBLISH_RECEIPTS_SQL = _POSTS_SQL + """
SELECT post_id, 0 AS "partition", row_number() OVER (ORDER BY received_at, post_id) - 1 AS "offset", v_id AS key, v_text AS text
FROM v WHERE error_field IS NULL
"""
MESSAGE_END_TO_END_SQL = _POSTS_SQL + "," + _STORED_CTES.replace("stored AS", "prior AS") + """,
final AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY priority, seq1, seq2) AS rn FROM (
      SELECT 0 AS priority, 0 AS seq1, 0 AS seq2, id, "from", "to", text, 'store' AS source FROM message_store
      UNION ALL
      SELECT 1, seed_id, position, id, "from", "to", text, 'seed' FROM seed WHERE id IS NOT NULL
      UNION ALL
      SELECT 2, epoch_us(received_at), post_id, v_id, v_from, v_to, v_text, 'post' FROM v WHERE error_field IS NULL
    )
  ) WHERE rn = 1
)
SELECT id, "from", "to", text, source FROM final
"""
