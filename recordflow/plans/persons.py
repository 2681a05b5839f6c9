"""Jobs over the persons topic: schema resolution, name counts and first-wins de-duplication.

A record is decodable when its frame names a schema registered under
``persons-v1-value`` and its body decodes with no bytes left; fields are read
by name.  A decodable record is valid when its key, decoded from UTF-8, equals
its id exactly.  The de-duplication store keeps the first valid record of each
id in (offset, partition) order and never replaces it.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from recordflow.functions.text import trace_line, upper_text
from recordflow.operators.numbering import numbered
from recordflow.operators.ordering import first_by, previous, running_count
from recordflow.operators.sketches import heavy_hitters
from recordflow.operators.transforms import filter_key_matches_id
from recordflow.plans.avro_sql import decoded_topic_sql
from recordflow.plans.text_sql import upper_sql, utf8_text_sql
from recordflow.plans.words import _WORDS_CTES, anagram_count_totals
from recordflow.session import checkpoint_dir
from recordflow.sources.records import PERSON_FIELDS, avro_records
from recordflow.sources.tables import read_table
from recordflow.sources.topics import TOPIC_TABLES, distinct_positions, read_topic
from recordflow.streaming.topic_log import TopicLog, key_partition

PERSON = ["id", "name", "lastname"]


def persons(spark: SparkSession, tables_dir: str, columns: list[str], once: bool = True) -> DataFrame:
    """Decodable person records, one row per position unless copies do no harm (``once=False``)."""
    return avro_records(spark, tables_dir, "person_topic", columns, once=once)


def valid_persons(spark: SparkSession, tables_dir: str, once: bool = True) -> DataFrame:
    """Decodable person records whose key equals their id."""
    return filter_key_matches_id(persons(spark, tables_dir, ["key_text", *PERSON], once))


def person_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The de-duplication store: the first valid record of each id, with its position."""
    return first_by(valid_persons(spark, tables_dir, once=False), ["id"], ["name", "lastname"])


def person_schema_resolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every non-tombstone position read into (id, name, lastname) by field name, with a status."""
    df = avro_records(spark, tables_dir, "person_topic", ["schema_id", "status", *PERSON], only_ok=False)
    return df.select("partition", "offset", "schema_id", "status", *PERSON)


def dedup_person_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first valid record per person id; later and invalid records are dropped."""
    return person_store(spark, tables_dir).select("id", "name", "lastname", "partition", "offset")


def dedup_drop_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every position the de-duplication drops, with the reason and, for duplicates, the kept record."""
    df = avro_records(spark, tables_dir, "person_topic", ["status", "key_text", "id"], only_ok=False)
    valid = F.col("key_text").isNotNull() & (F.col("key_text") == F.col("id"))
    classified = df.withColumn(
        "reason",
        F.when(F.col("status") != "ok", F.lit("undecodable")).when(~F.coalesce(valid, F.lit(False)), "key_mismatch"),
    )
    kept = first_by(classified.where(F.col("reason").isNull()), ["id"], []).select(
        "id", F.col("partition").alias("kept_partition"), F.col("offset").alias("kept_offset")
    )
    dup = (
        classified.where(F.col("reason").isNull())
        .join(kept, "id")
        .where((F.col("partition") != F.col("kept_partition")) | (F.col("offset") != F.col("kept_offset")))
        .select("partition", "offset", F.lit("duplicate").alias("reason"), "id", "kept_partition", "kept_offset")
    )
    invalid = classified.where(F.col("reason").isNotNull()).select(
        "partition",
        "offset",
        "reason",
        F.when(F.col("reason") == "undecodable", F.lit(None)).otherwise(F.col("id")).cast("string").alias("id"),
        F.lit(None).cast("int").alias("kept_partition"),
        F.lit(None).cast("bigint").alias("kept_offset"),
    )
    return invalid.unionByName(dup)


def person_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per id with valid records: how many, how many distinct (name, lastname) pairs, and the first name."""
    v = valid_persons(spark, tables_dir)
    return v.groupBy("id").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("name", "lastname").alias("variants"),
        F.min(F.struct("offset", "partition", "name"))["name"].alias("first_name"),
    )


def person_state_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Look up ids in the de-duplication store; absent ids and null keys give nulls."""
    lookups = read_table(spark, tables_dir, "lookup_keys").where(F.col("store_name") == "persons")
    store = person_store(spark, tables_dir).select(F.col("id").alias("key"), "name", "lastname", F.lit(True).alias("hit"))
    return lookups.join(store, "key", "left").select(
        "lookup_id", "key", F.coalesce("hit", F.lit(False)).alias("found"), "name", "lastname"
    )


def person_state_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact number of ids in the de-duplication store."""
    return valid_persons(spark, tables_dir, once=False).select("id").distinct().agg(F.count(F.lit(1)).alias("entries"))


def person_trace(spark: SparkSession, tables_dir: str, traced: Observation | None = None) -> DataFrame:
    """Decodable records passed through with an 'id name lastname' trace line.

    Once the result has been computed, ``traced.get["records"]`` is the number of records traced.
    """
    df = persons(spark, tables_dir, PERSON).select("partition", "offset", *PERSON, trace_line(*PERSON).alias("trace"))
    return df.observe(traced or Observation("traced_persons"), F.count(F.lit(1)).alias("records"))


def person_topic_repartition(spark: SparkSession, tables_dir: str, partitions: int = 12) -> DataFrame:
    """Rewrite the topic so that each key lies in one partition; gives the old and new position of every record.

    Records without a key take the new partitions in turn.
    """
    old = distinct_positions(read_topic(spark, tables_dir, "person_topic"))
    turns, delete = numbered(old.where("key is null"), [], ["offset", "partition"], "turn")
    keyed = old.where("key is not null").withColumn("new_partition", key_partition(F.col("key"), partitions))
    dealt = keyed.unionByName(turns.withColumn("new_partition", (F.col("turn") % partitions).cast("int")).drop("turn"))
    # The sender's number leads back to the old position.
    sent = dealt.select(
        "key", "value", "timestamp", F.col("new_partition").alias("partition"), F.col("offset").alias("old_offset"),
        F.col("partition").alias("old_partition"), (F.col("offset") * F.lit(1 << 16) + F.col("partition")).alias("send_id"),
    )
    log = TopicLog(spark, f"{checkpoint_dir(spark).rstrip('/')}/topic-{uuid4().hex}", TOPIC_TABLES["person_topic"])
    log.append(sent, ["old_offset", "old_partition"])
    delete()
    return log.receipts().select(
        (F.col("send_id") % F.lit(1 << 16)).cast("int").alias("partition"), F.floor(F.col("send_id") / F.lit(1 << 16)).alias("offset"),
        F.col("partition").alias("new_partition"), F.col("offset").alias("new_offset"),
    )


def person_change_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid records whose name or lastname differs from the person's valid record before, with the old values."""
    df = valid_persons(spark, tables_dir).select("partition", "offset", *PERSON)
    names = F.struct("name", "lastname")
    before = previous(df.withColumn("now", names), ["id"], "now", "before")
    changed = before.where(~F.col("now").eqNullSafe(F.col("before")))
    old = [F.col(f"before.{f}").alias(f"previous_{f}") for f in ("name", "lastname")]
    return changed.select("partition", "offset", *PERSON, *old)


def uppercase_person_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decodable records with id, name and lastname upper-cased and the record key untouched."""
    df = persons(spark, tables_dir, ["key_text", *PERSON])
    return df.select(
        "partition", "offset", F.col("key_text").alias("key"), *[upper_text(f).alias(f) for f in PERSON]
    )


def uppercase_dedup_person(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upper-case first, then keep the first record whose untouched key equals the upper-cased id."""
    df = persons(spark, tables_dir, ["key_text", *PERSON], once=False).select(
        "partition", "offset", "key_text", *[upper_text(f).alias(f) for f in PERSON]
    )
    valid = filter_key_matches_id(df)
    return first_by(valid, ["id"], ["name", "lastname"]).select("id", "name", "lastname", "partition", "offset")


def name_count_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decodable records per exact name: the contents of the name count store."""
    return persons(spark, tables_dir, ["name"]).groupBy("name").agg(F.count(F.lit(1)).alias("count"))


def name_count_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The running count of each decodable record's name, emitted after every record."""
    df = persons(spark, tables_dir, ["name"]).select("partition", "offset", "name")
    return running_count(df, ["name"]).select("partition", "offset", "name", "count")


def name_heavy_hitters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names holding at least 1% of decodable records, counted within 0.1% of all records."""
    names = persons(spark, tables_dir, ["name"])
    return heavy_hitters(names, "name", min_share=0.01, max_error_share=0.001)


def count_state_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Look up keys in the anagram or name count store; absent keys and null keys give null."""
    lookups = read_table(spark, tables_dir, "lookup_keys").where(F.col("store_name").isin("anagram_counts", "name_counts"))
    stores = (
        anagram_count_totals(spark, tables_dir)
        .select(F.lit("anagram_counts").alias("store_name"), F.col("anagram_key").alias("key"), "count")
        .unionByName(
            name_count_totals(spark, tables_dir).select(
                F.lit("name_counts").alias("store_name"), F.col("name").alias("key"), "count"
            )
        )
    )
    return lookups.join(stores, ["store_name", "key"], "left").select("lookup_id", "store_name", "key", "count")


# Reference SQL (DuckDB) for the jobs above, over views named after the tables.
_PERSONS_SQL = decoded_topic_sql("person_topic", "persons-v1-value", PERSON_FIELDS) + f""",
p AS (SELECT *, {utf8_text_sql('key')} AS key_text FROM decoded),
ok AS (SELECT * FROM p WHERE status = 'ok'),
valid AS (SELECT * FROM ok WHERE key_text = id),
store AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY "offset", "partition") AS rn FROM valid)
  WHERE rn = 1
)
"""

PERSON_SCHEMA_RESOLUTION_SQL = _PERSONS_SQL + """
SELECT "partition", "offset", schema_id, status, id, name, lastname FROM p
"""
DEDUP_PERSON_TOPIC_SQL = _PERSONS_SQL + 'SELECT id, name, lastname, "partition", "offset" FROM store'
DEDUP_DROP_AUDIT_SQL = _PERSONS_SQL + """
SELECT "partition", "offset",
       CASE WHEN status <> 'ok' THEN 'undecodable' ELSE 'key_mismatch' END AS reason,
       CASE WHEN status = 'ok' THEN id END AS id,
       CAST(NULL AS INTEGER) AS kept_partition, CAST(NULL AS BIGINT) AS kept_offset
FROM p WHERE status <> 'ok' OR key_text IS NULL OR key_text <> id
UNION ALL
SELECT v."partition", v."offset", 'duplicate', v.id, s."partition", s."offset"
FROM valid v JOIN store s ON v.id = s.id
WHERE NOT (v."partition" = s."partition" AND v."offset" = s."offset")
"""
PERSON_NAME_VARIANTS_SQL = _PERSONS_SQL + """
SELECT id, count(*) AS records, count(DISTINCT [name, lastname]) AS variants,
       first(name ORDER BY "offset", "partition") AS first_name
FROM valid GROUP BY id
"""
PERSON_STATE_LOOKUP_SQL = _PERSONS_SQL + """
SELECT l.lookup_id, l.key, s.id IS NOT NULL AS found, s.name, s.lastname
FROM lookup_keys l LEFT JOIN store s ON l.key = s.id
WHERE l.store_name = 'persons'
"""
PERSON_STATE_SIZE_SQL = _PERSONS_SQL + "SELECT count(DISTINCT id) AS entries FROM valid"
PERSON_TRACE_SQL = _PERSONS_SQL + """
SELECT "partition", "offset", id, name, lastname, id || ' ' || name || ' ' || lastname AS trace FROM ok
"""
PERSON_CHANGE_FEED_SQL = _PERSONS_SQL + """,
before AS (
  SELECT *, lag(name) OVER w AS previous_name, lag(lastname) OVER w AS previous_lastname, row_number() OVER w AS n
  FROM valid WINDOW w AS (PARTITION BY id ORDER BY "offset", "partition")
)
SELECT "partition", "offset", id, name, lastname, previous_name, previous_lastname
FROM before WHERE n = 1 OR name <> previous_name OR lastname <> previous_lastname
"""
UPPERCASE_PERSON_TOPIC_SQL = _PERSONS_SQL + f"""
SELECT "partition", "offset", key_text AS key,
       {upper_sql('id')} AS id, {upper_sql('name')} AS name, {upper_sql('lastname')} AS lastname
FROM ok
"""
UPPERCASE_DEDUP_PERSON_SQL = _PERSONS_SQL + f""",
up AS (
  SELECT "partition", "offset", key_text,
         {upper_sql('id')} AS id, {upper_sql('name')} AS name, {upper_sql('lastname')} AS lastname
  FROM ok
)
SELECT id, name, lastname, "partition", "offset" FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY "offset", "partition") AS rn FROM up WHERE key_text = id
) WHERE rn = 1
"""
NAME_COUNT_TOTALS_SQL = _PERSONS_SQL + "SELECT name, count(*) AS count FROM ok GROUP BY name"
NAME_COUNT_TOPIC_SQL = _PERSONS_SQL + """
SELECT "partition", "offset", name, row_number() OVER (PARTITION BY name ORDER BY "offset", "partition") AS count
FROM ok
"""
COUNT_STATE_LOOKUP_SQL = _PERSONS_SQL + "," + _WORDS_CTES + """
SELECT l.lookup_id, l.store_name, l.key, c.count
FROM lookup_keys l LEFT JOIN (
  SELECT 'anagram_counts' AS store_name, anagram_key AS key, count(*) AS count FROM a GROUP BY anagram_key
  UNION ALL
  SELECT 'name_counts', name, count(*) FROM ok GROUP BY name
) c ON l.store_name = c.store_name AND l.key = c.key
WHERE l.store_name IN ('anagram_counts', 'name_counts')
"""
