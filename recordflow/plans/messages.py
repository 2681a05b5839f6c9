"""Jobs over the message topic and the message store.

Messages on ``events-message-v1`` are Avro frames under any schema registered
for ``events-message-v1-value``; fields id, from, to, text are read by name and
extra writer fields such as ``channel`` are skipped.  Where a job says "each id
counts once", the id's first decodable record in (offset, partition) order
stands for it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordflow.functions.json_body import MESSAGE_FIELDS
from recordflow.operators.graph import connected_components
from recordflow.operators.ordering import first_by
from recordflow.operators.sketches import approx_distinct
from recordflow.plans.avro_sql import decoded_topic_sql
from recordflow.session import written
from recordflow.sources.records import MESSAGE_FIELDS as MESSAGE_FIELDS_SQL
from recordflow.sources.records import avro_records
from recordflow.sources.tables import read_table
from recordflow.streaming.store import VersionedTable

MESSAGE = list(MESSAGE_FIELDS)
SEED_SCHEMA = "messages array<struct<id: string, `from`: string, `to`: string, text: string>>"


def messages(spark: SparkSession, tables_dir: str, columns: list[str], once: bool = True) -> DataFrame:
    """Decodable message records, one row per position unless copies do no harm (``once=False``)."""
    return avro_records(spark, tables_dir, "message_topic", columns, once=once)


def first_messages(spark: SparkSession, tables_dir: str, extra: tuple[str, ...] = ()) -> DataFrame:
    """The first decodable record of each message id, with its position."""
    df = messages(spark, tables_dir, [*MESSAGE, *extra], once=False)
    return first_by(df, ["id"], ["from", "to", "text", *extra])


def message_materialize_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every decodable message, resends included, with its position; the record key is dropped."""
    return messages(spark, tables_dir, MESSAGE).select("partition", "offset", *MESSAGE)


def message_json_render(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each decodable message as a JSON body in the order id, from, to, text, full and without '' fields."""
    df = messages(spark, tables_dir, MESSAGE)
    full = F.to_json(F.struct(*[F.col(f) for f in MESSAGE]), {"ignoreNullFields": "false"})
    compact = F.to_json(F.struct(*[F.nullif(F.col(f), F.lit("")).alias(f) for f in MESSAGE]))
    return df.select("partition", "offset", full.alias("json_full"), compact.alias("json_compact"))


def message_id_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids with two or more decodable records, how many distinct contents, and their offset range."""
    df = messages(spark, tables_dir, MESSAGE)
    return (
        df.groupBy("id")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count_distinct("from", "to", "text").alias("versions"),
            F.min("offset").alias("first_offset"),
            F.max("offset").alias("last_offset"),
        )
        .where(F.col("records") >= 2)
    )


def message_pair_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct message ids per (from, to) pair, each id counted by its first record."""
    firsts = first_messages(spark, tables_dir)
    return firsts.groupBy("from", "to").agg(F.count(F.lit(1)).alias("messages"))


def sender_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sender: messages, distinct recipients and the time span, each id counted by its first record."""
    firsts = first_messages(spark, tables_dir, extra=("timestamp",))
    return firsts.groupBy("from").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_distinct("to").alias("recipients"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
    )


def message_volume_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decodable messages per UTC hour of record time, late records counted in their own hour."""
    df = messages(spark, tables_dir, ["timestamp"])
    return (
        df.groupBy(F.window("timestamp", "1 hour"))
        .agg(F.count(F.lit(1)).alias("records"))
        .select(F.col("window.start").alias("window_start"), "records")
    )


def hourly_active_senders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct senders per UTC hour of record time (HyperLogLog++, within 5%)."""
    df = messages(spark, tables_dir, ["timestamp", "from"], once=False)
    return (
        df.groupBy(F.window("timestamp", "1 hour"))
        .agg(approx_distinct("from").alias("senders"))
        .select(F.col("window.start").alias("window_start"), "senders")
    )


def store_seed_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(seed_id, position, id, from, to, text) for every element of every seed document."""
    seed = read_table(spark, tables_dir, "store_seed")
    parsed = seed.select("seed_id", F.from_json("document", SEED_SCHEMA)["messages"].alias("messages"))
    return parsed.select("seed_id", F.posexplode("messages").alias("position", "m")).select(
        "seed_id", F.col("position").cast("int").alias("position"), *[F.col(f"m.{f}").alias(f) for f in MESSAGE]
    )


def store_seed_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The store's seed documents as message rows, nothing de-duplicated."""
    return store_seed_messages(spark, tables_dir)


def _ranked_union(parts: list[DataFrame]) -> DataFrame:
    """First row per id across sources ranked by struct(priority, seq1, seq2); null ids are not stored."""
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    rows = rows.where(F.col("id").isNotNull())
    first = F.min(F.struct("priority", "seq1", "seq2", *[F.col(f) for f in MESSAGE[1:]], "source")).alias("f")
    return rows.groupBy("id").agg(first).select("id", *[F.col(f"f.{c}").alias(c) for c in [*MESSAGE[1:], "source"]])


def _store_part(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "message_store").select(
        F.lit(0).alias("priority"), F.lit(0).cast("bigint").alias("seq1"), F.lit(0).cast("bigint").alias("seq2"),
        *MESSAGE, F.lit("store").alias("source"),
    )


def _seed_part(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store_seed_messages(spark, tables_dir).select(
        F.lit(1).alias("priority"), F.col("seed_id").cast("bigint").alias("seq1"),
        F.col("position").cast("bigint").alias("seq2"), *MESSAGE, F.lit("seed").alias("source"),
    )


def load_store(spark: SparkSession, tables_dir: str, store: VersionedTable) -> int:
    """Put the rows of the store table into an empty store, then the seed's ids that it lacks."""
    stored = _ranked_union([_store_part(spark, tables_dir), _seed_part(spark, tables_dir)])
    return store.add(stored.withColumns({"partition": F.lit(None), "offset": F.lit(None)}), 0)


def message_lookup_by_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Look up message ids in the store and its seed; absent ids and null keys give nulls."""
    lookups = read_table(spark, tables_dir, "lookup_keys").where(F.col("store_name") == "messages")
    stored = _ranked_union([_store_part(spark, tables_dir), _seed_part(spark, tables_dir)])
    hits = stored.select(F.col("id").alias("key"), "from", "to", "text", F.lit(True).alias("hit"))
    return lookups.join(hits, "key", "left").select(
        "lookup_id", "key", F.coalesce("hit", F.lit(False)).alias("found"), "from", "to", "text"
    )


def message_store_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The store with topic ids it lacks inserted from their first record; stored rows never change."""
    store = read_table(spark, tables_dir, "message_store")
    firsts = first_messages(spark, tables_dir).select(*MESSAGE)
    new = firsts.join(store.select("id"), "id", "left_anti")
    return store.select(*MESSAGE, F.lit("store").alias("origin")).unionByName(
        new.select(*MESSAGE, F.lit("topic").alias("origin"))
    )


def message_store_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids missing from the store, stored with other content, or only in the store."""
    store = read_table(spark, tables_dir, "message_store").select(
        "id", *[F.col(f).alias(f"s_{f}") for f in MESSAGE[1:]], F.lit(True).alias("in_store")
    )
    firsts = first_messages(spark, tables_dir).withColumn("on_topic", F.lit(True))
    j = firsts.join(store, "id", "full_outer")
    same = F.col("from").eqNullSafe(F.col("s_from")) & F.col("to").eqNullSafe(F.col("s_to")) & F.col("text").eqNullSafe(
        F.col("s_text")
    )
    status = (
        F.when(F.col("in_store").isNull(), F.lit("missing"))
        .when(F.col("on_topic").isNull(), F.lit("store_only"))
        .when(~same, F.lit("differs"))
    )
    return j.select("id", status.alias("status"), "partition", "offset").where(F.col("status").isNotNull())


def message_materialize_until_conflict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcome of delivering each partition's messages in offset order until its first conflict.

    A record conflicts when its id is already in the store or appeared earlier
    in the partition.  The topic is decoded once, into a table of positions and
    ids.  Only the second record of an id can be its first repeat, so Spark
    keeps two per id and task before it shuffles them.  The first conflicts are
    one row per topic partition.
    """
    df, _ = written(messages(spark, tables_dir, ["id"]).select("partition", "offset", "id"))
    nth = F.row_number().over(Window.partitionBy("partition", "id").orderBy("offset"))
    repeats = df.withColumn("nth", nth).where("nth <= 2").where("nth = 2").select("partition", "offset")
    in_store = df.join(read_table(spark, tables_dir, "message_store").select("id"), "id", "left_semi").select("partition", "offset")
    first_conflict = repeats.unionByName(in_store).groupBy("partition").agg(F.min("offset").alias("conflict_offset"))
    out = df.join(F.broadcast(first_conflict), "partition", "left")
    outcome = (
        F.when(F.col("conflict_offset").isNull() | (F.col("offset") < F.col("conflict_offset")), F.lit("delivered"))
        .when(F.col("offset") == F.col("conflict_offset"), F.lit("failed"))
        .otherwise(F.lit("not_attempted"))
    )
    return out.select("partition", "offset", "id", outcome.alias("outcome"))


def message_delivery_past_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a store that refuses repeated ids makes of every message: created, a harmless repeat, or a conflict.

    The store starts with its table's rows, takes the first message of every
    other id and never changes a stored one.
    """
    df = messages(spark, tables_dir, MESSAGE)
    store = read_table(spark, tables_dir, "message_store").select("*", F.lit(None).cast("int").alias("partition"), F.lit(None).cast("long").alias("offset"))
    firsts = first_by(df, ["id"], MESSAGE[1:]).join(store.select("id"), "id", "left_anti")
    served = store.unionByName(firsts).select(F.col("id").alias("s_id"), *[F.col(c).alias(f"s_{c}") for c in [*MESSAGE[1:], "partition", "offset"]])
    same = F.lit(True)
    for f in MESSAGE[1:]:
        same = same & F.coalesce(F.col(f) == F.col(f"s_{f}"), F.lit(False))
    created = (F.col("partition") == F.col("s_partition")) & (F.col("offset") == F.col("s_offset"))
    outcome = F.when(created, "created").when(same, "repeat").otherwise("conflict")
    return df.join(served, F.col("id") == F.col("s_id")).select("partition", "offset", "id", outcome.alias("outcome"))


def user_message_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users grouped into connected components of who messages whom, with component sizes."""
    topic_edges = messages(spark, tables_dir, ["from", "to"], once=False).select(F.col("from").alias("src"), F.col("to").alias("dst"))
    store_edges = (
        read_table(spark, tables_dir, "message_store")
        .where(F.col("from").isNotNull() & F.col("to").isNotNull())
        .select(F.col("from").alias("src"), F.col("to").alias("dst"))
    )
    labels = connected_components(topic_edges.unionByName(store_edges))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select(F.col("node").alias("user_name"), "component", "size")


# Reference SQL (DuckDB) for the jobs above, over views named after the tables.
_MESSAGES_SQL = decoded_topic_sql("message_topic", "events-message-v1-value", MESSAGE_FIELDS_SQL) + """,
ok AS (SELECT * FROM decoded WHERE status = 'ok'),
firsts AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY "offset", "partition") AS rn FROM ok)
  WHERE rn = 1
)
"""
_SEED_CTES = """
seed_docs AS (SELECT seed_id, CAST(json_extract(document, '$.messages') AS JSON[]) AS arr FROM store_seed),
seed AS (
  SELECT seed_id, CAST(position AS INTEGER) AS position,
         json_extract_string(arr[position + 1], '$.id') AS id,
         json_extract_string(arr[position + 1], '$.from') AS "from",
         json_extract_string(arr[position + 1], '$.to') AS "to",
         json_extract_string(arr[position + 1], '$.text') AS text
  FROM (SELECT seed_id, arr, unnest(range(len(arr))) AS position FROM seed_docs)
)
"""

MESSAGE_MATERIALIZE_TABLE_SQL = _MESSAGES_SQL + 'SELECT "partition", "offset", id, "from", "to", text FROM ok'
MESSAGE_JSON_RENDER_SQL = _MESSAGES_SQL + """
SELECT "partition", "offset",
  '{"id":' || CAST(to_json(id) AS VARCHAR) || ',"from":' || CAST(to_json("from") AS VARCHAR)
    || ',"to":' || CAST(to_json("to") AS VARCHAR) || ',"text":' || CAST(to_json(text) AS VARCHAR) || '}' AS json_full,
  '{' || array_to_string(list_filter([
      CASE WHEN id <> '' THEN '"id":' || CAST(to_json(id) AS VARCHAR) END,
      CASE WHEN "from" <> '' THEN '"from":' || CAST(to_json("from") AS VARCHAR) END,
      CASE WHEN "to" <> '' THEN '"to":' || CAST(to_json("to") AS VARCHAR) END,
      CASE WHEN text <> '' THEN '"text":' || CAST(to_json(text) AS VARCHAR) END], lambda x: x IS NOT NULL), ',')
    || '}' AS json_compact
FROM ok
"""
MESSAGE_ID_CONFLICTS_SQL = _MESSAGES_SQL + """
SELECT id, count(*) AS records, count(DISTINCT ["from", "to", text]) AS versions,
       min("offset") AS first_offset, max("offset") AS last_offset
FROM ok GROUP BY id HAVING count(*) >= 2
"""
MESSAGE_PAIR_COUNTS_SQL = _MESSAGES_SQL + 'SELECT "from", "to", count(*) AS messages FROM firsts GROUP BY "from", "to"'
SENDER_ACTIVITY_SQL = _MESSAGES_SQL + """
SELECT "from", count(*) AS messages, count(DISTINCT "to") AS recipients,
       min("timestamp") AS first_ts, max("timestamp") AS last_ts
FROM firsts GROUP BY "from"
"""
MESSAGE_VOLUME_BY_HOUR_SQL = _MESSAGES_SQL + """
SELECT date_trunc('hour', "timestamp") AS window_start, count(*) AS records FROM ok GROUP BY 1
"""
STORE_SEED_LOAD_SQL = "WITH " + _SEED_CTES + 'SELECT seed_id, position, id, "from", "to", text FROM seed'
_STORED_CTES = _SEED_CTES + """,
stored AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY priority, seq1, seq2) AS rn FROM (
      SELECT 0 AS priority, 0 AS seq1, 0 AS seq2, id, "from", "to", text FROM message_store
      UNION ALL
      SELECT 1, seed_id, position, id, "from", "to", text FROM seed WHERE id IS NOT NULL
    )
  ) WHERE rn = 1
)
"""
MESSAGE_LOOKUP_BY_ID_SQL = "WITH " + _STORED_CTES + """
SELECT l.lookup_id, l.key, s.id IS NOT NULL AS found, s."from", s."to", s.text
FROM lookup_keys l LEFT JOIN stored s ON l.key = s.id
WHERE l.store_name = 'messages'
"""
MESSAGE_STORE_UPSERT_SQL = _MESSAGES_SQL + """
SELECT id, "from", "to", text, 'store' AS origin FROM message_store
UNION ALL
SELECT id, "from", "to", text, 'topic' FROM firsts WHERE id NOT IN (SELECT id FROM message_store)
"""
MESSAGE_STORE_RECONCILE_SQL = _MESSAGES_SQL + """
SELECT coalesce(f.id, s.id) AS id,
       CASE WHEN s.id IS NULL THEN 'missing' WHEN f.id IS NULL THEN 'store_only' ELSE 'differs' END AS status,
       f."partition", f."offset"
FROM firsts f FULL OUTER JOIN message_store s ON f.id = s.id
WHERE s.id IS NULL OR f.id IS NULL
   OR f."from" IS DISTINCT FROM s."from" OR f."to" IS DISTINCT FROM s."to" OR f.text IS DISTINCT FROM s.text
"""
MESSAGE_MATERIALIZE_UNTIL_CONFLICT_SQL = _MESSAGES_SQL + """,
c AS (
  SELECT "partition", "offset", id,
         id IN (SELECT id FROM message_store)
         OR row_number() OVER (PARTITION BY "partition", id ORDER BY "offset") > 1 AS conflict
  FROM ok
),
fc AS (SELECT "partition", min("offset") AS first_conflict FROM c WHERE conflict GROUP BY "partition")
SELECT c."partition", c."offset", c.id,
       CASE WHEN fc.first_conflict IS NULL OR c."offset" < fc.first_conflict THEN 'delivered'
            WHEN c."offset" = fc.first_conflict THEN 'failed' ELSE 'not_attempted' END AS outcome
FROM c LEFT JOIN fc ON c."partition" = fc."partition"
"""
MESSAGE_DELIVERY_PAST_CONFLICTS_SQL = _MESSAGES_SQL + """,
served AS (
  SELECT id, "from", "to", text, CAST(NULL AS INTEGER) AS "partition", CAST(NULL AS BIGINT) AS "offset" FROM message_store
  UNION ALL
  SELECT id, "from", "to", text, "partition", "offset" FROM firsts WHERE id NOT IN (SELECT id FROM message_store)
)
SELECT o."partition", o."offset", o.id,
       CASE WHEN o."partition" = s."partition" AND o."offset" = s."offset" THEN 'created'
            WHEN o."from" = s."from" AND o."to" = s."to" AND o.text = s.text THEN 'repeat' ELSE 'conflict' END AS outcome
FROM ok o JOIN served s ON o.id = s.id
"""
USER_MESSAGE_COMPONENTS_SQL = _MESSAGES_SQL + """,
links AS (
  SELECT "from" AS a, "to" AS b FROM ok
  UNION SELECT "from", "to" FROM message_store WHERE "from" IS NOT NULL AND "to" IS NOT NULL
),
und AS (SELECT a, b FROM links UNION SELECT b, a FROM links),
reach AS (
  SELECT a AS node, a AS root FROM und
  UNION
  SELECT u.b, r.root FROM reach r JOIN und u ON u.a = r.node
),
comp AS (SELECT node, min(root) AS component FROM reach GROUP BY node)
SELECT node AS user_name, component, count(*) OVER (PARTITION BY component) AS size FROM comp
"""
