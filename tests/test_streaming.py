"""Streaming jobs give the batch results, also when stopped and restarted between files."""

import json
import os
import time

import pyarrow.parquet as pq
from conftest import data_dir
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from recordflow.functions.avro import decode_frames, encode_frame, from_long_be
from recordflow.functions.utf8 import decode_utf8
from recordflow.plans import ingest, persons, words
from recordflow.sources.records import PERSON_FIELDS
from recordflow.sources.registry import read_registry, subject_schemas

from recordflow.streaming import jobs
from recordflow.streaming.keyed import state_table
from recordflow.streaming.sinks import OUTCOME_SCHEMA, attempts, deliver_in_order, http_sink


def land_in_order(table: str, tables: str, out_dir: str, parts: int, order_col: str = "offset") -> list[str]:
    """Split a landed table into files by ranges of ``order_col``, oldest file first, as a source lands them."""
    t = pq.read_table(os.path.join(tables, f"{table}.parquet")).sort_by(order_col)
    step = (t.num_rows + parts - 1) // parts
    cuts, start = [], 0
    values = t.column(order_col).to_pylist()
    while start < t.num_rows:
        end = min(start + step, t.num_rows)
        while end < t.num_rows and values[end] == values[end - 1]:
            end += 1
        cuts.append((start, end))
        start = end
    os.makedirs(out_dir, exist_ok=True)
    paths = []
    for i, (a, b) in enumerate(cuts):
        path = os.path.join(out_dir, f"part-{i:03d}.parquet")
        pq.write_table(t.slice(a, b - a).cast(t.schema), path)
        os.utime(path, (time.time() - 1000 + i, time.time() - 1000 + i))
        paths.append(path)
    return paths


def hide(paths):
    for p in paths:
        os.rename(p, p + ".later")


def reveal(paths):
    for p in paths:
        os.rename(p + ".later", p)


def test_anagram_counts_stream_restarts_without_recounting(spark, scratch):
    tables = data_dir("sf0.001")
    src = os.path.join(scratch, "words")
    files = land_in_order("text_topic", tables, src, 3)
    hide(files[2:])
    sink, ckpt = os.path.join(scratch, "counts"), os.path.join(scratch, "ckpt")
    jobs.start_anagram_counts(spark, src, sink, ckpt).awaitTermination()
    reveal(files[2:])
    jobs.start_anagram_counts(spark, src, sink, ckpt).awaitTermination()
    out = spark.read.parquet(sink).select(
        "partition", "offset", F.col("key").cast("string").alias("anagram_key"), from_long_be(F.col("value")).alias("count")
    )
    expected = words.anagram_count_topic(spark, tables)
    assert sorted(map(tuple, out.collect())) == sorted(map(tuple, expected.collect()))
    totals = {r["anagram_key"]: r["count"] for r in words.anagram_count_totals(spark, tables).collect()}
    state = state_table(spark, ckpt)
    assert {r["key"]: r["count"] for r in state.collect()} == totals
    known = max(totals, key=totals.get)
    keys = spark.createDataFrame([(1, known), (2, "not a key"), (3, None)], "n int, key string")
    found = {r["n"]: r["count"] for r in jobs.state_lookup(spark, ckpt, keys).collect()}
    assert found == {1: totals[known], 2: None, 3: None}
    earlier = jobs.state_lookup(spark, ckpt, keys, batch_id=0).where("n = 1").first()
    assert 0 < earlier["count"] < totals[known]


def test_counts_include_lower_offsets_that_land_later(spark, scratch):
    src, sink, ckpt = (os.path.join(scratch, n) for n in ("words", "counts", "ckpt"))
    topic = spark.read.parquet(os.path.join(data_dir("sf0.001"), "text_topic.parquet")).where("value is not null").limit(1)
    for offsets in ([5, 6], [1, 5, 2], [1, 7]):
        rows = topic.drop("offset").crossJoin(spark.createDataFrame([(o,) for o in offsets], "offset long"))
        rows.select(topic.columns).coalesce(1).write.mode("append").parquet(src)
        jobs.start_anagram_counts(spark, src, sink, ckpt).awaitTermination()
    got = spark.read.parquet(sink).select("offset", from_long_be(F.col("value")).alias("count")).collect()
    assert sorted(map(tuple, got)) == [(1, 3), (2, 4), (5, 1), (6, 2), (7, 5)]


def test_person_dedup_stream_matches_batch_and_state(spark, scratch):
    tables = data_dir("sf0.001")
    src = os.path.join(scratch, "persons")
    files = land_in_order("person_topic", tables, src, 3)
    hide(files[1:])
    sink, ckpt = os.path.join(scratch, "firsts"), os.path.join(scratch, "ckpt")
    registry = read_registry(spark, tables)
    jobs.start_person_dedup(spark, src, registry, sink, ckpt).awaitTermination()
    reveal(files[1:])
    jobs.start_person_dedup(spark, src, registry, sink, ckpt).awaitTermination()
    got = spark.read.parquet(sink).select("id", "name", "lastname", "partition", "offset")
    expected = persons.dedup_person_topic(spark, tables)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))
    size = jobs.state_size(spark, ckpt).first()["entries"]
    assert size == persons.person_state_size(spark, tables).first()["entries"]


def test_text_name_and_change_streams_match_batches_across_a_restart(spark, scratch):
    tables = data_dir("sf0.001")
    registry = read_registry(spark, tables)
    src, texts = os.path.join(scratch, "persons"), os.path.join(scratch, "words")
    later = [*land_in_order("person_topic", tables, src, 2)[1:], *land_in_order("text_topic", tables, texts, 2)[1:]]
    hide(later)
    for again in (False, True):
        jobs.start_name_counts(spark, src, registry, scratch + "/names", scratch + "/c1").awaitTermination()
        jobs.start_person_changes(spark, src, registry, scratch + "/changes", scratch + "/c2").awaitTermination()
        jobs.start_uppercase_text(spark, texts, scratch + "/upper", scratch + "/c3").awaitTermination()
        if not again:
            reveal(later)
    rows = lambda df: sorted(map(tuple, df.collect()), key=str)
    counts = spark.read.parquet(scratch + "/names").select("partition", "offset", F.col("key").cast("string"), from_long_be(F.col("value")))
    assert rows(counts) == rows(persons.name_count_topic(spark, tables))
    assert rows(spark.read.parquet(scratch + "/changes")) == rows(persons.person_change_feed(spark, tables))
    upper = spark.read.parquet(scratch + "/upper").select("partition", "offset", F.col("value").cast("string").alias("value"))
    expected = words.uppercase_text_topic(spark, tables)
    assert rows(upper) == rows(expected.select("partition", "offset", "value"))


def test_traced_records_are_counted(spark):
    from pyspark.sql import Observation

    traced = Observation("traced")
    assert len(persons.person_trace(spark, data_dir("odd"), traced).collect()) == traced.get["records"] > 0


def test_ingest_stream_writes_topic_and_rejects(spark, scratch):
    tables = data_dir("odd")
    src = os.path.join(scratch, "posts")
    land_in_order("message_posts", tables, src, 2, order_col="post_id")
    topic, rejects, ckpt = (os.path.join(scratch, n) for n in ("topic", "rejects", "ckpt"))
    jobs.start_message_ingest(spark, src, read_registry(spark, tables), topic, rejects, ckpt).awaitTermination()
    frames = spark.read.parquet(topic).select(
        F.col("offset").alias("post_id"), F.col("key").cast("string").alias("key"), F.hex("value").alias("frame_hex"))
    expected = ingest.message_avro_encode(spark, tables)
    assert sorted(map(tuple, frames.collect())) == sorted(map(tuple, expected.collect()))
    rej = spark.read.parquet(rejects).select("post_id", "error_field")
    exp_rej = ingest.message_ingest(spark, tables).where("status = 400").select("post_id", "error_field")
    assert sorted(map(tuple, rej.collect())) == sorted(map(tuple, exp_rej.collect()))


def test_posted_messages_reach_the_table_across_a_restart(spark, scratch):
    tables = data_dir("sf0.001")
    landed, topic, stored = (os.path.join(scratch, d) for d in ("landed", "topic", "stored"))
    posts = spark.read.parquet(os.path.join(tables, "message_posts.parquet"))
    registry = read_registry(spark, tables)
    for half in (0, 1):
        posts.where(F.col("post_id") % 2 == half).coalesce(1).write.mode("append").parquet(landed)
        jobs.start_message_ingest(spark, landed, registry, topic, scratch + "/r1", scratch + "/c1").awaitTermination()
        jobs.start_message_materialize(spark, topic, registry, stored, scratch + "/r2", scratch + "/c2").awaitTermination()
    got = spark.read.parquet(stored).select(F.col("offset").alias("post_id"), "id", "from", "to", "text")
    expected = ingest.message_ingest(spark, tables).where("status = 202").select("post_id", "id", "from", "to", "text")
    assert got.count() > 100
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))


def test_http_delivery_stops_partition_at_first_conflict(spark):
    # Messages and the store's answers are made up for the test: the store replies 201 once per id, then 409.
    rows = [(0, n, "p7", "mara", "ole", "see you at nine") for n in range(3)] + [(1, 5, "p8", "ole", "mara", "fine")]
    df = spark.createDataFrame(rows, "partition int, offset bigint, id string, `from` string, `to` string, text string")

    def store():
        seen = set()

        def post(body):
            msg = json.loads(body)
            if msg["id"] in seen:
                return 409
            seen.add(msg["id"])
            return 201

        return post

    got = {(r["partition"], r["offset"]): (r["status"], r["outcome"]) for r in deliver_in_order(df, store).collect()}
    assert got == {(0, 0): (201, "delivered"), (0, 1): (409, "failed"), (0, 2): (None, "not_attempted"),
                   (1, 5): (201, "delivered")}


def test_http_delivery_fails_on_200(spark):
    df = spark.createDataFrame([(0, 0, "m", "a", "b", "c")], "partition int, offset bigint, id string, `from` string, `to` string, text string")
    got = deliver_in_order(df, lambda: (lambda body: 200)).first()
    assert (got["status"], got["outcome"]) == (200, "failed")
    assert OUTCOME_SCHEMA.names == ["partition", "offset", "id", "status", "outcome"]



def test_http_sink_logs_once_and_skips_delivered_offsets_on_replay(spark, scratch):
    # The store below is made up for the test: it answers 201 for every message and counts requests in a file.
    calls = os.path.join(scratch, "calls.txt")

    def store():
        def post(body):
            with open(calls, "a") as f:
                f.write(json.loads(body)["id"] + "\n")
            return 201

        return post

    rows = [(0, i, f"m-{i}", "a", "b", "c") for i in range(5)]
    batch = spark.createDataFrame(rows, "partition int, offset bigint, id string, `from` string, `to` string, text string")
    log = os.path.join(scratch, "outcomes")
    sink = http_sink(store, log)
    sink(batch, 0)
    sink(batch, 0)
    with open(calls) as f:
        assert sorted(f.read().split()) == [f"m-{i}" for i in range(5)]
    logged = attempts(spark, log)
    assert logged.where("outcome = 'delivered'").count() == 5


def test_a_refused_message_stops_the_stream_and_a_restart_repeats_no_delivered_one(spark, scratch):
    # Messages and the store are made up for the test: the store keeps its ids in a file and answers 409 to known ones.
    registry = read_registry(spark, data_dir("sf0.001"))
    schema = next(s for s in subject_schemas(registry, "events-message-v1-value") if s.schema_id == 6)
    calls = os.path.join(scratch, "calls.txt")

    def store():
        def post(body):
            message = json.loads(body)
            assert list(message) == ["id", "from", "to", "text"]
            with open(calls, "a+") as f:
                f.seek(0)
                known = message["id"] in f.read().split()
                f.write(message["id"] + "\n")
            return 409 if known else 201

        return post

    def land(rows):
        df = spark.createDataFrame(rows, "partition int, offset long, id string").selectExpr("*", "'a' `from`", "'b' `to`", "'c' text")
        value = encode_frame(schema, {f: F.col(f) for f in ("id", "from", "to", "text")})
        envelope = df.select(F.encode("id", "UTF-8").alias("key"), value.alias("value"), F.lit("events-message-v1").alias("topic"), "partition", "offset", F.current_timestamp().alias("timestamp"))
        envelope.coalesce(1).write.mode("append").parquet(scratch + "/topic")

    def deliver():
        query = jobs.start_message_delivery(spark, scratch + "/topic", registry, store, scratch + "/log", scratch + "/ckpt")
        try:
            query.awaitTermination()
        except StreamingQueryException as error:
            return str(error)

    land([(0, 1, "m-1"), (0, 1, "m-1"), (1, 1, "m-9")])
    assert deliver() is None
    land([(0, 1, "m-1"), (0, 2, "m-2"), (0, 3, "m-1"), (0, 4, "m-4"), (1, 2, "m-8")])
    assert "store refused message 'm-1' at partition 0 offset 3 with status 409" in deliver()
    assert "offset 3 with status 409" in deliver()
    with open(calls) as f:
        assert sorted(f.read().split()) == ["m-1", "m-1", "m-1", "m-2", "m-8", "m-9"]
    log = [tuple(r) for r in attempts(spark, scratch + "/log").select("batch_id", "attempt", "partition", "offset", "status").collect()]
    assert sorted(log, key=str) == sorted([
        (0, 1, 0, 1, 201), (0, 1, 1, 1, 201), (1, 1, 0, 2, 201), (1, 1, 0, 3, 409), (1, 1, 0, 4, None), (1, 1, 1, 2, 201),
        (1, 2, 0, 3, 409), (1, 2, 0, 4, None),
    ], key=str)


def test_subscriber_and_uppercase_person_streams(spark, scratch):
    from recordflow.plans import subscribers

    tables = data_dir("odd")
    registry = read_registry(spark, tables)
    subs = os.path.join(scratch, "subs")
    land_in_order("subscriber_topic", tables, subs, 2)
    typed, rejects = os.path.join(scratch, "typed"), os.path.join(scratch, "sub_rejects")
    jobs.start_subscriber_consume(spark, subs, registry, typed, rejects, os.path.join(scratch, "c1")).awaitTermination()
    expected = subscribers.subscriber_avro_consume(spark, tables)
    rows = lambda df: sorted(map(tuple, df.collect()), key=str)
    fields = ["partition", "offset", "key", "id", "name", "age", "is_qa_automation"]
    assert rows(spark.read.parquet(typed).select(fields)) == rows(expected.where("status = 'ok'").select(fields))
    bad = spark.read.parquet(rejects).select("partition", "offset", "key", "reason")
    assert rows(bad) == rows(expected.where("status <> 'ok'").select("partition", "offset", "key", "status"))

    src = os.path.join(scratch, "persons")
    land_in_order("person_topic", tables, src, 2)
    sink, prej = os.path.join(scratch, "upper"), os.path.join(scratch, "person_rejects")
    query = jobs.start_uppercase_persons(spark, src, registry, sink, prej, os.path.join(scratch, "c2"))
    query.awaitTermination()
    written = spark.read.parquet(sink).withColumn("key_text", decode_utf8("key"))
    schemas = subject_schemas(registry, "persons-v1-value")
    upper = decode_frames(written, schemas, PERSON_FIELDS).select("partition", "offset", "key_text", "id", "name", "lastname")
    assert rows(upper) == rows(persons.uppercase_person_topic(spark, tables))
    assert rows(written.select("partition", "offset", "trace")) == rows(persons.person_trace(spark, tables).select("partition", "offset", "trace"))
    assert sum(p["observedMetrics"][jobs.TRACED]["records"] for p in query.recentProgress if p["observedMetrics"]) == written.count()
