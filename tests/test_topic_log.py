"""Written topics have gapless offsets, and every record's receipt leads to that record."""

import random

from conftest import data_dir
from oracle import duckdb_rows, normalized, spark_rows
from recordflow.plans import ingest, persons


def murmur2(key: bytes) -> int:
    """32-bit MurmurHash2 as signed integer, over bytes read one by one."""
    m, mask = 0x5BD1E995, 0xFFFFFFFF
    h = 0x9747B28C ^ len(key)
    for at in range(0, len(key) - len(key) % 4, 4):
        k = int.from_bytes(key[at : at + 4], "little") * m & mask
        h = (h * m & mask) ^ ((k ^ k >> 24) * m & mask)
    rest = key[len(key) - len(key) % 4 :]
    if rest:
        h = (h ^ int.from_bytes(rest, "little")) * m & mask
    h = (h ^ h >> 13) * m & mask
    h ^= h >> 15
    return h - (1 << 32) if h >> 31 else h


def test_published_posts_have_receipts(spark):
    for tables in ("odd", "sf0.001"):
        got = ingest.message_publish_receipts(spark, data_dir(tables))
        assert got.where("timestamp is null").count() == 0
        assert normalized(spark_rows(got.drop("timestamp"))[1]) == normalized(duckdb_rows(data_dir(tables), ingest.MESSAGE_PUBLISH_RECEIPTS_SQL)[1])


def test_repartitioned_topic(spark):
    topic = spark.read.parquet(data_dir("odd") + "/person_topic.parquet").dropDuplicates(["partition", "offset"]).collect()
    expected, ends, turn = [], [0] * 12, 0
    for r in sorted(topic, key=lambda r: (r["offset"], r["partition"])):
        if r["key"] is None:
            new, turn = turn % 12, turn + 1
        else:
            new = (murmur2(bytes(r["key"])) & 0x7FFFFFFF) % 12
        expected.append((r["partition"], r["offset"], new, ends[new]))
        ends[new] += 1
    assert sorted(map(tuple, persons.person_topic_repartition(spark, data_dir("odd")).collect())) == sorted(expected)
