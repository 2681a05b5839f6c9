"""Keyed steps give the same records and state as one pass over the whole topic."""

import os
import random

from recordflow.streaming.keyed import RANGE, keyed_transform, new_positions, start_ordered, state_table

SCHEMA = "topic string, partition int, offset long, user string, amount int"


def balance(state, record):
    """Made up for the test: a running balance that a null amount closes, reported when it falls."""
    if record["amount"] is None:
        return None, None
    total = (state[0] if state else 0) + record["amount"]
    return (total, record["offset"]), (record["user"], record["offset"], total) if record["amount"] < 0 else None


def run(spark, scratch, source, steps=True):
    rows = new_positions(spark.readStream.schema(SCHEMA).parquet(source))
    if steps:
        rows = keyed_transform(rows, "user", balance, "total long, last long", "user string, offset long, total long")
    out = rows.writeStream.format("parquet").option("path", scratch + "/out").option("checkpointLocation", scratch + "/ckpt")
    start_ordered(out.trigger(availableNow=True)).awaitTermination()


def test_a_callers_function_runs_in_order_across_restarts(spark, scratch):
    rng = random.Random(3)
    rows = [("t", n % 3, n, rng.choice(["hot"] * 8 + ["a", "b", None]), rng.choice([5, 9, -4, -7, None] if n % 50 == 0 else [5, 9, -4, -7])) for n in range(3000)]
    source = os.path.join(scratch, "in")
    for part in (rows[:1700], rows[1500:1501] + rows[1700:], rows[:40]):  # redelivered copies come along
        shuffled = rng.sample(part, len(part))
        spark.createDataFrame(shuffled, SCHEMA).repartition(3).write.mode("append").parquet(source)
        run(spark, scratch, source)
    states, expected = {}, []
    for _, partition, offset, user, amount in rows:
        if user is not None:
            states[user], out = balance(states.get(user), {"user": user, "offset": offset, "amount": amount})
            expected += [out] if out else []
    got = spark.read.parquet(scratch + "/out").collect()
    assert sorted(map(tuple, got)) == sorted(expected)
    state = {r["user"]: (r["total"], r["last"]) for r in state_table(spark, scratch + "/ckpt").collect()}
    assert state == {user: s for user, s in states.items() if s}
    after_first = state_table(spark, scratch + "/ckpt", batch_id=0)
    assert after_first.columns == ["user", "total", "last"] and after_first.agg({"last": "max"}).first()[0] < 1700


def test_positions_are_kept_as_bits(spark, scratch):
    source = os.path.join(scratch, "in")
    late = [0, 1, RANGE - 1, RANGE, 7 * RANGE + 3]
    for offsets in ([5, 9, 9, 5 * RANGE], late + [9, 5], late):
        spark.createDataFrame([("t", 0, o, None, None) for o in offsets] + [("u", 0, 5, "x", 1)], SCHEMA).write.mode("append").parquet(source)
        run(spark, scratch, source, steps=False)
    got = [(r["topic"], r["offset"]) for r in spark.read.parquet(scratch + "/out").collect()]
    assert sorted(got) == sorted([("t", o) for o in [5, 9, 5 * RANGE, *late]] + [("u", 5)])
    ranges = spark.read.format("statestore").option("stateVarName", "seen").load(scratch + "/ckpt")
    assert ranges.count() == 5  # four of one topic, one of the other
