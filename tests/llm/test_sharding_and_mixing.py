"""Sharding and mixing on small rows made up for the tests."""

from collections import Counter, defaultdict

from recordflow.llm.mixing import mix
from recordflow.llm.sharding import assign_shards, ring_nodes, walk_ring


def test_shards_are_even_and_slots_gapless(spark):
    rows = [(i, f"t{i}", 9) for i in range(1003)] + [(None, None, None), (5, "t5", 9), (5, "t5", 9)]
    df = spark.createDataFrame(rows, "k long, text string, shard int")
    slots = defaultdict(list)
    for r in assign_shards(df, "k", shards=7).collect():
        slots[r["shard"]].append(r["slot"])
    assert sum(map(len, slots.values())) == len(rows)
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert assign_shards(df.limit(0), "k").collect() == []


def test_rows_of_a_full_shard_continue_clockwise():
    nodes = [(10, 0), (20, 1), (30, 2)]
    assert walk_ring({5: 6}, nodes, 3) == [(5, 0, 2, 0, 0), (5, 2, 4, 1, 0), (5, 4, 6, 2, 0)]


def test_growing_the_ring_moves_few_rows(spark):
    df = spark.range(4000).withColumnRenamed("id", "k")
    before = {r["k"]: r["shard"] for r in assign_shards(df, "k", shards=8, virtual_nodes=200).collect()}
    after = {r["k"]: r["shard"] for r in assign_shards(df, "k", shards=9, virtual_nodes=200).collect()}
    assert sum(before[k] != after[k] for k in before) < 0.5 * len(before)
    assert len(ring_nodes(8, 200, 1 << 14)) == 1600


def expected_targets(sizes):
    names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    target, open_, left = {}, set(names), 1.5 * sum(sizes.values())
    while open_:
        level = left / sum(weight[s] for s in open_)
        over = {s for s in open_ if level * weight[s] > 2 * sizes[s]}
        if not over:
            target.update({s: level * weight[s] for s in open_})
            break
        for s in over:
            target[s] = 2.0 * sizes[s]
            left -= target[s]
        open_ -= over
    return target


def test_mix_reaches_targets(spark):
    rows = [(i, "w " * (1 + i * 7 % 50), [None, "b", "a", "ab", "", "é"][i % 11 % 6], "x") for i in range(3000)]
    rows += [(9001, None, "a", "x"), (9002, " \t\n", "only blank", "x")]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, size string")
    got = mix(df, ["doc_id"]).collect()
    assert len(got) == len(rows)
    sizes, taken = Counter(), Counter()
    for r in got:
        assert r["size"] == len((r["text"] or "").split())
        assert 0 <= r["copies"] <= 2
        sizes[r["source"]] += r["size"]
        taken[r["source"]] += r["copies"] * r["size"]
    target = expected_targets(sizes)
    for r in got:
        assert abs(r["target"] - target[r["source"]]) < 1e-6 * max(1, r["target"])
        assert r["source_size"] == sizes[r["source"]]
    assert all(abs(taken[s] - target[s]) <= 2 for s in sizes)
    again = {r["doc_id"]: r["copies"] for r in mix(df.repartition(5), ["doc_id"]).collect()}
    assert again == {r["doc_id"]: r["copies"] for r in got}
    assert mix(df.limit(0), ["doc_id"]).collect() == []
