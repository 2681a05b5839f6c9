"""Operators against brute-force versions built from small, odd inputs."""

import random
from collections import Counter, defaultdict

from recordflow.operators.graph import connected_components
from recordflow.operators.ordering import first_by, next_in_group, prior_max, running_count


def rows_with_hot_key(n=3000, seed=7):
    rng = random.Random(seed)
    out, used = [], set()
    for _ in range(n):
        p = rng.randrange(4)
        o = rng.randrange(0, 40000)
        if (p, o) in used:
            continue
        used.add((p, o))
        key = "hot" if rng.random() < 0.35 else (None if rng.random() < 0.02 else f"k{rng.randrange(200)}")
        out.append((key, p, o, rng.randrange(10**6)))
    return out


def test_running_count_equals_row_number(spark):
    rows = rows_with_hot_key()
    df = spark.createDataFrame(rows, "key string, partition int, offset bigint, ts bigint")
    got = {(r["partition"], r["offset"]): r["count"] for r in running_count(df, ["key"], bucket_width=512).collect()}
    seen = Counter()
    expected = {}
    for key, p, o, _ in sorted(rows, key=lambda r: (r[2], r[1])):
        seen[key] += 1
        expected[(p, o)] = seen[key]
    assert got == expected


def test_prior_max_and_next_offset(spark):
    rows = rows_with_hot_key()
    df = spark.createDataFrame(rows, "key string, partition int, offset bigint, ts bigint")
    pm = {(r["partition"], r["offset"]): r["pm"] for r in prior_max(df, ["partition"], "ts", "pm", bucket_width=512).collect()}
    nx = {(r["partition"], r["offset"]): r["nx"] for r in next_in_group(df, ["partition"], "nx", bucket_width=512).collect()}
    by_part = defaultdict(list)
    for _, p, o, ts in rows:
        by_part[p].append((o, ts))
    for p, items in by_part.items():
        items.sort()
        best = None
        for i, (o, ts) in enumerate(items):
            assert pm[(p, o)] == best
            best = ts if best is None else max(best, ts)
            assert nx[(p, o)] == (items[i + 1][0] if i + 1 < len(items) else None)


def test_first_by_keeps_earliest_position(spark):
    rows = [("a", 1, 5, "x"), ("a", 0, 5, "y"), ("a", 0, 2, "z"), ("b", 3, 9, "w"), (None, 0, 1, "n")]
    df = spark.createDataFrame(rows, "key string, partition int, offset bigint, v string")
    got = {r["key"]: (r["offset"], r["partition"], r["v"]) for r in first_by(df, ["key"], ["v"]).collect()}
    assert got == {"a": (2, 0, "z"), "b": (9, 3, "w"), None: (1, 0, "n")}


def test_connected_components_against_union_find(spark):
    rng = random.Random(11)
    edges = [(f"u{rng.randrange(300)}", f"u{rng.randrange(300)}") for _ in range(250)]
    edges += [(f"chain{i}", f"chain{i + 1}") for i in range(40)] + [("solo", "solo")]
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r["node"]: r["component"] for r in connected_components(df).collect()}
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(list)
    for node in list(parent):
        members[find(node)].append(node)
    expected = {node: min(group) for group in members.values() for node in group}
    assert got == expected


def test_connected_components_of_a_long_shuffled_path(spark):
    names = list(range(5000))
    random.Random(5).shuffle(names)
    df = spark.createDataFrame(list(zip(names, names[1:])), "src bigint, dst bigint")
    got = connected_components(df).collect()
    assert len(got) == 5000
    assert {r["component"] for r in got} == {0}


def test_kafka_source_reads_a_whole_topic():
    from recordflow.sources.topics import kafka_options

    assert kafka_options("host:1", "words-v1") == {"kafka.bootstrap.servers": "host:1", "subscribe": "words-v1", "startingOffsets": "earliest"}
