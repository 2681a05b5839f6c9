"""Clusters equal those of a plain search over all centroids, in Python's own whole numbers."""

import hashlib
import math

import numpy as np

from recordflow.llm.clusters import Bisectors, cluster, with_inertia


def plain(rows, k, rounds, seed):
    points = [(i, [math.floor(256 * x) for x in v]) for i, v in rows]
    hashed = sorted((hashlib.sha256(f"{seed}{i}".encode()).hexdigest(), v) for i, v in points)
    centroids = [v for _, v in hashed[:k]]
    far = lambda v, c: sum((a - b) ** 2 for a, b in zip(v, c))
    nearest = lambda v: min((far(v, c), n) for n, c in enumerate(centroids))[::-1]
    for _ in range(rounds):
        members = {}
        for _, v in points:
            members.setdefault(nearest(v)[0], []).append(v)
        for n, vs in members.items():
            centroids[n] = [sum(column) // len(vs) for column in zip(*vs)]
    return sorted((i, *nearest(v)) for i, v in points), centroids


def test_equals_a_plain_search(spark):
    rng = np.random.default_rng(1)
    rows = [(i, [float(x) for x in rng.normal(size=4)]) for i in range(300)] + [(7, [0.5] * 4), (7, [0.5] * 4), (900, [-3.0] * 4)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got, centroids = cluster(df, "vec_id", "embedding", k=9, rounds=4, seed="2:", dims=4)
    expected, known = plain(rows, 9, 4, "2:")
    assert sorted(map(tuple, got.collect())) == expected
    assert centroids.tolist() == known
    total = with_inertia(got, centroids).agg({"distance": "sum", "inertia": "max", "cluster_inertia": "max"}).first()
    assert total["sum(distance)"] == total["max(inertia)"] >= total["max(cluster_inertia)"]


def test_a_vector_halfway_goes_to_the_smaller_number():
    planes = Bisectors.between(np.array([[0, 4], [4, 0], [0, 4]]))
    winner, distance = planes.nearest(np.array([[2, 2], [0, 4], [5, 0]]))
    assert winner.tolist() == [0, 0, 1] and distance.tolist() == [8, 0, 1]


def test_odd_vectors_take_no_part(spark):
    odd = [(1, None), (2, []), (3, [1.0]), (4, [1.0, None]), (5, [1.0, math.nan]), (6, [math.inf, 0.0]), (7, [0.1, -0.1]), (None, [9.0, 9.0])]
    df = spark.createDataFrame([(i, v, 5) for i, v in odd], "vec_id long, embedding array<float>, cluster int")
    got, centroids = cluster(df, "vec_id", "embedding", k=40, rounds=2, seed="", dims=2)
    assert sorted(r["id"] or 0 for r in got.collect()) == [0, 7] and len(centroids) == 1
    got, centroids = cluster(df.limit(0), "vec_id", "embedding", k=3, rounds=2, seed="", dims=2)
    assert got.columns == ["id", "cluster", "distance"] and got.count() == 0 and len(centroids) == 0
    assert with_inertia(got, centroids).count() == 0
