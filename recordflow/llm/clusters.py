"""Cluster vectors around centroids, in whole numbers, so every run gives the same result.

The centroid nearest to a vector is found by a tournament.  For every pair of
centroids the plane halfway between them is precomputed as an integer normal
and a threshold; the side of it on which a vector lies says which of the two is
nearer.  One such test per further centroid leaves the nearest, and only its
distance is computed.  A vector on the plane goes to the smaller number.

Rows of the driver and of broadcasts are bounded by the number of centroids,
never by the number of vectors.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.llm.tables import read
from recordflow.session import written

SCALE = 256
LARGEST = 1 << 27  # of a scaled component, so that distances stay exact in 64 bits
BATCH = 1 << 12


@dataclass
class Bisectors:
    """Planes between centroids: `normals[a, b] @ x > thresholds[a, b]` if b is nearer than a."""

    centroids: np.ndarray
    normals: np.ndarray
    thresholds: np.ndarray

    @staticmethod
    def between(centroids: np.ndarray) -> Bisectors:
        norms = (centroids * centroids).sum(axis=1)
        return Bisectors(centroids, 2 * (centroids[None] - centroids[:, None]), norms[None] - norms[:, None])

    def nearest(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of each vector's nearest centroid, and the squared distance to it."""
        winner = np.zeros(len(x), np.int64)
        for challenger in range(1, len(self.centroids)):
            side = np.einsum("ij,ij->i", x, self.normals[winner, challenger])
            winner[side > self.thresholds[winner, challenger]] = challenger
        away = x - self.centroids[winner]
        return winner, np.einsum("ij,ij->i", away, away)


def scaled(vectors: DataFrame, id: str, vector: str, dims: int) -> DataFrame:
    """`id` and `v`, the components times `SCALE`, rounded down, of all vectors that take part.

    A vector takes part if it has `dims` components, none of them null,
    infinite or undefined.  Components too large for exact distances stop the job.
    """
    v = F.col(vector).cast("array<double>")
    whole = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    bounded = lambda x: F.when(F.abs(x) < LARGEST / SCALE, F.floor(x * SCALE)).otherwise(F.raise_error(F.lit(f"a component is {LARGEST // SCALE} or larger")).cast("long"))
    return vectors.where(F.coalesce((F.size(v) == dims) & whole, F.lit(False))).select(F.col(id).alias("id"), F.transform(v, bounded).alias("v"))


def _vectors(column: pa.Array, dims: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dims)


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, len(batch), BATCH):
            yield batch.slice(at, BATCH)


def moved(points: DataFrame, planes: Bisectors) -> np.ndarray:
    """Each centroid as its vectors' mean, rounded down; one without vectors stays."""
    k, dims = planes.centroids.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((k, dims), np.int64), np.zeros(k, np.int64)
        for batch in _parts(batches):
            x = _vectors(batch["v"], dims)
            winner, _ = planes.nearest(x)
            np.add.at(sums, winner, x)
            counts += np.bincount(winner, minlength=k)
        some = np.flatnonzero(counts)
        columns = [np.repeat(some, dims), np.tile(np.arange(dims), len(some)), sums[some].ravel(), np.repeat(counts[some], dims)]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["cluster", "dim", "total", "vectors"])

    exact = lambda name: F.sum(F.col(name).cast("decimal(20,0)")).alias(name)
    sums = points.select("v").mapInArrow(add, "cluster long, dim long, total long, vectors long")
    out = planes.centroids.copy()
    for row in sums.groupBy("cluster", "dim").agg(exact("total"), exact("vectors")).collect():
        out[row["cluster"], row["dim"]] = int(row["total"]) // int(row["vectors"])
    return out


def cluster(vectors: DataFrame, id: str, vector: str, k: int, rounds: int, seed: str, dims: int) -> tuple[DataFrame, np.ndarray]:
    """(`id`, `cluster`, `distance`) per vector that takes part, and the centroids.

    Distances are squared, in units of 1 / `SCALE`.  The `k` vectors whose
    hashes of `seed` and id are smallest start as centroids, equal ids by their
    components; with fewer vectors there are fewer centroids.  Repeated rows
    count as often as they occur, a row without an id starts no centroid, and
    an empty table gives an empty result and no centroids.
    """
    points, delete = written(scaled(vectors, id, vector, dims))
    order = F.sha2(F.concat(F.lit(seed), F.col("id").cast("string")), 256)
    first = points.where("id is not null").orderBy(order, "v").limit(k).select("v").toArrow()["v"].to_pylist()
    if not first:
        return points.select("id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")).limit(0), np.zeros((0, dims), np.int64)
    planes = Bisectors.between(np.array(first, np.int64))
    for _ in range(rounds):
        planes = Bisectors.between(moved(points, planes))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _parts(batches):
            winner, distance = planes.nearest(_vectors(batch["v"], dims))
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(winner, pa.int32()), pa.array(distance)], names=["id", "cluster", "distance"])

    assigned, _ = written(points.mapInArrow(assign, f"id {points.schema['id'].dataType.simpleString()}, cluster int, distance long"))
    delete()
    return assigned, planes.centroids


def with_inertia(assigned: DataFrame, centroids: np.ndarray) -> DataFrame:
    """`assigned` with the distances summed per cluster and over all, and a digest of each centroid."""
    spark = assigned.sparkSession
    sums = {row["cluster"]: row["inertia"] for row in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    rows = [(n, sums.get(n, 0), sum(sums.values()), digest) for n, digest in enumerate(digests)]
    known = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(known), "cluster")


def cluster_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All embeddings of 64 components in 40 clusters, after five rounds."""
    assigned, centroids = cluster(read(spark, tables_dir, "embeddings"), "vec_id", "embedding", k=40, rounds=5, seed="2:", dims=64)
    return with_inertia(assigned, centroids).select(
        F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
