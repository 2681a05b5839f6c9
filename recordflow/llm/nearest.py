"""Approximate nearest neighbours by cosine with multi-index hashing.

Vectors become binary codes by rotations learned on a sample (iterative
quantisation).  A code is cut into bytes, and every byte has a table from its
value to the rows that hold it.  If two codes differ in at most r bits, some
byte differs in at most r / bytes bits, so probing all values that near finds
every code within r.  Those that are within r are ranked by their vectors.

Rows and queries are dealt into blocks, and every pair of blocks is searched in
a task of its own, so no task's memory grows with the table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.llm.tables import read
from recordflow.session import written

SAMPLE = 4096
ROTATIONS = 2
ROW_BLOCK = 1 << 15
QUERY_BLOCK = 1 << 12

BITS = np.array([bin(x).count("1") for x in range(256)], np.uint8)


def _matrix(column: pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _unit(x: np.ndarray) -> np.ndarray:
    x = x / np.abs(x).max(axis=1, keepdims=True)  # keeps squares of very large and very small numbers finite
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def learn_rotations(x: np.ndarray, rotations: int = ROTATIONS, steps: int = 30) -> np.ndarray:
    """Rotations, side by side, that bring unit vectors near corners of the cube."""
    out, dim = [], x.shape[1]
    for seed in range(rotations):
        turn = np.linalg.qr(np.random.default_rng(seed).normal(size=(dim, dim)))[0]
        for _ in range(steps):
            u, _, v = np.linalg.svd(x.T @ np.where(x @ turn > 0, 1.0, -1.0))
            turn = u @ v
        out.append(turn)
    return np.hstack(out)


def encode(x: np.ndarray, rotations: np.ndarray) -> np.ndarray:
    return np.packbits(x @ rotations > 0, axis=1)


def learn_radius(x: np.ndarray, rotations: np.ndarray, k: int, found: float = 0.98) -> int:
    """The number of differing bits that holds the share `found` of the sample's nearest neighbours."""
    queries = x[: max(1, len(x) // 8)]
    near = queries @ x.T
    near[np.arange(len(queries)), np.arange(len(queries))] = -2
    best = np.argsort(-near, axis=1)[:, : min(k, max(1, len(x) - 1))]
    codes = encode(x, rotations)
    apart = BITS[codes[: len(queries), None, :] ^ codes[best]].sum(axis=2, dtype=np.int64)
    return int(np.ceil(np.quantile(apart, found)))


def code_tables(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per byte of the codes: rows ordered by value, and where each value starts."""
    order = np.argsort(codes, axis=0, kind="stable").T
    starts = np.stack([np.searchsorted(np.sort(c), np.arange(257)) for c in codes.T])
    return order, starts


def probe(code: np.ndarray, codes: np.ndarray, tables: tuple[np.ndarray, np.ndarray], radius: int) -> np.ndarray:
    """All rows whose code differs from `code` in at most `radius` bits."""
    order, starts = tables
    hit = np.zeros(len(codes), bool)
    values = np.arange(256)
    for byte, value in enumerate(code):
        for near in values[BITS[values ^ value] <= radius // len(code)]:
            hit[order[byte, starts[byte, near] : starts[byte, near + 1]]] = True
    rows = np.flatnonzero(hit)
    return rows[BITS[codes[rows] ^ code].sum(axis=1, dtype=np.int64) <= radius]


def _search(queries: pa.Table, rows: pa.Table, rotations: np.ndarray, radius: int, k: int) -> list[tuple]:
    ids, x = rows["id"].to_numpy(), _unit(_matrix(rows["v"]))
    codes = encode(x, rotations)
    tables, out = code_tables(codes), []
    asked = _unit(_matrix(queries["v"]))
    for own, vector, code in zip(queries["id"].to_numpy(), asked, encode(asked, rotations)):
        reach = radius
        while True:  # a query with too few rows within the radius looks further
            there = probe(code, codes, tables, reach)
            there = there[ids[there] != own]
            if len(there) >= k or reach >= 8 * len(code):
                break
            reach += len(code)
        score = (x[there] * vector).sum(axis=1)
        if len(there) > k:
            least = np.partition(score, len(score) - k)[-k]
            there, score = there[score >= least], score[score >= least]
        best = np.lexsort((ids[there], -score))[:k]
        out += [(own, ids[there[i]], min(1.0, max(-1.0, score[i]))) for i in best]
    return out


def nearest(vectors: DataFrame, id: str, vector: str, is_query: Column, k: int = 5) -> DataFrame:
    """`query_id`, `rank`, `vec_id`, `score`: the k rows of largest cosine found for each query.

    Vectors that are null, all zero, or hold null, infinite or undefined
    numbers take no part, nor do those of another length than the longest in
    the sample.  Equal scores go to the smaller id.  The model is fitted on the
    `SAMPLE` vectors with the smallest hashes of their ids.
    """
    v = F.col(vector).cast("array<double>")
    fit = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(v, lambda x: x != 0)
    rows, _ = written(vectors.where(F.coalesce(fit, F.lit(False)) & F.col(id).isNotNull()).select(F.col(id).cast("long").alias("id"), v.alias("v"), is_query.alias("asks")))
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("v").toArrow()["v"].to_pylist()
    size = max(map(len, sample), default=0)
    schema = "query_id long, vec_id long, score double"
    if not size:
        return rows.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    known = _unit(np.array([s for s in sample if len(s) == size]))
    rotations = learn_rotations(known)
    radius = learn_radius(known, rotations, k)

    rows = rows.where(F.size("v") == size)
    count = rows.agg(F.count(F.lit(1)).alias("rows"), F.count_if("asks").alias("queries")).first()
    row_blocks, query_blocks = count["rows"] // ROW_BLOCK + 1, count["queries"] // QUERY_BLOCK + 1
    block = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    blocks = rows.select("id", "v", block(row_blocks).alias("i"), every(query_blocks).alias("j"))
    asked = rows.where("asks").select("id", "v", block(query_blocks).alias("j"), every(row_blocks).alias("i"))
    out = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])

    def search(queries: pa.Table, rows: pa.Table) -> pa.Table:
        found = _search(queries, rows, rotations, radius, k) if len(queries) and len(rows) else []
        return pa.table([pa.array([f[n] for f in found], kind) for n, kind in enumerate(out.types)], schema=out)

    found = asked.groupBy("i", "j").cogroup(blocks.groupBy("i", "j")).applyInArrow(search, schema)
    best = F.slice(F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("far"), "vec_id"))), 1, k)
    ranked = found.groupBy("query_id").agg(best.alias("best")).select("query_id", F.posexplode("best").alias("at", "hit"))
    return ranked.select("query_id", (F.col("at") + 1).alias("rank"), "hit.vec_id", (-F.col("hit.far")).alias("score"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding."""
    return nearest(read(spark, tables_dir, "embeddings"), "vec_id", "embedding", F.col("vec_id") % 50 == 0)
