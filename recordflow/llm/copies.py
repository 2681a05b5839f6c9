"""Link near-duplicate documents with circulant MinHash and exact Jaccard similarity.

A document is the set of its distinct runs of five words.  Two fixed
permutations make the whole signature: the first scatters the runs, the second,
shifted one step further for every coordinate, orders them.  Documents that
agree in all rows of some band are candidates.

Equal sets are one class from the start.  Candidates form clusters, and each
cluster is compared on full sets in a task of its own, which returns links that
hold its groups together instead of all similar pairs.  Clusters too large for
a task are dealt into blocks, and every pair of blocks is compared.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.llm.tables import read
from recordflow.llm.textbytes import SPACED, mixed, shingles, text_chunks, words
from recordflow.operators.graph import connected_components
from recordflow.session import written

WIDTH = 5
SIMILAR = 85  # per cent
ROWS = 7
MISSED = 1e-6  # chance that a pair at the threshold shares no band
BLOCK_RUNS = 250_000
CHUNK = 1 << 20
FILTER_SLOTS = 1 << 20


def bands_for(similar: int) -> int:
    """How many bands find pairs of this similarity, in per cent."""
    return math.ceil(math.log(MISSED) / math.log1p(-((similar / 100) ** ROWS))) if similar < 100 else 1


def run_sets(column: pa.Array) -> Iterator[list[np.ndarray]]:
    """The sorted distinct run hashes of every text, slice by slice."""
    for _, data, offsets in text_chunks(column, CHUNK):
        keys, _, _, first = words(data, offsets, SPACED)
        found, index = shingles(keys, first, WIDTH)
        yield [np.unique(found[a:b]) for a, b in zip(index[:-1], index[1:])]


def signatures(sets: list[np.ndarray], size: int = bands_for(SIMILAR) * ROWS) -> np.ndarray:
    """Circulant MinHash values, one row for each non-empty set."""
    items = (mixed(np.concatenate(sets)) >> np.uint64(32)).astype(np.uint32)
    starts = np.concatenate([[0], np.cumsum([len(s) for s in sets])[:-1]])
    out, x, y = np.empty((size, len(sets)), np.uint32), np.empty_like(items), np.empty_like(items)
    for shift in range(size):
        np.add(items, np.uint32(shift), out=x)
        for right, factor in ((16, 0x7FEB352D), (15, 0x846CA68B)):
            np.right_shift(x, np.uint32(right), out=y)
            np.bitwise_xor(x, y, out=x)
            np.multiply(x, np.uint32(factor), out=x)
        np.right_shift(x, np.uint32(16), out=y)
        np.bitwise_xor(x, y, out=x)
        out[shift] = np.minimum.reduceat(x, starts)
    return out.T


def band_keys(values: np.ndarray) -> np.ndarray:
    """One key per band, different for different bands."""
    out = np.tile(np.arange(1, values.shape[1] // ROWS + 1, dtype=np.uint64), (len(values), 1))
    for row in range(ROWS):
        out = mixed(out * np.uint64(0x9E3779B97F4A7C15) + values[:, row::ROWS])
    return out


def _described(documents: DataFrame, similar: int) -> DataFrame:
    """Per document the size and a hash of its set, and its band keys."""
    keys, size = pa.list_(pa.int64()), bands_for(similar) * ROWS

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for sets in run_sets(batch["text"]):
                full = [s for s in sets if len(s)]
                bands = iter(band_keys(signatures(full, size)).view(np.int64) if full else ())
                sizes = [len(s) for s in sets]
                hashes = np.array([mixed(s).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)
                lists = pa.array([next(bands) if n else [] for n in sizes], keys)
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(at, len(sets)), pa.array(sizes, pa.int64()), pa.array(hashes), lists], names=["doc_id", "n_shingles", "set_hash", "bands"])
                at += len(sets)

    return documents.select("doc_id", "text").mapInArrow(describe, "doc_id long, n_shingles long, set_hash long, bands array<long>")


def similar_links(sets: list[np.ndarray], similar: int = SIMILAR) -> list[tuple[int, int]]:
    """Links between similar sets that connect exactly what all of them would.

    A link between two groups has an end outside the largest group, so members
    of that group need no search of their own.
    """
    sizes = np.array([len(s) for s in sets])
    _, item = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(item, kind="stable")
    holders, starts = owner[order], np.concatenate([[0], np.cumsum(np.bincount(item))])
    items = np.split(item, np.cumsum(sizes)[:-1])
    group, links, searched = np.arange(len(sets)), [], np.zeros(len(sets), bool)
    largest = 0
    while len(left := np.flatnonzero(~searched & (group != largest))):
        one = int(left[0])
        searched[one] = True
        shared = np.bincount(np.concatenate([holders[starts[i] : starts[i + 1]] for i in items[one]]), minlength=len(sets))
        close = np.flatnonzero(100 * shared >= similar * (sizes + sizes[one] - shared))
        for other in close:
            if group[other] != group[one]:
                links.append((one, int(other)))
                group[group == group[other]] = group[one]
        largest = np.bincount(group).argmax()
    return links


def _compared(members: DataFrame, similar: int) -> DataFrame:
    """(a, b): links within groups of `cluster`, `i` and `j`, from `doc_id` and `text`."""
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def compare(table: pa.Table) -> pa.Table:
        ids = table["doc_id"].to_numpy()
        sets = [s for part in run_sets(table["text"].combine_chunks()) for s in part]
        links = similar_links(sets, similar)
        return pa.table([pa.array([ids[x[end]] for x in links], pa.int64()) for end in (0, 1)], schema=schema)

    return members.groupBy("cluster", "i", "j").applyInArrow(compare, "a long, b long")


def near_duplicates(documents: DataFrame, similar: int = SIMILAR) -> DataFrame:
    """`doc_id`, `n_shingles`, `component_id` and `kept` of every document.

    Documents are linked if their sets have a Jaccard similarity of `similar`
    per cent or more; `component_id` is the smallest id that links lead to, and the one
    document with that id is kept.  Texts that are null or without words have
    an empty set and stay alone, as do documents without an id.  Rows with the
    same id are kept or dropped by their own texts.
    """
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    described, _ = written(_described(documents, similar))
    full = described.where("n_shingles > 0 and doc_id is not null")
    classes, _ = written(full.groupBy("n_shingles", "set_hash").agg(F.min("doc_id").alias("first"), F.first("bands").alias("bands"), F.count(F.lit(1)).alias("rows")))

    bands = classes.select("first", F.explode("bands").alias("band"))
    buckets = bands.groupBy("band").agg(F.min("first").alias("leader"), F.max("first").alias("last")).where("leader < last")
    candidates = bands.join(buckets, "band").select("first", "leader").distinct()
    clusters = connected_components(candidates, "first", "leader").select(F.col("node").alias("first"), F.col("component").alias("cluster"))
    clusters, _ = written(clusters.join(classes.select("first", "n_shingles", "set_hash"), "first"))

    blocks = clusters.groupBy("cluster").agg(F.ceil(F.sum("n_shingles") / BLOCK_RUNS).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("first"), F.col("blocks")).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda x: (x != F.col("own")) | (F.col("blocks") == 1))
    placed = clusters.join(blocks, "cluster").withColumn("own", own).withColumn("other", F.explode(others))
    placed = placed.select(F.col("first").alias("doc_id"), "cluster", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
    # Most documents are in no cluster; a table of fixed size keeps them out of the shuffle.
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_SLOTS)).cast("int")
    slots = placed.select(slot.alias("slot")).distinct()
    texts = documents.withColumn("slot", slot).join(F.broadcast(slots), "slot", "left_semi").drop("slot")
    links, _ = written(_compared(texts.join(placed, "doc_id"), similar))

    groups = connected_components(links, "a", "b").select(F.col("node").alias("first"), "component")
    shared = classes.select("n_shingles", "set_hash", "first", "rows").join(groups, "first", "left").where("rows > 1 or component is not null")
    component = F.coalesce("component", "first", "doc_id")
    return (
        described.drop("bands")
        .join(shared, ["n_shingles", "set_hash"], "left")
        .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), component).alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-duplicate documents."""
    return near_duplicates(read(spark, tables_dir, "documents"))
