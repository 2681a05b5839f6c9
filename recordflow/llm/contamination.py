"""Find benchmark passages in documents with a prefix-filtered containment join.

A benchmark item is cut into windows of consecutive words.  A document holds a
window only if it holds the window's rarest word, so that word alone is the
window's prefix in the join.  Words are ordered by how often the documents use
them.  Each hit must have room for the window around it, and then all words are
compared.

Workers look for prefix words with bit tables of a fixed size: one of the
prefix words, one of these with a neighbour from their windows.  What passes is
joined with the windows in Spark, so benchmarks of any size work.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.llm.tables import read
from recordflow.llm.textbytes import ALNUM, mixed, text_chunks, words
from recordflow.session import written

WINDOW = 13
TABLE_BITS = 22
LEAST_SHARE = 20  # contaminated from one hit word in this many


def _slots(keys: np.ndarray) -> np.ndarray:
    return (keys.view(np.uint64) >> np.uint64(64 - TABLE_BITS)).astype(np.int64)


def _pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """One key for two neighbouring words; 0 stands for no neighbour."""
    return mixed(left * np.uint64(3) + right)


def _bit_table(keys: DataFrame, column: str) -> np.ndarray:
    """A table of 2**TABLE_BITS flags with those of all keys set."""
    table = np.zeros(1 << TABLE_BITS, bool)
    slots = keys.select(F.shiftrightunsigned(column, 64 - TABLE_BITS).alias("slot")).distinct().toArrow()["slot"]
    table[slots.to_numpy()] = True
    return table


def _phrase(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> str:
    return b" ".join(data[a:b].tobytes() for a, b in zip(starts, ends)).lower().decode("utf-8", "replace")


def item_windows(items: DataFrame, window: int = WINDOW) -> DataFrame:
    """(item_id, phrase, size, words) of every run of `window` words; shorter items are one window."""
    schema = pa.schema([("item_id", pa.string()), ("phrase", pa.string()), ("size", pa.int32()), ("words", pa.list_(pa.int64()))])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, data, offsets in text_chunks(batch["text"]):
                keys, a, b, first = words(data, offsets, ALNUM)
                for text in range(len(offsets) - 1):
                    low, high = first[text], first[text + 1]
                    size = min(window, high - low)
                    spans = [(s, s + size) for s in range(low, high - size + 1)] if size else []
                    if spans:
                        rows = [[batch["item_id"][at + text].as_py()] * len(spans), [_phrase(data, a[s:e], b[s:e]) for s, e in spans], [int(size)] * len(spans), [keys[s:e].view(np.int64) for s, e in spans]]
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(rows, schema.types)], schema=schema)

    return items.select(F.col("item_id").cast("string").alias("item_id"), "text").mapInArrow(cut, "item_id string, phrase string, size int, words array<long>")


def word_counts(documents: DataFrame, wanted: np.ndarray) -> DataFrame:
    """(word, count) over all texts, for words whose flag is set in `wanted`."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in text_chunks(batch["text"]):
                keys = words(data, offsets, ALNUM)[0]
                found, counts = np.unique(keys[wanted[_slots(keys)]], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(counts)], names=["word", "count"])

    return documents.select("text").mapInArrow(count, "word long, count long").groupBy("word").agg(F.sum("count").alias("count"))


def _hits(documents: DataFrame, prefixes: np.ndarray, pairs: np.ndarray, window: int) -> DataFrame:
    """Per document its number of words and the words around each possible prefix word."""
    names = [n for n in documents.columns if n != "text"]
    hit = pa.list_(pa.struct([("word", pa.int64()), ("at", pa.int64()), ("from", pa.int64()), ("near", pa.string())]))

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, found = [], []
            for _, data, offsets in text_chunks(batch["text"]):
                keys, a, b, first = words(data, offsets, ALNUM)
                padded = np.concatenate([[np.uint64(0)], keys, [np.uint64(0)]])
                at = np.flatnonzero(prefixes[_slots(keys)])
                own = keys[at]
                passed = pairs[_slots(_pair(own, padded[at + 2]))] | pairs[_slots(_pair(padded[at], own))] | pairs[_slots(_pair(own, np.zeros_like(own)))]
                at = at[passed]
                text = np.searchsorted(first, at, side="right") - 1
                hits: list[list] = [[] for _ in range(len(offsets) - 1)]
                for word, t in zip(at, text):
                    low, high = max(first[t], word - window + 1), min(first[t + 1], word + window)
                    hits[t].append({"word": int(keys[word].view(np.int64)), "at": int(word - first[t]), "from": int(low - first[t]), "near": _phrase(data, a[low:high], b[low:high])})
                counts += np.diff(first).tolist()
                found += hits
            yield pa.RecordBatch.from_arrays([*(batch[n] for n in names), pa.array(counts, pa.int64()), pa.array(found, hit)], names=[*names, "n_words", "hits"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema if f.name != "text")
    return documents.mapInArrow(look, f"{schema}, n_words long, hits array<struct<word: long, at: long, `from`: long, near: string>>")


def contamination(documents: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """`doc_id`, `text_key`, `n_words`, `n_hit`, `items` and `contaminated` for every document.

    `n_hit` counts the words inside any occurrence of any window, and `items`
    lists the ids, as strings, of the items with such windows.  Null and empty
    texts have no words, and items without words match nothing.  `text_key` is
    a hash of the text, which tells documents with the same id apart.
    """
    windows, _ = written(item_windows(items, window))
    vocabulary = windows.select(F.explode("words").alias("word"))
    counts = word_counts(documents, _bit_table(vocabulary, "word"))
    phrases = windows.groupBy("phrase", "size").agg(F.array_sort(F.collect_set("item_id")).alias("items"), F.first("words").alias("words"))
    placed = phrases.select("phrase", "size", "items", "words", F.posexplode("words").alias("place", "word")).join(counts, "word", "left")
    rarest = F.min_by(F.struct("word", "place"), F.struct(F.coalesce("count", F.lit(0)), "word", "place"))
    prefixed = placed.groupBy("phrase", "size").agg(F.first("items").alias("items"), F.first("words").alias("words"), rarest.alias("prefix"))
    prefixed, _ = written(prefixed.select("phrase", "size", "items", "words", "prefix.word", "prefix.place"))

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for keys, place in zip(batch["words"].to_pylist(), batch["place"].to_pylist()):
                keys = np.array([0, *keys, 0], np.int64).view(np.uint64)
                left, right = (place, place + 1) if place else (place + 1, place + 2)
                found.append(_pair(keys[left : left + 1], keys[right : right + 1])[0])
            yield pa.RecordBatch.from_arrays([pa.array(np.array(found, np.uint64).view(np.int64))], names=["pair"])

    pairs = _bit_table(prefixed.select("words", "place").mapInArrow(neighbours, "pair long"), "pair")
    keyed = documents.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    looked, _ = written(_hits(keyed, _bit_table(prefixed, "word"), pairs, window))

    hits = looked.where(F.size("hits") > 0).select("doc_id", "text_key", F.explode("hits").alias("hit")).select("doc_id", "text_key", "hit.*")
    start = F.col("at") - F.col("place")
    same = F.array_join(F.slice(F.split("near", " "), (start - F.col("from") + 1).cast("int"), F.col("size")), " ") == F.col("phrase")
    matches = hits.join(prefixed.drop("words"), "word").where(start >= F.col("from")).where(same)
    spans = F.array_sort(F.collect_set(F.struct(start.alias("a"), (start + F.col("size")).alias("b"))))
    covered = F.aggregate(
        "spans",
        F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end")),
        lambda s, x: F.struct((s["n"] + F.greatest(x["b"] - F.greatest(x["a"], s["end"]), F.lit(0))).alias("n"), F.greatest(s["end"], x["b"]).alias("end")),
        lambda s: s["n"],
    )
    found = matches.groupBy("doc_id", "text_key").agg(spans.alias("spans"), F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
    found = found.select("doc_id", "text_key", covered.alias("n_hit"), "items").withColumnRenamed("doc_id", "_id").withColumnRenamed("text_key", "_key")
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    return (
        looked.drop("hits")
        .join(found, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_key")), "left")
        .select("doc_id", "text_key", "n_words", n_hit.alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items"))
        .withColumn("contaminated", (F.col("n_hit") > 0) & (LEAST_SHARE * F.col("n_hit") >= F.col("n_words")))
    )


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document lies in passages of the benchmark."""
    found = contamination(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))
    items = F.sha2(F.array_join("items", ","), 256)
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), items.alias("items_sha256"), "contaminated")
