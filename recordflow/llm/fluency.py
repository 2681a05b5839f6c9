"""Score texts with a language model of runs of up to three words, learned from the same table.

Texts are cut into blocks of bounded size.  A block asks for the words and the
runs of two and three words it holds, each once, together with how often its
training texts have them.  Questions are dealt by hash into shards, whose number
grows with the words.  A shard adds up the counts, packs those of runs as a
trie (`triefile`) in a memory map of its own, and answers every block.

The block then knows the probability of every word after the two before it:
the count of a run over that of the words before its last one, smoothed by
adding shorter runs' probabilities with a fixed weight.  As the followers of a
word are spread over all shards, no frequent word burdens one of them; for that
reason shards keep quantised counts and the blocks divide.
"""

from __future__ import annotations

import mmap
import secrets
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.llm.tables import read
from recordflow.llm.textbytes import SPACED, mixed, text_chunks, words
from recordflow.llm.triefile import Trie
from recordflow.session import written

BLOCK_BYTES = 6 << 20  # of text, about a million words
SHARD_TOKENS = 1_500_000
ASKED_AT_ONCE = 1 << 19
#: How much the probability after fewer words weighs, in occurrences.
WEIGHT_2, WEIGHT_3 = 1000.0, 10.0
END = np.uint64(1)  # stands after every text, and before it
#: What a code stands for: 0, small counts as they are, and larger ones rounded down by up to an eighth.
COUNTS = np.concatenate([np.arange(32), np.floor(32 * 1.126 ** np.arange(224))])

_ODD = np.uint64(0x9E3779B97F4A7C15)

def squeezed(x: np.ndarray) -> bytes:
    """Whole numbers, compressed: their lowest bytes, then the next ones, up to the highest that any needs."""
    size = max((int(x.max(initial=0)).bit_length() + 7) // 8, 1)
    planes = np.ascontiguousarray(x.astype("<u8").view(np.uint8).reshape(-1, 8).T[:size])
    return bytes([size]) + len(x).to_bytes(8, "little") + pa.compress(planes, codec="zstd", asbytes=True)


def unsqueezed(data: bytes) -> np.ndarray:
    size, count = data[0], int.from_bytes(data[1:9], "little")
    planes = np.frombuffer(pa.decompress(data[9:], size * count, codec="zstd"), np.uint8).reshape(size, count)
    out = np.zeros((count, 8), np.uint8)
    out[:, :size] = planes.T
    return out.view("<u8").ravel()


def steps(rising: np.ndarray) -> bytes:
    return squeezed(np.diff(rising, prepend=np.uint64(0)))


def unstepped(data: bytes) -> np.ndarray:
    return np.cumsum(unsqueezed(data), dtype=np.uint64)


def blocks(documents: DataFrame, id: str, trains: Column) -> DataFrame:
    """One row per block of texts: ids, training marks and lengths of its texts, its distinct words and its text in them."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, data, offsets in text_chunks(batch["text"], BLOCK_BYTES):
                found, _, _, first = words(data, offsets, SPACED)
                known, tokens = np.unique(np.insert(found, first[1:], END), return_inverse=True)
                lengths, rows = np.diff(first) + 1, slice(at, at + len(offsets) - 1)
                marks = batch["trains"][rows].to_numpy(zero_copy_only=False)
                one = lambda values: pa.array([values])
                yield pa.RecordBatch.from_arrays(
                    [one(secrets.randbits(62)), one(batch["id"][rows].to_pylist()).cast(pa.list_(pa.int64())), one(marks.tolist()), one(lengths.tolist()),
                     one(int(lengths[marks].sum())), one(int(lengths.sum())), one(steps(known)), one(squeezed(tokens))],
                    names=["block", "ids", "trains", "lengths", "trained", "size", "words", "tokens"],
                )

    schema = "block long, ids array<long>, trains array<boolean>, lengths array<long>, trained long, size long, words binary, tokens binary"
    return documents.select(F.col(id).cast("long").alias("id"), F.coalesce(trains, F.lit(False)).alias("trains"), "text").mapInArrow(cut, schema)


def _runs(known: np.ndarray, tokens: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the runs of two and of three words that end at each token; the first in a text ends no run of three.

    A key's high bits belong to the last word and the ones before it together, so they spread evenly.
    """
    hashes, top = known[tokens], np.uint64(64 - width)
    before = np.concatenate([[END], hashes[:-1]])
    context = mixed(before * _ODD + np.uint64(2))
    further = mixed(np.concatenate([[END], context[:-1]]) * _ODD + before)
    keys = [mixed(c * _ODD + hashes) >> top << np.uint64(width) | c >> top for c in (context, further)]
    return keys[0], keys[1]


def _starts(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths)[:-1]])


def _shards(high: np.ndarray, bits: int, shards: int) -> tuple[np.ndarray, np.ndarray]:
    """The shards that rising keys belong to, and where the keys of each start and the last ones end."""
    shard = (high >> np.uint64(max(bits - 32, 0))) * np.uint64(shards) >> np.uint64(min(bits, 32))
    found, first = np.unique(shard, return_index=True)
    return found.astype(np.int64), np.append(first, len(high))


def questions(cut: DataFrame, shards: int, width: int) -> DataFrame:
    """(shard, block, keys, counts): what each block asks of each shard, words if `width` is 0, or else runs."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            known, tokens, lengths = unstepped(row["words"]), unsqueezed(row["tokens"]).astype(np.int64), np.array(row["lengths"])
            learned = np.repeat(np.array(row["trains"]), lengths)
            if width:
                known, tokens, inside = _asked_runs(known, tokens, lengths, width)
                learned = np.concatenate([learned, learned[inside]])
            counts = np.bincount(tokens[learned], minlength=len(known))
            parts = _slices(_shards(known, 2 * width or 64, shards))
            columns = [[s for s, _, _ in parts], [row["block"]] * len(parts), [steps(known[a:b]) for _, a, b in parts], [squeezed(counts[a:b]) for _, a, b in parts]]
            yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, [pa.int64()] * 2 + [pa.binary()] * 2)], names=["shard", "block", "keys", "counts"])

    return cut.select("block", "trains", "lengths", "words", "tokens").mapInArrow(ask, "shard long, block long, keys binary, counts binary")


def _asked_runs(known: np.ndarray, tokens: np.ndarray, lengths: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct runs, the place among them of every pair and then of every triple, and the tokens that end a triple."""
    pairs, triples = _runs(known, tokens, width)
    inside = np.ones(len(tokens), bool)
    inside[_starts(lengths)] = False
    return *np.unique(np.concatenate([pairs, triples[inside]]), return_inverse=True), inside


def _slices(parts: tuple[np.ndarray, np.ndarray]) -> list[tuple[int, int, int]]:
    return list(zip(parts[0].tolist(), parts[1][:-1].tolist(), parts[1][1:].tolist()))


def _added(rows: list[dict], turn: int = 0) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Distinct keys asked for, the sum of the counts of each, and the places among them of what each block asks."""
    keys = [unstepped(row["keys"]) for row in rows]
    ends = np.cumsum([len(k) for k in keys])[:-1]
    keys = np.concatenate(keys)
    if turn:  # the context first
        keys = (keys & np.uint64((1 << turn) - 1)) << np.uint64(turn) | keys >> np.uint64(turn)
    keys, place = np.unique(keys, return_inverse=True)
    counts = np.bincount(place, np.concatenate([unsqueezed(row["counts"]) for row in rows]), len(keys))
    return keys, counts.astype(np.int64), np.split(place, ends)


def word_counts(asked: DataFrame) -> DataFrame:
    """(block, shard, counts, distinct): how often words occur in all training texts, and how many of the shard's do."""

    def answer(table: pa.Table) -> pa.Table:
        _, total, places = _added(table.to_pylist())
        counts = pa.array([squeezed(total[place]) for place in places], pa.binary())
        return pa.table([table["block"], table["shard"], counts, pa.array([int((total > 0).sum())] * len(table))], names=["block", "shard", "counts", "distinct"])

    return asked.groupBy("shard").applyInArrow(answer, "block long, shard long, counts binary, distinct long")


def run_codes(asked: DataFrame, width: int) -> DataFrame:
    """(block, shard, codes): about how often runs occur in all training texts, looked up in the shard's trie."""

    def answer(table: pa.Table) -> pa.Table:
        keys, total, places = _added(table.to_pylist(), width)
        learned = total > 0
        packed = Trie.pack(keys[learned], np.searchsorted(COUNTS, total[learned], side="right") - 1, width)
        with mmap.mmap(-1, len(packed)) as levels:
            levels.write(packed)
            trie = Trie(levels, width)
            found = [trie.find(keys[at : at + ASKED_AT_ONCE]) for at in range(0, len(keys), ASKED_AT_ONCE)]
            del trie
        found = np.concatenate(found)
        codes = pa.array([squeezed(found[place]) for place in places], pa.binary())
        return pa.table([table["block"], table["shard"], codes], names=["block", "shard", "codes"])

    return asked.groupBy("shard").applyInArrow(answer, "block long, shard long, codes binary")


def score_texts(documents: DataFrame, id: str, trains: Column) -> DataFrame:
    """`id`, `trains`, `n_tokens`, `n_known`, `train_tokens`, `base_score`, `score` for every row.

    Words stand between ASCII white space and A-Z count as a-z; the end of a
    text counts as a word.  `n_known` words occur in the training texts, which
    have `train_tokens` words.  `base_score` is the log10 probability of the words
    on their own, one added to every count, and `score` that of the text.  A null
    or empty text is just its end.  Repeated rows are scored, and learned from,
    each time; a null in `trains` means no.  An empty table gives an empty one.
    A text is held whole by one task.  Words and runs are told apart by hashes,
    long enough that about one run in a million is taken for another.
    """
    cut, _ = written(blocks(documents, id, trains))
    size = cut.agg(F.sum("size").alias("all"), F.sum("trained").alias("trained")).first()
    tokens, trained = size["all"] or 0, size["trained"] or 0
    shards, width = tokens // SHARD_TOKENS + 1, min((tokens.bit_length() + 21) // 2, 32)

    counted, _ = written(word_counts(questions(cut, shards, 0)))
    distinct = counted.groupBy("shard").agg(F.max("distinct").alias("distinct")).agg(F.sum("distinct")).first()[0] or 0
    replies = run_codes(questions(cut, shards, width), width).withColumn("counts", F.lit(None).cast("binary"))
    replies = replies.unionByName(counted.select("block", "shard", F.lit(None).cast("binary").alias("codes"), "counts"))
    out = pa.schema([("id", pa.int64()), ("trains", pa.bool_()), ("n_tokens", pa.int64()), ("n_known", pa.int64()), ("train_tokens", pa.int64()), ("base_score", pa.float64()), ("score", pa.float64())])

    def score(block: pa.Table, replies: pa.Table) -> pa.Table:
        row, replies = block.to_pylist()[0], replies.sort_by("shard").to_pylist()
        known, tokens, lengths = unstepped(row["words"]), unsqueezed(row["tokens"]).astype(np.int64), np.array(row["lengths"])
        counts = np.concatenate([unsqueezed(r["counts"]) for r in replies if r["counts"]]).astype(np.float64)
        codes = np.concatenate([unsqueezed(r["codes"]) for r in replies if r["codes"]])
        _, place, inside = _asked_runs(known, tokens, lengths, width)
        found = COUNTS[codes[place]]
        pair, triple = found[: len(tokens)], np.zeros(len(tokens))
        triple[inside] = found[len(tokens) :]
        context = np.concatenate([[0.0], pair[:-1]]) * inside
        alone = (counts[tokens] + 1) / (trained + distinct + 1)
        before = counts[np.concatenate([[np.searchsorted(known, END)], tokens[:-1]])]
        after_one = (pair + WEIGHT_2 * alone) / (before + WEIGHT_2)
        after_two = (triple + WEIGHT_3 * after_one) / (context + WEIGHT_3)
        first = _starts(lengths)
        added = lambda x: np.add.reduceat(x, first)
        columns = [row["ids"], row["trains"], lengths, added((counts[tokens] > 0).astype(np.int64)), np.full(len(first), trained), added(np.log10(alone)), added(np.log10(after_two))]
        return pa.table([pa.array(c, f.type) for c, f in zip(columns, out)], schema=out)

    return cut.groupBy("block").cogroup(replies.groupBy("block")).applyInArrow(score, "id long, trains boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log10 probability of every document, learned from six sevenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    scores = score_texts(read(spark, tables_dir, "documents"), "doc_id", ~held_out)
    return scores.select(F.col("id").alias("doc_id"), (~F.col("trains")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
