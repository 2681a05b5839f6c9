"""Find toxic passages by maximum-scoring segments of token log-odds.

A token's score is the log-odds that it comes from a toxic document.  Rare
words lean on the words that share their first letters: the odds of a prefix
are the Dirichlet prior of the next longer one, from four bytes up to eight and
then the whole word.  Scripts without spaces between words give a token at every
character, the run of characters that starts there.  Tokens without toxic evidence score slightly below zero.

One pass over a text finds all its maximal segments.  By the theory of extreme
values, the number of segments of score S expected by chance in a text of n
tokens is K * n * exp(-S); what a text's segments exceed that by is its
evidence, which a logistic curve fitted on labelled documents turns into a
score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.llm.tables import read
from recordflow.llm.textbytes import ALNUM, span_hashes, text_chunks, words
from recordflow.session import written

FIT_ROWS = 50_000  # labelled documents that the model is fitted on
PREFIXES = (4, 5, 6, 7, 8)  # bytes
WHOLE = 9  # the level of whole words, which only longer words than the last prefix have
LEVELS = (*PREFIXES, WHOLE)
RUN = 4  # characters of a token in scripts without spaces
PRIOR = 4.0  # documents that a prior counts for
NOTABLE = 0.5  # log-odds by which a prefix must differ from the shorter one to be kept
LEAST = 2.0  # log-odds from which segments of clean documents show how often chance makes one
GROUPS = 64  # of tokens; their number is bounded by that of the labelled documents
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
#: By the first two bytes of a character: Thai, Lao, Tibetan, Burmese, Khmer, kana and Han, all of three bytes.
UNSPACED = np.zeros(1 << 16, bool)
for _first, _last in ((0xE0B8, 0xE0BF), (0xE180, 0xE182), (0xE19E, 0xE19F), (0xE381, 0xE383), (0xE390, 0xE9BF)):
    UNSPACED[_first : _last + 1] = True


@dataclass
class Model:
    """Per level its sorted keys and log-odds; the score of other tokens; K; the logistic curve."""

    keys: list[np.ndarray]
    odds: list[np.ndarray]
    other: float = -0.01
    chance: float = 1.0
    slope: float = 1.0
    base: float = -1.0


def tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(hash, start, end) of every token by start, and the index of each text's first one."""
    at = np.flatnonzero((data & 0xF0) == 0xE0)
    at = at[UNSPACED[data[at].astype(np.intp) << 8 | data[at + 1]]]
    if not len(at):
        return words(data, offsets, ALNUM)
    unspaced = np.zeros(len(data), bool)
    for k in range(3):
        unspaced[at + k] = True
    edges = np.flatnonzero(unspaced[1:] != unspaced[:-1]) + 1
    hashes, starts, ends, _ = words(data, np.union1d(offsets, edges), ALNUM)
    spaced = ~unspaced[starts]
    stops = np.minimum(at + 3 * RUN, ends[np.searchsorted(starts, at, side="right") - 1])
    starts = np.concatenate([starts[spaced], at])
    order = np.argsort(starts, kind="stable")
    hashes = np.concatenate([hashes[spaced], span_hashes(data, at, stops)])[order]
    starts, ends = starts[order], np.concatenate([ends[spaced], stops])[order]
    return hashes, starts, ends, np.searchsorted(starts, offsets)


def _starts(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The first eight bytes of each word in lower case, as one number."""
    out = np.zeros(len(starts), np.uint64)
    for k in range(8):
        there = starts + k < ends
        out[there] |= LOWER[data[starts[there] + k]].astype(np.uint64) << np.uint64(8 * k)
    return out


def _prefix(starts: np.ndarray, size: int) -> np.ndarray:
    return starts & np.uint64((1 << 8 * size) - 1)


def _count(labelled: DataFrame) -> DataFrame:
    """(size, key, start, fitted, toxic, clean): documents of either kind that hold a word with the prefix.

    Whole words have their hash as key, and their longest prefix as start.
    """
    schema = pa.schema([("fitted", pa.bool_()), ("size", pa.int32()), ("key", pa.int64()), ("start", pa.int64()), ("toxic", pa.int64()), ("clean", pa.int64())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = batch["toxic"].to_numpy(zero_copy_only=False).astype(np.int64)
            fitted = batch["fitted"].to_numpy(zero_copy_only=False).astype(np.int64)
            for at, data, offsets in text_chunks(batch["text"]):
                hashes, a, b, first = tokens(data, offsets)
                start, text = _starts(data, a, b), np.repeat(np.arange(len(offsets) - 1), np.diff(first))
                long = b - a > PREFIXES[-1]
                for size in LEVELS:
                    if size == WHOLE:
                        start, text = start[long], text[long]
                    keys, example, row = np.unique(hashes[long] if size == WHOLE else _prefix(start, size), return_index=True, return_inverse=True)
                    begins = pa.array(start[example].view(np.int64), mask=np.full(len(keys), size != WHOLE))
                    once = np.unique(row.astype(np.int64) * len(offsets) + text)
                    row, text_of = once // len(offsets), at + once % len(offsets)
                    for part in (0, 1):
                        own = fitted[text_of] == part
                        bad = np.bincount(row[own], toxic[text_of[own]], len(keys)).astype(np.int64)
                        both = np.bincount(row[own], minlength=len(keys))
                        some = both > 0
                        n = int(some.sum())
                        yield pa.RecordBatch.from_arrays([pa.array([bool(part)] * n, pa.bool_()), pa.array(np.full(n, size, np.int32)), pa.array(keys[some].view(np.int64)), begins.filter(pa.array(some)), pa.array(bad[some]), pa.array((both - bad)[some])], schema=schema)

    counts = labelled.select("toxic", "fitted", "text").mapInArrow(count, "fitted boolean, size int, key long, start long, toxic long, clean long")
    return counts.groupBy("size", "key", "start", "fitted").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def _notable_odds(counts: DataFrame, base: float) -> DataFrame:
    """(size, key, odds) of the prefixes and words whose log-odds differ from those of the next shorter one.

    Tokens that share their shortest prefix are in the same group, so all levels are computed together.
    """
    logit = lambda p: np.log(p / (1 - p))

    def weigh(table: pa.Table) -> pa.Table:
        size, toxic, clean = (table[c].to_numpy() for c in ("size", "toxic", "clean"))
        keys = table["key"].to_numpy().view(np.uint64)
        start = np.where(size == WHOLE, table["start"].fill_null(0).to_numpy(), keys.view(np.int64)).view(np.uint64)
        found, shorter, prior, known = [], None, None, 0
        for level in LEVELS:
            own = size == level
            here, first, row = np.unique(keys[own], return_index=True, return_inverse=True)
            bad, good = np.bincount(row, toxic[own], len(here)), np.bincount(row, clean[own], len(here))
            before = np.full(len(here), base) if shorter is None else prior[np.searchsorted(shorter, _prefix(start[own][first], known))]
            p = (bad + PRIOR * before) / (bad + good + PRIOR)
            notable = np.abs(logit(p) - logit(before)) > NOTABLE
            found.append((np.full(notable.sum(), level), here[notable], logit(p[notable]) - logit(base)))
            if level != WHOLE:
                shorter, prior, known = here, p, level
        sizes, keys, odds = (np.concatenate(c) for c in zip(*found))
        return pa.table({"size": pa.array(sizes, pa.int32()), "key": pa.array(keys.view(np.int64)), "odds": pa.array(odds, pa.float64())})

    shortest = F.coalesce("start", "key").bitwiseAND(F.lit((1 << 8 * PREFIXES[0]) - 1))
    return counts.withColumn("group", F.pmod(F.xxhash64(shortest), F.lit(GROUPS))).groupBy("group").applyInArrow(weigh, "size int, key long, odds double")


def token_scores(model: Model, starts: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """The log-odds of each word, or else of its longest known prefix."""
    out = np.full(len(starts), model.other)
    for size, keys, odds in zip(LEVELS, model.keys, model.odds):
        if len(keys):
            wanted = hashes if size == WHOLE else _prefix(starts, size)
            at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
            hit = keys[at] == wanted
            out[hit] = odds[at[hit]]
    return np.where(out > 1.0, out, np.minimum(out, model.other))


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """(start, end, sum) of all maximal scoring segments, in order, in linear time."""
    sums = np.concatenate([[0.0], np.cumsum(scores)])
    found: list[list] = []  # start, end, sum before, sum after, index of the last segment with a smaller sum before
    for at in np.flatnonzero(scores > 0):
        new = [int(at), int(at) + 1, sums[at], sums[at + 1], -1]
        while True:
            k = len(found) - 1
            while k >= 0 and found[k][2] >= new[2]:
                k = found[k][4]
            if k < 0 or found[k][3] >= new[3]:
                new[4] = k
                found.append(new)
                break
            new = [found[k][0], new[1], found[k][2], new[3], -1]
            del found[k:]
    return [(a, b, float(after - before)) for a, b, before, after, _ in found]


def evidence(chance: float, scores: list[float], tokens: int) -> float:
    """The sum of what a text's segments exceed the best score expected by chance by."""
    expected = np.log1p(chance * tokens)
    return sum(max(score - expected, 0.0) for score in scores)


def _texts(model: Model, column: pa.Array) -> Iterator[tuple[list[tuple[int, int, float]], int]]:
    """Segments, in bytes of the text, and number of tokens of every text."""
    for _, data, offsets in text_chunks(column):
        hashes, a, b, first = tokens(data, offsets)
        scores = token_scores(model, _starts(data, a, b), hashes)
        # A word counts once in a text: repeats are no further evidence.
        high = np.flatnonzero(scores > 0)
        _, once = np.unique(np.stack([np.searchsorted(first, high, side="right").astype(np.uint64), hashes[high]]), axis=1, return_index=True)
        scores[np.setdiff1d(high, high[once], assume_unique=True)] = model.other
        some = np.concatenate([[0], np.cumsum(scores > 0)])
        for text in range(len(offsets) - 1):
            low, high = first[text], first[text + 1]
            segments = maximal_segments(scores[low:high]) if some[high] > some[low] else []
            yield [(int(a[low + s] - offsets[text]), int(b[low + e - 1] - offsets[text]), score) for s, e, score in segments], int(high - low)


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and base of a regularised logistic curve, by Newton's method."""
    design, weights = np.stack([x, np.ones(len(x))], axis=1), np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(design @ weights, -30, 30)))
        slope = design.T @ (p - y) + 0.05 * weights
        weights = weights - np.linalg.solve(design.T @ (design * (p * (1 - p))[:, None]) + 0.05 * np.eye(2), slope)
    return float(weights[0]), float(weights[1])


def _with_odds(odds: DataFrame) -> Model:
    table = odds.toArrow()
    size, key, value = (table[c].to_numpy() for c in ("size", "key", "odds"))
    model = Model([], [])
    for n in LEVELS:
        keys, values = key[size == n].view(np.uint64), value[size == n]
        order = np.argsort(keys)
        model.keys.append(keys[order])
        model.odds.append(values[order])
    return model


def learn(documents: DataFrame, labels: DataFrame, may_learn: Column) -> Model:
    """A model of the labelled documents where `may_learn` holds on `doc_id`.

    At most `FIT_ROWS` are used, those with the smallest hashes of their ids.
    Without labels of both kinds, nothing counts as toxic.
    """
    chosen = labels.where(may_learn & F.col("toxic").isin(0, 1)).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(FIT_ROWS)
    fitted = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(3)) != 0
    labelled, delete = written(documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").withColumn("fitted", fitted))
    total = labelled.agg(F.count_if(F.col("toxic") == 1), F.count_if(F.col("toxic") == 0)).first()
    if not all(total):
        delete()
        return Model([np.zeros(0, np.uint64)] * len(LEVELS), [np.zeros(0)] * len(LEVELS))
    base = total[0] / sum(total)
    counts, delete_counts = written(_count(labelled))
    # The curve is fitted on texts whose words the odds have not seen.
    first = _with_odds(_notable_odds(counts.where("fitted"), base))
    model = _with_odds(_notable_odds(counts, base))
    delete_counts()

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [([score for *_, score in segments], tokens) for segments, tokens in _texts(first, batch["text"])]
            yield pa.RecordBatch.from_arrays([batch["toxic"], pa.array([f[0] for f in found], pa.list_(pa.float64())), pa.array([f[1] for f in found], pa.int64())], names=["toxic", "scores", "tokens"])

    known = labelled.where("not fitted").select(F.col("toxic").cast("int").alias("toxic"), "text").mapInArrow(weigh, "toxic int, scores array<double>, tokens long").toArrow()
    toxic, scores, tokens = (known[c].to_pylist() for c in ("toxic", "scores", "tokens"))
    by_chance = sum(score >= LEAST for is_toxic, found in zip(toxic, scores) if not is_toxic for score in found)
    model.chance = (by_chance + 1) * np.exp(LEAST) / (sum(n for is_toxic, n in zip(toxic, tokens) if not is_toxic) + 1)
    model.slope, model.base = _logistic(np.array([evidence(model.chance, s, n) for s, n in zip(scores, tokens)]), np.array(toxic))
    delete()
    return model


def score_toxicity(documents: DataFrame, model: Model) -> DataFrame:
    """`documents` with `score` from 0 to 1, `predicted` and `passages`.

    Passages are the maximal segments as byte ranges of the text with their
    log-odds.  Null texts and texts without words have no passages and the
    lowest score.  Texts of any length are read whole, every repeated row is
    scored alike, and an empty table gives an empty one.  Other columns stay,
    existing ones of these names go.
    """
    documents = documents.drop("score", "predicted", "passages")
    names = documents.columns
    passage = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("odds", pa.float64())]))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            passages, found = [], []
            for segments, tokens in _texts(model, batch["text"]):
                passages.append([dict(zip(("start", "end", "odds"), s)) for s in segments])
                found.append(evidence(model.chance, [score for *_, score in segments], tokens))
            scores = 1 / (1 + np.exp(-np.clip(model.slope * np.array(found, float) + model.base, -30, 30)))
            added = [pa.array(scores, pa.float64()), pa.array((scores >= 0.5).astype(np.int32)), pa.array(passages, passage)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *added], names=[*names, "score", "predicted", "passages"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema)
    return documents.mapInArrow(score, f"{schema}, score double, predicted int, passages array<struct<start: long, end: long, odds: double>>")


def _held_out() -> Column:
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 0


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of every document, learned from four fifths of the labels."""
    documents = read(spark, tables_dir, "documents").select("doc_id", "text")
    model = learn(documents, read(spark, tables_dir, "labels"), ~_held_out())
    return score_toxicity(documents, model).select("doc_id", _held_out().alias("held_out"), "score", "predicted")
