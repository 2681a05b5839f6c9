"""Find every stretch of a text that repeats with a fixed period, and collapse it.

The longest Lyndon word at each place, under the order of the words and under
the reverse order, holds a root of every periodic run.  Suffix trees of the
text and of its reversal tell in constant time how far a root's period reaches
to the right and to the left.

Trees are built where they are needed: a run of at least `SHORTEST` words and
two periods lies wholly in words whose `GRAM` neighbours occur again in the
same stretch, so the words in between are left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.llm.suffixtree import Extensions

SHORTEST = 12
GRAM = SHORTEST // 2


def _repeated(ids: np.ndarray) -> list[tuple[int, int]]:
    """Stretches (start, end) that can hold runs: their words lie in grams that occur twice in the same stretch."""
    if len(ids) < SHORTEST:
        return []
    # Different grams may get equal numbers, which only leaves more to the trees.
    gram = np.zeros(len(ids) - GRAM + 1, np.uint64)
    for k in range(GRAM):
        gram = gram * np.uint64(0x9E3779B97F4A7C15) + ids[k : len(gram) + k].astype(np.uint64) + np.uint64(1)
    todo, out = [(0, len(ids))], []
    while todo:
        start, end = todo.pop()
        if end - start < SHORTEST:
            continue
        _, kind, count = np.unique(gram[start : end - GRAM + 1], return_inverse=True, return_counts=True)
        again = np.flatnonzero(count[kind] > 1) + start
        if not len(again):
            continue
        gaps = np.flatnonzero(np.diff(again) > GRAM)
        parts = list(zip(again[np.append(0, gaps + 1)].tolist(), (again[np.append(gaps, -1)] + GRAM).tolist()))
        if parts == [(start, end)]:
            out.append((start, end))
        else:
            todo += parts
    return sorted(out)


def _next_smaller(rank: list[int]) -> list[int]:
    """For every place the next one of a smaller rank, or the length."""
    out, open_places = [len(rank)] * len(rank), []
    for at, value in enumerate(rank):
        while open_places and rank[open_places[-1]] > value:
            out[open_places.pop()] = at
        open_places.append(at)
    return out


def runs(ids: np.ndarray) -> np.ndarray:
    """(start, length, period) of every run of a sequence of numbers from 0, ordered by start and period.

    A run has a smallest period, at least `SHORTEST` members and at least two
    periods, and neither neighbour continues it.
    """
    parts, places = [], []
    for n, (start, end) in enumerate(_repeated(ids)):
        parts += [ids[start:end] + 1, [-n - 1]]  # nothing crosses a number that occurs once
        places.append(np.arange(start, end + 1))
    if not parts:
        return np.zeros((0, 3), np.int64)
    text, place = np.concatenate(parts), np.concatenate(places)
    size = len(text)
    ahead, behind = Extensions(text.tolist()), Extensions([*text[-2::-1].tolist(), -size])
    rank = np.empty(size, np.int64)
    rank[ahead.order] = np.arange(size)
    found = []
    for ranks in (rank, -rank):
        root = np.flatnonzero(text > 0)
        after = np.array(_next_smaller(ranks.tolist()))[root]
        root, after = root[after < size], after[after < size]
        right = ahead.common(root, after)
        left = np.zeros(len(root), np.int64)
        some = np.flatnonzero(root > 0)
        left[some] = behind.common(size - 1 - root[some], size - 1 - after[some])
        period = after - root
        length = left + period + right
        keep = (length >= SHORTEST) & (length >= 2 * period)
        found.append(np.stack([place[(root - left)[keep]], length[keep], period[keep]], axis=1))
    found = np.unique(np.concatenate(found), axis=0)
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def periodic_runs(documents: DataFrame) -> DataFrame:
    """`documents` with `runs`, array of (start, length, period) in words, and `collapsed`, the text without repeats.

    Words stand between ASCII white space.  The collapsed text holds the words,
    joined by one space, that no run contains after its first period.  Null and
    empty texts have no runs and collapse to an empty text; every row is judged
    on its own, so repeated rows get equal results, and an empty table gives an
    empty one.  Texts of any length are read whole; the trees take some hundred
    bytes for each word in repeated stretches.  Columns of these names are replaced.
    """
    documents = documents.drop("runs", "collapsed")
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends, found, collapsed = [0], [], []
            for text in batch["text"].cast(pa.large_binary()):
                words = (text.as_py() or b"").split()
                number = {word: n for n, word in enumerate(dict.fromkeys(words))}
                here = runs(np.fromiter(map(number.__getitem__, words), np.int64, len(words))) if len(number) < len(words) else np.zeros((0, 3), np.int64)
                if len(here):
                    edges = np.zeros(len(words) + 1, np.int64)
                    np.add.at(edges, here[:, 0] + here[:, 2], 1)
                    np.add.at(edges, here[:, 0] + here[:, 1], -1)
                    words = [words[n] for n in np.flatnonzero(np.cumsum(edges[:-1]) == 0).tolist()]
                found.append(here)
                ends.append(ends[-1] + len(here))
                collapsed.append(b" ".join(words))
            rows = np.concatenate([np.zeros((0, 3), np.int64), *found])
            values = pa.StructArray.from_arrays([pa.array(c) for c in rows.T], fields=list(run))
            added = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values), pa.array(collapsed, pa.binary()).cast(pa.string())]
            yield pa.RecordBatch.from_arrays([*batch.columns, *added], names=[*batch.schema.names, "runs", "collapsed"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema)
    return documents.mapInArrow(find, f"{schema}, runs array<struct<start: long, length: long, period: long>>, collapsed string")


def run_digests(documents: DataFrame) -> DataFrame:
    """Per document the number of runs, the longest one, and digests of all runs and of the collapsed text."""
    found = periodic_runs(documents.select("doc_id", "text"))
    best = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"]).alias("less"), r["start"].alias("start"), r["period"].alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        best["start"].alias("start"),
        (-best["less"]).alias("length"),
        best["period"].alias("period"),
        F.floor(-1000 * best["less"] / best["period"]).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
