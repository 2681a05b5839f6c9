"""Runs equal those found by trying every period at every place."""

import hashlib
import random

import numpy as np

from recordflow.llm.repetitions import SHORTEST, periodic_runs, run_digests, runs
from recordflow.llm.suffixtree import Extensions


def plain(words):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            length = at - start + period
            if length >= max(SHORTEST, 2 * period):
                found.setdefault((start, length), period)  # the smallest period comes first
            at += 1
    return sorted((start, length, period) for (start, length), period in found.items())


def sample(rng):
    words = [rng.randrange(rng.choice([1, 2, 3, 50])) for _ in range(rng.randrange(60))]
    for _ in range(rng.randrange(4)):
        part = [rng.randrange(3) for _ in range(rng.randrange(1, 12))]
        words[rng.randrange(len(words) + 1) :] = (part * 9)[: rng.randrange(60)] + [rng.randrange(50) for _ in range(rng.randrange(9))]
    return words


def test_equals_trying_every_period():
    rng = random.Random(5)
    some = 0
    for _ in range(1500):
        words = sample(rng)
        got = [tuple(r) for r in runs(np.array(words, np.int64)).tolist()]
        assert got == plain(words), words
        some += len(got) > 1
    assert some > 100


def test_common_starts():
    rng = random.Random(2)
    text = [rng.randrange(2) for _ in range(300)] + [-1]
    known = Extensions(text)
    assert sorted(range(301), key=lambda i: text[i:]) == known.order.tolist()
    pairs = np.array([(a, b) for a in range(0, 300, 7) for b in range(300) if a != b]).T
    plainly = [next(k for k in range(301) if text[a + k] != text[b + k]) for a, b in pairs.T.tolist()]
    assert known.common(*pairs).tolist() == plainly


def test_texts_with_runs_and_odd_rows(spark):
    texts = [None, "", " \t\n", "a", "x " * 40 + "end", "é b c d " * 6, "one two  three\nfour", "x " * 40 + "end", " ".join(map(str, range(30_000))) + " a b" * 20_000]
    df = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id long, text string, runs string")
    got = {r["doc_id"]: r for r in periodic_runs(df).collect()}
    for n, text in enumerate(texts[:-1]):
        words = (text or "").encode().split()
        assert [tuple(r) for r in got[n]["runs"]] == plain(words)
    assert [got[n]["collapsed"] for n in (0, 1, 2, 4, 5, 6)] == ["", "", "", "x end", "é b c d", "one two three four"]
    assert [tuple(r) for r in got[8]["runs"]] == [(30_000, 40_000, 2)]
    digests = {r["doc_id"]: r for r in run_digests(df).collect()}
    empty = hashlib.sha256(b"").hexdigest()
    assert tuple(digests[0]) == (0, 0, None, None, None, None, empty, empty)
    assert tuple(digests[4])[1:6] == (1, 0, 40, 1, 40_000) and digests[4][1:] == digests[7][1:]
    assert digests[4]["runs_sha256"] == hashlib.sha256(b"0,40,1\n").hexdigest()
    assert run_digests(df.limit(0)).count() == 0
