"""Scores equal those of a plain count of all runs of words, up to the rounding of large counts."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from recordflow.llm import fluency
from recordflow.llm.fluency import WEIGHT_2, WEIGHT_3, score_texts

END = object()


def plain(rows):
    cut = [(i, t, [*(text or "").encode().lower().split(), END]) for i, t, text in rows]
    one, two, three = Counter(), Counter(), Counter()
    for _, trains, words in cut:
        if trains:
            one.update(words)
            two.update(zip([END, *words], words))
            three.update(zip([END, *words], words, words[1:]))
    total, kinds, out = one.total(), len(one), []
    for i, trains, words in cut:
        base = score = 0
        for n, word in enumerate(words):
            alone = (one[word] + 1) / (total + kinds + 1)
            before = words[n - 1] if n else END
            p = (two[before, word] + WEIGHT_2 * alone) / (one[before] + WEIGHT_2)
            if n:
                further = words[n - 2] if n > 1 else END
                p = (three[further, before, word] + WEIGHT_3 * p) / (two[further, before] + WEIGHT_3)
            base, score = base + math.log10(alone), score + math.log10(p)
        out.append((i, bool(trains), len(words), sum(one[w] > 0 for w in words), total, base, score))
    return out


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_equals_plain_counts(spark, monkeypatch):
    monkeypatch.setattr(fluency, "SHARD_TOKENS", 900)
    monkeypatch.setattr(fluency, "BLOCK_BYTES", 3000)
    rng = random.Random(1)
    texts = [" ".join(rng.choice("The the a dog Cat sat on é mat").strip() or "x" for _ in range(rng.randrange(25))) for _ in range(60)]
    texts += [" ".join(f"w{rng.randrange(400)}" for _ in range(40)) for _ in range(50)] + [None, "", " \n", "unseen words", "same text"] + ["same text"] * 3
    rows = [(n, n % 4 != 1, text) for n, text in enumerate(texts)] + [(None, None, "no id")]
    df = spark.createDataFrame(rows, "doc_id long, trains boolean, text string").repartition(4)
    got, expected = rows_of(score_texts(df, "doc_id", F.col("trains"))), sorted(plain(rows), key=str)
    assert [g[:5] for g in got] == [e[:5] for e in expected]
    for g, e in zip(got, expected):
        assert g[5] == pytest.approx(e[5]) and g[6] == pytest.approx(e[6], abs=0.03 * e[2])


def test_tables_without_texts_or_training(spark):
    df = spark.createDataFrame([(1, "a b", 2), (2, None, 2)], "doc_id long, text string, score int")
    assert score_texts(df.limit(0), "doc_id", F.lit(True)).count() == 0
    assert [r[2:5] for r in rows_of(score_texts(df, "doc_id", F.lit(False)))] == [(3, 0, 0), (1, 0, 0)]


def test_known_wording_is_likelier(spark):
    rows = [(n, True, "the quick brown fox jumps over the lazy dog") for n in range(50)]
    rows += [(100, False, "the quick brown fox"), (101, False, "fox brown the quick")]
    scores = {r["id"]: r for r in score_texts(spark.createDataFrame(rows, "doc_id long, trains boolean, text string"), "doc_id", F.col("trains")).collect()}
    assert scores[100]["base_score"] == pytest.approx(scores[101]["base_score"])
    assert scores[100]["score"] > scores[101]["score"] + 2
