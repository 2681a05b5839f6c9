"""Held-out accuracy of the learned operators, and the pipeline as a whole.

The toxic words are made up for the test.
"""

import math
import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from recordflow.llm import language, toxicity

SYLLABLES = {"xx": "ka to mi ru ne so ha".split(), "yy": "bel dor gan vist plo kerm".split()}


def text(rng, lang, n):
    return " ".join("".join(rng.choice(SYLLABLES[lang]) for _ in range(rng.randrange(1, 4))) for _ in range(n))


def test_toxic_texts_are_found(spark):
    rng = random.Random(1)
    docs, labels = [], []
    for i in range(1500):
        words, bad = text(rng, "xx", rng.randrange(5, 200)).split(), i % 8 == 0
        for _ in range(3 * bad):
            words.insert(rng.randrange(len(words) + 1), rng.choice(["Gruffle", "zornkato", "zornmi", "zornruso"]))
        docs.append((i, " ".join(words), 1.0))
        labels.append((i, int(bad)))
    docs += [(5000, None, 1.0), (5001, "", 1.0), (5002, "zorntoto gruffle " * 20000, 1.0), (5002, "...", 1.0)]
    df = spark.createDataFrame(docs, "doc_id long, text string, score double")
    model = toxicity.learn(df, spark.createDataFrame([*labels, (5001, None)], "doc_id long, toxic int"), F.col("doc_id") % 3 != 0)
    got = toxicity.score_toxicity(df, model).collect()
    assert len(got) == len(docs)
    held_out = [r for r in got if r["doc_id"] % 3 == 0 and r["doc_id"] < 1500]
    assert sum(r["predicted"] == (r["doc_id"] % 8 == 0) for r in held_out) > 0.98 * len(held_out)
    odd = {r["text"]: r["predicted"] for r in got if r["doc_id"] >= 5000}
    assert [odd[None], odd[""], odd["..."], odd["zorntoto gruffle " * 20000]] == [0, 0, 0, 1]
    none = toxicity.learn(df.limit(0), spark.createDataFrame([], "doc_id long, toxic int"), F.lit(True))
    assert {r["predicted"] for r in toxicity.score_toxicity(df, none).collect()} == {0}


def test_whole_words_and_unspaced_text_decide(spark):
    rng = random.Random(4)
    # All words are made up.  Those that tell toxic texts differ from harmless ones after their eighth byte.
    plain = [chr(0x4E00 + 2 * i) + chr(0x4E01 + 2 * i) for i in range(40)]
    docs, labels = [], []
    for i in range(1600):
        bad, unspaced = i % 4 == 0, i % 8 < 4
        parts = [rng.choice(plain) for _ in range(40)] if unspaced else text(rng, "xx", 40).split()
        parts.insert(rng.randrange(10, 40), ("猫犬" if bad else "猫鳥") if unspaced else ("громкато" if bad else "громмиру"))
        docs.append((i, ("" if unspaced else " ").join(parts)))
        labels.append((i, int(bad)))
    df = spark.createDataFrame(docs, "doc_id long, text string")
    model = toxicity.learn(df, spark.createDataFrame(labels, "doc_id long, toxic int"), F.col("doc_id") % 3 != 0)
    held_out = [r for r in toxicity.score_toxicity(df, model).collect() if r["doc_id"] % 3 == 0]
    assert sum(r["predicted"] == (r["doc_id"] % 4 == 0) for r in held_out) > 0.95 * len(held_out)


def test_segments_are_maximal():
    scores = [-1, 4, -2, 3, -6, 2, -1, 1.5, -9, 1]
    import numpy as np

    assert toxicity.maximal_segments(np.array(scores, float)) == [(1, 4, 5.0), (5, 8, 2.5), (9, 10, 1.0)]


def test_languages_are_told_apart(spark):
    rng = random.Random(2)
    docs = [(i, text(rng, "xy"[i % 2] * 2, rng.randrange(2, 40)), "xy"[i % 2] * 2) for i in range(600)]
    docs += [(1000, None, "xx"), (1001, "12 ?! 🙂", "xx"), (1002, "", None), (1003, "k", None), (1004, "TOMI " * 30000, None)]
    df = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, lang string, score int")
    model = language.learn(df, F.col("doc_id") % 4 != 2)
    got = {r["doc_id"]: r for r in language.identify(df, model).collect()}
    held_out = [r for r in got.values() if r["doc_id"] % 4 == 2 and r["doc_id"] < 1000]
    assert sum(r["lang_pred"] == r["lang"] for r in held_out) > 0.98 * len(held_out)
    assert [got[i]["lang_pred"] for i in (1000, 1001, 1002, 1004)] == ["und", "und", "und", "xx"]
    assert got[1003]["lang_pred"] in ("xx", "yy")
    assert all(0 <= r["score"] <= 1 for r in got.values())
    unknown = language.learn(df.limit(0), F.lit(True))
    assert {r["lang_pred"] for r in language.identify(df, unknown).collect()} == {"und"}


def test_language_scores_are_calibrated_on_whole_texts(spark):
    rng = random.Random(5)
    # All texts start alike, so only whole ones show how far scores can be trusted.
    docs = [(i, "preface " * 25 + text(rng, "xy"[i % 2] * 2, 400), "xy"[i % 2] * 2) for i in range(200)]
    df = spark.createDataFrame(docs, "doc_id long, text string, lang string")
    got = language.identify(df, language.learn(df, F.lit(True))).collect()
    assert all(r["lang_pred"] == r["lang"] and r["score"] > 0.9 for r in got)


def plain_entropy(texts, text, order=5, discount=0.75):
    """Cross-entropy per character under interpolated Kneser-Ney smoothing, run by run."""
    spaced = lambda t: " " + "".join(c if c.isalpha() else " " for c in t.lower())
    counts = {order: Counter(s[i : i + order] for s in map(spaced, texts) for i in range(len(s) - order + 1))}
    for n in range(order - 1, 0, -1):
        counts[n] = Counter(run[1:] for run in counts[n + 1])

    def chance(run):
        if not run:
            return 1 / 4096
        after = [c for other, c in counts[len(run)].items() if other[:-1] == run[:-1]]
        shorter = chance(run[1:])
        return (max(counts[len(run)][run] - discount, 0) + discount * len(after) * shorter) / sum(after) if after else shorter

    s = spaced(text)
    runs = [s[i : i + order] for i in range(len(s) - order + 1)]
    if len(runs) < order:
        runs += [s[:n] for n in range(1, min(order, len(s) + 1))]
    return -sum(math.log(chance(run)) for run in runs) / len(runs)


def test_language_models_match_plain_smoothing(spark):
    known = {"aa": ["tomi lare", "tomi tomi Ära", "lare mito"], "bb": ["zuk vuk", "zukzuk vorel tomi"]}
    asked = ["tomi", "vuk zuk lare", "q", "Ära mito zuk"]
    rows = [(n, t, lang) for n, (lang, t) in enumerate((lang, t) for lang in known for t in known[lang])]
    model = language.learn(spark.createDataFrame(rows, "doc_id long, text string, lang string"), F.lit(True))
    df = spark.createDataFrame([(t, t) for t in asked], "own string, text string")
    got = {r["own"]: r["entropies"] for r in language.cross_entropies(df, model).select("row.own", "entropies").collect()}
    for text_ in asked:
        assert got[text_] == pytest.approx([plain_entropy(known[lang], text_) for lang in model.languages])


def test_small_languages_last_beside_a_dominant_one(spark):
    rng = random.Random(6)
    docs = [(i, text(rng, "xx", 60), "xx", i) for i in range(3000)] + [(5000 + i, text(rng, "yy", 60), "yy", i) for i in range(4)]
    docs += docs[:2] + docs[-2:]  # repeated rows
    df = spark.createDataFrame(docs, "doc_id long, text string, lang string, part int")
    got = language.identify(df, language.learn(df, F.col("doc_id") != 5000))
    assert got.columns == ["doc_id", "lang", "part", "lang_pred", "score"]
    rows = got.collect()
    assert len(rows) == len(docs)
    assert all(r["lang_pred"] == r["lang"] for r in rows)


def test_pipeline_keeps_columns_and_shards_evenly(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    got = corpus_pipeline.run(spark, tables)
    assert got.columns == [*docs.columns, "shard", "slot"]
    sizes = Counter(r["shard"] for r in got.select("shard").collect())
    assert len(sizes) == 16
    assert max(sizes.values()) - min(sizes.values()) <= 1
    assert 0 < got.select("doc_id").distinct().count() < docs.count()


def test_stages_keep_odd_rows_and_columns(spark, scratch):
    rng = random.Random(8)
    clean = [text(rng, "xx", 60) for _ in range(8)]
    bench, copied = text(rng, "yy", 30), text(rng, "xx", 60)
    texts = [*clean, copied, copied + " more", f"start {bench} end", None, ""]
    rows = [(n, t, None if n % 5 == 4 else "s", "kept", 7, f"row {n}") for n, t in enumerate(texts)]
    rows += [(0, copied + " words", "s", "kept", 7, "same id, near copy"), (1, text(rng, "xx", 60), "s", "kept", 7, "same id, own text")]
    rows += [(None, f"{bench} again", "s", "kept", 7, "no id, benchmark"), (None, text(rng, "xx", 60), "s", "kept", 7, "no id"), rows[2]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, score string, size int, text_key string")
    spark.createDataFrame([("b1", bench)], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    names = lambda df: sorted(r["text_key"] for r in df.collect())
    every = names(docs)
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, scratch)
        assert stage(spark, docs.limit(0), scratch).count() == 0
        if name != "sharding":
            assert out.schema.names == docs.columns
        assert {(r["score"], r["size"]) for r in out.collect()} <= {("kept", 7)}
        if name in ("toxicity", "sharding"):
            assert names(out) == every
        if name == "near duplicates":
            kept = names(out)
            # One of the two texts around the benchmark passage goes as well.
            assert len(kept) == len(every) - 4 and kept.count("row 2") == 1 and "same id, own text" in kept
            assert sum(n in kept for n in ("row 8", "row 9", "same id, near copy")) == 1
        if name == "decontamination":
            assert names(out) == sorted(n for n in every if n not in ("row 10", "no id, benchmark"))
