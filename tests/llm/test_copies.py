"""Near duplicates against a comparison of all pairs; texts are made up for the test."""

import random

import numpy as np

from corpus_pipeline import drop_near_duplicates
from recordflow.llm import copies
from recordflow.llm.copies import band_keys, bands_for, near_duplicates, signatures, similar_links


def runs_of(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def components(ids, sets):
    found = {i: i for i in ids}
    for a in ids:
        for b in ids:
            both = len(sets[a] & sets[b])
            if a < b and sets[a] and 100 * both >= 85 * len(sets[a] | sets[b]):
                old, new = found[b], found[a]
                found = {i: new if g == old else g for i, g in found.items()}
    smallest = {}
    for i, g in found.items():
        smallest[g] = min(i, smallest.get(g, i))
    return {i: smallest[g] for i, g in found.items()}


def edited(text, rng, times):
    words = text.split()
    for _ in range(times):
        words[rng.randrange(len(words))] = f"w{rng.randrange(10**6)}"
    return " ".join(words)


def test_groups_equal_all_pairs(spark, monkeypatch):
    rng = random.Random(9)
    base = [" ".join(f"w{rng.randrange(3000)}" for _ in range(rng.choice([4, 40, 90, 300]))) for _ in range(25)]
    docs = [(i, edited(base[i % 25], rng, rng.randrange(3)) if i % 7 else base[i % 25].upper()) for i in range(260)]
    docs += [(300 + i, edited(base[1], rng, 1 + i % 3)) for i in range(80)] + [(500, None), (501, ""), (502, " \n"), (503, "one"), (504, "ONE"), (505, "é")]
    df = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, bands string")
    sets = {i: runs_of(t) for i, t in docs}
    expected = components([i for i, _ in docs], sets)
    for block in (250_000, 1500):
        monkeypatch.setattr(copies, "BLOCK_RUNS", block)
        got = {r["doc_id"]: r for r in near_duplicates(df).collect()}
        assert {i: r["component_id"] for i, r in got.items()} == expected
        assert {i: r["n_shingles"] for i, r in got.items()} == {i: len(s) for i, s in sets.items()}
        assert all(r["kept"] == (expected[i] == i) for i, r in got.items())


def test_repeated_rows_missing_ids_and_no_rows(spark):
    df = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "a b"), (2, "A  b")], "doc_id long, text string")
    got = sorted((str(r["doc_id"]), str(r["component_id"]), r["kept"]) for r in near_duplicates(df).collect())
    assert got == [("1", "1", True), ("1", "1", True), ("2", "1", False), ("None", "None", True)]
    assert near_duplicates(df.limit(0)).collect() == []


def test_signature_agreement_estimates_similarity():
    rng = np.random.default_rng(2)
    shared = rng.integers(0, 2**63, 800).astype(np.uint64)
    a, b = (np.unique(np.concatenate([shared, rng.integers(0, 2**63, 100).astype(np.uint64)])) for _ in range(2))
    values = signatures([a, b])
    assert abs((values[0] == values[1]).mean() - 0.8) < 0.1
    assert (band_keys(values)[0] == band_keys(values)[1]).any()


def test_links_connect_a_chain():
    sets = [np.arange(i, i + 100) for i in range(0, 60, 5)]
    links = similar_links(sets)
    assert len(links) == len(sets) - 1


def test_training_data_keeps_one_of_documents_above_the_threshold(spark):
    shared = [f"w{i}" for i in range(104)]
    # 100 runs in common and 11 more in each: a similarity of 0.82.
    docs = [(i, " ".join([*shared, *(f"own{i}x{k}" for k in range(11))])) for i in (1, 2)]
    df = spark.createDataFrame(docs, "doc_id long, text string")
    assert near_duplicates(df).where("kept").count() == 2
    assert [r["doc_id"] for r in drop_near_duplicates(spark, df, "").collect()] == [1]


def test_bands_suit_the_threshold():
    for similar in (50, 80, 85, 99):
        assert (1 - (similar / 100) ** 7) ** bands_for(similar) <= 1e-6
