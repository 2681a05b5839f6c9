"""Benchmark passages in documents, against a direct search."""

import random
import re

from recordflow.llm.contamination import contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def split(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def search(text, items, window):
    words, hit, found = split(text), set(), set()
    for item, passage in items:
        own = split(passage)
        size = min(window, len(own))
        for w in {tuple(own[i : i + size]) for i in range(len(own) - size + 1)} if size else ():
            for at in range(len(words) - size + 1):
                if tuple(words[at : at + size]) == w:
                    hit.update(range(at, at + size))
                    found.add(str(item))
    return len(words), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(words)


def test_contamination_equals_a_direct_search(spark):
    rng = random.Random(4)
    word = lambda: rng.choice(["a", "The", "é", "x1", "Öl", "b", "c", "dd", "ee", "ff"]) + rng.choice("aeiou")
    text = lambda n: rng.choice([" ", ", ", "\n"]).join(word() for _ in range(n))
    items = [(i, text(rng.choice([1, 3, 5, 9, 20]))) for i in range(12)] + [(12, None), (13, ""), (14, "?!"), (15, "solo")]
    items.append((16, items[4][1]))
    docs = [(i, text(30) + " " + (items[i % 12][1] or "") + " . " + text(rng.choice([0, 5, 400]))) for i in range(60)]
    docs += [(60, None), (61, ""), (62, " ,"), (63, "SOLO"), (64, items[4][1].upper()), (64, "other text"), (65, "solo " * 3000), (65, "solo " * 3000)]
    got = contamination(spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, words string"), spark.createDataFrame(items, "item_id long, text string"), window=5).collect()
    result = sorted((r["doc_id"], r["n_words"], r["n_hit"], r["items"], r["contaminated"]) for r in got)
    assert result == sorted((i, *search(t, items, 5)) for i, t in docs)
    assert sum(r[2] > 0 for r in result) > 30


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a b")], "doc_id long, text string"), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert contamination(docs.limit(0), items).collect() == []
    assert [r["n_hit"] for r in contamination(docs, items.limit(0)).collect()] == [0]
