"""A packed trie gives back what was put in, from memory and from a mapped file."""

import mmap
import os

import numpy as np

from recordflow.llm.triefile import Rising, Trie

WIDTH = 24


def test_rising_numbers_come_back():
    rng = np.random.default_rng(3)
    for most, size in [(1, 9), (50, 400), (10**6, 5000), (2**45, 3000), (0, 3), (2**40, 1)]:
        values = np.sort(rng.integers(0, most + 1, size)).astype(np.uint64)
        known = Rising(*Rising.pack(values))
        assert (known[np.arange(size)] == values).all()
        asked = np.concatenate([values, values + np.uint64(1), rng.integers(0, most + 2, 300).astype(np.uint64)])
        assert (known.successor(asked) == np.searchsorted(values, asked)).all()


def test_a_trie_from_memory_and_from_a_file(scratch):
    rng = np.random.default_rng(4)
    for contexts, size in [(1, 900), (5, 1000), (10**6, 5000), (1, 1), (3, 0)]:
        draw = lambda n: (rng.integers(0, contexts, n).astype(np.uint64) << np.uint64(WIDTH)) + rng.integers(0, 1 << 11, n).astype(np.uint64)
        keys = np.unique(draw(size))
        codes = rng.integers(1, 256, len(keys)).astype(np.uint8)
        asked = np.unique(np.concatenate([keys, draw(2000)]))
        known = dict(zip(keys.tolist(), codes.tolist()))
        expected = [known.get(k, 0) for k in asked.tolist()]
        packed = Trie.pack(keys, codes, WIDTH)
        assert Trie(packed, WIDTH).find(asked).tolist() == expected
        path = os.path.join(scratch, f"trie-{contexts}-{size}")
        with open(path, "wb") as f:
            f.write(packed)
        with open(path, "rb") as f:
            assert Trie(mmap.mmap(f.fileno(), 0, access=mmap.ACCESS_READ), WIDTH).find(asked).tolist() == expected
