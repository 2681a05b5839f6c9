"""A compact trie from contexts to the words that follow them, for vectorised lookups.

All sequences of the trie rise, so each is stored as Elias and Fano do: a few
low bits of every number, packed, and the high bits as a row of marks.  Numbers
are found through counts of marks before every 64th one.

A trie is one string of bytes.  Lookups read it in place, from a mapped file or
from any other buffer, and copy none of it.
"""

from __future__ import annotations

import numpy as np

U = np.uint64


def _nth_mark(words: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Place of the n-th set bit of each 64-bit word."""
    words, n, place = words.copy(), n.astype(np.int64), np.zeros(len(n), np.int64)
    for width in (32, 16, 8, 4, 2, 1):
        below = np.bitwise_count(words & U((1 << width) - 1)).astype(np.int64)
        beyond = n >= below
        n -= below * beyond
        words >>= (width * beyond).astype(np.uint64)
        place += width * beyond
    return place


class Rising:
    """Numbers that never fall, packed."""

    def __init__(self, header: np.ndarray, low: np.ndarray, marks: np.ndarray, ones: np.ndarray):
        self.size, self.bits, self.most = (int(x) for x in header)
        self.low, self.marks, self.ones = low, marks, ones
        self.zeros = np.arange(len(ones), dtype=np.int64) * 64 - ones

    @staticmethod
    def pack(values: np.ndarray) -> list[np.ndarray]:
        size, most = len(values), int(values[-1]) if len(values) else 0
        bits = max((most // max(size, 1)).bit_length() - 1, 0)
        at = np.arange(size, dtype=np.int64) * bits
        word, shift = at >> 6, (at & 63).astype(np.uint64)
        low = np.zeros((size * bits >> 6) + 2, np.uint64)
        if bits and size:
            part = values & U((1 << bits) - 1)
            first = np.flatnonzero(np.diff(word, prepend=-1))
            low[word[first]] = np.bitwise_or.reduceat(part << shift, first)
            over = np.flatnonzero(shift.astype(int) + bits > 64)
            low[word[over] + 1] |= part[over] >> (U(64) - shift[over])
        high = (values >> U(bits)).astype(np.int64)
        marks = np.zeros(-(-(size + (most >> bits) + 2) // 64) * 64, bool)
        marks[high + np.arange(size)] = True
        marks = np.packbits(marks, bitorder="little").view(np.uint64)
        ones = np.concatenate([[0], np.cumsum(np.bitwise_count(marks), dtype=np.int64)])[:-1]
        return [np.array([size, bits, most], np.int64), low, marks, ones]

    def _low(self, i: np.ndarray) -> np.ndarray:
        if not self.bits:
            return np.zeros(len(i), np.uint64)
        at = i * self.bits
        word, shift = at >> 6, (at & 63).astype(np.uint64)
        upper = np.where(shift > 0, self.low[word + 1] << ((U(64) - shift) & U(63)), U(0))
        return (self.low[word] >> shift | upper) & U((1 << self.bits) - 1)

    def __getitem__(self, i: np.ndarray) -> np.ndarray:
        word = np.searchsorted(self.ones, i, side="right") - 1
        high = word * 64 + _nth_mark(self.marks[word], i - self.ones[word]) - i
        return high.astype(np.uint64) << U(self.bits) | self._low(i)

    def _upto(self, high: np.ndarray) -> np.ndarray:
        """How many numbers have high bits of at most `high`."""
        word = np.searchsorted(self.zeros, high, side="right") - 1
        return word * 64 + _nth_mark(~self.marks[word], high - self.zeros[word]) - high

    def successor(self, values: np.ndarray) -> np.ndarray:
        """Place of the first number that is not below each value, or the number of numbers."""
        out = np.full(len(values), self.size, np.int64)
        rows = np.flatnonzero(values <= self.most)
        high, low = (values[rows] >> U(self.bits)).astype(np.int64), values[rows] & U((1 << self.bits) - 1)
        end, first = self._upto(high), np.zeros(len(rows), np.int64)
        first[high > 0] = self._upto(high[high > 0] - 1)
        open_rows = np.flatnonzero(first < end)
        while len(open_rows):
            middle = (first[open_rows] + end[open_rows]) // 2
            below = self._low(middle) < low[open_rows]
            first[open_rows[below]] = middle[below] + 1
            end[open_rows[~below]] = middle[~below]
            open_rows = open_rows[first[open_rows] < end[open_rows]]
        out[rows] = first
        return out


class Trie:
    """Codes of keys, each a context and the `width` bits of a word that follows it."""

    def __init__(self, buffer, width: int):
        self.width = width
        data = np.frombuffer(buffer, np.uint8)
        sizes = data[: 13 * 8].view(np.int64)
        parts, at = [], 13 * 8
        for n, size in enumerate(sizes.tolist()):
            part = data[at : at + size]
            parts.append(part if n == 12 else part.view(np.uint64 if n % 4 in (1, 2) else np.int64))
            at += size
        self.contexts, self.pointers, self.words = (Rising(*parts[n : n + 4]) for n in (0, 4, 8))
        self.codes = parts[12]

    @staticmethod
    def pack(keys: np.ndarray, codes: np.ndarray, width: int) -> bytes:
        """A trie of rising keys and their codes, numbers from 1 to 255."""
        context, word = keys >> U(width), keys & U((1 << width) - 1)
        first = np.flatnonzero(np.diff(context.astype(np.int64), prepend=-1))
        pointers = np.append(first, len(keys)).astype(np.uint64)
        # Words rise within a context; adding the last word of all contexts before makes them rise throughout.
        last = word[pointers[1:].astype(np.int64) - 1] if len(first) else word
        base = np.concatenate([np.zeros(1, np.uint64), np.cumsum(last + U(1), dtype=np.uint64)])[:-1]
        words = word + np.repeat(base, np.diff(pointers.astype(np.int64)))
        parts = [*Rising.pack(context[first]), *Rising.pack(pointers), *Rising.pack(words), codes.astype(np.uint8)]
        return b"".join([np.array([p.nbytes for p in parts], np.int64).tobytes(), *(p.tobytes() for p in parts)])

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The code of each key, 0 for those that the trie does not hold; keys rise."""
        out = np.zeros(len(keys), np.uint8)
        if not len(keys) or not len(self.codes):
            return out
        context = keys >> U(self.width)
        first = np.flatnonzero(np.diff(context.astype(np.int64), prepend=-1))
        place = self.contexts.successor(context[first])
        known = np.minimum(place, self.contexts.size - 1)
        hit = (place < self.contexts.size) & (self.contexts[known] == context[first])
        start, end = self.pointers[known].astype(np.int64), self.pointers[known + 1].astype(np.int64)
        base = np.where(start > 0, self.words[np.maximum(start - 1, 0)] + U(1), U(0))
        each = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(keys))))
        rows = np.flatnonzero(hit[each])
        each = each[rows]
        wanted = (keys[rows] & U((1 << self.width) - 1)) + base[each]
        at = self.words.successor(wanted)
        inside = at < end[each]
        at, rows, wanted = at[inside], rows[inside], wanted[inside]
        same = self.words[at] == wanted
        out[rows[same]] = self.codes[at[same]]
        return out
