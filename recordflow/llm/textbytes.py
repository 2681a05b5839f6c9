"""Vectorised access to UTF-8 text columns inside Arrow batches.

Operators that read every word of every text work on the bytes of a column
slice at once.  Words are found and hashed slab by slab, so memory follows the
slab size and the number of words, not eight-byte arrays over whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLAB_BYTES = 1 << 20
CHUNK_BYTES = 4 << 20

WHITE = bytes([0x20, *range(0x09, 0x0E)])
#: Bytes of words split at white space.
SPACED = np.array([b not in WHITE for b in range(256)])
#: Bytes of words made of ASCII letters, digits and any character beyond ASCII.
ALNUM = np.array([chr(b).isalnum() or b >= 0x80 for b in range(256)])

_ODD = 0x9E3779B97F4A7C15


def text_chunks(column: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Slices of consecutive rows as (first row, bytes, offsets); null texts are empty.

    A slice holds at most `max_bytes`, or one longer text.
    """
    column = column.cast(pa.large_binary()).fill_null(b"")
    if not len(column):
        return
    _, offsets, values = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(values, np.uint8) if values else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(ends, ends[first] + max_bytes, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        yield first, data[ends[first] : ends[last]], ends[first : last + 1] - ends[first]
        first = last


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit words that spreads every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def eight_bytes(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on as one number, for at least eight bytes."""
    return np.ndarray(len(data) - 7, "<u8", np.ascontiguousarray(data), strides=(1,)).astype(np.uint64)


_EXACT_CODES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(_ODD))
_BYTE_CODES = _EXACT_CODES.copy()
_BYTE_CODES[65:91] = _BYTE_CODES[97:123]  # upper-case ASCII letters count as lower case
_known_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of an odd number and of its inverse, modulo 2**64."""
    if n not in _known_powers:
        up, down = np.full(n, _ODD, np.uint64), np.full(n, pow(_ODD, -1, 1 << 64), np.uint64)
        up[0] = down[0] = 1
        _known_powers[n] = np.multiply.accumulate(up), np.multiply.accumulate(down)
    return _known_powers[n]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of the bytes of every span; spans are ordered by their starts."""
    out = np.empty(len(starts), np.uint64)
    done = 0
    while done < len(starts):
        low = starts[done]
        stop = max(int(np.searchsorted(starts, low + SLAB_BYTES)), done + 1)
        part = data[low : ends[done:stop].max()]
        up, down = _powers(1 << max(int(len(part)).bit_length(), 20))
        total = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_EXACT_CODES[part] * up[: len(part)], out=total[1:])
        a, b = starts[done:stop] - low, ends[done:stop] - low
        out[done:stop] = mixed((total[b] - total[a]) * down[a] + (b - a).astype(np.uint64))
        done = stop
    return out


def words(data: np.ndarray, offsets: np.ndarray, is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(hash, start, end) of every word, and the index of each text's first word.

    Hashes fold A-Z to a-z.  The last entry of the index is the number of words.
    """
    mask = is_word[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    start, end = mask.copy(), mask.copy()
    start[1:] &= ~mask[:-1] | edge[1:-1]
    end[:-1] &= ~mask[1:] | edge[1:-1]
    starts, ends = np.flatnonzero(start), np.flatnonzero(end) + 1
    hashes = np.empty(len(starts), np.uint64)
    done = 0
    while done < len(starts):
        low = starts[done]
        stop = max(int(np.searchsorted(ends, low + SLAB_BYTES, side="right")), done + 1)
        part = data[low : ends[stop - 1]]
        size = SLAB_BYTES if len(part) <= SLAB_BYTES else 1 << int(len(part) - 1).bit_length()
        up, down = _powers(size)
        total = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_BYTE_CODES[part] * up[: len(part)], out=total[1:])
        a, b = starts[done:stop] - low, ends[done:stop] - low
        hashes[done:stop] = mixed((total[b] - total[a]) * down[a])
        done = stop
    return hashes, starts, ends, np.searchsorted(starts, offsets)


def shingles(hashes: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's runs of `width` words, and the index of each text's first run.

    A text with fewer words, but not none, has its whole sequence as one run.
    """
    counts = np.diff(first)
    runs = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    index = np.concatenate([[0], np.cumsum(runs)])
    at = np.repeat(first[:-1] - index[:-1], runs) + np.arange(index[-1])
    length = np.repeat(np.minimum(counts, width), runs)
    out = mixed(length.astype(np.uint64) + np.uint64(_ODD))
    short = int(length.min(initial=width)) < width
    for k in range(width):
        if short:
            there = k < length
            out[there] = mixed(out[there] * np.uint64(_ODD) + hashes[at[there] + k])
        else:
            out = mixed(out * np.uint64(_ODD) + hashes[at + k])
    return out, index
