"""Suffix trees of number sequences, and longest common extensions from them.

The tree is built online (Ukkonen).  A walk around it notes the depth of every
node passed between two leaves, so the longest common start of two suffixes is
the least depth noted between their leaves: a range minimum, answered in
constant time from blocks of fixed size.
"""

from __future__ import annotations

import numpy as np

BLOCK = 32


def build(text: list[int]) -> tuple[list[int], list[int], list[dict | None]]:
    """(start, end, children) of the edge into every node; `text` ends with a number found nowhere else.

    Node 0 is the root.  Children are keyed by the first number of their edge; leaves have none.
    """
    size = len(text)
    start, end, link = [0], [0], [0]
    children: list[dict | None] = [{}]
    node, edge, length, remaining = 0, 0, 0, 0
    for at, symbol in enumerate(text):
        remaining += 1
        waiting = 0
        while remaining:
            if not length:
                edge = at
            below = children[node].get(text[edge])
            if below is None:
                children[node][text[edge]] = len(start)
                start.append(at)
                end.append(size)
                link.append(0)
                children.append(None)
                if waiting:
                    link[waiting] = node
                waiting = 0
            else:
                first = start[below]
                span = min(end[below], at + 1) - first
                if length >= span:
                    edge += span
                    length -= span
                    node = below
                    continue
                if text[first + length] == symbol:
                    length += 1
                    if waiting:
                        link[waiting] = node
                    break
                split = len(start)
                start += [first, at]
                end += [first + length, size]
                link += [0, 0]
                children += [{text[first + length]: below, symbol: split + 1}, None]
                start[below] = first + length
                children[node][text[edge]] = split
                if waiting:
                    link[waiting] = split
                waiting = split
            remaining -= 1
            if node:
                node = link[node]
            elif length:
                length -= 1
                edge = at - remaining + 1
    return start, end, children


class Extensions:
    """Longest common starts of the suffixes of one text, and the order of its suffixes."""

    def __init__(self, text: list[int]):
        start, end, children = build(text)
        size = len(text)
        depths, places, order = [], [0] * size, []
        walk = [(0, 0)]
        while walk:
            node, depth = walk.pop()
            below = children[node] if node >= 0 else None
            if below is None:
                if node >= 0:
                    places[size - depth] = len(depths)
                    order.append(size - depth)
                depths.append(depth)
                continue
            # The walk passes a node before, between and after its children.
            for symbol in sorted(below, reverse=True):
                child = below[symbol]
                walk.append((-1, depth))
                walk.append((child, depth + end[child] - start[child]))
            depths.append(depth)
        self.order = np.array(order)
        self.places = np.array(places)
        tour = np.array(depths + [0] * (-len(depths) % BLOCK), np.int32).reshape(-1, BLOCK)
        self.tour = tour
        self.from_start = np.minimum.accumulate(tour, axis=1).ravel()
        self.to_end = np.minimum.accumulate(tour[:, ::-1], axis=1)[:, ::-1].ravel()
        self.least = [tour.min(axis=1)]
        while len(self.least[-1]) > 1 << (len(self.least) - 1):
            step = 1 << (len(self.least) - 1)
            self.least.append(np.minimum(self.least[-1][:-step], self.least[-1][step:]))

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Length of the longest common start of the suffixes at `a` and at `b`, pair by pair; a suffix with itself is not asked."""
        low, high = np.sort([self.places[a], self.places[b]], axis=0)
        first, last = low // BLOCK, high // BLOCK
        out = np.minimum(self.to_end[low], self.from_start[high])
        between = np.flatnonzero(last - first > 1)
        if len(between):
            left, right = first[between] + 1, last[between]
            level = np.frexp((right - left).astype(float))[1] - 1
            for k in np.unique(level):
                rows = between[level == k]
                left, right = first[rows] + 1, last[rows] - (1 << int(k))
                out[rows] = np.minimum(out[rows], np.minimum(self.least[k][left], self.least[k][right]))
        same = np.flatnonzero(first == last)
        for at in range(0, len(same), 1 << 14):
            rows = same[at : at + (1 << 14)]
            column = np.arange(BLOCK)
            inside = (column >= (low[rows] % BLOCK)[:, None]) & (column <= (high[rows] % BLOCK)[:, None])
            out[rows] = np.where(inside, self.tour[first[rows]], np.iinfo(np.int32).max).min(axis=1)
        return out
