"""Signature trees over sets of shingle hashes, and the links that a dual traversal finds.

Each node of a tree covers a run of documents. It holds the OR of their token bitmaps, the
smallest set size and the most hashes that one document loses to shared bits. Two documents below
nodes X and Y share at most ``popcount(X & Y) + lost`` shingles; when that is less than any pair
of their sizes needs, the whole pair of nodes is skipped. The bound is taken for all documents of
two small nodes at once, and only pairs that pass it are compared exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

PAIRS_AT_ONCE = 1024

def overlap(a: np.ndarray, b: np.ndarray) -> int:
    """Common values of two sorted arrays without repeats."""
    if len(a) > len(b):
        a, b = b, a
    return int((b[np.minimum(np.searchsorted(b, a), len(b) - 1)] == a).sum())


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether the Jaccard similarity of two sets is ``percent`` hundredths or more."""
    if 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
        return False
    both = overlap(a, b)
    return 100 * both >= percent * (len(a) + len(b) - both)


class SignatureTree:
    """Links among sets, as few as connect them.

    Sets that are already connected are not compared again, so a group of near copies takes about
    one comparison per member, not one per pair. ``groups`` may name what is connected beforehand.
    """

    def __init__(self, sets: list[np.ndarray], groups: Sequence | None = None, percent: int = 80):
        self.sets, self.percent = sets, percent
        self.parent = list(range(len(sets)))
        self.links: list[tuple[int, int]] = []
        first: dict = {}
        for i, group in enumerate(groups or ()):
            self.parent[i] = first.setdefault(group, i)

    def _root(self, i: int) -> int:
        while self.parent[i] != i:
            self.parent[i] = i = self.parent[self.parent[i]]
        return i

    def connect(self) -> list[tuple[int, int]]:
        if len(self.sets) == 2:
            self._compare(0, 1)
        elif self.sets:
            self._build()
            self._within(0, len(self.sets))
        return self.links

    def _build(self) -> None:
        self.sizes = np.array([len(values) for values in self.sets])
        bits = 1 << min(16, int(self.sizes.max() * 16).bit_length())
        self.bitmaps = np.zeros((len(self.sets), max(bits, 64) // 64), dtype=np.uint64)
        for row, values in zip(self.bitmaps, self.sets):
            flags = np.zeros(max(bits, 64), dtype=bool)
            flags[values & (bits - 1)] = True
            row[:] = np.packbits(flags).view(np.uint64)
        self.lost = self.sizes - np.bitwise_count(self.bitmaps).sum(axis=1, dtype=np.int64)
        self.nodes: dict[tuple[int, int], tuple[np.ndarray, int, int]] = {}
        self.whole: dict[tuple[int, int], bool] = {}

    def _node(self, start: int, end: int) -> tuple[np.ndarray, int, int]:
        """Combined bitmap, smallest size and largest loss below a node."""
        if (start, end) not in self.nodes:
            self.nodes[start, end] = (np.bitwise_or.reduce(self.bitmaps[start:end]), int(self.sizes[start:end].min()),
                                      int(self.lost[start:end].max()))
        return self.nodes[start, end]

    def _connected(self, start: int, end: int) -> bool:
        """Whether everything below a node is one component already."""
        if end - start == 1 or self.whole.get((start, end)):
            return True
        middle = (start + end) // 2
        done = (self._connected(start, middle) and self._connected(middle, end)
                and self._root(start) == self._root(middle))
        if done:
            self.whole[start, end] = True
        return done

    def _within(self, start: int, end: int) -> None:
        if end - start > 1:
            middle = (start + end) // 2
            self._within(start, middle)
            self._within(middle, end)
            self._between(start, middle, middle, end)

    def _between(self, a: int, b: int, c: int, d: int) -> None:
        if self._root(a) == self._root(c) and self._connected(a, b) and self._connected(c, d):
            return
        x, y = self._node(a, b), self._node(c, d)
        needed = self.percent * (x[1] + y[1]) / (100 + self.percent)
        if int(np.bitwise_count(x[0] & y[0]).sum()) + min(x[2], y[2]) < needed:
            return
        if (b - a) * (d - c) <= PAIRS_AT_ONCE:
            shared = np.bitwise_count(self.bitmaps[a:b, None] & self.bitmaps[None, c:d]).sum(axis=2, dtype=np.int64)
            most = shared + np.minimum(self.lost[a:b, None], self.lost[None, c:d])
            possible = (100 + self.percent) * most >= self.percent * (self.sizes[a:b, None] + self.sizes[None, c:d])
            for i, j in np.argwhere(possible).tolist():
                self._compare(a + i, c + j)
        elif b - a >= d - c:
            self._between(a, (a + b) // 2, c, d)
            self._between((a + b) // 2, b, c, d)
        else:
            self._between(a, b, c, (c + d) // 2)
            self._between(a, b, (c + d) // 2, d)

    def _compare(self, i: int, j: int) -> None:
        a, b = self._root(i), self._root(j)
        if a != b and similar(self.sets[i], self.sets[j], self.percent):
            self.parent[b] = a
            self.links.append((i, j))
