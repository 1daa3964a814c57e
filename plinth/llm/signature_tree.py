"""Signature trees: finding similar sets by comparing summaries of many sets at once.

Every set has a bitmap of its hashed members.  A tree node holds the combined (OR) bitmap of
its sets and the range of their sizes.  Walking a tree against itself from the top, a pair of
nodes is dropped as soon as the bits they have in common cannot hold the overlap that even
their smallest sets would need; what remains at the bottom is compared exactly.
"""

from __future__ import annotations

import numpy as np

FAN_OUT = 8
_STEP_BYTES = 1 << 24   # bitmap bytes compared at a time


class SetForest:
    """Disjoint groups of numbered sets."""

    def __init__(self, count: int) -> None:
        self.parent = np.arange(count)

    def find(self, item: int) -> int:
        parent = self.parent
        while parent[item] != item:
            parent[item] = parent[parent[item]]
            item = parent[item]
        return int(item)

    def join(self, a: int, b: int) -> None:
        a, b = self.find(a), self.find(b)
        self.parent[max(a, b)] = min(a, b)

    def roots(self) -> np.ndarray:
        while (self.parent != self.parent[self.parent]).any():
            self.parent = self.parent[self.parent]
        return self.parent.copy()


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two sorted sets share at least ``percent`` of their union."""
    small, large = (a, b) if len(a) <= len(b) else (b, a)
    if not len(small) or 100 * len(small) < percent * len(large):
        return False
    at = np.minimum(np.searchsorted(large, small), len(large) - 1)
    shared = int((large[at] == small).sum())
    return 100 * shared >= percent * (len(a) + len(b) - shared)


class SignatureTree:
    """Levels from single sets (0) to the root; each holds bitmaps, size ranges and spare members.

    Several members may fall on one bit.  ``spare`` is the largest number of members that a set
    below has beyond its bits, so common bits plus spare never understate an overlap.
    """

    def __init__(self, sets: list[np.ndarray]) -> None:
        width = 1 << max(10, int(np.ceil(np.log2(4 * np.median([len(s) for s in sets]) + 1))))
        bits = np.zeros((len(sets), width // 64), dtype=np.uint64)
        for row, members in zip(bits, sets):
            place = members & np.uint64(width - 1)
            np.bitwise_or.at(row, (place >> np.uint64(6)).astype(np.int64),
                             np.uint64(1) << (place & np.uint64(63)))
        sizes = np.array([len(s) for s in sets])
        spare = sizes - np.bitwise_count(bits).sum(axis=1)
        self.levels = [(bits, sizes, sizes, spare)]
        while len(self.levels[-1][0]) > 1:
            bits, least, most, spare = self.levels[-1]
            cuts = np.arange(0, len(bits), FAN_OUT)
            self.levels.append((np.bitwise_or.reduceat(bits, cuts), np.minimum.reduceat(least, cuts),
                                np.maximum.reduceat(most, cuts), np.maximum.reduceat(spare, cuts)))

    def possible(self, level: int, a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
        """Which node pairs may hold similar sets, by the largest overlap they allow."""
        bits, least, most, spare = self.levels[level]
        keep = np.zeros(len(a), dtype=bool)
        step = max(1, _STEP_BYTES // (bits.shape[1] * 8))
        for start in range(0, len(a), step):
            x, y = a[start:start + step], b[start:start + step]
            common = np.bitwise_count(bits[x] & bits[y]).sum(axis=1) + np.minimum(spare[x], spare[y])
            overlap = np.minimum(common, np.minimum(most[x], most[y]))
            keep[start:start + step] = (overlap * (100 + percent) >= percent * (least[x] + least[y])) \
                & (100 * overlap >= percent * np.maximum(least[x], least[y]))
        return keep


def _uniform(roots: np.ndarray, size: int) -> np.ndarray:
    """The group that all sets below each node belong to, or -1 if they differ."""
    cuts = np.arange(0, len(roots), size)
    low, high = np.minimum.reduceat(roots, cuts), np.maximum.reduceat(roots, cuts)
    return np.where(low == high, low, -1)


def link_similar(sets: list[np.ndarray], percent: int, between: np.ndarray | None = None) -> np.ndarray:
    """Group sorted, non-empty sets that are similar directly or over others; the least number each.

    Sets of one group need no further comparison, so nodes that lie within one group are
    skipped, and a group of many near copies costs about one comparison per set.  With
    ``between`` (a flag per set) only pairs with at least one flagged set are compared.
    """
    forest = SetForest(len(sets))
    if len(sets) < 2:
        return forest.roots()
    # Similar sets mostly share their smallest member, so this order puts them side by side.
    order = np.lexsort(([len(s) for s in sets], [s[0] for s in sets]))
    ranked = [sets[i] for i in order]
    flagged = np.ones(len(sets), dtype=bool) if between is None else between[order]
    for near in (1, 2):
        for i in range(len(ranked) - near):
            if (flagged[i] or flagged[i + near]) and forest.find(i) != forest.find(i + near) \
                    and similar(ranked[i], ranked[i + near], percent):
                forest.join(i, i + near)
    tree = SignatureTree(ranked)
    top = len(tree.levels) - 1
    some = [np.logical_or.reduceat(flagged, np.arange(0, len(sets), FAN_OUT ** n)) for n in range(top + 1)]
    stack = [(top, np.zeros(1, dtype=np.int64), np.zeros(1, dtype=np.int64))]
    while stack:
        level, a, b = stack.pop()
        group = _uniform(forest.roots(), FAN_OUT ** level)
        open_pair = ((group[a] < 0) | (group[a] != group[b])) & (some[level][a] | some[level][b])
        a, b = a[open_pair], b[open_pair]
        keep = tree.possible(level, a, b, percent)
        a, b = a[keep], b[keep]
        if level == 0:
            for x, y in zip(a.tolist(), b.tolist()):
                if forest.find(x) != forest.find(y) and similar(ranked[x], ranked[y], percent):
                    forest.join(x, y)
            continue
        below = len(tree.levels[level - 1][0])
        child = np.arange(FAN_OUT)
        x = (a[:, None, None] * FAN_OUT + child[:, None]).repeat(FAN_OUT, axis=2).ravel()
        y = (b[:, None, None] * FAN_OUT + child[None, :]).repeat(FAN_OUT, axis=1).ravel()
        real = (x < below) & (y < below) & ((x < y) | ((x == y) & (level > 1)))
        x, y = x[real], y[real]
        for start in range(0, len(x), 1 << 16):
            stack.append((level - 1, x[start:start + (1 << 16)], y[start:start + (1 << 16)]))
    roots, named = forest.roots(), np.empty(len(sets), dtype=np.int64)
    least = np.full(len(sets), len(sets))
    np.minimum.at(least, roots, order)
    named[order] = least[roots]
    return named
