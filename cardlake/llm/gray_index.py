"""A hierarchical index over bit codes sorted in Gray order, and a union of linked codes.

Neighbours in Gray order share most bits.  Runs of codes form nodes and runs of nodes
form upper nodes.  A node keeps the bits that all its codes share; a lower node adds only
the bits that its parent does not already fix.  A search walks down from the top and adds
up the differences on those bits, so one comparison rules out a whole group.
"""

from __future__ import annotations

import numpy as np

FAN_OUT = 8
QUERY_BLOCK = 2048


def merge_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Give the positions that ``left`` and ``right`` link the smallest label among them, in place."""
    while True:
        a, b = labels[left], labels[right]
        apart = a != b
        if not apart.any():
            return
        left, right, a, b = left[apart], right[apart], a[apart], b[apart]
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while True:
            shorter = labels[labels]
            if np.array_equal(shorter, labels):
                break
            labels[:] = shorter


class GrayIndex:
    """Index over ``codes`` (uint64), sorted by ``groups`` and then in Gray order; groups never link."""

    def __init__(self, codes: np.ndarray, groups: np.ndarray):
        self.codes = codes
        starts = np.arange(len(codes))
        every, some, owner = codes, codes, groups
        self.levels = []
        while True:
            opens = np.r_[True, owner[1:] != owner[:-1]]
            if self.levels and opens.all():
                break
            place = np.arange(len(owner)) - np.maximum.accumulate(np.where(opens, np.arange(len(owner)), 0))
            first = np.flatnonzero(place % FAN_OUT == 0)
            every, some = np.bitwise_and.reduceat(every, first), np.bitwise_or.reduceat(some, first)
            starts, owner = starts[first], owner[first]
            self.levels.append({"child": np.r_[first, len(place)], "shared": ~(every ^ some), "bits": every,
                                "start": starts, "end": np.r_[starts[1:], len(codes)]})
        self.top = np.repeat(np.arange(len(starts)), np.diff(np.r_[starts, len(codes)]))

    def linked(self, max_bits: int) -> np.ndarray:
        """Per code the position of the first code that a chain of links of ``max_bits`` or fewer bits reaches."""
        labels = np.arange(len(self.codes))
        for begin in range(0, len(labels), QUERY_BLOCK):
            query = np.arange(begin, min(begin + QUERY_BLOCK, len(labels)))
            merge_labels(labels, *self._search(query, max_bits, labels))
        return labels

    def _search(self, query: np.ndarray, max_bits: int, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Links from ``query`` to later codes, without those inside one set of linked codes."""
        node, known = self.top[query], np.zeros(len(query), np.uint64)
        differences = np.zeros(len(query), np.int64)
        left, right = [], []
        for level in reversed(self.levels):
            shared = level["shared"][node]
            differences = differences + np.bitwise_count((self.codes[query] ^ level["bits"][node]) & shared & ~known)
            # Every code of a node lies within reach: one link to each of its codes that is still apart.
            near = differences + np.bitwise_count(~shared) <= max_bits
            begin = level["start"][node[near]]
            size = level["end"][node[near]] - begin
            left.append(np.repeat(query[near], size))
            right.append(_ranges(begin, size))
            low = np.minimum.reduceat(labels, level["start"])
            high = np.maximum.reduceat(labels, level["start"])
            joined = (low[node] == high[node]) & (low[node] == labels[query])
            go = (differences <= max_bits) & ~near & ~joined & (level["end"][node] > query)
            query, node, differences, known = query[go], node[go], differences[go], shared[go]
            size = level["child"][node + 1] - level["child"][node]
            node = _ranges(level["child"][node], size)
            query, differences, known = (np.repeat(x, size) for x in (query, differences, known))
        near = np.bitwise_count(self.codes[query] ^ self.codes[node]) <= max_bits
        return np.concatenate([*left, query[near]]), np.concatenate([*right, node[near]])


def _ranges(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its size, in one array."""
    before = np.cumsum(size) - size
    return np.arange(size.sum()) + np.repeat(start - before, size)
