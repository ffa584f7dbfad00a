"""Finding close fingerprints with a hierarchical index in Gray order.

Fingerprints sorted by their rank in the reflected Gray code differ from
their neighbours in few bits.  Runs of neighbours form a node, runs of nodes
a node above.  The bits on which everything below a node agrees are kept at
the node and nowhere below it.  A search adds up the differences on its way
down and leaves out whole subtrees once they exceed the limit.
"""

from __future__ import annotations

import numpy as np

FAN_OUT = 16
# Comparisons held at once by one search.
PAIRS_AT_ONCE = 2_000_000


def gray_rank(values: np.ndarray) -> np.ndarray:
    """Position of each 64-bit value in the reflected Gray code."""
    ranks = values.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        ranks ^= ranks >> np.uint64(shift)
    return ranks


def spread(starts: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For ranges given by start and count: the range and the member of each element."""
    owner = np.repeat(np.arange(len(counts)), counts)
    first = np.cumsum(counts) - counts
    return owner, starts[owner] + np.arange(len(owner)) - first[owner]


class GrayIndex:
    """An index over fingerprints that are sorted by group and by Gray rank.

    ``groups`` has a number for each fingerprint; searches stay within one.
    ``levels[0]`` are the fingerprints, the last level has a node per group.
    """

    def __init__(self, values: np.ndarray, groups: np.ndarray):
        self.size = len(values)
        shared = np.full(self.size, ~np.uint64(0))
        self.levels = [(values, shared)]
        self.children: list[tuple[np.ndarray, np.ndarray]] = []
        every, some = values, values
        while True:
            first_of_group = np.flatnonzero(np.append(True, groups[1:] != groups[:-1]))
            place = np.arange(len(groups)) - np.repeat(first_of_group, np.diff(np.append(first_of_group, len(groups))))
            starts = np.flatnonzero(place % FAN_OUT == 0)
            every, some = np.bitwise_and.reduceat(every, starts), np.bitwise_or.reduceat(some, starts)
            agreed = ~(every ^ some)
            counts = np.diff(np.append(starts, len(groups)))
            # Bits that the new node has need no check below it.
            below, own = self.levels[-1]
            self.levels[-1] = (below, own & ~np.repeat(agreed, counts))
            self.levels.append((every, agreed))
            self.children.append((starts, counts))
            groups = groups[starts]
            if len(starts) == len(first_of_group):
                break
        self.root = np.cumsum(np.append(0, groups[1:] != groups[:-1]))
        self.root_sizes = self.sizes()

    def sizes(self) -> np.ndarray:
        """Fingerprints below each root."""
        sizes = np.ones(self.size, np.int64)
        for starts, _ in self.children:
            sizes = np.add.reduceat(sizes, starts)
        return sizes

    def close_pairs(self, limit: int):
        """Yield arrays ``(left, right)`` of positions that differ in at most ``limit`` bits."""
        values = self.levels[0][0]
        root_of = np.repeat(np.arange(len(self.root_sizes)), self.root_sizes)
        work = np.cumsum(self.root_sizes[root_of])
        start = 0
        while start < self.size:
            done = work[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(work, done + PAIRS_AT_ONCE, side="right")))
            query, node = np.arange(start, stop), root_of[start:stop]
            differing = np.zeros(len(query), np.uint8)
            for level in range(len(self.levels) - 1, -1, -1):
                pattern, mask = self.levels[level]
                differing = differing + np.bitwise_count((values[query] ^ pattern[node]) & mask[node])
                near = differing <= limit
                query, node, differing = query[near], node[near], differing[near]
                if level:
                    starts, counts = self.children[level - 1]
                    parent, node = spread(starts[node], counts[node])
                    query, differing = query[parent], differing[parent]
            later = node > query
            yield query[later], node[later]
            start = stop


def join_sets(parents: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the sets of each pair; ``parents`` points every member at its set's smallest."""
    while True:
        left_root, right_root = parents[left], parents[right]
        apart = left_root != right_root
        if not apart.any():
            return parents
        left, right = left[apart], right[apart]
        low = np.minimum(left_root[apart], right_root[apart])
        np.minimum.at(parents, np.maximum(left_root[apart], right_root[apart]), low)
        while not np.array_equal(higher := parents[parents], parents):
            parents = higher
