"""A hierarchical index of 64-bit fingerprints, to find those that differ in few bits.

Fingerprints are sorted by their rank in a Gray code, so that neighbours share
most bits. Each upper node stands for a run of them and keeps only the bits that
all share. Where the shared bits of two nodes already differ too often, no pair
from them is looked at; nor where all their fingerprints are known to be linked.
"""

from __future__ import annotations

import numpy as np

FANOUT = 8
#: Pairs of nodes that are held at once.
MOST_PAIRS = 1 << 19


class _Links:
    """Groups of linked entries; each is named by its first entry."""

    def __init__(self, size: int):
        self.label = np.arange(size)

    def add(self, a: np.ndarray, b: np.ndarray) -> None:
        while len(a):
            one, other = self.label[a], self.label[b]
            apart = one != other
            a, b, one, other = a[apart], b[apart], one[apart], other[apart]
            if not len(a):
                return
            np.minimum.at(self.label, np.maximum(one, other), np.minimum(one, other))
            while not np.array_equal(up := self.label[self.label], self.label):
                self.label = up


def linked(buckets: np.ndarray, prints: np.ndarray, most: int) -> np.ndarray:
    """For each fingerprint, the first entry of its bucket that it is linked to, over any number of links.

    Two are linked if they differ in ``most`` bits at most. ``buckets`` is ordered,
    and within each the ``prints`` are in Gray order.
    """
    links = _Links(len(prints))
    begins = np.flatnonzero(np.append(True, buckets[1:] != buckets[:-1]))
    place = np.arange(len(prints)) - np.repeat(begins, np.diff(np.append(begins, len(prints))))

    # Levels from the fingerprints up to one node for each bucket.
    both, any_, first = prints, prints, np.arange(len(prints))
    levels = [(first, np.append(first, len(first)), both, ~np.zeros_like(prints))]
    while place.any():
        children = np.flatnonzero(place % FANOUT == 0)
        both, any_ = np.bitwise_and.reduceat(both, children), np.bitwise_or.reduceat(any_, children)
        first, place = first[children], place[children] // FANOUT
        levels.append((first, np.append(children, len(levels[-1][0])), both, ~(both ^ any_)))

    top = np.arange(len(first))
    work = [(len(levels) - 1, top, top)]
    while work:
        level, a, b = work.pop()
        first, children, bits, shared = levels[level]
        near = np.bitwise_count((bits[a] ^ bits[b]) & shared[a] & shared[b]) <= most
        a, b = a[near], b[near]
        if not level:
            links.add(a, b)
            continue
        low, high = np.minimum.reduceat(links.label, first), np.maximum.reduceat(links.label, first)
        apart = (low[a] != high[b]) | (low[b] != high[a])
        a, b = a[apart], b[apart]
        if len(a) > MOST_PAIRS // FANOUT**2:
            half = len(a) // 2
            work += [(level, a[half:], b[half:]), (level, a[:half], b[:half])]
            continue
        # Each child of one with each child of the other; nodes with themselves come first.
        wide, deep = children[a + 1] - children[a], children[b + 1] - children[b]
        pair = np.repeat(np.arange(len(a)), wide * deep)
        number = np.arange(len(pair)) - np.repeat(np.cumsum(wide * deep) - wide * deep, wide * deep)
        x, y = children[a][pair] + number // deep[pair], children[b][pair] + number % deep[pair]
        own = x == y
        other = (a[pair] != b[pair]) | (x < y)
        if level > 1:
            work += [(level - 1, x[other & ~own], y[other & ~own]), (level - 1, x[own], y[own])]
        else:
            work.append((0, x[other & ~own], y[other & ~own]))
    return links.label
