"""A Gray-order hierarchical index over 64-bit codes, and a self-join with it.

Codes sorted by their rank in the binary-reflected Gray order differ little
from their neighbours, so runs of them share many bits.  Every node of the
index stands for such a run: the bits all its codes agree on are its masked
pattern, and a child only keeps the agreed bits that its parent lacks.  A
search adds up the differences along the way down and leaves a whole run as
soon as the sum exceeds the allowed distance.

The join looks for connected groups, not for pairs: codes already known to be
connected are not compared again, and one link is returned for each merge.  A
dense cluster of n codes yields n - 1 links instead of n * n / 2.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

FAN_OUT = 8
# Pairs of code and index node that a search step holds at once, about 32 bytes each.
FRONTIER = 1_000_000


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Position of each code in the binary-reflected Gray sequence."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class _Level:
    """Runs of the level below: ``start`` and ``stop`` there, agreed bits and their values, own codes' range."""

    def __init__(self, start, stop, agreed, value, first, last):
        self.start, self.stop, self.agreed, self.value, self.first, self.last = start, stop, agreed, value, first, last


def _levels(codes: np.ndarray, groups: np.ndarray) -> list[_Level]:
    """From single codes up to one node per group; nodes never span two groups."""
    n = len(codes)
    place = np.arange(n)
    levels = [_Level(place, place, np.full(n, ~np.uint64(0)), codes, place, place)]
    low, high, group = codes, codes, groups
    while True:
        begins = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
        if len(begins) == len(group) and len(levels) > 1:
            return levels
        within = np.arange(len(group)) - np.repeat(begins, np.diff(np.r_[begins, len(group)]))
        start = np.flatnonzero(within % FAN_OUT == 0)
        stop = np.r_[start[1:], len(group)]
        low, high, group = np.bitwise_and.reduceat(low, start), np.bitwise_or.reduceat(high, start), group[start]
        below = levels[-1]
        levels.append(_Level(start, stop, ~(low ^ high), low, below.first[start], below.last[stop - 1]))


def linked_codes(codes: np.ndarray, groups: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links ``(a, b)``, as places in ``codes``, that connect all codes of a group within ``distance`` bits.

    ``groups`` must be sorted; within a group the codes must be in Gray order.
    Any two codes of a group at most ``distance`` apart end up connected.
    """
    n = len(codes)
    if n < 2:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    near = (groups[1:] == groups[:-1]) & (np.bitwise_count(codes[1:] ^ codes[:-1]) <= distance)
    heads, tails = [np.flatnonzero(near)], [np.flatnonzero(near) + 1]
    # The label of a code is the place of one code of its connected set.
    label = np.maximum.accumulate(np.where(np.r_[True, ~near], np.arange(n), 0))
    levels = _levels(codes, groups)
    tops = levels[-1]
    size = tops.last - tops.first + 1
    top_of = np.repeat(np.arange(len(size)), size)
    cost = np.cumsum((size // FAN_OUT + 1)[top_of])
    begin = 0
    while begin < n:
        end = max(begin + 1, int(np.searchsorted(cost, (cost[begin - 1] if begin else 0) + FRONTIER)))
        query = np.arange(begin, end)
        a, b = _search(codes, levels, label, query, top_of[begin:end], distance)
        if len(a):
            label, kept = _merge(label, a, b)
            heads.append(a[kept])
            tails.append(b[kept])
        begin = end
    return np.concatenate(heads), np.concatenate(tails)


def _search(codes, levels, label, query, node, distance):
    """Pairs of a query and a later, not yet connected code within ``distance``."""
    lowest = np.minimum.reduceat(label, levels[1].start)
    highest = np.maximum.reduceat(label, levels[1].start)
    apart = np.zeros(len(query), np.uint8)
    seen = np.zeros(len(query), np.uint64)
    for depth in range(len(levels) - 1, -1, -1):
        level = levels[depth]
        apart = apart + np.bitwise_count((codes[query] ^ level.value[node]) & level.agreed[node] & ~seen)
        keep = (apart <= distance) & (level.last[node] > query)
        if depth == 1:
            keep &= (lowest[node] != label[query]) | (highest[node] != label[query])
        elif depth == 0:
            keep &= label[node] != label[query]
        query, node, apart = query[keep], node[keep], apart[keep]
        if depth == 0 or not len(query):
            break
        seen = level.agreed[node]
        width = level.stop[node] - level.start[node]
        again = np.repeat(np.arange(len(query)), width)
        step = np.arange(len(again)) - np.repeat(np.cumsum(width) - width, width)
        query, apart, seen, node = query[again], apart[again], seen[again], level.start[node][again] + step
    return query, node


def _merge(label, a, b):
    """Labels after joining the sets of ``a`` and ``b``, and which pairs joined two sets that were still apart."""
    pairs, first = np.unique(np.stack([label[a], label[b]], 1), axis=0, return_index=True)
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while (up := parent.get(x, x)) != x:
            parent[x] = parent.get(up, up)
            x = up
        return x

    kept = []
    for (x, y), at in zip(pairs.tolist(), first.tolist()):
        x, y = root(x), root(y)
        if x != y:
            parent[max(x, y)] = min(x, y)
            kept.append(at)
    new = np.arange(len(label))
    moved = np.fromiter(parent, np.int64, len(parent))
    new[moved] = [root(x) for x in moved.tolist()]
    return new[label], np.asarray(kept, np.int64)


def whole_groups(batches: Iterator[tuple[np.ndarray, np.ndarray]], rows: int = 100_000):
    """Join batches of (groups, codes), sorted by group, into larger ones that never cut a group in two."""
    held: list[tuple[np.ndarray, np.ndarray]] = []
    for batch in batches:
        if not len(batch[0]):
            continue
        held.append(batch)
        if sum(len(g) for g, _ in held) >= rows:
            groups, codes = (np.concatenate(x) for x in zip(*held))
            cut = int(np.searchsorted(groups, groups[-1]))
            if cut:
                yield groups[:cut], codes[:cut]
            held = [(groups[cut:], codes[cut:])]
    if held:
        yield tuple(np.concatenate(x) for x in zip(*held))
