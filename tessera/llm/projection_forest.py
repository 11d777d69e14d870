"""Random-projection trees with overlapping halves, and the comparison of vectors inside their leaves."""

from __future__ import annotations

import numpy as np

# Splits that a bounded sample can place; deeper leaves go on with new directions and the same sample.
_STOREY = 8
_MAX_SPLITS = 5 * _STOREY
# Pairs of vectors, times 64 earlier leaves, whose leaves are compared at once.
_PAIRS_AT_ONCE = 1 << 22


def unit(vectors: np.ndarray) -> np.ndarray:
    """The vectors in double precision, brought to length one."""
    vectors = vectors.astype(np.float64)
    vectors /= np.abs(vectors).max(1, keepdims=True)
    return vectors / np.sqrt((vectors ** 2).sum(1, keepdims=True))


def _mixed(numbers: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit hashes (the finaliser of SplitMix64)."""
    numbers = numbers.astype(np.uint64)
    numbers = (numbers ^ (numbers >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    numbers = (numbers ^ (numbers >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return numbers ^ (numbers >> np.uint64(31))


class ProjectionForest:
    """Trees that halve a space again and again along random directions.

    Every split lies at the median of the sample's vectors there.  Vectors
    nearer to it than ``overlap`` go to both sides, so that close vectors are
    seldom parted; what one tree parts, others keep together.
    """

    def __init__(self, sample: np.ndarray, trees: int, overlap: float, seed: int = 17):
        self.overlap = overlap
        random = np.random.default_rng(seed)
        turns = random.normal(size=(trees, _MAX_SPLITS, sample.shape[1]))
        self.directions = turns / np.sqrt((turns ** 2).sum(2, keepdims=True))
        self.medians = np.zeros((trees, _MAX_SPLITS, 1 << (_STOREY - 1)))
        for tree, directions in enumerate(self.directions):
            along = unit(sample) @ directions.T
            for split in range(_MAX_SPLITS):
                if split % _STOREY == 0:
                    node = np.zeros(len(sample), np.int64)
                middle = self.medians[tree, split]
                middle[:] = np.median(along[:, split])
                for n in np.unique(node):
                    middle[n] = np.median(along[node == n, split])
                node = 2 * node + (along[:, split] >= middle[node])

    def leaves(self, vectors: np.ndarray, groups: np.ndarray, splits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``(place, leaf)`` of all vectors in all trees, by place; leaves of different ``groups`` differ.

        ``splits`` is how often the space of a vector's group is halved.
        """
        vectors, places, found = unit(vectors), [], []
        for tree, directions in enumerate(self.directions):
            along = vectors @ directions[:max(splits, default=0)].T
            at, path, node = np.arange(len(vectors)), np.ones(len(vectors), np.int64), np.zeros(len(vectors), np.int64)
            for split in range(along.shape[1]):
                done = splits[at] <= split
                places.append(at[done])
                found.append(_mixed(_mixed(path[done] * 64 + tree) + groups[at[done]].view(np.uint64)))
                at, path, node = at[~done], path[~done], node[~done] if split % _STOREY else np.zeros((~done).sum(), np.int64)
                beyond = along[at, split] - self.medians[tree, split, node]
                low, high = beyond < self.overlap, beyond >= -self.overlap
                side = np.r_[np.zeros(low.sum(), np.int64), np.ones(high.sum(), np.int64)]
                at = np.r_[at[low], at[high]]
                path, node = 2 * np.r_[path[low], path[high]] + side, 2 * np.r_[node[low], node[high]] + side
            places.append(at)
            found.append(_mixed(_mixed(path * 64 + tree) + groups[at].view(np.uint64)))
        pairs = np.unique(np.stack([np.concatenate(places), np.concatenate(found).view(np.int64)], 1), axis=0)
        return pairs[:, 0], pairs[:, 1]


def _earlier_leaves(leaf: int, leaves: list[np.ndarray]) -> np.ndarray:
    """For each vector of ``leaf`` a row of bits: which leaves before it, of those that several vectors share, it lies in."""
    owner, names = np.repeat(np.arange(len(leaves)), [len(x) for x in leaves]), np.concatenate(leaves)
    owner, names = owner[names < leaf], names[names < leaf]
    _, number, uses = np.unique(names, return_inverse=True, return_counts=True)
    shared = uses > 1
    owner, number = owner[shared[number]], (np.cumsum(shared) - 1)[number[shared[number]]]
    bits = np.zeros((len(leaves), max(1, -(-int(shared.sum()) // 64))), np.uint64)
    np.bitwise_or.at(bits, (owner, number // 64), np.uint64(1) << (number % 64).astype(np.uint64))
    return bits


def _joined(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels after joining the sets that each pair of ``a`` and ``b`` lies in; a set's label is its first place."""
    while True:
        x, y = label[a], label[b]
        apart = x != y
        if not apart.any():
            return label
        up = np.arange(len(label))
        np.minimum.at(up, np.maximum(x, y)[apart], np.minimum(x, y)[apart])
        while (up[up] != up).any():
            up = up[up]
        label = up[label]


def compare_leaf(leaf: int, vectors: np.ndarray, copies: np.ndarray, leaves: list[np.ndarray], parts: np.ndarray | None,
                 threshold: float, rows: int = 512) -> tuple[np.ndarray, np.ndarray]:
    """Compare the vectors of a leaf: how many copies of others each is linked to, and a label for each linked set.

    A pair that shares several leaves counts in the first of them only, so the
    counts of all leaves add up.  With ``parts`` given, only vectors of
    different parts are compared.
    """
    there, earlier = unit(vectors), _earlier_leaves(leaf, leaves)
    links, label = np.zeros(len(there), np.int64), np.arange(len(there))
    at_once = max(1, _PAIRS_AT_ONCE // earlier.shape[1])
    for first in range(0, len(there), rows):
        near = there[first:first + rows] @ there[first:].T >= threshold
        a, b = np.nonzero(np.triu(near, 1))
        a, b = a + first, b + first
        if parts is not None:
            a, b = a[parts[a] != parts[b]], b[parts[a] != parts[b]]
        label = _joined(label, a, b)
        for i in range(0, len(a), at_once):
            x, y = a[i:i + at_once], b[i:i + at_once]
            new = ~(earlier[x] & earlier[y]).any(1)
            links += np.bincount(x[new], copies[y[new]], len(links)).astype(np.int64)
            links += np.bincount(y[new], copies[x[new]], len(links)).astype(np.int64)
    return links, label
