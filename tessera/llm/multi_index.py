"""Binary codes learned from vectors, and a multi-index hash table over them."""

from __future__ import annotations

import numpy as np

_PART_BITS = 8
_PART_VALUES = np.arange(1 << _PART_BITS)


class RotatedCodes:
    """Sign codes of centred vectors after a learned rotation (iterative quantisation).

    Vectors get one more dimension that brings them all to the length
    ``norm``; the angle between a query and a vector then orders them by inner
    product, also where lengths differ.
    """

    def __init__(self, sample: np.ndarray, norm: float, rounds: int = 30):
        self.norm = norm
        lifted = self._lift(sample)
        self.mean = lifted.mean(0)
        centred = lifted - self.mean
        bits = -(-lifted.shape[1] // _PART_BITS) * _PART_BITS
        # Wider codes than vectors: the surplus directions are random mixtures.
        spread = np.linalg.qr(np.random.default_rng(5).normal(size=(bits, lifted.shape[1])))[0].T
        self.turn = spread
        for _ in range(rounds):
            signs = np.where(centred @ self.turn > 0, 1.0, -1.0)
            u, _, v = np.linalg.svd(centred.T @ signs, full_matrices=False)
            self.turn = u @ v

    def _lift(self, vectors: np.ndarray) -> np.ndarray:
        rest = np.sqrt(np.maximum(self.norm ** 2 - (vectors ** 2).sum(1), 0))
        return np.c_[vectors / self.norm, rest / self.norm]

    def of(self, vectors: np.ndarray) -> np.ndarray:
        """The codes, as rows of bytes."""
        return np.packbits((self._lift(vectors) - self.mean) @ self.turn > 0, axis=1)

    def of_queries(self, vectors: np.ndarray) -> np.ndarray:
        """Codes of the directions that queries look in; their own length does not matter."""
        length = np.sqrt((vectors ** 2).sum(1, keepdims=True))
        return self.of(vectors / np.maximum(length, 1e-300) * self.norm)


def distances(queries: np.ndarray, codes: np.ndarray) -> np.ndarray:
    return np.bitwise_count(queries[:, None] ^ codes[None]).sum(2, dtype=np.int32)


class MultiIndex:
    """Codes indexed by each of their bytes.

    Codes within ``radius`` bits of a query differ in at most ``radius // parts``
    bits in one of the ``parts`` bytes at least, so reading the lists of all
    byte values that near misses none of them.
    """

    def __init__(self, codes: np.ndarray, radius: int):
        self.codes, self.radius = codes, radius
        self.order = np.argsort(codes, axis=0, kind="stable").T
        self.begin = np.stack([np.searchsorted(column[order], np.arange(len(_PART_VALUES) + 1))
                               for column, order in zip(codes.T, self.order)])
        near = np.bitwise_count(_PART_VALUES[:, None] ^ _PART_VALUES) <= radius // codes.shape[1]
        self.probes = [np.flatnonzero(row) for row in near]

    def within_radius(self, query: np.ndarray) -> np.ndarray:
        """Places of all codes within the radius of one query code, ascending."""
        seen = np.zeros(len(self.codes), bool)
        for value, order, begin in zip(query, self.order, self.begin):
            probes = self.probes[value]
            start, size = begin[probes], begin[probes + 1] - begin[probes]
            some = size > 0
            start, size = start[some], size[some]
            seen[order[np.arange(size.sum()) + np.repeat(start - np.cumsum(size) + size, size)]] = True
        found = np.flatnonzero(seen)
        return found[np.bitwise_count(self.codes[found] ^ query).sum(1, dtype=np.int32) <= self.radius]


def learned_radius(codes: RotatedCodes, sample: np.ndarray, k: int, coverage: float, queries: int = 300) -> int:
    """The bits within which the codes of the ``k`` nearest vectors lie in at least ``coverage`` of all cases.

    Measured in a sample, where the nearest vectors are farther off than in the whole table.
    """
    asked = sample[:queries]
    inner = asked @ sample.T
    inner[np.arange(len(asked)), np.arange(len(asked))] = -np.inf
    k = min(k, len(sample) - 1)
    if k < 1:
        return 0
    nearest = np.argpartition(-inner, k - 1, axis=1)[:, :k]
    apart = np.take_along_axis(distances(codes.of_queries(asked), codes.of(sample)), nearest, 1)
    return int(np.quantile(apart, coverage, method="higher"))
