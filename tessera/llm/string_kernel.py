"""A gap-weighted subsequence kernel between words and landmark words.

Two words are alike if they share subsequences of three characters.  A
subsequence may leave characters out, at a price for each, so a word stays
close to itself when characters are put in, dropped or swapped.  Words are
written with a mark at both ends.  The kernel is computed from its explicit
feature map, hashed into a fixed number of places.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

_PLACE_BITS = 14
# Where the second and third character stand behind the first one.
_OFFSETS = ((1, 2), (1, 3), (2, 3), (2, 4))
# What each left-out character costs.
_DECAY = 0.6
# Characters, times 8192, of the words that are compared at once.
_CHARS_AT_ONCE = 24


def _features(words: list[str], length: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and weights of the subsequences of words of one length; the squared weights add up to one."""
    n = length + 2
    codes = np.array([f"<{w}>" for w in words], f"U{n}").view(np.uint32).reshape(len(words), n).astype(np.uint64)
    first, second, third = (codes * np.uint64(m) for m in (0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D))
    places, weights = [], []
    for b, c in _OFFSETS:
        if n > c:
            places.append(first[:, :n - c] + second[:, b:n - c + b] + third[:, c:])
            weights.append(np.full(n - c, _DECAY ** (c - 2), np.float32))
    mixed = np.concatenate(places, 1) * np.uint64(0x27D4EB2F165667C5)
    weights = np.concatenate(weights)
    return (mixed >> np.uint64(64 - _PLACE_BITS)).astype(np.int32), weights / np.sqrt((weights ** 2).sum())


def _by_length(words: Sequence[str]) -> Iterator[tuple[int, np.ndarray]]:
    """The places of the words of each length."""
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    order = np.argsort(sizes, kind="stable")
    for part in np.split(order, np.flatnonzero(np.diff(sizes[order])) + 1):
        if len(part) and sizes[part[0]]:
            yield int(sizes[part[0]]), part


class Landmarks:
    """Landmark words and the kernel of other words with them.

    Kernel values up to ``threshold`` count as nothing and the rest is
    stretched to 0 to 1, so that words that merely share a syllable with a
    landmark have no part in any decision.
    """

    def __init__(self, words: Sequence[str], threshold: float = 0.4):
        self.words, self.threshold = list(words), threshold
        self.table = np.zeros((1 << _PLACE_BITS, len(self.words)), np.float32)
        for size, at in _by_length(self.words):
            places, weights = _features([self.words[i] for i in at], size)
            np.add.at(self.table, (places, at[:, None]), weights)
            # Subsequences that occur twice make a word more than itself.
            self.table[:, at] /= np.stack([self.table[p, i] @ weights for p, i in zip(places, at)])
        self.highest = self.table.max(1, initial=0)

    def kernel(self, words: Sequence[str], at_once: int = 8192) -> tuple[np.ndarray, np.ndarray]:
        """The places in ``words`` of those like any landmark, and their kernel values."""
        near, values = [np.empty(0, np.int64)], [np.empty((0, len(self.words)), np.float32)]
        for size, at in _by_length(words):
            step = max(1, at_once * _CHARS_AT_ONCE // max(size, _CHARS_AT_ONCE))
            for i in range(0, len(at), step):
                part = at[i:i + step]
                places, weights = _features([words[j] for j in part], size)
                # No landmark can come closer than the best one at each place.
                close = np.flatnonzero(self.highest[places] @ weights > self.threshold)
                for j in range(0, len(close), at_once // 16):
                    few = close[j:j + at_once // 16]
                    found = np.einsum("f,wfl->wl", weights, self.table[places[few]])
                    found = np.clip((found - self.threshold) / (1 - self.threshold), 0, 1)
                    some = found.any(1)
                    near.append(part[few[some]])
                    values.append(found[some])
        return np.concatenate(near), np.concatenate(values)
