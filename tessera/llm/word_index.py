"""A bidirectional FM-index over word numbers that lists all n-grams up to a length.

The index keeps two Burrows-Wheeler transforms, one of the words and one of
the words read backwards.  An n-gram is an interval of rows in both.  Stepping
from the rows of all n-grams to the words before them extends every n-gram to
the left at once; the same step in the other transform extends them to the
right.  Only contexts as long as the longest n-gram matter, so rows are sorted
by that many words and no further.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

BORDER = 0
_LOW = np.int64((1 << 32) - 1)


class Ngrams(NamedTuple):
    """N-grams of one length: their words (a row each), uses, and first rows in both transforms."""

    words: np.ndarray
    uses: np.ndarray
    first: tuple[np.ndarray, np.ndarray]


class _Transform:
    """``before``: the word in front of each row's context; ``came_from``: rows in order of that word."""

    def __init__(self, ids: np.ndarray, context: int):
        rank, width = ids.astype(np.int64), 1
        while width < context:
            behind = np.zeros_like(rank)
            behind[:-width] = rank[width:]
            key = rank << 32 | behind
            order = np.argsort(key, kind="stable")
            new = np.r_[False, np.diff(key[order]) != 0]
            # Borders keep rank 0, whatever follows them.
            rank = np.empty_like(rank)
            rank[order] = np.cumsum(new) + 1
            rank[ids == BORDER] = BORDER
            width *= 2
        rows = np.sort(rank << 32 | np.arange(len(ids))) & _LOW
        self.before = ids[rows - 1].astype(np.int64)
        self.came_from = np.sort(self.before << 32 | np.arange(len(ids))) & _LOW


class WordIndex:
    """Index of ``ids``, positive word numbers with ``BORDER`` wherever an n-gram must not go on."""

    def __init__(self, ids: np.ndarray, longest: int):
        # A border at the end also stands before the first word, seen around the corner.
        self.ids, self.longest = np.r_[ids, BORDER], longest
        backwards = np.r_[ids[::-1], BORDER]
        self.sides = tuple(_Transform(x, max(1, longest - 1)) for x in (self.ids, backwards))

    def ngrams(self) -> Iterator[Ngrams]:
        """All n-grams by length, from single words on, extended to the left and right in turn."""
        uses = np.bincount(self.ids)
        words = np.flatnonzero(uses)
        words = words[words != BORDER]
        first = (np.cumsum(uses) - uses)[words]
        found = Ngrams(words[:, None], uses[words], (first, first))
        for length in range(1, self.longest + 1):
            yield found
            if length < self.longest:
                found = self._extended(found, length % 2 == 0)

    def _extended(self, known: Ngrams, right: bool) -> Ngrams:
        """The n-grams with one more word on one side."""
        side = self.sides[right]
        rows = np.repeat(known.first[right] - np.cumsum(known.uses) + known.uses, known.uses) + np.arange(known.uses.sum())
        owner = np.full(len(self.ids), -1)
        owner[rows] = np.repeat(np.arange(len(known.uses)), known.uses)
        owner, word = owner[side.came_from], side.before[side.came_from]
        begins = np.flatnonzero(np.r_[True, (owner[1:] != owner[:-1]) | (word[1:] != word[:-1])])
        uses = np.diff(np.r_[begins, len(owner)])
        real = (owner[begins] >= 0) & (word[begins] != BORDER)
        begins, uses = begins[real], uses[real]
        owner, word = owner[begins], word[begins]
        # In the other transform the rows of an n-gram's extensions follow each other by word, after those at a border.
        order = np.lexsort((word, owner))
        size, parent = uses[order], owner[order]
        until = np.cumsum(size)
        total = np.bincount(parent, size, len(known.uses)).astype(np.int64)
        at_border = known.uses - total
        start = np.empty_like(begins)
        start[order] = known.first[not right][parent] + at_border[parent] + until - size - (np.cumsum(total) - total)[parent]
        old, new = known.words[owner], word[:, None]
        return Ngrams(np.hstack([old, new] if right else [new, old]), uses, (start, begins) if right else (begins, start))
