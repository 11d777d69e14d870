"""Finding benchmark passages in documents with suffix arrays over words."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

# A word is a run of digits, letters a-z and bytes of non-ASCII characters; A-Z are lower-cased.
_WORD_BYTES = bytes(b + 32 if 0x41 <= b <= 0x5A else b if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80 else 0x20
                    for b in range(256))
# Occurrences of test suffixes that a search step holds at once.
_AT_ONCE = 2_000_000


def words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(_WORD_BYTES).split()


class Overlap(NamedTuple):
    """What one document shares with the items."""

    n_words: int
    starts: np.ndarray  # first word of each shared span
    lengths: np.ndarray  # its words
    longest: int  # words of the longest verbatim match
    items: list[int]  # ids of the items found, ascending


def _ranges(low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of the ranges ``low[i]:high[i]``, and the ``i`` of each."""
    size = high - low
    owner = np.repeat(np.arange(len(size)), size)
    return np.arange(len(owner)) - np.repeat(np.cumsum(size) - size, size) + low[owner], owner


def suffix_array(tokens: np.ndarray) -> np.ndarray:
    """Places of the non-zero tokens, ordered by the text from there to the next zero (prefix doubling)."""
    rank = tokens.astype(np.int64)
    reach = 1
    while True:
        ahead = np.r_[rank[reach:], np.zeros(min(reach, len(rank)), np.int64)]
        # Behind a zero another text begins; nothing there may count.
        ahead[rank == 0] = 0
        order, new = np.unique(rank * (rank.max(initial=0) + ahead.max(initial=0) + 2) + ahead, return_inverse=True)
        new = new.astype(np.int64) + int(len(order) > 0 and order[0] != 0)
        if len(order) == len(np.unique(rank)):
            break
        rank, reach = new, reach * 2
    places = np.argsort(rank, kind="stable")
    return places[np.count_nonzero(tokens == 0):]


class BenchmarkIndex:
    """Test items prepared for searching document shards.

    A document shares a passage with an item if ``window`` consecutive words
    of the item occur in it; an item with fewer words must occur whole.  Items
    with equal words are searched once; NULL texts and texts without words
    match nothing, and an item without an id marks words but is not listed.
    """

    def __init__(self, items: Sequence[tuple[int | None, str | None]], window: int = 10):
        ids_by_text: dict[tuple[bytes, ...], set[int]] = {}
        for item_id, text in items:
            if spoken := tuple(words(text)):
                ids_by_text.setdefault(spoken, set()).update([] if item_id is None else [item_id])
        self.ids = list(ids_by_text.values())
        self.vocabulary = {w: i for i, w in enumerate(dict.fromkeys(w for t in ids_by_text for w in t), 1)}
        tokens, start, item, need = [], [], [], []
        for i, text in enumerate(ids_by_text):
            least = min(window, len(text))
            start += range(len(tokens), len(tokens) + len(text) - least + 1)
            item += [i] * (len(text) - least + 1)
            need += [least] * (len(text) - least + 1)
            tokens += [self.vocabulary[w] for w in text] + [0]
        self.tokens = np.array(tokens, np.int32)
        self.start, self.item, self.need = (np.array(x, np.int64) for x in (start, item, need))
        self.shortest = int(self.need.min(initial=window))

    def search(self, texts: Sequence[str | None]) -> list[Overlap]:
        """The overlap of every text, found in one suffix array over all of them."""
        coded, sizes = [], []
        find = self.vocabulary.get
        for text in texts:
            spoken = words(text)
            sizes.append(len(spoken))
            coded.append(np.fromiter((find(w, 0) for w in spoken), np.int32, len(spoken)))
            coded.append(np.zeros(1, np.int32))
        tokens = np.concatenate([np.zeros(1, np.int32), *coded])
        begins = np.cumsum(np.r_[1, np.array(sizes, np.int64) + 1])
        matched = np.zeros(len(tokens), np.int32)
        pairs = self._match(tokens, begins, matched)
        found = [[] for _ in texts]
        for doc, item in pairs.tolist():
            found[doc].append(item)
        return [self._overlap(n, matched[at:at + n], items) for n, at, items in zip(sizes, begins.tolist(), found)]

    def _overlap(self, n_words: int, matched: np.ndarray, items: list[int]) -> Overlap:
        at = np.flatnonzero(matched)
        if not len(at):
            return Overlap(n_words, at, at, 0, [])
        ends = np.maximum.accumulate(at + matched[at])
        first = np.r_[True, at[1:] > ends[:-1]]
        starts, stops = at[first], ends[np.r_[first[1:], True]]
        return Overlap(n_words, starts, stops - starts, int(matched.max()), sorted(set().union(*(self.ids[i] for i in items))))

    def _match(self, tokens: np.ndarray, begins: np.ndarray, matched: np.ndarray) -> np.ndarray:
        """Set ``matched`` to the longest match from each place; return the pairs of document and item."""
        # Only stretches of known words that are long enough can hold a match.
        zeros = np.flatnonzero(tokens == 0)
        long = np.diff(zeros) > self.shortest
        places, _ = _ranges(zeros[:-1][long] + 1, zeros[1:][long] + 1)
        if not len(places) or not len(self.start):
            return np.empty((0, 2), np.int64)
        part = np.r_[tokens[places], 0]
        suffixes = suffix_array(part)
        low, high = np.zeros(len(self.start), np.int64), np.full(len(self.start), len(suffixes))
        query, depth, pairs = np.arange(len(self.start)), 0, []
        while len(query):
            word = self.tokens[self.start[query] + depth]
            below = self._bisect(part, suffixes, low, high, depth, word)
            above = self._bisect(part, suffixes, below, high, depth, word + 1)
            above[word == 0] = below[word == 0]
            deep = depth >= self.need[query]
            # What does not match one word more has its longest match with this test suffix here.
            for a, b in ((low[deep], below[deep]), (above[deep], high[deep])):
                for i in self._slices(b - a):
                    left, _ = _ranges(a[i], b[i])
                    np.maximum.at(matched, places[suffixes[left]], depth)
            keep = above > below
            query, low, high = query[keep], below[keep], above[keep]
            depth += 1
            whole = self.need[query] == depth
            for i in self._slices(high[whole] - low[whole]):
                at, owner = _ranges(low[whole][i], high[whole][i])
                doc = np.searchsorted(begins, places[suffixes[at]], "right") - 1
                pairs.append(np.unique(np.stack([doc, self.item[query[whole][i][owner]]], 1), axis=0))
        return np.unique(np.concatenate(pairs), axis=0) if pairs else np.empty((0, 2), np.int64)

    @staticmethod
    def _slices(sizes: np.ndarray) -> list[np.ndarray]:
        """The ranges that hold something, in portions of about ``_AT_ONCE`` occurrences."""
        some = np.flatnonzero(sizes)
        return np.split(some, np.flatnonzero(np.diff(np.cumsum(sizes[some]) // _AT_ONCE)) + 1) if len(some) else []

    @staticmethod
    def _bisect(tokens, suffixes, low, high, depth, word):
        """For each query, the first suffix in its range whose word at ``depth`` is not below ``word``."""
        low, high = low.copy(), high.copy()
        while (open_ := low < high).any():
            middle = (low + high) // 2
            at = np.minimum(suffixes[np.minimum(middle, len(suffixes) - 1)] + depth, len(tokens) - 1)
            less = open_ & (tokens[at] < word)
            low = np.where(less, middle + 1, low)
            high = np.where(open_ & ~less, middle, high)
        return low
