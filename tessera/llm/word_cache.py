"""Tokenizing long texts by looking up words that were tokenized before."""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator

import numpy as np
from tokenizers import Tokenizer

# Words kept per process, about 200 bytes each; a full cache is emptied and filled anew.
CACHED_WORDS = 1_400_000
# Pieces tokenized in one call; the library returns about 2 kB for each.
_PIECES_AT_ONCE = 4096
# A byte-level tokenizer never joins what stands before such a blank to what follows.
_BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")
_WIDE_GAP = re.compile(r"\s\s")
# Marks that end a word; a byte-level tokenizer splits before a run of them.
_ENDINGS = ".,!?;:"


def _byte_letters() -> dict[int, int]:
    """The printable character that byte-level vocabularies write for each byte.

    Printable Latin-1 characters stand for themselves, the other bytes for the
    characters from U+0100 on, in order.
    """
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in plain]
    return {b: b for b in plain} | {b: 0x100 + i for i, b in enumerate(others)}


class WordCachedEncoder:
    """Encodes with a byte-level BPE ``tokenizer``; results equal its own on the whole text.

    The texts are cut between words and each different piece is tokenized
    once: a word with the blank before it, or with the line break before it.  A
    word of Latin letters needs no further splitting and goes straight to the
    tokenizer's model; marks at its end are added.
    """

    def __init__(self, tokenizer: Tokenizer, cached_words: int = CACHED_WORDS):
        tokenizer.encode_special_tokens = True
        self.whole, self.model = tokenizer, Tokenizer(tokenizer.model)
        self.dtype = np.dtype("uint16" if tokenizer.get_vocab_size() <= 1 << 16 else "uint32")
        self.known: dict[str, bytes] = {}
        self.endings: dict[str, bytes] = {"": b""}
        self.line_break = self._ending("\n")
        self.limit, self.letters = cached_words, _byte_letters()

    def _cut(self, text: str) -> list[str]:
        """The pieces of a text; those after the first one lack their blank, but keep their line break."""
        return _BETWEEN_WORDS.split(text) if _WIDE_GAP.search(text) else text.replace("\n", " \n").split(" ")

    def encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        cut = [self._cut(t) for t in texts]
        # What opens a text has no blank before it.
        firsts = self.whole.encode_batch_fast([pieces.pop(0) for pieces in cut], add_special_tokens=False)
        found = [list(map(self.known.get, pieces)) for pieces in cut]
        self._learn({p for pieces, ids in zip(cut, found) for p, i in zip(pieces, ids) if i is None})
        known = self.known
        for first, pieces, ids in zip(firsts, cut, found):
            rest = b"".join([i or known[p] for p, i in zip(pieces, ids)])
            yield np.frombuffer(np.array(first.ids, self.dtype).tobytes() + rest, self.dtype)

    def _learn(self, pieces: set[str]) -> None:
        """Tokenize pieces met for the first time, with the blank before them."""
        if len(self.known) + 2 * len(pieces) > self.limit:
            self.known.clear()
        words, ended, others = set(), [], []
        for piece in pieces:
            word = piece.rstrip(_ENDINGS)
            letters = word[1:] if word[:1] == "\n" else word
            if letters.isalpha() and (letters.isascii() or max(letters) < "ɐ"):
                words.add(word)
                if word != piece:
                    ended.append(piece)
            else:
                others.append(piece)
        new = [w for w in words if w not in self.known]
        spoken = [w[1:] if w[0] == "\n" else " " + w for w in new]
        self._tokenize(self.model, new, [w.encode().decode("latin-1").translate(self.letters) for w in spoken])
        self.known.update((w, self.line_break + self.known[w]) for w in new if w[0] == "\n")
        self._tokenize(self.whole, others, [p if p[:1] == "\n" else " " + p for p in others])
        for piece in ended:
            word = piece.rstrip(_ENDINGS)
            self.known[piece] = self.known[word] + self._ending(piece[len(word):])

    def _tokenize(self, tokenizer: Tokenizer, names: list[str], inputs: list[str]) -> None:
        for i in range(0, len(names), _PIECES_AT_ONCE):
            part = slice(i, i + _PIECES_AT_ONCE)
            found = tokenizer.encode_batch_fast(inputs[part], add_special_tokens=False)
            self.known.update((n, array(self.dtype.char, f.ids).tobytes()) for n, f in zip(names[part], found))

    def _ending(self, marks: str) -> bytes:
        if marks not in self.endings:
            ids = np.array(self.whole.encode(marks, add_special_tokens=False).ids, self.dtype).tobytes()
            if len(marks) > 8:
                return ids
            self.endings[marks] = ids
        return self.endings[marks]
