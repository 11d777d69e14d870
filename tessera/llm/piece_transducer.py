"""SentencePiece encoding as a shortest path through a weighted transducer.

A model is compiled into three parts.  The normaliser writes blanks as a
visible mark and puts one in front of a text.  The pieces are arcs that read
their characters and emit their id.  Byte fallback reads any other character
and emits the ids of its UTF-8 bytes.  Composed with a text, they form a
lattice of all its segmentations, and the path of least weight is the encoding.

In a unigram model an arc weighs minus its piece's score.  A byte-pair model
has no such sum; what it allows or forbids is that one piece follows another:
two pieces may stand side by side if merging the characters of both would never
join them.  Such a step weighs nothing, any other one is infinitely heavy, and
exactly one path is left, the one that merging would have found.
"""

from __future__ import annotations

import re
from heapq import heappop, heappush
from itertools import pairwise

import numpy as np
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

MARK = "▁"
_NEVER = float("inf")
# A piece holds marks at its start only, so texts can be cut at a single blank between other characters.
_BETWEEN_WORDS = re.compile(f"(?<=[^ {MARK}]) (?=[^ {MARK}])")
# Words kept per process, about 220 bytes each; a full cache is emptied and filled anew.
CACHED_WORDS = 900_000
# Pairs of pieces whose verdict is kept, likewise.
_CACHED_PAIRS = 500_000
_LONGEST_CACHED = 60


class PieceTransducer:
    """Encodes and decodes with the SentencePiece model at ``model_file``.

    The model must leave characters as they are (identity normalisation), have
    byte fallback, and keep the usual settings: a blank is put in front and
    repeated blanks stay.  Others are refused.
    """

    def __init__(self, model_file: str):
        model = SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        pieces = [model.id_to_piece(i) for i in ids]
        is_text = [not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)) for i in ids]
        self.id_of = {pieces[i]: i for i in ids if is_text[i]}
        self.byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        if not all(map(model.is_byte, self.byte_ids)) or any(re.search(f"[^{MARK}]{MARK}", p) for p in self.id_of):
            raise ValueError("the model lacks byte fallback, or has pieces that reach across words")
        if model.decode(model.encode("  ﬁ Á ")) != "  ﬁ Á ":
            raise ValueError("the model changes characters or drops blanks")
        about = ModelProto.FromString(model.serialized_model_proto()).trainer_spec
        if about.model_type not in (about.BPE, about.UNIGRAM):
            raise ValueError("the model is neither a byte-pair nor a unigram model")
        self.merges = about.model_type == about.BPE
        self.weight = {p: -model.get_score(i) for p, i in self.id_of.items()}
        self.output = [p.replace(MARK, " ").encode() if t else b"" for p, t in zip(pieces, is_text)]
        for b, i in enumerate(self.byte_ids):
            self.output[i] = bytes([b])
        self.parts: dict[str, tuple[str, str]] = {}
        self.made_at: dict[str, float] = {}
        for piece in sorted(self.id_of, key=len) if self.merges else ():
            self._take_apart(piece)
        # Ids are kept as bytes, which are small and no burden for the garbage collector.
        self.dtype = np.dtype("uint16" if len(pieces) <= 1 << 16 else "uint32")
        self.ids = {p: self.dtype.type(i).tobytes() for p, i in self.id_of.items()}
        # Weights of the arcs, in a byte-pair model of those that merging can arrive at.
        self.arcs = {p: 0.0 for p in self.id_of if len(p) == 1 or p in self.parts} if self.merges else self.weight
        # What the library charges for a character without a piece.
        self.fallback_weight = 0.0 if self.merges else max(self.weight.values()) + 10
        # The most characters of any piece that begins with the same four.
        self.reach: dict[str, int] = {}
        for piece in self.arcs:
            self.reach[piece[:4]] = max(len(piece), self.reach.get(piece[:4], 0))
        # Whether a piece may follow another, as far as asked.
        self.verdicts: dict[str, dict[str, bool]] = {}
        self.n_verdicts = 0
        self.known: dict[str, bytes] = {}

    def _take_apart(self, piece: str) -> None:
        """Merge the characters of ``piece``, best pair first, and note its last merge and when it can happen."""
        symbols = list(piece)
        while len(symbols) > 1:
            best, at = min((self.weight.get(a + b, _NEVER), i) for i, (a, b) in enumerate(pairwise(symbols)))
            if best == _NEVER:
                return
            if len(symbols) == 2:
                self.parts[piece] = (symbols[0], symbols[1])
                self.made_at[piece] = max(best, *(self.made_at.get(s, -_NEVER) for s in symbols))
            symbols[at:at + 2] = [symbols[at] + symbols[at + 1]]

    def may_follow(self, left: str, right: str) -> bool:
        """Whether merging the characters of ``left`` and ``right`` keeps the two pieces apart."""
        if not left:
            return True
        # The symbols that meet at the border, from whole pieces down to characters.
        lefts, rights = [left], [right]
        while lefts[-1] in self.parts:
            lefts.append(self.parts[lefts[-1]][1])
        while rights[-1] in self.parts:
            rights.append(self.parts[rights[-1]][0])
        a, b = lefts.pop(), rights.pop()
        while True:
            next_a = self.made_at[lefts[-1]] if lefts else _NEVER
            next_b = self.made_at[rights[-1]] if rights else _NEVER
            across = self.weight.get(a + b, _NEVER)
            # Of equal merges the one further left comes first.
            if across < next_a and across <= next_b and across != _NEVER:
                return False
            if not lefts and not rights:
                return True
            if next_a <= next_b:
                a = lefts.pop()
            else:
                b = rights.pop()

    def _shortest_path(self, word: str) -> bytes:
        """The ids of ``word``, a normalised text that no piece reaches out of.

        Dijkstra's search: the place of least weight is left next, of equal
        ones the farthest, until that is the end.  Of equally light paths to a
        place the one whose last piece is longest is taken, as the library does.
        """
        size = len(word)
        least, last, frontier = [0.0] + [_NEVER] * size, [""] * (size + 1), [(0.0, 0)]
        arcs, reach, verdicts, merges = self.arcs.get, self.reach.get, self.verdicts, self.merges
        while True:
            so_far, start = heappop(frontier)
            start = -start
            if start == size:
                break
            if so_far > least[start]:
                continue
            before = last[start]
            after = verdicts.get(before)
            if after is None:
                after = verdicts[before] = {}
            for end in range(min(size, start + reach(word[start:start + 4], 3)), start, -1):
                known = least[end]
                if known <= so_far:  # No arc weighs less than nothing.
                    continue
                piece = word[start:end]
                weight = arcs(piece)
                if weight is None:
                    if end > start + 1:
                        continue
                    weight = self.fallback_weight
                weight += so_far
                if weight > known or weight == known and end - len(last[end]) <= start:
                    continue
                if merges:
                    stable = after.get(piece)
                    if stable is None:
                        stable = after[piece] = self.may_follow(before, piece)
                        self.n_verdicts += 1
                    if not stable:
                        continue
                least[end], last[end] = weight, piece
                heappush(frontier, (weight, -end))
        path = []
        while size:
            path.append(last[size])
            size -= len(path[-1])
        return b"".join([self.ids.get(piece) or self._fallback(piece) for piece in reversed(path)])

    def _fallback(self, character: str) -> bytes:
        return np.array([self.byte_ids[b] for b in character.encode()], self.dtype).tobytes()

    def _learn(self, word: str) -> bytes:
        """The ids of a word met for the first time."""
        if self.n_verdicts >= _CACHED_PAIRS:
            self.verdicts, self.n_verdicts = {}, 0
        ids = self._shortest_path(MARK + word.replace(" ", MARK))
        if len(word) <= _LONGEST_CACHED:
            if len(self.known) >= CACHED_WORDS:
                self.known.clear()
            self.known[word] = ids
        return ids

    def encode(self, text: str | None) -> np.ndarray:
        """The ids of a whole text; none for NULL and empty texts."""
        known, learn = self.known.get, self._learn
        if not text:
            return np.empty(0, self.dtype)
        plain = "  " not in text and MARK not in text and text[0] != " " != text[-1]
        words = text.split(" ") if plain else _BETWEEN_WORDS.split(text)
        return np.frombuffer(b"".join([known(w) or learn(w) for w in words]), self.dtype)

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids``, without the blank that encoding put in front; bytes that are no UTF-8 are replaced."""
        return b"".join(map(self.output.__getitem__, ids.tolist())).decode("utf-8", "replace").removeprefix(" ")
