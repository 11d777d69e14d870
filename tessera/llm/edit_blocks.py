"""Cheapest repair of a sequence of roles, by lookup in tables over whole blocks of turns (the Four Russians' method).

A repaired conversation may open with a system turn and then alternates user
and assistant, ending with the assistant; it may also be empty.  What an
automaton for this needs from any point on is one cost for each of its states.
These costs differ by small amounts, so after taking off the least one only a
few different cost vectors exist.  For each of them and every block of
``BLOCK`` turns the tables hold the vector before the block and the cost taken
off.  A sequence is solved from its end, one lookup a block; then the blocks
are opened one after another, with the vector behind each, to read off the
edits.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

# Kinds of turns: other role, system, user or assistant; 4 more if the turn is cut off; or one that has to go.
CUT_OFF, MUST_GO = 4, 8
KINDS = 9
BLOCK = 4
DELETE, INSERT, REROLE = 3, 2, 2
# States: nothing written, system turn written, user turn written, assistant turn written.
START, SYSTEM, USER, ASSISTANT = range(4)
# Where the next user or assistant turn leads, from each state, and the state a kept turn of each role leads to.
_NEXT = (USER, USER, ASSISTANT, USER)
_KEPT = {(START, SYSTEM): SYSTEM} | {(state, role): role for state, role in enumerate(_NEXT)}

_Costs = tuple[int, int, int, int]


def _with_inserts(costs: list[float]) -> list[int]:
    """Costs from each state when turns may also be put in first."""
    for _ in range(3):
        costs = [min(c, INSERT + costs[_NEXT[state]]) for state, c in enumerate(costs)]
    return costs


def _options(kind: int, state: int, after: _Costs) -> list[tuple[str, float, int]]:
    """The ways to use up a turn: edit, cost from here on, and next state."""
    found = [("D", DELETE + after[state], state)]
    if kind != MUST_GO:
        cut_off, role = divmod(kind, CUT_OFF)
        if (state, role) in _KEPT:
            to = _KEPT[state, role]
            found.append(("K", cut_off + after[to], to))
        found.append(("R", REROLE + cut_off + after[_NEXT[state]], _NEXT[state]))
    return found


class EditTables:
    """Cost vectors, single steps and block steps; build it once per process with ``edit_tables``."""

    def __init__(self):
        end = tuple(_with_inserts([0, np.inf, np.inf, 0]))
        self.vectors: list[_Costs] = [end]
        place, steps = {end: 0}, []
        # What to do with a turn, by vector behind it, kind and state: edits and the state they lead to.
        self.edits: list[list[list[tuple[str, int]]]] = []
        for after in self.vectors:
            row, edits = [], []
            for kind in range(KINDS):
                before = _with_inserts([min(c for _, c, _ in _options(kind, s, after)) for s in range(4)])
                least = min(before)
                vector = tuple(c - least for c in before)
                if vector not in place:
                    place[vector] = len(self.vectors)
                    self.vectors.append(vector)
                row.append((place[vector], least))
                edits.append([self._first_edits(kind, s, after, before) for s in range(4)])
            steps.append(row)
            self.edits.append(edits)
        steps = np.array(steps)
        self.step, self.taken = steps[:, :, 0].tolist(), steps[:, :, 1].tolist()
        # Blocks are numbered by their kinds as digits, the first turn being the highest one.
        blocks = np.arange(KINDS ** BLOCK)
        at = np.repeat(np.arange(len(self.vectors))[:, None], len(blocks), 1)
        total = np.zeros_like(at)
        for _ in range(BLOCK):
            kind, blocks = blocks % KINDS, blocks // KINDS
            total += steps[at, kind, 1]
            at = steps[at, kind, 0]
        self.block_step, self.block_taken = at.astype(np.int16), total.astype(np.int16)

    @staticmethod
    def _first_edits(kind: int, state: int, after: _Costs, before: list[int]) -> tuple[str, int]:
        """The alphabetically first of the cheapest edits from ``state`` up to and with this turn, and the state behind."""
        done = ""
        while True:
            best = [(edit, to) for edit, cost, to in _options(kind, state, after) if cost == before[state]]
            if INSERT + before[_NEXT[state]] == before[state]:
                best.append(("I", _NEXT[state]))
            edit, state = min(best)
            done += edit
            if edit != "I":
                return done, state

    def repair(self, kinds: np.ndarray) -> tuple[int, str]:
        """The least cost of repairing turns of these ``kinds`` and the cheapest edits, of equal ones the alphabetically first.

        Edits are K (keep), R (change the role), D (delete) and I (put in an
        empty turn), in the order of the result.
        """
        kinds = np.asarray(kinds, np.int64)
        lead = len(kinds) % BLOCK
        numbers = kinds[lead:].reshape(-1, BLOCK) @ KINDS ** np.arange(BLOCK - 1, -1, -1)
        behind, vector, cost = [], 0, 0
        for number in numbers[::-1].tolist():
            behind.append(vector)
            cost += int(self.block_taken[vector, number])
            vector = int(self.block_step[vector, number])
        kinds = kinds.tolist()
        state, done = START, []
        opened, vector = self._open(kinds[:lead], vector)
        cost += sum(self.taken[v][k] for v, k in zip(opened, kinds)) + self.vectors[vector][START]
        for first in range(lead - BLOCK, len(kinds), BLOCK):
            if first >= lead:
                opened, _ = self._open(kinds[first:first + BLOCK], behind.pop())
            for v, kind in zip(opened, kinds[max(first, 0):]):
                edits, state = self.edits[v][kind][state]
                done.append(edits)
        return cost, "".join(done) + {SYSTEM: "II", USER: "I"}.get(state, "")

    def _open(self, kinds: list[int], vector: int) -> tuple[list[int], int]:
        """The vector behind each turn of a block, found from its end, and the one before the block."""
        behind = []
        for kind in reversed(kinds):
            behind.append(vector)
            vector = self.step[vector][kind]
        return behind[::-1], vector


@lru_cache(maxsize=1)
def edit_tables() -> EditTables:
    return EditTables()
