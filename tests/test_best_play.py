"""Mistaken moves against a plain search of the whole game."""

from __future__ import annotations

import datetime as dt
import random

from tessera.operators import movelog
from tessera.operators.best_play import mistaken_moves
from tessera.sources.tables import MOVE_ATTEMPTS

ROWS = [{1, 2, 3}, {4, 5, 6}, {7, 8, 9}, {1, 4, 7}, {2, 5, 8}, {3, 6, 9}, {1, 5, 9}, {3, 5, 7}]


def forced(mine: frozenset, theirs: frozenset) -> int:
    """What the player who has just taken ``mine`` can force from here."""
    if any(row <= mine for row in ROWS):
        return 1
    free = set(range(1, 10)) - mine - theirs
    return -max(forced(theirs | {c}, mine) for c in free) if free else 0


def test_mistaken_moves(spark):
    rng, names = random.Random(4), {1: "win", 0: "draw", -1: "loss"}
    log, want, losers = [], {}, []
    for game in range(40):
        cells = rng.sample(range(1, 10), 9)
        taken = {"X": frozenset(), "O": frozenset()}
        for seq, cell in enumerate(cells):
            mark, other = "XO"[seq % 2], "OX"[seq % 2]
            log.append((game, seq, (cell - 1) // 3 + 1, (cell - 1) % 3 + 1, mark.lower(), dt.datetime(2024, 1, 1)))
            if any(row <= side for row in ROWS for side in taken.values()):
                continue  # Play goes on after a win, which no longer counts.
            if seq > 2:  # The search from the first moves is long; of these only the second can be a mistake.
                could = max(forced(taken[mark] | {c}, taken[other]) for c in set(range(1, 10)) - taken[mark] - taken[other])
                can = forced(taken[mark] | {cell}, taken[other])
                if can < could:
                    want[game, seq] = (mark, cell, names[could], names[can])
            taken[mark] |= {cell}
            if any(row <= taken[mark] for row in ROWS):
                losers.append((game, other))
    _, moves = movelog.audit(spark.createDataFrame(log, MOVE_ATTEMPTS))
    found = mistaken_moves(spark, moves).collect()
    assert {(r.game_id, r.seq): (r.mark, r.cell, r.could_force, r.can_force) for r in found if r.seq > 2} == want
    assert not any(r.seq == 0 for r in found)
    assert set(losers) <= {(r.game_id, r.mark) for r in found}
    # A corner is answered safely only in the centre.
    second = {(r.game_id): r.can_force for r in found if r.seq == 1}
    for game in range(40):
        first, reply = [(r - 1) * 3 + c for g, s, r, c, *_ in log if g == game and s < 2]
        if first in (1, 3, 7, 9):
            assert second.get(game) == (None if reply == 5 else "loss")
