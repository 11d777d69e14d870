"""Move-log verdicts: scripted games, rule edge cases and a plain sequential replay."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import duckdb
import pytest

from conftest import data_dir
from tessera.operators import movelog as L
from tessera.plans import games
from tessera.sources.tables import MOVE_ATTEMPTS

AT = dt.datetime(2024, 1, 1)


def log(spark, games: dict[int, list]):
    rows = []
    for g, moves in games.items():
        for i, m in enumerate(moves):
            r, c, mark = m if isinstance(m, tuple) else (int(m[0]), int(m[1]), m[2])
            rows.append((g, i + 1, r, c, mark, AT))
    return spark.createDataFrame(rows, MOVE_ATTEMPTS)


def run(df):
    verdicts, moves = L.audit(df)
    v = {(r.game_id, r.seq): r.verdict for r in verdicts.collect()}
    snap = {r.game_id: r for r in L.classify_outcome(L.snapshot(moves)).collect()}
    return v, snap, moves


def test_scripted_games(spark):
    games = {1: "11x 12o 22x 13o 33x".split(), 2: "11x 12o 13x 23o 21x 31o 22x 33o 32x".split(),
             3: "11o 11x 11o 55o 12x 12o".split()}
    v, snap, _ = run(log(spark, games))
    assert all(v[(1, s)] == "accepted" for s in range(1, 6))
    assert (snap[1].board, snap[1].outcome) == ("XOO.X...X", "x_wins")
    assert (snap[2].board, snap[2].outcome, snap[2].moves) == ("XOXXXOOXO", "draw", 9)
    assert [v[(3, s)] for s in range(1, 7)] == ["first_not_x", "accepted", "occupied", "out_of_range", "wrong_turn", "accepted"]
    assert (snap[3].board, snap[3].last_mark, snap[3].outcome) == ("XO.......", "O", "in_progress")


def test_rule_edge_cases(spark):
    # Invalid and lower-case marks, NULL coordinates, a tenth move and play after a win.
    games = {
        4: [(1, 1, None), (1, 1, " X"), (1, 1, "z"), (None, 1, "x"), (1, 1, "x")],
        5: "11x 21o 12x 22o 13x 23o 31x 33o 32x 11o".split(),
        6: "11x 21o 12x 22o 13x 31o".split(),
    }
    v, snap, moves = run(log(spark, games))
    assert [v[(4, s)] for s in range(1, 6)] == ["null_mark", "bad_mark", "bad_mark", "occupied", "accepted"]
    assert v[(5, 10)] == "game_over"
    assert v[(6, 6)] == "accepted" and snap[6].outcome == "x_wins"
    win = {r.game_id: r for r in L.first_win(moves).collect()}
    assert (win[6].win_seq, win[6].winner, win[6].moves_after) == (5, "X", 1)


def replay(rows):
    out, state = {}, {}
    for g, s, r, c, m in rows:
        st = state.setdefault(g, {"board": {}, "last": None, "n": 0})
        mark = m.upper() if m is not None else None
        if st["n"] >= 9:
            v = "game_over"
        elif mark is None:
            v = "null_mark"
        elif mark not in ("X", "O"):
            v = "bad_mark"
        elif st["n"] == 0 and mark != "X":
            v = "first_not_x"
        elif mark == st["last"]:
            v = "wrong_turn"
        elif (r is not None and not 1 <= r <= 3) or (c is not None and not 1 <= c <= 3):
            v = "out_of_range"
        elif r is None or c is None or (r, c) in st["board"]:
            v = "occupied"
        else:
            v = "accepted"
            st["board"][(r, c)] = mark
            st["last"] = mark
            st["n"] += 1
        out[(g, s)] = v
    return out, state


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_sequential_replay(spark, folder):
    d = data_dir(folder)
    rows = duckdb.sql(f"SELECT DISTINCT game_id, seq, row_num, col_num, mark FROM '{d}/move_attempts.parquet' "
                      "ORDER BY game_id, seq").fetchall()
    expected, state = replay(rows)
    v, snap, _ = run(spark.read.parquet(f"{d}/move_attempts.parquet"))
    assert v == expected
    for g, st in state.items():
        board = "".join(st["board"].get((i // 3 + 1, i % 3 + 1), ".") for i in range(9))
        assert (snap[g].board, snap[g].moves, snap[g].last_mark) == (board, st["n"], st["last"])


def test_reports_against_sequential_replay(spark, small):
    """Counts of each verdict, and each game's attempts, first fault and final board."""
    rows = duckdb.sql(f"SELECT DISTINCT game_id, seq, row_num, col_num, mark FROM '{small}/move_attempts.parquet' "
                      "ORDER BY game_id, seq").fetchall()
    verdicts, state = replay(rows)
    assert {r.verdict: r.attempts for r in games.verdict_summary(spark, small).collect()} == Counter(verdicts.values())
    found = {r.game_id: r for r in games.move_log_game_report(spark, small).collect()}
    assert set(found) == set(state)
    for game, report in found.items():
        own = [v for (g, _), v in sorted(verdicts.items()) if g == game]
        faults = [v for v in own if v != "accepted"]
        assert (report.attempts, report.rejected, report.first_error) == (len(own), len(faults), faults[0] if faults else None)
        assert report.accepted == report.moves == state[game]["n"]
