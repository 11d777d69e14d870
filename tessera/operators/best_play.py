"""Tic-tac-toe moves judged against best play: which of them gave away a win or a draw."""

from __future__ import annotations

from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.movelog import EMPTY_BOARD, LINES, board_of, until_first_win

RESULTS = {1: "win", 0: "draw", -1: "loss"}


@cache
def _after(board: str, cell: int) -> tuple[str, int]:
    """The board once the player to move has taken ``cell``, and the best result that player can then force."""
    mark = "XO"[board.count("X") - board.count("O")]
    board = board[:cell - 1] + mark + board[cell:]
    if any(all(board[c - 1] == mark for c in line) for line in LINES):
        return board, 1
    return board, -_best(board) if "." in board else 0


@cache
def _best(board: str) -> int:
    """The best result that the player to move can force: 1 a win, 0 a draw, -1 only a loss."""
    return max(_after(board, cell)[1] for cell in _free(board))


def _free(board: str) -> list[int]:
    return [i for i, mark in enumerate(board, start=1) if mark == "."]


def mistakes() -> list[tuple[str, int, str, str]]:
    """Every ``(board, cell, could_force, can_force)`` where playing the cell worsens what the player can force."""
    found, seen, todo = [], {EMPTY_BOARD}, [EMPTY_BOARD]
    while todo:
        board = todo.pop()
        for cell in _free(board):
            after, result = _after(board, cell)
            if result < _best(board):
                found.append((board, cell, RESULTS[_best(board)], RESULTS[result]))
            won = any(after[a - 1] == after[b - 1] == after[c - 1] != "." for a, b, c in LINES)
            if not won and after not in seen:
                seen.add(after)
                todo.append(after)
    return found


def mistaken_moves(spark: SparkSession, moves: DataFrame) -> DataFrame:
    """The accepted moves, up to each game's first win, that gave away a better result.

    The game has only a few thousand positions, so the table of mistakes has a
    fixed size and is broadcast to the moves.
    """
    table = F.broadcast(spark.createDataFrame(mistakes(), "board string, cell int, could_force string, can_force string"))
    steps = until_first_win(moves).select("game_id", "moves", F.posexplode("moves").alias("done", "move"))
    played = steps.select("game_id", F.col("move.seq").alias("seq"), F.col("move.mark").alias("mark"),
                          F.col("move.cell").alias("cell"), board_of(F.slice("moves", F.lit(1), F.col("done"))).alias("board"))
    return played.join(table, ["board", "cell"]).select("game_id", "seq", "mark", "cell", "could_force", "can_force")
