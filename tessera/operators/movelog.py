"""Tic-tac-toe move-log audit: a verdict for every attempted move, boards and outcomes.

Rules, applied in order to each attempt against the game's state (marks are
upper-cased first); the first rule broken is the verdict:

``game_over``     nine moves are already accepted
``null_mark``     the mark is NULL
``bad_mark``      the mark is neither X nor O (blanks count)
``first_not_x``   no move is accepted yet and the mark is not X
``wrong_turn``    the mark equals the last accepted mark
``out_of_range``  the row or column is outside 1 to 3
``occupied``      the cell holds an accepted mark, or a coordinate is NULL
``accepted``      otherwise; only accepted moves change the board

A verdict depends on every earlier accepted move of its game, so a plain
window cannot express it.  But the state changes only at accepted moves, and a
game accepts at most nine: between two accepted moves every attempt is judged
against the same state.  So the replay runs in rounds.  Each round judges, for
every live game, the attempts after its last accepted move against its current
state, and takes the earliest accepted one as the game's next move: one join
of attempts to a one-row-per-game state and one ``min_by`` aggregate, which
Spark combines map-side.  A game with millions of attempts is therefore
spread over many tasks like any other, and at most nine rounds are needed.
Each attempt's verdict then follows from the game's (at most nine) accepted
moves: the state it saw is the prefix of moves before its ``seq``.

Cells are numbered 1 to 9, row by row; a board is a nine-character string of
``X``, ``O`` and ``.``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators.common import checkpointed, discard

EMPTY_BOARD = "........."
MAX_MOVES = 9
# The eight lines of the board as cell numbers, in the order they are checked:
# rows 1 to 3, columns 1 to 3, the main diagonal, the anti-diagonal.
LINES = [(1, 2, 3), (4, 5, 6), (7, 8, 9), (1, 4, 7), (2, 5, 8), (3, 6, 9), (1, 5, 9), (3, 5, 7)]
VERDICTS = ["game_over", "null_mark", "bad_mark", "first_not_x", "wrong_turn", "out_of_range", "occupied", "accepted"]

MOVE = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("cell", T.IntegerType()),
    T.StructField("mark", T.StringType()),
])


def distinct_attempts(log: DataFrame) -> DataFrame:
    """One row per (game_id, seq) with the upper-cased mark and the cell number.

    Rows equal in game and seq are copies, so dropping repeats by that key is
    exact; the aggregate behind it combines map-side.
    """
    d = log.select("game_id", "seq", "row_num", "col_num", "mark").dropDuplicates(["game_id", "seq"])
    in_range = F.col("row_num").between(1, 3) & F.col("col_num").between(1, 3)
    return d.select(
        "game_id", "seq", "row_num", "col_num",
        F.upper("mark").alias("m"),
        F.when(in_range, (F.col("row_num") - 1) * 3 + F.col("col_num")).cast("int").alias("cell"),
    )


def verdict(moves: Column, last_mark: Column, occupied: Column) -> Column:
    """The verdict of an attempt (columns ``m``, ``row_num``, ``col_num``) against a state."""
    m = F.col("m")
    r, c = F.col("row_num"), F.col("col_num")
    out_of_range = ~r.between(1, 3) | ~c.between(1, 3)
    return (
        F.when(moves >= MAX_MOVES, F.lit("game_over"))
        .when(m.isNull(), F.lit("null_mark"))
        .when(~m.isin("X", "O"), F.lit("bad_mark"))
        .when((moves == 0) & (m != "X"), F.lit("first_not_x"))
        .when(m == last_mark, F.lit("wrong_turn"))
        .when(out_of_range, F.lit("out_of_range"))
        .when(r.isNull() | c.isNull() | occupied, F.lit("occupied"))
        .otherwise(F.lit("accepted"))
    )


def _cell(board: Column, i: int) -> Column:
    return F.substring(board, i, 1)


def _place(board: Column, cell: Column, mark: Column) -> Column:
    return F.overlay(board, mark, cell, F.lit(1))


def accepted_moves(attempts: DataFrame, max_rounds: int = MAX_MOVES) -> DataFrame:
    """Per game, the array of its accepted moves ``(seq, cell, mark)`` in seq order (at most nine).

    ``attempts`` is the output of ``distinct_attempts``.  Every game appears,
    with an empty array when it has no accepted move.
    """
    empty = F.lit(EMPTY_BOARD)
    state = attempts.select("game_id").distinct().select(
        "game_id",
        F.array().cast(T.ArrayType(MOVE)).alias("moves"),
        empty.alias("board"),
        F.lit(None).cast("string").alias("last_mark"),
        F.lit(0).alias("n"),
        F.lit(None).cast("long").alias("last_seq"),
        F.lit(True).alias("live"),
    )
    state = checkpointed(state)
    # A bad mark or cell is never accepted, so those attempts have no part in the rounds.
    open_attempts = checkpointed(attempts.where(F.col("m").isin("X", "O") & F.col("cell").isNotNull()))
    for _ in range(max_rounds):
        live = state.where(F.col("live") & (F.col("n") < MAX_MOVES)).select("game_id", "board", "last_mark", "n", "last_seq")
        judged = open_attempts.join(live, "game_id").where(F.col("last_seq").isNull() | (F.col("seq") > F.col("last_seq")))
        occupied = F.coalesce(_cell(F.col("board"), F.col("cell")) != F.lit("."), F.lit(False))
        nxt = (
            judged.where(verdict(F.col("n"), F.col("last_mark"), occupied) == "accepted")
            .groupBy("game_id")
            .agg(F.min_by(F.struct("seq", "cell", F.col("m").alias("mark")), F.col("seq")).alias("_next"))
        )
        updated = state.join(nxt, "game_id", "left")
        moved = F.col("_next").isNotNull()
        before, state = state, checkpointed(updated.select(
            "game_id",
            F.when(moved, F.concat(F.col("moves"), F.array(F.col("_next").cast(MOVE)))).otherwise(F.col("moves")).alias("moves"),
            F.when(moved, _place(F.col("board"), F.col("_next.cell"), F.col("_next.mark"))).otherwise(F.col("board")).alias("board"),
            F.when(moved, F.col("_next.mark")).otherwise(F.col("last_mark")).alias("last_mark"),
            (F.col("n") + F.when(moved, 1).otherwise(0)).alias("n"),
            F.when(moved, F.col("_next.seq")).otherwise(F.col("last_seq")).alias("last_seq"),
            (F.col("live") & moved).alias("live"),
        ))
        discard(before)
        playing = state.where(F.col("live") & (F.col("n") < MAX_MOVES)).select("game_id", "last_seq")
        if playing.isEmpty():
            break
        # Only what comes after a game's last accepted move can still be accepted.
        judged_before, open_attempts = open_attempts, checkpointed(
            open_attempts.join(playing, "game_id").where(F.col("seq") > F.col("last_seq")).drop("last_seq"))
        discard(judged_before)
    discard(open_attempts)
    return state.select("game_id", "moves")


def judge_attempts(attempts: DataFrame, moves: DataFrame) -> DataFrame:
    """``game_id``, ``seq`` and ``verdict`` for every attempt, from its game's accepted moves."""
    s = F.col("seq")
    prior = F.filter(F.col("moves"), lambda x: x["seq"] < s)
    n = F.size(prior)
    last_mark = F.try_element_at(prior, F.lit(-1))["mark"]
    occupied = F.exists(prior, lambda x: x["cell"] == F.col("cell"))
    chosen = F.exists(F.col("moves"), lambda x: x["seq"] == s)
    v = F.when(chosen, F.lit("accepted")).otherwise(verdict(n, last_mark, occupied))
    return attempts.join(moves, "game_id").select("game_id", "seq", v.alias("verdict"))


def board_of(moves: Column) -> Column:
    """The board after all moves of a moves array."""
    return F.aggregate(moves, F.lit(EMPTY_BOARD), lambda b, x: _place(b, x["cell"], x["mark"]))


def line_winner(board: Column) -> Column:
    """The mark filling the first full line in checking order, else NULL."""
    tests = [F.when((_cell(board, a) == _cell(board, b)) & (_cell(board, b) == _cell(board, c))
                    & (_cell(board, a) != F.lit(".")), _cell(board, a)) for a, b, c in LINES]
    return F.coalesce(*tests)


def snapshot(moves: DataFrame) -> DataFrame:
    """Per game: board after all accepted moves, last mark and move count."""
    return moves.select(
        "game_id",
        board_of(F.col("moves")).alias("board"),
        F.try_element_at(F.col("moves"), F.lit(-1))["mark"].alias("last_mark"),
        F.size("moves").cast("int").alias("moves"),
    )


def classify_outcome(snap: DataFrame) -> DataFrame:
    w = line_winner(F.col("board"))
    outcome = (F.when(w == "X", F.lit("x_wins")).when(w == "O", F.lit("o_wins"))
               .when(F.col("moves") == MAX_MOVES, F.lit("draw")).otherwise(F.lit("in_progress")))
    return snap.withColumn("outcome", outcome)


def first_win(moves: DataFrame) -> DataFrame:
    """Games where some line is full after an accepted move: the first such move, its mark, and moves after it."""
    init = F.struct(F.lit(EMPTY_BOARD).alias("board"), F.lit(None).cast("long").alias("win_seq"),
                    F.lit(None).cast("string").alias("winner"))

    def step(acc, x):
        b = _place(acc["board"], x["cell"], x["mark"])
        wins_now = acc["win_seq"].isNull() & line_winner(b).isNotNull()
        return F.struct(b.alias("board"),
                        F.when(wins_now, x["seq"]).otherwise(acc["win_seq"]).alias("win_seq"),
                        F.when(wins_now, x["mark"]).otherwise(acc["winner"]).alias("winner"))

    r = moves.select("game_id", "moves", F.aggregate(F.col("moves"), init, step).alias("r"))
    return r.where(F.col("r.win_seq").isNotNull()).select(
        "game_id",
        F.col("r.win_seq").alias("win_seq"),
        F.col("r.winner").alias("winner"),
        F.size(F.filter(F.col("moves"), lambda x: x["seq"] > F.col("r.win_seq"))).cast("int").alias("moves_after"),
    )


def audit(log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(per-attempt verdicts, per-game accepted moves) for a move log."""
    attempts = checkpointed(distinct_attempts(log))
    moves = checkpointed(accepted_moves(attempts))
    return judge_attempts(attempts, moves), moves


# A game is played too fast for people from this many attempts on and below these seconds for each.
FAST_ATTEMPTS, FAST_SECONDS = 5, 15
# It is played too stubbornly from this many attempts on and this share of rejected ones.
STUBBORN_ATTEMPTS, STUBBORN_SHARE = 20, 0.8


def automated_games(log: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Games whose pace or share of rejected attempts marks them as played by a program, with the reason."""
    times = log.groupBy("game_id", "seq").agg(F.min("attempted_at").alias("at"))
    span = (F.unix_micros(F.max("at").cast("timestamp")) - F.unix_micros(F.min("at").cast("timestamp"))) / 1_000_000
    pace = times.groupBy("game_id").agg(span.alias("span"))
    games = verdicts.groupBy("game_id").agg(
        F.count(F.lit(1)).alias("attempts"), F.count_if(F.col("verdict") != "accepted").alias("rejected")).join(pace, "game_id")
    judged = games.select("game_id", "attempts", (F.col("rejected") / F.col("attempts")).alias("rejected_share"),
                          F.when(F.col("attempts") > 1, F.col("span") / (F.col("attempts") - 1)).alias("seconds_per_attempt"))
    fast = F.coalesce((F.col("attempts") >= FAST_ATTEMPTS) & (F.col("seconds_per_attempt") < FAST_SECONDS), F.lit(False))
    stubborn = (F.col("attempts") >= STUBBORN_ATTEMPTS) & (F.col("rejected_share") >= STUBBORN_SHARE)
    reason = F.when(fast & stubborn, "both").when(fast, "rate").when(stubborn, "rejections")
    return judged.withColumn("reason", reason).where(F.col("reason").isNotNull())


def until_first_win(moves: DataFrame) -> DataFrame:
    """Each game's accepted moves without those after its first win, and the ``winner``, NULL if nobody won."""
    wins = first_win(moves).select("game_id", "win_seq", "winner")
    return moves.join(wins, "game_id", "left").withColumn(
        "moves", F.filter("moves", lambda m: F.col("win_seq").isNull() | (m["seq"] <= F.col("win_seq"))))


def position_stats(moves: DataFrame) -> DataFrame:
    """For every position reached and every cell played from it, how the games with that move ended.

    Moves after a game's first win are left out.
    """
    played = until_first_win(moves)
    result = F.coalesce("winner", F.when(F.size("moves") == MAX_MOVES, "draw"))
    steps = played.select(result.alias("result"), "moves", F.posexplode("moves").alias("done", "move"))
    before = board_of(F.slice("moves", F.lit(1), F.col("done")))
    return (steps.groupBy(before.alias("board"), F.col("move.cell").alias("cell"))
            .agg(F.count(F.lit(1)).alias("games"), F.count_if(F.col("result") == "X").alias("x_wins"),
                 F.count_if(F.col("result") == "O").alias("o_wins"), F.count_if(F.col("result") == "draw").alias("draws")))
