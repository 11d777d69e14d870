"""Move-log jobs: verdicts, boards, outcomes and reports over ``move_attempts``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import movelog
from tessera.operators.best_play import mistaken_moves
from tessera.session import new_run_dir
from tessera.sources.sinks import read_back, write_table
from tessera.sources.tables import Tables


def move_log_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    verdicts, _ = movelog.audit(Tables(spark, tables_dir).move_attempts)
    return verdicts


def game_board_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, moves = movelog.audit(Tables(spark, tables_dir).move_attempts)
    return movelog.snapshot(moves)


def game_outcome_classify(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, moves = movelog.audit(Tables(spark, tables_dir).move_attempts)
    return movelog.classify_outcome(movelog.snapshot(moves))


def game_first_win(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, moves = movelog.audit(Tables(spark, tables_dir).move_attempts)
    return movelog.first_win(moves)


def verdict_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    verdicts, _ = movelog.audit(Tables(spark, tables_dir).move_attempts)
    return verdicts.groupBy("verdict").agg(F.count(F.lit(1)).alias("attempts"))


def game_report(verdicts: DataFrame, moves: DataFrame) -> DataFrame:
    """Per game: attempt counts, the first rejection, and the final board and outcome."""
    rejected = F.col("verdict") != "accepted"
    counts = verdicts.groupBy("game_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(~rejected).alias("accepted"),
        F.count_if(rejected).alias("rejected"),
        F.min_by(F.when(rejected, F.col("verdict")), F.when(rejected, F.col("seq"))).alias("first_error"),
    )
    state = movelog.classify_outcome(movelog.snapshot(moves)).select("game_id", "board", "moves", "outcome")
    return counts.join(state, "game_id").select(
        "game_id", "attempts", "accepted", "rejected", "first_error", "board", "moves", "outcome")


def move_log_game_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read, deduplicate and judge every attempt, then write and return the per-game report."""
    run = new_run_dir(spark, "move_report")
    verdicts, moves = movelog.audit(Tables(spark, tables_dir).move_attempts)
    write_table(verdicts, f"{run}/verdicts")
    written = read_back(spark, f"{run}/verdicts", verdicts.schema)
    report = game_report(written, moves)
    write_table(report, f"{run}/games")
    return read_back(spark, f"{run}/games", report.schema)


def move_log_bot_detection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Games that a program seems to play, by their pace or their share of rejected attempts."""
    log = Tables(spark, tables_dir).move_attempts
    verdicts, _ = movelog.audit(log)
    return movelog.automated_games(log, verdicts)


def move_position_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How games ended, for every board position reached and every move made from it."""
    _, moves = movelog.audit(Tables(spark, tables_dir).move_attempts)
    return movelog.position_stats(moves)


def move_mistake_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The moves with which players threw away a win or a draw that they could have forced."""
    _, moves = movelog.audit(Tables(spark, tables_dir).move_attempts)
    return mistaken_moves(spark, moves)


def move_log_stream_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdicts kept current by a stream over the move attempts."""
    from tessera.streaming.jobs import move_audit_stream
    return move_audit_stream(spark, tables_dir, new_run_dir(spark, "move_stream"))
