"""Streaming jobs: each reads a table as a file stream and keeps durable state between micro-batches.

Every job runs its stream over what the source holds (``availableNow``) and
returns the final result; run again with the same ``state_dir`` it resumes
from the stream checkpoint and the state written so far.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators import documents as docs_ops
from tessera.operators import movelog
from tessera.operators.common import max_or
from tessera.plans.gym_load import CALENDAR_END, CALENDAR_START, VisitLoad
from tessera.sources.sinks import table_exists, write_table
from tessera.sources.tables import MOVE_ATTEMPTS, STAGING_VISITS
from tessera.streaming.common import (
    FILES_PER_TRIGGER,
    read_epochs,
    run_available,
    running_counts,
    stream_table,
    write_epoch,
)

# ---------------------------------------------------------------- visits


def gym_day_counts(spark: SparkSession, source_dir: str, state_dir: str, files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """Running row and distinct-member counts per gym and visit day; late rows count whenever they come."""
    rows = stream_table(spark, source_dir, "staging_visits", files_per_trigger).where(
        F.col("gym_code").isNotNull() & F.col("visit_date").isNotNull())
    per_code = running_counts(rows, ["gym_code", "visit_date", "personal_code"], "n", state_dir)
    return (per_code.groupBy("gym_code", "visit_date")
            .agg(F.sum("n").cast("long").alias("rows"), F.count("personal_code").cast("long").alias("members")))


def visit_load_stream(spark: SparkSession, tables_dir: str, source_dir: str, state_dir: str,
                      calendar_range: tuple[dt.date, dt.date] = (CALENDAR_START, CALENDAR_END),
                      files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """The incremental visit load driven by a stream of staging rows, one delivery batch at a time.

    Batches arrive in increasing order, each in any number of files.  A batch
    is complete, and is loaded, as soon as a row of a later one arrives; the
    last one is loaded when the stream has caught up.  The quarantine carried
    between batches is the load's own durable state and never expires.

    A row that comes after its batch was complete is set aside in the state
    table ``late`` and holds up nothing.
    """
    load = VisitLoad(spark, tables_dir, f"{state_dir}/load", calendar_range=calendar_range)
    arrivals, closed = f"{state_dir}/arrivals", f"{state_dir}/closed"

    def load_up_to(arrived: DataFrame, last: int | None) -> DataFrame:
        numbers = sorted(r[0] for r in arrived.select("batch_no").distinct().collect() if r[0] is not None)
        return load.run([n for n in numbers if last is None or n < last], staging=arrived.drop("epoch"))

    def body(batch: DataFrame, epoch: int) -> None:
        # What is late follows from finished micro-batches and runs only, so a repeated micro-batch decides alike.
        newest = read_epochs(spark, arrivals, STAGING_VISITS, before=epoch).agg(F.max("batch_no")).first()[0]
        ended = spark.read.parquet(closed).agg(F.max("batch_no")).first()[0] if table_exists(spark, closed) else None
        late = F.coalesce(F.col("batch_no") < F.lit(newest), F.lit(False)) | F.coalesce(F.col("batch_no") <= F.lit(ended), F.lit(False))
        write_epoch(batch.where(late), f"{state_dir}/late", epoch)
        write_epoch(batch.where(~late), arrivals, epoch)
        arrived = read_epochs(spark, arrivals, STAGING_VISITS, before=epoch + 1)
        load_up_to(arrived, max_or(arrived, "batch_no"))

    run_available(stream_table(spark, source_dir, "staging_visits", files_per_trigger), body, f"{state_dir}/_checkpoint")
    arrived = read_epochs(spark, arrivals, STAGING_VISITS)
    outcome = load_up_to(arrived, None)
    last = max_or(arrived, "batch_no")
    write_table(spark.createDataFrame([(last,)], "batch_no int"), f"{closed}/run={last}", mode="overwrite")
    return outcome


# ---------------------------------------------------------------- documents

def hotel_upsert_stream(spark: SparkSession, source_dir: str, state_dir: str,
                        files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """The hotel collection kept current from a stream of export lines, in any arrival order.

    Each micro-batch parses its lines (unparsable ones go to a quarantine
    table) and writes the latest document of each id among them.  The current
    collection is the latest of all epochs, ties to the larger line number.
    """
    documents = f"{state_dir}/documents"

    def body(batch: DataFrame, epoch: int) -> None:
        parsed, bad = docs_ops.parse_lines(batch)
        write_epoch(bad, f"{state_dir}/quarantine", epoch)
        write_epoch(docs_ops.latest_per_oid(parsed), documents, epoch)

    run_available(stream_table(spark, source_dir, "hotel_docs", files_per_trigger), body, f"{state_dir}/_checkpoint")
    return docs_ops.flatten(docs_ops.latest_per_oid(read_epochs(spark, documents, docs_ops.COLLECTION)))


# ---------------------------------------------------------------- graph

def like_counts_stream(spark: SparkSession, source_dir: str, state_dir: str,
                       files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """Running LIKED-edge counts per photo and day, late edges included."""
    likes = stream_table(spark, source_dir, "social_edges", files_per_trigger).where(F.col("rel_type") == "LIKED")
    return running_counts(likes.select("dst", F.to_date("created_at").alias("like_date")), ["dst", "like_date"], "likes", state_dir)


# ---------------------------------------------------------------- move logs

VERDICT_SCHEMA = T.StructType([T.StructField("game_id", T.LongType()), T.StructField("seq", T.LongType()),
                               T.StructField("verdict", T.StringType())])


def move_audit_stream(spark: SparkSession, source_dir: str, state_dir: str,
                      files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """Verdicts kept current while attempts stream in late, out of order or repeated.

    Each micro-batch stores its attempts, then judges every game it touched
    again from all of that game's stored attempts, so an attempt arriving late
    revises the verdicts after it.  A game's verdicts from the last epoch that
    touched it are current.
    """
    attempts, verdicts = f"{state_dir}/attempts", f"{state_dir}/verdicts"

    def body(batch: DataFrame, epoch: int) -> None:
        write_epoch(batch.dropDuplicates(["game_id", "seq"]), attempts, epoch)
        stored = read_epochs(spark, attempts, MOVE_ATTEMPTS, before=epoch + 1)
        touched = stored.where(F.col("epoch") == epoch).select("game_id").distinct()
        judged, _ = movelog.audit(stored.drop("epoch").join(touched, "game_id", "left_semi"))
        write_epoch(judged, verdicts, epoch)

    run_available(stream_table(spark, source_dir, "move_attempts", files_per_trigger), body, f"{state_dir}/_checkpoint")
    judged = read_epochs(spark, verdicts, VERDICT_SCHEMA)
    last = judged.groupBy("game_id").agg(F.max("epoch").alias("epoch"))
    return judged.join(last, ["game_id", "epoch"]).select("game_id", "seq", "verdict")
