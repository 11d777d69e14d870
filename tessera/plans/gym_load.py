"""Incremental, restartable load of the staging visit feed into the star schema.

Each delivery batch sees its new rows and the held rows of the quarantine.
The cleansing steps run in this order::

    fill missing names -> reorder split-gym names -> merge split check-in/out
    -> drop repeated rows -> flag bad intervals -> derive duration and day part
    -> flag identity mismatches -> flag unknown gym or date

Unflagged rows become facts unless an equal fact is already stored; all of
them leave staging.  Flagged rows get one more pass counted and wait for the
next batch.

Rows only ever complete or repeat each other within one member's day.  A held
row therefore keeps its values until its member-day gets new rows, and is read
again then; until then only its passes are counted.  Rows that came with a flag
are also read again in the batch after, as the flag is cleared then.

So what a batch decides depends on the member-day alone, and a run decides for
all its batches together.  All rows are looked up and laid together by
member-day once, and those whose day no other batch and no stored fact has part
in are stored with their destination there.  The others ("recurring" rows) take turns: the
first turn settles the first batch of every member-day, the second turn the
second, with the rows held before, and so on.  There are as many turns as one
member-day has batches, usually two or three, however many batches there are.
Then their rows and all new facts are stored, and the batches are finished one
after another.

State lives in one folder (``state_dir``)::

    calendar/                 the filled date dimension
    feed/RUN/                 the recurring rows of a run: as they came, and after each turn
    work/batch_no=N/run=RUN/destination=D/
                              the classified working set of batch N; the
                              quarantine part holds the rows of the review queue
                              that N read, pass counted, and the other parts
                              the rows that left staging in N.  The queue after
                              N is the last version of every held row.  Recurring
                              rows lie without a batch until their turn
    facts/batch_no=N/run=RUN/ facts appended by batch N
    reviewed/batch_no=N/destination=D/
                              the queue after N once people's decisions were
                              applied to it, and the rows that left by them
    reviewed_facts/batch_no=N/
                              facts appended by those decisions
    committed/batch_no=N/     marker written last: batch N is finished, by the RUN it names

Of ``work`` and ``facts`` only what the run named by a batch's marker wrote
counts, and stored facts for batch N are read only from batches before N.  So a
stop at any point (before, during or after a write) is repaired by running
again: the job resumes from the first batch without a marker, and what the
stopped run left of that batch and later ones is never read.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators.common import assign_keys, checkpointed, discard, max_or
from tessera.operators.staging import (
    COUNTER,
    DEDUP_KEYS,
    FLAG,
    PAIR_KEYS,
    add_work_columns,
    apply_flag_default,
    apply_lookups,
    derive_duration_and_day_part,
    fill_date_dimension,
    fill_visitor_name,
    flag_identity_mismatch,
    flag_invalid_interval,
    flag_unknown_dimensions,
    identity_matches,
    mark_duplicates,
    merge_split_records,
    prepare_lookups,
    reorder_split_names,
)
from tessera.operators.warehouse import FACT_MATCH_KEYS
from tessera.sources.sinks import table_exists, write_table
from tessera.sources.tables import CALENDAR_DAYS, STAGING_WIDE, Tables

CALENDAR_START = dt.date(2024, 1, 1)
CALENDAR_END = dt.date(2025, 12, 31)

WIDE_COLUMNS = [f.name for f in STAGING_WIDE.fields]
OUTCOME_COLUMNS = ["v_id", "destination", "left_batch", "visit_duration", "day_part", COUNTER]
OUTCOME_SCHEMA = T.StructType([
    T.StructField("v_id", T.LongType()),
    T.StructField("destination", T.StringType()),
    T.StructField("left_batch", T.IntegerType()),
    T.StructField("visit_duration", T.IntegerType()),
    T.StructField("day_part", T.StringType()),
    T.StructField(COUNTER, T.IntegerType()),
])
FACT_SCHEMA = T.StructType([
    T.StructField("visit_id", T.LongType()),
    T.StructField("v_id", T.LongType()),
    T.StructField("gym_id", T.LongType()),
    T.StructField("member_id", T.LongType()),
    T.StructField("visit_date_key", T.DateType()),
    T.StructField("visit_duration", T.IntegerType()),
    T.StructField("day_part", T.StringType()),
])
WORK_SCHEMA = T.StructType(STAGING_WIDE.fields + [
    T.StructField("gym_id", T.LongType()),
    T.StructField("member_id", T.LongType()),
    T.StructField("filled", T.StringType()),
    T.StructField("delivered_in", T.IntegerType()),
    T.StructField("left_batch", T.IntegerType()),
    T.StructField("held_in", T.IntegerType()),  # the batch that held the row last, if a batch before did
    T.StructField("turns", T.ArrayType(T.IntegerType())),  # the run's batches that read the row's member-day, if it recurs
    T.StructField("recurs", T.BooleanType()),  # whether other batches or stored facts have part in the row's member-day
    T.StructField("name_known", T.BooleanType()),  # whether a member has the code and the name
    T.StructField("date_known", T.BooleanType()),
    T.StructField("split_gym", T.BooleanType()),
    T.StructField("destination", T.StringType()),
])
# ``work`` and ``facts`` also say which run wrote a row.
RUN = T.StructField("run", T.StringType())
# More of the feed's wide rows than this would not fit the memory of a task that sorts them.
ROWS_PER_TASK = 200_000
# What the lookups found, by the names that the cleansing steps use.
FOUND = {"_gym_id": "gym_id", "_m_id": "member_id", "_named": "name_known", "_date_ok": "date_known", "_split": "split_gym"}
# Columns that the steps after the lookups change.
CHANGED = ["time_in", "time_out", FLAG, "visit_duration", "day_part", COUNTER]
MEMBER_DAY = ["personal_code", "visit_date"]
# Staging columns that a reviewer can correct.
CORRECTED = ["visit_date", "gym_code", "personal_code", "visitor_name", "time_in", "time_out"]
MARKER_SCHEMA = T.StructType([
    T.StructField("batch_no", T.IntegerType()),
    T.StructField("max_visit_id", T.LongType()),
    T.StructField("new_facts", T.LongType()),
    T.StructField("arrived", T.LongType()),
    T.StructField("queue_since", T.IntegerType()),
    T.StructField("compared", T.ArrayType(T.IntegerType())),  # the batches that its rows' "recurs" takes into account
    RUN,
])

Hook = Callable[[str, int], None]


def _next_month(d: dt.date) -> dt.date:
    return dt.date(d.year + d.month // 12, d.month % 12 + 1, 1)


def months_of(df: DataFrame, date_col: str, target_col: str):
    """A predicate on ``target_col`` keeping only the calendar months that ``date_col`` takes in ``df``.

    The distinct months of a batch are few (one small aggregate brought to
    the driver).
    """
    return in_months([r[0] for r in df.select(F.trunc(date_col, "MM").alias("m")).distinct().collect() if r[0]], target_col)


def in_months(months: list[dt.date], target_col: str) -> Column:
    """Whether ``target_col`` lies in one of ``months``, given by their first days.

    The predicate is a disjunction of date ranges, which the Parquet scan of
    the stored facts uses to skip row groups of other months.
    """
    pred = F.lit(False)
    for m in sorted(months):
        pred = pred | ((F.col(target_col) >= F.lit(m)) & (F.col(target_col) < F.lit(_next_month(m))))
    return pred


class StopRequested(RuntimeError):
    """Raised by a stop hook to interrupt a load at a chosen point."""


def stop_at(stage: str, batch: int):
    """A load hook that interrupts the run once, when it reaches ``stage`` of ``batch``."""
    fired = {"done": False}

    def hook(s: str, b: int) -> None:
        if not fired["done"] and s == stage and b == batch:
            fired["done"] = True
            raise StopRequested(f"stopped at {stage} of batch {batch}")
    return hook


class VisitLoad:
    """One incremental load, bound to its input tables and its state folder."""

    def __init__(self, spark: SparkSession, tables_dir: str, state_dir: str,
                 calendar_range: tuple[dt.date, dt.date] = (CALENDAR_START, CALENDAR_END),
                 hook: Hook | None = None):
        self.spark = spark
        self.tables = Tables(spark, tables_dir)
        self.state = state_dir.rstrip("/")
        self.calendar_range = calendar_range
        self.hook = hook or (lambda stage, batch: None)
        self._calendar: DataFrame | None = None
        self._done: dict[int, tuple[int, int, int, list[int], str]] | None = None
        self._compared: list[int] = []
        self._lookups: dict[str, DataFrame] | None = None
        self._reviewed: set[int] | None = None

    # ------------------------------------------------------------ paths
    def _p(self, part: str, batch: int | None = None) -> str:
        return f"{self.state}/{part}" if batch is None else f"{self.state}/{part}/batch_no={batch}"

    # ------------------------------------------------------------ state
    def calendar(self) -> DataFrame:
        """The filled date dimension, built once per state folder."""
        if self._calendar is None:
            path = self._p("calendar")
            if not table_exists(self.spark, path):
                filled = fill_date_dimension(self.tables.calendar_days, *self.calendar_range)
                write_table(filled.coalesce(1), path, mode="overwrite")
            self._calendar = self.spark.read.schema(CALENDAR_DAYS).parquet(path)
        return self._calendar

    def committed(self) -> dict[int, tuple[int, int, int, list[int], str]]:
        """Finished batches: batch_no -> (largest visit_id after it, facts it added, first batch with rows of its queue,
        batches that its rows were compared with, run that finished it).

        Read from the markers once per load object (one row per batch), then
        kept up to date as this object finishes batches.
        """
        if self._done is None:
            path = self._p("committed")
            rows = self.spark.read.schema(MARKER_SCHEMA).parquet(path).collect() if table_exists(self.spark, path) else []
            self._done = {r.batch_no: (r.max_visit_id, r.new_facts, r.queue_since, r.compared, r.run) for r in rows}
        return dict(self._done)

    def _finished(self, part: str, schema: T.StructType) -> DataFrame:
        """The rows of ``part`` that the finished batches wrote, without those of a run that stopped before."""
        written = [f"{b}/{done[4]}" for b, done in self.committed().items()]
        rows = self.spark.read.schema(T.StructType([*schema.fields, RUN])).parquet(self._p(part))
        return rows.where(F.concat_ws("/", "batch_no", "run").isin(written)).drop("run")

    def new_facts(self, before: int | None = None) -> DataFrame:
        """Facts appended by the load and its reviews, from committed batches below ``before`` when given."""
        schema = T.StructType(FACT_SCHEMA.fields + [T.StructField("batch_no", T.IntegerType())])
        done = sorted(b for b in self.committed() if before is None or b < before)
        if not done:
            return self.spark.createDataFrame([], schema)
        df = self._finished("facts", schema)
        if self.reviewed_batches():
            df = df.unionByName(self.spark.read.schema(schema).parquet(self._p("reviewed_facts")))
        return df.where(F.col("batch_no").isin(done))

    def reviewed_batches(self) -> set[int]:
        """Batches whose review queue people have worked through."""
        if self._reviewed is None:
            path = self._p("reviewed_facts")
            found = self.spark.read.parquet(path).select("batch_no").distinct().collect() if table_exists(self.spark, path) else []
            self._reviewed = {r[0] for r in found}
        return self._reviewed

    def fact_table(self) -> DataFrame:
        """Stored facts plus every fact appended by a finished batch."""
        stored = self.tables.visit_facts.withColumn("v_id", F.lit(None).cast("long"))
        cols = [f.name for f in FACT_SCHEMA.fields]
        return stored.select(cols).unionByName(self.new_facts().select(cols))

    def quarantine(self, batch: int, reviewed: bool = True) -> DataFrame:
        """The review queue left by ``batch``: its held rows, pass already counted, after a review if there was one."""
        if reviewed and batch in self.reviewed_batches():
            queue = self.spark.read.schema(WORK_SCHEMA).parquet(self._p("reviewed", batch)).where(F.col("destination") == "quarantine")
        else:
            versions = self._versions(batch)
            replaced = versions.where(F.col("held_in").isNotNull()).select("v_id", F.col("held_in").alias("left_batch"))
            passed = F.array(*[F.lit(b) for b in sorted(self.committed()) if b <= batch])
            queue = self._passes_counted(versions.where(F.col("destination") == "quarantine")
                                         .join(replaced, ["v_id", "left_batch"], "left_anti"), passed)
        return queue.select(WIDE_COLUMNS)

    def _versions(self, batch: int) -> DataFrame:
        """Every stored version of the rows that were in the queue at some time up to ``batch``."""
        since = self.committed()[batch][2]
        # The folders' batch_no takes the place of the delivery batch, which the rows have as delivered_in too.
        return (self._finished("work", WORK_SCHEMA).where(F.col("batch_no").between(since, batch)
                           & ((F.col("destination") == "quarantine") | F.col("held_in").isNotNull()))
                .withColumn("batch_no", F.col("delivered_in")))

    def _passes_counted(self, held: DataFrame, passed: Column) -> DataFrame:
        """``held`` rows with the passes of those batches of ``passed`` that had no need to read them."""
        later = F.size(F.filter(passed, lambda b: b > F.col("left_batch")))
        return held.withColumn(COUNTER, (F.col(COUNTER) + later).cast("int"))

    def _met_by(self, batches: list[int]) -> Column:
        """Whether rows of ``batches`` can share a member-day with a row that an earlier batch stored."""
        if self.reviewed_batches():
            return F.lit(True)  # Reviewers can move a visit to any day.
        compared = [b for b, done in self.committed().items() if set(batches) <= set(done[3])]
        return F.col("recurs") | ~F.col("left_batch").isin(compared)

    # ------------------------------------------------------------ classifying rows
    def lookups(self) -> dict[str, DataFrame]:
        if self._lookups is None:
            self._lookups = prepare_lookups(self.tables.members, self.tables.gyms, self.calendar())
        return self._lookups

    def look_up(self, rows: DataFrame) -> DataFrame:
        """``rows`` with their final names and what the lookups say about them."""
        named = reorder_split_names(fill_visitor_name(apply_lookups(rows, self.lookups())))
        return self.found(named)

    def found(self, looked_up: DataFrame) -> DataFrame:
        """The visit columns and those of ``FOUND``, without the names of members."""
        return looked_up.withColumn("_named", identity_matches()).select(
            *WIDE_COLUMNS, *[F.col(c).alias(name) for c, name in FOUND.items()])

    def check(self, ws: DataFrame) -> DataFrame:
        """Run the checks that need one row only.

        A row removed as a copy leaves with the values it had before, so these are kept as ``_was_``.
        """
        ws = ws.withColumns({f"_was_{c}": F.col(c) for c in (FLAG, "visit_duration", "day_part")})
        return flag_unknown_dimensions(flag_identity_mismatch(derive_duration_and_day_part(flag_invalid_interval(ws)), F.col("_named")))

    def dispatch(self, checked: DataFrame, batch: Column, recurs: Column) -> DataFrame:
        """Give checked rows, with ``_kept`` and ``_stored``, their destination and the columns of the work table."""
        joined = checked.withColumns({c: F.when(F.col("_kept"), F.col(c)).otherwise(F.col(f"_was_{c}"))
                                      for c in (FLAG, "visit_duration", "day_part")})
        destination = (F.when(~F.col("_kept"), F.lit("duplicate"))
                       .when(F.col(FLAG) != 0, F.lit("quarantine"))
                       .when(F.col("_stored"), F.lit("already_loaded"))
                       .otherwise(F.lit("fact")))
        held = F.col("destination") == "quarantine"
        out = joined.withColumn("destination", destination).withColumns({
            # Held rows leave requeued: one more pass counted and the flag cleared.
            COUNTER: F.when(held, F.coalesce(F.col(COUNTER), F.lit(0)) + 1).otherwise(F.col(COUNTER)).cast("int"),
            FLAG: F.when(held, F.lit(0)).otherwise(F.col(FLAG)),
        })
        new = {"filled": F.col("_filled"), "delivered_in": F.col("batch_no"), "left_batch": batch.cast("int"), "recurs": recurs,
               **{name: F.col(c) for c, name in FOUND.items()}}
        return out.withColumns(new)

    def settle(self, ws: DataFrame, batch: Column, stored_facts: DataFrame) -> DataFrame:
        """Check completed rows, which carry the lookups' columns, and give each its destination.

        Rows held for review come out already requeued (pass counted, flag
        cleared), as the next batch will read them.
        """
        ws = self.check(ws.withColumnsRenamed({name: c for c, name in FOUND.items()}))

        # Only the keys of candidates meet the stored facts; what was found joins back by row.
        candidates = ws.where(F.col(FLAG) == 0).select(
            "v_id", F.col("_gym_id").alias("gym_id"), F.col("_m_id").alias("member_id"), F.col("visit_date").alias("visit_date_key"),
            "visit_duration", "day_part")
        loaded = (candidates.join(stored_facts.select(*FACT_MATCH_KEYS), FACT_MATCH_KEYS, "left_semi")
                  .select("v_id", F.lit(True).alias("_stored")))
        return self.dispatch(mark_duplicates(ws).join(loaded, "v_id", "left"), batch, F.lit(True)).select(WORK_SCHEMA.fieldNames())

    # ------------------------------------------------------------ one batch
    def run_batch(self, batch: int, run: str, max_visit_id: int, n_new: int, arrived: int) -> None:
        """Finish ``batch``, whose rows and facts ``run`` has stored; ``max_visit_id`` is the largest one afterwards."""
        self.hook("facts", batch)
        since = self._compared[0]  # The run's first batch read the whole queue again.
        marker = self.spark.createDataFrame([(batch, max_visit_id, n_new, arrived, since, self._compared, run)], MARKER_SCHEMA)
        write_table(marker.coalesce(1), self._p("committed", batch), mode="overwrite")
        self.committed()
        self._done[batch] = (max_visit_id, n_new, since, self._compared, run)
        self.hook("committed", batch)

    # ------------------------------------------------------------ whole load
    def batch_numbers(self, staging: DataFrame) -> list[int]:
        """Delivery batch numbers, ascending (one small aggregate brought to the driver)."""
        return sorted(r[0] for r in staging.select("batch_no").distinct().collect() if r[0] is not None)

    def feed(self, staging: DataFrame, batches: list[int], previous: int | None, run: str) -> DataFrame:
        """The rows that each of ``batches`` reads, with their destination and values then; ``left_batch`` is the batch.

        The first batch also reads all rows held after ``previous``.
        """
        self._compared = batches
        delivered = staging.where(F.col("batch_no").isin(batches))
        tasks = max(self.spark.sparkContext.defaultParallelism, delivered.count() // ROWS_PER_TASK)
        rows = self.look_up(add_work_columns(apply_flag_default(delivered)))
        rows = rows.withColumn("_enters", F.col("batch_no"))
        if previous is not None:
            rows = rows.unionByName(self.look_up(checkpointed(self.quarantine(previous))).withColumn("_enters", F.lit(batches[0])))
        # One code can have a large share of all visits, one code's day only a small one.  Without their number
        # Spark would merge the partitions until the sorts below spill.
        together = rows.unionByName(self._stored_days(batches), allowMissingColumns=True).repartition(tasks, *MEMBER_DAY)
        # Without a code or a date a row is never completed or loaded, so only its copies matter to it.
        apart = F.when(F.col("personal_code").isNull() | F.col("visit_date").isNull(), F.struct(*DEDUP_KEYS))
        day = Window.partitionBy(*MEMBER_DAY, "_apart")
        others = F.min("_enters").over(day) != F.max("_enters").over(day)
        again = F.col("_enters").isNull() | (F.col(FLAG) != 0) | F.col(COUNTER).isNotNull()
        recurs = others | F.bool_or(again).over(day) | F.lit(bool(self.reviewed_batches()))
        following = F.array_min(F.filter(F.lit(batches), lambda b: b > F.col("_enters")))
        turns = F.array_union(F.collect_set("_enters").over(day), F.collect_set(F.when(F.col(FLAG) != 0, following)).over(day))
        arrived = together.withColumn("_apart", apart).withColumns({"recurs": recurs, "turns": turns}).where(F.col("_enters").isNotNull())
        arrived = arrived.withColumns({
            "turns": F.when(F.col("recurs"), F.array_sort("turns")), "held_in": F.lit(None).cast("int"), "_stored": F.lit(False),
            **{f"_came_{c}": F.col(c) for c in CHANGED}})

        merged = merge_split_records(arrived.withColumnsRenamed({name: c for c, name in FOUND.items()}), mark_filled=True)
        settled = self.dispatch(self.check(mark_duplicates(merged)), F.when(~F.col("recurs"), F.col("_enters")), F.col("recurs"))
        # Recurring rows stay as they came, and are marked when their turn has settled them.
        settled = settled.withColumns({c: F.when(F.col("recurs"), F.col(f"_came_{c}")).otherwise(F.col(c)) for c in CHANGED})
        self._store(settled.withColumn("recurs", F.when(~F.col("recurs"), False)), "work", WORK_SCHEMA, run, ["destination"])
        written = lambda: self.spark.read.schema(T.StructType([*WORK_SCHEMA.fields, RUN])).parquet(self._p("work")).where(F.col("run") == run)
        path = f"{self.state}/feed/{run}"
        waiting = written().where(F.col("batch_no").isNull()).withColumn("batch_no", F.col("delivered_in"))
        write_table(waiting.select(WORK_SCHEMA.fieldNames()), f"{path}/turn=0")
        if self._take_turns(path, batches):
            turns = self.spark.read.schema(WORK_SCHEMA).parquet(path).where(F.col("left_batch").isNotNull())
            self._store(turns, "work", WORK_SCHEMA, run, ["destination"])
        return written().where(F.col("batch_no").isNotNull())

    def _take_turns(self, path: str, batches: list[int]) -> int:
        """Settle the recurring rows at ``path`` and add what each turn finds as ``turn=N``; returns the number of turns."""
        turn_of = lambda n: self.spark.read.schema(WORK_SCHEMA).parquet(f"{path}/turn={n}")
        columns = [*WIDE_COLUMNS, *FOUND.values(), "turns", "held_in"]
        recurring = turn_of(0)
        # Rows of the queue came in earlier batches and enter with the first one.
        enters = F.array_position("turns", F.greatest("batch_no", F.lit(batches[0])))
        stored = self.tables.visit_facts.select(*FACT_MATCH_KEYS)
        if self.committed():
            stored = stored.unionByName(self.new_facts(before=batches[0]).select(*FACT_MATCH_KEYS))
        # Only stored facts of the months that a turn's rows touch can equal one of them.
        months = recurring.groupBy(F.trunc("visit_date", "MM")).agg(F.max(F.size("turns"))).collect()
        last_turn = max((n for _, n in months), default=0)
        for turn in range(1, last_turn + 1):
            working, batch = recurring.where(enters == turn).select(columns), F.col("turns")[turn - 1]
            if turn > 1:
                last = turn_of(turn - 1)
                held = last.where((F.col("destination") == "quarantine") & (F.size("turns") >= turn)).withColumn("held_in", F.col("left_batch"))
                working = working.unionByName(self._passes_counted(held, F.filter(F.lit(batches), lambda b: b < batch)).select(columns))
                stored = stored.unionByName(self._as_facts(last).select(*FACT_MATCH_KEYS))
            # The merged rows are read several times.
            merged = checkpointed(merge_split_records(working.withColumnRenamed("split_gym", "_split"), mark_filled=True)
                                  .withColumnRenamed("_split", "split_gym"))
            touched = in_months([m for m, n in months if m and n >= turn], "visit_date_key")
            write_table(self.settle(merged, batch, stored.where(touched)), f"{path}/turn={turn}")
            discard(merged)
        return last_turn

    def _as_facts(self, classified: DataFrame) -> DataFrame:
        """Those of the ``classified`` rows that become facts, still without ``visit_id``."""
        facts = classified.where(F.col("destination") == "fact").withColumn("visit_date_key", F.col("visit_date"))
        return facts.select(*[c for c in FACT_SCHEMA.fieldNames() if c != "visit_id"], "left_batch")

    def _stored_days(self, batches: list[int]) -> DataFrame:
        """The member-days of stored facts, and those of finished batches that ``batches`` can have part in."""
        codes = self.lookups()["members"].select("personal_code", F.col("_m_id").alias("member_id"))
        days = (self.tables.visit_facts.select("member_id", F.col("visit_date_key").alias("visit_date")).distinct()
                .join(codes, "member_id").select(*MEMBER_DAY))
        if self.committed():
            finished = self._finished("work", WORK_SCHEMA).where(self._met_by(batches)).select(*MEMBER_DAY)
            days = days.unionByName(checkpointed(finished.distinct()))
        return days

    def arrived_rows(self, batch: int) -> int:
        """How many feed rows the finished ``batch`` took in."""
        return self._arrived()[batch]

    def _arrived(self) -> dict[int, int]:
        markers = self.spark.read.schema(MARKER_SCHEMA).parquet(self._p("committed"))
        return {r.batch_no: r.arrived for r in markers.collect()}

    def run(self, batches: list[int] | None = None, staging: DataFrame | None = None) -> DataFrame:
        """Run (or resume) the load over ``batches`` (default: every batch of the feed) and return the outcomes.

        ``staging`` is the feed, by default the staging table.
        """
        staging = self.tables.staging_visits if staging is None else staging
        order = batches if batches is not None else self.batch_numbers(staging)
        self.calendar()
        done = self.committed()
        max_visit_id = max_or(self.tables.visit_facts, "visit_id")
        if self.reviewed_batches():
            max_visit_id = max(max_visit_id, max_or(self.new_facts(), "visit_id"))
        previous: int | None = None
        for finished, stretch in groupby(order, key=lambda b: b in done):
            batches = list(stretch)
            if finished:
                max_visit_id = max(max_visit_id, *[done[b][0] for b in batches])
            else:
                for b in batches:
                    self.hook("start", b)
                # The prefix keeps Spark from reading the folder's name as a number.
                run = f"run-{uuid.uuid4().hex}"
                feed = self.feed(staging, batches, previous, run)
                for b in batches:
                    self.hook("work", b)
                facts = assign_keys(self._as_facts(feed), ["left_batch", "v_id"], "visit_id", start=max_visit_id)
                self._store(facts, "facts", FACT_SCHEMA, run)
                sizes = feed.groupBy("left_batch").agg(F.count_if(F.col("destination") == "fact"), F.count_if(F.col("delivered_in") == F.col("left_batch")))
                sizes = {b: (added, arrived) for b, added, arrived in sizes.collect()}
                for b in batches:
                    added, arrived = sizes.get(b, (0, 0))
                    max_visit_id += added
                    self.run_batch(b, run, max_visit_id, added, arrived)
            previous = batches[-1]
        return self.outcomes(order)

    def _store(self, rows: DataFrame, part: str, schema: T.StructType, run: str, partition_by: list[str] | None = None) -> None:
        """Add ``rows`` to ``part``, each under the batch that it left in or was held by."""
        rows = rows.select(F.col("left_batch").alias("_batch"), *schema.fieldNames()).drop("batch_no").withColumnRenamed("_batch", "batch_no")
        write_table(rows.withColumn("run", F.lit(run)), self._p(part), mode="append", partition_by=["batch_no", "run", *(partition_by or [])])

    def outcomes(self, order: list[int]) -> DataFrame:
        """One row per staging row seen: where it went, in which batch, and its values then."""
        if not order:
            return self.spark.createDataFrame([], OUTCOME_SCHEMA)
        left = (self._finished("work", WORK_SCHEMA)
                .where(F.col("batch_no").isin(order) & (F.col("destination") != "quarantine"))
                .select(OUTCOME_COLUMNS))
        last = order[-1]
        held = self.quarantine(last).select(
            "v_id", F.lit("quarantine").alias("destination"), F.lit(last).cast("int").alias("left_batch"),
            "visit_duration", "day_part", COUNTER)
        return left.unionByName(held)

    def loaded_rows(self, order: list[int]) -> DataFrame:
        """The staging rows that became facts or were stored already, with their values then."""
        return self._finished("work", WORK_SCHEMA).where(F.col("batch_no").isin(order) & F.col("destination").isin("fact", "already_loaded"))

    def held_rows(self, order: list[int]) -> DataFrame:
        """The staging rows still held after the last batch, with their values then."""
        return self.quarantine(order[-1])

    # ------------------------------------------------------------ people's decisions
    def review(self, decisions: DataFrame, batch: int) -> DataFrame:
        """Apply people's ``decisions`` to the queue left by ``batch``; returns its rows and where each went.

        Of several decisions on a row the latest counts.  ``reject`` removes
        the row; ``correct`` replaces the columns that the decision has a value
        for, and the row passes the load's checks again, from the duplicate
        check on, with duration and day part computed anew.  All others stay.
        What is left is the queue that the next batch takes over.

        The facts are written last and make the review count.  Reviewing a
        batch again starts from the same queue and replaces the first review.
        """
        held = self.quarantine(batch, reviewed=False)
        latest = checkpointed(decisions.groupBy("v_id").agg(F.max_by(
            F.struct("decision", *CORRECTED), F.struct("decided_at", "decision_id")).alias("d")))
        judged = checkpointed(held.join(latest, "v_id", "left"))
        corrects = F.coalesce(F.col("d.decision") == "correct", F.lit(False))
        new_values = {c: F.coalesce(F.col(f"d.{c}"), F.col(c)) for c in CORRECTED}
        anew = {"visit_duration": F.lit(None).cast("int"), "day_part": F.lit(None).cast("string"), "_filled": F.lit(None).cast("string"),
                "held_in": F.lit(None).cast("int"), "turns": F.lit(None).cast("array<int>")}
        corrected = judged.where(corrects).withColumns({**new_values, **anew}).drop("d")

        earlier = self.new_facts().where(F.col("batch_no") != batch).unionByName(self.loaded_facts(batch))
        stored = self.tables.visit_facts.select("visit_id", *FACT_MATCH_KEYS).unionByName(earlier.select("visit_id", *FACT_MATCH_KEYS))
        found = self.found(apply_lookups(corrected, self.lookups())).withColumns(anew)
        found = checkpointed(found)
        # Only stored facts of the months these rows touch can equal one of them.
        settled = self.settle(found, F.lit(batch), stored.where(months_of(found, "visit_date", "visit_date_key")))
        others = judged.where(~corrects).withColumn(
            "destination", F.when(F.col("d.decision") == "reject", "rejected").otherwise("quarantine")).select(*WIDE_COLUMNS, "destination")
        write_table(settled.unionByName(others, allowMissingColumns=True), self._p("reviewed", batch), mode="overwrite",
                    partition_by=["destination"])
        outcome = self.spark.read.schema(WORK_SCHEMA).parquet(self._p("reviewed", batch))

        keyed = assign_keys(self._as_facts(outcome), "v_id", "visit_id", start=max_or(stored, "visit_id"))
        write_table(keyed.select([f.name for f in FACT_SCHEMA.fields]), self._p("reviewed_facts", batch), mode="overwrite")
        self._reviewed = None
        return outcome

    def loaded_facts(self, batch: int) -> DataFrame:
        """Facts that ``batch`` itself appended, without those of a review."""
        schema = T.StructType([*FACT_SCHEMA.fields, T.StructField("batch_no", T.IntegerType())])
        return self._finished("facts", schema).where(F.col("batch_no") == batch)

    def late_checkouts(self, order: list[int]) -> DataFrame:
        """Check-ins completed by a check-out of a later batch: ``gym_code``, ``batch_no`` of completion, ``delay_days``.

        A batch's stored working set holds both halves of the visit.  Several
        check-outs may have the time that was taken; the earliest row counts.
        """
        rows = self._finished("work", WORK_SCHEMA).where(F.col("left_batch").isin(order))
        half = [*PAIR_KEYS, "time_out", "left_batch"]
        taken = F.coalesce(F.col("filled") == "time_out", F.lit(False))
        late = rows.where(taken & (F.col("delivered_in") < F.col("left_batch"))).select(
            *half, "gym_code", F.col("loaded_at").alias("checked_in"))
        givers = checkpointed(rows.where(~taken & F.col("time_out").isNotNull()).join(late.select(half).distinct(), half, "left_semi")
                              .groupBy(half).agg(F.min_by("loaded_at", "v_id").alias("checked_out")))
        return late.join(givers, half).select("gym_code", F.col("left_batch").alias("batch_no"),
                                              F.datediff("checked_out", "checked_in").alias("delay_days"))
