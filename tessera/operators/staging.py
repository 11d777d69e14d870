"""Cleansing steps for the staging visit feed.

Each step takes the staging DataFrame and returns a new one; nothing is
mutated.  Steps that need a dimension read it from *annotation* columns that
``annotate`` adds once per working set (one join to the member dimension, one
broadcast join to the small gym dimension), so a whole cleansing pass costs a
single shuffle join against members however many steps consult it.

Annotation columns (dropped again by ``strip``):

``_m_last``, ``_m_first``, ``_m_id``  the member whose ``personal_code`` matches exactly
``_m_names``                          the names of all members with that code
``_gym_id``, ``_split``               the gym whose ``gym_code`` matches exactly, and whether it
                                      delivers check-in and check-out as separate rows
``_date_ok``                          the visit date has a date-dimension row
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.dates import english_month, english_weekday
from tessera.functions.visits import (
    DAY_SECONDS,
    day_part,
    interval_invalid,
    last_first,
    minutes_between,
    name_token,
    overnight,
    swap_first_two_tokens,
)
from tessera.operators.common import checkpointed
from tessera.sources.tables import CALENDAR_DAYS, STAGING_COLUMNS, STAGING_WORK_COLUMNS

FLAG = "require_manual_processing"
COUNTER = "times_processed_automatically"
ANNOTATIONS = ["_m_last", "_m_first", "_m_id", "_m_names", "_gym_id", "_split", "_date_ok"]
DEDUP_KEYS = ["personal_code", "visit_date", "gym_code", "visitor_name", "time_in", "time_out"]
PAIR_KEYS = ["personal_code", "visit_date", "visitor_name"]
SPLIT_ENTRY = "split_rows"


# ---------------------------------------------------------------- table upkeep

def add_work_columns(df: DataFrame) -> DataFrame:
    """Widen staging with the pass counter, day part and duration, NULL on every row."""
    missing = {f.name: F.lit(None).cast(f.dataType) for f in STAGING_WORK_COLUMNS if f.name not in df.columns}
    return df.withColumns(missing) if missing else df


def apply_flag_default(df: DataFrame) -> DataFrame:
    """A NULL review flag takes the column default 0."""
    return df.withColumn(FLAG, F.coalesce(F.col(FLAG), F.lit(0)))


def fill_date_dimension(existing: DataFrame, start: dt.date, end: dt.date, pad: bool = True) -> DataFrame:
    """Every row of ``existing`` plus a row for each missing day of ``start``..``end`` (both included).

    The range is generated from one seed row and is bounded by its length, so
    the anti join against the (equally bounded) dimension is a broadcast.
    """
    spark: SparkSession = existing.sparkSession
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("interval 1 day"))).alias("date_key"))
    new = (
        days.join(F.broadcast(existing.select("date_key")), "date_key", "left_anti")
        .select(
            "date_key",
            F.dayofmonth("date_key").alias("day_number_of_month"),
            F.month("date_key").alias("month_number_of_year"),
            F.year("date_key").alias("year_number"),
            english_weekday("date_key", pad).alias("day_name"),
            english_month("date_key", pad).alias("month_name"),
        )
    )
    cols = [f.name for f in CALENDAR_DAYS.fields]
    return existing.select(cols).unionByName(new.select(cols))


# ---------------------------------------------------------------- annotation

def member_lookup(members: DataFrame) -> DataFrame:
    """One row per personal code: the member with the smallest id, and the names of all members with the code.

    Codes are meant to be unique; should members share one, a lookup must
    still not repeat the visit rows it is joined to.
    """
    name = F.struct(F.col("last_name").alias("last"), F.col("first_name").alias("first"))
    first = F.min(F.struct("member_id", "last_name", "first_name"))
    return members.groupBy("personal_code").agg(first.alias("m"), F.collect_set(name).alias("_m_names")).select(
        "personal_code", F.col("m.last_name").alias("_m_last"), F.col("m.first_name").alias("_m_first"),
        F.col("m.member_id").alias("_m_id"), "_m_names")


def gym_lookup(gyms: DataFrame) -> DataFrame:
    return gyms.select(
        "gym_code",
        F.col("gym_id").alias("_gym_id"),
        (F.col("entry_system") == F.lit(SPLIT_ENTRY)).alias("_split"),
    )


def prepare_lookups(members: DataFrame | None = None, gyms: DataFrame | None = None,
                    calendar: DataFrame | None = None) -> dict[str, DataFrame]:
    """Dimension lookups for ``apply_lookups``, built once and reusable across batches.

    Spark broadcasts a lookup if it is small in bytes; members grow with the
    feed, and beyond that size they join by shuffle.  Their lookup is stored,
    because Spark splits a hot personal code only if no aggregate stands right
    before the join.
    """
    out: dict[str, DataFrame] = {}
    if members is not None:
        out["members"] = checkpointed(member_lookup(members))
    if gyms is not None:
        out["gyms"] = gym_lookup(gyms)
    if calendar is not None:
        dates = calendar.select(F.col("date_key").alias("visit_date")).distinct().withColumn("_date_ok", F.lit(True))
        out["calendar"] = dates
    return out


def apply_lookups(df: DataFrame, lookups: dict[str, DataFrame]) -> DataFrame:
    out = df
    if "members" in lookups:
        out = out.join(lookups["members"], "personal_code", "left")
    if "gyms" in lookups:
        out = out.join(lookups["gyms"], "gym_code", "left")
        out = out.withColumn("_split", F.coalesce(F.col("_split"), F.lit(False)))
    if "calendar" in lookups:
        out = out.join(lookups["calendar"], "visit_date", "left")
        out = out.withColumn("_date_ok", F.coalesce(F.col("_date_ok"), F.lit(False)))
    return out


def annotate(df: DataFrame, members: DataFrame | None = None, gyms: DataFrame | None = None,
             calendar: DataFrame | None = None) -> DataFrame:
    """Add the annotation columns for the dimensions given."""
    return apply_lookups(df, prepare_lookups(members, gyms, calendar))


def strip(df: DataFrame) -> DataFrame:
    return df.drop(*[c for c in ANNOTATIONS if c in df.columns])


# ---------------------------------------------------------------- cleansing steps

def fill_visitor_name(df: DataFrame) -> DataFrame:
    """A NULL name takes the member's ``last first``; needs member annotations."""
    return df.withColumn(
        "visitor_name",
        F.when(F.col("visitor_name").isNull(), last_first("_m_last", "_m_first")).otherwise(F.col("visitor_name")),
    )


def reorder_split_names(df: DataFrame) -> DataFrame:
    """Swap the first two tokens of names on split-row gyms; a row already passed once is left alone."""
    cond = F.col("_split") & F.col("visitor_name").contains(" ")
    if COUNTER in df.columns:
        cond = cond & F.col(COUNTER).isNull()
    return df.withColumn("visitor_name", F.when(cond, swap_first_two_tokens("visitor_name")).otherwise(F.col("visitor_name")))


def merge_split_records(df: DataFrame, mark_filled: bool = False) -> DataFrame:
    """Complete split check-in and check-out rows from the other half of the same visit.

    A split row missing ``time_out`` takes the smallest donor ``time_out`` at or
    after its ``time_in``; one missing ``time_in`` takes the largest donor
    ``time_in`` at or before its ``time_out``.  Donors are input rows of any gym
    with the same non-NULL personal code, date and name.

    This is an as-of lookup inside each member-day.  Both lookups run over the
    rows in the order of their times and carry one value along, so the rows
    are shuffled once, meet no join, and a hot member-day is sorted on disk if
    it must be.  With ``mark_filled`` the name of the column that was filled,
    or NULL, comes back as ``_filled``.
    """
    t_in, t_out = F.col("time_in"), F.col("time_out")
    keyed = F.col("personal_code").isNotNull() & F.col("visit_date").isNotNull() & F.col("visitor_name").isNotNull()
    lacks_out = keyed & F.col("_split") & t_out.isNull() & t_in.isNotNull()
    lacks_in = keyed & F.col("_split") & t_in.isNull() & t_out.isNotNull()

    def nearest(given, own, order):
        # Donors come before askers at an equal time, so the last donor seen is the nearest one.
        rows = (Window.partitionBy(*PAIR_KEYS).orderBy(order(F.coalesce(given, own)), given.isNull())
                .rowsBetween(Window.unboundedPreceding, Window.currentRow))
        return F.last(given, ignorenulls=True).over(rows)

    found = df.withColumns({"_out": nearest(t_out, t_in, F.desc), "_in": nearest(t_in, t_out, F.asc)})
    fills_out, fills_in = lacks_out & F.col("_out").isNotNull(), lacks_in & F.col("_in").isNotNull()
    new = {"time_out": F.when(fills_out, F.col("_out")).otherwise(t_out), "time_in": F.when(fills_in, F.col("_in")).otherwise(t_in)}
    if mark_filled:
        new["_filled"] = F.when(fills_out, "time_out").when(fills_in, "time_in")
    return found.withColumns(new).drop("_out", "_in")


def merge_across_midnight(df: DataFrame) -> DataFrame:
    """``merge_split_records``, and complete rows that still lack one time with a donor's that makes the visit run past midnight.

    A check-in takes the smallest donor ``time_out``, a check-out the largest
    donor ``time_in``, if the visit then is ``overnight``.  Donors are the rows
    as delivered, matched as in ``merge_split_records``, whose shuffle serves
    both steps.
    """
    in_day = lambda c: F.when(F.col(c).between(0, DAY_SECONDS - 1), F.col(c))
    donors = Window.partitionBy(*PAIR_KEYS)
    merged = merge_split_records(df.withColumns({"_first_out": F.min(in_day("time_out")).over(donors), "_last_in": F.max(in_day("time_in")).over(donors)}))
    keyed = reduce(and_, [F.col(c).isNotNull() for c in PAIR_KEYS])
    lacks = keyed & F.col("_split") & (F.col("time_in").isNull() != F.col("time_out").isNull())
    time_in, time_out = F.coalesce("time_in", "_last_in"), F.coalesce("time_out", "_first_out")
    completes = F.coalesce(lacks & overnight(time_in, time_out), F.lit(False))
    return merged.withColumns({"time_in": F.when(completes, time_in).otherwise(F.col("time_in")),
                               "time_out": F.when(completes, time_out).otherwise(F.col("time_out"))}).drop("_first_out", "_last_in")


def split_at_midnight(df: DataFrame) -> DataFrame:
    """One row per day of each visit, numbered by ``part``: an overnight visit ends at 86400 and goes on the next day from 0."""
    night = F.coalesce(overnight(F.col("time_in"), F.col("time_out")), F.lit(False))
    part = lambda n, date, start, end: F.struct(F.lit(n).alias("part"), date.alias("visit_date"), start.alias("time_in"), end.alias("time_out"))
    date, time_in, time_out = F.col("visit_date"), F.col("time_in"), F.col("time_out")
    first = part(1, date, time_in, F.when(night, DAY_SECONDS).otherwise(time_out))
    second = part(2, F.date_add(date, 1), F.lit(0), time_out)
    parts = F.when(night & (time_out > 0), F.array(first, second)).otherwise(F.array(first))
    others = [c for c in df.columns if c not in ("visit_date", "time_in", "time_out")]
    return df.select(*others, F.inline(parts))


def mark_duplicates(df: DataFrame) -> DataFrame:
    """Add ``_kept``: true for the lowest ``v_id`` of each group of equal visit rows.

    Groups compare personal code, date, gym, name and both times, NULL equal
    to NULL.  Rows that already lie together by member-day are not shuffled
    again.
    """
    first = F.min("v_id").over(Window.partitionBy(*DEDUP_KEYS))
    return df.withColumn("_kept", F.coalesce(F.col("v_id") == first, F.lit(False)))


def dedup_keep_first(df: DataFrame) -> DataFrame:
    """Keep the earliest arrival (lowest ``v_id``) of each group of equal visit rows."""
    keep = df.groupBy(*DEDUP_KEYS).agg(F.min("v_id").alias("v_id"))
    return df.join(keep, "v_id", "left_semi")


def flag_invalid_interval(df: DataFrame) -> DataFrame:
    """Flag rows missing a time or ending before they start; others keep their flag."""
    return df.withColumn(FLAG, F.when(interval_invalid("time_in", "time_out"), F.lit(1)).otherwise(F.col(FLAG)))


def derive_duration_and_day_part(df: DataFrame) -> DataFrame:
    """Duration in whole minutes and day part for unflagged rows that have neither yet.

    One guard serves both columns, so values carried from an earlier pass are
    never recomputed.
    """
    df = add_work_columns(df)
    guard = (F.col(FLAG) == 0) & F.col("visit_duration").isNull() & F.col("day_part").isNull()
    return df.withColumns({
        "visit_duration": F.when(guard, minutes_between("time_in", "time_out")).otherwise(F.col("visit_duration")),
        "day_part": F.when(guard, day_part("time_in")).otherwise(F.col("day_part")),
    })


def identity_matches() -> F.Column:
    last, first = name_token("visitor_name", 1), name_token("visitor_name", 2)
    return F.coalesce(F.exists("_m_names", lambda m: (m["last"] == last) & (m["first"] == first)), F.lit(False))


def flag_identity_mismatch(df: DataFrame, matches: F.Column | None = None) -> DataFrame:
    """Flag rows whose code has no member with last name = token 1 and first name = token 2.

    ``matches`` is the column that says so where it was worked out before.
    """
    known = identity_matches() if matches is None else matches
    return df.withColumn(FLAG, F.when(~known, F.lit(1)).otherwise(F.col(FLAG)))


def flag_unknown_dimensions(df: DataFrame) -> DataFrame:
    """Flag unflagged rows whose gym or date has no dimension row, so they are kept rather than lost."""
    unknown = F.col("_gym_id").isNull() | ~F.col("_date_ok")
    return df.withColumn(FLAG, F.when((F.col(FLAG) == 0) & unknown, F.lit(1)).otherwise(F.col(FLAG)))


def retain_quarantine(df: DataFrame) -> DataFrame:
    """Keep the rows still needing review: flag 1 or NULL."""
    return df.where(~F.col(FLAG).eqNullSafe(0))


def requeue(df: DataFrame) -> DataFrame:
    """Count one processing pass (NULL as 0) and clear the flag for the next batch."""
    if COUNTER not in df.columns:
        df = df.withColumn(COUNTER, F.lit(None).cast(T.IntegerType()))
    return df.withColumns({COUNTER: (F.coalesce(F.col(COUNTER), F.lit(0)) + 1).cast("int"), FLAG: F.lit(0)})


def staging_only(df: DataFrame, extra: list[str] | None = None) -> DataFrame:
    return df.select(*STAGING_COLUMNS, *(extra or []))
