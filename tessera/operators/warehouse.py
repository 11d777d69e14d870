"""Star-schema operators: key resolution, idempotent fact append, rule checks and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.visits import DAY_PARTS
from tessera.operators.common import assign_keys, checkpointed, max_or
from tessera.operators.staging import FLAG

FACT_MATCH_KEYS = ["gym_id", "member_id", "visit_date_key", "visit_duration", "day_part"]
FACT_COLUMNS = ["visit_id", "gym_id", "member_id", "visit_date_key", "visit_duration", "day_part"]


def resolve_dimensions(df: DataFrame, members: DataFrame, gyms: DataFrame, calendar: DataFrame) -> DataFrame:
    """Replace natural keys of unflagged rows with surrogate keys; rows without all three matches drop out.

    Of members that share a code, the one with the smallest id is taken.
    """
    clean = df.where(F.col(FLAG) == 0)
    # Stored, so that Spark can split the join where one code has most of the visits.
    m = checkpointed(members.groupBy("personal_code").agg(F.min("member_id").alias("member_id")))
    g = gyms.select("gym_code", "gym_id")
    d = calendar.select(F.col("date_key").alias("visit_date")).distinct()
    return (
        clean.join(m, "personal_code").join(g, "gym_code").join(d, "visit_date")
        .select("v_id", "gym_id", "member_id", F.col("visit_date").alias("visit_date_key"), "visit_duration", "day_part")
    )


def split_new_facts(candidates: DataFrame, facts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(new, already stored): candidates with no stored fact equal on the five fact columns, and the rest.

    Candidates equal to each other are all new; only stored facts count.
    """
    stored = facts.select(*FACT_MATCH_KEYS).distinct().withColumn("_stored", F.lit(True))
    marked = candidates.join(stored, FACT_MATCH_KEYS, "left")
    return (marked.where(F.col("_stored").isNull()).drop("_stored"),
            marked.where(F.col("_stored").isNotNull()).drop("_stored"))


def key_new_facts(new: DataFrame, start: int) -> DataFrame:
    """Give new facts ``visit_id`` values above ``start``, increasing with ``v_id``."""
    return assign_keys(new, "v_id", "visit_id", start=start)


def new_facts(facts: DataFrame, candidates: DataFrame) -> DataFrame:
    """The candidates that no stored fact equals, with fresh ``visit_id`` values above every stored one."""
    new, _ = split_new_facts(candidates, facts)
    return key_new_facts(new, max_or(facts, "visit_id"))


def peak_occupancy(visits: DataFrame) -> DataFrame:
    """How many visits were in each gym at the busiest second of each day, and when that was first.

    Rows equal in gym, date, code and both times are one visit; who leaves at
    the second another one arrives is gone by then.  Arrivals and departures
    are summed per second first, so a day's window holds at most a day of seconds.
    """
    distinct = visits.select("gym_code", "visit_date", "personal_code", "time_in", "time_out").distinct()
    change = F.inline(F.array(F.struct(F.col("time_in").alias("at"), F.lit(1).alias("n"), F.lit(1).alias("visit")),
                              F.struct(F.col("time_out").alias("at"), F.lit(-1).alias("n"), F.lit(0).alias("visit"))))
    changes = (distinct.select("gym_code", "visit_date", change).groupBy("gym_code", "visit_date", "at")
               .agg(F.sum("n").alias("n"), F.sum("visit").alias("visits")))
    so_far = Window.partitionBy("gym_code", "visit_date").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    present = changes.withColumn("present", F.sum("n").over(so_far))
    busiest = F.max(F.struct("present", (-F.col("at")).alias("earlier")))
    return (present.groupBy("gym_code", "visit_date").agg(F.sum("visits").alias("visits"), busiest.alias("b"))
            .select("gym_code", "visit_date", "visits", F.col("b.present").cast("int").alias("peak"),
                    F.when(F.col("b.present") > 0, -F.col("b.earlier")).cast("int").alias("peak_at")))


# ---------------------------------------------------------------- rule checks

def _fk_violations(child: DataFrame, key: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Rows of ``child`` whose non-NULL ``key`` matches no ``parent_key``.

    Child keys are counted first (a map-side combined aggregate), so the anti
    join sees one row per distinct key however skewed the child is.
    """
    counts = child.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    parents = parent.select(F.col(parent_key).alias(key)).distinct()
    return counts.join(parents, key, "left_anti").agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("violations"))


def _shared_key_rows(df: DataFrame, key: str, null_counts: bool) -> DataFrame:
    """Rows whose ``key`` another row shares (and, when ``null_counts``, rows with a NULL key)."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    bad = (F.col("_n") > 1) & F.col(key).isNotNull()
    if null_counts:
        bad = bad | F.col(key).isNull()
    return counts.agg(F.coalesce(F.sum(F.when(bad, F.col("_n"))), F.lit(0)).cast("long").alias("violations"))


def warehouse_rule_counts(staging: DataFrame, members: DataFrame, gyms: DataFrame, calendar: DataFrame,
                          facts: DataFrame) -> DataFrame:
    """One row per declared key, domain and reference rule with its number of offending rows."""
    def rule(name: str, counted: DataFrame) -> DataFrame:
        return counted.select(F.lit(name).alias("rule"), F.col("violations").cast("long"))

    domains = staging.agg(
        F.count_if(F.col("visit_date").isNull()).alias("staging_date_not_null"),
        F.count_if(F.col(FLAG).isNotNull() & ~F.col(FLAG).isin(0, 1)).alias("staging_flag_domain"),
        F.count_if(~F.col("time_in").between(0, 86399) | ~F.col("time_out").between(0, 86399)).alias("staging_time_domain"),
    )
    domain_rows = domains.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("rule"), F.col(c).cast("long").alias("violations"))
        for c in ["staging_date_not_null", "staging_flag_domain", "staging_time_domain"]])))
    enum = facts.agg(F.count_if(~F.coalesce(F.col("day_part").isin(*DAY_PARTS), F.lit(False))).alias("violations"))
    parts = [
        rule("staging_v_id_key", _shared_key_rows(staging, "v_id", null_counts=True)),
        rule("staging_gym_fk", _fk_violations(staging, "gym_code", gyms, "gym_code")),
        rule("staging_member_fk", _fk_violations(staging, "personal_code", members, "personal_code")),
        domain_rows,
        rule("member_code_unique", _shared_key_rows(members, "personal_code", null_counts=False)),
        rule("fact_day_part_enum", enum),
        rule("fact_date_fk", _fk_violations(facts, "visit_date_key", calendar, "date_key")),
        rule("fact_member_fk", _fk_violations(facts, "member_id", members, "member_id")),
        rule("fact_gym_fk", _fk_violations(facts, "gym_id", gyms, "gym_id")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- reports

def visits_by_gym_month_day_part(facts: DataFrame, gyms: DataFrame) -> DataFrame:
    g = gyms.select("gym_id", "gym_code")
    return (
        facts.groupBy("gym_id", F.year("visit_date_key").alias("year"), F.month("visit_date_key").alias("month"), "day_part")
        .agg(F.count(F.lit(1)).alias("visits"), F.sum("visit_duration").cast("long").alias("total_minutes"))
        .join(g, "gym_id")
        .select("gym_code", F.col("year").cast("int"), F.col("month").cast("int"), "day_part", "visits",
                "total_minutes", (F.col("total_minutes") / F.col("visits")).alias("avg_minutes"))
    )


def member_visit_summary(facts: DataFrame, members: DataFrame) -> DataFrame:
    per_member = facts.groupBy("member_id").agg(
        F.count(F.lit(1)).alias("visits"),
        F.sum("visit_duration").cast("long").alias("total_minutes"),
        F.countDistinct("gym_id").alias("distinct_gyms"),
        F.min("visit_date_key").alias("first_visit"),
        F.max("visit_date_key").alias("last_visit"),
    )
    return per_member.join(members.select("member_id", "personal_code"), "member_id", "left").select(
        "member_id", "personal_code", "visits", "total_minutes", "distinct_gyms", "first_visit", "last_visit")


def top_members_per_gym(facts: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` members with most facts per gym, ties to the smaller member id.

    Counting first shrinks each gym to one row per member; Spark then keeps at
    most ``k`` rows per gym on each side of the window's shuffle.
    """
    counts = facts.groupBy("gym_id", "member_id").agg(F.count(F.lit(1)).alias("visits"))
    w = Window.partitionBy("gym_id").orderBy(F.col("visits").desc(), F.col("member_id").asc())
    return (counts.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
            .select("gym_id", "rank", "member_id", "visits"))
