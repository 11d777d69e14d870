"""Who comes, and how often: passes used in several gyms at once, and how long new members stay."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.common import checkpointed

VISIT = ["personal_code", "visit_date", "gym_code", "time_in", "time_out"]
DAY = ["personal_code", "visit_date"]


def shared_passes(visits: DataFrame) -> DataFrame:
    """Personal codes that were in two or more gyms at the same second, with how often and since when.

    Visits are never compared in pairs.  Arrivals and departures are summed per
    second, which gives the seconds at which each gym holds the code and from
    them how many gyms do.  A visit clashes if any second of it has two.  So a
    day of one code costs at most its seconds times the gyms, however many
    people use the pass.  Rows equal in all of ``VISIT`` are one visit.
    """
    visit = checkpointed(visits.select(VISIT).distinct())
    change = F.inline(F.array(F.struct(F.col("time_in").alias("at"), F.lit(1).alias("n")),
                              F.struct(F.col("time_out").alias("at"), F.lit(-1).alias("n"))))
    changes = visit.select(*DAY, "gym_code", change).groupBy(*DAY, "gym_code", "at").agg(F.sum("n").alias("n"))
    so_far = lambda *keys: Window.partitionBy(*keys).orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    inside = changes.withColumn("inside", F.sum("n").over(so_far(*DAY, "gym_code")))
    entered = (F.col("inside") > 0).cast("int") - (F.col("inside") - F.col("n") > 0).cast("int")
    following = F.lead("at").over(Window.partitionBy(*DAY).orderBy("at"))
    moments = checkpointed(
        inside.groupBy(*DAY, "at").agg(F.sum(entered).alias("entered"))
        .withColumn("gyms", F.sum("entered").over(so_far(*DAY)))
        .withColumn("shared", F.when(F.col("gyms") > 1, following - F.col("at")).otherwise(0))
        .withColumn("shared_before", F.sum("shared").over(so_far(*DAY)) - F.col("shared"))
        .withColumn("people", F.max("gyms").over(Window.partitionBy(*DAY)))
        .where(F.col("people") > 1).select(*DAY, "at", "shared_before", "people"))

    arrival = moments.select(*DAY, F.col("at").alias("time_in"), F.col("shared_before").alias("until_arrival"), "people")
    departure = moments.select(*DAY, F.col("at").alias("time_out"), F.col("shared_before").alias("until_departure"))
    clashing = (visit.join(arrival, [*DAY, "time_in"]).join(departure, [*DAY, "time_out"])
                .where(F.col("until_departure") > F.col("until_arrival")))
    found = clashing.groupBy("personal_code").agg(
        F.count(F.lit(1)).alias("clashing_visits"), F.max("people").cast("int").alias("people"),
        F.min("visit_date").alias("first_clash"))
    return (visit.groupBy("personal_code").agg(F.count(F.lit(1)).alias("visits")).join(found, "personal_code")
            .select("personal_code", "visits", "clashing_visits", "people", "first_clash"))


def retention(facts: DataFrame) -> DataFrame:
    """How many of the members who first came in a month still came in each later month.

    Every cohort has a row for each month up to the last one with a visit, also
    where nobody came.  A member is reduced to the set of its months before the
    shuffle, so its number of visits doesn't matter.
    """
    seen = (facts.where(F.col("member_id").isNotNull()).groupBy("member_id")
            .agg(F.collect_set(F.trunc("visit_date_key", "MM")).alias("months")))
    counts = checkpointed(
        seen.select(F.array_min("months").alias("cohort"), F.explode("months").alias("month"))
        .groupBy("cohort", "month").agg(F.count(F.lit(1)).alias("members")))
    last = F.lit(counts.agg(F.max("month")).first()[0]).cast("date")
    sizes = counts.where(F.col("month") == F.col("cohort")).select("cohort", F.col("members").alias("size"))
    grid = sizes.withColumn("month", F.explode(F.sequence("cohort", last, F.expr("interval 1 month"))))
    members = F.coalesce("members", F.lit(0)).cast("long")
    return grid.join(counts, ["cohort", "month"], "left").select(
        "cohort", F.months_between("month", "cohort").cast("int").alias("months_later"),
        members.alias("members"), (members / F.col("size")).alias("share"))
