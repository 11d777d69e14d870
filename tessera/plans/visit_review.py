"""Jobs around the review queue: what people decided, what they could decide, and what need not wait for them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.member_match import suggest_members
from tessera.operators.staging import (
    annotate,
    derive_duration_and_day_part,
    flag_invalid_interval,
    identity_matches,
    mark_duplicates,
    merge_across_midnight,
    split_at_midnight,
)
from tessera.plans.gym_load import VisitLoad
from tessera.session import new_run_dir
from tessera.sources.tables import Tables


def _loaded(spark: SparkSession, tables_dir: str, job: str) -> tuple[VisitLoad, list[int]]:
    """A load that has taken in every delivery batch, and the batches."""
    load = VisitLoad(spark, tables_dir, new_run_dir(spark, job))
    load.run()
    return load, sorted(load.committed())


def gym_visit_review_apply(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the review decisions to the queue that the load leaves, and say what became of each of its rows."""
    load, order = _loaded(spark, tables_dir, "visit_review")
    outcome = load.review(Tables(spark, tables_dir).review_decisions, order[-1])
    left = F.col("destination").isin("fact", "already_loaded")
    return outcome.select(
        "v_id", F.when(F.col("destination") == "quarantine", "held").otherwise(F.col("destination")).alias("outcome"),
        *[F.when(left, F.col(c)).alias(c) for c in ("visit_duration", "day_part")])


def gym_visit_late_checkout_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many check-ins of each gym a batch completed with check-outs that came late, and how late they were."""
    load, order = _loaded(spark, tables_dir, "late_checkouts")
    return load.late_checkouts(order).groupBy("gym_code", "batch_no").agg(
        F.count(F.lit(1)).alias("completed"), F.avg("delay_days").alias("avg_delay_days"), F.max("delay_days").alias("max_delay_days"))


def quarantine_member_suggest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The likely member of every visit that the load holds because code and name do not match."""
    load, order = _loaded(spark, tables_dir, "member_suggest")
    members = Tables(spark, tables_dir).members
    return suggest_members(annotate(load.held_rows(order), members=members).where(~identity_matches()), members)


def visit_overnight_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits with a row for each day they touch; those past midnight are split instead of held for review."""
    t = Tables(spark, tables_dir)
    # Copies share a member-day, where the merge has brought them together.
    whole = mark_duplicates(merge_across_midnight(annotate(t.staging_visits, gyms=t.gyms))).where("_kept")
    parts = derive_duration_and_day_part(flag_invalid_interval(split_at_midnight(whole)))
    return parts.select("v_id", "part", "visit_date", "gym_code", "personal_code", "visitor_name", "time_in", "time_out",
                        "require_manual_processing", "visit_duration", "day_part")
