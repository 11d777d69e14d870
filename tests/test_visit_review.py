"""Review decisions, late check-outs, member suggestions and visits past midnight, on hand-worked rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from conftest import write_tables
from tessera.operators.member_match import suggest_members
from tessera.plans.gym_load import VisitLoad
from tessera.plans.visit_review import gym_visit_late_checkout_report, gym_visit_review_apply, visit_overnight_split
from tessera.session import new_run_dir
from tessera.sources.tables import CALENDAR_DAYS, GYMS, MEMBERS, REVIEW_DECISIONS, STAGING_VISITS, VISIT_FACTS

DAY = dt.date(2025, 4, 1)
HOUR = 3600


def arrived(batch: int, day: int) -> dt.datetime:
    return dt.datetime(2025, 3 + batch, day, 23, 0)


def visit(v_id, batch, gym, code, name, time_in, time_out, day=2, date=DAY):
    return (v_id, batch, arrived(batch, day), date, gym, code, name, time_in, time_out, None)


def store(spark, folder, visits, decisions=()):
    """Gym S delivers one row a visit, gym D two; members P1 to P3 are called L1 F1 to L3 F3."""
    return write_tables(spark, folder, {
        "gyms": ([(1, "S", "single_row", "A", DAY), (2, "D", "split_rows", "B", DAY)], GYMS),
        "members": ([(n, f"P{n}", f"L{n}", f"F{n}", "S", DAY) for n in range(1, 4)], MEMBERS),
        "staging_visits": (visits, STAGING_VISITS), "calendar_days": ([], CALENDAR_DAYS),
        "visit_facts": ([(9, 1, 1, DAY, 60, "Morning")], VISIT_FACTS), "review_decisions": (list(decisions), REVIEW_DECISIONS)})


def decide(number, v_id, decision, hour=1, **values):
    at = dt.datetime(2026, 1, 1, hour)
    return (number, v_id, at, decision, *[values.get(c) for c in ("visit_date", "gym_code", "personal_code", "visitor_name", "time_in", "time_out")])


# All of these are held by the load, most for want of a check-out.
HELD = [visit(v, 1, "S", "P1", "L1 F1", 8 * HOUR, None, date=DAY + dt.timedelta(v)) for v in range(1, 10)]
DECISIONS = [
    decide(1, 1, "correct", time_out=9 * HOUR),
    decide(2, 2, "correct", time_out=9 * HOUR), decide(3, 2, "reject", hour=2),
    decide(5, 3, "reject"), decide(4, 3, "correct", time_out=10 * HOUR), decide(6, 3, "correct", time_out=9 * HOUR),
    decide(7, 4, "correct", gym_code="S"),
    decide(8, 5, "ask_member"), decide(9, 6, None),
    decide(10, 7, "correct", visit_date=DAY, time_out=9 * HOUR),
    decide(11, 8, "correct", visit_date=DAY + dt.timedelta(1), time_out=9 * HOUR),
    decide(12, 77, "correct", time_out=9 * HOUR),
]
OUTCOMES = {
    1: ("fact", 60, "Morning"), 2: ("rejected", None, None), 3: ("fact", 60, "Morning"), 4: ("held", None, None),
    5: ("held", None, None), 6: ("held", None, None), 7: ("already_loaded", 60, "Morning"), 8: ("duplicate", None, None),
    9: ("held", None, None)}


def test_review_outcomes(spark, tmp_tables):
    folder = store(spark, tmp_tables, HELD, DECISIONS)
    assert {r[0]: tuple(r[1:]) for r in gym_visit_review_apply(spark, folder).collect()} == OUTCOMES


def test_review_again_and_next_batch(spark, tmp_tables):
    folder = store(spark, tmp_tables, [*HELD, visit(20, 2, "S", "P2", "L2 F2", HOUR, 2 * HOUR)], DECISIONS)
    state = new_run_dir(spark, "t")
    load = VisitLoad(spark, folder, state)
    load.run([1])
    decisions = spark.read.parquet(f"{folder}/review_decisions.parquet")
    load.review(decisions, 1)
    facts = sorted(map(tuple, load.fact_table().collect()), key=str)
    assert len(facts) == 3 and len({f[0] for f in facts}) == 3
    load.review(decisions, 1)
    assert sorted(map(tuple, load.fact_table().collect()), key=str) == facts
    assert {r.v_id for r in load.quarantine(1).collect()} == {4, 5, 6, 9}
    # The next batch takes over what the review left, and its facts get new ids.
    left = VisitLoad(spark, folder, state)
    assert {r.v_id for r in left.run([1, 2]).where("left_batch = 2").collect()} == {4, 5, 6, 9, 20}
    ids = [r[0] for r in left.fact_table().select("visit_id").collect()]
    assert len(ids) == len(set(ids)) == 4


def test_late_checkouts(spark, tmp_tables):
    """Two check-ins wait for the next batch, one for the one after; equal check-outs count from the earliest row."""
    name = "F2 L2"
    folder = store(spark, tmp_tables, [
        visit(1, 1, "D", "P2", name, 8 * HOUR, None, day=2),
        visit(2, 1, "D", "P3", "F3 L3", 9 * HOUR, None, day=10),
        visit(3, 1, "D", "P1", "F1 L1", 9 * HOUR, None), visit(4, 1, "D", "P1", "F1 L1", None, 10 * HOUR),
        visit(5, 1, "D", "P2", name, 20 * HOUR, None, day=3),
        visit(6, 2, "D", "P2", name, None, 9 * HOUR, day=4), visit(7, 2, "D", "P2", name, None, 9 * HOUR, day=9),
        visit(8, 2, "D", "P3", "F3 L3", None, 11 * HOUR, day=5),
        visit(9, 3, "D", "P2", name, None, 21 * HOUR, day=1)])
    found = {tuple(r) for r in gym_visit_late_checkout_report(spark, folder).collect()}
    # Loaded on 2 and 10 April, completed by rows of 4 and 5 May; on 3 April, completed on 1 June.
    assert found == {("D", 2, 2, (32 + 25) / 2, 32), ("D", 3, 1, 59.0, 59)}


def test_member_suggestions(spark):
    """Swapped, repeated, partial and ambiguous names, and codes written differently."""
    members = [(1, "P1", "Ray Ray", "Ann"), (2, "P2", "Ölund", "Bo"), (3, "P3", "Bo", "Kim"), (4, "P4", "Kim", "Bo"), (5, "p2 ", "Lee", "Bo")]
    rows = [(1, " p1", "ann"), (2, "P2", "bo"), (3, "P9", "Bo  Ölund "), (4, None, "Ray Ann"), (5, None, "ann RAY ray"),
            (6, "P9", "Kim Bo"), (7, "P1", None), (8, "P1", "  "), (9, "P3", "Olund Bo"), (10, None, None)]
    found = suggest_members(spark.createDataFrame(rows, "v_id long, personal_code string, visitor_name string"),
                            spark.createDataFrame(members, "member_id long, personal_code string, last_name string, first_name string"))
    none = ("none", None)
    assert {r[0]: tuple(r[1:]) for r in found.collect()} == {
        1: ("code", 1), 2: ("code", 2), 3: ("name", 2), 4: none, 5: ("name", 1), 6: none, 7: none, 8: none, 9: none, 10: none}


def test_overnight_visits(spark, tmp_tables):
    late = 22 * HOUR
    next_day = DAY + dt.timedelta(1)
    folder = store(spark, tmp_tables, [
        visit(1, 1, "S", "P1", "a", late, HOUR), visit(2, 1, "S", "P1", "b", late, 0),
        visit(3, 1, "S", "P1", "c", late, 4 * HOUR), visit(4, 1, "S", "P1", "d", late, 4 * HOUR + 1),
        visit(5, 1, "S", "P1", "e", late, HOUR, date=None), visit(6, 1, "S", "P1", "f", HOUR, 2 * HOUR),
        # A check-out after midnight completes a check-in, and the other way round; copies then fall together.
        visit(7, 1, "D", "P2", "g", late, None), visit(8, 1, "D", "P2", "g", None, HOUR),
        visit(9, 1, "D", "P3", "h", 12 * HOUR, None), visit(10, 1, "D", "P3", "h", None, HOUR), visit(11, 1, "S", "P1", "i", late, None)])
    found = {(r.v_id, r.part): (r.visit_date, r.time_in, r.time_out, r.require_manual_processing, r.visit_duration, r.day_part)
             for r in visit_overnight_split(spark, folder).withColumn("require_manual_processing", F.coalesce("require_manual_processing", F.lit(0))).collect()}
    none = (None, None)
    assert {k: v[:4] for k, v in found.items()} == {
        (1, 1): (DAY, late, 86400, 0), (1, 2): (next_day, 0, HOUR, 0), (2, 1): (DAY, late, 86400, 0),
        (3, 1): (DAY, late, 86400, 0), (3, 2): (next_day, 0, 4 * HOUR, 0), (4, 1): (DAY, late, 4 * HOUR + 1, 1),
        (5, 1): (None, late, 86400, 0), (5, 2): (None, 0, HOUR, 0), (6, 1): (DAY, HOUR, 2 * HOUR, 0),
        (7, 1): (DAY, late, 86400, 0), (7, 2): (next_day, 0, HOUR, 0),
        (9, 1): (DAY, 12 * HOUR, None, 1), (10, 1): (DAY, None, HOUR, 1), (11, 1): (DAY, late, None, 1)}
    assert found[4, 1][4:] == none


def test_overnight_visits_are_shuffled_once(spark, small):
    plan = visit_overnight_split(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("hashpartitioning") == 1
