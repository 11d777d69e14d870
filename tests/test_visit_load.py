"""The batch-by-batch visit load on a small hand-traced seed, plus restart and rerun behaviour."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import write_tables
from tessera.plans import visits
from tessera.plans.gym_load import VisitLoad, stop_at
from tessera.session import new_run_dir
from tessera.sources.tables import CALENDAR_DAYS, GYMS, MEMBERS, STAGING_VISITS, VISIT_FACTS

D = dt.date


def t(hhmm: str | None) -> int | None:
    if hhmm is None:
        return None
    h, m = hhmm.split(":")
    return int(h) * 3600 + int(m) * 60


def ts(batch: int, v: int) -> dt.datetime:
    return dt.datetime(2025, 4, batch * 10, 0, 0, v)


# Two gyms (Gym_2 delivers split check-in/check-out rows), six members and
# sixteen staging rows over two batches.  Each row's expected fate is noted.
SEED = [
    (1, 1, "2025-04-01", "Gym_1", "P1", "L1 F1", "15:00", "13:00"),  # held: inverted times
    (2, 1, "2025-04-03", "Gym_1", "P1", "L1 F1", "16:00", "17:00"),  # fact 60 Day
    (3, 1, "2025-04-03", "Gym_1", "P1", "L1 F1", "16:00", "17:00"),  # copy of 2
    (4, 1, "2025-04-04", "Gym_1", "P2", "L2 F2", "16:20", "18:10"),  # fact 110 Day
    (5, 1, "2025-04-04", "Gym_1", "P3", "L3 F3", "19:45", None),     # held; not a split gym
    (6, 1, "2025-04-04", "Gym_1", "P4", "L4 F4", "16:00", "15:00"),  # held: inverted times
    (7, 1, "2025-04-02", "Gym_1", "P3", "L1 F1", "8:20", "9:30"),    # held: wrong name, carries 70 Morning
    (8, 1, "2025-04-03", "Gym_2", "P5", "F5 L5", "7:20", None),      # fact 60 Morning
    (9, 1, "2025-04-03", "Gym_2", "P5", "F5 L5", None, "8:20"),      # filled, copy of 8
    (10, 1, "2025-04-04", "Gym_2", "P6", "F6 L6", "18:30", None),    # fact 80 Evening
    (11, 1, "2025-04-04", "Gym_2", "P6", "F6 L6", None, "19:50"),    # filled, copy of 10
    (12, 1, "2025-04-04", "Gym_2", "P5", "F5 L5", "9:30", None),     # held, then fact 70 Morning in batch 2
    (13, 1, "2025-04-01", "Gym_1", "P1", None, "7:00", "8:00"),      # name filled, fact 60 Morning
    (14, 2, "2025-04-04", "Gym_1", "P3", "L3 F3", "19:45", "21:15"), # fact 90 Evening
    (15, 2, "2025-04-04", "Gym_2", "P5", "F5 L5", None, "10:40"),    # filled, copy of 12
    (16, 2, "2025-04-05", "Gym_1", "P1", "L1 F1", "16:00", "17:00"), # fact 60 Day
]


def seed_tables(spark, folder: str) -> str:
    gyms = [(1, "Gym_1", "single_row", "A", D(2020, 1, 1)), (2, "Gym_2", "split_rows", "B", D(2020, 1, 1))]
    members = [(n, f"P{n}", f"L{n}", f"F{n}", "Gym_1", D(2020, 1, 1)) for n in range(1, 7)]
    staging = [(v, b, ts(b, v), dt.date.fromisoformat(d), g, p, name, t(i), t(o), None)
               for v, b, d, g, p, name, i, o in SEED]
    return write_tables(spark, folder, {
        "gyms": (gyms, GYMS), "members": (members, MEMBERS), "staging_visits": (staging, STAGING_VISITS),
        "calendar_days": ([], CALENDAR_DAYS), "visit_facts": ([], VISIT_FACTS)})


YEAR_2025 = (D(2025, 1, 1), D(2025, 12, 31))


def outcomes(df) -> dict[int, tuple]:
    return {r.v_id: (r.destination, r.left_batch, r.visit_duration, r.day_part, r.times_processed_automatically)
            for r in df.collect()}


@pytest.fixture(scope="module")
def seeded(spark, tmp_path_factory):
    return seed_tables(spark, str(tmp_path_factory.mktemp("seed")))


def test_first_batch(spark, seeded):
    out = outcomes(VisitLoad(spark, seeded, new_run_dir(spark, "t"), calendar_range=YEAR_2025).run([1]))
    facts = {v for v, o in out.items() if o[0] == "fact"}
    assert facts == {2, 4, 8, 10, 13}
    assert {v for v, o in out.items() if o[0] == "duplicate"} == {3, 9, 11}
    held = {v: o for v, o in out.items() if o[0] == "quarantine"}
    assert set(held) == {1, 5, 6, 7, 12}
    assert all(o[4] == 1 for o in held.values())
    assert out[7][2:4] == (70, "Morning")
    assert out[2][2:4] == (60, "Day") and out[4][2:4] == (110, "Day")
    assert out[8][2:4] == (60, "Morning") and out[10][2:4] == (80, "Evening") and out[13][2:4] == (60, "Morning")


def test_two_batches(spark, seeded):
    load = VisitLoad(spark, seeded, new_run_dir(spark, "t"), calendar_range=YEAR_2025)
    out = outcomes(load.run([1, 2]))
    assert len(out) == 16
    assert {v for v, o in out.items() if o[0] == "fact" and o[1] == 2} == {12, 14, 16}
    assert out[12][2:5] == (70, "Morning", 1)
    assert out[14][2:4] == (90, "Evening") and out[16][2:4] == (60, "Day")
    assert out[15][0] == "duplicate"
    held = {v: o for v, o in out.items() if o[0] == "quarantine"}
    assert set(held) == {1, 5, 6, 7}
    assert all(o[1] == 2 and o[4] == 2 for o in held.values())
    facts = load.new_facts().collect()
    assert len(facts) == 8
    assert sorted(r.visit_id for r in facts) == list(range(1, 9))
    # Within a batch, keys increase with arrival; a later batch's keys follow.
    for b in (1, 2):
        rows = sorted((r for r in facts if r.batch_no == b), key=lambda r: r.v_id)
        assert [r.visit_id for r in rows] == sorted(r.visit_id for r in rows)
    assert max(r.visit_id for r in facts if r.batch_no == 1) < min(r.visit_id for r in facts if r.batch_no == 2)


def test_rerun_adds_no_facts(spark, seeded):
    state = new_run_dir(spark, "t")
    first = outcomes(VisitLoad(spark, seeded, state, calendar_range=YEAR_2025).run([1, 2]))
    again = VisitLoad(spark, seeded, state, calendar_range=YEAR_2025)
    assert outcomes(again.run([1, 2])) == first
    assert again.fact_table().where(F.col("v_id").isNotNull()).count() == 8


@pytest.fixture(scope="module")
def uninterrupted(spark, seeded):
    return outcomes(VisitLoad(spark, seeded, new_run_dir(spark, "t"), calendar_range=YEAR_2025).run([1, 2]))


# A stop before a batch starts, after its working set is written, after its
# facts are written but before its marker, and after its marker.
@pytest.mark.parametrize("stage,batch", [("start", 1), ("work", 2), ("facts", 2), ("committed", 1)])
def test_restart_reaches_uninterrupted_result(spark, seeded, uninterrupted, stage, batch):
    expected = uninterrupted
    state = new_run_dir(spark, "t")
    first = VisitLoad(spark, seeded, state, calendar_range=YEAR_2025, hook=stop_at(stage, batch))
    with pytest.raises(RuntimeError):
        first.run([1, 2])
    resumed = VisitLoad(spark, seeded, state, calendar_range=YEAR_2025)
    assert outcomes(resumed.run([1, 2])) == expected
    facts = resumed.fact_table().where(F.col("v_id").isNotNull()).collect()
    assert len(facts) == 8 and len({r.visit_id for r in facts}) == 8


def test_members_that_share_a_code_repeat_no_visit(spark, tmp_path):
    folder = seed_tables(spark, str(tmp_path))
    twice = [(n, "P1", f"L{n}", f"F{n}", "Gym_1", D(2020, 1, 1)) for n in (8, 9)]
    members = spark.read.parquet(f"{folder}/members.parquet").union(spark.createDataFrame(twice, MEMBERS)).collect()
    staging = spark.read.parquet(f"{folder}/staging_visits.parquet").fillna(0, "require_manual_processing").collect()
    write_tables(spark, folder, {"members": (members, MEMBERS), "staging_visits": (staging, STAGING_VISITS)})
    for job in (visits.member_identity_flag, visits.visitor_name_fill, visits.visit_dimension_resolve, visits.quarantine_retain):
        found = [r.v_id for r in job(spark, folder).collect()]
        assert found and len(found) == len(set(found)), job
    flags = {r.v_id: r.require_manual_processing for r in visits.member_identity_flag(spark, folder).collect()}
    assert flags[1] == 0 and flags[7] == 1
    names = {r.v_id: r.visitor_name for r in visits.visitor_name_fill(spark, folder).collect()}
    assert names[13] == "L1 F1"
    out = VisitLoad(spark, folder, new_run_dir(spark, "t"), calendar_range=YEAR_2025).run()
    assert sorted(r.v_id for r in out.collect()) == list(range(1, 17))


def test_appending_facts_twice_adds_nothing(spark, small):
    place = new_run_dir(spark, "t")
    first = visits.fact_append_new(spark, small, appended=place)
    count, stored = first.count(), spark.read.parquet(f"{small}/visit_facts.parquet").count()
    assert count > stored
    assert visits.fact_append_new(spark, small, appended=place).count() == count == first.select("visit_id").distinct().count()


def test_reasons_of_held_rows(spark, seeded):
    reasons = {r.reason: r.rows for r in visits.quarantine_reason_summary(spark, seeded).collect()}
    # Rows 1, 5, 6 and 7 stay held.
    assert reasons == {"missing_time": 1, "inverted_time": 2, "identity_mismatch": 1, "unknown_gym": 0, "unknown_date": 0, "other": 0}


def test_held_rows_are_read_again_only_with_new_rows_of_their_day(spark, seeded):
    state = new_run_dir(spark, "t")
    load = VisitLoad(spark, seeded, state, calendar_range=YEAR_2025)
    load.run([1, 2])
    # Of the held rows 1, 5, 6, 7 and 12 only 5 and 12 share a member's day with a row of the second batch.
    assert {r.v_id for r in spark.read.parquet(f"{state}/work/batch_no=2").collect()} == {5, 12, 14, 15, 16}
    assert {r.v_id: r.times_processed_automatically for r in load.quarantine(2).collect()} == {1: 2, 5: 2, 6: 2, 7: 2}


def test_only_days_that_recur_are_classified_in_their_batch(spark, seeded):
    state = new_run_dir(spark, "t")
    VisitLoad(spark, seeded, state, calendar_range=YEAR_2025).run([1, 2])
    recurring = spark.read.parquet(f"{state}/work").where("recurs").select("left_batch", "v_id").collect()
    # P3 and P5 have rows of April 4th in both batches; all others were classified together before.
    assert sorted(map(tuple, recurring)) == [(1, 5), (1, 12), (2, 5), (2, 12), (2, 14), (2, 15)]


def test_only_recurring_rows_are_stored_again(spark, seeded):
    state = new_run_dir(spark, "t")
    load = VisitLoad(spark, seeded, state, calendar_range=YEAR_2025)
    load.run([1, 2])
    copied = spark.read.option("recursiveFileLookup", "true").parquet(f"{state}/feed").select("v_id").distinct().collect()
    assert {r.v_id for r in copied} == {5, 12, 14, 15}
    assert load.loaded_rows([1, 2]).count() == 8


def test_turns_follow_the_batches_of_a_day_and_not_all_batches(spark, tmp_path):
    """A check-in of batch 1 is completed in batch 4; the flag of row 21 is cleared after batch 2; row 24 has no code and copies row 20."""
    folder = seed_tables(spark, str(tmp_path))
    row = lambda v, b, day, gym, code, name, i, o, flag=None: (v, b, dt.datetime(2025, 5, b), D(2025, 4, day), gym, code, name, t(i), t(o), flag)
    staging = [
        row(20, 1, 1, "Gym_1", None, "L1 F1", "7:00", "8:00"), row(22, 1, 2, "Gym_2", "P2", "F2 L2", "7:00", None),
        row(21, 2, 3, "Gym_1", "P3", "L3 F3", "7:00", "8:00", 1), row(25, 3, 5, "Gym_1", "P4", "L4 F4", "7:00", "8:00"),
        row(23, 4, 2, "Gym_2", "P2", "F2 L2", None, "9:00"), row(26, 4, 5, "Gym_1", "P4", "L4 F4", "7:00", "8:00"),
        row(24, 5, 1, "Gym_1", None, "L1 F1", "7:00", "8:00")]
    write_tables(spark, folder, {"staging_visits": (staging, STAGING_VISITS)})
    state = new_run_dir(spark, "t")
    out = outcomes(VisitLoad(spark, folder, state, calendar_range=YEAR_2025).run())
    assert out == {
        20: ("quarantine", 5, 60, "Morning", 5), 21: ("fact", 3, 60, "Morning", 1), 22: ("fact", 4, 120, "Morning", 3),
        23: ("duplicate", 4, None, None, None), 24: ("duplicate", 5, None, None, None), 25: ("fact", 3, 60, "Morning", None),
        26: ("already_loaded", 4, 60, "Morning", None)}
    # No day has rows for more than two of the five batches.
    assert {r.turn for r in spark.read.option("recursiveFileLookup", "true").parquet(f"{state}/feed").select(F.regexp_extract(F.input_file_name(), "turn=(.)", 1).alias("turn")).distinct().collect()} == {"0", "1", "2"}
