"""Edge cases of single cleansing steps that the seed rows do not reach."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tessera.functions.visits import day_part, minutes_between, swap_first_two_tokens
from tessera.operators.staging import merge_split_records
from tessera.sources.tables import STAGING_VISITS

DAY = dt.date(2025, 4, 4)


def rows(spark, times, split=True, code="P1", name="A B"):
    data = [(i + 1, 1, dt.datetime(2025, 4, 4), DAY, "G", code, name, a, b, 0) for i, (a, b) in enumerate(times)]
    return spark.createDataFrame(data, STAGING_VISITS).withColumn("_split", F.lit(split))


def merged_times(spark, times, **kw):
    out = merge_split_records(rows(spark, times, **kw)).orderBy("v_id").collect()
    return [(r.time_in, r.time_out) for r in out]


def test_two_visits_in_one_day(spark):
    assert merged_times(spark, [(10, None), (None, 20), (30, None), (None, 40)]) == [(10, 20), (10, 20), (30, 40), (30, 40)]


def test_inverted_donor_fills_nothing(spark):
    assert merged_times(spark, [(50, None), (None, 40)]) == [(50, None), (None, 40)]


def test_equal_times_and_both_missing(spark):
    assert merged_times(spark, [(10, None), (None, 10), (None, None)]) == [(10, 10), (10, 10), (None, None)]


def test_shared_check_out(spark):
    assert merged_times(spark, [(10, None), (15, None), (None, 20)]) == [(10, 20), (15, 20), (15, 20)]


def test_not_split_or_null_key_is_untouched(spark):
    assert merged_times(spark, [(10, None), (None, 20)], split=False) == [(10, None), (None, 20)]
    assert merged_times(spark, [(10, None), (None, 20)], code=None) == [(10, None), (None, 20)]


def test_minutes_round_half_up_and_day_part_bounds(spark):
    df = spark.createDataFrame([(0, 150), (0, 89), (0, 90)], "a int, b int")
    assert [r[0] for r in df.select(minutes_between("a", "b")).collect()] == [3, 1, 2]
    times = [36000, 36030, 36060, 61200, 61201]
    parts = spark.createDataFrame([(t,) for t in times], "t int").select(day_part("t")).collect()
    assert [r[0] for r in parts] == ["Morning", "Evening", "Day", "Day", "Evening"]


def test_name_swap_drops_extra_tokens(spark):
    df = spark.createDataFrame([("a  b",), ("a b c",), ("solo",)], "n string")
    assert [r[0] for r in df.select(swap_first_two_tokens("n")).collect()] == [" a", "b a", " solo"]
