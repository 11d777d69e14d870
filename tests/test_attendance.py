"""Shared passes, retention and the visit forecast against plain versions on random rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

from tessera.operators.attendance import retention, shared_passes
from tessera.operators.forecast import forecast_error, forecast_visits

DAY = dt.date(2024, 5, 1)


def plain_shared_passes(visits):
    days = defaultdict(list)
    for code, day, gym, begin, end in set(visits):
        days[code, day].append((gym, begin, end))
    found = {}
    for (code, day), stays in sorted(days.items()):
        clashing = sum(any(g != h and max(b, c) < min(e, d) for h, c, d in stays) for g, b, e in stays)
        people = max(len({g for g, b, e in stays if b <= s < e}) for s in range(40))
        if clashing:
            old = found.get(code, (0, 0, day))
            found[code] = (old[0] + clashing, max(old[1], people), old[2])
    total = Counter(v[0] for v in set(visits))
    return {code: (total[code], *rest) for code, rest in found.items()}


def test_shared_passes(spark):
    rng = random.Random(1)
    visits = []
    for _ in range(900):
        begin = rng.randrange(35)
        visits.append((f"p{int(rng.random() ** 2 * 60)}", DAY + dt.timedelta(rng.randrange(4)), f"g{rng.randrange(4)}", begin, begin + rng.randrange(5)))
    visits += visits[:50]
    # Leaving as the other visit begins, staying no time, and overlapping in one gym are no clash.
    visits += [("x", DAY, "g1", 1, 5), ("x", DAY, "g2", 5, 9), ("x", DAY, "g2", 3, 3), ("x", DAY, "g1", 2, 4)]
    schema = "personal_code string, visit_date date, gym_code string, time_in int, time_out int"
    table = spark.createDataFrame(visits, schema)
    got = {r.personal_code: (r.visits, r.clashing_visits, r.people, r.first_clash) for r in shared_passes(table).collect()}
    assert got == plain_shared_passes(visits) and len(got) > 20 and "x" not in got
    assert shared_passes(spark.createDataFrame([], schema)).count() == 0


def test_retention(spark):
    facts = [(1, dt.date(2024, 1, 5)), (1, dt.date(2024, 1, 9)), (1, dt.date(2024, 4, 1)), (2, dt.date(2024, 1, 31)),
             (3, dt.date(2024, 3, 1)), (3, dt.date(2024, 4, 30))]
    schema = "member_id long, visit_date_key date"
    got = {(r.cohort.month, r.months_later): (r.members, r.share) for r in retention(spark.createDataFrame(facts, schema)).collect()}
    assert got == {(1, 0): (2, 1.0), (1, 1): (0, 0.0), (1, 2): (0, 0.0), (1, 3): (1, 0.5), (3, 0): (1, 1.0), (3, 1): (1, 1.0)}
    assert retention(spark.createDataFrame([], schema)).count() == 0


def test_forecast(spark):
    rng = random.Random(2)
    start, level = dt.date(2025, 12, 4), {"a": 40, "b": 8}
    rows = [(gym, day, n) for gym, mean in level.items() for i in range(400)
            for day in [start + dt.timedelta(27 - i)]
            for n in [sum(rng.random() < 0.1 for _ in range(mean * (20 if day.weekday() == 5 else 10)))] if n]
    daily = spark.createDataFrame(rows, "gym_code string, visit_date date, visits long")
    gyms = spark.createDataFrame([("a",), ("b",), ("never visited",)], "gym_code string")
    got = {(r.gym_code, r.visit_date): r.visits_expected for r in forecast_visits(daily, gyms, start, 28).collect()}
    assert len(got) == 3 * 28
    for (gym, day), expected in got.items():
        true = level.get(gym, 0) * (2 if day.weekday() == 5 else 1)
        assert abs(expected - true) <= 0.15 * true
    error = forecast_error(daily, gyms, start, 28).first()
    assert error.rmse < 0.9 * error.rmse_repeated
    nothing = forecast_visits(daily.limit(0), gyms, start, 28).collect()
    assert len(nothing) == 3 * 28 and not any(r.visits_expected for r in nothing)
