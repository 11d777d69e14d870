"""Reports with hand-worked results on small rows, and the sales report against SQL."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from oracle import diff, duck
from tessera.operators import documents, movelog
from tessera.operators.warehouse import peak_occupancy
from tessera.plans import hotels, orders
from tessera.sources.tables import HOTEL_DOCS, MOVE_ATTEMPTS


def test_sales_report_equals_sql(spark, medium):
    _, n, unlike = diff(orders.order_star_load(spark, medium), duck(medium), orders.SALES_BY_MONTH_REGION_SEGMENT_SQL)
    assert n > 100 and not unlike


def test_peak_occupancy(spark):
    day = dt.date(2024, 5, 1)
    visits = [("a", "p1", 10, 20), ("a", "p1", 10, 20), ("a", "p2", 20, 30), ("a", "p3", 15, 25), ("a", "p4", 12, 14), ("b", "p1", 5, 5)]
    table = spark.createDataFrame([(g, day, p, i, o) for g, p, i, o in visits],
                                  "gym_code string, visit_date date, personal_code string, time_in int, time_out int")
    got = {r.gym_code: (r.visits, r.peak, r.peak_at) for r in peak_occupancy(table).collect()}
    assert got == {"a": (4, 2, 12), "b": (1, 0, None)}


@pytest.fixture
def collection(spark):
    # Bookings made up for the test.
    def booking(start, end, *names):
        return {"start_date": start, "end_date": end, "guests": [{"guest_name": n, "made_reservation": "yes"} for n in names]}

    hotels_ = [("x", "Inn", [[booking("2024-03-01", "2024-03-04", "Ann", "Ann", "Bob"), booking("2024-01-05", "2024-01-05", "Ann")]]),
               ("y", "Lodge", [[booking("2024-02-01", "2024-01-01", "Ann"), booking("01/02/2024", "2024-02-03", "Bob")], [booking("2024-01-05", "2024-01-07", "Ann", None)]])]
    lines = [(i, json.dumps({"_id": {"$oid": o}, "hotel_name": n, "rooms": [{"bookings": b} for b in rooms]}), dt.datetime(2024, 6, 1))
             for i, (o, n, rooms) in enumerate(hotels_)]
    return documents.latest_per_oid(documents.parse_lines(spark.createDataFrame(lines, HOTEL_DOCS))[0])


def test_guest_stays_and_top_guests(collection):
    stays = sorted((r.guest_name, r.stay_no, r.hotel_name, r.room_pos, r.booking_pos, r.nights) for r in documents.guest_stays(collection).collect())
    assert stays == [("Ann", 1, "Inn", 1, 2, 0), ("Ann", 2, "Lodge", 2, 1, 2), ("Ann", 3, "Inn", 1, 1, 3), ("Bob", 1, "Inn", 1, 1, 3)]
    top = [(r["rank"], r.guest_name) for r in documents.top_guest_names(collection).orderBy("rank").collect()]
    assert top == [(1, "Ann"), (2, "Bob")]


def test_guests_per_month(spark, small):
    names = {}
    for r in hotels.hotel_docs_rewrite(spark, small, pull_guest="nobody").collect():
        try:
            start = dt.date.fromisoformat(r.start_date or "")
        except ValueError:
            continue
        if r.guest_name is not None:
            names.setdefault((start.year, start.month), set()).add(r.guest_name)
    got = {(r.year, r.month): r.guests_est for r in hotels.guests_per_month_approx(spark, small).collect()}
    assert got.keys() == names.keys() and all(abs(got[k] - len(v)) <= 0.05 * len(v) * (len(v) >= 100) for k, v in names.items())


def attempts(spark, game, moves, seconds):
    at = dt.datetime(2024, 1, 1)
    return [(game, i, int(m[0]), int(m[1]), m[2], at + dt.timedelta(seconds=i * seconds)) for i, m in enumerate(moves.split())]


def test_automated_games_and_position_stats(spark):
    won, stuck = "11x 21o 12x 22o 13x 33o", " ".join(["22x", *["22o"] * 24])
    rows = attempts(spark, 1, won, 3) + attempts(spark, 2, won, 60) + attempts(spark, 3, stuck, 60) + attempts(spark, 4, stuck, 1)
    log = spark.createDataFrame(rows + rows[:3], MOVE_ATTEMPTS)
    verdicts, moves = movelog.audit(log)
    found = {r.game_id: (r.attempts, r.rejected_share, r.seconds_per_attempt, r.reason) for r in movelog.automated_games(log, verdicts).collect()}
    assert found == {1: (6, 0.0, 3.0, "rate"), 3: (25, 0.96, 60.0, "rejections"), 4: (25, 0.96, 1.0, "both")}
    stats = {(r.board, r.cell): (r.games, r.x_wins, r.o_wins, r.draws) for r in movelog.position_stats(moves).collect()}
    assert stats == {(".........", 1): (2, 2, 0, 0), ("X........", 4): (2, 2, 0, 0), ("X..O.....", 2): (2, 2, 0, 0),
                     ("XX.O.....", 5): (2, 2, 0, 0), ("XX.OO....", 3): (2, 2, 0, 0), (".........", 5): (2, 0, 0, 0)}


def test_column_profile_reads_columns_apart(spark):
    from tessera.operators.profile import column_profile
    df = spark.createDataFrame([(1, "a"), (1, None), (2, None)], "n int, s string")
    profile = column_profile(df)
    assert sorted(map(tuple, profile.collect())) == [("n", 0, 2), ("s", 2, 1)]
    # No task holds the values of all columns at once.
    assert "Generate" not in profile._jdf.queryExecution().optimizedPlan().toString()
