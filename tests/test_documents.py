"""Nested document queries and rewrites on the two hotels of the seed collection.

Their object ids and birthdays are stand-ins; no expected result depends on them.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tessera.operators import documents as D
from tessera.sources.tables import HOTEL_DOCS


def guest(name, reserved):
    return {"guest_name": name, "birthday": "1990-01-01", "made_reservation": reserved}


def booking(start, end, notes, guests):
    return {"start_date": start, "end_date": end, "notes": notes, "guests": guests}


HOTELS = [
    {"_id": {"$oid": "a" * 24}, "hotel_id": 1, "hotel_name": "Redisson", "rooms": [
        {"room_id": 1, "room_size": 30, "room_capacity": 1, "facilities": ["WiFi", "TV"],
         "bookings": [booking("2024-01-01", "2024-01-07", None, [guest("Lucas", "yes")])]},
        {"room_id": 2, "room_size": 50, "room_capacity": 3, "facilities": ["TV"], "bookings": []},
        {"room_id": 3, "room_size": 45, "room_capacity": 2, "facilities": ["Minibar", "WiFi"],
         "bookings": [booking("2024-05-01", "2024-05-05", "additional pillow", [guest("Enrika", "yes"), guest("Lucas", "no")])]},
    ]},
    {"_id": {"$oid": "b" * 24}, "hotel_id": 2, "hotel_name": "Park Inn", "rooms": [
        {"room_id": 4, "room_size": 70, "room_capacity": 4, "facilities": ["TV", "WiFi", "Minibar"],
         "bookings": [booking("2024-02-20", "2024-02-29", "with a cat",
                              [guest("Hamilton", "yes"), guest("Gery", "no"), guest("Enrika", "no"), guest("Alisa", "no")])]},
        {"room_id": 5, "room_size": 40, "room_capacity": 1, "facilities": ["TV"], "bookings": []},
    ]},
]


@pytest.fixture(scope="module")
def lines(spark):
    at = dt.datetime(2024, 6, 1)
    rows = [(i + 1, json.dumps(h), at) for i, h in enumerate(HOTELS)]
    # A truncated export line, made up for the test; it must be quarantined.
    rows.append((3, json.dumps(HOTELS[0])[:40], at))
    return spark.createDataFrame(rows, HOTEL_DOCS)


@pytest.fixture(scope="module")
def docs(lines):
    parsed, _ = D.parse_lines(lines)
    return D.latest_per_oid(parsed)


def test_only_whole_objects_are_documents(spark):
    # Lines made up for the test; the first five are objects, whatever their fields hold.
    bodies = ['{"hotel_id": 1}', ' {"hotel_id": 1} ', '{"hotel_id": "one", "hotel_name": "Inn"}', '{"rooms": 5, "hotel_id": 1}', "{}",
              '{"hotel_id": 1} x', '{"hotel_id": 1}, {}', "{'hotel_id': 1}", '[{"hotel_id": 1}]', "null", "5", "", " ", None, '{"hotel_id": 1']
    docs, quarantine = D.parse_lines(spark.createDataFrame([(i, b, dt.datetime(2024, 6, 1)) for i, b in enumerate(bodies)], HOTEL_DOCS))
    assert sorted((r.line_no, r.hotel_id, r.hotel_name) for r in docs.collect()) == [
        (0, 1, None), (1, 1, None), (2, None, "Inn"), (3, 1, None), (4, None, None)]
    assert sorted(r.line_no for r in quarantine.collect()) == list(range(5, len(bodies)))


def test_parse_quarantines_bad_lines(lines):
    parsed, quarantine = D.parse_lines(lines)
    assert parsed.count() == 2
    assert [r.line_no for r in quarantine.collect()] == [3]
    flat = D.flatten(parsed).collect()
    # Rooms without bookings give one row with NULL booking position.
    assert sum(1 for r in flat if r.booking_pos is None) == 2
    assert len(flat) == 1 + 1 + 2 + 4 + 1


def test_find_and_projection(docs):
    assert [r.hotel_name for r in docs.where(D.has_reserving_guest("Lucas")).collect()] == ["Redisson"]
    proj = D.project_rooms(docs.where(D.has_reserving_guest("Lucas"))).first()
    assert [r.room_id for r in proj.rooms] == [1, 2, 3]


def test_pull_removes_whole_bookings_of_the_reserving_guest(docs):
    pulled = D.pull_bookings_of_reserver(docs, "Enrika")
    out = {r.hotel_id: r for r in pulled.collect()}
    assert out[1].rooms[2].bookings == []
    assert len(out[1].rooms) == 3 and out[1].rooms[1].bookings == []
    # At Park Inn, Enrika only comes along.
    assert len(out[2].rooms[0].bookings) == 1
    assert sorted(map(str, D.pull_bookings_of_reserver(pulled, "Enrika").collect())) == sorted(map(str, pulled.collect()))


def test_note_for_reserver_only(docs):
    out = {r.hotel_id: r for r in D.append_note_for_reserver(docs, "Lucas").collect()}
    assert out[1].rooms[0].bookings[0].notes == "; Arrives after 10pm"
    assert out[1].rooms[2].bookings[0].notes == "additional pillow"


def test_facility_rename_in_one_hotel(docs):
    out = {r.hotel_id: r for r in D.rename_facility(docs, F.col("hotel_name") == "Redisson").collect()}
    assert out[1].rooms[0].facilities == ["WiFi", "Flat-screen TV"]
    assert out[1].rooms[1].facilities == ["Flat-screen TV"]
    assert out[2].rooms[0].facilities == ["TV", "WiFi", "Minibar"]


def test_first_match_changes_one_document(docs):
    chosen = D.first_match(docs, D.has_facility("TV"))
    out = {r.hotel_id: r for r in D.rename_facility(docs, chosen).collect()}
    assert out[1].rooms[1].facilities == ["Flat-screen TV"]
    assert out[2].rooms[1].facilities == ["TV"]


def test_booking_counts_before_and_after_pull(docs):
    assert {r.hotel_name: r.total_bookings for r in D.booking_count(docs).collect()} == {"Redisson": 2, "Park Inn": 1}
    pulled = D.pull_bookings_of_reserver(docs, "Enrika")
    assert {r.hotel_name: r.total_bookings for r in D.booking_count(pulled).collect()} == {"Redisson": 1, "Park Inn": 1}


def test_null_and_empty_arrays(spark):
    at = dt.datetime(2024, 6, 1)
    bodies = [{"_id": {"$oid": "c" * 24}, "hotel_id": 3, "hotel_name": "Empty", "rooms": None},
              {"_id": {"$oid": "d" * 24}, "hotel_id": 4, "hotel_name": "Bare",
               "rooms": [{"room_id": 1, "facilities": None, "bookings": None}]}]
    parsed, _ = D.parse_lines(spark.createDataFrame([(i, json.dumps(b), at) for i, b in enumerate(bodies)], HOTEL_DOCS))
    assert {r.hotel_id: r.total_bookings for r in D.booking_count(parsed).collect()} == {3: 0, 4: 0}
    pulled = {r.hotel_id: r for r in D.pull_bookings_of_reserver(parsed, "X").collect()}
    assert pulled[3].rooms is None and pulled[4].rooms[0].bookings is None
    assert len(D.flatten(parsed).collect()) == 2


def test_upsert_latest_export_wins_in_any_order(spark):
    body = lambda name: json.dumps({"_id": {"$oid": "e" * 24}, "hotel_id": 9, "hotel_name": name, "rooms": []})
    rows = [(1, body("old"), dt.datetime(2024, 1, 1)), (2, body("new"), dt.datetime(2024, 2, 1)),
            (3, body("tie-small"), dt.datetime(2024, 3, 1)), (4, body("tie-large"), dt.datetime(2024, 3, 1))]
    parsed, _ = D.parse_lines(spark.createDataFrame(rows, HOTEL_DOCS))
    once = D.latest_per_oid(parsed).first()
    assert (once.hotel_name, once.line_no) == ("tie-large", 4)
    again = D.upsert(D.latest_per_oid(parsed.where(F.col("line_no") > 2)), parsed.where(F.col("line_no") <= 2)).first()
    assert (again.hotel_name, again.line_no) == ("tie-large", 4)


def test_stays_nights_and_overlaps(spark):
    at = dt.datetime(2024, 6, 1)
    h = {"_id": {"$oid": "f" * 24}, "hotel_id": 5, "hotel_name": "Busy", "rooms": [{"room_id": 1, "facilities": [], "bookings": [
        booking("2024-01-30", "2024-02-02", None, [guest("A", "yes")]),
        booking("2024-02-01", "2024-02-03", None, [guest("B", "yes"), guest("C", "yes")]),
        booking("2024-02-03", "2024-02-03", None, []),
        booking("05/02/2024", "2024-02-09", None, [guest("D", "no")]),
        booking("2024-01-30", "2024-02-02", None, None),
    ]}]}
    parsed, _ = D.parse_lines(spark.createDataFrame([(1, json.dumps(h), at)], HOTEL_DOCS))
    nights = {(r.year, r.month): r.nights for r in D.booked_nights_by_month(parsed).collect()}
    assert nights == {(2024, 1): 4, (2024, 2): 4}
    pairs = {(r.booking_a, r.booking_b) for r in D.overlapping_bookings(parsed).collect()}
    assert pairs == {(1, 2), (1, 5), (2, 5)}
    rules = {(r.booking_pos, r.rule) for r in D.booking_rule_breaks(parsed).collect()}
    assert rules == {(2, "many_reservers"), (3, "no_guests"), (4, "bad_date"), (4, "no_reserver"), (5, "no_guests")}


def test_only_one_whole_json_object_per_line_is_accepted(spark):
    # Lines made up for the test.
    bodies = ['{"_id": {"$oid": "x"}, "hotel_id": "seven", "hotel_name": "Text id"}', '{"hotel_name": "Bare"} ', "{'hotel_name': 'single quotes'}",
              '{"hotel_name": "Tail"} more', '{"hotel_name": "A"}, {"hotel_name": "B"}', '["hotel_name"]', "7", "", '{"hotel_name": "Cut"']
    lines = spark.createDataFrame([(i, b, dt.datetime(2024, 1, 1)) for i, b in enumerate(bodies)], HOTEL_DOCS)
    parsed, quarantine = D.parse_lines(lines)
    assert [(r.line_no, r.oid, r.hotel_id, r.hotel_name) for r in parsed.orderBy("line_no").collect()] == [
        (0, "x", None, "Text id"), (1, None, None, "Bare")]
    assert sorted(r.line_no for r in quarantine.collect()) == list(range(2, 9))
