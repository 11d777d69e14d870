"""The booking star schema: where bookings go, lasting keys and repeated loads."""

from __future__ import annotations

import datetime as dt
import json

from tessera.operators import documents as docs_ops
from tessera.operators.common import checkpointed
from tessera.plans.booking_warehouse import BookingWarehouse
from tessera.plans.hotels import booking_validation, collection
from tessera.sources.tables import HOTEL_DOCS

AT = dt.datetime(2026, 1, 1)


def booking(start, end, *guests):
    return {"start_date": start, "end_date": end, "notes": None,
            "guests": [{"guest_name": n, "birthday": b, "made_reservation": r} for n, b, r in guests]}


def hotel(line_no, oid, name, *rooms):
    body = {"_id": {"$oid": oid}, "hotel_id": 1, "hotel_name": name,
            "rooms": [{"room_id": i, "room_size": 20, "room_capacity": 2, "facilities": [], "bookings": b} for i, b in enumerate(rooms)]}
    return (line_no, json.dumps(body), AT + dt.timedelta(days=line_no))


# Guests made up for this test; a NULL birthday is a person of its own.
ANN, ANN_TOO, BO = ("Ann", "1990-01-01", "yes"), ("Ann", None, "yes"), ("Bo", None, "no")
FIRST = [
    hotel(1, "h1", "Old name", [booking("2025-01-30", "2025-02-02", ANN, BO, BO), booking("2025-03-01", "2025-03-01", ANN_TOO)], []),
    hotel(2, "h2", "Other", [booking("2025-01-05", "2025-01-01", ANN), booking("2025-01-05", "2025-01-06", ANN, ANN_TOO)]),
]


def loaded(spark, folder, lines):
    parsed, _ = docs_ops.parse_lines(spark.createDataFrame(lines, HOTEL_DOCS))
    store = BookingWarehouse(spark, folder)
    return store, store.load(docs_ops.latest_per_oid(parsed))


def rows(df):
    return sorted((tuple(map(str, r)) for r in df.collect()))


def test_hand_worked_load(spark, tmp_tables):
    store, taken = loaded(spark, tmp_tables, FIRST)
    assert taken == 2
    guests = {(r.guest_name, r.birthday): r.guest_key for r in store.dimension("guests").collect()}
    assert set(guests) == {("Ann", "1990-01-01"), ("Ann", None), ("Bo", None)} and len(set(guests.values())) == 3
    found = {(r.oid, r.room_pos, r.booking_pos): tuple(r[3:]) for r in store.destinations().collect()}
    held = ("quarantine", None, None, None, None, None)
    assert found == {
        ("h1", 1, 1): ("fact", dt.date(2025, 1, 30), dt.date(2025, 2, 2), 3, 3, guests["Ann", "1990-01-01"]),
        ("h1", 1, 2): ("fact", dt.date(2025, 3, 1), dt.date(2025, 3, 1), 0, 1, guests["Ann", None]),
        ("h2", 1, 1): held, ("h2", 1, 2): held}
    assert {(r.booking_pos, *r.rules) for r in store.current("quarantine").collect()} == {(1, "ends_before_start"), (2, "many_reservers")}
    assert {(r.booking_pos, r.guest_key, r.entries) for r in store.current("stays").collect()} == {
        (1, guests["Ann", "1990-01-01"], 1), (1, guests["Bo", None], 2), (2, guests["Ann", None], 1)}
    assert store.dimension("rooms").count() == 3


def test_keys_last_and_new_versions_replace_old_ones(spark, tmp_tables):
    store, _ = loaded(spark, tmp_tables, FIRST)
    before = {name: rows(store.dimension(name)) for name in ("hotels", "rooms", "guests")}
    facts = rows(store.current("bookings"))
    assert loaded(spark, tmp_tables, FIRST)[1] == 0
    assert store.loads() == [1] and rows(store.current("bookings")) == facts

    newer = hotel(3, "h1", "New name", [booking("2025-01-30", "2025-02-02", ("Cy", None, "yes"), BO)], [])
    assert loaded(spark, tmp_tables, [*FIRST, newer])[1] == 1
    hotels = {r.oid: (str(r.hotel_key), r.hotel_name) for r in store.dimension("hotels").collect()}
    assert hotels["h1"][1] == "New name" and hotels["h1"][0] in {r[0] for r in before["hotels"]} and len(hotels) == 2
    assert rows(store.dimension("rooms")) == before["rooms"]
    assert set(before["guests"]) < set(rows(store.dimension("guests"))) and store.dimension("guests").count() == 4
    assert [(r.oid, r.room_pos, r.booking_pos) for r in store.current("bookings").collect()] == [("h1", 1, 1)]


def test_stopped_load_is_overwritten(spark, tmp_tables):
    store, _ = loaded(spark, tmp_tables, FIRST[:1])
    # What a load that stopped half-way leaves behind: members and facts, but no documents.
    for name in ("guests", "bookings"):
        store._store(checkpointed(store.table(name).drop("load_no")), name, 2)
    assert store.dimension("guests").count() == 3
    assert loaded(spark, tmp_tables, FIRST)[1] == 1
    assert store.loads() == [1, 2] and store.current("bookings").count() == 2


def test_stored_collection(spark, small, tmp_tables):
    docs = collection(spark, small)
    store = BookingWarehouse(spark, tmp_tables)
    store.load(docs)
    broken = {tuple(r)[:3] for r in booking_validation(spark, small).collect()}
    found = store.destinations().collect()
    assert len(found) == docs_ops.bookings(docs).count()
    assert {(r.oid, r.room_pos, r.booking_pos) for r in found if r.destination == "quarantine"} == broken
    assert all((r.reserver_key is None) == (r.destination == "quarantine") for r in found)
    assert store.load(docs) == 0
