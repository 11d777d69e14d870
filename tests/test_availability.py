"""Free periods and moved double bookings against sets of nights, on random hotels made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from tessera.operators import availability as A
from tessera.operators.documents import COLLECTION

FIRST, END = dt.date(2024, 1, 1), dt.date(2024, 3, 1)


def nights(booking):
    try:
        start, end = (dt.date.fromisoformat(booking[k]) for k in ("start_date", "end_date"))
    except (TypeError, ValueError):
        return set()
    return {start + dt.timedelta(i) for i in range((end - start).days)}


@pytest.fixture(scope="module")
def hotels():
    rng = random.Random(3)

    def booking(n):
        start = dt.date(2023, 12, 20) + dt.timedelta(rng.randrange(80))
        end = start + dt.timedelta(rng.choice([-1, 0, 1, 2, 3, 9]))
        return {"start_date": rng.choice([str(start)] * 9 + [None]), "end_date": str(end), "notes": str(n),
                "guests": rng.choice([None, [], [{"guest_name": "Ann"}], [{"guest_name": "Ann"}, None]])}

    def room():
        bookings = rng.choice([None, [], *[[booking(n) for n in range(rng.randrange(1, 12))] for _ in range(4)]])
        return {"room_capacity": rng.choice([None, 1, 2, 3]), "bookings": bookings}

    made = {f"h{i}": [room() for _ in range(rng.randrange(5))] for i in range(40)}
    return made | {"none": None}


@pytest.fixture(scope="module")
def docs(spark, hotels):
    return spark.createDataFrame([{"oid": oid, "rooms": rooms} for oid, rooms in hotels.items()], COLLECTION)


def test_free_periods(docs, hotels):
    got = sorted((r.oid, r.room_pos, r.free_from, r.free_to) for r in A.free_periods(docs, FIRST, END).collect())
    want = []
    for oid, rooms in hotels.items():
        for pos, room in enumerate(rooms or [], start=1):
            taken = set().union(*map(nights, room["bookings"] or []))
            begin = None
            for i in range((END - FIRST).days + 1):
                day = FIRST + dt.timedelta(i)
                free = day < END and day not in taken
                if free and begin is None:
                    begin = day
                if not free and begin is not None:
                    want.append((oid, pos, begin, day))
                    begin = None
    assert got == sorted(want)


def plain_moves(rooms):
    taken, moving, result = [set() for _ in rooms], [], {}
    for pos, room in enumerate(rooms):
        for b, booking in enumerate(room["bookings"] or [], start=1):
            if taken[pos] & nights(booking):
                moving.append((pos, b, booking))
            else:
                taken[pos] |= nights(booking)
    for pos, b, booking in moving:
        fits = [i for i, room in enumerate(rooms) if (room["room_capacity"] or -1) >= len(booking["guests"] or [])
                and not taken[i] & nights(booking)]
        result[pos + 1, b] = fits[0] + 1 if fits else None
        if fits:
            taken[fits[0]] |= nights(booking)
    return result


def test_double_bookings_move(docs, hotels):
    resolved = A.resolve_double_bookings(docs)
    got = {r.oid: {(m.room_pos, m.booking_pos): m.new_room_pos for m in r.moves} for r in resolved.collect()}
    assert got == {oid: plain_moves(rooms or []) for oid, rooms in hotels.items()}
    lost = {(r.oid, r.room_pos, r.booking_pos): r.booking.notes for r in A.unplaced_bookings(resolved).collect()}
    assert lost == {(oid, *at): hotels[oid][at[0] - 1]["bookings"][at[1] - 1]["notes"]
                    for oid, moves in got.items() for at, new in moves.items() if new is None}
    assert lost and any(new for moves in got.values() for new in moves.values())

    after = {r.oid: r.asDict(recursive=True)["rooms"] for r in A.move_bookings(resolved).collect()}
    count = lambda rooms: sum(len(r["bookings"] or []) for r in rooms or [])
    for oid, rooms in hotels.items():
        assert count(after[oid]) == count(rooms) - sum(new is None for new in got[oid].values())
        for room in after[oid] or []:
            held = [nights(b) for b in room["bookings"] or []]
            assert sum(map(len, held)) == len(set().union(*held))
        if not got[oid]:
            assert [r["bookings"] is None for r in after[oid] or []] == [r["bookings"] is None for r in rooms or []]
