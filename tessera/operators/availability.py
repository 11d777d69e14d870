"""Hotel rooms as a calendar: when each is free, and where double bookings can move.

A booking takes the nights from its start up to, but not including, its end.
Bookings whose dates are missing, impossible or inverted take none.
"""

from __future__ import annotations

import datetime as dt
from bisect import bisect_left

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.dates import iso_date
from tessera.operators.common import checkpointed
from tessera.operators.documents import BOOKING

MOVE = T.StructType([
    T.StructField("room_pos", T.IntegerType()),
    T.StructField("booking_pos", T.IntegerType()),
    T.StructField("new_room_pos", T.IntegerType()),
])


def _nights(bookings: Column) -> Column:
    """The bookings that take at least one night, each with its 1-based position, dates and number of guests."""
    dated = F.transform(F.coalesce(bookings, F.array().cast(T.ArrayType(BOOKING))), lambda b, i: F.struct(
        (i + 1).alias("booking_pos"), iso_date(b["start_date"]).alias("start"), iso_date(b["end_date"]).alias("end"),
        F.greatest(F.size(b["guests"]), F.lit(0)).alias("guests")))
    return F.filter(dated, lambda s: s["end"] > s["start"])


def free_periods(docs: DataFrame, first: dt.date, end: dt.date) -> DataFrame:
    """Every longest run of free nights of each room, among the nights from ``first`` up to but not including ``end``.

    With a room's stays in order of their start, a free period lies between the
    latest end so far and the next start.  A last, empty stay at ``end`` closes
    the calendar, so a room without bookings is free throughout.
    """
    taken = F.transform(_nights(F.col("room.bookings")), lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end")))
    closing = F.array(F.struct(F.lit(end).alias("start"), F.lit(end).alias("end")))
    stays = (docs.select("oid", F.posexplode("rooms").alias("before", "room"))
             .select("oid", (F.col("before") + 1).cast("int").alias("room_pos"), F.col("room.room_capacity").alias("room_capacity"),
                     F.inline(F.concat(taken, closing))))
    earlier = Window.partitionBy("oid", "room_pos").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    free = stays.select("oid", "room_pos", "room_capacity", F.greatest(F.lit(first), F.max("end").over(earlier)).alias("free_from"),
                        F.least(F.col("start"), F.lit(end)).alias("free_to"))
    return free.where(F.col("free_from") < F.col("free_to")).withColumn("nights", F.datediff("free_to", "free_from"))


class RoomCalendar:
    """The stays that have a place in one room; no two share a night."""

    def __init__(self):
        self.starts, self.ends = [], []

    def take(self, start: int, end: int) -> bool:
        """Give the stay a place if all its nights are free, and say whether they were."""
        at = bisect_left(self.starts, end)
        if at and self.ends[at - 1] > start:
            return False
        self.starts.insert(at, start)
        self.ends.insert(at, end)
        return True


def relocate(capacities: list[int], stays: list[list[tuple[int, int, int, int]]]) -> list[dict]:
    """The bookings of one hotel that lose their place, each with its new room or None.

    ``stays`` holds ``(booking_pos, start, end, guests)`` for each room, by
    booking_pos.  A stay keeps its place unless an earlier one that keeps its
    own shares a night with it; the others then take, in order, the first room
    that is large enough and free.
    """
    rooms = [RoomCalendar() for _ in stays]
    homeless = [(room_pos, *stay) for room_pos, room in enumerate(stays, start=1) for stay in room
                if not rooms[room_pos - 1].take(stay[1], stay[2])]
    return [{"room_pos": room_pos, "booking_pos": booking_pos,
             "new_room_pos": next((i for i, (size, room) in enumerate(zip(capacities, rooms), start=1)
                                   if size >= guests and room.take(start, end)), None)}
            for room_pos, booking_pos, start, end, guests in homeless]


@F.pandas_udf(T.ArrayType(MOVE))
def _relocated(capacities: pd.Series, stays: pd.Series) -> pd.Series:
    return pd.Series([relocate(c, s) for c, s in zip(capacities, stays)], dtype=object)


def resolve_double_bookings(docs: DataFrame) -> DataFrame:
    """``docs`` with ``moves``: the bookings that lost their place in the hotel, and their new rooms.

    Moves depend on each other only within a hotel, whose rooms are one row, so
    nothing is shuffled.  Only dates, positions and sizes leave the JVM.  The
    result is stored, because both the rewritten hotels and the list come from it.
    """
    rooms = F.coalesce("rooms", F.array().cast(docs.schema["rooms"].dataType))
    stays = F.transform(rooms, lambda r: F.transform(_nights(r["bookings"]), lambda s: F.array(
        s["booking_pos"], F.unix_date(s["start"]), F.unix_date(s["end"]), s["guests"])))
    sizes = F.transform(rooms, lambda r: F.coalesce(r["room_capacity"], F.lit(-1)))
    return checkpointed(docs.withColumn("moves", _relocated(sizes, stays)))


def _booking(move: Column) -> Column:
    return F.col("rooms")[move["room_pos"] - 1]["bookings"][move["booking_pos"] - 1]


def move_bookings(resolved: DataFrame) -> DataFrame:
    """The hotels with every move carried out: moved bookings come last in their new room, those without one are gone."""
    def after(room: Column, i: Column) -> Column:
        left = F.transform(F.filter("moves", lambda m: m["room_pos"] == i + 1), lambda m: m["booking_pos"])
        kept = F.filter(room["bookings"], lambda b, k: ~F.array_contains(left, k + 1))
        came = F.transform(F.filter("moves", lambda m: m["new_room_pos"] == i + 1), _booking)
        return room.withField("bookings", F.when(F.size(came) == 0, kept).otherwise(
            F.concat(F.coalesce(kept, F.array().cast(T.ArrayType(BOOKING))), came)))

    rooms = F.when(F.size("moves") > 0, F.transform("rooms", after)).otherwise(F.col("rooms"))
    return resolved.withColumn("rooms", rooms).drop("moves")


def unplaced_bookings(resolved: DataFrame) -> DataFrame:
    """The bookings for which their hotel has no free room, with their former positions."""
    lost = F.transform(F.filter("moves", lambda m: m["new_room_pos"].isNull()), lambda m: F.struct(
        m["room_pos"].alias("room_pos"), m["booking_pos"].alias("booking_pos"), _booking(m).alias("booking")))
    return resolved.select("oid", "hotel_id", "hotel_name", F.inline(lost))
