"""Nested hotel documents: parsing, the collection upsert, nested queries and rewrites.

A document is one row with a nested ``rooms`` array of structs, each room a
``bookings`` array, each booking a ``guests`` array.  Queries and rewrites use
Spark's higher-order array functions (``exists``, ``filter``, ``transform``,
``aggregate``) with ``withField``, so a document is rewritten in place inside
its row: no explode and regroup, no shuffle, and order, NULL arrays and empty
arrays all survive.  Only the collection upsert (one document per object id)
shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.dates import iso_date
from tessera.operators.common import assign_keys, checkpointed

GUEST = T.StructType([
    T.StructField("guest_name", T.StringType()),
    T.StructField("birthday", T.StringType()),
    T.StructField("made_reservation", T.StringType()),
])
BOOKING = T.StructType([
    T.StructField("start_date", T.StringType()),
    T.StructField("end_date", T.StringType()),
    T.StructField("notes", T.StringType()),
    T.StructField("guests", T.ArrayType(GUEST)),
])
ROOM = T.StructType([
    T.StructField("room_id", T.IntegerType()),
    T.StructField("room_size", T.IntegerType()),
    T.StructField("room_capacity", T.IntegerType()),
    T.StructField("facilities", T.ArrayType(T.StringType())),
    T.StructField("bookings", T.ArrayType(BOOKING)),
])
HOTEL = T.StructType([
    T.StructField("_id", T.StructType([T.StructField("$oid", T.StringType())])),
    T.StructField("hotel_id", T.IntegerType()),
    T.StructField("hotel_name", T.StringType()),
    T.StructField("rooms", T.ArrayType(ROOM)),
])
COLLECTION = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("exported_at", T.TimestampNTZType()),
    T.StructField("oid", T.StringType()),
    T.StructField("hotel_id", T.IntegerType()),
    T.StructField("hotel_name", T.StringType()),
    T.StructField("rooms", T.ArrayType(ROOM)),
])

# Document columns of a parsed collection row.
DOC_COLUMNS = ["oid", "hotel_id", "hotel_name", "rooms"]
FLAT_COLUMNS = ["oid", "hotel_id", "hotel_name", "room_pos", "room_id", "room_size", "room_capacity", "facilities",
                "booking_pos", "start_date", "end_date", "notes", "guest_pos", "guest_name", "birthday",
                "made_reservation"]

# The field of a parsed line that holds its text if it does not parse as declared.
MALFORMED = "_malformed"

LATE_ARRIVAL_NOTE = "; Arrives after 10pm"
OLD_FACILITY = "TV"
NEW_FACILITY = "Flat-screen TV"


# ---------------------------------------------------------------- parsing

def parse_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(documents, quarantine) from export lines ``(line_no, body, exported_at)``.

    Documents carry ``line_no``, ``exported_at``, ``oid`` (the string under
    ``_id.$oid``) and the declared fields; lines whose body is not one JSON
    object go to the quarantine with their ``line_no``.  A field whose value
    has another type than declared is NULL.
    """
    declared = T.StructType([*HOTEL.fields, T.StructField(MALFORMED, T.StringType())])
    hotel = F.from_json("body", declared, {"columnNameOfCorruptRecord": MALFORMED, "allowSingleQuotes": "false"})
    parsed = lines.select("line_no", "exported_at", "body", hotel.alias("d"))
    # A line that parses as declared is an object.  One that doesn't may still be an object whose fields have other types:
    # any object is a map from names to raw values.
    as_declared = F.col("body").startswith("{") & F.col(f"d.{MALFORMED}").isNull()
    values = F.from_json("body", "map<string,string>", {"allowSingleQuotes": "false"})
    is_object = F.when(as_declared, True).otherwise(values.isNotNull())
    # As the only element of an array, text behind the object makes the whole invalid.
    elements = F.json_array_length(F.concat(F.lit("["), F.col("body"), F.lit("]")))
    bad = ~F.coalesce(is_object & (elements == 1), F.lit(False))
    docs = parsed.where(~bad).select(
        "line_no", "exported_at", F.col("d._id").getField("$oid").alias("oid"),
        F.col("d.hotel_id").alias("hotel_id"), F.col("d.hotel_name").alias("hotel_name"), F.col("d.rooms").alias("rooms"))
    quarantine = parsed.where(bad).select("line_no", "exported_at", "body")
    return docs, quarantine


def flatten(docs: DataFrame, keep_line_no: bool = True) -> DataFrame:
    """One row per guest slot, with 1-based room, booking and guest positions.

    ``posexplode_outer`` keeps a document whose array at some level is NULL or
    empty as one row with NULL position and fields from that level down.
    """
    lead = ["line_no"] if keep_line_no else []
    r = docs.select(*lead, "oid", "hotel_id", "hotel_name", F.posexplode_outer("rooms").alias("_rp", "room"))
    b = r.select("*", F.posexplode_outer("room.bookings").alias("_bp", "booking"))
    g = b.select("*", F.posexplode_outer("booking.guests").alias("_gp", "guest"))
    return g.select(
        *lead, "oid", "hotel_id", "hotel_name",
        (F.col("_rp") + 1).cast("int").alias("room_pos"),
        F.col("room.room_id").alias("room_id"), F.col("room.room_size").alias("room_size"),
        F.col("room.room_capacity").alias("room_capacity"), F.col("room.facilities").alias("facilities"),
        (F.col("_bp") + 1).cast("int").alias("booking_pos"),
        F.col("booking.start_date").alias("start_date"), F.col("booking.end_date").alias("end_date"),
        F.col("booking.notes").alias("notes"),
        (F.col("_gp") + 1).cast("int").alias("guest_pos"),
        F.col("guest.guest_name").alias("guest_name"), F.col("guest.birthday").alias("birthday"),
        F.col("guest.made_reservation").alias("made_reservation"),
    )


def latest_per_oid(docs: DataFrame) -> DataFrame:
    """One document per oid: the line with the latest ``exported_at``, ties to the larger ``line_no``.

    ``max_by`` over the ordering pair is an ordinary aggregate, combined
    map-side, so the result does not depend on how lines are grouped or
    ordered, and reapplying lines changes nothing.
    """
    doc = F.struct(*[F.col(c) for c in ["line_no", "exported_at", *DOC_COLUMNS]])
    order = F.struct("exported_at", "line_no")
    return (docs.groupBy("oid").agg(F.max_by(doc, order).alias("_w"))
            .select(*[F.col(f"_w.{c}").alias(c) for c in ["line_no", "exported_at", *DOC_COLUMNS]]))


def upsert(collection: DataFrame | None, docs: DataFrame) -> DataFrame:
    """Merge parsed lines into a stored collection by oid, the latest export winning."""
    cols = ["line_no", "exported_at", *DOC_COLUMNS]
    merged = docs.select(cols) if collection is None else collection.select(cols).unionByName(docs.select(cols))
    return latest_per_oid(merged)


# ---------------------------------------------------------------- predicates

def _guest_named(name: str, reserved: bool) -> "callable":
    def pred(g: Column) -> Column:
        p = g["guest_name"] == F.lit(name)
        return p & (g["made_reservation"] == F.lit("yes")) if reserved else p
    return pred


def booking_has_guest(b: Column, name: str, reserved: bool) -> Column:
    return F.coalesce(F.exists(b["guests"], _guest_named(name, reserved)), F.lit(False))


def has_reserving_guest(name: str) -> Column:
    """True when one and the same guest entry has the name and made the reservation."""
    return F.coalesce(F.exists("rooms", lambda r: F.exists(r["bookings"], lambda b: booking_has_guest(b, name, True))),
                      F.lit(False))


def has_facility(value: str) -> Column:
    return F.coalesce(F.exists("rooms", lambda r: F.array_contains(r["facilities"], F.lit(value))), F.lit(False))


# ---------------------------------------------------------------- rewrites

def map_bookings(fn) -> Column:
    """``rooms`` with ``fn`` applied to every room's ``bookings`` array (NULL arrays stay NULL)."""
    return F.transform("rooms", lambda r: r.withField("bookings", fn(r["bookings"])))


def pull_bookings_of_reserver(docs: DataFrame, name: str) -> DataFrame:
    """Remove every whole booking that the guest ``name`` reserved; rooms stay, maybe empty.

    One and the same guest entry must have the name and have made the
    reservation, so bookings where the guest only comes along stay.
    """
    keep = lambda b: ~booking_has_guest(b, name, True)
    return docs.withColumn("rooms", map_bookings(lambda bs: F.filter(bs, keep)))


def append_note_for_reserver(docs: DataFrame, name: str, note: str = LATE_ARRIVAL_NOTE) -> DataFrame:
    """Append ``note`` to the notes of bookings the guest reserved (NULL notes read as empty)."""
    def one(b: Column) -> Column:
        return F.when(booking_has_guest(b, name, True),
                      b.withField("notes", F.concat(F.coalesce(b["notes"], F.lit("")), F.lit(note)))).otherwise(b)
    return docs.withColumn("rooms", map_bookings(lambda bs: F.transform(bs, one)))


def rename_facility(docs: DataFrame, where: Column, old: str = OLD_FACILITY, new: str = NEW_FACILITY) -> DataFrame:
    """In documents matching ``where``, each facility exactly equal to ``old`` becomes ``new`` in place."""
    renamed = F.transform("rooms", lambda r: r.withField(
        "facilities", F.transform(r["facilities"], lambda f: F.when(f == F.lit(old), F.lit(new)).otherwise(f))))
    return docs.withColumn("rooms", F.when(where, renamed).otherwise(F.col("rooms")))


def first_match(docs: DataFrame, where: Column) -> Column:
    """A predicate true only for the matching document with the smallest hotel_id, ties to the smallest oid.

    The chosen key is found by an ordered ``limit(1)`` (a per-partition top-1
    and a merge) and compared as a literal.
    """
    first = (docs.where(where).select("hotel_id", "oid")
             .orderBy(F.col("hotel_id").asc_nulls_last(), F.col("oid").asc_nulls_last()).limit(1).collect())
    if not first:
        return F.lit(False)
    hid, oid = first[0]
    return F.col("hotel_id").eqNullSafe(F.lit(hid)) & F.col("oid").eqNullSafe(F.lit(oid))


def project_rooms(docs: DataFrame) -> DataFrame:
    """Hotel name with each room's id and bookings only."""
    return docs.select("hotel_name", F.transform("rooms", lambda r: F.struct(
        r["room_id"].alias("room_id"), r["bookings"].alias("bookings"))).alias("rooms"))


# ---------------------------------------------------------------- booking analytics

def booking_count(docs: DataFrame) -> DataFrame:
    """Bookings per document: the sum of the rooms' booking counts, NULL arrays as 0, no shuffle."""
    total = F.aggregate(F.coalesce(F.col("rooms"), F.array().cast(T.ArrayType(ROOM))), F.lit(0).cast("long"),
                        lambda n, r: n + F.when(r["bookings"].isNull(), F.lit(0)).otherwise(F.size(r["bookings"])).cast("long"))
    return docs.select("oid", "hotel_id", "hotel_name", total.alias("total_bookings"))


def bookings(docs: DataFrame) -> DataFrame:
    """One row per booking with its 1-based room and booking positions and parsed dates."""
    r = docs.select("oid", "hotel_name", F.posexplode("rooms").alias("_rp", "room"))
    b = r.select("oid", "hotel_name", (F.col("_rp") + 1).cast("int").alias("room_pos"), F.posexplode("room.bookings").alias("_bp", "b"))
    return b.select("oid", "hotel_name", "room_pos", (F.col("_bp") + 1).cast("int").alias("booking_pos"),
                    F.col("b.start_date").alias("start_date"), F.col("b.end_date").alias("end_date"),
                    F.col("b.guests").alias("guests"),
                    iso_date("b.start_date").alias("start"), iso_date("b.end_date").alias("end"))


def judged_bookings(docs: DataFrame) -> DataFrame:
    """``bookings`` with the names of the rules that each booking breaks, as ``rules``."""
    reservers = F.size(F.filter("guests", lambda g: g["made_reservation"] == F.lit("yes")))
    no_guests = F.col("guests").isNull() | (F.size("guests") == 0)
    rules = [
        ("bad_date", F.col("start").isNull() | F.col("end").isNull()),
        ("ends_before_start", F.col("end") < F.col("start")),
        ("no_guests", no_guests),
        ("no_reserver", ~no_guests & (reservers == 0)),
        ("many_reservers", ~no_guests & (reservers >= 2)),
    ]
    broken = F.filter(F.array(*[F.when(F.coalesce(c, F.lit(False)), F.lit(n)) for n, c in rules]), lambda x: x.isNotNull())
    return bookings(docs).withColumn("rules", broken)


def booking_rule_breaks(docs: DataFrame) -> DataFrame:
    """One row per booking and rule it breaks."""
    return judged_bookings(docs).select("oid", "room_pos", "booking_pos", F.explode("rules").alias("rule"))


def valid_stays(docs: DataFrame) -> DataFrame:
    """Valid bookings (both dates valid, end not before start) with at least one night."""
    b = bookings(docs)
    return b.where(F.col("start").isNotNull() & F.col("end").isNotNull() & (F.col("end") > F.col("start")))


def _months(start: Column, end: Column) -> Column:
    """First days of the calendar months holding a night of the stay [start, end)."""
    return F.sequence(F.trunc(start, "MM"), F.trunc(F.date_sub(end, 1), "MM"), F.expr("interval 1 month"))


def booked_nights_by_month(docs: DataFrame) -> DataFrame:
    """Booked room-nights per document and calendar month.

    A stay is cut at month boundaries rather than exploded into nights, so a
    long stay costs one row per month it touches.
    """
    s = valid_stays(docs).select("oid", "start", "end", F.explode(_months(F.col("start"), F.col("end"))).alias("m"))
    nights = F.datediff(F.least(F.col("end"), F.add_months("m", 1)), F.greatest(F.col("start"), F.col("m")))
    return (s.groupBy("oid", F.year("m").cast("int").alias("year"), F.month("m").cast("int").alias("month"))
            .agg(F.sum(nights).cast("long").alias("nights")))


def overlapping_bookings(docs: DataFrame) -> DataFrame:
    """Pairs of valid bookings of one room sharing at least one night.

    Bookings are bucketed by the calendar months they touch and compared only
    within a (room, month) bucket; a pair is reported from the month of its
    first shared night, so it appears once.  A room's comparisons are thus
    limited to bookings active in the same month.
    """
    s = valid_stays(docs).select("oid", "room_pos", "booking_pos", "start", "end",
                                 F.explode(_months(F.col("start"), F.col("end"))).alias("m"))
    a = s.select("oid", "room_pos", "m", F.col("booking_pos").alias("booking_a"), F.col("start").alias("sa"), F.col("end").alias("ea"))
    b = s.select("oid", "room_pos", "m", F.col("booking_pos").alias("booking_b"), F.col("start").alias("sb"), F.col("end").alias("eb"))
    j = a.join(b, ["oid", "room_pos", "m"]).where(
        (F.col("booking_a") < F.col("booking_b")) & (F.col("sa") < F.col("eb")) & (F.col("sb") < F.col("ea"))
        & (F.col("m") == F.trunc(F.greatest("sa", "sb"), "MM")))
    return j.select("oid", "room_pos", "booking_a", "booking_b")


def guest_stays(docs: DataFrame) -> DataFrame:
    """Every guest name's stays in date order, numbered from 1, with hotel and nights.

    A stay is a booking with two valid dates, the end not before the start,
    and at least one guest entry of the name.  All stays are numbered together
    and a name's first number is taken off, so a very common name is spread
    over many tasks.
    """
    stays = bookings(docs).where(F.col("end") >= F.col("start"))
    names = F.array_distinct(F.transform("guests", lambda g: g["guest_name"]))
    named = stays.withColumn("guest_name", F.explode(names)).where(F.col("guest_name").isNotNull()).drop("guests")
    numbered = assign_keys(named, ["guest_name", "start", "end", "oid", "room_pos", "booking_pos"], "place")
    before = checkpointed(numbered.groupBy("guest_name").agg((F.min("place") - 1).alias("before")))
    return numbered.join(before, "guest_name").select(
        "guest_name", (F.col("place") - F.col("before")).cast("int").alias("stay_no"), "oid", "hotel_name", "room_pos", "booking_pos",
        F.col("start").alias("start_date"), F.col("end").alias("end_date"), F.datediff("end", "start").alias("nights"))


def guest_entries(docs: DataFrame) -> DataFrame:
    """One row per guest entry, with its booking's start date."""
    r = docs.select(F.explode("rooms").alias("room"))
    b = r.select(F.explode("room.bookings").alias("b"))
    return b.select(F.col("b.start_date").alias("start_date"), F.explode("b.guests").alias("g")).select(
        "start_date", F.col("g.guest_name").alias("guest_name"))


def top_guest_names(docs: DataFrame, k: int = 10) -> DataFrame:
    counts = (guest_entries(docs).where(F.col("guest_name").isNotNull())
              .groupBy("guest_name").agg(F.count(F.lit(1)).alias("entries")))
    order = [F.col("entries").desc(), F.col("guest_name").asc()]
    top = counts.orderBy(*order).limit(k)
    # At most k rows remain, so the global window runs on k rows.
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "guest_name", "entries")


def to_export(docs: DataFrame) -> DataFrame:
    """Documents as one JSON text per row, ``_id`` written back as ``{"$oid": ...}``."""
    body = F.to_json(F.struct(F.struct(F.col("oid").alias("$oid")).alias("_id"), "hotel_id", "hotel_name", "rooms"),
                     {"ignoreNullFields": "false"})
    return docs.select(body.alias("value"))
