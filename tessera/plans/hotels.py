"""Hotel document jobs over the ``hotel_docs`` export lines.

The collection is built by parsing every line and keeping, per object id, the
latest export (ties to the larger line number).  Query jobs start from it;
rewrite jobs write the changed documents back as a new collection table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.dates import iso_date
from tessera.operators import approx, documents as docs_ops
from tessera.operators.availability import free_periods, move_bookings, resolve_double_bookings, unplaced_bookings
from tessera.operators.common import checkpointed
from tessera.plans.booking_warehouse import BookingWarehouse
from tessera.session import new_run_dir
from tessera.sources.sinks import read_back, refuse_overlap, write_table
from tessera.sources.tables import Tables

# Default parameters: a guest name frequent in the exports, a second guest
# arriving late, and a hotel whose TV facilities are renamed.
DEFAULT_GUEST = "Beibul"
DEFAULT_LATE_GUEST = "Fyvy"
DEFAULT_HOTEL = "Drudryk Residence"

# The nights on offer: from the first date up to, but not including, the second.
CALENDAR = (dt.date(2024, 1, 1), dt.date(2026, 1, 1))


def collection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current collection: one parsed document per oid, with its winning line."""
    parsed, _ = docs_ops.parse_lines(Tables(spark, tables_dir).hotel_docs)
    return docs_ops.latest_per_oid(parsed)


def _write_collection(spark: SparkSession, docs: DataFrame, job: str) -> DataFrame:
    path = f"{new_run_dir(spark, job)}/collection"
    write_table(docs, path)
    return read_back(spark, path, docs.schema)


def hotel_docs_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse every line with the declared schema; unparsable lines go to a quarantine table."""
    parsed, quarantine = docs_ops.parse_lines(Tables(spark, tables_dir).hotel_docs)
    run = new_run_dir(spark, "docs_ingest")
    write_table(quarantine, f"{run}/quarantine")
    write_table(parsed, f"{run}/documents")
    return docs_ops.flatten(read_back(spark, f"{run}/documents", parsed.schema))


def hotel_collection_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the export lines into an (initially empty) stored collection and return it flattened."""
    parsed, _ = docs_ops.parse_lines(Tables(spark, tables_dir).hotel_docs)
    stored = _write_collection(spark, docs_ops.upsert(None, parsed), "collection")
    return docs_ops.flatten(stored)


def guest_reservation_find(spark: SparkSession, tables_dir: str, guest: str = DEFAULT_GUEST) -> DataFrame:
    c = collection(spark, tables_dir)
    return c.where(docs_ops.has_reserving_guest(guest)).select("oid", "hotel_id", "hotel_name")


def hotel_room_projection(spark: SparkSession, tables_dir: str, guest: str = DEFAULT_GUEST) -> DataFrame:
    c = collection(spark, tables_dir)
    return docs_ops.project_rooms(c.where(docs_ops.has_reserving_guest(guest)))


def booking_pull_by_guest(spark: SparkSession, tables_dir: str, guest: str = DEFAULT_GUEST) -> DataFrame:
    changed = docs_ops.pull_bookings_of_reserver(collection(spark, tables_dir), guest)
    return docs_ops.flatten(_write_collection(spark, changed, "pull"), keep_line_no=False)


def booking_note_append(spark: SparkSession, tables_dir: str, guest: str = DEFAULT_GUEST) -> DataFrame:
    changed = docs_ops.append_note_for_reserver(collection(spark, tables_dir), guest)
    return docs_ops.flatten(_write_collection(spark, changed, "note"), keep_line_no=False)


def facility_rename(spark: SparkSession, tables_dir: str, hotel: str = DEFAULT_HOTEL) -> DataFrame:
    changed = docs_ops.rename_facility(collection(spark, tables_dir), F.col("hotel_name") == F.lit(hotel))
    return docs_ops.flatten(_write_collection(spark, changed, "facility"), keep_line_no=False)


def first_match_update(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rename TV facilities in only the first document (smallest hotel_id, then oid) having one."""
    c = checkpointed(collection(spark, tables_dir))
    chosen = docs_ops.first_match(c, docs_ops.has_facility(docs_ops.OLD_FACILITY))
    changed = docs_ops.rename_facility(c, chosen)
    return docs_ops.flatten(_write_collection(spark, changed, "first_match"), keep_line_no=False)


def hotel_booking_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return docs_ops.booking_count(collection(spark, tables_dir))


def booking_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return docs_ops.booking_rule_breaks(collection(spark, tables_dir))


def hotel_booked_nights_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return docs_ops.booked_nights_by_month(collection(spark, tables_dir))


def room_double_booking_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return docs_ops.overlapping_bookings(collection(spark, tables_dir))


def hotel_room_free_periods(spark: SparkSession, tables_dir: str, first: dt.date = CALENDAR[0], end: dt.date = CALENDAR[1]) -> DataFrame:
    """The periods in which each room is free, the table behind every search for a room."""
    return free_periods(collection(spark, tables_dir), first, end)


def hotel_double_booking_resolve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Move double bookings to free rooms of their hotel; returns each with its new room, if there is one.

    The changed collection and the bookings left without a room are written.
    """
    resolved = resolve_double_bookings(collection(spark, tables_dir))
    run = new_run_dir(spark, "double_bookings")
    write_table(move_bookings(resolved), f"{run}/collection")
    write_table(unplaced_bookings(resolved), f"{run}/unplaced")
    return resolved.select("oid", F.inline("moves"))


def top_guests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return docs_ops.top_guest_names(collection(spark, tables_dir))


def hotel_guest_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each guest's stays in date order across the whole collection, for the front desk that greets them."""
    return docs_ops.guest_stays(collection(spark, tables_dir))


def guests_per_month_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    g = docs_ops.guest_entries(collection(spark, tables_dir))
    d = iso_date("start_date")
    g = g.where(d.isNotNull()).select(F.year(d).cast("int").alias("year"), F.month(d).cast("int").alias("month"), "guest_name")
    return approx.distinct_estimate(g, ["year", "month"], "guest_name", "guests_est")


def hotel_docs_rewrite(spark: SparkSession, tables_dir: str, pull_guest: str = DEFAULT_GUEST,
                       late_guest: str = DEFAULT_LATE_GUEST, hotel: str = DEFAULT_HOTEL,
                       export: str | None = None) -> DataFrame:
    """Cancel one guest's bookings, note another's late arrival, rename a hotel's TVs, and export as JSON lines.

    The lines go to ``export``, by default a new folder; the export being read is refused.
    """
    export = export or f"{new_run_dir(spark, 'export')}/hotel_docs_json"
    refuse_overlap(spark, export, [f"{tables_dir}/hotel_docs.parquet"])
    c = collection(spark, tables_dir)
    c = docs_ops.pull_bookings_of_reserver(c, pull_guest)
    c = docs_ops.append_note_for_reserver(c, late_guest)
    c = docs_ops.rename_facility(c, F.col("hotel_name") == F.lit(hotel))
    stored = _write_collection(spark, c, "rewrite")
    write_table(docs_ops.to_export(stored), export, fmt="text")
    return docs_ops.flatten(stored, keep_line_no=False)


def hotel_booking_warehouse_load(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Load the collection's bookings into the star schema at ``warehouse`` (default: a new one) and say where each went."""
    store = BookingWarehouse(spark, warehouse or new_run_dir(spark, "booking_warehouse"))
    store.load(collection(spark, tables_dir))
    return store.destinations()


def hotel_docs_stream_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The collection kept current by a stream over the export lines."""
    from tessera.streaming.jobs import hotel_upsert_stream
    return hotel_upsert_stream(spark, tables_dir, new_run_dir(spark, "docs_stream"))
