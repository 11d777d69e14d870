"""A star schema of hotel bookings, loaded from the document collection.

Tables of the warehouse folder, each divided by ``load_no``:

``hotels``      ``hotel_key``, ``oid``, ``hotel_id``, ``hotel_name``
``rooms``       ``room_key``, ``oid``, ``room_pos``, ``room_id``, ``room_size``, ``room_capacity``
``guests``      ``guest_key``, ``guest_name``, ``birthday``: one row per person
``bookings``    the facts
``stays``       which guests belong to which booking, with the number of entries
``quarantine``  bookings that break a rule, with the rules
``documents``   the document versions that a load took in, by ``line_no``

A load takes in only documents that are new or were exported again.  Its part
of ``documents`` is written last and makes it count: a load that was stopped
is overwritten by the next one.  Keys last; a hotel or room that changed gets
a new row under its old key, and a document's bookings replace those of its
earlier versions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.common import assign_keys, checkpointed, discard, max_or
from tessera.operators.documents import judged_bookings
from tessera.sources.sinks import table_exists, write_table

PLACE = ["oid", "room_pos", "booking_pos"]
PERSON = ["guest_name", "birthday"]
# Natural key and attributes of each dimension.
DIMENSIONS = {
    "hotels": ("hotel_key", ["oid"], ["hotel_id", "hotel_name"]),
    "rooms": ("room_key", ["oid", "room_pos"], ["room_id", "room_size", "room_capacity"]),
    "guests": ("guest_key", PERSON, []),
}


def _matches(natural: list[str]) -> Column:
    """Equal in ``natural`` to the columns of the same names with ``_`` in front, NULL equal to NULL."""
    condition = F.lit(True)
    for c in natural:
        condition = condition & F.col(c).eqNullSafe(F.col(f"_{c}"))
    return condition


def keyed_members(seen: DataFrame, stored: DataFrame, key: str, natural: list[str]) -> tuple[DataFrame, DataFrame]:
    """(members known by other attributes or not at all, with their keys; keys of all ``seen`` members).

    ``seen`` has the natural key and the attributes, each member once;
    ``stored`` also has ``key``.  Members keep their key for good, and new ones
    get keys above all stored ones.
    """
    known = seen.join(stored.select(key, *[F.col(c).alias(f"_{c}") for c in seen.columns]),
                      _matches(natural), "left")
    changed = F.lit(False)
    for c in seen.columns:
        changed = changed | ~F.col(c).eqNullSafe(F.col(f"_{c}"))
    known = checkpointed(known.select(*seen.columns, key, changed.alias("_changed")))
    new = assign_keys(known.where(F.col(key).isNull()).select(seen.columns), natural, key, start=max_or(stored, key))
    old = known.where(F.col(key).isNotNull())
    columns = [key, *seen.columns]
    fresh = checkpointed(old.where("_changed").select(columns).unionByName(new.select(columns)))
    return fresh, checkpointed(old.select(key, *natural).unionByName(new.select(key, *natural)))


class BookingWarehouse:
    """The warehouse at ``folder``; an empty or missing folder is an empty warehouse."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def loads(self) -> list[int]:
        """Numbers of the finished loads."""
        path = f"{self.folder}/documents"
        if not table_exists(self.spark, path):
            return []
        return sorted(r[0] for r in self.spark.read.parquet(path).select("load_no").distinct().collect())

    def table(self, name: str) -> DataFrame | None:
        """All rows of finished loads, or None before the first one."""
        done = self.loads()
        return self.spark.read.parquet(f"{self.folder}/{name}").where(F.col("load_no").isin(done)) if done else None

    def dimension(self, name: str) -> DataFrame | None:
        """The current row of every member."""
        rows, key = self.table(name), DIMENSIONS[name][0]
        if rows is None:
            return None
        last = rows.groupBy(key).agg(F.max_by(F.struct(*[c for c in rows.columns if c != key]), "load_no").alias("r"))
        return last.select(key, "r.*").drop("load_no")

    def current(self, name: str) -> DataFrame | None:
        """Rows of ``bookings``, ``stays`` or ``quarantine`` that come from the latest version of their document."""
        rows, documents = self.table(name), self.table("documents")
        if rows is None:
            return None
        latest = checkpointed(documents.groupBy("oid").agg(F.max("load_no").alias("load_no")))
        return rows.join(latest, ["oid", "load_no"], "left_semi").drop("load_no")

    def load(self, docs: DataFrame) -> int:
        """Take in the documents that are not stored in this version; returns their number."""
        loaded, number = self.table("documents"), max([0, *self.loads()]) + 1
        version = ["oid", "line_no"]
        if loaded is not None:
            docs = docs.join(loaded.select(*[F.col(c).alias(f"_{c}") for c in version]), _matches(version), "left_anti")
        docs = checkpointed(docs)
        count = docs.count()
        if count:
            self._write(docs, number)
            self._store(docs.select(*version, "exported_at"), "documents", number)
        discard(docs)
        return count

    def _store(self, rows: DataFrame, name: str, number: int) -> None:
        write_table(rows, f"{self.folder}/{name}/load_no={number}", mode="overwrite")

    def _keys(self, name: str, seen: DataFrame, number: int) -> DataFrame:
        """Store new and changed members of a dimension; the keys of all ``seen`` ones."""
        key, natural, attributes = DIMENSIONS[name]
        stored = self.dimension(name)
        if stored is None:
            stored = self.spark.createDataFrame([], seen.schema).withColumn(key, F.lit(None).cast("long"))
        fresh, keys = keyed_members(seen.select(*natural, *attributes), checkpointed(stored), key, natural)
        self._store(fresh, name, number)
        return keys

    def _write(self, docs: DataFrame, number: int) -> None:
        judged = checkpointed(judged_bookings(docs))
        self._store(judged.where(F.size("rules") > 0).select(*PLACE, "start_date", "end_date", "rules"), "quarantine", number)
        good = judged.where(F.size("rules") == 0)
        entries = good.select(*PLACE, F.explode("guests").alias("g")).select(
            *PLACE, "g.guest_name", "g.birthday", (F.col("g.made_reservation") == "yes").alias("reserver"))
        stays = checkpointed(entries.groupBy(*PLACE, *PERSON).agg(
            F.count(F.lit(1)).cast("int").alias("entries"), F.coalesce(F.bool_or("reserver"), F.lit(False)).alias("reserver")))

        rooms = docs.select("oid", F.posexplode("rooms").alias("pos", "room")).select(
            "oid", (F.col("pos") + 1).cast("int").alias("room_pos"), "room.room_id", "room.room_size", "room.room_capacity")
        hotel_keys = self._keys("hotels", docs.select("oid", "hotel_id", "hotel_name"), number)
        room_keys = self._keys("rooms", rooms, number)
        people = self._keys("guests", stays.select(PERSON).distinct(), number)
        people = people.select("guest_key", *[F.col(c).alias(f"_{c}") for c in PERSON])
        named = checkpointed(stays.join(people, _matches(PERSON)).select(*PLACE, "guest_key", "entries", "reserver"))
        self._store(named, "stays", number)

        reservers = named.where("reserver").select(*PLACE, F.col("guest_key").alias("reserver_key"))
        facts = (good.join(reservers, PLACE).join(hotel_keys, "oid").join(room_keys, ["oid", "room_pos"])
                 .select("hotel_key", "room_key", *PLACE, F.col("start").alias("start_date"), F.col("end").alias("end_date"),
                         F.datediff("end", "start").alias("nights"), F.size("guests").alias("guests"), "reserver_key"))
        self._store(facts, "bookings", number)

    def destinations(self) -> DataFrame:
        """Where every current booking went, ``fact`` or ``quarantine``, with the fact's measures."""
        measures = ["start_date", "end_date", "nights", "guests", "reserver_key"]
        facts = self.current("bookings").select(*PLACE, F.lit("fact").alias("destination"), *measures)
        held = self.current("quarantine").select(*PLACE, F.lit("quarantine").alias("destination"))
        return facts.unionByName(held, allowMissingColumns=True)
