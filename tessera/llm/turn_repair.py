"""Repairing conversations so that they can serve as chat training data.

A conversation should open with a system turn or none and then alternate
between user and assistant.  Logs lose, repeat, empty and cut off turns.  For
every conversation the cheapest edits that restore the order are found with
the block tables of ``edit_blocks``; Spark describes each turn in one small
number, so texts never leave the JVM.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.edit_blocks import CUT_OFF, MUST_GO, edit_tables

_BLANKS = " \t\n\x0b\x0c\r"
_LEGAL_PAIRS = ("su", "ua", "au")


def _edits(kinds: Column) -> Column:
    """The cheapest edits of an array of turn kinds, as ``cost`` and ``audit``."""
    @F.arrow_udf("struct<cost:long,audit:string>")
    def solve(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tables = edit_tables()
        for batch in arrays:
            values, ends = batch.values.to_numpy(), batch.offsets.to_numpy()
            found = [tables.repair(values[a:b]) for a, b in zip(ends, ends[1:])]
            yield pa.StructArray.from_arrays([pa.array([c for c, _ in found], pa.int64()),
                                              pa.array([a for _, a in found], pa.string())], ["cost", "audit"])

    return solve(kinds)


def _first_fault() -> Column:
    """What is wrong with a turn: ``blank``, ``duplicate``, ``truncated`` or NULL."""
    end = F.right(F.rtrim(F.col("text"), F.lit(_BLANKS)), F.lit(1))
    return (F.when(end == "", "blank").when(F.col("copy") > 1, "duplicate")
            .when(~end.isin(".", "!", "?"), "truncated"))


def _repaired(turns: Column, audit: Column) -> Column:
    """The turns after the edits of ``audit``; a turn's new role follows from the turns before it."""
    edits = F.filter(F.split(audit, ""), lambda e: e != "")
    role = lambda done: F.when(F.element_at(done, -1)["role"].startswith("u"), "assistant").otherwise("user")
    empty = F.array().cast("array<struct<role:string,text:string>>")
    start = F.struct(F.lit(0).alias("used"), empty.alias("done"))

    def step(state: Column, edit: Column) -> Column:
        turn, done = F.get(turns, state["used"]), state["done"]
        new_role = F.when(F.size(done) == 0, "user").otherwise(role(done))
        new = F.struct(F.when(edit == "K", turn["role"]).otherwise(new_role).alias("role"),
                       F.when(edit == "I", "").otherwise(turn["text"]).alias("text"))
        return F.struct((state["used"] + F.when(edit == "I", 0).otherwise(1)).alias("used"),
                        F.when(edit == "D", done).otherwise(F.concat(done, F.array(new))).alias("done"))

    return F.aggregate(edits, start, step, lambda state: state["done"])


def repair_conversations(messages: DataFrame) -> DataFrame:
    """Every conversation of ``messages(conv_id, turn, role, text)`` with its faults and its cheapest repair.

    Turns are taken by ``turn``, NULL first, equal ones by role and text.  A
    turn's first fault counts: ``blank`` (white space only), ``duplicate``
    (role and text were there before) or ``truncated`` (does not end in one of
    ``.!?``).  ``gaps`` are turn numbers missing between the first and the last
    one, ``illegal`` the neighbouring turns whose roles do not follow each other.

    ``cost`` is the least cost of a repair and ``audit`` its edits: K keeps a
    turn, R gives it the role user or assistant (2), D deletes it (3, and a
    must for blank and duplicate turns) and I puts in an empty turn (2); a
    truncated turn that stays costs 1.  Of equally cheap repairs the
    alphabetically first is taken.  ``messages`` is the repaired conversation,
    an array of ``role`` and ``text``.  NULL roles and texts count as empty;
    further columns are ignored; an empty table gives an empty result.
    """
    given = messages.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    # Dealt out by conversation once: the copies of a turn lie in the same partition.
    copies = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    seen = given.repartition("conv_id").withColumn("copy", F.row_number().over(copies)).withColumn("fault", _first_fault())
    initial = F.left("role", F.lit(1))
    kind = (F.when(F.col("fault").isin("blank", "duplicate"), MUST_GO)
            .otherwise(F.when(initial == "s", 1).when(initial == "u", 2).when(initial == "a", 3).otherwise(0)
                       + F.when(F.col("fault") == "truncated", CUT_OFF).otherwise(0)))
    turn = F.struct("turn", "role", "text", "copy", kind.cast("tinyint").alias("kind"))
    count = lambda fault: F.count_if(F.col("fault") == fault).alias(fault)
    grouped = seen.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(turn)).alias("turns"), count("blank"), count("duplicate"), count("truncated"),
        (F.max("turn") - F.min("turn") + 1).alias("span"))
    numbers = F.size(F.array_distinct(F.filter(F.col("turns.turn"), lambda t: t.isNotNull())))
    pairs = F.transform("turns", lambda t, i: F.concat(F.left(t["role"], F.lit(1)), F.left(F.get("turns", i + 1)["role"], F.lit(1))))
    solved = grouped.withColumn("edits", _edits(F.col("turns.kind")))
    return solved.select(
        "conv_id", F.coalesce(F.col("span") - numbers, F.lit(0)).cast("long").alias("gaps"), "blank", "duplicate", "truncated",
        F.size(F.filter(pairs, lambda p: ~p.isin(*_LEGAL_PAIRS))).cast("long").alias("illegal"),
        "edits.cost", "edits.audit", _repaired(F.col("turns"), F.col("edits.audit")).alias("messages"))


def repair_digests(messages: DataFrame, conversations: DataFrame) -> DataFrame:
    """The repair of every ``conv_id`` of ``conversations``, with a digest of the repaired turns instead of the turns.

    A conversation without any message has zero faults, no edits and the digest of an empty text.
    """
    said = F.array_join(F.transform("messages", lambda m: F.concat(m["role"], F.lit(":"), m["text"])), "\n")
    repaired = repair_conversations(messages).withColumn("repaired_sha256", F.sha2(F.encode(said, "UTF-8"), 256)).drop("messages")
    counts = {c: 0 for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")}
    nothing = F.sha2(F.encode(F.lit(""), "UTF-8"), 256)
    return (conversations.select("conv_id").distinct().join(repaired, "conv_id", "left").fillna({**counts, "audit": ""})
            .withColumn("repaired_sha256", F.coalesce("repaired_sha256", nothing)))
