"""Finding the member that a mistyped visit most likely belongs to."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.common import checkpointed


def name_words(*names: str) -> Column:
    """The lower-cased words of names, sorted, repeats included; NULL if a name is NULL."""
    whole = F.lower(F.concat(*[x for name in names for x in (F.lit(" "), F.col(name))]))
    return F.array_sort(F.filter(F.split(whole, " "), lambda w: w != ""))


def suggest_members(rows: DataFrame, members: DataFrame) -> DataFrame:
    """``v_id``, ``basis`` and ``member_id`` for every row of ``rows(v_id, personal_code, visitor_name)``.

    ``code``: the member's personal code equals the row's but for case and
    outer blanks, and the visitor's name has only words of that member.
    ``name``: no such member, but exactly one has the same words in any order.
    ``none``: neither.  Of several members under ``code`` the smallest id is taken.

    Both are joins on a key, the plain code and the sorted words, so no visit
    is compared with all members.
    """
    code = F.lower(F.trim("personal_code"))
    asked = rows.select("v_id", code.alias("code"), name_words("visitor_name").alias("words"))
    known = members.select("member_id", code.alias("code"), name_words("last_name", "first_name").alias("words"))
    by_code = (asked.where(F.size("words") > 0).join(known.withColumnRenamed("words", "own"), "code")
               .where(F.size(F.array_except("words", "own")) == 0)
               .groupBy("v_id").agg(F.min("member_id").alias("by_code")))
    alone = checkpointed(known.where(F.size("words") > 0).groupBy("words").agg(
        F.count(F.lit(1)).alias("n"), F.min("member_id").alias("by_name")).where(F.col("n") == 1).drop("n"))
    found = asked.join(alone, "words", "left").join(checkpointed(by_code), "v_id", "left")
    basis = F.when(F.col("by_code").isNotNull(), "code").when(F.col("by_name").isNotNull(), "name").otherwise("none")
    return found.select("v_id", basis.alias("basis"), F.coalesce("by_code", "by_name").alias("member_id"))
