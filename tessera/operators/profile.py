"""Column profiles: missing and distinct values per column."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def column_profile(df: DataFrame) -> DataFrame:
    """One row per column of ``df``: ``null_count`` and exact ``distinct_count`` of non-NULL values.

    Each column is counted per value on its own, reading no other column, so a
    task holds the values of one column at a time.  That aggregate combines
    map-side, and repeated values collapse before the shuffle.
    """
    def profile(column: str) -> DataFrame:
        per_value = df.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n"))
        return per_value.agg(
            F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).cast("long").alias("null_count"),
            F.count("value").cast("long").alias("distinct_count"),
        ).select(F.lit(column).alias("column_name"), "null_count", "distinct_count")

    return reduce(DataFrame.unionByName, map(profile, df.columns))
