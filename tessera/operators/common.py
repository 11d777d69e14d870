"""Generic building blocks: stored intermediate tables and distributed surrogate keys."""

from __future__ import annotations

import uuid
import weakref

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import ensure_checkpoint_dir

def checkpointed(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``df`` once as Parquet and continue from the written files.

    The files go to ``path`` or, by default, to a fresh folder under the
    session's checkpoint folder, which on a cluster is shared storage.  Unlike
    ``Dataset.checkpoint``, which runs its input once to count and again to
    save, this computes the input a single time; reading the files back cuts
    the lineage, so a lost executor never recomputes upstream work.
    """
    spark = df.sparkSession
    target = path or f"{ensure_checkpoint_dir(spark)}/tables/{uuid.uuid4().hex}"
    df.write.mode("overwrite").parquet(target)
    saved = spark.read.schema(df.schema).parquet(target)
    if path is None:
        _own_tables[saved] = target
    return saved


# Folders written by checkpointed() in this process, by the table read back from them.
_own_tables: weakref.WeakKeyDictionary[DataFrame, str] = weakref.WeakKeyDictionary()


def discard(*tables: DataFrame) -> None:
    """Delete the files behind tables returned by ``checkpointed`` that nothing will read again.

    Only folders that this process made itself are deleted; other tables are left alone.
    """
    for table in tables:
        target = _own_tables.pop(table, None)
        if target:
            sc = table.sparkSession.sparkContext
            folder = sc._jvm.org.apache.hadoop.fs.Path(target)
            folder.getFileSystem(sc._jsc.hadoopConfiguration()).delete(folder, True)


def assign_keys(df: DataFrame, order_by: list[str] | str, key: str, start: Column | int = 0,
                partitions: int | None = None, with_count: bool = False):
    """Number the rows ``start + 1, start + 2, ...`` in increasing ``order_by`` order.

    A global ``row_number`` would pull every row into one task.  Instead the
    rows are range-partitioned on the sort key and sorted within each
    partition; each row's place inside its partition comes from
    ``monotonically_increasing_id`` (partition index in the high bits, row
    index in the low 33 bits), and each partition's offset is the sum of the
    earlier partitions' counts, a table of at most one row per partition that
    is brought to the driver and broadcast back.  The partitioned rows are
    materialised first so that every later use sees the same partition
    boundaries.  Without ``partitions`` Spark merges small partitions by their
    measured size, so that few rows make few files.  ``order_by`` must identify
    a row uniquely for the numbering to be reproducible.  With ``with_count``
    the row count comes back too.
    """
    cols = [order_by] if isinstance(order_by, str) else list(order_by)
    spark = df.sparkSession
    ranged = (
        (df.repartitionByRange(partitions, *cols) if partitions else df.repartitionByRange(*cols))
        .sortWithinPartitions(*cols)
        .withColumn("_kp", F.spark_partition_id())
        .withColumn("_kl", F.monotonically_increasing_id() - F.shiftleft(F.col("_kp").cast("long"), 33))
    )
    ranged = checkpointed(ranged)
    counts = sorted((r[0], r[1]) for r in ranged.groupBy("_kp").agg(F.count(F.lit(1))).collect())
    offsets, total = [], 0
    for part, c in counts:
        offsets.append((part, total))
        total += c
    table = spark.createDataFrame(offsets, "_kp int, _ko long")
    start_col = start if isinstance(start, Column) else F.lit(start)
    keyed = (
        ranged.join(F.broadcast(table), "_kp")
        .withColumn(key, (start_col.cast("long") + F.col("_ko") + F.col("_kl") + F.lit(1)).cast("long"))
        .drop("_kp", "_kl", "_ko")
    )
    return (keyed, total) if with_count else keyed


def running_totals(df: DataFrame, order_by: list[str], amount: str, name: str, block: int = 10_000) -> DataFrame:
    """Add ``name``: the sum of ``amount`` over all rows before, in ``order_by`` order, which must identify a row.

    Totals run inside blocks of numbered rows; only the sums of whole blocks meet in one task.
    """
    numbered = assign_keys(df, order_by, "_row").withColumn("_block", F.floor(F.col("_row") / block))
    before = lambda value, rows: F.sum(value).over(rows) - F.col(value)
    blocks = numbered.groupBy("_block").agg(F.sum(amount).alias("_sum"))
    blocks = blocks.select("_block", before("_sum", Window.orderBy("_block")).alias("_earlier"))
    inside = before(amount, Window.partitionBy("_block").orderBy("_row"))
    return (numbered.withColumn(name, inside).join(F.broadcast(blocks), "_block")
            .withColumn(name, F.col(name) + F.col("_earlier")).drop("_row", "_block", "_earlier"))


def max_or(df: DataFrame, column: str, default: int = 0) -> int:
    """The largest value of ``column`` (one scalar brought to the driver), or ``default``."""
    v = df.agg(F.max(column)).first()[0]
    return default if v is None else int(v)
