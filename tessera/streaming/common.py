"""Streaming plumbing shared by the streaming jobs.

Sources are file streams of Parquet tables read with their declared schema.
Sinks are ``foreachBatch`` bodies whose writes go to folders named after the
micro-batch's epoch and are overwritten whole, so a micro-batch replayed after
a failure rewrites exactly what its first attempt wrote.  Offsets, and for
stateful aggregations the state store, live in the query's checkpoint
folder, so a restarted query continues where it stopped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.sources.sinks import write_table
from tessera.sources.tables import SCHEMAS

# Files that one micro-batch may take.
FILES_PER_TRIGGER = 1000


def stream_table(spark: SparkSession, source_dir: str, name: str, files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """A streaming DataFrame over the Parquet files of table ``name`` in ``source_dir``.

    A table is a file ``<name>.parquet``, a folder of that name with any
    number of part files, or several of either named ``<name>-*.parquet``.
    New files are picked up as they appear, oldest first.
    """
    return (spark.readStream.schema(SCHEMAS[name])
            .option("maxFilesPerTrigger", files_per_trigger)
            .parquet(f"{source_dir}/{name}*.parquet"))


def run_available(stream: DataFrame, body: Callable[[DataFrame, int], None], checkpoint: str,
                  output_mode: str = "append") -> None:
    """Process everything the source holds now, in micro-batches, then stop."""
    q = (stream.writeStream.outputMode(output_mode).foreachBatch(body)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()


def write_epoch(batch: DataFrame, root: str, epoch: int) -> None:
    """Write what a micro-batch adds to the state table ``root``, replacing an earlier attempt."""
    write_table(batch, f"{root}/epoch={epoch}", mode="overwrite")


def read_epochs(spark: SparkSession, root: str, schema: T.StructType, before: int | None = None) -> DataFrame:
    """The state table ``root`` with an ``epoch`` column; only epochs below ``before`` if given.

    The folders to read are picked by name, so a half-written later epoch is
    never touched.
    """
    with_epoch = T.StructType([*schema.fields, T.StructField("epoch", T.LongType())])
    sc = spark.sparkContext
    folder = sc._jvm.org.apache.hadoop.fs.Path(root)
    store = folder.getFileSystem(sc._jsc.hadoopConfiguration())
    names = [s.getPath().getName() for s in store.listStatus(folder)] if store.exists(folder) else []
    numbers = sorted(int(n.removeprefix("epoch=")) for n in names if n.startswith("epoch="))
    wanted = [f"{root}/epoch={n}" for n in numbers if before is None or n < before]
    if not wanted:
        return spark.createDataFrame([], with_epoch)
    return spark.read.schema(with_epoch).option("basePath", root).parquet(*wanted)


def latest_per_key(updates: DataFrame, keys: list[str], order: str = "epoch") -> DataFrame:
    """The row of the largest ``order`` per key, as an aggregate combined map-side."""
    vals = [c for c in updates.columns if c not in keys and c != order]
    w = F.max_by(F.struct(*vals), F.col(order)).alias("_v")
    return updates.groupBy(*keys).agg(w).select(*keys, *[F.col(f"_v.{c}").alias(c) for c in vals])


def running_counts(rows: DataFrame, keys: list[str], name: str, state_dir: str) -> DataFrame:
    """Row counts per ``keys`` of the stream ``rows``, kept across micro-batches and restarts.

    A streaming aggregation without a watermark: Spark keeps every count in
    its state store, so rows count however late they come, and each
    micro-batch writes only the keys it changed.
    """
    counted = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))
    updates = f"{state_dir}/updates"
    run_available(counted, lambda batch, epoch: write_epoch(batch, updates, epoch), f"{state_dir}/_checkpoint", "update")
    return latest_per_key(read_epochs(rows.sparkSession, updates, counted.schema), keys)
