"""Safe table writers.

Spark overwrites a plain path by deleting its files first and only then
computing the result, so overwriting a table that the same plan reads
destroys the input before failing.  ``write_table`` refuses any target that
lies in a folder of the DataFrame's own input or holds one, before anything
is changed.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException


class UnsafeWriteError(ValueError):
    """Raised when a write would replace or mix with the job's own input."""


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with its scheme and in full, as the file system that holds it writes it."""
    sc = spark.sparkContext
    given = sc._jvm.org.apache.hadoop.fs.Path(path)
    return given.getFileSystem(sc._jsc.hadoopConfiguration()).makeQualified(given).toString().rstrip("/")


def input_roots(df: DataFrame) -> list[str]:
    """The folders and files that ``df`` was asked to read; the files inside the folders are not listed."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    relations = (leaves.apply(i) for i in range(leaves.size()))
    locations = [r.relation().location().rootPaths() for r in relations
                 if r.getClass().getSimpleName() == "LogicalRelation" and r.relation().getClass().getSimpleName() == "HadoopFsRelation"]
    return [paths.apply(i).toString() for paths in locations for i in range(paths.size())]


def refuse_overlap(spark: SparkSession, path: str, sources: Iterable[str]) -> None:
    """Raise ``UnsafeWriteError`` if ``path`` equals, holds or lies in any of ``sources``."""
    target = qualified(spark, path) + "/"
    for source in sources:
        read = qualified(spark, source) + "/"
        if read.startswith(target) or target.startswith(read):
            raise UnsafeWriteError(f"refusing to write to {path}: the job reads {source}")


def write_table(df: DataFrame, path: str, mode: str = "errorifexists", partition_by: list[str] | None = None,
                fmt: str = "parquet", options: dict[str, str] | None = None) -> None:
    """Create, replace or append to the table at ``path``.

    ``mode`` is one of Spark's save modes.  A target that overlaps an input of
    ``df`` is refused, whatever the mode, so a job cannot clobber or feed on
    its own source.
    """
    refuse_overlap(df.sparkSession, path, input_roots(df))
    writer = df.write.mode(mode).options(**(options or {}))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.format(fmt).save(path)


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a readable Parquet table lies at ``path``."""
    try:
        spark.read.parquet(path)
        return True
    except AnalysisException:
        return False


def snapshot(df: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` to ``path`` and return the table read back.

    Reading back pins the result: later plans start from the written files, so
    the lineage is cut and a lost executor recomputes nothing upstream.
    """
    write_table(df, path, mode=mode)
    spark: SparkSession = df.sparkSession
    return spark.read.schema(df.schema).parquet(path)


def read_back(spark: SparkSession, path: str, schema=None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)
