"""Approximate nearest neighbours by inner product, with multi-index hashing.

Vectors are dealt out in blocks of bounded size.  A task indexes the binary
codes of its block, takes the queries in blocks as well, retrieves every code
within a Hamming radius of a query and ranks the vectors behind them by their
exact inner product.  The best of all blocks are then put together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs
import pyarrow.parquet
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.multi_index import MultiIndex, RotatedCodes, learned_radius
from tessera.session import new_run_dir

# Vectors that the codes and the radius are learned from, about.
TRAINING_VECTORS = 5_000
# Vectors indexed, and queries held, by a task at once.
BLOCK_VECTORS = 10_000
# Share of true neighbours that the radius should cover.
COVERAGE = 0.98


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: not NULL, no NULL or non-finite component, not all zero."""
    number = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce(F.forall(vector, number) & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(lists: pa.ChunkedArray | pa.Array) -> np.ndarray:
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    return lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(lists), -1)


def _best(index: MultiIndex, vectors: np.ndarray, ids: np.ndarray, query: np.ndarray, code: np.ndarray, query_id: int, k: int):
    """Up to ``k`` best ids and scores of one block for a query, ties to the smaller id."""
    found = index.within_radius(code)
    found = found[ids[found] != query_id]
    if len(found) < k:
        # Too few codes are that near; the block is then ranked whole.
        found = np.flatnonzero(ids != query_id)
    scores = np.einsum("ij,j->i", vectors[found], query)
    if len(found) > k:
        good = scores >= np.partition(scores, -k)[-k]
        found, scores = found[good], scores[good]
    order = np.lexsort((ids[found], -scores))[:k]
    return ids[found[order]], scores[order]


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20, coverage: float = COVERAGE) -> DataFrame:
    """The ``k`` nearest of ``vectors`` for each of ``queries``: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both have ``vec_id`` and ``embedding``.  ``score`` is the inner product in
    double precision; ties go to the smaller id.  A vector is no neighbour of
    the query with its own id.  With fewer than ``k`` candidates all are
    returned.  Vectors without a direction (see ``usable``), without an id, or
    of another length than most take no part.
    """
    spark = vectors.sparkSession
    known = lambda df: df.select("vec_id", "embedding").where(F.col("vec_id").isNotNull() & usable(F.col("embedding")))
    size = F.size("embedding")
    length = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda a, x: a + x.cast("double") * x))
    width = known(vectors).agg(F.mode(size)).first()[0]
    result = "query_id long, rank int, vec_id long, score double"
    if width is None:
        return spark.createDataFrame([], result)
    rows = known(vectors).where(size == width)
    n, norm = rows.agg(F.count(F.lit(1)), F.max(length)).first()
    drawn = rows.sample(min(1.0, TRAINING_VECTORS / n), seed=3).select("embedding").limit(2 * TRAINING_VECTORS).toArrow()
    if n and not len(drawn):
        drawn = rows.select("embedding").limit(1).toArrow()
    sample = _matrix(drawn["embedding"])
    codes = RotatedCodes(sample, norm)
    radius = learned_radius(codes, sample, k, coverage)
    folder = new_run_dir(spark, "queries")
    known(queries).where(size == width).write.option("maxRecordsPerFile", BLOCK_VECTORS).parquet(folder)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n_held = [], 0
        for batch in batches:
            held.append(batch)
            n_held += batch.num_rows
            if n_held >= BLOCK_VECTORS:
                yield from search_block(pa.Table.from_batches(held))
                held, n_held = [], 0
        if n_held:
            yield from search_block(pa.Table.from_batches(held))

    def search_block(block: pa.Table) -> Iterator[pa.RecordBatch]:
        there, ids = _matrix(block["embedding"]), block["vec_id"].to_numpy()
        index = MultiIndex(codes.of(there), radius)
        store, root = pyarrow.fs.FileSystem.from_uri(folder)
        for file in store.get_file_info(pyarrow.fs.FileSelector(root)):
            if not file.base_name.endswith(".parquet"):
                continue
            with store.open_input_file(file.path) as source:
                asked = pyarrow.parquet.read_table(source)
            if not len(asked):
                continue
            wanted, names = _matrix(asked["embedding"]), asked["vec_id"].to_numpy()
            found = [_best(index, there, ids, q, c, i, k) for q, c, i in zip(wanted, codes.of_queries(wanted), names)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(names, [len(f) for f, _ in found])), pa.array(np.concatenate([f for f, _ in found])),
                 pa.array(np.concatenate([s for _, s in found]))], ["query_id", "vec_id", "score"])

    found = rows.repartition(-(-n // BLOCK_VECTORS)).mapInArrow(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector of the embedding table, by id."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 20 == 0))
