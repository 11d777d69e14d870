"""Near-duplicate embeddings, found with a forest of random-projection trees.

Vectors of a group (those with equal labels) are dealt out to the leaves of
several trees.  Vectors are compared within leaves only, and every pair found
is verified by its cosine.  Exact copies are folded into one vector first.  A
leaf yields a count for each vector and one link for each vector that joins a
set, never all its pairs, so a dense cluster costs no more rows than others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.neighbours import usable
from tessera.llm.projection_forest import ProjectionForest, compare_leaf
from tessera.operators.common import checkpointed, discard
from tessera.operators.components import connected_components

MIN_COSINE = 0.93
TREES = 6
# Vectors that the splits are placed by, about; bounds what the driver holds.
TRAINING_VECTORS = 10_000
# Vectors that a leaf should hold, and the most that a task compares with each other.
LEAF_VECTORS = 1_000
BLOCK_VECTORS = 4_000


def _matrix(lists: pa.Array) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def _fit_forest(vectors: DataFrame, n: int, min_cosine: float, trees: int) -> ProjectionForest:
    """Fit on about ``TRAINING_VECTORS`` random vectors.

    Along a random direction two vectors at the threshold are apart by their
    distance over the root of the number of dimensions, typically; half of
    that on each side of a split keeps most such pairs together.
    """
    drawn = vectors.sample(min(1.0, TRAINING_VECTORS / n), seed=3).select("embedding").limit(2 * TRAINING_VECTORS).toArrow()
    if not len(drawn):
        drawn = vectors.select("embedding").limit(1).toArrow()
    sample = _matrix(drawn["embedding"].combine_chunks())
    return ProjectionForest(sample, trees, np.sqrt(2 * max(0.0, 1 - min_cosine) / sample.shape[1]) / 2)


def _leaves(vector: Column, group: Column, splits: Column, forest: ProjectionForest) -> Column:
    """The leaves of all trees that a vector lies in, as an ascending array."""
    shared = SparkSession.active().sparkContext.broadcast(forest)

    @F.arrow_udf("array<long>")
    def find(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for vectors, groups, halved in batches:
            place, leaf = shared.value.leaves(_matrix(vectors), groups.to_numpy(), halved.to_numpy())
            ends = np.searchsorted(place, np.arange(len(vectors) + 1)).astype(np.int32)
            yield pa.ListArray.from_arrays(pa.array(ends), pa.array(leaf))

    return find(vector, group, splits)


def _blocks(placed: DataFrame, block_vectors: int) -> DataFrame:
    """A row for every vector and leaf; a leaf of more than ``block_vectors`` is cut into parts and dealt out by pairs of parts."""
    dealt = placed.withColumn("leaf", F.explode("leaves"))
    large = checkpointed(dealt.groupBy("leaf").count().where(F.col("count") > block_vectors)
                         .select("leaf", F.ceil(2 * F.col("count") / block_vectors).cast("int").alias("parts")))
    own = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    pair = lambda other: F.struct(F.xxhash64("leaf", F.least(own, other), F.greatest(own, other)).alias("block"),
                                  (own != other).alias("mixed"))
    whole = F.array(F.struct(F.col("leaf").alias("block"), F.lit(False).alias("mixed")))
    cut = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), pair)
    return (dealt.join(large, "leaf", "left").withColumn("part", F.coalesce(own, F.lit(0)))
            .select("*", F.inline(F.when(F.col("parts").isNull(), whole).otherwise(cut)))
            .select("block", "mixed", "leaf", "part", "node", "copies", "embedding", "leaves"))


def _whole_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each block, from batches sorted by block."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        blocks = batch.column("block").to_numpy()
        ends = [0, *(np.flatnonzero(blocks[1:] != blocks[:-1]) + 1).tolist(), len(blocks)]
        for a, b in zip(ends, ends[1:]):
            if held and a < b and held[-1].column("block")[0].as_py() != blocks[a]:
                yield pa.Table.from_batches(held)
                held = []
            if a < b:
                held.append(batch.slice(a, b - a))
    if held:
        yield pa.Table.from_batches(held)


def _compared(placed: DataFrame, min_cosine: float, block_vectors: int) -> DataFrame:
    """``node`` and ``links``, to be added up, and ``set``, a node of the same linked set."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _whole_blocks(batches):
            if len(block) < 2:
                continue
            column = {c: block[c].combine_chunks() for c in block.column_names}
            node, ends, names = column["node"].to_numpy(), column["leaves"].offsets.to_numpy(), column["leaves"].values.to_numpy()
            links, label = compare_leaf(column["leaf"][0].as_py(), _matrix(column["embedding"]), column["copies"].to_numpy(),
                                        [names[a:b] for a, b in zip(ends, ends[1:])],
                                        column["part"].to_numpy() if column["mixed"][0].as_py() else None, min_cosine)
            some = (links > 0) | (label != np.arange(len(label)))
            yield pa.RecordBatch.from_arrays([pa.array(node[some]), pa.array(links[some]), pa.array(node[label[some]])],
                                             ["node", "links", "set"])

    together = _blocks(placed, block_vectors).repartition("block").sortWithinPartitions("block")
    return together.mapInArrow(search, "node long, links long, set long")


def near_duplicate_embeddings(vectors: DataFrame, min_cosine: float = MIN_COSINE, trees: int = TREES,
                              leaf_vectors: int = LEAF_VECTORS, block_vectors: int = BLOCK_VECTORS) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row of ``vectors(vec_id, embedding, label)``.

    Rows with equal labels are linked if the cosine of their vectors is at
    least ``min_cosine``.  ``n_links`` counts the other rows linked directly,
    exact copies included; ``component_id`` is the smallest ``vec_id`` that
    links lead to, and the row with it is ``kept``.  Rows without a label or a
    direction (see ``usable``), or with vectors of another length than most,
    are linked with nothing.  Repeated rows count as copies.  Further columns
    are ignored.
    """
    given = vectors.select("vec_id", "embedding", "label")
    fit = F.col("label").isNotNull() & usable(F.col("embedding"))
    width = given.where(fit).agg(F.mode(F.size("embedding"))).first()[0]
    unlinked = lambda df: df.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"),
                                    F.lit(True).alias("kept"))
    if width is None:
        return unlinked(given)
    fit = F.coalesce(fit & (F.size("embedding") == width), F.lit(False))
    rows = given.where(fit)
    # Nodes: different vectors of a label, with a number of their own that is stored with them.
    nodes = checkpointed(rows.groupBy("label", "embedding").agg(F.count(F.lit(1)).alias("copies"), F.min("vec_id").alias("first_id"))
                         .withColumn("node", F.monotonically_increasing_id()))
    sizes = checkpointed(nodes.groupBy("label").agg(F.count(F.lit(1)).alias("size")))
    forest = _fit_forest(nodes, nodes.count(), min_cosine, trees)
    splits = F.greatest(F.lit(0), F.ceil(F.log2(F.col("size") / leaf_vectors))).cast("int")
    placed = checkpointed(nodes.join(sizes, "label").select(
        "node", "copies", "embedding", _leaves(F.col("embedding"), F.xxhash64("label"), splits, forest).alias("leaves")))
    found = checkpointed(_compared(placed, min_cosine, block_vectors))
    groups = connected_components(found.select(F.col("node").alias("a"), F.col("set").alias("b")))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    known = checkpointed(nodes.join(links, "node", "left").join(groups, "node", "left").select(
        "label", "embedding", "first_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "node").alias("component")))
    discard(placed, found, sizes, nodes)
    smallest = checkpointed(known.groupBy("component").agg(F.min("first_id").alias("component_id")))
    named = checkpointed(known.join(smallest, "component").select("label", "embedding", "n_links", "component_id"))
    linked = rows.join(named, ["label", "embedding"]).select(
        "vec_id", "n_links", "component_id", (F.col("vec_id") == F.col("component_id")).alias("kept"))
    discard(known, smallest)
    return linked.unionByName(unlinked(given.where(~fit)))


def embedding_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group the near-duplicates among the vectors of the embedding table that share a label."""
    return near_duplicate_embeddings(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
