"""Connected components of any edge table, in few rounds and without hot tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.common import checkpointed, discard


def connected_components(edges: DataFrame, max_rounds: int = 200) -> DataFrame:
    """``(node, component)`` for every endpoint of ``edges(a, b)``; a component is named by its smallest node.

    Randomised contraction: each round every node picks, among itself and its
    neighbours, the node with the smallest hash, and the edges are rewritten to
    link the picked nodes.  A constant share of the nodes disappears each
    round whatever the shape of the graph, so a chain of n nodes takes about
    log n rounds.  The pick is a ``min`` that Spark combines map-side, so a
    node with very many neighbours costs no task more than others.

    Self-loops make a node a component of its own, repeated edges change
    nothing and edges with a NULL end are ignored.  Not finishing within
    ``max_rounds`` raises an error rather than returning unfinished labels.
    """
    known = edges.where(F.col("a").isNotNull() & F.col("b").isNotNull()).select("a", "b")
    given = checkpointed(known.distinct())
    rest = _proper(given)
    picks: list[DataFrame] = []
    links = None
    for round_no in range(max_rounds):
        done, links = links, checkpointed(rest)
        if done is not None:
            discard(done)
        if links.isEmpty():
            break
        rank = lambda c, r=round_no: F.struct(F.xxhash64(F.col(c), F.lit(r)).alias("h"), F.col(c).alias("node"))
        both = links.union(links.select("b", "a"))
        pick = checkpointed(both.groupBy(F.col("a").alias("node")).agg(F.min(rank("b")).alias("m"))
                            .select("node", F.least(F.col("m"), rank("node"))["node"].alias("pick")))
        picks.append(pick)
        rest = _proper(links.join(pick.select(F.col("node").alias("a"), F.col("pick").alias("pa")), "a")
                       .join(pick.select(F.col("node").alias("b"), F.col("pick").alias("pb")), "b")
                       .select(F.col("pa").alias("a"), F.col("pb").alias("b")))
    else:
        raise RuntimeError(f"components are still changing after {max_rounds} rounds")

    loops = given.where(F.col("a") == F.col("b")).select(F.col("a").alias("node"), F.col("a").alias("root"))
    if not picks:
        discard(links)
        return loops.select("node", F.col("root").alias("component"))
    roots = picks[-1].select("node", F.col("pick").alias("root"))
    for pick in reversed(picks[:-1]):
        later = roots.select(F.col("node").alias("pick"), F.col("root"))
        roots = pick.join(later, "pick", "left").select("node", F.coalesce("root", "pick").alias("root"))
    roots = checkpointed(roots.union(loops.join(roots, "node", "left_anti")))
    discard(given, links, *picks)
    # Stored, so that Spark can split the join if one component holds most nodes.
    names = checkpointed(roots.groupBy("root").agg(F.min("node").alias("component")))
    return roots.join(names, "root").select("node", "component")


def _proper(edges: DataFrame) -> DataFrame:
    """Each undirected edge once, self-loops dropped."""
    return (edges.where(F.col("a") != F.col("b"))
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
