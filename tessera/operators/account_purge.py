"""Removing accounts that have done nothing for long, with their photos and every edge attached."""

from __future__ import annotations

import datetime as dt
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.common import checkpointed
from tessera.operators.graph import ids, photos, typed, users


class Purge(NamedTuple):
    """All nodes and edges of a graph, with ``removed`` true for those to delete."""

    nodes: DataFrame
    edges: DataFrame


def purge_inactive(nodes: DataFrame, edges: DataFrame, since: dt.datetime) -> Purge:
    """Judge which nodes and edges go if users without any act of their own from ``since`` on are deleted.

    An act is joining or making an edge of any type.  A photo goes if somebody
    posted it and all who did are deleted; an edge goes with either end.  Users
    are judged once, on the given graph.

    The deleted ids are stored before edges are joined with them, so that Spark
    can split the edges of a very popular account over many tasks.
    """
    recent = F.col("created_at") >= F.lit(since).cast("timestamp_ntz")
    active = edges.where(recent).select(F.col("src").alias("node_id")).distinct()
    inactive = checkpointed(ids(users(nodes).where(~recent).join(active, "node_id", "left_anti"), "src"))
    posters = typed(edges, "POSTED").select("src", "dst").join(inactive.withColumn("gone", F.lit(True)), "src", "left")
    orphaned = (posters.groupBy(F.col("dst").alias("node_id")).agg(F.bool_and(F.coalesce("gone", F.lit(False))).alias("gone"))
                .where("gone").join(ids(photos(nodes), "node_id"), "node_id", "left_semi"))
    gone = checkpointed(inactive.select(F.col("src").alias("node_id")).union(orphaned.select("node_id")))

    def mark(df: DataFrame, key: str) -> DataFrame:
        return df.join(gone.select(F.col("node_id").alias(key), F.lit(True).alias(f"{key}_gone")), key, "left")

    judged_nodes = mark(nodes, "node_id").select(*nodes.columns, F.col("node_id_gone").isNotNull().alias("removed"))
    judged_edges = mark(mark(edges, "src"), "dst").select(
        *edges.columns, (F.col("src_gone").isNotNull() | F.col("dst_gone").isNotNull()).alias("removed"))
    return Purge(checkpointed(judged_nodes), checkpointed(judged_edges))
