"""Replaying a log of requests on the property graph without going through it one by one.

Requests depend on each other: an edge needs nodes that may have been created
earlier in the log, and an unfollow removes edges that earlier requests made.
Instead of replaying the log in order, every node and edge is stored with the
request that made it (``born``), and an edge also ends at a request.  What a
request acts on then follows from joins on keys, for all requests at once.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.common import assign_keys, checkpointed, max_or
from tessera.operators.graph import EDGE_TYPES, create_nodes, photos, typed, users
from tessera.sources.tables import SOCIAL_EDGES, SOCIAL_NODES

# When nodes and edges were made that the log found in the graph.
BEFORE = -(1 << 63)


class Replay(NamedTuple):
    """The graph after the last request, and how many nodes or edges each request touched."""

    nodes: DataFrame
    edges: DataFrame
    affected: DataFrame


def _created_edges(requests: DataFrame, nodes: DataFrame) -> DataFrame:
    """An edge for every source and target that existed when an edge was requested."""
    target = F.when(F.col("rel_type") == "FOLLOWS", "User").otherwise("Photo")
    asked = requests.where((F.col("action") == "create_edge") & F.col("rel_type").isin(*EDGE_TYPES)).select(
        F.col("request_id").alias("born"), F.col("requested_at").alias("created_at"), "rel_type", "key", "target_key",
        target.alias("target_label"), F.when(F.col("rel_type") == "COMMENTED", F.col("text")).alias("text"))
    sources = users(nodes).select(F.col("node_id").alias("src"), "key", F.col("born").alias("src_born"))
    targets = nodes.select(F.col("node_id").alias("dst"), F.col("label").alias("target_label"), F.col("key").alias("target_key"),
                           F.col("born").alias("dst_born"))
    return (asked.join(sources, "key").where(F.col("src_born") < F.col("born"))
            .join(targets, ["target_label", "target_key"]).where(F.col("dst_born") < F.col("born"))
            .select("born", "src", "dst", "rel_type", "text", "created_at", "key", "target_key"))


def _ended_follows(follows: DataFrame, unfollows: DataFrame) -> DataFrame:
    """``edge_id`` and ``request_id`` of the first unfollow by the edge's source after the edge was made.

    ``follows`` has ``edge_id``, ``key`` and ``born``, ``unfollows`` ``key``
    and ``request_id``.  The search runs over the different times at which a
    key's edges were made, so a user who follows very many others costs one row.
    """
    concerned = checkpointed(follows.join(unfollows.select("key").distinct(), "key", "left_semi"))
    none = F.lit(None).cast("long")
    times = concerned.select("key", F.col("born").alias("at"), none.alias("request_id")).distinct().unionByName(
        unfollows.select("key", F.col("request_id").alias("at"), "request_id"))
    from_here = Window.partitionBy("key").orderBy(F.col("at").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ends = checkpointed(times.withColumn("end", F.last("request_id", ignorenulls=True).over(from_here))
                        .where(F.col("request_id").isNull() & F.col("end").isNotNull())
                        .select("key", F.col("at").alias("born"), F.col("end").alias("request_id")))
    return concerned.join(ends, ["key", "born"]).select("edge_id", "request_id")


def _rewritten_comments(comments: DataFrame, rewrites: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The last text given to each comment, and the number of comments that each rewrite found.

    ``comments`` has ``edge_id``, ``key``, ``target_key`` and ``born``,
    ``rewrites`` the keys, ``request_id`` and ``text``.  Comments are counted
    by the time they were made and added up along the log, so many rewrites of
    many comments never meet one by one.
    """
    pair = ["key", "target_key"]
    latest = checkpointed(rewrites.groupBy(*pair).agg(F.max(F.struct("request_id", "text")).alias("last")))
    concerned = checkpointed(comments.join(latest, pair))
    made = concerned.groupBy(*pair, F.col("born").alias("at")).agg(F.count(F.lit(1)).alias("n")).withColumn(
        "request_id", F.lit(None).cast("long"))
    asked = rewrites.select(*pair, F.col("request_id").alias("at"), F.lit(0).cast("long").alias("n"), "request_id")
    so_far = Window.partitionBy(*pair).orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = (made.unionByName(asked).withColumn("affected", F.sum("n").over(so_far))
             .where(F.col("request_id").isNotNull()).select("request_id", "affected"))
    texts = concerned.where(F.col("last.request_id") > F.col("born")).select("edge_id", F.col("last.text").alias("new_text"))
    return texts, found


def replay(requests: DataFrame, nodes: DataFrame, edges: DataFrame) -> Replay:
    """The graph after all ``requests``, applied in order of ``request_id``, and what each of them did.

    * ``create_node`` adds a node with ``label`` User or Photo and ``key``;
    * ``create_edge`` adds an edge of ``rel_type`` from every user with ``key``
      to every user (FOLLOWS) or photo (other types) with ``target_key``; only
      comments keep a ``text``;
    * ``set_comment_text`` gives ``text`` to all comments from users with
      ``key`` to photos with ``target_key``;
    * ``delete_follows`` removes every FOLLOWS edge from users with ``key``.

    A request acts on what exists at its time.  Keys match exactly, a NULL key
    matches nothing, and other actions, labels and types change nothing.
    """
    act = lambda action: requests.where(F.col("action") == action)
    made = create_nodes(act("create_node").select("request_id", "label", "key", "requested_at"), nodes, edges)
    graph = checkpointed(nodes.withColumn("born", F.lit(BEFORE)).unionByName(made.select(
        "node_id", "label", "key", F.col("requested_at").alias("created_at"), F.col("request_id").alias("born"))))
    new = assign_keys(_created_edges(requests, graph), ["born", "src", "dst"], "edge_id", start=max_or(edges, "edge_id"))

    by_source = users(nodes).select(F.col("node_id").alias("src"), "key")
    by_target = photos(nodes).select(F.col("node_id").alias("dst"), F.col("key").alias("target_key"))
    known = lambda rel: typed(edges, rel).select("edge_id", "src", "dst", F.lit(BEFORE).alias("born")).join(by_source, "src")
    follows = known("FOLLOWS").select("edge_id", "key", "born").unionByName(typed(new, "FOLLOWS").select("edge_id", "key", "born"))
    ended = checkpointed(_ended_follows(follows, act("delete_follows").where(F.col("key").isNotNull()).select("key", "request_id")))
    columns = ["edge_id", "key", "target_key", "born"]
    comments = known("COMMENTED").join(by_target, "dst").select(columns).unionByName(typed(new, "COMMENTED").select(columns))
    texts, rewritten = _rewritten_comments(
        comments, act("set_comment_text").where(F.col("key").isNotNull() & F.col("target_key").isNotNull())
        .select("key", "target_key", "request_id", "text"))

    changes = texts.withColumn("gone", F.lit(False)).unionByName(
        ended.select("edge_id", F.lit(None).cast("string").alias("new_text"), F.lit(True).alias("gone")))
    every = edges.select(SOCIAL_EDGES.fieldNames()).unionByName(new.select(SOCIAL_EDGES.fieldNames()))
    after = (every.join(changes, "edge_id", "left").where(~F.coalesce("gone", F.lit(False)))
             .withColumn("text", F.when(F.col("gone").isNotNull(), F.col("new_text")).otherwise(F.col("text"))))

    count = lambda df, request: df.groupBy(F.col(request).alias("request_id")).agg(F.count(F.lit(1)).alias("affected"))
    counts = count(made, "request_id").unionByName(count(new, "born")).unionByName(count(ended, "request_id")).unionByName(rewritten)
    affected = requests.select("request_id").join(counts, "request_id", "left").select(
        "request_id", F.coalesce("affected", F.lit(0)).cast("long").alias("affected"))
    return Replay(graph.select(SOCIAL_NODES.fieldNames()), after.select(SOCIAL_EDGES.fieldNames()), affected)
