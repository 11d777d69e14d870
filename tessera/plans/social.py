"""Property-graph jobs over ``social_nodes`` and ``social_edges``.

Jobs about "a named user" take the user's name as a parameter; several users
may share it, and each of them is a seed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import approx, graph
from tessera.operators.account_purge import purge_inactive
from tessera.operators.graph_log import replay
from tessera.operators.taste import recommend_photos
from tessera.session import new_run_dir
from tessera.sources.sinks import read_back, write_table
from tessera.sources.tables import SOCIAL_EDGES, SOCIAL_NODES, Tables

# Default parameters of the named-user jobs: the most followed account, and
# the comment rewrite of one of its comments.
DEFAULT_USER = "Zyra Quellen"
DEFAULT_FILENAME = "photo_ee0277eb99.png"
DEFAULT_TEXT = "Very Good"

# Accounts without any act of their own from here on are deleted by the purge.
ACTIVE_SINCE = dt.datetime(2025, 1, 1)


def _graph(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    t = Tables(spark, tables_dir)
    return t.social_nodes, t.social_edges


def social_graph_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the graph: write nodes, kept edges and rejected edges with their status; return each edge's status."""
    nodes, edges = _graph(spark, tables_dir)
    run = new_run_dir(spark, "graph_load")
    status = graph.edge_status(edges, nodes)
    write_table(nodes, f"{run}/nodes")
    write_table(status, f"{run}/edges_checked", partition_by=["status"])
    checked = read_back(spark, f"{run}/edges_checked")
    write_table(checked.where(F.col("status") == "kept").select(SOCIAL_EDGES.fieldNames()), f"{run}/edges")
    write_table(checked.where(F.col("status") != "kept"), f"{run}/edges_rejected")
    return checked.select("edge_id", "status")


def missing_node_create(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The node table after adding a placeholder user for every follow target that is no node."""
    nodes, edges = _graph(spark, tables_dir)
    path = f"{new_run_dir(spark, 'nodes')}/nodes"
    write_table(nodes, path)
    stored = read_back(spark, path, SOCIAL_NODES)
    new = graph.missing_follow_targets(edges, stored).withColumn("created_at", F.current_timestamp().cast("timestamp_ntz"))
    write_table(new.select(SOCIAL_NODES.fieldNames()), f"{path}_added")
    added = read_back(spark, f"{path}_added", SOCIAL_NODES)
    return stored.unionByName(added).select("node_id", "label", "key")


def edge_create_by_key(spark: SparkSession, tables_dir: str, requests: DataFrame) -> DataFrame:
    """Append LIKED edges for ``requests(name, filename)`` naming a user and a photo by key; return per-pair edge counts."""
    nodes, edges = _graph(spark, tables_dir)
    likes = requests.select(F.col("name").alias("key"), F.col("filename").alias("target_key"), F.lit("LIKED").alias("rel_type"),
                            F.lit(None).cast("string").alias("text"))
    wanted = graph.requested_edges(likes, nodes)
    write_table(graph.materialise_edges(wanted, edges), f"{new_run_dir(spark, 'edge_create')}/edges_added",
                options={"parquet.writer.version": "v2"})  # Stores ids that follow each other as differences.
    return wanted.select("src", "dst", "edges")


def graph_request_apply(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the request log to the graph, write the resulting tables, and return how much each request changed."""
    nodes, edges = _graph(spark, tables_dir)
    result = replay(Tables(spark, tables_dir).graph_requests, nodes, edges)
    run = new_run_dir(spark, "graph_requests")
    write_table(result.nodes, f"{run}/nodes")
    write_table(result.edges, f"{run}/edges")
    write_table(result.affected, f"{run}/affected")
    return read_back(spark, f"{run}/affected", result.affected.schema)


def inactive_account_purge(spark: SparkSession, tables_dir: str, since: dt.datetime = ACTIVE_SINCE) -> DataFrame:
    """Delete accounts that did nothing from ``since`` on, with their photos and edges; returns what went.

    The nodes and edges that remain are written.
    """
    t = Tables(spark, tables_dir)
    nodes, edges = purge_inactive(t.social_nodes, t.social_edges, since)
    run = new_run_dir(spark, "account_purge")
    write_table(nodes.where(~F.col("removed")).drop("removed"), f"{run}/nodes")
    write_table(edges.where(~F.col("removed")).drop("removed"), f"{run}/edges")
    gone = lambda df, kind, key: df.where("removed").select(F.lit(kind).alias("kind"), F.col(key).alias("id"))
    return gone(nodes, "node", "node_id").unionByName(gone(edges, "edge", "edge_id"))


def photo_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten photos for every user who has liked any, learned from all likes."""
    nodes, edges = _graph(spark, tables_dir)
    return recommend_photos(edges, nodes)


def comment_text_set(spark: SparkSession, tables_dir: str, user: str = DEFAULT_USER,
                     filename: str = DEFAULT_FILENAME, text: str = DEFAULT_TEXT) -> DataFrame:
    nodes, edges = _graph(spark, tables_dir)
    changed = graph.set_comment_text(edges, nodes, user, filename, text)
    path = f"{new_run_dir(spark, 'comments')}/edges"
    write_table(changed, path)
    return read_back(spark, path, SOCIAL_EDGES)


def follows_delete_for_user(spark: SparkSession, tables_dir: str, user: str = DEFAULT_USER) -> DataFrame:
    nodes, edges = _graph(spark, tables_dir)
    remaining = graph.delete_follows(edges, nodes, user)
    path = f"{new_run_dir(spark, 'follows')}/edges"
    write_table(remaining, path)
    return read_back(spark, path, SOCIAL_EDGES)


def followed_photos(spark: SparkSession, tables_dir: str) -> DataFrame:
    nodes, edges = _graph(spark, tables_dir)
    return graph.followed_photos(edges, nodes)


def photo_likes_for_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    nodes, edges = _graph(spark, tables_dir)
    return graph.likes_received(edges, nodes)


def follow_recs_co_followers(spark: SparkSession, tables_dir: str, user: str = DEFAULT_USER) -> DataFrame:
    nodes, edges = _graph(spark, tables_dir)
    return graph.recommend_co_followers(edges, nodes, graph.seeds_by_key(nodes, user))


def follow_recs_ranked(spark: SparkSession, tables_dir: str, user: str = DEFAULT_USER) -> DataFrame:
    """The ten co-follower recommendations for a named user sharing most followed accounts."""
    nodes, edges = _graph(spark, tables_dir)
    return graph.ranked_co_follower_recs(edges, nodes, graph.seeds_by_key(nodes, user))


def follow_recs_via_peers(spark: SparkSession, tables_dir: str, user: str = DEFAULT_USER) -> DataFrame:
    nodes, edges = _graph(spark, tables_dir)
    return graph.recommend_via_peers(edges, nodes, graph.seeds_by_key(nodes, user))


def follow_reach_within_hops(spark: SparkSession, tables_dir: str, user: str = DEFAULT_USER) -> DataFrame:
    nodes, edges = _graph(spark, tables_dir)
    return graph.reach_within_hops(edges, nodes, graph.seeds_by_key(nodes, user))


def user_activity_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    nodes, edges = _graph(spark, tables_dir)
    return graph.activity_summary(edges, nodes)


def graph_integrity_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    nodes, edges = _graph(spark, tables_dir)
    return graph.integrity_counts(edges, nodes)


def mutual_follow_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    nodes, edges = _graph(spark, tables_dir)
    return graph.mutual_pairs(edges, nodes)


def follow_triangle_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    nodes, edges = _graph(spark, tables_dir)
    return graph.triangle_counts(edges, nodes)


def user_pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    nodes, edges = _graph(spark, tables_dir)
    return graph.pagerank(edges, nodes)


def follow_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    nodes, edges = _graph(spark, tables_dir)
    return graph.follow_components(edges, nodes)


def follow_communities(spark: SparkSession, tables_dir: str) -> DataFrame:
    nodes, edges = _graph(spark, tables_dir)
    return graph.label_propagation(edges, nodes)


def top_liked_photos(spark: SparkSession, tables_dir: str) -> DataFrame:
    nodes, edges = _graph(spark, tables_dir)
    return graph.top_liked(edges, nodes)


def follower_count_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, edges = _graph(spark, tables_dir)
    follows = graph.typed(edges, "FOLLOWS").select("dst", "src")
    return approx.distinct_estimate(follows, ["dst"], "src", "followers_est")


# ---------------------------------------------------------------- SQL statements of the results
# DuckDB statements over views named like the input tables, stating what the
# jobs above return with their default parameters.

_USERS = "(SELECT node_id FROM social_nodes WHERE label = 'User')"
_PHOTOS = "(SELECT node_id FROM social_nodes WHERE label = 'Photo')"
_UU_FOLLOWS = f"""(SELECT DISTINCT src, dst FROM social_edges WHERE rel_type = 'FOLLOWS'
  AND src IN {_USERS} AND dst IN {_USERS})"""
_SEEDS = f"(SELECT node_id FROM social_nodes WHERE label = 'User' AND key = '{DEFAULT_USER}')"
_NEIGHBOURS = f"""(SELECT src AS u, dst AS v FROM {_UU_FOLLOWS} WHERE src <> dst
  UNION SELECT dst AS u, src AS v FROM {_UU_FOLLOWS} WHERE src <> dst)"""
_LIKES_RECEIVED = f"""SELECT u.node_id AS user_id, CAST(COALESCE((SELECT count(*) FROM social_edges p JOIN social_edges l
    ON l.dst = p.dst AND l.rel_type = 'LIKED' AND l.src IN (SELECT node_id FROM social_nodes)
  WHERE p.rel_type = 'POSTED' AND p.src = u.node_id AND p.dst IN {_PHOTOS}), 0) AS BIGINT) AS likes
FROM social_nodes u WHERE u.label = 'User'"""

EDGE_LOAD_STATUS_SQL = """SELECT e.edge_id, CASE
  WHEN e.rel_type IS NULL OR e.rel_type NOT IN ('POSTED', 'LIKED', 'COMMENTED', 'FOLLOWS') THEN 'unknown_type'
  WHEN s.node_id IS NULL OR d.node_id IS NULL THEN 'missing_endpoint'
  WHEN s.label = 'User' AND ((e.rel_type = 'FOLLOWS' AND d.label = 'User') OR (e.rel_type <> 'FOLLOWS' AND d.label = 'Photo'))
    THEN 'kept' ELSE 'wrong_label' END AS status
FROM social_edges e LEFT JOIN social_nodes s ON s.node_id = e.src LEFT JOIN social_nodes d ON d.node_id = e.dst"""

NODES_WITH_FOLLOW_PLACEHOLDERS_SQL = """SELECT node_id, label, key FROM social_nodes UNION ALL
SELECT DISTINCT dst, 'User', CAST(NULL AS VARCHAR) FROM social_edges
WHERE rel_type = 'FOLLOWS' AND dst NOT IN (SELECT node_id FROM social_nodes)"""

EDGES_WITH_COMMENT_SET_SQL = f"""SELECT e.* REPLACE (CASE WHEN e.rel_type = 'COMMENTED' AND e.src IN {_SEEDS}
  AND e.dst IN (SELECT node_id FROM social_nodes WHERE label = 'Photo' AND key = '{DEFAULT_FILENAME}')
  THEN '{DEFAULT_TEXT}' ELSE e.text END AS text) FROM social_edges e"""

EDGES_WITHOUT_USER_FOLLOWS_SQL = f"SELECT * FROM social_edges WHERE NOT (rel_type = 'FOLLOWS' AND src IN {_SEEDS})"

FOLLOWED_PHOTO_PATHS_SQL = f"""SELECT f.src AS seed, f.dst AS followed, p.dst AS photo, n.key AS filename
FROM social_edges f JOIN social_edges p ON p.src = f.dst AND p.rel_type = 'POSTED'
JOIN social_nodes n ON n.node_id = p.dst AND n.label = 'Photo'
WHERE f.rel_type = 'FOLLOWS' AND f.src IN {_USERS} AND f.dst IN {_USERS}"""

LIKES_RECEIVED_SQL = _LIKES_RECEIVED

CO_FOLLOWER_RECS_SQL = f"""SELECT DISTINCT s.src AS seed, c.src AS recommended, n.key AS recommended_name
FROM {_UU_FOLLOWS} s JOIN {_UU_FOLLOWS} c ON c.dst = s.dst JOIN social_nodes n ON n.node_id = c.src
WHERE s.src IN {_SEEDS} AND c.src <> s.src
  AND NOT EXISTS (SELECT 1 FROM {_UU_FOLLOWS} x WHERE x.src = s.src AND x.dst = c.src)"""

PEER_FOLLOW_RECS_SQL = f"""WITH peers AS (SELECT DISTINCT s.src AS seed, c.src AS c FROM {_UU_FOLLOWS} s
  JOIN {_UU_FOLLOWS} c ON c.dst = s.dst WHERE s.src IN {_SEEDS} AND c.src <> s.src)
SELECT DISTINCT p.seed, r.dst AS recommended, n.key AS recommended_name
FROM peers p JOIN {_UU_FOLLOWS} r ON r.src = p.c JOIN social_nodes n ON n.node_id = r.dst
WHERE r.dst <> p.seed AND NOT EXISTS (SELECT 1 FROM {_UU_FOLLOWS} x WHERE x.src = p.seed AND x.dst = r.dst)"""

REACH_WITHIN_THREE_HOPS_SQL = f"""WITH e AS (SELECT * FROM {_UU_FOLLOWS} WHERE src <> dst), s AS (SELECT node_id AS seed FROM {_SEEDS}),
h1 AS (SELECT s.seed, e.dst AS v FROM s JOIN e ON e.src = s.seed),
h2 AS (SELECT h1.seed, e.dst AS v FROM h1 JOIN e ON e.src = h1.v),
h3 AS (SELECT h2.seed, e.dst AS v FROM h2 JOIN e ON e.src = h2.v)
SELECT seed, v AS user_id, CAST(min(h) AS INTEGER) AS hops FROM (
  SELECT seed, v, 1 AS h FROM h1 UNION ALL SELECT seed, v, 2 FROM h2 UNION ALL SELECT seed, v, 3 FROM h3)
WHERE v <> seed GROUP BY seed, v"""

USER_ACTIVITY_SQL = f"""SELECT u.node_id AS user_id,
  (SELECT count(*) FROM social_edges e WHERE e.src = u.node_id AND e.rel_type = 'POSTED' AND e.dst IN {_PHOTOS}) AS posts,
  (SELECT count(*) FROM social_edges e WHERE e.src = u.node_id AND e.rel_type = 'LIKED' AND e.dst IN {_PHOTOS}) AS likes_given,
  (SELECT count(*) FROM social_edges e WHERE e.src = u.node_id AND e.rel_type = 'COMMENTED' AND e.dst IN {_PHOTOS}) AS comments_given,
  lr.likes AS likes_received,
  (SELECT count(*) FROM {_UU_FOLLOWS} f WHERE f.src = u.node_id) AS following,
  (SELECT count(*) FROM {_UU_FOLLOWS} f WHERE f.dst = u.node_id) AS followers
FROM social_nodes u JOIN ({_LIKES_RECEIVED}) lr ON lr.user_id = u.node_id WHERE u.label = 'User'"""

GRAPH_RULE_COUNTS_SQL = f"""WITH st AS ({EDGE_LOAD_STATUS_SQL})
SELECT 'unknown_type' AS rule, count(*) AS violations FROM st WHERE status = 'unknown_type'
UNION ALL SELECT 'missing_endpoint', count(*) FROM st WHERE status = 'missing_endpoint'
UNION ALL SELECT 'wrong_label', count(*) FROM st WHERE status = 'wrong_label'
UNION ALL SELECT 'self_follow', count(*) FROM social_edges WHERE rel_type = 'FOLLOWS' AND src = dst
UNION ALL SELECT 'parallel_edge', CAST(COALESCE(sum(n - 1), 0) AS BIGINT) FROM
  (SELECT count(*) AS n FROM social_edges GROUP BY src, dst, rel_type)
UNION ALL SELECT 'null_key', count(*) FROM social_nodes WHERE key IS NULL
UNION ALL SELECT 'shared_user_key', count(*) FROM social_nodes WHERE label = 'User' AND key IN
  (SELECT key FROM social_nodes WHERE label = 'User' AND key IS NOT NULL GROUP BY key HAVING count(*) > 1)
UNION ALL SELECT 'orphan_photo', count(*) FROM social_nodes WHERE label = 'Photo'
  AND node_id NOT IN (SELECT dst FROM social_edges WHERE rel_type = 'POSTED')
UNION ALL SELECT 'multi_poster', count(*) FROM social_nodes WHERE label = 'Photo' AND node_id IN
  (SELECT dst FROM social_edges WHERE rel_type = 'POSTED' GROUP BY dst HAVING count(DISTINCT src) >= 2)"""

MUTUAL_FOLLOW_PAIRS_SQL = f"""SELECT a.src AS user_a, a.dst AS user_b FROM {_UU_FOLLOWS} a JOIN {_UU_FOLLOWS} b
ON b.src = a.dst AND b.dst = a.src WHERE a.src < a.dst"""

TRIANGLES_PER_USER_SQL = f"""WITH nb AS {_NEIGHBOURS},
t AS (SELECT n1.u, count(*) AS c FROM nb n1 JOIN nb n2 ON n2.u = n1.u AND n1.v < n2.v
      JOIN nb n3 ON n3.u = n1.v AND n3.v = n2.v GROUP BY n1.u)
SELECT u.node_id AS user_id, CAST(COALESCE(t.c, 0) AS BIGINT) AS triangles
FROM social_nodes u LEFT JOIN t ON t.u = u.node_id WHERE u.label = 'User'"""

TOP_TEN_LIKED_PHOTOS_SQL = """SELECT CAST(row_number() OVER (ORDER BY likes DESC, photo_id) AS INTEGER) AS rank, * FROM (
  SELECT p.node_id AS photo_id, p.key AS filename,
         (SELECT count(*) FROM social_edges l WHERE l.rel_type = 'LIKED' AND l.dst = p.node_id
            AND l.src IN (SELECT node_id FROM social_nodes)) AS likes
  FROM social_nodes p WHERE p.label = 'Photo' ORDER BY likes DESC, photo_id LIMIT 10)"""


def like_stream_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Like counts per photo and day, kept by a stream over the edges."""
    from tessera.streaming.jobs import like_counts_stream
    return like_counts_stream(spark, tables_dir, new_run_dir(spark, "like_stream"))


LIKES_PER_PHOTO_AND_DAY_SQL = """SELECT dst, CAST(created_at AS DATE) AS like_date, count(*) AS likes
FROM social_edges WHERE rel_type = 'LIKED' GROUP BY dst, CAST(created_at AS DATE)"""


def follow_link_prediction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distance-two user pairs before a time cutoff, whether they follow after it, and the predicted probability."""
    from tessera.operators.learning import follow_predictions
    nodes, edges = _graph(spark, tables_dir)
    return follow_predictions(edges, nodes)


RANKED_CO_FOLLOWER_RECS_SQL = f"""WITH c AS (SELECT s.src AS seed, c.src AS recommended, count(*) AS shared
  FROM {_UU_FOLLOWS} s JOIN {_UU_FOLLOWS} c ON c.dst = s.dst
  WHERE s.src IN {_SEEDS} AND c.src <> s.src
    AND NOT EXISTS (SELECT 1 FROM {_UU_FOLLOWS} x WHERE x.src = s.src AND x.dst = c.src)
  GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY seed ORDER BY shared DESC, recommended) AS INTEGER) AS rank FROM c)
SELECT r.seed, r.rank, r.recommended, n.key AS recommended_name, r.shared
FROM r JOIN social_nodes n ON n.node_id = r.recommended WHERE r.rank <= 10"""
