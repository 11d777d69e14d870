"""Graph patterns on a small hand-traced graph, and the iterative algorithms against plain Python."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from tessera.operators import graph as G
from tessera.sources.tables import SOCIAL_EDGES, SOCIAL_NODES

AT = dt.datetime(2024, 1, 1)
USERS = {"Jonh": 1, "Mary": 2, "Adrian": 3, "Claire": 4, "Holly": 5}
PHOTO = {n: 5 + n for n in range(1, 9)}
POSTED = {"Jonh": [1, 4], "Mary": [3, 8], "Adrian": [5], "Claire": [2, 6, 7]}
LIKED = {"Jonh": [2, 7], "Mary": [1, 6, 7], "Adrian": [1, 7, 8], "Claire": [3, 8], "Holly": [1, 3, 4, 7]}
COMMENTED = {"Jonh": [(3, "Excellent"), (8, "Ok")], "Mary": [(8, "Cool")], "Adrian": [(2, "Good")], "Holly": [(3, "Not bad")]}
FOLLOWS = {"Jonh": ["Mary", "Claire"], "Mary": ["Jonh", "Adrian"], "Adrian": ["Jonh", "Mary"],
           "Claire": ["Jonh", "Adrian"], "Holly": ["Adrian"]}


@pytest.fixture(scope="module")
def seed(spark):
    nodes = [(i, "User", n, AT) for n, i in USERS.items()] + [(i, "Photo", f"file_name{n}", AT) for n, i in PHOTO.items()]
    edges = []

    def add(src, dst, rel, text=None):
        edges.append((len(edges) + 1, src, dst, rel, text, AT))
    for u, ps in POSTED.items():
        for p in ps:
            add(USERS[u], PHOTO[p], "POSTED")
    for u, ps in LIKED.items():
        for p in ps:
            add(USERS[u], PHOTO[p], "LIKED")
    for u, cs in COMMENTED.items():
        for p, text in cs:
            add(USERS[u], PHOTO[p], "COMMENTED", text)
    for u, vs in FOLLOWS.items():
        for v in vs:
            add(USERS[u], USERS[v], "FOLLOWS")
    return spark.createDataFrame(nodes, SOCIAL_NODES), spark.createDataFrame(edges, SOCIAL_EDGES)


def names(rows, col="recommended"):
    by_id = {i: n for n, i in USERS.items()}
    return sorted(by_id[r[col]] for r in rows)


def test_seed_counts(seed):
    nodes, edges = seed
    assert nodes.count() == 13 and edges.count() == 36


def test_comment_rewrite_and_follow_delete(seed):
    nodes, edges = seed
    changed = {r.edge_id: r.text for r in G.set_comment_text(edges, nodes, "Holly", "file_name3", "Very Good").collect()}
    texts = sorted(t for t in changed.values() if t)
    assert "Very Good" in texts and "Not bad" not in texts and "Excellent" in texts
    left = G.delete_follows(edges, nodes, "Jonh")
    assert left.count() == 34 and left.where(F.col("rel_type") == "FOLLOWS").count() == 7
    assert G.delete_follows(left, nodes, "Jonh").count() == 34


def test_patterns(seed):
    nodes, edges = seed
    seeds = G.seeds_by_key(nodes, "Mary")
    assert sorted(r.filename for r in G.followed_photos(edges, nodes, seeds).collect()) == ["file_name1", "file_name4", "file_name5"]
    likes = {r.user_id: r.likes for r in G.likes_received(edges, nodes).collect()}
    assert likes[USERS["Claire"]] == 6 and likes[USERS["Holly"]] == 0
    holly = G.seeds_by_key(nodes, "Holly")
    assert names(G.recommend_co_followers(edges, nodes, holly).collect()) == ["Claire", "Mary"]
    assert names(G.recommend_via_peers(edges, nodes, holly).collect()) == ["Jonh"]


EDGE_REQUEST = "key string, target_key string, rel_type string, text string"


def test_requested_edges(spark, seed):
    nodes, edges = seed
    # Requests made up for the test: a repeated one, an unknown user, NULL keys and an unknown type.
    asked = [("Holly", "file_name2", "LIKED", "x")] * 2 + [("Nobody", "file_name1", "LIKED", None), (None, "file_name1", "LIKED", None),
             ("Holly", "Jonh", "LIKED", None), ("Holly", "Jonh", "BLOCKED", None), ("Holly", "Jonh", "FOLLOWS", None)]
    wanted = G.requested_edges(spark.createDataFrame(asked, EDGE_REQUEST), nodes)
    made = sorted((r.src, r.dst, r.rel_type, r.text) for r in G.materialise_edges(wanted, edges).collect())
    assert made == [(5, USERS["Jonh"], "FOLLOWS", None), (5, PHOTO[2], "LIKED", None), (5, PHOTO[2], "LIKED", None)]
    assert sorted(r.edge_id for r in G.materialise_edges(wanted, edges).collect()) == [37, 38, 39]


def test_seed_graph_is_built_from_requests(spark, seed):
    nodes, edges = seed
    none = spark.createDataFrame([], SOCIAL_NODES), spark.createDataFrame([], SOCIAL_EDGES)
    made = G.create_nodes(nodes.select("label", "key"), none[0])
    assert sorted(r.node_id for r in made.collect()) == list(range(1, 14))
    key = lambda side: nodes.select(F.col("node_id").alias(side), F.col("key").alias(f"{side}_key"))
    named = edges.join(key("src"), "src").join(key("dst"), "dst")
    asked = named.select(F.col("src_key").alias("key"), F.col("dst_key").alias("target_key"), "rel_type", "text")
    stored = spark.createDataFrame(made.collect(), SOCIAL_NODES)
    added = G.materialise_edges(G.requested_edges(asked, stored), none[1])
    back = {r.node_id: r.key for r in stored.collect()}
    want = Counter((r.src_key, r.dst_key, r.rel_type, r.text) for r in named.collect())
    assert Counter((back[r.src], back[r.dst], r.rel_type, r.text) for r in added.collect()) == want and sum(want.values()) == 36


def tables(folder):
    con = duckdb.connect()
    nodes = con.execute(f"SELECT node_id, label, key FROM '{folder}/social_nodes.parquet'").fetchall()
    edges = con.execute(f"SELECT src, dst, rel_type FROM '{folder}/social_edges.parquet'").fetchall()
    users = {n for n, label, _ in nodes if label == "User"}
    follows = {(s, d) for s, d, t in edges if t == "FOLLOWS" and s in users and d in users and s != d}
    return users, follows


@pytest.fixture(scope="module")
def real(spark):
    folder = data_dir("sf0.001")
    t = G
    n = spark.read.parquet(f"{folder}/social_nodes.parquet")
    e = spark.read.parquet(f"{folder}/social_edges.parquet")
    return folder, t, n, e


def undirected(users, follows):
    nb = defaultdict(set)
    for a, b in follows:
        nb[a].add(b)
        nb[b].add(a)
    return nb


def test_components_match_union_find(real):
    folder, _, nodes, edges = real
    users, follows = tables(folder)
    parent = {u: u for u in users}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in follows:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for u in users:
        groups[find(u)].append(u)
    expected = {u: min(g) for g in groups.values() for u in g}
    got = {r.user_id: r.component for r in G.follow_components(edges, nodes).collect()}
    assert got == expected


def test_label_propagation_matches_python(real):
    folder, _, nodes, edges = real
    users, follows = tables(folder)
    nb = undirected(users, follows)
    label = {u: u for u in users}
    for _ in range(5):
        nxt = {}
        for u in users:
            if nb[u]:
                c = Counter(label[v] for v in nb[u])
                top = max(c.values())
                nxt[u] = min(lab for lab, k in c.items() if k == top)
            else:
                nxt[u] = label[u]
        label = nxt
    got = {r.user_id: r.community for r in G.label_propagation(edges, nodes).collect()}
    assert got == label


def test_pagerank_matches_power_iteration(real):
    folder, _, nodes, edges = real
    users, follows = tables(folder)
    n = len(users)
    out = defaultdict(list)
    for a, b in follows:
        out[a].append(b)
    r = {u: 1.0 / n for u in users}
    for _ in range(1000):
        dangling = sum(r[u] for u in users if not out[u])
        nxt = {u: 0.15 / n + 0.85 * dangling / n for u in users}
        for a, bs in out.items():
            for b in bs:
                nxt[b] += 0.85 * r[a] / len(bs)
        r = nxt
    got = {row.user_id: row.rank for row in G.pagerank(edges, nodes).collect()}
    assert set(got) == users
    assert abs(sum(got.values()) - 1.0) < 1e-6
    assert max(abs(got[u] - r[u]) / r[u] for u in users) < 1e-4


def test_ranks_are_never_broadcast(spark):
    follows = spark.createDataFrame([(1, 2, 0.5), (1, 3, 0.5), (3, 2, 1.0)], "u long, v long, w double")
    shares = G.incoming_shares(follows, spark.createDataFrame([(1, 0.2), (2, 0.3), (3, 0.5)], "v long, r double"))
    assert "Broadcast" not in shares._jdf.queryExecution().executedPlan().toString()
    assert {r[0]: round(r[1], 9) for r in shares.collect()} == {2: 0.6, 3: 0.1}


def test_edges_of_shared_keys_are_numbered_without_moving_them(spark):
    """Three users named A and four photos named p, asked for twice, make 24 edges; B and q make one."""
    nodes = spark.createDataFrame([*[(n, "User", "A") for n in (1, 2, 3)], *[(n, "Photo", "p") for n in (4, 5, 6, 7)],
                                   (8, "User", "B"), (9, "Photo", "q"), (10, "User", None)], "node_id long, label string, key string")
    asked = spark.createDataFrame([("A", "p", "LIKED", None)] * 2 + [("B", "q", "LIKED", None)], EDGE_REQUEST)
    edges = spark.createDataFrame([(100,)], "edge_id long")
    wanted = G.requested_edges(asked, nodes)
    assert Counter(r.edges for r in wanted.collect()) == {2: 12, 1: 1}
    made = G.materialise_edges(wanted, edges)
    assert sorted(r.edge_id for r in made.collect()) == list(range(101, 126))
    # Above the join that makes the edges nothing is exchanged.
    plan = made._jdf.queryExecution().optimizedPlan().toString()
    assert not {"Aggregate", "Repartition"} & set(plan[:plan.index("Join")].replace("RepartitionByExpression", "Repartition").split())
