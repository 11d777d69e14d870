"""The request log against a plain replay, one request after another."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest

from tessera.operators.graph_log import replay
from tessera.plans.social import graph_request_apply
from tessera.sources.tables import GRAPH_REQUESTS, SOCIAL_EDGES, SOCIAL_NODES, Tables

AT = dt.datetime(2026, 1, 1)


def one_by_one(requests, nodes, edges):
    """Affected counts, nodes by id and edges by id, from applying each request to lists in memory."""
    nodes, edges, affected = {n[0]: n[1:3] for n in nodes}, {e[0]: list(e[1:5]) for e in edges}, {}
    next_node = max([0, *nodes, *(x for e in edges.values() for x in e[:2])]) + 1
    next_edge = max([0, *edges]) + 1
    keyed = lambda label, key: [n for n, (kind, k) in nodes.items() if kind == label and k == key and key is not None]
    for request, _, action, label, key, target_key, rel_type, text in sorted(requests):
        count = 0
        if action == "create_node" and label in ("User", "Photo"):
            nodes[next_node] = (label, key)
            next_node, count = next_node + 1, 1
        elif action == "create_edge" and rel_type in ("POSTED", "LIKED", "COMMENTED", "FOLLOWS"):
            for src in keyed("User", key):
                for dst in keyed("User" if rel_type == "FOLLOWS" else "Photo", target_key):
                    edges[next_edge] = [src, dst, rel_type, text if rel_type == "COMMENTED" else None]
                    next_edge, count = next_edge + 1, count + 1
        elif action == "set_comment_text":
            sources, targets = set(keyed("User", key)), set(keyed("Photo", target_key))
            for edge in edges.values():
                if edge[2] == "COMMENTED" and edge[0] in sources and edge[1] in targets:
                    edge[3], count = text, count + 1
        elif action == "delete_follows":
            sources = set(keyed("User", key))
            gone = [i for i, e in edges.items() if e[2] == "FOLLOWS" and e[0] in sources]
            count = len(gone)
            for i in gone:
                del edges[i]
        affected[request] = count
    return affected, nodes, edges


def as_tables(found):
    return ({r[0]: r[1] for r in found.affected.collect()}, {r.node_id: (r.label, r.key) for r in found.nodes.collect()},
            {r.edge_id: [r.src, r.dst, r.rel_type, r.text] for r in found.edges.collect()})


def same_graph(found, expected):
    """Equal counts and nodes, and equal edges but for the ids of those that one request made."""
    assert found[0] == expected[0]
    assert found[1] == expected[1]
    assert Counter(map(tuple, found[2].values())) == Counter(map(tuple, expected[2].values()))
    assert len(found[2]) == len(expected[2])


@pytest.mark.parametrize("seed", range(3))
def test_random_logs(spark, seed):
    """Few names, so that requests meet shared, missing and later keys, repeats and earlier deletions."""
    draw = random.Random(seed)
    key = lambda: draw.choice(["ann", "bob", "cid", "Ann", None])
    photo = lambda: draw.choice(["1.png", "2.png", None])
    nodes = [(i, draw.choice(["User", "Photo"]), None, AT) for i in range(1, 9)]
    nodes = [(i, kind, key() if kind == "User" else photo(), at) for i, kind, _, at in nodes]
    # Some edges end at ids that are no node.
    edges = [(i, draw.randint(1, 8), draw.randint(1, 12), draw.choice(["FOLLOWS", "COMMENTED", "LIKED"]), "old", AT) for i in range(1, 40)]
    requests = []
    for i in range(1, 120):
        action = draw.choice(["create_node", "create_edge", "create_edge", "set_comment_text", "delete_follows", "rename"])
        label, rel_type = draw.choice(["User", "Photo", "Album"]), draw.choice(["FOLLOWS", "FOLLOWS", "COMMENTED", "POSTED", "BLOCKED"])
        target = key() if rel_type == "FOLLOWS" and action == "create_edge" else photo()
        requests.append((i * 3, AT, action, label, photo() if action == "create_node" and label == "Photo" else key(), target, rel_type,
                         draw.choice(["a", "b", None])))
    make = spark.createDataFrame
    found = replay(make(draw.sample(requests, len(requests)), GRAPH_REQUESTS), make(nodes, SOCIAL_NODES), make(edges, SOCIAL_EDGES))
    same_graph(as_tables(found), one_by_one(requests, nodes, edges))


def test_stored_tables(spark, small):
    t = Tables(spark, small)
    rows = [[tuple(r) for r in df.collect()] for df in (t.graph_requests, t.social_nodes, t.social_edges)]
    expected, _, _ = one_by_one(*rows)
    assert {r[0]: r[1] for r in graph_request_apply(spark, small).collect()} == expected
    assert sum(expected.values()) > 0


def test_no_requests(spark):
    nodes = spark.createDataFrame([(1, "User", "ann", AT)], SOCIAL_NODES)
    found = replay(spark.createDataFrame([], GRAPH_REQUESTS), nodes, spark.createDataFrame([], SOCIAL_EDGES))
    assert as_tables(found) == ({}, {1: ("User", "ann")}, {})
