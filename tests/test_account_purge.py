"""Deleting inactive accounts against a plain version on a random graph."""

from __future__ import annotations

import datetime as dt
import random

from tessera.operators.account_purge import purge_inactive
from tessera.sources.tables import SOCIAL_EDGES, SOCIAL_NODES

SINCE = dt.datetime(2025, 1, 1)


def test_purge_inactive(spark):
    rng = random.Random(5)
    when = lambda: SINCE + dt.timedelta(days=rng.choice([-300, -200, -100, -90, -80, -1, 0]))
    nodes = [(i, "User" if i < 60 else "Photo", None, SINCE - dt.timedelta(days=rng.choice([0, 1, 400, 400, 400]))) for i in range(120)]
    edges = []
    for i in range(260):
        rel = rng.choice(["POSTED", "LIKED", "FOLLOWS"])
        # Sources and follow targets from 120 on are no nodes.
        src = rng.choice([*range(60), 130])
        edges.append((i, src, rng.randrange(50, 125) if rel == "FOLLOWS" else rng.randrange(60, 120), rel, None, when()))

    active = {i for i, _, _, at in nodes if at >= SINCE} | {e[1] for e in edges if e[5] >= SINCE}
    gone = {i for i, label, *_ in nodes if label == "User" and i not in active}
    posters = {p: {e[1] for e in edges if e[3] == "POSTED" and e[2] == p} for p in range(60, 120)}
    orphaned = {p for p, by in posters.items() if by and by <= gone}
    gone |= orphaned
    result = purge_inactive(spark.createDataFrame(nodes, SOCIAL_NODES), spark.createDataFrame(edges, SOCIAL_EDGES), SINCE)
    assert {r.node_id for r in result.nodes.where("removed").collect()} == gone and orphaned and len(gone) < 120
    assert {r.edge_id for r in result.edges.where("removed").collect()} == {e[0] for e in edges if {e[1], e[2]} & gone}
    assert (result.nodes.count(), result.edges.count()) == (120, 260)
