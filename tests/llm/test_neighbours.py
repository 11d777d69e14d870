"""Neighbours by multi-index hashing against a search through all vectors."""

from __future__ import annotations

import numpy as np

from tessera.llm.multi_index import MultiIndex
from tessera.llm.neighbours import embedding_neighbours, nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>, rank int"


def test_probing_finds_every_code_within_the_radius():
    random = np.random.default_rng(2)
    codes = random.integers(0, 256, (3000, 4), dtype=np.uint8)
    for radius in (0, 3, 9, 14):
        index = MultiIndex(codes, radius)
        for query in codes[:20]:
            near = np.flatnonzero(np.bitwise_count(codes ^ query).sum(1) <= radius)
            assert index.within_radius(query).tolist() == near.tolist()


def exact(ids, vectors, query_id, k):
    scores = vectors @ vectors[ids.index(query_id)]
    ranked = sorted((-s, i) for s, i in zip(scores.tolist(), ids) if i != query_id)
    return [i for _, i in ranked[:k]]


def test_recall_with_vectors_of_different_length(spark):
    random = np.random.default_rng(3)
    vectors = (random.normal(size=(1500, 24)) * random.uniform(0.5, 2, (1500, 1))).astype(np.float32)
    table = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(vectors)], SCHEMA)
    got = nearest_neighbours(table, table.where("vec_id % 20 = 0"), k=10).collect()
    found = {q: {r.vec_id for r in got if r.query_id == q} for q in range(0, 1500, 20)}
    ids, wide = list(range(1500)), vectors.astype(float)
    hits = sum(len(found[q] & set(exact(ids, wide, q, 10))) for q in found)
    assert hits >= 0.9 * 10 * len(found) and len(got) == 10 * len(found)


def test_odd_vectors_ties_and_few_candidates(spark):
    nan = float("nan")
    rows = [(0, [1.0, 0.0]), (5, [1.0, 0.0]), (3, [1.0, 0.0]), (4, [0.0, 2.0]), (20, [0.0, 0.0]), (6, None), (7, [1.0, None]), (8, [nan, 1.0]),
            (9, [float("inf"), 1.0]), (None, [1.0, 1.0]), (40, [1.0]), (11, [])]
    table = spark.createDataFrame([(*r, 0) for r in rows], SCHEMA)
    got = nearest_neighbours(table, table.where("vec_id % 20 = 0")).orderBy("query_id", "rank").collect()
    assert [tuple(r) for r in got] == [(0, 1, 3, 1.0), (0, 2, 5, 1.0), (0, 3, 4, 0.0)]
    assert nearest_neighbours(table.limit(0), table).count() == 0
    assert nearest_neighbours(table.where("vec_id = 0"), table.where("vec_id = 0")).count() == 0


def test_recall_on_the_table(spark, medium):
    rows = spark.read.parquet(f"{medium}/embeddings.parquet").collect()
    ids, vectors = [r.vec_id for r in rows], np.array([r.embedding for r in rows], float)
    got = embedding_neighbours(spark, medium).collect()
    hits = sum(r.vec_id in exact(ids, vectors, r.query_id, 20) for r in got)
    assert hits >= 0.9 * len(got) and len(got) == 20 * sum(i % 20 == 0 for i in ids)
