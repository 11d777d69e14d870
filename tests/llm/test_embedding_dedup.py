"""Near-duplicate embeddings against a comparison of all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from tessera.llm.embedding_dedup import near_duplicate_embeddings

SCHEMA = "vec_id long, embedding array<float>, label int, node string"


def all_pairs(rows: list[tuple], min_cosine: float) -> dict[int, tuple]:
    """Links and smallest reachable id of every row, by comparing each with each."""
    fit = [r for r in rows if r[2] is not None and r[1] and None not in r[1] and np.isfinite(r[1]).all() and any(r[1])]
    ids, labels = np.array([r[0] for r in fit]), np.array([r[2] for r in fit])
    e = np.array([r[1] for r in fit], np.float32).astype(float)
    e /= np.linalg.norm(e, axis=1, keepdims=True)
    near = (e @ e.T >= min_cosine) & (labels[:, None] == labels)
    np.fill_diagonal(near, False)
    smallest = ids.copy()
    for _ in fit:
        smallest = np.minimum(smallest, np.where(near, smallest, ids.max()).min(1))
    found = {r[0]: (0, r[0], True) for r in rows}
    return found | {int(i): (int(n), int(s), bool(i == s)) for i, n, s in zip(ids, near.sum(1), smallest)}


def made_rows() -> list[tuple]:
    """Two labels with clusters of close vectors, a large group of copies, and rows that cannot be compared."""
    random = np.random.default_rng(2)
    centres = random.normal(size=(60, 16))
    vectors = np.r_[np.repeat(centres, 6, 0) + random.normal(size=(360, 16)) * 0.04, np.repeat(centres[:1], 150, 0),
                    centres[1] + random.normal(size=(150, 16)) * 0.05, random.normal(size=(200, 16))]
    rows = [(i, v.astype(np.float32).tolist(), int(i % 7 == 0), "clashing") for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 16, [float("nan")] + [1.0] * 15, [None] + [1.0] * 15, [1.0] * 3]
    return rows + [(2000 + i, v, 0, "clashing") for i, v in enumerate(odd)] + [(3000, rows[0][1], None, "clashing")]


@pytest.mark.parametrize("leaf_vectors, block_vectors", [(1000, 4000), (80, 100)])
def test_links_and_components(spark, leaf_vectors, block_vectors):
    """Also with leaves so small that spaces are split and dense leaves cut into parts."""
    rows = made_rows()
    found = near_duplicate_embeddings(spark.createDataFrame(rows, SCHEMA), 0.93, leaf_vectors=leaf_vectors, block_vectors=block_vectors)
    assert found.columns == ["vec_id", "n_links", "component_id", "kept"]
    short = [r for r in rows if r[1] is None or len(r[1]) != 3]
    expected = all_pairs(short, 0.93) | {2005: (0, 2005, True)}
    assert {r[0]: tuple(r[1:]) for r in found.collect()} == expected


def test_nothing_to_compare(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert near_duplicate_embeddings(empty).count() == 0
    one = spark.createDataFrame([(5, None, 1, "x"), (5, None, 1, "x")], SCHEMA)
    assert [tuple(r) for r in near_duplicate_embeddings(one).collect()] == [(5, 0, 5, True)] * 2
