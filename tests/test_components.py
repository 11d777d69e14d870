"""Connected components against known shapes."""

from __future__ import annotations

import pytest

from tessera.operators.components import connected_components


def labels(spark, rows):
    out = connected_components(spark.createDataFrame(rows, "a long, b long")).collect()
    assert len({r.node for r in out}) == len(out)
    return {r.node: r.component for r in out}


def test_long_chain_is_one_component(spark):
    got = labels(spark, [(i, i + 1) for i in range(500)])
    assert len(got) == 501 and set(got.values()) == {0}


def test_separate_groups_loops_repeats_and_nulls(spark):
    got = labels(spark, [(5, 3), (3, 5), (5, 9), (20, 21), (7, 7), (None, 1), (9, 9)])
    assert got == {3: 3, 5: 3, 9: 3, 20: 20, 21: 20, 7: 7}


def test_no_edges(spark):
    assert labels(spark, []) == {}


def test_unfinished_labels_raise(spark):
    with pytest.raises(RuntimeError):
        connected_components(spark.createDataFrame([(i, i + 1) for i in range(50)], "a long, b long"), max_rounds=1)
