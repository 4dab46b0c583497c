"""The random forest on counted cells against exhaustive search over small made rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from fundscope.operators.forest import count_cells, find_chances, fit_forest, grow_tree, range_bounds, with_probability


def made_cells(seed: int) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(seed)
    ranges = np.stack(np.divmod(rng.permutation(63)[:40], 9))
    return ranges, rng.integers(1, 1000, (2, 40))


def test_repeated_rows_add_no_cells(spark):
    rows = spark.range(400).selectExpr("cast(id % 20 as double) a", "cast(id % 7 as double) b", "cast(id % 3 = 0 as double) label")
    many = rows.withColumn("again", F.explode(F.sequence(F.lit(1), F.lit(50)))).drop("again")
    bounds = range_bounds(rows, ("a", "b"), 128)
    assert range_bounds(many, ("a", "b"), 128) == bounds
    once, often = ({tuple(r)[:2]: tuple(r)[2:] for r in count_cells(df, bounds).collect()} for df in (rows, many))
    assert len(once) == 140 and often == {cell: (50 * zeros, 50 * ones) for cell, (zeros, ones) in once.items()}


def test_frequent_values_have_their_own_range(spark):
    rows = spark.range(10_000).selectExpr("if(id % 2 = 0, 500.5, cast(id as double)) x", "cast(id % 5 as double) few", "1.0 same")
    bounds = range_bounds(rows, ("x", "few", "same"), 16)
    assert bounds["few"] == [1.0, 2.0, 3.0, 4.0] and bounds["same"] == [0.0]
    assert len(bounds["x"]) < 16 and {500.5, np.nextafter(500.5, 1000)} <= set(bounds["x"])


@pytest.mark.parametrize("seed", range(5))
def test_root_splits_where_impurity_falls_most(seed):
    ranges, counts = made_cells(seed)
    gini = lambda n: n.sum() * (1 - ((n / max(n.sum(), 1)) ** 2).sum())
    falls = {(f, cut): gini(counts.sum(axis=1)) - gini(counts[:, ranges[f] <= cut].sum(axis=1)) - gini(counts[:, ranges[f] > cut].sum(axis=1))
             for f in range(2) for cut in range(ranges[f].max())}
    nodes = grow_tree(ranges, counts, np.random.default_rng(1), 1, 2)
    assert falls[nodes["feature"][0], nodes["last_left"][0]] == pytest.approx(max(falls.values()))


def test_a_deep_tree_gives_each_cell_its_own_share():
    ranges, counts = made_cells(7)
    nodes = grow_tree(ranges, counts, np.random.default_rng(1), 60, 2)
    assert find_chances(nodes, ranges) == pytest.approx(counts[1] / counts.sum(axis=0))
    assert nodes["gain"].sum() == pytest.approx(1.0)


def test_probabilities_do_not_depend_on_partitions(spark):
    rows = spark.range(3000).selectExpr("id", "cast(id % 97 as double) a", "cast(id % 11 as double) b", "cast(id % 97 + id % 5 > 50 as double) label")
    found = [{r.id: r.probability for r in with_probability(df, fit_forest(df, ("a", "b"), 10, 6, 128, 42)).collect()}
             for df in (rows.coalesce(1), rows.repartition(7))]
    assert found[0] == found[1] and len(found[0]) == 3000
