"""Exact quantiles by distributed selection, against numpy."""

from __future__ import annotations

import numpy as np
import pytest

from fundscope.operators.quantiles import exact_quantiles


def test_selection_matches_numpy_with_ties_and_nulls(spark):
    rng = np.random.default_rng(7)
    values = np.concatenate([rng.lognormal(4, 2, 4000), np.zeros(3000), rng.integers(0, 9, 2000)]).astype(float)
    rng.shuffle(values)
    rows = [(float(v), None if i % 5 == 0 else float(i), 5.0) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "a double, b double, c double")
    probs = [0.0, 0.25, 0.5, 0.75, 0.99, 1.0]
    forced = exact_quantiles(df, ["a", "b", "c"], probs, buckets=16)
    direct = exact_quantiles(df, ["a", "b", "c"], probs)
    b = np.array([float(i) for i in range(len(values)) if i % 5])
    for p in probs:
        assert forced[("a", p)] == pytest.approx(np.quantile(values, p), rel=1e-12)
        assert forced[("b", p)] == pytest.approx(np.quantile(b, p), rel=1e-12)
        assert forced[("c", p)] == 5.0
        for c in "abc":
            assert forced[(c, p)] == pytest.approx(direct[(c, p)], rel=1e-12)


def test_empty_column_gives_null(spark):
    df = spark.createDataFrame([(None,), (None,)], "a double")
    assert exact_quantiles(df, ["a"], [0.5])[("a", 0.5)] is None
    assert exact_quantiles(df, ["a"], [0.5])[("a", 0.5)] is None


@pytest.mark.parametrize("values", [[0.0, 5e-324], [-1e308, 1.0, 1.5e308], [-1.7e308, -1e-300, 0.0, 3e-310, 1e-300, 1.0, 1.7e308],
                                    [1.0, 1.0000000000000002, 1.0000000000000004]])
def test_extreme_values_end(spark, values):
    df = spark.createDataFrame([(v,) for v in values + [float("nan"), float("inf"), None]], "a double")
    probs = [k / (len(values) - 1) for k in range(len(values))]
    found = exact_quantiles(df, ["a"], probs)
    assert [found["a", p] for p in probs] == pytest.approx(sorted(values), rel=1e-12, abs=0)
