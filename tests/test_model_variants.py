"""The model variants against Newton's method in numpy."""

from __future__ import annotations

import math

import numpy as np
import pytest

from fundscope.plans import campaigns, cleaning, modeling
from fundscope.plans.merge import clean_export


def newton(x: np.ndarray, y: np.ndarray, weight: np.ndarray | float = 1.0) -> np.ndarray:
    """Weights, then intercept, at the minimum of the summed log-loss plus half the squared weights."""
    x, w = np.column_stack([x, np.ones(len(x))]), np.zeros(x.shape[1] + 1)
    penalty = np.append(np.ones(len(w) - 1), 0.0)
    for _ in range(100):
        p = 1 / (1 + np.exp(-x @ w))
        slope = x.T @ (weight * (p - y)) + penalty * w
        step = np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + np.diag(penalty + 1e-12), slope)
        w -= step * min(1.0, 5 / max(np.abs(step).max(), 1e-12))
    return w


def chance(x: np.ndarray, w: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-(x @ w[:-1] + w[-1])))


def test_forecasts_match_newtons_method(spark, sf001):
    def features(r):
        days = (r.deadline.date() - r.launched.date()).days if r.launched and r.deadline and r.launched.year > 1970 else None
        return None if days is None or r.main_category is None else (math.log10(r.usd_goal_real), days, r.main_category)
    finished = clean_export(spark, sf001, 2016).collect()
    rows = [(features(r), r.state == "successful") for r in finished if features(r)]
    kinds = sorted({f[2] for f, _ in rows})
    plain = np.array([f[:2] for f, _ in rows])
    mean, std = plain.mean(axis=0), plain.std(axis=0)
    coded = lambda fs: np.column_stack([(np.array([f[:2] for f in fs]) - mean) / std, [[f[2] == k for k in kinds] for f in fs]])
    w = newton(coded([f for f, _ in rows]), np.array([y for _, y in rows], float))

    live = {r["id"]: r for r in modeling.live_campaigns(spark, sf001).collect()}
    want = {i: features(r) for i, r in live.items() if features(r) and i not in {r.id for r in finished}}
    later = {r.id: r.state for r in clean_export(spark, sf001, 2018).collect()}
    found = {r.id: r for r in modeling.forecast_live_campaigns(spark, sf001).collect()}
    assert found.keys() == want.keys() and found
    expected = dict(zip(want, chance(coded(list(want.values())), w)))
    for i, r in found.items():
        assert r.probability == pytest.approx(expected[i], rel=0.01) and r.outcome == later.get(i)


def test_forecast_without_finished_campaigns_is_null(spark, sf001):
    from fundscope.operators.model_variants import forecast_outcomes
    none, live = clean_export(spark, sf001, 2016).where("false"), modeling.live_campaigns(spark, sf001)
    assert {r.probability for r in forecast_outcomes(none, live, none).collect()} <= {None}


def test_improvements_match_newtons_method(spark, sf001):
    rows = campaigns.campaign_duration_features(spark, sf001).toPandas()
    rows = rows.merge(campaigns.stratified_split(spark, sf001).toPandas()[["id", "is_test"]], on="id")
    kinds = sorted(modeling.model_input(spark, sf001).toPandas().main_category.unique())
    plain = [rows.usd_goal_real, rows.backers]
    code, days = rows.main_category.map(kinds.index), rows.duration_days
    hot = [rows.main_category == k for k in kinds]
    y, test = rows.label.to_numpy(), rows.is_test.to_numpy()
    balance = np.where(y == 1, 0.5 / y[~test].mean(), 0.5 / (1 - y[~test].mean()))
    found = {r.model: r for r in modeling.compare_model_improvements(spark, sf001).collect()}
    assert list(found) == ["baseline", "duration", "class_weights", "one_hot", "all"]
    for name, columns, weight in (("baseline", [*plain, code], 1), ("duration", [*plain, code, days], 1),
                                  ("class_weights", [*plain, code], balance), ("one_hot", [*plain, *hot], 1),
                                  ("all", [*plain, days, *hot], balance)):
        x = np.column_stack(columns).astype(float)
        std = x[~test].std(axis=0)
        x = (x - x[~test].mean(axis=0)) / np.where(std == 0, 1, std)
        w = newton(x[~test], y[~test], (weight * np.ones(len(y)))[~test])
        p = chance(x[test], w)
        assert found[name].accuracy == pytest.approx(((p > 0.5) == y[test]).mean(), abs=0.005)
        pairs = np.sign(p[y[test] == 1][:, None] - p[y[test] == 0][None, :])
        assert found[name].roc_auc == pytest.approx((pairs.mean() + 1) / 2, abs=0.002)


def test_live_campaigns_are_in_scope(spark, sf001):
    rows = modeling.live_campaigns(spark, sf001)
    assert {r.state for r in rows.collect()} == {"live"}
    assert rows.columns == cleaning.clean_exports(spark, sf001).columns
