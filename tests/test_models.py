"""Split, scaler, label codes, metric definitions and the two classifiers."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from fundscope.operators import features, metrics, models
from fundscope.plans.cleaning import clean_exports
from tests.test_reports_profiles import projects


def scores(spark, rows):
    return spark.createDataFrame(rows, "label double, probability double, prediction double")


def test_no_positive_predictions_give_zero_scores(spark):
    r = metrics.binary_metrics(scores(spark, [(1.0, 0.2, 0.0), (0.0, 0.1, 0.0)]), "m").first()
    assert (r["precision"], r["recall"], r["f1"], r["accuracy"]) == (0.0, 0.0, 0.0, 0.5)


def test_auc_ties_count_half_and_one_class_is_null(spark):
    tied = metrics.binary_metrics(scores(spark, [(1.0, 0.5, 0.0), (0.0, 0.5, 0.0)] * 3), "m").first()
    assert tied["roc_auc"] == pytest.approx(0.5)
    one = metrics.binary_metrics(scores(spark, [(1.0, 0.5, 1.0), (1.0, 0.7, 1.0)]), "m").first()
    assert one["roc_auc"] is None


def test_auc_equals_rank_sum(spark):
    rng = np.random.default_rng(3)
    y = rng.integers(0, 2, 300).astype(float)
    s = np.round(rng.random(300) + y * 0.3, 2)
    auc = metrics.roc_auc(scores(spark, [(float(a), float(b), 0.0) for a, b in zip(y, s)]))
    pos, neg = s[y == 1], s[y == 0]
    want = np.mean([(p > n) + 0.5 * (p == n) for p in pos for n in neg])
    assert auc == pytest.approx(want, abs=1e-12)


def test_label_codes_sorted_by_code_point(spark):
    df = projects(spark, [dict(id=1, main_category="b"), dict(id=2, main_category="b"),
                          dict(id=3, main_category="a"), dict(id=4, main_category="Zine")])
    got = {r["main_category"]: r["code"] for r in features.label_encoding(features.model_input(df)).collect()}
    assert got == {"Zine": 0, "a": 1, "b": 2}


def test_split_depends_only_on_id(spark):
    df = projects(spark, [dict(id=i, state="successful" if i % 3 else "failed") for i in range(2000)])
    rows = features.model_input(df)
    a = {r["id"]: r["is_test"] for r in features.train_test_split(rows).collect()}
    b = {r["id"]: r["is_test"] for r in features.train_test_split(rows.repartition(7).orderBy(F.rand(1))).collect()}
    assert a == b and len(a) == 2000
    n_test = sum(a.values())
    assert abs(n_test - 500) <= max(3 * 2000 ** 0.5, 20)
    flipped = features.model_input(df.withColumn("state", F.lit("failed")))
    assert {r["id"]: r["is_test"] for r in features.train_test_split(flipped).collect()} == a


def test_constant_feature_scales_to_zero(spark):
    df = projects(spark, [dict(id=i, backers=4.0, usd_goal_real=float(i + 1)) for i in range(50)])
    data = models.prepare(df)
    stats = {r["feature"]: r for r in models.scaler_stats(data).collect()}
    assert stats["backers"]["std"] == 0.0 and stats["backers"]["scale"] == 1.0
    z = data.scaler.apply(data.train, "_z").select("backers_z").distinct().collect()
    assert [r[0] for r in z] == [0.0]


def test_feature_list_without_backers(spark, sf001):
    data = models.prepare(clean_exports(spark, sf001), features=("usd_goal_real", "main_category"))
    assert data.features == ("usd_goal_real", "main_category_code")


@pytest.fixture(scope="module")
def fitted(spark, data_dir):
    data = models.prepare(clean_exports(spark, f"{data_dir}/sf0.01"))
    return data, models.fit_logistic_regression(data), models.fit_random_forest(data, num_trees=30)


def test_logistic_regression_minimizes_the_objective(fitted):
    data, lr, _ = fitted
    train = data.train.toPandas()
    z = np.column_stack([(train[c] - m) / s for c, m, s in
                         zip(data.features, data.scaler.means, data.scaler.scales)])
    a = np.column_stack([z, np.ones(len(train))])
    y = train["label"].to_numpy()
    w = np.zeros(a.shape[1])
    for _ in range(60):
        p = 1 / (1 + np.exp(-a @ w))
        grad = a.T @ (p - y) + np.r_[w[:-1], 0.0]
        hess = (a * (p * (1 - p))[:, None]).T @ a + np.diag([1.0] * (a.shape[1] - 1) + [0.0])
        w -= np.linalg.solve(hess, grad)

    def objective(v):
        t = a @ v
        return np.sum(np.logaddexp(0, t) - y * t) + 0.5 * np.sum(v[:-1] ** 2)

    got = np.r_[lr.coefficients.toArray(), lr.intercept]
    assert objective(got) <= objective(w) * (1 + 1e-6)


def test_models_reach_metric_floors(fitted):
    data, lr, rf = fitted
    for name, s in (("logistic_regression", models.logistic_regression_scores(data, lr)),
                    ("random_forest", models.random_forest_scores(data, rf))):
        m = metrics.binary_metrics(s, name).first()
        assert m["accuracy"] >= 0.85 and m["roc_auc"] >= 0.90
        p, r = m["precision"], m["recall"]
        assert m["f1"] == pytest.approx(2 * p * r / (p + r))
        assert s.count() == data.test.count()


def test_importances_sum_to_one(fitted):
    data, _, rf = fitted
    imp = models.feature_importance(data, rf).collect()
    assert [r["feature"] for r in imp] != [] and sum(r["importance"] for r in imp) == pytest.approx(1.0)
    assert all(r["importance"] >= 0 for r in imp)
    assert imp == sorted(imp, key=lambda r: -r["importance"])
