"""Variants of the linear success model: more features, class weights, and a forecast from launch data alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundscope.operators.campaigns import duration_features, launch_date
from fundscope.operators.features import (
    CATEGORY_CODE, ScalerStats, encode_categories, fit_category_encoder, fit_scaler, model_input, stratified_split,
)
from fundscope.operators.metrics import METRICS_SCHEMA, binary_metrics
from fundscope.operators.models import ModelData, fit_logistic_regression, logistic_regression_scores
from fundscope.schema import SUCCESS_STATE


def category_indicators(rows: DataFrame, values: list[str]) -> tuple[DataFrame, list[str]]:
    """``rows`` with one 0/1 column per main category of ``values``, and the names of these columns."""
    names = [f"category_is_{k}" for k in range(len(values))]
    return rows.withColumns({n: (F.col("main_category") == v).cast("double") for n, v in zip(names, values)}), names


def compare_improvements(projects: DataFrame) -> DataFrame:
    """Hold-out metrics of the linear model as it is and with each improvement, alone and together.

    The improvements are the campaign's length as a feature, losses weighted so
    that both outcomes count the same, and one column per category in place of
    its code.  All models share one stratified split.
    """
    usable = model_input(projects)
    split = stratified_split(usable).select(F.col("id").alias("split_id"), "is_test")
    encoder = fit_category_encoder(usable)
    rows = duration_features(projects).join(split, F.col("id").eqNullSafe(F.col("split_id"))).drop("split_id")
    rows, indicators = category_indicators(encode_categories(rows, encoder), encoder.labels)
    kept = rows = rows.persist()
    train = rows.where(~F.col("is_test"))
    sizes = {r["label"]: r["count"] for r in train.groupBy("label").count().collect()}
    weight = F.lit(0.0)
    for label, n in sizes.items():
        weight = F.when(F.col("label") == label, sum(sizes.values()) / (len(sizes) * n)).otherwise(weight)
    rows = rows.withColumn("class_weight", weight)

    plain, found = ["usd_goal_real", "backers"], []
    for name, features, weighted in (
            ("baseline", [*plain, CATEGORY_CODE], None),
            ("duration", [*plain, CATEGORY_CODE, "duration_days"], None),
            ("class_weights", [*plain, CATEGORY_CODE], "class_weight"),
            ("one_hot", [*plain, *indicators], None),
            ("all", [*plain, "duration_days", *indicators], "class_weight")):
        data = ModelData(rows, encoder, tuple(features), fit_scaler(train, tuple(features)))
        model = fit_logistic_regression(data, weight=weighted)
        found.append(binary_metrics(logistic_regression_scores(data, model), name).first())
    kept.unpersist()
    return projects.sparkSession.createDataFrame(found, METRICS_SCHEMA)


def launch_features(projects: DataFrame) -> DataFrame:
    """What is known of a campaign before its launch: goal on a log scale, length in days and main category."""
    days = F.datediff(F.to_date("deadline"), launch_date()).cast("double")
    return projects.select("id", "main_category", "state", F.log10("usd_goal_real").alias("log_goal"),
                           days.alias("duration_days")).dropna(subset=["main_category", "duration_days"])


def forecast_outcomes(finished: DataFrame, live: DataFrame, later: DataFrame) -> DataFrame:
    """Per live campaign the ``probability`` of success, and its ``outcome`` in a later export.

    The model learns from the finished campaigns.  Live ones whose id is among
    those are left out.  Without finished campaigns there is no forecast, and
    probabilities are NULL.
    """
    same_id = lambda name: F.col("id").eqNullSafe(F.col(name))
    live = live.join(finished.select(F.col("id").alias("finished_id")), same_id("finished_id"), "left_anti")
    known = launch_features(finished).withColumn("label", (F.col("state") == SUCCESS_STATE).cast("double")).persist()
    scaled = ("log_goal", "duration_days")
    scaler = fit_scaler(known, scaled)
    categories = sorted(r[0] for r in known.select("main_category").distinct().collect())
    both = (known.withColumn("is_test", F.lit(False))
            .unionByName(launch_features(live).withColumns({"label": F.lit(0.0), "is_test": F.lit(True)})))
    both, indicators = category_indicators(both, categories)
    if scaler.rows:
        # Indicators stay as they are: mean 0 and deviation 1.
        k = len(indicators)
        scaler = ScalerStats((*scaled, *indicators), scaler.means + (0.0,) * k, scaler.stds + (1.0,) * k, scaler.rows)
        data = ModelData(both, None, scaler.features, scaler)
        scores = logistic_regression_scores(data, fit_logistic_regression(data)).select("id", "probability")
    else:
        scores = both.where("is_test").select("id", F.lit(None).cast("double").alias("probability"))
    known.unpersist()
    outcomes = later.select(F.col("id").alias("later_id"), F.col("state").alias("outcome"))
    return scores.join(outcomes, same_id("later_id"), "left").select("id", "probability", "outcome")
