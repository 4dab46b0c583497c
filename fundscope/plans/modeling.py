"""Model jobs: inputs, split, scaler, the two classifiers and their hold-out metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundscope.operators import cleaning, features, metrics, model_variants, models
from fundscope.plans.cleaning import clean_exports
from fundscope.plans.merge import clean_export
from fundscope.sources.exports import load_exports


def model_input(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three features and the 0/1 success label of every usable cleaned campaign."""
    return features.model_input(clean_exports(spark, tables_dir))


def label_encoding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Integer code per main category, in sorted order, fitted on all model rows."""
    return features.label_encoding(model_input(spark, tables_dir))


def train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """id and is_test for every model row: a seeded hash split, 25% test."""
    return features.train_test_split(model_input(spark, tables_dir)).select("id", "is_test")


def _data(spark: SparkSession, tables_dir: str) -> models.ModelData:
    return models.prepare(clean_exports(spark, tables_dir))


def scaler_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean, population std and scale of each feature over the training rows."""
    return models.scaler_stats(_data(spark, tables_dir))


def logistic_regression_coefficients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fitted weights on the standardized features and the intercept."""
    data = _data(spark, tables_dir)
    out = models.logistic_regression_coefficients(data, models.fit_logistic_regression(data))
    data.rows.unpersist()
    return out


def logistic_regression_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability and predicted class of the logistic regression per hold-out row."""
    data = _data(spark, tables_dir)
    return models.logistic_regression_scores(data, models.fit_logistic_regression(data))


def random_forest_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability and predicted class of the random forest per hold-out row."""
    data = _data(spark, tables_dir)
    return models.random_forest_scores(data, models.fit_random_forest(data))


def logistic_regression_eval(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hold-out accuracy, precision, recall, F1 and ROC-AUC of the logistic regression."""
    data = _data(spark, tables_dir)
    scores = models.logistic_regression_scores(data, models.fit_logistic_regression(data))
    out = metrics.binary_metrics(scores, "logistic_regression")
    data.rows.unpersist()
    return out


def random_forest_eval(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hold-out accuracy, precision, recall, F1 and ROC-AUC of the random forest."""
    data = _data(spark, tables_dir)
    rf = models.fit_random_forest(data)
    out = metrics.binary_metrics(models.random_forest_scores(data, rf), "random_forest")
    rf.nodes.unpersist()
    data.rows.unpersist()
    return out


def feature_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gini importance of each feature in the random forest, largest first."""
    data = _data(spark, tables_dir)
    rf = models.fit_random_forest(data)
    out = models.feature_importance(data, rf)
    rf.nodes.unpersist()
    data.rows.unpersist()
    return out


def fixed_score(rows: DataFrame, half_point: float = 25.0) -> DataFrame:
    """A stand-in score backers / (backers + c) on rows with an even id, as test rows."""
    s = F.col("backers") / (F.col("backers") + F.lit(half_point))
    return (rows.where(F.pmod(F.col("id"), F.lit(2)) == 0)
            .select("id", "label", s.alias("probability"),
                    F.when(s > 0.5, 1.0).otherwise(0.0).alias("prediction")))


def classification_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The metric definitions applied to the fixed stand-in score (no trained model)."""
    return metrics.binary_metrics(fixed_score(model_input(spark, tables_dir)), "fixed_score")


def compare_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both classifiers trained on one split; one row of hold-out metrics per model."""
    data = _data(spark, tables_dir)
    lr = models.fit_logistic_regression(data)
    rf = models.fit_random_forest(data)
    out = metrics.binary_metrics(models.logistic_regression_scores(data, lr), "logistic_regression") \
        .unionByName(metrics.binary_metrics(models.random_forest_scores(data, rf), "random_forest"))
    rf.nodes.unpersist()
    data.rows.unpersist()
    return out


def compare_model_improvements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What campaign length, class weights and one column per category add to the linear model."""
    return model_variants.compare_improvements(clean_exports(spark, tables_dir))


def live_campaigns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Campaigns still live in the older export, cleaned like finished ones."""
    return cleaning.clean(load_exports(spark, tables_dir, (2016,), ["live"]), states=["live"])


def forecast_live_campaigns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How campaigns still live in the older export would end, beside how they did end."""
    return model_variants.forecast_outcomes(
        clean_export(spark, tables_dir, 2016), live_campaigns(spark, tables_dir), clean_export(spark, tables_dir, 2018))
