"""Success classifiers on the cleaned campaigns: a logistic regression of Spark MLlib and a random forest.

Both models share one preparation: the model rows, category codes fitted on
all of them, the seeded hold-out split and, for the linear model,
standardization fitted on the training rows.  The logistic regression
minimizes the summed log-loss plus ``0.5 * |w|^2`` (an L2 penalty with
C = 1, intercept unpenalized), which in MLlib's per-row-averaged objective is
``regParam = 1 / n_train``.  The forest grows 100 bootstrap trees with Gini
impurity and one of the three features tried per split, on unscaled values.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundscope.operators.features import (
    CATEGORY_CODE, DEFAULT_FEATURES, ScalerStats, encode_categories, fit_category_encoder,
    fit_scaler, model_input, scaler_stats_frame, train_test_split,
)
from fundscope.operators.forest import RandomForest, fit_forest, importances, with_probability


@dataclass
class ModelData:
    """Coded model rows with their split, and the statistics fitted for them."""

    rows: DataFrame
    encoder: StringIndexerModel | None
    features: tuple[str, ...]
    scaler: ScalerStats

    @property
    def train(self) -> DataFrame:
        return self.rows.where(~F.col("is_test"))

    @property
    def test(self) -> DataFrame:
        return self.rows.where(F.col("is_test"))


def prepare(projects: DataFrame, features: tuple[str, ...] = DEFAULT_FEATURES,
            seed: int = 42, test_percent: int = 25) -> ModelData:
    """Model rows with numeric features, the split and the training-set scaler."""
    usable = model_input(projects, features).persist(StorageLevel.MEMORY_AND_DISK)
    rows = usable
    encoder = None
    numeric = [c for c in features if c in rows.columns and c != "main_category"]
    if "main_category" in rows.columns:
        encoder = fit_category_encoder(rows)
        rows = encode_categories(rows, encoder).drop("main_category")
        numeric.append(CATEGORY_CODE)
    rows = train_test_split(rows.select("id", *numeric, "label"), seed, test_percent)
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    scaler = fit_scaler(rows.where(~F.col("is_test")), tuple(numeric))
    usable.unpersist()
    return ModelData(rows, encoder, tuple(numeric), scaler)


def scaler_stats(data: ModelData) -> DataFrame:
    """feature, mean, std and scale fitted on the training rows."""
    return scaler_stats_frame(data.train, data.features)


def _assemble(df: DataFrame, columns: list[str]) -> DataFrame:
    return VectorAssembler(inputCols=columns, outputCol="features").transform(df)


def standardized(data: ModelData, df: DataFrame) -> DataFrame:
    scaled = data.scaler.apply(df, suffix="_z")
    return _assemble(scaled, [c + "_z" for c in data.features])


def fit_logistic_regression(data: ModelData, max_iter: int = 1000, c: float = 1.0, tol: float = 1e-10,
                            weight: str | None = None) -> LogisticRegressionModel:
    """L2 logistic regression with intercept on standardized features.

    ``weight`` names a column that multiplies each row's loss, with a mean of 1.
    """
    train = standardized(data, data.train)
    n_train = data.scaler.rows
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=max_iter,
                            regParam=1.0 / (c * max(n_train, 1)), elasticNetParam=0.0,
                            standardization=False, fitIntercept=True, tol=tol)
    return (lr.setWeightCol(weight) if weight else lr).fit(train)


def fit_random_forest(data: ModelData, num_trees: int = 100, max_depth: int = 14,
                      max_bins: int = 128, seed: int = 42) -> RandomForest:
    """Bootstrap forest with Gini impurity, one of three features per split."""
    return fit_forest(data.train, data.features, num_trees, max_depth, max_bins, seed)


def _scores(predicted: DataFrame, p: Column) -> DataFrame:
    return predicted.select("id", "label", p.alias("probability"),
                            F.when(p > 0.5, 1.0).otherwise(0.0).alias("prediction"))


def logistic_regression_scores(data: ModelData, model: LogisticRegressionModel) -> DataFrame:
    """id, label, probability of class 1 and predicted class for the hold-out rows."""
    return _scores(model.transform(standardized(data, data.test)), vector_to_array(F.col("probability"))[1])


def random_forest_scores(data: ModelData, model: RandomForest) -> DataFrame:
    """id, label, probability of class 1 (averaged over trees) and class for hold-out rows."""
    return _scores(with_probability(data.test, model), F.col("probability"))


def logistic_regression_coefficients(data: ModelData, model: LogisticRegressionModel) -> DataFrame:
    """One row per feature weight and one for the intercept."""
    rows = [(c, float(w)) for c, w in zip(data.features, model.coefficients.toArray())]
    rows.append(("intercept", float(model.intercept)))
    return data.rows.sparkSession.createDataFrame(rows, "term string, coefficient double")


def feature_importance(data: ModelData, model: RandomForest) -> DataFrame:
    """Gini importance of each feature (non-negative, summing to 1), largest first."""
    rows = list(zip(data.features, importances(model)))
    return (data.rows.sparkSession.createDataFrame(rows, "feature string, importance double")
            .orderBy(F.desc("importance"), F.asc("feature")))
