"""Hold-out metrics of a binary classifier from (label, probability, prediction) rows.

The rows are scored once and counted by label, score and prediction; all five
metrics follow from those counts.  Accuracy, precision, recall and F1 (of class
1, each 0 when its denominator is 0) come from four confusion counts.  ROC-AUC is exact:
MLlib's evaluator with no down-sampling groups rows by score, range-sorts the
distinct scores across the cluster and integrates the curve with the
trapezoid rule, which counts tied scores half, as the rank-sum definition
does.  With only one class present the AUC is NULL.
"""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

METRICS_SCHEMA = "model string, accuracy double, precision double, recall double, f1 double, roc_auc double"


def roc_auc(scores: DataFrame, label: str = "label", probability: str = "probability",
            weight: str | None = None) -> float | None:
    """Exact area under the ROC curve, ties counting half; NULL with one class only.

    ``weight`` names a column that says how many equal rows a row stands for.
    """
    n = F.col(weight) if weight else F.lit(1.0)
    rows = scores.select(F.col(label).cast("double").alias("label"), F.col(probability).cast("double").alias("score"), n.alias("n"))
    if rows.select("label").distinct().count() < 2:
        return None
    return float(BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label", weightCol="n",
                                               metricName="areaUnderROC", numBins=0).evaluate(rows))


def binary_metrics(scores: DataFrame, model: str, label: str = "label",
                   probability: str = "probability", prediction: str = "prediction") -> DataFrame:
    """One row: model, accuracy, precision, recall, f1 and roc_auc over the scored rows."""
    y, p = F.col("label") == 1.0, F.col("prediction") == 1.0
    counted = (scores.groupBy(F.col(label).cast("double").alias("label"), F.col(probability).cast("double").alias("score"),
                              F.col(prediction).cast("double").alias("prediction"))
               .agg(F.count(F.lit(1)).cast("double").alias("n")).persist())
    total = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0.0))
    tp, fp, fn, tn = counted.agg(total(y & p), total(~y & p), total(y & ~p), total(~y & ~p)).first()
    auc = roc_auc(counted, "label", "score", "n")
    counted.unpersist()
    n = tp + fp + fn + tn

    def ratio(a: float, b: float) -> float:
        return a / b if b else 0.0

    row = (model, ratio(tp + tn, n) if n else None, ratio(tp, tp + fp), ratio(tp, tp + fn),
           ratio(2 * tp, 2 * tp + fp + fn), auc)
    return scores.sparkSession.createDataFrame([row], METRICS_SCHEMA)
