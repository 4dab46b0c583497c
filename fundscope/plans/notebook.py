"""The exploratory analysis as one job: profile, distributions, success rates, models.

The result is one small long table (section, item, metric, value) holding what
the analysis looks at: table shape, missing values, the 99th percentiles,
both clipped histograms, outcome counts, success rate per category, the
hold-out metrics of both classifiers and the forest's feature importances.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundscope.operators import metrics, models, profiling, reports
from fundscope.plans.cleaning import clean_exports


def _long(df: DataFrame, section: str, item: F.Column, metrics_cols: list[str]) -> DataFrame:
    return df.select(F.lit(section).alias("section"), item.cast("string").alias("item"),
                     F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"))
                                         for m in metrics_cols])).alias("m")) \
        .select("section", "item", "m.metric", "m.value")


def eda_notebook(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile, distributions, success rates and both models, as one long result."""
    projects = clean_exports(spark, tables_dir).persist(StorageLevel.MEMORY_AND_DISK)
    parts = [
        _long(profiling.table_info(projects).limit(1), "table", F.lit("projects"), ["rows", "columns"]),
        _long(profiling.missing_report(projects), "missing", F.col("column_name"), ["null_count"]),
        _long(profiling.quantile_p99(projects), "quantile", F.lit("p99"),
              ["usd_goal_real_p99", "backers_p99"]),
        _long(profiling.clipped_histograms(projects), "histogram",
              F.concat_ws(":", "feature", F.col("bin").cast("string")), ["lower", "upper", "count"]),
        _long(reports.state_counts(projects), "state", F.col("state"), ["n"]),
        _long(reports.success_rate_by_category(projects), "success_rate", F.col("main_category"),
              ["success_rate"]),
    ]
    data = models.prepare(projects)
    lr = models.fit_logistic_regression(data)
    rf = models.fit_random_forest(data)
    evals = metrics.binary_metrics(models.logistic_regression_scores(data, lr), "logistic_regression") \
        .unionByName(metrics.binary_metrics(models.random_forest_scores(data, rf), "random_forest"))
    parts.append(_long(evals, "model", F.col("model"), ["accuracy", "precision", "recall", "f1", "roc_auc"]))
    parts.append(_long(models.feature_importance(data, rf), "importance", F.col("feature"), ["importance"]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    rows = out.collect()
    rf.nodes.unpersist()
    data.rows.unpersist()
    projects.unpersist()
    return spark.createDataFrame(rows, "section string, item string, metric string, value double")
