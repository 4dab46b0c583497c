"""Jobs about single campaigns over a folder of export tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundscope.operators import campaigns, features
from fundscope.plans import reports
from fundscope.plans.cleaning import clean_exports, load_all_raw
from fundscope.plans.merge import clean_export
from fundscope.plans.modeling import model_input
from fundscope.session import output_root


def campaign_duration_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model rows with the campaign's length in days as a further feature."""
    return campaigns.duration_features(clean_exports(spark, tables_dir))


def launch_day_rivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per campaign, the others of its subcategory that ran on its launch day."""
    return campaigns.launch_day_rivals(clean_exports(spark, tables_dir))


def export_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Finished campaigns that the newer export added, removed or altered."""
    return campaigns.export_changes(clean_export(spark, tables_dir, 2016), clean_export(spark, tables_dir, 2018))


def quarantine_unreadable_rows(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Export rows with ids, numbers or dates that can't be read, written as a table that replaces an earlier one."""
    path = f"{output_dir or output_root(spark, 'quarantine')}/unreadable_rows"
    campaigns.unreadable_rows(load_all_raw(spark, tables_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def log_goal_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fifty bins of the capped USD goal on a log scale."""
    return campaigns.log_histogram(reports.clip_upper(spark, tables_dir), "usd_goal_real_clipped")


def stratified_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A seeded split of the model rows with equal success shares in both parts."""
    return features.stratified_split(model_input(spark, tables_dir)).select("id", "label", "is_test")
