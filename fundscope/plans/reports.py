"""Report and profile jobs over the cleaned campaign table of one export folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundscope.operators import profiling, reports
from fundscope.plans.cleaning import clean_exports, typed_raw_exports


def count_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned campaigns per main category, largest first."""
    return reports.count_by_category(clean_exports(spark, tables_dir))


def top_success_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five main categories with the highest success rate."""
    return reports.top_success_rate(clean_exports(spark, tables_dir))


def top_success_rate_with_n(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five main categories with the highest success rate, with their counts."""
    return reports.top_success_rate_with_n(clean_exports(spark, tables_dir))


def category_goal_stats(spark: SparkSession, tables_dir: str, category: str = "Games") -> DataFrame:
    """Count and mean USD goal of one main category."""
    return reports.category_goal_stats(clean_exports(spark, tables_dir), category)


def count_by_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned campaigns per export year of their kept row."""
    return reports.count_by_snapshot(clean_exports(spark, tables_dir))


def category_rows(spark: SparkSession, tables_dir: str, category: str = "Games") -> DataFrame:
    """All cleaned campaigns of one main category."""
    return reports.category_rows(clean_exports(spark, tables_dir), category)


def preview_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first five cleaned campaigns by id."""
    return reports.preview_rows(clean_exports(spark, tables_dir))


def state_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned campaigns per outcome, largest first."""
    return reports.state_counts(clean_exports(spark, tables_dir))


def success_rate_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Success rate of every main category, lowest first."""
    return reports.success_rate_by_category(clean_exports(spark, tables_dir))


def null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nulls per cleaned column, zeros included."""
    return profiling.null_counts(clean_exports(spark, tables_dir))


def missing_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned columns that have nulls, most first."""
    return profiling.missing_report(clean_exports(spark, tables_dir))


def data_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type, non-null count and description of each cleaned column."""
    return profiling.data_dictionary(clean_exports(spark, tables_dir))


def table_info(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shape of the cleaned table and per-column type and non-null count."""
    return profiling.table_info(clean_exports(spark, tables_dir))


def describe_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summary statistics of each numeric cleaned column."""
    return profiling.describe_numeric(clean_exports(spark, tables_dir))


def describe_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summary statistics of the two time columns."""
    return profiling.describe_timestamps(clean_exports(spark, tables_dir))


def describe_categorical(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, distinct values and most frequent value of each text column."""
    return profiling.describe_categorical(clean_exports(spark, tables_dir))


def quantile_p99(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact 99th percentile of the USD goal and the backer count."""
    return profiling.quantile_p99(clean_exports(spark, tables_dir))


def clip_upper(spark: SparkSession, tables_dir: str) -> DataFrame:
    """USD goal and backer count of each campaign capped at their 99th percentile."""
    return profiling.clip_upper(clean_exports(spark, tables_dir))


def clipped_histograms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fifty-bin histograms of the capped USD goal and backer count."""
    return profiling.clipped_histograms(clean_exports(spark, tables_dir))


def approx_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch-based quartiles and p99 of the USD goal and backer count."""
    return profiling.approx_quantiles(clean_exports(spark, tables_dir))


def approx_distinct_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch-based number of distinct values per text column."""
    return profiling.approx_distinct_counts(clean_exports(spark, tables_dir))


def success_rate_by_launch_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Campaigns and success rate per launch year."""
    return reports.success_rate_by_launch_year(clean_exports(spark, tables_dir))


def goal_band_success(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Success rate, campaigns and mean backers per order of magnitude of the USD goal."""
    return reports.goal_band_success(clean_exports(spark, tables_dir))


def outcome_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How campaigns present in both exports changed outcome between them."""
    return reports.outcome_transitions(typed_raw_exports(spark, tables_dir))
