"""Every query that SQL can state, compared with its reference SQL in DuckDB."""

from __future__ import annotations

import pytest

from fundscope.operators import cleaning_sql, features_sql, profiling_sql, reports_sql
from fundscope.plans import cleaning, modeling, reports
from tests.helpers import duck_over, duck_rows, rows_of

CASES = [
    (cleaning.load_all_raw, cleaning_sql.LOAD_ALL_RAW_SQL),
    (cleaning.usd_backfill_decisions, cleaning_sql.USD_BACKFILL_DECISIONS_SQL),
    (cleaning.exact_duplicate_count, cleaning_sql.EXACT_DUPLICATE_COUNT_SQL),
    (cleaning.typed_raw_exports, cleaning_sql.TYPED_RAW_EXPORTS_SQL),
    (cleaning.scoped_rows, cleaning_sql.SCOPED_ROWS_SQL),
    (cleaning.snapshot_summary, cleaning_sql.SNAPSHOT_SUMMARY_SQL),
    (cleaning.clean_exports, cleaning_sql.CLEAN_EXPORTS_SQL),
    (reports.count_by_category, reports_sql.COUNT_BY_CATEGORY_SQL),
    (reports.top_success_rate, reports_sql.TOP_SUCCESS_RATE_SQL),
    (reports.top_success_rate_with_n, reports_sql.TOP_SUCCESS_RATE_WITH_N_SQL),
    (reports.category_goal_stats, reports_sql.CATEGORY_GOAL_STATS_SQL),
    (reports.count_by_snapshot, reports_sql.COUNT_BY_SNAPSHOT_SQL),
    (reports.category_rows, reports_sql.CATEGORY_ROWS_SQL),
    (reports.preview_rows, reports_sql.PREVIEW_ROWS_SQL),
    (reports.state_counts, reports_sql.STATE_COUNTS_SQL),
    (reports.success_rate_by_category, reports_sql.SUCCESS_RATE_BY_CATEGORY_SQL),
    (reports.null_counts, profiling_sql.NULL_COUNTS_SQL),
    (reports.missing_report, profiling_sql.MISSING_REPORT_SQL),
    (reports.data_dictionary, profiling_sql.DATA_DICTIONARY_SQL),
    (reports.table_info, profiling_sql.TABLE_INFO_SQL),
    (reports.describe_numeric, profiling_sql.DESCRIBE_NUMERIC_SQL),
    (reports.describe_timestamps, profiling_sql.DESCRIBE_TIMESTAMPS_SQL),
    (reports.describe_categorical, profiling_sql.DESCRIBE_CATEGORICAL_SQL),
    (reports.quantile_p99, profiling_sql.QUANTILE_P99_SQL),
    (reports.clip_upper, profiling_sql.CLIP_UPPER_SQL),
    (reports.clipped_histograms, profiling_sql.CLIPPED_HISTOGRAMS_SQL),
    (reports.success_rate_by_launch_year, reports_sql.SUCCESS_RATE_BY_LAUNCH_YEAR_SQL),
    (reports.goal_band_success, reports_sql.GOAL_BAND_SUCCESS_SQL),
    (reports.outcome_transitions, reports_sql.OUTCOME_TRANSITIONS_SQL),
    (modeling.model_input, features_sql.MODEL_INPUT_SQL),
    (modeling.label_encoding, features_sql.LABEL_ENCODING_SQL),
    (modeling.train_test_split, features_sql.TRAIN_TEST_SPLIT_SQL),
    (modeling.scaler_stats, features_sql.SCALER_STATS_SQL),
    (modeling.classification_metrics, features_sql.CLASSIFICATION_METRICS_SQL),
]


ODD_CASES = CASES[:7] + [c for c in CASES if c[0] in (
    reports.describe_numeric, reports.describe_timestamps, reports.describe_categorical,
    reports.clipped_histograms, modeling.scaler_stats)]


@pytest.fixture(scope="module")
def small(data_dir):
    path = f"{data_dir}/sf0.001"
    return path, duck_over(path)


@pytest.fixture(scope="module")
def odd(data_dir):
    path = f"{data_dir}/odd"
    return path, duck_over(path)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, small, job, sql):
    path, con = small
    assert rows_of(job(spark, path)) == duck_rows(con, sql)


@pytest.mark.parametrize("job,sql", ODD_CASES, ids=[c[0].__name__ for c in ODD_CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd, job, sql):
    path, con = odd
    assert rows_of(job(spark, path)) == duck_rows(con, sql)
