"""Invariants of the cleaned table, profiles and split on the test tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from fundscope.functions.parsing import DATETIME_ONLY_PATTERN
from fundscope.operators import cleaning, features, profiling
from fundscope.plans.cleaning import clean_exports, load_all_raw
from tests.helpers import rows_of


def test_ids_unique_after_cleaning(spark, sf001):
    df = clean_exports(spark, sf001)
    assert df.count() == df.select("id").distinct().count()


def test_nulls_plus_values_equal_rows(spark, sf001):
    df = clean_exports(spark, sf001)
    n = df.count()
    nulls = {r["column_name"]: r["null_count"] for r in profiling.null_counts(df).collect()}
    info = {r["column_name"]: r for r in profiling.table_info(df).collect()}
    assert all(nulls[c] + info[c]["non_null"] == n == info[c]["rows"] for c in df.columns)


def test_histogram_counts_sum_to_values(spark, sf001):
    df = clean_exports(spark, sf001)
    hist = profiling.clipped_histograms(df)
    for feature in ("usd_goal_real", "backers"):
        total = hist.where(F.col("feature") == feature).agg(F.sum("count")).first()[0]
        assert total == df.where(F.col(feature).isNotNull()).count()


def test_split_disjoint_and_complete(spark, sf001):
    rows = features.model_input(clean_exports(spark, sf001))
    split = features.train_test_split(rows)
    assert split.count() == rows.count() == split.select("id").distinct().count()
    assert split.where(F.col("is_test").isNull()).count() == 0


def test_repartitioning_changes_nothing(spark, sf001):
    raw = load_all_raw(spark, sf001)
    assert rows_of(cleaning.clean(raw.repartition(5))) == rows_of(cleaning.clean(raw))
    assert rows_of(cleaning.exact_duplicate_count(raw.repartition(3))) == rows_of(cleaning.exact_duplicate_count(raw))


def test_clean_with_notes_agrees_with_parts(spark, sf001):
    raw = load_all_raw(spark, sf001)
    result = cleaning.clean_with_notes(raw)
    assert rows_of(result.projects) == rows_of(cleaning.clean(raw))
    note = result.notes.first()
    assert note["scope"] == "country=US, currency=USD"
    assert set(note["snapshot_summary_before_id_dedupe"]) == {"2016", "2018"}
    assert note["missing_after_clean"]["id"] == 0 and len(note["missing_after_clean"]) == 16


def test_single_timestamp_format_loses_date_only_values(spark, sf001):
    raw = load_all_raw(spark, sf001)
    strict = cleaning.type_columns(raw, timestamp_pattern=DATETIME_ONLY_PATTERN)
    lenient = cleaning.type_columns(raw)
    y2018 = F.col("snapshot_year") == 2018
    assert strict.where(y2018 & F.col("deadline").isNotNull()).count() == 0
    assert lenient.where(y2018 & F.col("deadline").isNotNull()).count() > 0


def test_normalizing_state_first_keeps_more_rows(spark, sf001):
    typed = cleaning.typed_raw(load_all_raw(spark, sf001))
    plain = cleaning.scope_filter(typed).count()
    early = cleaning.scope_filter(typed, normalize_state_first=True).count()
    assert early >= plain
    assert cleaning.scope_filter(typed, normalize_state_first=True).where(
        ~F.col("state").isin("successful", "failed")).count() == 0
