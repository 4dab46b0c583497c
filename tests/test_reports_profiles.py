"""Edge cases of the grouped reports and profiles on small typed tables."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from fundscope.operators import profiling, reports
from fundscope.schema import PROJECTS_SCHEMA

# A made-up cleaned campaign; tests override single fields.
BASE = dict(id=1, name="a", category="c", main_category="Art", currency="USD",
            deadline=datetime.datetime(2016, 1, 1), goal=10.0, launched=datetime.datetime(2015, 12, 1),
            pledged=5.0, state="failed", backers=1.0, country="US", usd_pledged=5.0, snapshot_year=2018,
            usd_goal_real=10.0, usd_pledged_real=5.0)


def projects(spark, rows):
    full = [tuple(dict(BASE, **r).get(f.name) for f in PROJECTS_SCHEMA.fields) for r in rows]
    return spark.createDataFrame(full, PROJECTS_SCHEMA)


def test_null_category_is_a_group_except_in_rates_by_category(spark):
    df = projects(spark, [dict(id=1, main_category=None, state="successful"), dict(id=2)])
    assert {r["main_category"] for r in reports.count_by_category(df).collect()} == {None, "Art"}
    assert {r["main_category"] for r in reports.top_success_rate(df).collect()} == {None, "Art"}
    assert [r["main_category"] for r in reports.success_rate_by_category(df).collect()] == ["Art"]


def test_rank_five_tie_goes_to_lower_name(spark):
    cats = ["A", "B", "C", "D", "F", "E"]
    df = projects(spark, [dict(id=i, main_category=c, state="successful") for i, c in enumerate(cats)])
    assert [r["main_category"] for r in reports.top_success_rate(df).collect()] == ["A", "B", "C", "D", "E"]


def test_null_state_counts_in_denominator(spark):
    df = projects(spark, [dict(id=1, state="successful"), dict(id=2, state=None)])
    assert reports.top_success_rate_with_n(df).first()["success_rate"] == 0.5
    assert [r["state"] for r in reports.state_counts(df).collect()] == ["successful"]


def test_category_goal_stats_without_matches(spark):
    df = projects(spark, [dict(id=1)])
    r = reports.category_goal_stats(df, "Games").first()
    assert (r["n"], r["avg_goal"]) == (0, None)


def test_preview_is_smallest_ids(spark):
    df = projects(spark, [dict(id=i) for i in (9, 3, 7, 1, 5, 2, 8)])
    assert [r["id"] for r in reports.preview_rows(df).collect()] == [1, 2, 3, 5, 7]


def test_quantile_clip_and_histogram_on_one_to_hundred(spark):
    rows = [dict(id=i, usd_goal_real=float(i), backers=float(i)) for i in range(1, 101)]
    rows.append(dict(id=101, usd_goal_real=None, backers=None))
    df = projects(spark, rows)
    q = profiling.quantile_p99(df).first()
    assert q["usd_goal_real_p99"] == pytest.approx(99.01)
    clipped = {r["id"]: r["usd_goal_real_clipped"] for r in profiling.clip_upper(df).collect()}
    assert clipped[101] is None and clipped[100] == pytest.approx(99.01) and clipped[5] == 5.0
    hist = profiling.clipped_histograms(df).where(F.col("feature") == "usd_goal_real").collect()
    assert len(hist) == 50 and sum(r["count"] for r in hist) == 100
    assert hist[49]["count"] >= 1 and hist[49]["upper"] == pytest.approx(99.01)
    assert all(hist[i]["upper"] == pytest.approx(hist[i + 1]["lower"]) for i in range(49))


def test_constant_column_histogram_in_one_bin(spark):
    df = projects(spark, [dict(id=i, usd_goal_real=7.0, backers=2.0) for i in range(5)])
    hist = profiling.clipped_histograms(df).where(F.col("feature") == "backers").collect()
    assert hist[0]["lower"] == 1.5 and hist[49]["upper"] == 2.5
    assert sum(r["count"] for r in hist) == 5 and max(r["count"] for r in hist) == 5


def test_describe_with_empty_and_single_value_columns(spark):
    df = projects(spark, [dict(id=1, goal=None, pledged=4.0, deadline=None)])
    got = {r["column_name"]: r for r in profiling.describe_numeric(df).collect()}
    assert got["goal"]["count"] == 0 and got["goal"]["mean"] is None and got["goal"]["p50"] is None
    assert got["pledged"]["std"] is None and got["pledged"]["p75"] == 4.0
    ts = {r["column_name"]: r for r in profiling.describe_timestamps(df).collect()}
    assert ts["deadline"]["count"] == 0 and ts["deadline"]["max"] is None
    assert ts["launched"]["mean"] == datetime.datetime(2015, 12, 1)


def test_describe_timestamps_floors_mean(spark):
    t0 = datetime.datetime(2015, 1, 1)
    rows = [dict(id=i, launched=t0 + datetime.timedelta(microseconds=m)) for i, m in enumerate((0, 1, 1))]
    r = {x["column_name"]: x for x in profiling.describe_timestamps(projects(spark, rows)).collect()}["launched"]
    assert r["mean"] == t0 and r["p25"] == t0 and r["p75"] == t0 + datetime.timedelta(microseconds=1)


def test_describe_categorical_ties_and_empty(spark):
    df = projects(spark, [dict(id=1, name="b"), dict(id=2, name="a"), dict(id=3, name="b"),
                          dict(id=4, name="a"), dict(id=5, name=None)]).withColumn("country", F.lit(None).cast("string"))
    got = {r["column_name"]: r for r in profiling.describe_categorical(df).collect()}
    assert (got["name"]["count"], got["name"]["unique"], got["name"]["top"], got["name"]["freq"]) == (4, 2, "a", 2)
    assert (got["country"]["count"], got["country"]["unique"], got["country"]["top"]) == (0, 0, None)


def test_null_counts_list_every_column(spark):
    df = projects(spark, [dict(id=1, name=None)])
    got = {r["column_name"]: r["null_count"] for r in profiling.null_counts(df).collect()}
    assert len(got) == 16 and got["name"] == 1 and got["id"] == 0
    assert [r["column_name"] for r in profiling.missing_report(df).collect()] == ["name"]


def test_dictionary_default_description_for_unknown_column(spark):
    df = projects(spark, [dict(id=1)]).withColumn("Extra", F.lit("x"))
    got = {r["column_name"]: r for r in profiling.data_dictionary(df).collect()}
    assert got["Extra"]["description"] != got["id"]["description"]
    assert got["deadline"]["dtype"] == "timestamp_ntz" and got["Extra"]["position"] == 16


def test_approx_quantiles_return_column_values(spark):
    rows = [dict(id=i, usd_goal_real=float(i * 3), backers=None) for i in range(1, 1001)]
    got = {r["column_name"]: r for r in profiling.approx_quantiles(projects(spark, rows)).collect()}
    values = {float(i * 3) for i in range(1, 1001)}
    for p, q in (("p25", 0.25), ("p50", 0.5), ("p75", 0.75), ("p99", 0.99)):
        v = got["usd_goal_real"][p]
        assert v in values and abs(v / 3 - q * 1000) <= 10
    assert got["backers"]["p50"] is None
