"""Physical plans: no Python UDFs, no windows over row-level data, scans pruned."""

from __future__ import annotations

import pytest

from fundscope.plans import cleaning, reports


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [cleaning.clean_exports, cleaning.snapshot_summary, reports.describe_categorical,
                                 reports.top_success_rate_with_n, reports.clip_upper])
def test_no_python_and_no_single_partition_window(spark, sf001, job):
    text = plan_text(job(spark, sf001))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert "Window" not in text


def test_one_row_per_id_is_one_shuffle_on_id(spark, sf001):
    text = plan_text(cleaning.clean_exports(spark, sf001))
    assert text.count("Exchange hashpartitioning(id") == 1
    assert "Window" not in text


def test_backfill_decision_reads_only_the_aligned_columns(spark, sf001):
    text = plan_text(cleaning.usd_backfill_decisions(spark, sf001))
    schemas = [part.split("\n")[0] for part in text.split("ReadSchema: ")[1:]]
    assert schemas and all("name:" not in s and "goal:" not in s for s in schemas)


def test_state_is_tested_in_the_scan(spark, sf001):
    for job in (cleaning.clean_exports, cleaning.snapshot_summary):
        # The scans that the backfill decisions use read whole exports.
        scans = [s for s in plan_text(job(spark, sf001)).split("FileScan")[1:] if "name:string" in s]
        assert scans and all("In(state, [failed,successful])" in s.split("PushedFilters")[1].split("ReadSchema")[0] for s in scans)


def test_hot_id_is_reduced_before_the_shuffle(spark):
    from pyspark.sql import functions as F

    from fundscope.operators.cleaning import keep_latest_snapshot
    from fundscope.schema import PROJECTS_SCHEMA
    from tests.test_reports_profiles import BASE

    # Made-up rows: one id holds a third of the table, every other id appears once.
    def rows(n, id_col, backers_col):
        cols = []
        for f in PROJECTS_SCHEMA.fields:
            if f.name == "id":
                cols.append(id_col.cast("bigint").alias("id"))
            elif f.name == "backers":
                cols.append(backers_col.cast("double").alias("backers"))
            else:
                cols.append(F.lit(BASE[f.name]).cast(f.dataType).alias(f.name))
        return spark.range(n).select(*cols)

    hot = rows(30000, F.lit(1), F.col("id"))
    cold = rows(60000, F.col("id") + 2, F.lit(1))
    out = keep_latest_snapshot(hot.unionByName(cold).repartition(8))
    text = out._jdf.queryExecution().executedPlan().toString()
    assert text.index("partial_min") > text.index("Exchange hashpartitioning(id")
    got = {r["id"]: r["backers"] for r in out.where(F.col("id") <= 3).collect()}
    assert got == {1: 0.0, 2: 1.0, 3: 1.0}
    assert out.count() == 60001
