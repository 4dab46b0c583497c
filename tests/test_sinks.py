"""CSV and JSON round trips and catalog publishing."""

from __future__ import annotations

import datetime
import json
import os

from fundscope.plans import etl, publish
from fundscope.schema import PROJECT_COLUMNS, PROJECTS_SCHEMA
from fundscope.sources import sinks
from tests.test_reports_profiles import projects


def test_csv_round_trip_keeps_awkward_titles(spark, outdir):
    # Cleaned text is never empty (empty text is a missing-value token), so the
    # CSV spelling of NULL is the empty field, as other readers expect.
    titles = ['Lamp, "Deluxe"', "Two\nlines", "  spaced  ", None, "Zürich ★ 😀", "a\r\nb", '"', ","]
    rows = [dict(id=i, name=t) for i, t in enumerate(titles)]
    rows.append(dict(id=99, deadline=None, launched=datetime.datetime(2015, 1, 2, 3, 4, 5, 678901),
                     goal=0.1 + 0.2, usd_pledged=None))
    df = projects(spark, rows)
    sinks.write_csv(df, f"{outdir}/p")
    back = sinks.read_csv(spark, f"{outdir}/p", PROJECTS_SCHEMA)
    assert sorted(back.collect(), key=repr) == sorted(df.collect(), key=repr)
    sinks.write_csv(df, f"{outdir}/p")
    assert sinks.read_csv(spark, f"{outdir}/p").count() == df.count()


def test_csv_roundtrip_job_equals_clean_table(spark, sf001, outdir):
    from fundscope.plans.cleaning import clean_exports
    back = etl.csv_roundtrip(spark, sf001, outdir)
    assert back.exceptAll(clean_exports(spark, sf001)).count() == 0
    assert clean_exports(spark, sf001).exceptAll(back).count() == 0


def test_snapshot_report_document(spark, sf001, outdir):
    doc = etl.snapshot_report_json(spark, sf001, outdir).collect()
    assert len(doc) == 1 and set(doc[0]["by_snapshot_year"]) == {"2016", "2018"}
    files = [f for f in os.listdir(f"{outdir}/snapshot_report") if f.endswith(".json")]
    assert len(files) == 1
    parsed = json.loads(open(f"{outdir}/snapshot_report/{files[0]}").read())
    assert set(parsed) == {"description", "by_snapshot_year"}


def test_publish_twice_replaces(spark, outdir):
    df = projects(spark, [dict(id=1), dict(id=2, deadline=None)])
    publish.publish_projects(spark, df, database="test_pub", location=f"{outdir}/t")
    publish.publish_projects(spark, df, database="test_pub", location=f"{outdir}/t")
    assert spark.sql("SELECT * FROM test_pub.projects").count() == 2


def test_dates_as_text_keep_null(spark):
    df = sinks.timestamps_to_text(projects(spark, [dict(id=1), dict(id=2, deadline=None)]))
    got = {r["id"]: (r["launched"], r["deadline"]) for r in df.collect()}
    assert got == {1: ("2015-12-01 00:00:00", "2016-01-01 00:00:00"), 2: ("2015-12-01 00:00:00", None)}


def test_sanitize_identifiers_keeps_case(spark):
    df = spark.createDataFrame([(1, 2)], ["usd pledged", "Main-Category"])
    assert sinks.sanitize_identifiers(df).columns == ["usd_pledged", "Main_Category"]


def test_run_etl_outputs_and_rerun(spark, sf001, outdir):
    first = sorted(etl.run_etl(spark, sf001, outdir).collect(), key=repr)
    again = sorted(etl.run_etl(spark, sf001, outdir).collect(), key=repr)
    assert first == again and len(first) > 0
    assert len({r["id"] for r in first}) == len(first)
    for sub in ("projects_csv", "snapshot_report", "data_dictionary"):
        assert os.path.exists(f"{outdir}/{sub}/_SUCCESS")
    dictionary = [f for f in os.listdir(f"{outdir}/data_dictionary") if f.endswith(".json")]
    doc = json.loads(open(f"{outdir}/data_dictionary/{dictionary[0]}").read())
    assert set(doc) == {"source", "raw_files_used", "cleaning_notes", "columns"}
    assert len(doc["columns"]) == 16


# Made-up landed files: the newer layout, without a category column and with further columns.
EXPORT = '''ID,name,main_category,currency,deadline,goal,launched,pledged,state,backers,country,usd pledged,usd_pledged_real,usd_goal_real,motto
7,"A, ""b""",Games,USD,2017-03-01,100,2017-02-01 10:00:00,50,{state},3,US,50,50,100,ho
8,C,Games,USD,2017-03-01,1000,2017-02-01 10:00:00,5,{state},1,US,5,5,1000,hum
'''


def landed(spark, state):
    files = spark.createDataFrame([("landing/new.csv", datetime.datetime(2018, 1, 1), bytearray(EXPORT.format(state=state).encode()))],
                                  "path string, modified_at timestamp_ntz, content binary")
    return files, spark.createDataFrame([("New.csv", 2018)], "file_name string, snapshot_year bigint")


def test_run_etl_keeps_all_columns_when_files_lack_some(spark, outdir):
    outputs = etl.run_etl_job(spark, *landed(spark, "failed"), outdir)
    rows = sinks.read_csv(spark, outputs.projects_csv)
    found = {r["id"]: r.asDict() for r in rows.collect()}
    assert rows.columns == PROJECT_COLUMNS and set(found) == {7, 8}
    launched, deadline = datetime.datetime(2017, 2, 1, 10), datetime.datetime(2017, 3, 1)
    assert found[7] == {"id": 7, "name": 'A, "b"', "category": None, "main_category": "Games", "currency": "USD", "deadline": deadline,
                        "goal": 100.0, "launched": launched, "pledged": 50.0, "state": "failed", "backers": 3.0, "country": "US",
                        "usd_pledged": 50.0, "snapshot_year": 2018, "usd_goal_real": 100.0, "usd_pledged_real": 50.0}


def test_no_report_is_left_after_a_run_without_rows(spark, outdir):
    first = etl.run_etl_job(spark, *landed(spark, "failed"), outdir)
    assert sinks.read_json_document(spark, first.snapshot_report, sinks.SNAPSHOT_REPORT_SCHEMA).count() == 1
    second = etl.run_etl_job(spark, *landed(spark, "live"), outdir)
    assert second.snapshot_report is None
    assert sinks.read_csv(spark, second.projects_csv).count() == 0
    assert sinks.read_json_document(spark, first.snapshot_report, sinks.SNAPSHOT_REPORT_SCHEMA).count() == 0


def test_published_table_prunes_export_years(spark, sf001):
    df = publish.publish_projects_table(spark, sf001)
    assert df.columns == PROJECT_COLUMNS
    plan = spark.sql("SELECT count(*) FROM campaigns.projects WHERE snapshot_year = 2016") \
        ._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(snapshot_year" in plan
