"""Streaming jobs end equal to their batch counterparts, across restarts."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from fundscope.plans import cleaning, etl, merge
from fundscope.session import STREAMS_KEY
from fundscope.sources.candidates import append_candidates, resolved_projects
from fundscope.streaming import ingest, summary, upsert
from tests.helpers import export_row, frame


def same(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def split_tables(spark, src: str, dst: str, parts: int = 4) -> None:
    """Copy the export tables as several Parquet files each, so a stream sees them arrive."""
    for t in ("export_2016", "export_2018", "landing_files", "export_manifest"):
        df = spark.read.parquet(f"{src}/{t}.parquet")
        n = parts if t != "export_manifest" else 1
        df.repartition(n).write.mode("overwrite").parquet(f"{dst}/{t}.parquet")


def test_upsert_stream_equals_batch_and_survives_restart(spark, sf001, outdir):
    tables = f"{outdir}/tables"
    split_tables(spark, sf001, tables)
    want = cleaning.clean_exports(spark, sf001)
    root = f"{outdir}/upsert"
    first = upsert.stream_upsert_exports(spark, tables, root, max_files_per_trigger=1)
    assert same(first, want)
    again = upsert.stream_upsert_exports(spark, tables, root, max_files_per_trigger=1)
    assert same(again, want)


def test_late_values_that_turn_the_backfill_are_applied_to_earlier_rows(spark, outdir):
    # The campaigns are made up for the test; the second file brings the first aligned goal.
    tables, root = f"{outdir}/tables", f"{outdir}/streams"
    frame(spark, [export_row(id="9")]).write.parquet(f"{tables}/export_2016.parquet")
    columns = [*export_row(), "usd_pledged_real", "usd_goal_real"]
    for goals in ({"1": None, "10": None}, {"11": "500"}):
        rows = [export_row(id=i, usd_goal_real=g, usd_pledged_real="5") for i, g in goals.items()]
        frame(spark, rows, columns).write.mode("append").parquet(f"{tables}/export_2018.parquet")
        spark.conf.set(STREAMS_KEY, root)
        found, counts = upsert.stream_upsert_exports(spark, tables), summary.stream_snapshot_summary(spark, tables)
        spark.conf.unset(STREAMS_KEY)
        assert same(found, cleaning.clean_exports(spark, tables))
        assert same(counts, cleaning.snapshot_summary(spark, tables))
    assert {r.id for r in found.collect()} == {9, 11} and len(os.listdir(f"{root}/stream_upsert_exports")) == 2


def test_loads_in_any_order_and_repeated_give_the_same_table(spark, sf001, outdir):
    folder, rows = f"{outdir}/projects", cleaning.scoped_rows(spark, sf001)
    assert resolved_projects(spark, folder).count() == 0
    for year in (2018, 2016, 2016):
        append_candidates(rows.where(F.col("snapshot_year") == year), folder)
    assert same(resolved_projects(spark, folder), cleaning.clean_exports(spark, sf001))


def test_summary_stream_counts_repeats_once(spark, sf001, outdir):
    tables = f"{outdir}/tables"
    split_tables(spark, sf001, tables)
    got = summary.stream_snapshot_summary(spark, tables, f"{outdir}/s", max_files_per_trigger=1)
    assert same(got, cleaning.snapshot_summary(spark, sf001))
    again = summary.stream_snapshot_summary(spark, tables, f"{outdir}/s", max_files_per_trigger=1)
    assert same(again, cleaning.snapshot_summary(spark, sf001))


def test_ingest_stream_equals_etl_whatever_the_order(spark, sf001, outdir):
    want = etl.run_etl(spark, sf001, f"{outdir}/etl")
    files = spark.read.parquet(f"{sf001}/landing_files.parquet")
    landing_dir = f"{outdir}/arrivals"
    os.makedirs(landing_dir)
    spark.read.parquet(f"{sf001}/export_manifest.parquet").write.parquet(f"{landing_dir}/export_manifest.parquet")
    ordered = sorted(r["path"] for r in files.select("path").collect())
    for i, p in enumerate(reversed(ordered)):
        files.where(F.col("path") == p).write.mode("append").parquet(f"{landing_dir}/landing_files.parquet")
        if i == 1:
            partial = ingest.stream_ingest_landing(spark, landing_dir, f"{outdir}/ing", max_files_per_trigger=1)
            assert partial.count() >= 0
    final = ingest.stream_ingest_landing(spark, landing_dir, f"{outdir}/ing", max_files_per_trigger=1)
    assert same(final, want)


def test_merge_equals_full_rebuild(spark, sf001, outdir):
    for _ in range(2):  # merging the same exports again changes nothing
        assert same(merge.merge_new_export(spark, sf001, f"{outdir}/m"), cleaning.clean_exports(spark, sf001))


def test_upsert_of_one_export_into_the_other_equals_a_rebuild(spark, sf001):
    from fundscope.plans.merge import clean_export, upsert_latest
    old, new = clean_export(spark, sf001, 2016), clean_export(spark, sf001, 2018)
    assert same(upsert_latest(old, new), cleaning.clean_exports(spark, sf001))
