"""Edge cases of loading, typing, scoping and deduplicating export rows."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from fundscope.operators import cleaning
from fundscope.sources.exports import merge_exports, normalize_columns
from tests.helpers import LAYOUT_2018, export_row, frame


def clean_of(spark, rows16=None, rows18=None, columns16=None, columns18=None):
    frames = {}
    if rows16:
        frames[2016] = frame(spark, rows16, columns16)
    if rows18:
        frames[2018] = frame(spark, rows18, columns18 or LAYOUT_2018)
    raw, decisions = merge_exports(frames)
    return raw, decisions


def test_header_normalization_drops_blank_and_unnamed(spark):
    df = spark.createDataFrame([("1", "x", "y", "z", "w")], ["ID ", "usd pledged ", "_c2", "Unnamed: 13", "name"])
    assert normalize_columns(df).columns == ["id", "usd_pledged", "name"]


def test_id_underscore_renamed_only_without_id(spark):
    only = spark.createDataFrame([("1", "a")], ["id_", "name"])
    both = spark.createDataFrame([("1", "2", "a")], ["id", "id_", "name"])
    assert normalize_columns(only).columns == ["id", "name"]
    assert normalize_columns(both).columns == ["id", "id_", "name"]


def test_null_tokens_become_null(spark):
    raw, _ = clean_of(spark, [export_row(name="NA"), export_row(id="2", name="n/a"),
                              export_row(id="3", name=" NA")])
    names = {r["id"]: r["name"] for r in raw.collect()}
    assert names == {"1": None, "2": None, "3": " NA"}


def test_backfill_absent_column_fills_usd_rows_only(spark):
    raw, decisions = clean_of(spark, [export_row(), export_row(id="2", currency="EUR"),
                                      export_row(id="3", currency="usd")])
    got = {r["id"]: (r["usd_goal_real"], r["usd_pledged_real"]) for r in raw.collect()}
    assert got == {"1": ("1000", "50"), "2": (None, None), "3": ("1000", "50")}
    assert decisions[0].goal_backfilled and decisions[0].pledged_backfilled


def test_backfill_all_null_column_is_filled(spark):
    rows = [export_row(usd_goal_real="NA", usd_pledged_real=None)]
    raw, decisions = clean_of(spark, rows18=rows)
    r = raw.first()
    assert (r["usd_goal_real"], r["usd_pledged_real"]) == ("1000", "50")
    assert decisions[0].goal_backfilled


def test_backfill_partly_null_column_is_kept_and_null_rows_drop(spark):
    rows = [export_row(usd_goal_real="1000", usd_pledged_real="50"),
            export_row(id="2", usd_goal_real=None, usd_pledged_real="50")]
    raw, decisions = clean_of(spark, rows18=rows)
    assert not decisions[0].goal_backfilled
    assert [r["id"] for r in cleaning.clean(raw).collect()] == [1]


def test_null_usd_pledged_ends_as_zero(spark):
    raw, _ = clean_of(spark, [export_row(pledged="50", usd_pledged=None)])
    assert cleaning.clean(raw).first()["usd_pledged_real"] == 0.0


def test_timestamps_per_value(spark):
    rows = [export_row(id=str(i), launched=v) for i, v in
            enumerate(["2015-10-09 11:36:00", "2015-10-09", "1000", "USD", "2015-02-30"])]
    raw, _ = clean_of(spark, rows)
    got = {r["id"]: r["launched"] for r in cleaning.typed_raw(raw).collect()}
    assert got == {0: datetime.datetime(2015, 10, 9, 11, 36), 1: datetime.datetime(2015, 10, 9),
                   2: None, 3: None, 4: None}


def test_goal_shapes_only_plain_numbers_survive(spark):
    goals = ["1e3", "1,000", "1d", "NaN", "0", "-5", "inf", "1e400"]
    rows = [export_row(id=str(i), goal=g) for i, g in enumerate(goals)]
    raw, _ = clean_of(spark, rows)
    kept = cleaning.clean(raw).collect()
    assert [(r["id"], r["usd_goal_real"]) for r in kept] == [(0, 1000.0)]


def test_states_are_compared_before_normalizing(spark):
    rows = [export_row(id=str(i), state=s) for i, s in enumerate(["Successful", " failed", "live", None, "failed"])]
    raw, _ = clean_of(spark, rows)
    assert [r["id"] for r in cleaning.clean(raw).collect()] == [4]


def test_country_upper_cased_not_trimmed(spark):
    rows = [export_row(id="1", country="us"), export_row(id="2", country=" US"), export_row(id="3", country=None)]
    raw, _ = clean_of(spark, rows)
    assert [(r["id"], r["country"]) for r in cleaning.clean(raw).collect()] == [(1, "us")]


def test_missing_country_column_skips_that_filter(spark):
    cols = [c for c in export_row() if c != "country"] + ["extra"]
    raw, _ = clean_of(spark, [dict(export_row(), extra="kept")], columns16=cols)
    out = cleaning.clean(raw)
    assert "country" not in out.columns and out.first()["extra"] == "kept"


def test_exact_duplicates_within_file_not_across(spark):
    row = export_row()
    raw, _ = clean_of(spark, [row, row], [row])
    dup = cleaning.exact_duplicate_count(raw).first()
    assert (dup["rows_in"], dup["duplicates_removed"]) == (3, 1)
    out = cleaning.clean(raw).collect()
    assert len(out) == 1 and out[0]["snapshot_year"] == 2018


def test_later_export_out_of_scope_keeps_older_row(spark):
    raw, _ = clean_of(spark, [export_row(state="failed")], [export_row(state="canceled")])
    out = cleaning.clean(raw).collect()
    assert [(r["snapshot_year"], r["state"]) for r in out] == [(2016, "failed")]


def test_ties_resolved_the_same_under_any_partitioning(spark):
    rows = [export_row(backers=str(b)) for b in (9, 3, 7)] + [export_row(id=None), export_row(id="x")]
    raw, _ = clean_of(spark, rows18=rows)
    expect = sorted(cleaning.clean(raw).collect(), key=repr)
    for n in (1, 3, 7):
        again = sorted(cleaning.clean(raw.repartition(n)).collect(), key=repr)
        assert again == expect
    winners = {r["id"]: r["backers"] for r in expect}
    assert winners == {1: 3.0, None: 3.0}


def test_id_with_trailing_zero_fraction(spark):
    raw, _ = clean_of(spark, [export_row(id="12.0"), export_row(id="13.5")])
    assert sorted(r["id"] for r in cleaning.typed_raw(raw).collect() if r["id"] is not None) == [12]


def test_rows_equal_only_after_typing_both_remain(spark):
    raw, _ = clean_of(spark, [export_row(goal="1000"), export_row(goal="1000.0")])
    assert cleaning.typed_raw(raw).count() == 2
    assert cleaning.scoped(raw).where(F.col("id") == 1).count() == 2
