"""Campaign questions against plain Python over the test tables and small made rows."""

from __future__ import annotations

import datetime
import math
from collections import Counter, defaultdict

from fundscope.plans import campaigns, cleaning, modeling, reports
from fundscope.plans.merge import clean_export

PLACEHOLDER = datetime.date(1970, 1, 1)


def day(value):
    return value.date() if value else None


def test_durations_and_rivals_match_brute_force(spark, sf001):
    rows = cleaning.clean_exports(spark, sf001).collect()
    dated = [r for r in rows if r.launched and r.deadline and day(r.launched) != PLACEHOLDER]
    days = {r.id: (day(r.deadline) - day(r.launched)).days for r in dated}
    usable = {r.id for r in modeling.model_input(spark, sf001).collect()}
    found = campaigns.campaign_duration_features(spark, sf001)
    assert found.columns == ["id", "usd_goal_real", "backers", "main_category", "duration_days", "label"]
    assert {r.id: r.duration_days for r in found.collect()} == {i: d for i, d in days.items() if i in usable}

    groups = defaultdict(list)
    for r in dated:
        if r.main_category is not None and r.category is not None:
            groups[r.main_category, r.category].append(r)
    want = {r.id: sum(day(o.launched) <= day(r.launched) <= day(o.deadline) for o in own if o.id != r.id)
            for own in groups.values() for r in own}
    assert {r.id: r.rivals for r in campaigns.launch_day_rivals(spark, sf001).collect()} == want


def test_changes_match_brute_force(spark, sf001):
    old, new = ({r.id: r.asDict() for r in clean_export(spark, sf001, y).collect()} for y in (2016, 2018))
    plain = lambda v: v.date() if isinstance(v, datetime.datetime) else v
    want = {i: ("added", []) for i in new.keys() - old.keys()} | {i: ("removed", []) for i in old.keys() - new.keys()}
    for i in old.keys() & new.keys():
        columns = [c for c in old[i] if c not in ("id", "snapshot_year") and plain(old[i][c]) != plain(new[i][c])]
        if columns:
            want[i] = ("changed", columns)
    assert {r.id: (r.change, r.changed_columns) for r in campaigns.export_changes(spark, sf001).collect()} == want


def test_unreadable_rows_are_those_that_typing_empties(spark, sf001, outdir):
    raw = cleaning.load_all_raw(spark, sf001)
    found = campaigns.quarantine_unreadable_rows(spark, sf001, outdir)
    assert found.columns == [*raw.columns, "unreadable"]
    again = campaigns.quarantine_unreadable_rows(spark, sf001, outdir)
    rows = again.collect()
    assert len(rows) == again.drop("unreadable").distinct().count()
    lost = Counter(c for r in rows for c in r.unreadable)
    distinct, typed = raw.distinct().toPandas().count(), cleaning.typed_raw_exports(spark, sf001).toPandas().count()
    assert lost == Counter({c: int(distinct[c] - typed[c]) for c in raw.columns if distinct[c] != typed[c]})


def test_log_histogram_counts_every_goal(spark, sf001):
    goals = [math.log10(r[0]) for r in reports.clip_upper(spark, sf001).select("usd_goal_real_clipped").collect()]
    bins = campaigns.log_goal_histogram(spark, sf001).collect()
    assert [b.bin for b in bins] == list(range(50)) and sum(b["count"] for b in bins) == len(goals)
    assert abs(bins[0].lower - min(goals)) < 1e-9 and abs(bins[-1].upper - max(goals)) < 1e-9
    for b in bins:
        inner = sum(b.lower + 1e-9 < x < b.upper - 1e-9 for x in goals)
        assert inner <= b["count"] <= sum(b.lower - 1e-9 <= x <= b.upper + 1e-9 for x in goals)


def test_stratified_split_is_exact_per_label(spark, sf001):
    rows = campaigns.stratified_split(spark, sf001).collect()
    assert len(rows) == modeling.model_input(spark, sf001).count()
    for label in (0.0, 1.0):
        own = [r.is_test for r in rows if r.label == label]
        assert sum(own) == len(own) // 4
