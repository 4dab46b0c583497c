"""Typing and profiles of values that look almost right."""

from __future__ import annotations

from pyspark.sql import functions as F

from fundscope.functions.parsing import to_double, to_timestamp_ntz
from fundscope.operators.profiling import describe_timestamps


def test_a_trailing_line_break_makes_a_value_unreadable(spark):
    rows = spark.createDataFrame([("1000\n", "2015-01-02\n"), ("1000", "2015-01-02")], "n string, t string")
    found = rows.select(to_double("n").alias("n"), to_timestamp_ntz("t").isNotNull().alias("t")).collect()
    assert [tuple(r) for r in found] == [(None, False), (1000.0, True)]


def test_timestamps_before_year_one_are_described(spark):
    rows = spark.sql("select timestamp_ntz'0000-01-01 00:00:00' as launched")
    found = describe_timestamps(rows, ["launched"]).select(F.col("min").cast("string"), "count").first()
    assert tuple(found) == ("0000-01-01 00:00:00", 1)
