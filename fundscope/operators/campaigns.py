"""Questions about single campaigns: their length, their rivals, and what changed or can't be read."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundscope.functions.parsing import to_double, to_id, to_timestamp_ntz
from fundscope.operators.features import DEFAULT_FEATURES, model_input
from fundscope.schema import DOUBLE_COLUMNS, TIMESTAMP_COLUMNS

# The exports write this date where a launch date is missing.
MISSING_LAUNCH = "1970-01-01"


def launch_date(column: str = "launched") -> Column:
    """The calendar day of the launch; NULL for the exports' placeholder."""
    day = F.to_date(column)
    return F.when(day != F.lit(MISSING_LAUNCH).cast("date"), day)


def duration_features(projects: DataFrame) -> DataFrame:
    """Model rows with ``duration_days``, the calendar days from launch to deadline."""
    days = F.datediff(F.to_date("deadline"), launch_date())
    return model_input(projects.withColumn("duration_days", days), (*DEFAULT_FEATURES, "duration_days"))


def launch_day_rivals(projects: DataFrame) -> DataFrame:
    """Per campaign, how many others of its subcategory ran on its launch day.

    Starts and ends are first summed per subcategory and day, so the running
    totals read at most one row per day, however many campaigns a subcategory has.
    """
    group = ["main_category", "category"]
    rows = projects.select("id", *group, "state", launch_date().alias("day"), F.to_date("deadline").alias("last")) \
        .dropna(subset=[*group, "day", "last"]).withColumn("runs", (F.col("last") >= F.col("day")).cast("long"))
    starts = rows.select(*group, "day", F.col("runs").alias("change"))
    ends = rows.where("runs = 1").select(*group, F.date_add("last", 1).alias("day"), F.lit(-1).cast("long").alias("change"))
    days = starts.unionByName(ends).groupBy(*group, "day").agg(F.sum("change").alias("change"))
    running = days.select(*group, "day", F.sum("change").over(
        Window.partitionBy(*group).orderBy("day")).alias("running"))
    return rows.join(running, [*group, "day"]).select(
        "id", *group, "state", (F.col("running") - F.col("runs")).alias("rivals"))


def export_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Campaigns that differ between two cleaned exports: id, change and changed_columns.

    Launch and deadline are compared by calendar day; NULL equals NULL only.
    """
    compared = [c for c in old.columns if c not in ("id", "snapshot_year")]
    side = lambda df, name: df.select(F.col("id").alias(f"{name}_id"), F.struct(*compared).alias(name))
    both = side(old, "old").join(side(new, "new"), F.col("old_id").eqNullSafe(F.col("new_id")), "full")

    def differs(c: str) -> Column:
        a, b = F.col("old")[c], F.col("new")[c]
        return ~(F.to_date(a).eqNullSafe(F.to_date(b)) if c in TIMESTAMP_COLUMNS else a.eqNullSafe(b))

    changed = F.array_compact(F.array(*[F.when(differs(c), F.lit(c)) for c in compared]))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    return (both.select(F.coalesce("old_id", "new_id").alias("id"), change.alias("change"), changed.alias("changed_columns"))
            .where((F.col("change") != "changed") | (F.size("changed_columns") > 0))
            .withColumn("changed_columns", F.when(F.col("change") == "changed", F.col("changed_columns"))
                        .otherwise(F.array().cast("array<string>"))))


def unreadable_rows(raw: DataFrame) -> DataFrame:
    """Distinct text rows with a value that typing would lose, and the ``unreadable`` columns of each."""
    readers = {"id": to_id, **dict.fromkeys(TIMESTAMP_COLUMNS, to_timestamp_ntz), **dict.fromkeys(DOUBLE_COLUMNS, to_double)}
    lost = [F.when(F.col(c).isNotNull() & readers[c](c).isNull(), F.lit(c)) for c in raw.columns if c in readers]
    return raw.withColumn("unreadable", F.array_compact(F.array(*lost))).where(F.size("unreadable") > 0).distinct()


def log_histogram(rows: DataFrame, column: str, bins: int = 50) -> DataFrame:
    """Equal-width bins of the column's decimal logarithm; values are positive.

    Empty bins are listed with count 0; without rows there are no bins.
    """
    spark, logs = rows.sparkSession, rows.select(F.log10(column).alias("x"))
    low, high = logs.agg(F.min("x"), F.max("x")).first()
    if low is None:
        return spark.createDataFrame([], "bin int, lower double, upper double, count bigint")
    if low == high:
        low, high = low - 0.5, high + 0.5
    width = (high - low) / bins
    place = F.least(F.floor((F.col("x") - low) / width), F.lit(bins - 1)).cast("int")
    counts = logs.groupBy(place.alias("bin")).count()
    edges = spark.range(bins).select(
        F.col("id").cast("int").alias("bin"), (F.col("id") * width + low).alias("lower"),
        F.when(F.col("id") == bins - 1, high).otherwise((F.col("id") + 1) * width + low).alias("upper"))
    return edges.join(counts, "bin", "left").select(
        "bin", "lower", "upper", F.coalesce("count", F.lit(0).cast("long")).alias("count")).orderBy("bin")
