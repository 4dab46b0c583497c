"""Grouped reports over the cleaned campaign table.

Each report is one grouped aggregate (partial aggregate map-side, one
shuffle on the group key, final aggregate), optionally followed by a sort
or a top-k.  Success rates count every row of a group in the denominator,
NULL state included, so they are ``count_if(successful) / count(*)`` rather
than an average of a flag.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundscope.schema import SUCCESS_STATE


def successes() -> Column:
    return F.count_if(F.col("state") == SUCCESS_STATE)


def success_rate() -> Column:
    """Share of a group's rows whose state is 'successful'."""
    return (successes() / F.count(F.lit(1))).alias("success_rate")


def snapshot_summary(scoped_rows: DataFrame) -> DataFrame:
    """Per export year: in-scope rows and their success rate, before per-id dedupe."""
    return (scoped_rows.groupBy("snapshot_year")
            .agg(F.count(F.lit(1)).alias("rows_after_filters"), success_rate())
            .orderBy("snapshot_year"))


def count_by_category(projects: DataFrame) -> DataFrame:
    """Campaigns per main category (NULL is a group), largest first."""
    return (projects.groupBy("main_category").agg(F.count(F.lit(1)).alias("n"))
            .orderBy(F.desc("n"), F.asc_nulls_last("main_category")))


def top_success_rate(projects: DataFrame, k: int = 5) -> DataFrame:
    """The k main categories with the highest success rate; ties by name, NULL last."""
    return (projects.groupBy("main_category").agg(success_rate())
            .orderBy(F.desc("success_rate"), F.asc_nulls_last("main_category")).limit(k))


def top_success_rate_with_n(projects: DataFrame, k: int = 5) -> DataFrame:
    """As top_success_rate, with the group size and a division that is NULL on zero."""
    grouped = projects.groupBy("main_category").agg(
        F.count(F.lit(1)).alias("n"),
        F.try_divide(successes(), F.count(F.lit(1))).alias("success_rate"))
    return grouped.orderBy(F.desc("success_rate"), F.asc_nulls_last("main_category")).limit(k)


def category_goal_stats(projects: DataFrame, category: str = "Games") -> DataFrame:
    """Count and mean USD goal of one main category (exact match); always one row."""
    return (projects.where(F.col("main_category") == F.lit(category))
            .agg(F.count(F.lit(1)).alias("n"), F.avg("usd_goal_real").alias("avg_goal")))


def count_by_snapshot(projects: DataFrame) -> DataFrame:
    """Cleaned campaigns per export year of their kept row, in year order."""
    return (projects.groupBy("snapshot_year").agg(F.count(F.lit(1)).alias("n"))
            .orderBy("snapshot_year"))


def category_rows(projects: DataFrame, category: str = "Games") -> DataFrame:
    """All cleaned campaigns of one main category (case-sensitive, no trimming)."""
    return projects.where(F.col("main_category") == F.lit(category))


def preview_rows(projects: DataFrame, n: int = 5) -> DataFrame:
    """The n campaigns with the smallest id, in id order (a top-k, not a full sort)."""
    return projects.orderBy(F.asc_nulls_last("id")).limit(n)


def state_counts(projects: DataFrame) -> DataFrame:
    """Campaigns per non-null outcome, largest first."""
    return (projects.where(F.col("state").isNotNull())
            .groupBy("state").agg(F.count(F.lit(1)).alias("n"))
            .orderBy(F.desc("n"), F.asc("state")))


def success_rate_by_category(projects: DataFrame) -> DataFrame:
    """Success rate of every non-null main category, lowest first."""
    return (projects.where(F.col("main_category").isNotNull())
            .groupBy("main_category").agg(success_rate())
            .orderBy(F.asc("success_rate"), F.asc("main_category")))


def success_rate_by_launch_year(projects: DataFrame) -> DataFrame:
    """Campaigns and success rate per launch year (NULL launch is its own group), in year order."""
    return (projects.groupBy(F.year("launched").cast("int").alias("launch_year"))
            .agg(F.count(F.lit(1)).alias("n"), success_rate())
            .orderBy(F.asc_nulls_last("launch_year")))


def goal_band_success(projects: DataFrame) -> DataFrame:
    """Success rate, campaigns and mean backers per order of magnitude of the USD goal.

    Band b holds goals in [10^b, 10^(b+1)); the goal size is the strongest
    signal available before a campaign starts.
    """
    band = F.floor(F.log10(F.col("usd_goal_real"))).cast("int").alias("goal_band")
    return (projects.where(F.col("usd_goal_real") > 0).groupBy(band)
            .agg(F.count(F.lit(1)).alias("n"), success_rate(), F.avg("backers").alias("avg_backers"))
            .orderBy("goal_band"))


def outcome_transitions(typed_rows: DataFrame, older: int = 2016, newer: int = 2018) -> DataFrame:
    """For ids in both exports: (state in the older export, state in the newer one, campaigns).

    States are taken as exported (before scope filters), so 'live' to
    'successful' shows up.  An id repeated within an export contributes the
    row the cleaning's tie rule prefers.  Two grouped aggregates, no join: the
    first picks one row per (id, year), the second pairs the years per id
    with conditional aggregates.
    """
    rest = [c for c in typed_rows.columns if c not in ("id", "snapshot_year")]
    per_year = (typed_rows.where(F.col("id").isNotNull() & F.col("snapshot_year").isin(older, newer))
                .groupBy("id", "snapshot_year")
                .agg(F.min(F.struct(*[F.col(c) for c in rest]))["state"].alias("state")))

    def state_in(year: int):
        return F.first(F.when(F.col("snapshot_year") == year, F.struct(F.col("state").alias("s"))),
                       ignorenulls=True)["s"]

    pairs = per_year.groupBy("id").agg(
        F.count(F.lit(1)).alias("years"),
        state_in(older).alias(f"state_{older}"), state_in(newer).alias(f"state_{newer}"))
    return (pairs.where(F.col("years") == 2)
            .groupBy(f"state_{older}", f"state_{newer}").agg(F.count(F.lit(1)).alias("n"))
            .orderBy(F.desc("n"), F.asc_nulls_last(f"state_{older}"), F.asc_nulls_last(f"state_{newer}")))
