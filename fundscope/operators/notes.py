"""The audit record of one cleaning run."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundscope.schema import DEDUPE_RULE, SCOPE_TEXT


def cleaning_notes_frame(duplicates: DataFrame, summary: DataFrame, projects: DataFrame) -> DataFrame:
    """The audit record of one cleaning run as one row, from three one-row aggregates."""
    by_year = summary.agg(F.map_from_entries(F.collect_list(F.struct(
        F.col("snapshot_year").cast("string"),
        F.struct(F.col("rows_after_filters").cast("bigint").alias("rows_after_filters"),
                 F.col("success_rate").alias("success_rate"))))).alias("snapshot_summary_before_id_dedupe"))
    nulls = projects.agg(F.map_from_arrays(
        F.array(*[F.lit(c) for c in projects.columns]),
        F.array(*[F.count_if(F.col(c).isNull()) for c in projects.columns])).alias("missing_after_clean"))
    key = F.lit(1).alias("__k")
    notes = (duplicates.select(key, "duplicates_removed")
             .join(by_year.select(key, "*"), "__k")
             .join(nulls.select(key, "*"), "__k"))
    return notes.select(
        "duplicates_removed",
        F.lit(SCOPE_TEXT).alias("scope"),
        F.lit(DEDUPE_RULE).alias("dedupe_rule"),
        "snapshot_summary_before_id_dedupe",
        "missing_after_clean",
    )
