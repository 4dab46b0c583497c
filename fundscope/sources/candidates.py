"""Cleaned rows collected in a folder and resolved to one row per campaign when read.

Every load appends its own per-id winners as plain Parquet files, so a write costs
the load and never the table.  Readers apply the same rule as a full rebuild
(latest year, then the cleaning's tie rule) to all rows in the folder.  That rule
takes no notice of order or repeats, so a load that runs again after a stop is harmless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundscope.operators.cleaning import keep_latest_snapshot, project_columns
from fundscope.schema import PROJECTS_SCHEMA


def append_candidates(rows: DataFrame, folder: str) -> None:
    """Add the per-id winners of cleaned rows to the folder."""
    project_columns(keep_latest_snapshot(rows)).write.mode("append").parquet(folder)


def resolved_projects(spark: SparkSession, folder: str) -> DataFrame:
    """One winning row per id over all rows in the folder; an empty table before the first load."""
    spark.createDataFrame([], PROJECTS_SCHEMA).write.mode("ignore").parquet(folder)
    return project_columns(keep_latest_snapshot(spark.read.schema(PROJECTS_SCHEMA).parquet(folder)))
