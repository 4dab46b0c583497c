"""Upserting a newer export into a stored cleaned table.

The stored rows and the newly cleaned ones are resolved per id with the
same rule as a full rebuild (latest year wins, ties by the smallest
remaining values), so merging exports one at a time gives exactly the table
that cleaning them together gives, and merging the same export again
changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundscope.operators.cleaning import clean, keep_latest_snapshot, project_columns
from fundscope.schema import EXPORT_TABLES, FINISHED_STATES
from fundscope.session import output_root
from fundscope.sources.candidates import append_candidates, resolved_projects
from fundscope.sources.exports import load_export


def upsert_latest(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Stored rows and incoming cleaned rows resolved to one row per id; NULL ids form one group."""
    return project_columns(keep_latest_snapshot(current.unionByName(project_columns(incoming))))


def clean_export(spark: SparkSession, tables_dir: str, snapshot_year: int) -> DataFrame:
    """One export cleaned on its own (its backfill decided over that export)."""
    return clean(load_export(spark, tables_dir, snapshot_year, states=FINISHED_STATES))


def merge_new_export(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Store the cleaned older export, then merge the newer one into it; returns the merged table."""
    folder = f"{root or output_root(spark, 'merge_new_export')}/projects"
    for year in sorted(EXPORT_TABLES):
        append_candidates(clean_export(spark, tables_dir, year), folder)
    return resolved_projects(spark, folder)
