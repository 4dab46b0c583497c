"""Cleaning jobs over the two export tables found in one folder.

Each job takes the session and the folder holding ``export_2016.parquet`` and
``export_2018.parquet`` and returns a lazy DataFrame; only the per-export
backfill decisions are evaluated while the plan is built.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundscope.operators import cleaning, reports
from fundscope.operators.notes import cleaning_notes_frame
from fundscope.schema import FINISHED_STATES
from fundscope.sources import exports


def load_all_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both exports stacked by name, tagged with their year, USD columns backfilled."""
    return exports.load_all_raw(spark, tables_dir)


def usd_backfill_decisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per export: were the aligned USD goal and pledge derived from its own figures?"""
    return exports.usd_backfill_decisions(spark, tables_dir)


def finished_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The merged export rows of finished campaigns, which are all that the scope filters can keep."""
    return exports.load_exports(spark, tables_dir, states=FINISHED_STATES)


def exact_duplicate_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows in the merged exports and how many exact repeats were removed."""
    return cleaning.exact_duplicate_count(load_all_raw(spark, tables_dir))


def typed_raw_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merged export rows, exact repeats removed, typed; before any scope filter."""
    return cleaning.typed_raw(load_all_raw(spark, tables_dir))


def scoped_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """In-scope rows (finished, US, USD, positive goal) before one-row-per-id dedupe."""
    return cleaning.scoped(finished_rows(spark, tables_dir))


def snapshot_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per export year: in-scope rows and their success rate, before per-id dedupe."""
    return reports.snapshot_summary(scoped_rows(spark, tables_dir))


def clean_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned campaign table: one typed, in-scope row per id, later export winning."""
    return cleaning.clean(finished_rows(spark, tables_dir))


def cleaning_notes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Duplicates removed, scope, dedupe rule, per-year summary and nulls after cleaning."""
    return cleaning_notes_frame(exact_duplicate_count(spark, tables_dir), snapshot_summary(spark, tables_dir),
                                clean_exports(spark, tables_dir))


