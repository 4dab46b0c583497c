"""Streaming upsert of export rows into the one-row-per-campaign table.

Rows of both exports arrive as streams in any interleaving.  Each micro-batch
is typed and scoped and reduced to one candidate per id, which is appended
to a folder: writing costs the size of the batch, never of the table.  Readers
resolve the folder's rows with the same rule as a full rebuild (the per-id winner
over all candidates), which gives the same table whatever the arrival order, also
when a batch that was stopped adds its rows again.

The aligned-USD backfill is decided per export from the whole export table
before the stream starts.  Files that arrive later can turn a decision, and
rows taken in before would then be wrong, so progress and tables belong to one
set of decisions: under other decisions the job takes in all rows afresh.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from fundscope.operators.cleaning import project_columns, scope_filter, type_columns
from fundscope.schema import EXPORT_TABLES
from fundscope.session import stream_root
from fundscope.sources.candidates import append_candidates, resolved_projects
from fundscope.sources.exports import (
    BackfillDecision, apply_backfill, decide_backfill, export_path, prepare_export,
)
from fundscope.streaming.sources import run_available, table_stream


def backfill_decisions(spark: SparkSession, tables_dir: str) -> list[BackfillDecision]:
    """Each export's decision, by year, from all of its rows."""
    return [decide_backfill(prepare_export(spark.read.parquet(export_path(tables_dir, EXPORT_TABLES[y])), y), y)
            for y in sorted(EXPORT_TABLES)]


def decided_root(root: str, decisions: list[BackfillDecision]) -> str:
    """The part of a job's folder that belongs to these decisions, named after the backfilled columns."""
    names = [f"{d.snapshot_year}{'-goal' * d.goal_backfilled}{'-pledged' * d.pledged_backfilled}" for d in decisions]
    return f"{root}/backfill_{'_'.join(names)}"


def prepared_export_streams(spark: SparkSession, tables_dir: str, decisions: list[BackfillDecision],
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """All exports' rows as one stream: text with nulled tokens, year tag and USD backfill."""
    streams = [apply_backfill(prepare_export(table_stream(
        spark, tables_dir, EXPORT_TABLES[d.snapshot_year], max_files_per_trigger), d.snapshot_year), d) for d in decisions]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), streams)


def stream_upsert_exports(spark: SparkSession, tables_dir: str, root: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Both exports streamed and upserted by id into the cleaned table; returns the table."""
    decisions = backfill_decisions(spark, tables_dir)
    root = decided_root(root or stream_root(spark, "stream_upsert_exports"), decisions)
    rows = prepared_export_streams(spark, tables_dir, decisions, max_files_per_trigger)
    scoped = project_columns(scope_filter(type_columns(rows)))
    run_available(scoped, lambda batch, _: append_candidates(batch, f"{root}/projects"), f"{root}/checkpoint")
    return resolved_projects(spark, f"{root}/projects")
