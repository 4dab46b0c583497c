"""Continuous ingestion of landed export files into the cleaned campaign table.

Landed files arrive as rows of (path, modified_at, content).  Each
micro-batch keeps the export files among them (matched against the
manifest), decodes and parses them as the batch ETL does, decides the
aligned-USD backfill per file, cleans and scopes the rows and appends their
per-id winners to a folder, whose rows are resolved per id when the table is
read.  The stream checkpoint records which landed files were read, so each is
processed once; rows that a batch adds again after a stop change nothing, so
the final table is the same whatever the arrival order and however often the
job was stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundscope.operators.cleaning import clean
from fundscope.session import stream_root
from fundscope.sources import landing
from fundscope.sources.candidates import append_candidates, resolved_projects
from fundscope.streaming.sources import run_available, table_stream


def ingest_batch(folder: str, manifest: DataFrame):
    """A foreachBatch function: parse the batch's export files and append their winners."""
    def ingest(batch: DataFrame, batch_id: int) -> None:
        found = landing.discover(batch, manifest, require=False)
        if found.limit(1).count() == 0:
            return
        rows, _ = landing.parse_exports(found, backfill=True)
        append_candidates(clean(rows.drop("path")), folder)
    return ingest


def stream_ingest_landing(spark: SparkSession, tables_dir: str, root: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed files of a folder streamed into the cleaned table; returns the final table."""
    root = root or stream_root(spark, "stream_ingest_landing")
    files = table_stream(spark, tables_dir, "landing_files", max_files_per_trigger)
    manifest = landing.export_manifest(spark, tables_dir)
    run_available(files, ingest_batch(f"{root}/projects", manifest), f"{root}/checkpoint")
    return resolved_projects(spark, f"{root}/projects")
