"""End-to-end ETL: landed raw files to the cleaned table, its report and dictionary.

The job parses every export file once into text rows and writes them as a
Parquet stage in its output folder (under the shared checkpoint folder),
which cuts the lineage of the costly parse;
the duplicate tally, the per-year summary and the cleaned table all read that
stage.  Outputs replace earlier ones, so a re-run after a stop gives the same
files, never partial or appended ones.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundscope.operators import cleaning, profiling, reports
from fundscope.plans.cleaning import clean_exports, cleaning_notes_frame, snapshot_summary
from fundscope.schema import PROJECTS_SCHEMA, SUMMARY_DESCRIPTION
from fundscope.session import output_root
from fundscope.sources import landing, sinks

DATA_SOURCE = "Crowdfunding campaign exports (late 2016 and early 2018) landed as CSV files"


@dataclass(frozen=True)
class EtlOutputs:
    """Where one ETL run wrote its three outputs."""

    projects_csv: str
    snapshot_report: str | None
    data_dictionary: str


def dictionary_document(projects: DataFrame, notes: DataFrame, raw_files: DataFrame) -> DataFrame:
    """One row {source, raw_files_used, cleaning_notes, columns}."""
    profile = profiling.data_dictionary(projects)
    columns = profile.agg(F.map_from_entries(F.collect_list(F.struct(
        "column_name", F.struct("dtype", "non_null", "description")))).alias("columns"))
    files = raw_files.agg(F.sort_array(F.collect_set("file_name")).alias("raw_files_used"))
    key = F.lit(1).alias("__k")
    doc = (files.select(key, "*")
           .join(notes.select(key, F.struct(*notes.columns).alias("cleaning_notes")), "__k")
           .join(columns.select(key, "*"), "__k"))
    return doc.select(F.lit(DATA_SOURCE).alias("source"), "raw_files_used", "cleaning_notes", "columns")


def run_etl_job(spark: SparkSession, files: DataFrame, manifest: DataFrame, output_dir: str) -> EtlOutputs:
    """Discover, decode and parse the exports, clean them and write the three outputs."""
    found = landing.discover(files, manifest)
    stage = f"{output_dir}/_stage/raw_rows"
    _parsed(found).write.mode("overwrite").parquet(stage)
    raw = spark.read.parquet(stage)
    projects_path = f"{output_dir}/projects_csv"
    sinks.write_csv(sinks.with_schema(cleaning.clean(raw)), projects_path)
    projects = sinks.read_csv(spark, projects_path)

    summary = reports.snapshot_summary(cleaning.scoped(raw))
    report_path = sinks.write_report(summary, SUMMARY_DESCRIPTION, f"{output_dir}/snapshot_report")

    notes = cleaning_notes_frame(cleaning.exact_duplicate_count(raw), summary, projects)
    dictionary_path = f"{output_dir}/data_dictionary"
    sinks.write_json_document(dictionary_document(projects, notes, found.select("file_name")),
                              dictionary_path)
    return EtlOutputs(projects_path, report_path, dictionary_path)


def _parsed(found: DataFrame) -> DataFrame:
    rows, _ = landing.parse_exports(found, backfill=True)
    return rows.drop("path")


def run_etl(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Landed files and manifest of a folder to the cleaned table; returns the written rows."""
    output_dir = output_dir or output_root(spark, "run_etl")
    outputs = run_etl_job(spark, landing.landed_files(spark, tables_dir),
                          landing.export_manifest(spark, tables_dir), output_dir)
    return sinks.read_csv(spark, outputs.projects_csv)


def snapshot_discovery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export files among the landed files, with their year."""
    return landing.snapshot_discovery(landing.landed_files(spark, tables_dir),
                                      landing.export_manifest(spark, tables_dir))


def encoding_detection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per export file: does it hold invalid UTF-8, and which encoding is it read in?"""
    return landing.encoding_detection(landing.landed_files(spark, tables_dir),
                                      landing.export_manifest(spark, tables_dir))


def header_mapping(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per export file and header field: raw name, normalized name and whether it is kept."""
    return landing.header_mapping(landing.landed_files(spark, tables_dir),
                                  landing.export_manifest(spark, tables_dir))


def read_landing_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record of every landed export file as text with normalized columns."""
    return landing.read_landing_exports(landing.landed_files(spark, tables_dir),
                                        landing.export_manifest(spark, tables_dir))


def csv_roundtrip(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """The cleaned rows written as headed CSV and read back with the declared schema."""
    path = f"{output_dir or output_root(spark, 'csv_roundtrip')}/projects_csv"
    sinks.write_csv(clean_exports(spark, tables_dir), path)
    return sinks.read_csv(spark, path, PROJECTS_SCHEMA)


def snapshot_report_json(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """The per-year summary written as one JSON document and read back; nothing when empty."""
    path = f"{output_dir or output_root(spark, 'snapshot_report')}/snapshot_report"
    if not sinks.write_report(snapshot_summary(spark, tables_dir), SUMMARY_DESCRIPTION, path):
        return spark.createDataFrame([], sinks.SNAPSHOT_REPORT_SCHEMA)
    return sinks.read_json_document(spark, path, sinks.SNAPSHOT_REPORT_SCHEMA)
