"""Writers and re-readers for the cleaned table, the JSON reports and catalog tables.

CSV keeps every value: fields are quoted when needed with ``""`` for a quote,
white space is neither trimmed on write nor on read, NULL is an empty
field (cleaned text is never empty: empty text is a missing-value token),
and timestamps carry all six fraction digits.  Every write replaces earlier output (``overwrite``), so a
re-run after a stop leaves exactly one copy.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundscope.schema import PROJECTS_SCHEMA

TIMESTAMP_TEXT = "yyyy-MM-dd HH:mm:ss"
CSV_TIMESTAMP = "yyyy-MM-dd HH:mm:ss.SSSSSS"

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "timestampNTZFormat": CSV_TIMESTAMP,
    "timestampFormat": CSV_TIMESTAMP,
}

SUMMARY_MAP = T.MapType(T.StringType(), T.StructType([
    T.StructField("rows_after_filters", T.LongType()),
    T.StructField("success_rate", T.DoubleType()),
]))
SNAPSHOT_REPORT_SCHEMA = T.StructType([
    T.StructField("description", T.StringType()),
    T.StructField("by_snapshot_year", SUMMARY_MAP),
])


def with_schema(df: DataFrame, schema: T.StructType = PROJECTS_SCHEMA) -> DataFrame:
    """Exactly the schema's columns, in its order; columns that ``df`` lacks are NULL."""
    return df.select(*[(F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in schema])


def write_csv(df: DataFrame, path: str) -> None:
    """The rows as headed CSV files (no index column), replacing earlier output."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType = PROJECTS_SCHEMA) -> DataFrame:
    """Headed CSV files read back with a declared schema; quoted fields may span lines."""
    opts = dict(CSV_OPTIONS)
    opts["emptyValue"] = ""
    return (spark.read.schema(schema).options(**opts).option("multiLine", "true")
            .option("mode", "FAILFAST").csv(path))


def summary_document(summary: DataFrame, description: str) -> DataFrame:
    """One row {description, by_snapshot_year: {year: {rows_after_filters, success_rate}}}."""
    return summary.agg(
        F.lit(description).alias("description"),
        F.map_from_entries(F.collect_list(F.struct(
            F.col("snapshot_year").cast("string"),
            F.struct(F.col("rows_after_filters").cast("bigint").alias("rows_after_filters"),
                     F.col("success_rate").alias("success_rate"))))).alias("by_snapshot_year"))


def write_report(summary: DataFrame, description: str, path: str) -> str | None:
    """The per-year summary as one JSON document at ``path``; without years no document, and None.

    A document that an earlier run left at ``path`` gives way to an empty folder,
    so that nobody takes it for this run's.
    """
    document = summary_document(summary, description)
    if not summary.isEmpty():
        write_json_document(document, path)
        return path
    if folder_exists(summary.sparkSession, path):
        write_json_document(document.where("false"), path)
    return None


def folder_exists(spark: SparkSession, path: str) -> bool:
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place)


def write_json_document(doc: DataFrame, path: str) -> None:
    """A one-row DataFrame as one JSON file, NULL fields kept, replacing earlier output."""
    doc.coalesce(1).write.mode("overwrite").option("ignoreNullFields", "false").json(path)


def read_json_document(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).json(path)


def sanitize_identifiers(df: DataFrame) -> DataFrame:
    """Spaces and hyphens in column names become '_'; case is kept."""
    return df.toDF(*[re.sub(r"[ -]", "_", c) for c in df.columns])


def timestamps_to_text(df: DataFrame, columns: tuple[str, ...] = ("launched", "deadline")) -> DataFrame:
    """Render time columns as 'yyyy-MM-dd HH:mm:ss' text; a NULL time stays NULL."""
    out = df
    for c in columns:
        if c in df.columns:
            out = out.withColumn(c, F.date_format(F.col(c), TIMESTAMP_TEXT))
    return out


def publish_table(df: DataFrame, table: str = "projects", database: str = "campaigns",
                  fmt: str = "parquet", mode: str = "overwrite", path: str | None = None,
                  options: dict | None = None, partition_by: list[str] | None = None) -> str:
    """Create the database if absent and store the rows as a catalog table.

    The default mode replaces the table, so publishing twice (or again after a
    stop) leaves one copy of each row.  ``fmt`` and ``options`` pick the
    connector; ``path`` makes the table external at that location.
    """
    spark = df.sparkSession
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    name = f"`{database}`.`{table}`"
    writer = sanitize_identifiers(df).write.format(fmt).mode(mode).options(**(options or {}))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(name)
    return name
