"""Streaming per-year counts and success rates of in-scope export rows.

Exact repeats are recognized by a SHA-256 key of the whole text row (year
included), so the deduplication state holds 32 bytes per distinct in-scope
row rather than the row itself; a repeat arriving in a later micro-batch is
not counted again.  The per-year aggregate is kept in the streaming state
store and checkpointed; each batch appends the complete result under its
number, and readers take the last one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundscope.operators.cleaning import row_key, scope_filter, type_columns
from fundscope.operators.reports import success_rate
from fundscope.session import stream_root
from fundscope.streaming.sources import run_available
from fundscope.streaming.upsert import backfill_decisions, decided_root, prepared_export_streams

SUMMARY_SCHEMA = T.StructType([
    T.StructField("snapshot_year", T.LongType()),
    T.StructField("rows_after_filters", T.LongType()),
    T.StructField("success_rate", T.DoubleType()),
])


def summary_batch(folder: str):
    """A foreachBatch function appending the complete result as of this batch."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.select(F.lit(batch_id).cast("long").alias("batch_id"), *SUMMARY_SCHEMA.names).write.mode("append").parquet(folder)
    return write


def latest_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Each year's figures as of the last batch; an empty table before the first."""
    schema = T.StructType([T.StructField("batch_id", T.LongType()), *SUMMARY_SCHEMA])
    spark.createDataFrame([], schema).write.mode("ignore").parquet(folder)
    last = F.max(F.struct("batch_id", "rows_after_filters", "success_rate")).alias("last")
    return (spark.read.schema(schema).parquet(folder).groupBy("snapshot_year").agg(last)
            .select("snapshot_year", "last.rows_after_filters", "last.success_rate").orderBy("snapshot_year"))


def stream_snapshot_summary(spark: SparkSession, tables_dir: str, root: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Both exports streamed; per year the in-scope row count and success rate."""
    decisions = backfill_decisions(spark, tables_dir)
    root = decided_root(root or stream_root(spark, "stream_snapshot_summary"), decisions)
    rows = prepared_export_streams(spark, tables_dir, decisions, max_files_per_trigger)
    keyed = rows.withColumn("__row_key", row_key(sorted(rows.columns)))
    scoped = scope_filter(type_columns(keyed)).dropDuplicates(["snapshot_year", "__row_key"])
    counts = scoped.groupBy("snapshot_year").agg(
        F.count(F.lit(1)).alias("rows_after_filters"), success_rate())
    run_available(counts, summary_batch(f"{root}/summary"), f"{root}/checkpoint", output_mode="complete")
    return latest_summary(spark, f"{root}/summary")
