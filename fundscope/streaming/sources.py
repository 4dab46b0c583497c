"""Streaming reads of tables and landed files.

A table stored as one Parquet file is streamed from its folder with a glob
filter on its name; a table stored as a folder of part files is streamed
from that folder.  New files appearing there are picked up by later
micro-batches; the checkpoint records which files were read, so each is
processed once across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def table_stream(spark: SparkSession, tables_dir: str, table: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A table of a folder read as a stream of its rows, with the table's own schema."""
    path = f"{tables_dir.rstrip('/')}/{table}.parquet"
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{table}.parquet").parquet(tables_dir)


def run_available(stream: DataFrame, batch_fn, checkpoint: str, output_mode: str = "append") -> None:
    """Process everything available now through ``batch_fn`` and stop."""
    query = (stream.writeStream.outputMode(output_mode).foreachBatch(batch_fn)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
