"""Reading corpus tables, cutting lineage through shared storage, and safe column names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundscope.session import output_root


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One Parquet table of the folder."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, job: str) -> DataFrame:
    """The rows written once to shared storage and read back, so that a lost executor costs no rework."""
    path = output_root(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, with as many underscores added as it takes to clash with no column of ``df``."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def without(df: DataFrame, *names: str) -> DataFrame:
    """``df`` without columns of these names, so that result columns can take them."""
    return df.drop(*[c for c in df.columns if c.lower() in {n.lower() for n in names}])
