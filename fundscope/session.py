"""Spark session settings and the shared folder for job outputs.

Jobs that write (CSV exports, JSON reports, tables, streaming checkpoints)
put their files under the folder the cluster names in ``spark.checkpoint.dir``,
which every executor can reach.  A session that has none gets one only when
the caller asks for it, as tests do.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"
STREAMS_KEY = "spark.fundscope.streams.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  checkpoint_dir: str | None = None, warehouse_dir: str | None = None,
                  app_name: str = "fundscope") -> SparkSession:
    """A session with adaptive execution on, the UI off and UTC as session time zone."""
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if warehouse_dir:
        builder = builder.config("spark.sql.warehouse.dir", warehouse_dir)
    if checkpoint_dir:
        builder = builder.config(CHECKPOINT_KEY, checkpoint_dir)
    spark = builder.getOrCreate()
    if checkpoint_dir:
        ensure_checkpoint_dir(spark, checkpoint_dir)
    return spark


def ensure_checkpoint_dir(spark: SparkSession, default: str) -> str:
    """The session's checkpoint folder; ``default`` is set only where none is configured."""
    current = checkpoint_dir(spark)
    if current:
        return current
    spark.conf.set(CHECKPOINT_KEY, default)
    spark.sparkContext.setCheckpointDir(default)
    return default


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder configured for this session, if any."""
    value = spark.conf.get(CHECKPOINT_KEY, None)
    if value:
        return value
    value = spark.sparkContext.getConf().get(CHECKPOINT_KEY, None)
    if value:
        return value
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    return jdir.get() if jdir.isDefined() else None


def output_root(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a writing job, under the shared checkpoint folder.

    A local session without a checkpoint folder uses its warehouse folder; on
    a cluster, whose executors might not reach that one, this is an error.
    """
    root = checkpoint_dir(spark)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(f"set {CHECKPOINT_KEY} to a folder that the driver and all executors share")
        root = spark.conf.get("spark.sql.warehouse.dir")
    return f"{root.rstrip('/')}/fundscope/{job}/{uuid.uuid4().hex}"


def stream_root(spark: SparkSession, job: str) -> str:
    """The folder with a streaming job's progress and tables.

    Where the session names a folder in ``spark.fundscope.streams.dir``, a job
    started again goes on from there; otherwise every start is a new run.
    """
    root = spark.conf.get(STREAMS_KEY, None)
    return f"{root.rstrip('/')}/{job}" if root else output_root(spark, job)
