"""Spark session settings and the shared working folder for jobs."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "greenmiles",
                  shuffle_partitions: int | None = None, driver_memory: str = "8g") -> SparkSession:
    """Session with the settings every job here assumes.

    UTC session time zone (all day and hour buckets are UTC), adaptive query
    execution with skew-join splitting, Arrow for the few pandas folds and no
    web UI. In local mode the driver is the only JVM, so it gets
    ``driver_memory``.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
        if master.startswith("local"):
            builder = builder.config("spark.driver.memory", driver_memory)
    builder = (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def require_utc(spark: SparkSession) -> None:
    """Days, hours and week labels are UTC; pin the session time zone before planning."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """Folder for checkpoints, stream state and written tables.

    It is the cluster's ``spark.checkpoint.dir``. When that is unset and the
    session runs in local mode, a fresh temporary folder is made and set as
    the checkpoint dir; on a cluster an unset value is an error, since a
    machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if not current:
        current = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
        if current:
            sc.setCheckpointDir(current)
            current = sc.getCheckpointDir()
    if current:
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder (HDFS, S3, ...)"
        )
    local = tempfile.mkdtemp(prefix="greenmiles-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir()


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and continue from the copy.

    Used between the stages of long pipelines so that plans stay small and
    a lost executor recomputes from the copy, not from the sources.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique sub-folder of :func:`shared_dir` for one run of a job."""
    base = shared_dir(spark).rstrip("/")
    token = f"{name}-{os.getpid()}-{next(_counter)}-{os.urandom(4).hex()}"
    return f"{base}/{token}"


def _count():
    n = 0
    while True:
        n += 1
        yield n


_counter = _count()
