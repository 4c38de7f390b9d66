"""Tables that a job stores for itself in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import run_dir


def store(rows: DataFrame, name: str) -> tuple[DataFrame, str]:
    """Write ``rows`` to a new folder and read them back; also returns the folder."""
    path = run_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path), path


def discard(spark: SparkSession, path: str) -> None:
    """Delete a folder that :func:`store` made in this run and that nothing reads any more."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
