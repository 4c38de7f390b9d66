"""Sinks: the carbon log upsert, publishing several tables at once, CSV export.

Plain Parquet has no multi-table commit. Each run therefore writes its rows
of every table under a version name of its own (``<table>/version=...``) and
then creates one numbered file in ``_commits`` that holds the version. Readers
take committed versions only, so a run appears in all tables at once or not
at all, nothing published is ever overwritten, and an interrupted run leaves
files that nobody reads. Of two runs that started from the same state only the
first can create the next number; the other fails and can run again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from .schemas import CARBON_LOG, SCHEMAS


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def folder_values(spark: SparkSession, path: str, column: str) -> list[int]:
    """The whole numbers of ``column`` by which the table at ``path`` is partitioned."""
    fs, folder = _fs_path(spark, path)
    names = [f.getPath().getName() for f in fs.listStatus(folder)] if fs.exists(folder) else []
    return [int(n.split("=", 1)[1]) for n in names if n.startswith(f"{column}=")]


def _remove_own_staging(spark: SparkSession, path: str) -> None:
    """Delete a staging folder this module created earlier in the same call."""
    fs, p = _fs_path(spark, path)
    fs.delete(p, True)


def _write_dynamic(df: DataFrame, path: str, partition_cols: list[str]) -> None:
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_cols).parquet(path))


def write_days(df: DataFrame, path: str) -> None:
    """Replace the days that ``df`` has rows for in a table partitioned by ``date``."""
    _write_dynamic(df, path, ["date"])


# ---------------------------------------------------------------- carbon log

def read_carbon_log(spark: SparkSession, path: str) -> DataFrame:
    if not path_exists(spark, path):
        return spark.createDataFrame([], CARBON_LOG)
    return spark.read.schema(CARBON_LOG).parquet(path).select(*CARBON_LOG.fieldNames())


def upsert_carbon_log(rollup: DataFrame, path: str) -> DataFrame:
    """Insert-or-replace rollup rows on (date, city); other keys keep their rows.

    The null city is one key. Touched dates are rebuilt (kept old rows of
    those dates plus the new rows) into a staging folder first, which cuts
    the dependency on the files about to be replaced, then only those date
    partitions of the log are overwritten. Running it twice changes nothing.
    """
    spark = rollup.sparkSession
    new = rollup.select(*CARBON_LOG.fieldNames())
    old = read_carbon_log(spark, path)
    keys = new.select(F.col("date").alias("_d"), F.col("city").alias("_c")).distinct()
    touched = new.select("date").distinct()
    kept = old.join(touched, "date", "left_semi").join(
        keys, (old["date"] == keys["_d"]) & old["city"].eqNullSafe(keys["_c"]), "left_anti")
    staging = f"{path.rstrip('/')}_staging_{uuid.uuid4().hex}"
    new.unionByName(kept).write.mode("overwrite").partitionBy("date").parquet(staging)
    staged = spark.read.schema(CARBON_LOG).parquet(staging).select(*CARBON_LOG.fieldNames())
    _write_dynamic(staged, path, ["date"])
    _remove_own_staging(spark, staging)
    return read_carbon_log(spark, path)


# ---------------------------------------------------------------- published runs

COMMITS = "_commits"
SNAPSHOTS = "commuter_snapshots"


def new_version(run_id: str) -> str:
    """A version name for one attempt at the run ``run_id``."""
    return f"{run_id}-{uuid.uuid4().hex}"


def next_commit(spark: SparkSession, root: str) -> int:
    """The number of the next commit; take it before reading the state that a run goes on from."""
    fs, folder = _fs_path(spark, f"{root.rstrip('/')}/{COMMITS}")
    return len(fs.listStatus(folder)) if fs.exists(folder) else 0


def committed(spark: SparkSession, root: str) -> dict[str, str]:
    """Run id -> version of all published runs under ``root``, the latest commit last.

    A run that was committed again counts with its newest version only.
    """
    fs, folder = _fs_path(spark, f"{root.rstrip('/')}/{COMMITS}")
    if not fs.exists(folder):
        return {}
    read = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString
    versions: dict[str, str] = {}
    for path in sorted((f.getPath() for f in fs.listStatus(folder)), key=lambda p: p.getName()):
        stream = fs.open(path)
        version = read(stream, "UTF-8")
        stream.close()
        if version:  # none while a run is just being committed
            run_id = version.rsplit("-", 1)[0]
            versions.pop(run_id, None)
            versions[run_id] = version
    return versions


def write_version(df: DataFrame, root: str, table: str, version: str, partition_by: tuple[str, ...] = ()) -> None:
    """Write a run's rows of one table; they stay unseen until :func:`commit`."""
    df.write.partitionBy(*partition_by).parquet(f"{root.rstrip('/')}/{table}/version={version}")


def commit(spark: SparkSession, root: str, version: str, number: int | None = None) -> None:
    """Publish everything written under ``version``.

    ``number`` is that of :func:`next_commit` when the run read its opening
    state; the commit fails if another run has been published since. Leave it
    out for rows that don't depend on what is published.
    """
    if number is None:
        number = next_commit(spark, root)
    fs, path = _fs_path(spark, f"{root.rstrip('/')}/{COMMITS}/{number:010d}")
    out = fs.create(path, False)
    out.write(version.encode())
    out.close()


def publish(spark: SparkSession, root: str, run_id: str, tables: dict[str, DataFrame]) -> None:
    """Write the rows of one run to several tables and publish them together.

    Running it again with the same ``run_id`` replaces that run's rows and leaves all others.
    """
    version = new_version(run_id)
    for name, df in tables.items():
        write_version(df, root, name, version)
    commit(spark, root, version)


def read_published(spark: SparkSession, root: str, table: str, schema: StructType | None = None) -> DataFrame | None:
    """All published rows of ``table`` with their ``version``; None when there is no such table.

    Pass ``schema`` (with any partition columns) where a run may have written no rows.
    """
    path = f"{root.rstrip('/')}/{table}"
    versions = list(committed(spark, root).values())
    if not versions or not path_exists(spark, path):
        return None
    reader = spark.read if schema is None else spark.read.schema(StructType(list(schema)).add("version", "string"))
    return reader.parquet(path).where(F.col("version").isin(versions))


def latest_version(spark: SparkSession, root: str, table: str) -> str | None:
    """The newest published version that holds ``table``."""
    for version in reversed(committed(spark, root).values()):
        if path_exists(spark, f"{root.rstrip('/')}/{table}/version={version}"):
            return version
    return None


def read_latest(spark: SparkSession, root: str, table: str, schema: StructType | None = None) -> DataFrame | None:
    """The rows of ``table`` in its newest published version; None when there is none."""
    version = latest_version(spark, root, table)
    if version is None:
        return None
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(f"{root.rstrip('/')}/{table}/version={version}")


def read_snapshot(spark: SparkSession, root: str) -> DataFrame | None:
    """The newest published commuter snapshot."""
    return read_latest(spark, root, SNAPSHOTS, SCHEMAS["commuters"])


# ---------------------------------------------------------------- exports

AUDIT_HEADERS = ("Employee", "Mode", "Distance (km)", "CO2 Saved (kg)", "Tx Hash", "Date")


def export_audit_csv(audit: DataFrame, path: str) -> None:
    """Trip audit as CSV per employer with the audit sheet's headers; dates in ISO form.

    A large employer is written by several tasks, each a range of positions in order.
    """
    out = audit.select(
        "employer_id", F.col("name").alias(AUDIT_HEADERS[0]), F.col("mode").alias(AUDIT_HEADERS[1]),
        F.col("distance_km").alias(AUDIT_HEADERS[2]), F.col("co2_saved_kg").alias(AUDIT_HEADERS[3]),
        F.col("tx_hash").alias(AUDIT_HEADERS[4]),
        F.date_format("created_at", "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'").alias(AUDIT_HEADERS[5]), "position")
    (out.repartitionByRange("employer_id", "position").sortWithinPartitions("employer_id", "position").drop("position")
     .write.mode("overwrite").partitionBy("employer_id").option("header", True)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
