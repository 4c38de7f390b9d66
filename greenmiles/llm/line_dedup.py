"""Removing lines that many documents share.

Hashes of the lines seen so far lie in sorted runs on levels, like a
log-structured merge tree: each new batch of documents is merged against the
runs to tell new lines from known ones and then becomes a run itself, and a
level that is full is compacted into one run of the next level.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import run_dir
from .storage import store

SPACE = " \t\n\x0b\x0c\r"
KEY = ["high", "low"]
RUN = "high long, low long, n_docs long, keeper long"
#: Lets a scan of buckets with one file each rely on their order.
SORTED_BUCKETS = "spark.sql.legacy.bucketedTableScan.outputOrdering"


def line_key(line: Column) -> Column:
    """What two lines must share to be the same: all but white space at their ends and the case of A-Z."""
    return F.translate(F.btrim(line, F.lit(SPACE)), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


class LineRuns:
    """Levelled sorted runs of line hashes under a shared folder.

    A run has a row for each line key: in how many documents its batches held
    it, and the document to keep it, which only the run that first saw the
    key knows. Runs are tables in equal buckets of keys, each bucket sorted, so
    that merging with them neither moves nor sorts their rows again.
    """

    def __init__(self, spark: SparkSession, fanout: int = 4):
        self.spark, self.fanout, self.folder = spark, fanout, run_dir(spark, "line-runs")
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: list[list[str]] = [[]]
        self.written = 0

    def _write(self, rows: DataFrame, level: int) -> None:
        path = f"{self.folder}/run-{self.written}"
        name = re.sub("[^a-z0-9]", "_", "/".join(path.split("/")[-2:]).lower())
        self.written += 1
        before = self.spark.conf.get(SORTED_BUCKETS, "false")
        self.spark.conf.set(SORTED_BUCKETS, "true")
        try:
            rows.write.bucketBy(self.buckets, *KEY).sortBy(*KEY).saveAsTable(name, path=path)
        finally:
            self.spark.conf.set(SORTED_BUCKETS, before)
        while len(self.levels) <= level:
            self.levels.append([])
        self.levels[level].append(name)

    def names(self) -> list[str]:
        return [name for level in self.levels for name in level]

    def rows(self, names: list[str] | None = None) -> DataFrame:
        """One row for each key of the given runs, or of all."""
        runs = [self.spark.table(name) for name in (self.names() if names is None else names)]
        return reduce(DataFrame.unionByName, runs or [self.spark.createDataFrame([], RUN)]).groupBy(*KEY).agg(
            F.sum("n_docs").alias("n_docs"), F.max("keeper").alias("keeper"))

    def merged(self, lines: DataFrame) -> DataFrame:
        """The run that a batch of lines makes: keys that no run holds get the batch's largest doc_id as keeper."""
        batch = lines.groupBy(*KEY).agg(F.count("*").alias("n_docs"), F.max("doc_id").alias("keeper"))
        for name in self.names():
            known = self.spark.table(name).select(*KEY, F.lit(True).alias("known"))
            batch = batch.join(known.hint("merge"), KEY, "left").select(
                *KEY, "n_docs", F.when(F.col("known").isNull(), F.col("keeper")).alias("keeper"))
        return batch

    def add(self, lines: DataFrame) -> None:
        """Add a batch of ``high``, ``low`` and ``doc_id``, one row for each document and line key.

        Known keys keep the document of the earlier batch and are only counted.
        """
        self._write(self.merged(lines), 0)
        for level in range(len(self.levels)):
            if len(self.levels[level]) >= self.fanout:
                full, self.levels[level] = self.levels[level], []
                self._write(self.rows(full), level + 1)
                self._forget(full)

    def _forget(self, names: list[str]) -> None:
        """Take runs of this object out of the catalog; their files stay in the shared folder."""
        for name in names:
            self.spark.sql(f"DROP TABLE {name}")

    def close(self) -> None:
        """Take all runs out of the catalog, once nothing reads them any more."""
        self._forget(self.names())
        self.levels = [[]]


def drop_repeated_lines(docs: DataFrame, min_docs: int = 5, min_length: int = 40, batches: int = 4) -> DataFrame:
    """``docs`` with ``lines`` (all of them), ``dropped`` (their number) and ``kept`` (the text that stays).

    A line whose key has at least ``min_length`` characters and occurs in at
    least ``min_docs`` documents stays only in the largest doc_id that holds it,
    there as often as it occurs. Batches go from the largest doc_ids to the
    smallest, so the first batch with a line holds the document to keep it.
    A null or empty text is one empty line. Rows without a doc_id stay as they
    are and count for nothing; rows that share a doc_id are one document.
    Columns of ``docs`` with one of the three names are replaced.
    """
    spark = docs.sparkSession
    docs = docs.drop("lines", "dropped", "kept").select(F.struct("*").alias("doc"), "doc_id", F.xxhash64("text").alias("row"))
    text = F.coalesce("doc.text", F.lit(""))
    bounds = docs.agg(F.percentile_approx("doc_id", [k / batches for k in range(1, batches)], 1000)).first()[0] or []
    batch = reduce(lambda found, bound: found + (F.col("doc_id") <= bound).cast("int"), bounds, F.lit(0))

    lines = F.transform(F.split(text, "\n"), line_key)
    hashed = F.transform(lines, lambda x, i: F.when(F.length(x) >= min_length, F.struct(
        i.alias("at"), F.xxhash64(x).alias("high"), F.xxhash64(F.lit(1), x).alias("low"))))
    path = run_dir(spark, "line-keys")
    (docs.filter("doc_id is not null")
     .select("doc_id", "row", batch.alias("batch"), F.explode(F.filter(hashed, lambda x: x.isNotNull())).alias("line"))
     .select("doc_id", "row", "line.*", "batch")
     .write.partitionBy("batch").parquet(path))
    keys = spark.read.schema("doc_id long, row long, at int, high long, low long, batch int").parquet(path)

    runs = LineRuns(spark)
    for k in range(batches):
        runs.add(keys.filter(F.col("batch") == k).select(*KEY, "doc_id").distinct())
    # stored, so that Spark can split the join of a line that very many documents hold
    repeated, _ = store(runs.rows().filter(F.col("n_docs") >= min_docs).select(*KEY, "keeper"), "repeated-lines")
    runs.close()
    lost = (keys.join(repeated, KEY).filter("doc_id != keeper").groupBy("doc_id", "row")
            .agg(F.array_sort(F.collect_set("at")).alias("lost")))

    kept = docs.join(lost, ["doc_id", "row"], "left").withColumn("lines", F.split(text, "\n"))
    # the lines between two lost ones: each begins after a lost line and ends before the next
    edges = F.concat(F.array(F.lit(-1)), F.col("lost"), F.array(F.size("lines")))
    between = F.flatten(F.transform(F.sequence(F.lit(1), F.array_size("lost") + 1), lambda k: F.slice(
        "lines", F.element_at(edges, k) + 2, F.element_at(edges, k + 1) - F.element_at(edges, k) - 1)))
    return kept.select(
        "doc", "lines", F.coalesce(F.array_size("lost"), F.lit(0)).alias("dropped"),
        F.when(F.col("lost").isNull(), text).otherwise(F.array_join(between, "\n")).alias("kept"),
    ).select("doc.*", "lines", "dropped", "kept")
