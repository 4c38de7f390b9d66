"""Drawing documents that resemble a target corpus, by importance resampling.

Hashed word features are counted in the documents and in the target. A
document's weight is the sum of its features' log ratios, looked up in one
array. With Gumbel noise added, the highest scores are a random draw in
proportion to the weights. The lowest score drawn is found by counting: each
round narrows the range in which it can lie, so the scores are never sorted as
a whole; only the rows drawn are, for their ranks.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StructType

from .storage import store
from .words import ALPHANUMERIC, byte_slices, in_slices, split_words

CUTS = 32  # parts into which each counting job divides the range that is left


def features(texts: pa.Array, longest: int, buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For runs of 1 to ``longest`` words: the text each run is in, and its bucket."""
    words = split_words(texts, ALPHANUMERIC, lower=True)
    own = np.repeat(np.arange(len(texts)), words.counts())
    single = runs = words.array()
    for size in range(1, longest + 1):
        if size > 1:
            runs = pc.binary_join_element_wise(runs[:-1], single[size - 1:], pa.scalar(" ", pa.large_string()))
        coded = runs.dictionary_encode()
        hashed = np.fromiter((zlib.crc32(w.encode()) % buckets for w in coded.dictionary.to_pylist()),
                             np.int64, len(coded.dictionary))
        inside = own[:len(runs)] == own[size - 1:]
        yield own[:len(runs)][inside], hashed[coded.indices.to_numpy()[inside]]
        if len(runs) < 2:
            return


def count_features(docs: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(buckets, np.int64)
        for batch in batches:
            for texts in byte_slices(batch["text"]):
                for _, bucket in features(texts, longest, buckets):
                    found += np.bincount(bucket, minlength=buckets)
        at = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(found[at])], ["bucket", "n"])

    counted = np.zeros(buckets, np.int64)
    for bucket, n in docs.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        counted[bucket] = n
    return counted


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the log ratio of each bucket's smoothed shares in target and source, rounded down."""
    all_source, all_target = float(source.sum() + len(source)), float(target.sum() + len(target))
    return np.array([math.floor(1000 * math.log((t + 1.0) * all_source / ((s + 1.0) * all_target)))
                     for s, t in zip(source.tolist(), target.tolist())], np.int64)


def weigh(gains: np.ndarray, longest: int):
    """Words, features and weight of each text."""
    kinds = StructType().add("n_words", "long").add("n_features", "long").add("weight", "long")

    def one(texts: pa.Array) -> pa.Array:
        n_words, n_features, weight = np.zeros((3, len(texts)), np.int64)
        for size, (own, bucket) in enumerate(features(texts, longest, len(gains))):
            found = np.bincount(own, minlength=len(texts))
            n_words += found * (size == 0)
            n_features += found
            weight += np.bincount(own, gains[bucket], len(texts)).astype(np.int64)
        return pa.StructArray.from_arrays([pa.array(n_words), pa.array(n_features), pa.array(weight)], kinds.names)

    return arrow_udf(in_slices(one), kinds)


def noise(doc_id: Column, seed: int) -> Column:
    """1000 times a Gumbel variate that depends on seed and document only, rounded down."""
    drawn = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), doc_id.cast("string")), 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((drawn + 0.5) / F.lit(4294967296.0)))).cast("long")


def least_reaching(rows: DataFrame, value: Column, wanted: int) -> int:
    """The least integer x for which at least ``wanted`` rows have ``value`` <= x, by repeated exact counts."""
    low, high = rows.agg(F.min(value), F.max(value)).first()
    while low < high:
        step = max(1, (high - low) // CUTS)
        cuts = list(range(low, high, step))
        counts = rows.agg(*[F.count_if(value <= c) for c in cuts]).first()
        reached = [c for c, n in zip(cuts, counts) if n >= wanted]
        missed = [c for c, n in zip(cuts, counts) if n < wanted]
        low, high = (missed[-1] + 1 if missed else low), (reached[0] if reached else high)
    return low


def rank_rows(rows: DataFrame, *order: Column) -> DataFrame:
    """``rows`` with ``rank`` 1, 2, 3... in the given order, each range of it numbered by a task of its own."""
    ranged, _ = store(rows.repartitionByRange(*order).withColumn("_part", F.spark_partition_id()), "ranges")
    before, offsets = 0, []
    for part, n in ranged.groupBy("_part").count().orderBy("_part").collect():
        offsets += [F.lit(part), F.lit(before)]
        before += n
    offset = F.create_map(*offsets)[F.col("_part")] if offsets else F.lit(0)
    at = F.row_number().over(Window.partitionBy("_part").orderBy(*order))
    return ranged.withColumn("rank", (at + offset).cast("long")).drop("_part")


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, min_words: int = 20, longest: int = 1,
             buckets: int = 10_000, seed: int = 2024) -> DataFrame:
    """``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` of each document; those drawn have a rank.

    Documents are drawn that resemble the texts of ``target``: ``percent`` of
    all with at least ``min_words`` words, rounded down. Words are runs of ASCII
    letters and digits and of all characters beyond ASCII, with A-Z
    lower-cased; features are runs of 1 to ``longest`` words. Equal scores go by
    the smaller doc_id; of rows with the same doc_id and score as many are drawn
    as still fit. A null or empty text has no features and weight 0. Rows
    without a doc_id have no score and are never drawn. Other columns are left
    out. ``buckets`` bounds what the driver and each task hold.
    """
    gains = bucket_gains(count_features(docs, longest, buckets), count_features(target, longest, buckets))
    scored = docs.select("doc_id", weigh(gains, longest)("text").alias("of")).select(
        "doc_id", "of.*", (F.col("of.weight") + noise(F.col("doc_id"), seed)).alias("score"))
    scored, _ = store(scored, "scores")
    fit = scored.filter((F.col("n_words") >= min_words) & F.col("score").isNotNull())
    wanted = fit.count() * percent // 100
    columns = ["doc_id", "n_features", "weight", "score"]
    undrawn = F.lit(None).cast("long").alias("rank")
    if not wanted:
        return scored.select(*columns, undrawn)

    score = -least_reaching(fit, -F.col("score"), wanted)
    tied = fit.filter(F.col("score") == score)
    last = least_reaching(tied, F.col("doc_id"), wanted - fit.filter(F.col("score") > score).count())
    above = F.coalesce((F.col("n_words") >= min_words) & (
        (F.col("score") > score) | (F.col("score") == score) & (F.col("doc_id") <= last)), F.lit(False))
    drawn = rank_rows(scored.filter(above).select(*columns), F.desc("score"), F.asc("doc_id"))
    drawn = drawn.withColumn("rank", F.when(F.col("rank") <= wanted, F.col("rank")))
    return drawn.unionByName(scored.filter(~above).select(*columns, undrawn))
