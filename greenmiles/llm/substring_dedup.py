"""Removing passages that earlier documents hold too, by seed and extend.

Seeds are winnowed anchors: of all short word sequences in a window, the one
with the smallest hash. Two documents that share a window share its anchor, so
only text around shared anchors has to be compared. There a match is extended
both ways: first all windows that have the anchor in common are compared at
once, and where they differ, at the edges of a passage, window by window.
Windows that overlap make up the maximal repeats.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StructType

from .storage import discard, store
from .words import byte_slices, split_words, word_hashes

ANCHOR_WORDS = 20
BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
RUN = "doc_id long, row long, start int, windows int, anchor long, region long"


@lru_cache(maxsize=1)
def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""
    return tuple(np.cumprod(np.concatenate([[np.uint64(1)], np.full(size, x, np.uint64)]), dtype=np.uint64)
                 for x in (BASE, pow(BASE, -1, 1 << 64)))


class Sequences:
    """64-bit hashes of any word sequences of a text, from sums over its words' hashes."""

    def __init__(self, words: np.ndarray):
        power, self.inverse = powers(1 << max(16, len(words).bit_length()))
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * power[:len(words)], dtype=np.uint64)])

    def hashes(self, starts: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        """Of the sequences of ``length`` words from ``starts``; sequences of unlike length differ."""
        found = (self.sums[starts + length] - self.sums[starts]) * self.inverse[starts]
        found += np.asarray(length).astype(np.uint64)
        found ^= found >> np.uint64(31)
        found *= np.uint64(0xBF58476D1CE4E5B9)
        return found ^ found >> np.uint64(29)


def anchored_windows(words: np.ndarray, first: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with the same anchor: text, first word, number of windows, hashes of anchor and of all words."""
    sequences = Sequences(words)
    owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
    starts = np.flatnonzero(np.arange(length, len(words) + length) <= first[owner + 1])
    owner = owner[starts]
    if not len(starts):
        return (np.empty(0, np.int64),) * 3 + (np.empty(0, np.uint64),) * 2
    grams = sequences.hashes(np.arange(len(words) - ANCHOR_WORDS + 1), ANCHOR_WORDS)
    choices = np.lib.stride_tricks.sliding_window_view(grams, length - ANCHOR_WORDS + 1)
    anchors = starts + np.concatenate([choices[part].argmin(axis=1) for part in np.array_split(
        starts, len(starts) // 50_000 + 1)])
    begins = np.flatnonzero(np.concatenate([[True], (anchors[1:] != anchors[:-1]) | (owner[1:] != owner[:-1])]))
    windows = np.diff(np.concatenate([begins, [len(starts)]]))
    at = starts[begins]
    return owner[begins], at, windows, grams[anchors[begins]], sequences.hashes(at, windows + length - 1)


def find_runs(docs: DataFrame, length: int) -> DataFrame:
    """The runs of windows with the same anchor in all documents."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for texts in byte_slices(batch["text"]):
                words = split_words(texts)
                owner, start, windows, anchor, region = anchored_windows(word_hashes(words), words.first, length)
                own = pa.array(owner + at)
                at += len(texts)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].take(own), batch["row"].take(own),
                     pa.array((start - words.first[owner]).astype(np.int32)), pa.array(windows.astype(np.int32)),
                     pa.array(anchor.view(np.int64)), pa.array(region.view(np.int64))],
                    ["doc_id", "row", "start", "windows", "anchor", "region"])

    return docs.select("doc_id", "row", "text").mapInArrow(find, RUN)


def window_hashes(length: int):
    """Hashes of all windows in the given runs of a text, each with its first word."""

    def hashes(texts: pa.Array, runs: pa.Array) -> pa.Array:
        found = []
        for at, own in zip(range(len(texts)), runs.to_pylist()):
            words = split_words(texts.slice(at, 1))
            sequences = Sequences(word_hashes(words))
            starts = np.concatenate([np.arange(r["start"], r["start"] + r["windows"]) for r in own])
            found.append([{"start": s, "window": h} for s, h in zip(
                starts.tolist(), sequences.hashes(starts, length).view(np.int64).tolist())])
        return pa.array(found, pa.list_(pa.struct([("start", pa.int32()), ("window", pa.int64())])))

    return arrow_udf(hashes, "array<struct<start:int,window:long>>")


def cut_words(text: str | None, spans: list[dict] | None) -> dict:
    """The words of a text, how many lie in the spans, and a digest of the others."""
    words = split_words(pa.array([text], pa.string()))
    n = len(words.offsets) - 1
    gone = np.zeros(n + 1, np.int32)
    for span in spans or ():
        gone[span["start"]] += 1
        gone[span["end"]] -= 1
    gone = np.cumsum(gone[:-1]) > 0
    sizes = np.diff(words.offsets)
    kept_sizes = sizes[~gone]
    data = words.bytes[np.repeat(~gone, sizes)]
    joined = np.full(len(data) + len(kept_sizes), 0x20, np.uint8)
    joined[np.arange(len(data)) + np.repeat(np.arange(len(kept_sizes)), kept_sizes)] = data
    return {"n_words": n, "n_removed": int(gone.sum()), "kept": joined[:-1].tobytes().decode()}


@arrow_udf(StructType().add("n_words", "long").add("n_removed", "long").add("kept", "string"))
def without_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    kind = pa.struct([("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept", pa.string())])
    return pa.array(map(cut_words, texts.to_pylist(), spans.to_pylist()), kind)


def repeated_spans(docs: DataFrame, length: int) -> DataFrame:
    """``doc_id``, ``row`` and ``spans`` of words in windows that also start in a document with a smaller doc_id.

    Tables of hashes are stored before they are joined: only then can Spark
    split the join of a hash that very many documents hold.
    """
    every, path = store(find_runs(docs, length), "anchored-windows")
    shared, _ = store(every.groupBy("anchor").agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most"))
                      .filter("least < most").select("anchor"), "shared-anchors")
    runs, _ = store(every.join(shared, "anchor", "left_semi"), "shared-windows")
    discard(docs.sparkSession, path)

    # all windows around an anchor at once: they go if a smaller document has the same words there
    regions, _ = store(runs.groupBy("anchor", "region").agg(F.min("doc_id").alias("least")), "regions")
    runs = runs.join(regions, ["anchor", "region"])
    copied = runs.filter("least < doc_id").select(
        "doc_id", "row", "start", (F.col("start") + F.col("windows") + length - 1).alias("end"))

    # around an anchor with unlike surroundings single windows may still be shared
    unlike, _ = store(regions.groupBy("anchor").agg(F.count("*").alias("n")).filter("n > 1"), "unlike-anchors")
    edges = (runs.filter("least = doc_id").join(unlike.select("anchor"), "anchor", "left_semi")
             .groupBy("doc_id", "row").agg(F.collect_list(F.struct("start", "windows")).alias("runs")))
    windows, _ = store(
        docs.join(edges, ["doc_id", "row"]).dropDuplicates(["doc_id", "row"])
        .select("doc_id", "row", F.explode(window_hashes(length)("text", "runs")).alias("w"))
        .select("doc_id", "row", "w.*"), "edge-windows")
    least, _ = store(windows.groupBy("window").agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most"))
                     .filter("least < most").select("window", "least"), "shared-edges")
    single = windows.join(least, "window").filter("least < doc_id").select(
        "doc_id", "row", "start", (F.col("start") + length).alias("end"))
    return copied.unionByName(single).groupBy("doc_id", "row").agg(
        F.collect_set(F.struct("start", "end")).alias("spans"))


def remove_repeated_passages(docs: DataFrame, length: int = 50) -> DataFrame:
    """``docs`` with ``n_words``, ``n_removed`` and ``kept``, the words that stay joined by single spaces.

    Words end at ASCII white space. A word goes if a window of ``length``
    words around it also starts in a document with a smaller doc_id, as the
    documents came. Texts with fewer words, null texts and rows without a
    doc_id lose nothing; rows that share a doc_id are one document. Columns of
    ``docs`` with one of the three names are replaced.
    """
    names = [c for c in docs.columns if c not in ("n_words", "n_removed", "kept")]
    docs = docs.select(F.struct(*names).alias("doc"), "doc_id", F.xxhash64("text").alias("row"))
    known = docs.select("doc_id", "row", "doc.text").filter("doc_id is not null and text is not null")
    return (docs.join(repeated_spans(known, length), ["doc_id", "row"], "left")
            .select("doc", without_spans("doc.text", "spans").alias("cut")).select("doc.*", "cut.*"))
