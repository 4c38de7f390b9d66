"""Stretches of a text that repeat the same words over and over, by tiles for each octave of periods.

A stretch that repeats three times or more with a period of more than ``size``
and up to twice ``size`` words contains a whole block of ``size`` words, counted
from the start of the text, that occurs again one period later. So for each
octave every such block becomes a tile: the block and a few block lengths
around it, which is all that is needed to tell how far the repetition reaches
near the block. Tiles are solved independently of each other; the parts that
they find are put together by document and period.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .substring_dedup import without_spans
from .words import byte_slices, split_words

MIN_WORDS, MIN_REPEATS = 24, 3
BLOCK = 8  # any 15 words in a row hold a whole block; the first octave has all periods up to twice that
TILE_WORDS = 1 << 20
TILE = "doc_id long, row long, size int, block int, before int, codes binary"
PART = "doc_id long, row long, period int, start int, end int"
ODD = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(31)) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ x >> np.uint64(29)


def short_period(hashes: np.ndarray, at: np.ndarray, last: np.ndarray, size: int) -> np.ndarray:
    """Whether a block and all that its tile looks at have a period of up to BLOCK words, which the first octave finds."""
    whole = np.zeros(len(at), bool)
    for period in range(1, BLOCK + 1):
        same = at + 2 * size + period <= last
        for here in (at, at + size, at + 2 * size):
            same[same] = hashes[here[same]] == hashes[here[same] + period]
        whole |= same
    return whole


def recurring_blocks(codes: np.ndarray, first: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each octave: block length, texts and starts of blocks that recur one period of the octave later.

    Hashes of longer blocks come from those of their halves. A block that only
    seems to recur is harmless, as tiles compare words.
    """
    hashes, length = mix(codes.astype(np.uint64) + ODD), 1
    size, octave = BLOCK, range(1, 2 * BLOCK + 1)
    longest = int(np.diff(first).max(initial=0))
    while 3 * octave.start <= longest:
        while length < size:
            hashes = mix(hashes[:-length] * ODD + hashes[length:])
            length *= 2
        counts = np.maximum(np.diff(first) - octave.start, 0) // size  # blocks that may have a copy behind them
        own = np.repeat(np.arange(len(counts)), counts)
        block = np.arange(len(own)) - np.repeat(np.cumsum(counts) - counts, counts)
        at = first[own] + block * size
        last = first[own + 1] - size
        if len(at) < len(octave):
            found = np.array([(hashes[a + octave.start:min(a + octave.stop, b + 1)] == hashes[a]).any()
                              for a, b in zip(at, last)], bool)
        else:
            found = np.zeros(len(at), bool)
            for period in octave:
                later = np.minimum(at + period, last)
                found |= (hashes[at] == hashes[later]) & (later == at + period)
        if octave.start > 1:
            found[found] = ~short_period(hashes, at[found], last[found], size)
        yield size, own[found], block[found] * size
        size, octave = octave.stop - 1, range(octave.stop, 2 * octave.stop - 1)


def cut_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Tiles of all texts: from one block length before a block to three behind it."""
    for batch in batches:
        at = 0
        for texts in byte_slices(batch["text"]):
            words = split_words(texts)
            codes = words.array().dictionary_encode().indices.to_numpy().astype(np.int32)
            for size, own, block in recurring_blocks(codes, words.first):
                begin, end = words.first[own], words.first[own + 1]
                left = np.minimum(block, size)
                start, stop = begin + block - left, np.minimum(begin + block + 4 * size, end)
                step = max(1, TILE_WORDS // (5 * size))
                for k in range(0, len(own), step):
                    part = slice(k, k + step)
                    rows = pa.array(own[part] + at)
                    yield pa.RecordBatch.from_arrays(
                        [batch["doc_id"].take(rows), batch["row"].take(rows),
                         pa.array(np.full(len(rows), size, np.int32)), pa.array(block[part].astype(np.int32)),
                         pa.array(left[part].astype(np.int32)),
                         pa.array([codes[a:b].tobytes() for a, b in zip(start[part], stop[part])], pa.binary())],
                        ["doc_id", "row", "size", "block", "before", "codes"])
            at += len(texts)


def z_function(x: list[int]) -> list[int]:
    """How many elements from each place on equal those from the start on."""
    n = len(x)
    z = [n] + [0] * (n - 1)
    left = right = 0
    for i in range(1, n):
        k = min(z[i - left], right - i) if i < right else 0
        while i + k < n and x[k] == x[i + k]:
            k += 1
        z[i] = k
        if i + k > right:
            left, right = i, i + k
    return z


def solve_tile(codes: list[int], before: int, size: int) -> Iterator[tuple[int, int, int]]:
    """Smallest periods with which the tile's block recurs, and from where to where, counted from the block.

    A period is left out if block and copy together have a smaller one of up to
    ``size`` words: by the periodicity lemma it divides the other, and then the
    whole stretch has it.
    """
    ahead = z_function(codes[before:])
    octave = range(1 if size == BLOCK else size + 1, min(2 * size + 1, len(ahead)))
    periods = [p for p in octave if ahead[p] >= size]
    if not periods:
        return
    if size == BLOCK:
        shorter = periods
    else:  # the smallest period of block and nearest copy divides all others that matter
        shorter = [next((p for p in range(1, size + 1) if ahead[p] + p > 2 * size), octave.stop)]
    periods = [p for p in periods if not any(d < p and p % d == 0 and ahead[d] + d >= p + size for d in shorter)]
    if not periods:
        return
    # what precedes the block, then all up to the last copy's start, both from right to left
    back = z_function(codes[:before][::-1] + [-1] + codes[:before + 2 * size][::-1]) if before else None
    end = before + 1 + min(len(codes), before + 2 * size)
    for period in periods:
        yield period, -back[end - before - period] if before else 0, min(ahead[period], 2 * size)


def solve_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The parts of repetitions that each tile holds; ``end`` is where the last word lies that recurs, and one more."""
    for batch in batches:
        found = []
        for k, (size, block, before, codes) in enumerate(zip(*(batch[c].to_pylist() for c in (
                "size", "block", "before", "codes")))):
            found += [(k, period, block + start, block + end) for period, start, end in solve_tile(
                np.frombuffer(codes, np.int32).tolist(), before, size)]
        rows, *numbers = np.array(found, np.int64).reshape(-1, 4).T
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"].take(pa.array(rows)), batch["row"].take(pa.array(rows)),
             *(pa.array(x.astype(np.int32)) for x in numbers)], ["doc_id", "row", "period", "start", "end"])


def stitch(parts: DataFrame, min_words: int, min_repeats: int) -> DataFrame:
    """``runs`` of each document (start, length, period) from overlapping or adjacent parts with the same period."""
    group = Window.partitionBy("doc_id", "row", "period").orderBy("start", "end")
    apart = F.coalesce(F.col("start") > F.max("end").over(group.rowsBetween(Window.unboundedPreceding, -1)), F.lit(False))
    whole = (parts.withColumn("apart", apart.cast("int")).withColumn("stretch", F.sum("apart").over(group))
             .groupBy("doc_id", "row", "period", "stretch").agg(
                 F.min("start").alias("start"), (F.max("end") - F.min("start") + F.col("period")).alias("length")))
    whole = whole.filter((F.col("length") >= min_words) & (F.col("length") >= min_repeats * F.col("period")))
    return whole.groupBy("doc_id", "row").agg(F.sort_array(F.collect_list(F.struct(
        *(F.col(c).cast("long").alias(c) for c in ("start", "length", "period"))))).alias("runs"))


def find_runs(docs: DataFrame, min_words: int, min_repeats: int) -> DataFrame:
    """``doc_id``, ``row`` and ``runs`` of the documents that have any, from their ``doc_id``, ``row`` and ``text``."""
    tiles = docs.select("doc_id", "row", "text").mapInArrow(cut_tiles, TILE)
    # one text may have most of the tiles, so they are dealt out anew
    parts = tiles.repartition("doc_id", "row", "size", "block").mapInArrow(solve_tiles, PART)
    return stitch(parts, min_words, min_repeats)


def collapse_runs(docs: DataFrame, min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS) -> DataFrame:
    """``docs`` with ``runs``, ``n_words``, ``n_removed`` and ``kept``, the words that stay joined by single spaces.

    Words end at ASCII white space. A run is a stretch of words in which each
    equals the one ``period`` words before it, as long as it can be; ``period``
    is the smallest for which that holds. Runs have at least ``min_words`` words
    and ``min_repeats`` periods, and neither may be lower than the default. They
    are structs of first word (from 0), ``length`` and ``period``, ordered so.
    Of each run only the first period stays. Null, empty and short texts have no
    runs; repeated rows and rows without a doc_id are treated like others.
    Columns of ``docs`` with one of the four names are replaced.
    """
    if min_words < MIN_WORDS or min_repeats < MIN_REPEATS:
        raise ValueError(f"runs have at least {MIN_WORDS} words and {MIN_REPEATS} periods")
    docs = docs.drop("runs", "n_words", "n_removed", "kept").select(
        F.struct("*").alias("doc"), "doc_id", F.xxhash64("text").alias("row"), "text")
    found = find_runs(docs, min_words, min_repeats).select(
        F.col("doc_id").alias("id"), F.col("row").alias("key"), "runs")
    joined = docs.join(found, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("row") == F.col("key")), "left")
    repeats = F.transform("runs", lambda r: F.struct(
        (r.start + r.period).alias("start"), (r.start + r.length).alias("end")))
    return joined.select("doc", F.coalesce("runs", F.array()).alias("runs"), without_spans("text", repeats).alias("cut")).select(
        "doc.*", "runs", "cut.*")


def summarise_runs(collapsed: DataFrame) -> DataFrame:
    """Number of runs of each document, the one with the most repeats, and digests of all runs and of the words kept."""

    def more(a: Column, b: Column) -> Column:
        """The run with the greater length / period; runs come by start, so the first stays at a tie."""
        return F.when(b.length * a.period > a.length * b.period, b).otherwise(a)

    best = F.reduce("runs", F.get("runs", F.lit(0)), more)
    lines = F.transform("runs", lambda r: F.concat_ws(",", *(r[c].cast("string") for c in ("start", "length", "period"))))
    return collapsed.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), best.alias("best"),
        F.sha2(F.array_join(F.transform(lines, lambda x: F.concat(x, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("kept", 256).alias("collapsed_sha256"),
    ).select("doc_id", "n_runs", "best.*", F.floor(1000 * F.col("best.length") / F.col("best.period")).alias("exponent_milli"),
             "runs_sha256", "collapsed_sha256")
