"""Finding passages of test sets in a training corpus with a positional inverted index.

The corpus is indexed in shards: for each shard and word the table holds the
positions of that word. A phrase is found by taking the lists of its words,
rarest first, moving each back by the word's place in the phrase and
intersecting them; what is left is where the phrase begins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, LongType

from ..session import run_dir
from .words import ALPHANUMERIC, byte_slices, split_words, word_hashes

INDEX = "shard long, term long, positions array<int>, doc_ids array<long>"
MATCH = "shard long, doc int, item_ids array<string>, near_ids array<string>, spans array<struct<start:int,end:int>>"
#: Texts of a shard in bytes; positions are 32-bit and a shard is searched by one task.
SHARD_BYTES = 8 << 20
#: Test items searched together; a block is all that a task holds of the test set.
BLOCK_ITEMS = 5_000


def build_index(docs: DataFrame) -> DataFrame:
    """Index the words of ``doc_id``, ``text`` and return the stored table.

    Words are runs of letters, digits and characters beyond ASCII, with A-Z
    lower-cased; a term is a word's 64-bit hash. A row without a term lists the
    documents of its shard and their first positions, and the end. Between
    two documents one position stays free, so no phrase runs across.
    """

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId() << 32
        for batch in batches:
            at = 0
            for texts in byte_slices(batch["text"], SHARD_BYTES):
                doc_ids = batch["doc_id"].slice(at, len(texts))
                at += len(texts)
                words = split_words(texts, ALPHANUMERIC, lower=True)
                terms = word_hashes(words).view(np.int64)
                places = np.arange(len(terms)) + np.repeat(np.arange(len(texts)), words.counts())
                order = np.argsort(terms, kind="stable")
                terms = terms[order]
                begins = np.flatnonzero(np.concatenate([[True], terms[1:] != terms[:-1]])) if len(terms) else []
                ends = np.concatenate([begins, [len(terms)]]).astype(np.int32)
                first = words.first + np.arange(len(texts) + 1)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([shard]), pa.array([None], pa.int64()), pa.array([first], pa.list_(pa.int32())),
                     pa.array([doc_ids.to_pylist()], pa.list_(pa.int64()))], ["shard", "term", "positions", "doc_ids"])
                for a in range(0, len(ends) - 1, 50_000):
                    part = ends[a:a + 50_001]
                    lists = pa.ListArray.from_arrays(pa.array(part - part[0]), pa.array(
                        places[order[part[0]:part[-1]]].astype(np.int32)))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(lists), shard)), pa.array(terms[part[:-1]]), lists,
                         pa.nulls(len(lists), pa.list_(pa.int64()))], ["shard", "term", "positions", "doc_ids"])
                shard += 1

    spark = docs.sparkSession
    path = run_dir(spark, "word-index")
    docs.select("doc_id", "text").mapInArrow(index, INDEX).write.parquet(path)
    return spark.read.schema(INDEX).parquet(path)


@arrow_udf(ArrayType(LongType()))
def terms_of(texts: pa.Array) -> pa.Array:
    """The words of each text as terms of the index."""
    words = split_words(texts, ALPHANUMERIC, lower=True)
    return pa.ListArray.from_arrays(pa.array(words.first.astype(np.int32)), pa.array(word_hashes(words).view(np.int64)))


def phrase_starts(lists: list[np.ndarray]) -> np.ndarray:
    """Where the words with these position lists follow one another, in the order given."""
    order = sorted(range(len(lists)), key=lambda k: len(lists[k]))
    found = lists[order[0]] - order[0]
    for k in order[1:]:
        if not len(found):
            break
        own = lists[k]
        at = np.searchsorted(own, found + k)
        found = found[own[np.minimum(at, len(own) - 1)] == found + k]
    return found


def near_starts(lists: list[np.ndarray], reach: int, first: np.ndarray) -> np.ndarray:
    """Positions of the rarest word that have all the others within ``reach`` words in the same document."""
    lists = sorted(lists, key=len)
    found = lists[0]
    for own in lists[1:]:
        if not len(found):
            break
        doc = np.searchsorted(first, found, "right") - 1
        low = np.maximum(found - reach, first[doc])
        at = own[np.minimum(np.searchsorted(own, low), len(own) - 1)]
        found = found[(at >= low) & (at <= found + reach) & (at < first[doc + 1])]
    return found


def search_shard(words: dict[int, np.ndarray], items: list[tuple[str, list[int]]], first: np.ndarray, window: int,
                 reach: int) -> Iterator[tuple[int, list[str], list[str], list[dict]]]:
    """For each document of a shard with a match: its number, the items found as they are and nearby, the spans."""
    exact: dict[int, dict[str, None]] = {}
    near: dict[int, dict[str, None]] = {}
    marks = np.zeros(int(first[-1]) + 1, np.int32)  # +1 where a span begins and -1 where it ends
    for item_id, terms in items:
        size = min(window, len(terms))
        known = np.array([t in words for t in terms])
        whole = np.convolve(known, np.ones(size, int), "valid") == size
        for at in np.flatnonzero(whole).tolist():
            lists = [words[t] for t in terms[at:at + size]]
            found = phrase_starts(lists)
            if len(found):
                marks[found] += 1
                np.subtract.at(marks, found + size, 1)
                for doc in np.unique(np.searchsorted(first, found, "right") - 1).tolist():
                    exact.setdefault(doc, {})[item_id] = None
            if reach:
                for doc in np.unique(np.searchsorted(first, near_starts(lists, reach, first), "right") - 1).tolist():
                    near.setdefault(doc, {})[item_id] = None
    covered = np.concatenate([[0], (np.cumsum(marks) > 0).view(np.int8), [0]])
    edges = np.flatnonzero(np.diff(covered)).reshape(-1, 2)
    owner = np.searchsorted(first, edges[:, 0], "right") - 1
    spans: dict[int, list[dict]] = {}
    for doc, (start, end) in zip(owner.tolist(), edges.tolist()):
        spans.setdefault(doc, []).append({"start": start - int(first[doc]), "end": end - int(first[doc])})
    for doc in sorted({*exact, *near}):
        ids = exact.get(doc, {})
        yield doc, list(ids), [x for x in near.get(doc, {}) if x not in ids], spans.get(doc, [])


def find_passages(index: DataFrame, items: DataFrame, window: int = 10, reach: int = 0) -> DataFrame:
    """Documents of the index that hold a window of an item's words.

    ``items`` has ``item_id`` and ``text``. A window is ``window`` consecutive
    words, or all words of a shorter item; an item without words, without an
    id or null is not searched for. Returns ``shard`` and ``doc`` (its
    number in the shard), ``item_ids`` found as they are, ``near_ids`` of items
    with a window whose words all lie within ``reach`` words of its rarest
    one (none if ``reach`` is 0), and the ``spans`` of words in exact matches.
    Large test sets are searched in blocks, which give a row each.
    """
    spark = items.sparkSession
    path = run_dir(spark, "test-items")
    words = items.select(F.col("item_id").cast("string").alias("item_id"), terms_of("text").alias("terms")).filter(
        "item_id is not null and size(terms) > 0")
    words.write.parquet(path)
    words = spark.read.schema("item_id string, terms array<long>").parquet(path)
    blocks = words.count() // BLOCK_ITEMS + 1
    words = words.withColumn("block", F.pmod(F.xxhash64("item_id", "terms"), F.lit(blocks)))
    terms = words.select("block", F.explode("terms").alias("term")).distinct()
    postings = index.filter("term is not null").select("shard", "term", "positions").join(terms, "term")
    searched = (index.filter("term is not null").select("shard", "term").join(terms, "term")
                .select("shard", "block").distinct())
    asked = (searched.join(words.groupBy("block").agg(F.collect_list(F.struct("item_id", "terms")).alias("items")), "block")
             .join(index.filter("term is null").select("shard", F.col("positions").alias("first")), "shard")
             .select(F.col("shard").alias("of_shard"), F.col("block").alias("of_block"), "items", "first"))

    def search(lists: pa.Table, asked: pa.Table) -> pa.Table:
        rows = []
        if len(lists) and len(asked):
            own = lists["positions"].combine_chunks()
            values, ends = own.flatten().to_numpy(), np.concatenate([[0], np.cumsum(own.value_lengths().to_numpy())])
            words = {t: values[a:b] for t, a, b in zip(lists["term"].to_pylist(), ends[:-1], ends[1:])}
            ask = asked.to_pylist()[0]
            rows = [(ask["of_shard"], *found) for found in search_shard(
                words, [(x["item_id"], x["terms"]) for x in ask["items"]], np.array(ask["first"]), window, reach)]
        span = pa.struct([("start", pa.int32()), ("end", pa.int32())])
        kinds = pa.int64(), pa.int32(), pa.list_(pa.string()), pa.list_(pa.string()), pa.list_(span)
        return pa.table([pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds)],
                        ["shard", "doc", "item_ids", "near_ids", "spans"])

    return (postings.groupBy("shard", "block").cogroup(asked.groupBy("of_shard", "of_block"))
            .applyInArrow(search, MATCH))


def mark_contaminated(docs: DataFrame, items: DataFrame, window: int = 10, reach: int = 0) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_hit`` and ``item_ids`` of each row of ``docs``.

    ``n_hit`` counts the words inside exact matches of any item's window, each
    once; ``item_ids`` are those items' distinct ids in string order. With a
    ``reach``, ``near_ids`` lists the other items found nearby. A null
    text has no words. Other columns of ``docs`` are left out; repeated rows
    and rows without a doc_id are documents of their own.
    """
    index = build_index(docs)
    found = find_passages(index, items, window, reach)
    ids = lambda c: F.array_sort(F.array_distinct(F.flatten(F.collect_list(c))))
    whole = F.aggregate(
        F.array_sort(F.flatten(F.collect_list("spans"))),
        F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda a, s: F.struct((a["n"] + F.greatest(F.lit(0), s["end"] - F.greatest(s["start"], a["end"]))).alias("n"),
                              F.greatest(a["end"], s["end"]).alias("end")), lambda a: a["n"])
    hits = found.groupBy("shard", "doc").agg(
        whole.alias("n_hit"), ids("item_ids").alias("item_ids"),
        *([F.array_except(ids("near_ids"), ids("item_ids")).alias("near_ids")] if reach else []))
    rows = index.filter("term is null").select("shard", "positions", F.posexplode("doc_ids").alias("doc", "doc_id"))
    n_words = F.element_at("positions", F.col("doc") + 2) - F.element_at("positions", F.col("doc") + 1) - 1
    return rows.select("shard", "doc", "doc_id", n_words.cast("long").alias("n_words")).join(
        hits, ["shard", "doc"], "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        *[F.coalesce(c, F.array().cast("array<string>")).alias(c) for c in ("item_ids", "near_ids")[:2 if reach else 1]])
