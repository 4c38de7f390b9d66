"""Packing documents into training sequences of a fixed length.

Documents are dealt at random into groups, and each group is packed on its own
by first-fit decreasing: pieces in order of falling length, each into the first
sequence that still has room. A tournament tree over the free room of all
sequences finds that sequence in logarithmic time.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import run_dir
from .pieces import sums, vocabulary
from .words import byte_slices

PIECE = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


class FreeRoom:
    """Tournament tree: each node holds the most free room among the sequences below it."""

    def __init__(self, sequences: int, room: int):
        self.leaves = 1 << max(0, sequences - 1).bit_length()
        self.most = [room] * (2 * self.leaves)

    def take(self, length: int) -> tuple[int, int]:
        """Put ``length`` tokens into the first sequence with room for them: its number and the offset there."""
        most, node = self.most, 1
        while node < self.leaves:
            node *= 2
            if most[node] < length:
                node += 1
        room = most[node]
        most[node] = room - length
        leaf = node - self.leaves
        while node > 1:
            node //= 2
            most[node] = max(most[2 * node], most[2 * node + 1])
        return leaf, room


def first_fit_decreasing(lengths: list[int], capacity: int) -> list[tuple[int, int]]:
    """(sequence, offset) of each piece; ``lengths`` must fall and none exceed ``capacity``."""
    tree = FreeRoom(len(lengths), capacity)
    return [(leaf, capacity - room) for leaf, room in map(tree.take, lengths)]


def token_pieces_of(docs: DataFrame, tokenizer: str, end_id: int, capacity: int) -> DataFrame:
    """The pieces of at most ``capacity`` tokens that each document is cut into, with a checksum of their ids."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = vocabulary(tokenizer)
        for batch in batches:
            at = 0
            for texts in byte_slices(batch["text"]):
                doc_ids = batch["doc_id"].slice(at, len(texts))
                at += len(texts)
                numbers, first = words.look_up(texts)
                sizes = sums(words.pieces.lengths(numbers), first)
                ids = words.pieces.tokens(numbers).astype("<u4")
                ends = np.cumsum(sizes)
                rows = []
                for k, (end, size) in enumerate(zip(ends.tolist(), sizes.tolist())):
                    own = np.append(ids[end - size:end], np.uint32(end_id)).astype("<u4")
                    rows += [(k, s, min(capacity, size + 1 - s), zlib.crc32(own[s:s + capacity]), size + 1)
                             for s in range(0, size + 1, capacity)]
                table = np.array(rows, np.int64).reshape(-1, 5).T
                yield pa.RecordBatch.from_arrays(
                    [doc_ids.take(pa.array(table[0])), *map(pa.array, table[1:])],
                    ["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    return docs.select("doc_id", "text").mapInArrow(cut, PIECE)


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 2, capacity: int = 4096,
                   group_pieces: int = 20_000) -> DataFrame:
    """Where each piece of each document lies in the packed sequences.

    A document is the ids of its whole text and ``end_id``; a null or empty
    text is ``end_id`` alone. Documents longer than ``capacity`` tokens are cut
    into full sequences and a rest. Each row of ``docs`` is packed, repeated
    rows too. Returns ``doc_id``, ``start`` (ids of the document before the
    piece), ``length``, ``ids_crc32`` of the piece's little-endian unsigned
    32-bit ids, ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence.
    Other columns of ``docs`` are left out. The tokenizer file must lie at the
    same path on every machine.
    """
    spark = docs.sparkSession
    path = run_dir(spark, "packing-pieces")
    token_pieces_of(docs, tokenizer, end_id, capacity).write.parquet(path)
    pieces = spark.read.schema(PIECE).parquet(path)
    groups = pieces.count() // group_pieces + 1

    def pack(table: pa.Table) -> pa.Table:
        order = ["length", "descending"], ["doc_id", "ascending"], ["start", "ascending"], ["ids_crc32", "ascending"]
        table = table.sort_by(list(map(tuple, order)))
        placed = np.array(first_fit_decreasing(table["length"].to_pylist(), capacity), np.int64).reshape(-1, 2)
        group = table["part"][0].as_py()
        return (table.drop_columns("part").append_column("sequence_id", pa.array((group << 32) + placed[:, 0]))
                .append_column("offset", pa.array(placed[:, 1])))

    return (pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "ids_crc32"), F.lit(groups)))
            .groupBy("part").applyInArrow(pack, PIECE + ", sequence_id long, offset long"))
