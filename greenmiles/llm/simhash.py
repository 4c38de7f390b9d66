"""Near duplicates by SimHash fingerprints.

Fingerprints are linked when few of their bits differ. Such pairs are found by
the generalised pigeonhole principle: the bits are grouped into parts, each part
gets a threshold of its own, and if the thresholds add up to the largest
distance less the number of parts plus one, any pair to be found is within the
threshold of at least one part. Groups and thresholds are chosen by the number
of candidates that they are expected to give.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from .components import connected_components
from .words import in_slices, split_words

BITS = 64
SEED = 42
#: Cost of sending a fingerprint to a bucket, in comparisons of two fingerprints.
PROBE_COST = 100.0


def fingerprints(texts: pa.Array, shingle: int) -> pa.Array:
    words = split_words(texts, lower=True)
    counts = words.counts()
    shingles = np.where(counts >= shingle, counts - shingle + 1, np.minimum(counts, 1))
    total = int(shingles.sum())
    begins = np.cumsum(shingles) - shingles
    first = np.repeat(words.first[:-1] - begins, shingles) + np.arange(total)
    last = first + np.repeat(np.minimum(counts, shingle), shingles) - 1
    sizes = np.diff(words.offsets)
    numbers = np.arange(len(sizes))
    joined = np.full(len(words.bytes) + len(sizes), 0x20, np.uint8)  # each word and a space
    joined[np.arange(len(words.bytes)) + np.repeat(numbers, sizes)] = words.bytes
    view, digest = memoryview(joined), xxhash.xxh64_intdigest
    starts, ends = words.offsets[first] + first, words.offsets[last + 1] + last
    hashes = np.fromiter((digest(view[a:b], SEED) for a, b in zip(starts.tolist(), ends.tolist())), np.uint64, total)
    bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    filled = np.flatnonzero(shingles)
    majority = np.zeros((len(texts), BITS), np.uint8)
    if len(filled):
        ones = np.add.reduceat(bits, begins[filled], axis=0, dtype=np.int32)
        majority[filled] = 2 * ones > shingles[filled, None]
    return pa.array(np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel(), pa.int64())


def simhash(text: Column | str, shingle: int = 3) -> Column:
    """64-bit fingerprint of the lower-cased word shingles of a text.

    Words end at ASCII white space. A bit is set if it is set in over half of
    the shingles' XXH64 hashes, repeated shingles included. A text with fewer
    words than a shingle has one shingle of all its words; without any word,
    or null, its fingerprint is zero.
    """
    return arrow_udf(in_slices(lambda texts: fingerprints(texts, shingle), 2 << 20), "long")(text)


def bit_counts(prints: DataFrame) -> tuple[int, np.ndarray]:
    """The number of fingerprints, and how many have both of any two bits set."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((BITS, BITS))
        for batch in batches:
            values = batch["fingerprint"].to_numpy().astype("<i8").view(np.uint8).reshape(-1, 8)
            bits = np.unpackbits(values, axis=1, bitorder="little").astype(np.float32)
            total += bits.T @ bits
        yield pa.RecordBatch.from_arrays([pa.array([total.astype(np.int64).ravel()])], ["both"])

    rows = prints.select("fingerprint").mapInArrow(count, "both array<long>")
    both = np.zeros(BITS * BITS)
    for at, n in rows.select(F.posexplode("both").alias("at", "n")).groupBy("at").agg(F.sum("n")).collect():
        both[at] = n
    return prints.count(), both.reshape(BITS, BITS)


def correlated_parts(shares: np.ndarray, both: np.ndarray, parts: int) -> list[list[int]]:
    """The bits in ``parts`` groups of even size, each grown from the bits that agree most with those in it."""
    spread = np.sqrt(np.maximum(shares * (1 - shares), 1e-9))
    alike = np.abs((both - np.outer(shares, shares)) / np.outer(spread, spread))
    free, groups = set(range(BITS)), []
    for k in range(parts):
        group = [max(sorted(free), key=lambda b: alike[b, sorted(free)].sum())]
        free.remove(group[0])
        while len(group) < (BITS * (k + 1)) // parts - (BITS * k) // parts:
            group.append(max(sorted(free), key=lambda b: alike[b, group].sum()))
            free.remove(group[-1])
        groups.append(sorted(group))
    return groups


def within(differ: np.ndarray, most: int) -> np.ndarray:
    """Chance that at most 0, 1, ... ``most`` of independent bits differ."""
    chances = np.zeros(most + 1)
    chances[0] = 1
    for p in differ:
        chances[1:] = chances[1:] * (1 - p) + chances[:-1] * p
        chances[0] *= 1 - p
    return np.cumsum(chances)


def choose_thresholds(n: int, shares: np.ndarray, both: np.ndarray, most: int) -> list[tuple[list[int], int]]:
    """(bits, threshold) of each part to probe, for the least expected work over ``n`` fingerprints.

    For each number of parts, dynamic programming shares out the thresholds.
    A part may get -1: it is not probed.
    """
    best: tuple[float, list] = (float("inf"), [])
    for parts in range(1, most + 2):
        groups = correlated_parts(shares, both, parts)
        # cheapest[s]: cost and thresholds of the groups so far whose thresholds plus one add up to s
        cheapest: dict[int, tuple[float, list]] = {0: (0.0, [])}
        for bits in groups:
            near = within(2 * shares[bits] * (1 - shares[bits]), most)
            reached: dict[int, tuple[float, list]] = {}
            for spent, (cost, chosen) in cheapest.items():
                for t in range(-1, most - spent + 1):
                    work = 0.0 if t < 0 else n * comb(len(bits), t) * PROBE_COST + n * n / 2 * near[t]
                    if spent + t + 1 not in reached or cost + work < reached[spent + t + 1][0]:
                        reached[spent + t + 1] = (cost + work, [*chosen, (bits, t)])
            cheapest = reached
        best = min(best, cheapest[most + 1], key=lambda x: x[0])
    return [(bits, t) for bits, t in best[1] if t >= 0]


def signed(bits: list[int]) -> int:
    value = sum(1 << b for b in bits)
    return value - (1 << BITS) if value >> (BITS - 1) else value


def spanning_links(values: np.ndarray, most: int) -> list[tuple[int, int]]:
    """Pairs within ``most`` bits that connect whatever such pairs connect; fewer pairs than values.

    Each value is compared with those not reached yet, so a dense group is
    soon used up.
    """
    links, left = [], values
    while len(left) > 1:
        front, left = [left[0]], left[1:]
        while front and len(left):
            value = front.pop()
            near = np.bitwise_count((left ^ value).view(np.uint64)) <= most  # of signed numbers it counts the absolute value's
            if near.any():
                found = left[near]
                links += [(int(value), int(x)) for x in found]
                front.extend(found)
                left = left[~near]
    return links


def near_links(prints: DataFrame, most: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints within ``most`` bits of each other.

    Fingerprints meet in a bucket if they agree in a part but for as many
    masked bits as its threshold allows. A bucket is compared by one task and
    takes eight bytes for each distinct fingerprint.
    """
    n, both = bit_counts(prints)
    n = max(n, 1)  # without any fingerprint, all choices would cost the same
    both = both / n
    masks = [signed([b for b in bits if b not in out])
             for bits, t in choose_thresholds(n, both.diagonal(), both, most) for out in combinations(bits, t)]
    keys = F.array(*[F.struct(F.lit(k).alias("probe"), F.col("fingerprint").bitwiseAND(F.lit(mask)).alias("bits"))
                     for k, mask in enumerate(masks)])

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []  # of the bucket that may go on in the next batch
        last = None

        def linked(buckets: list[np.ndarray]) -> pa.RecordBatch:
            links = [x for values in buckets if len(values) > 1 for x in spanning_links(values, most)]
            table = np.array(links, np.int64).reshape(-1, 2)
            return pa.RecordBatch.from_arrays([pa.array(table[:, 0]), pa.array(table[:, 1])], ["a", "b"])

        for batch in batches:
            if not len(batch):
                continue
            probe, bits, values = (batch[c].to_numpy() for c in ("probe", "bits", "fingerprint"))
            cuts = np.flatnonzero((probe[1:] != probe[:-1]) | (bits[1:] != bits[:-1])) + 1
            buckets = np.split(values, cuts)
            if last == (probe[0], bits[0]):
                held.append(buckets[0])
                buckets = buckets[1:]
            if buckets:
                yield linked([np.concatenate(held)] if held else [])
                yield linked(buckets[:-1])
                held = [buckets[-1]]
            last = (probe[-1], bits[-1])
        if held:
            yield linked([np.concatenate(held)])

    return (prints.select("fingerprint", F.explode(keys).alias("key"))
            .select("key.probe", "key.bits", "fingerprint")
            .repartition("probe", "bits").sortWithinPartitions("probe", "bits")
            .mapInArrow(link, "a long, b long"))


def near_duplicates(docs: DataFrame, shingle: int = 3, most: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` of each row of ``docs``.

    Documents whose fingerprints differ in at most ``most`` bits are linked;
    ``component_id`` is the smallest doc_id that can be reached over links,
    null only if no linked document has an id. Equal fingerprints are
    linked once, so a group of copies costs as much as one document. Other
    columns are left out; repeated rows stay repeated.
    """
    from ..session import cut_lineage

    marked = cut_lineage(docs.select("doc_id", simhash("text", shingle).alias("fingerprint")))
    prints = cut_lineage(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("least")))
    groups = connected_components(near_links(prints, most))
    groups = prints.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "least", F.coalesce("component", "fingerprint").alias("component"))
    least = groups.groupBy("component").agg(F.min("least").alias("component_id"))
    of = groups.join(least, "component").select("fingerprint", "component_id")
    return marked.join(of, "fingerprint").select("doc_id", "fingerprint", "component_id")
