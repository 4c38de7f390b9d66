"""Quality rules on how well a public tokenizer's vocabulary fits a text.

Ordinary prose of a language takes a steady number of characters for each
token, hardly ever falls back to single bytes and spreads over many tokens.
Texts far off what is usual in their language are rejected.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from ..session import cut_lineage
from .pieces import PieceEncoder, sums, vocabulary
from .words import in_slices, split_words, utf8

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
MEASURES = ["chars_per_token", "byte_share", "token_entropy"]
#: Measures are counted in steps of this size to find what is usual.
STEPS = [0.01, 0.001, 0.001]
USUAL = "lang string, n_texts long, " + ", ".join(f"low_{m} double, high_{m} double" for m in MEASURES)


@lru_cache(maxsize=1)
def word_encoder(path: str) -> tuple[PieceEncoder, np.ndarray]:
    """Encodes single words with a sentencepiece model; also tells which ids stand for single bytes."""
    words = vocabulary(path)
    bytes_ = np.array([words.model.is_byte(i) for i in range(words.model.get_piece_size())])
    return PieceEncoder(words.pieces.encode), bytes_


def repeated_words(codes: np.ndarray, distinct: int) -> int:
    """Words in three-word windows that occur twice or more; ``codes`` number the words below ``distinct``."""
    if len(codes) < 4:
        return 0
    windows = codes[:-2] * distinct + codes[1:-1]
    if distinct >= 1 << 21:  # three numbers would not fit into 64 bits
        windows = np.unique(windows, return_inverse=True)[1]
    _, of, counts = np.unique(windows * distinct + codes[2:], return_inverse=True, return_counts=True)
    again = np.concatenate([counts[of] > 1, [False, False]])
    return int((again | np.roll(again, 1) | np.roll(again, 2)).sum())


def duplicate_lines(text: str | None) -> int:
    """Lines with a word that are equal to an earlier line."""
    lines = [x for x in (text or "").split("\n") if x.strip(" \t\n\x0b\x0c\r")]
    return len(lines) - len(set(lines))


def entropy(ids: np.ndarray) -> float:
    """Entropy of the tokens as a share of the most that their number allows."""
    if len(ids) < 2:
        return 1.0
    shares = np.unique(ids, return_counts=True)[1] / len(ids)
    return float(-(shares * np.log2(shares)).sum() / np.log2(len(ids)))


def text_measures(text: Column | str, tokenizer: str) -> Column:
    """Struct of word, line and symbol counts and the tokenizer measures of each whole text.

    Words end at ASCII white space; a null text has none. Without a word the
    measures are null.
    """

    def measure(texts: pa.Array) -> pa.Array:
        encoder, is_byte = word_encoder(tokenizer)
        data, offsets = utf8(texts)
        words = split_words(texts)
        coded = words.array().dictionary_encode()
        codes = coded.indices.to_numpy().astype(np.int64)
        n_words = words.counts()
        chars = sums((words.bytes & 0xC0) != 0x80, words.offsets[words.first])
        numbers = encoder.look_up(coded)
        sizes = encoder.lengths(numbers)
        ids = encoder.tokens(numbers)
        n_tokens = sums(sizes, words.first)
        ends = np.concatenate([[0], np.cumsum(n_tokens)])
        some = np.maximum(n_tokens, 1)
        spans = list(zip(words.first[:-1].tolist(), words.first[1:].tolist()))
        empty = n_words == 0
        columns = [
            pa.array(n_words), pa.array(chars), pa.array(sums(SYMBOLS[data], offsets)),
            pa.array(map(duplicate_lines, texts.to_pylist()), pa.int64()),
            pa.array([repeated_words(codes[a:b], len(coded.dictionary)) for a, b in spans], pa.int64()),
            pa.array(chars / some, mask=empty), pa.array(sums(is_byte[ids], ends) / some, mask=empty),
            pa.array(np.array([entropy(ids[a:b]) for a, b in zip(ends[:-1], ends[1:])], float), mask=empty)]
        return pa.StructArray.from_arrays([pc.cast(c, pa.int64() if k < 5 else pa.float64())
                                           for k, c in enumerate(columns)], COUNTS + MEASURES)

    kinds = [f"{c} long" for c in COUNTS] + [f"{c} double" for c in MEASURES]
    return arrow_udf(in_slices(measure), ", ".join(kinds))(text)


def shortest_half(values: np.ndarray, weights: np.ndarray) -> tuple[float, float]:
    """The closest two of the ascending ``values`` with more than half of the weight from one to the other."""
    ends = np.cumsum(weights)
    last = np.searchsorted(ends, ends - weights + ends[-1] // 2, "right")
    first = np.flatnonzero(last < len(values))
    best = first[np.argmin(values[last[first]] - values[first])]
    return float(values[best]), float(values[last[best]])


def usual_measures(measured: DataFrame) -> DataFrame:
    """For each language its number of distinct texts and the shortest range of each measure that holds half of them.

    Unlike quartiles, such a range stays with the ordinary texts when up to
    half are junk of one kind. A source weighs as much as the square root of
    its number of texts, so that neither one large source nor stray texts of
    many small ones decide.
    """
    texts = measured.groupBy("lang", "text_hash").agg(F.min("source").alias("source"), *[F.max(m).alias(m) for m in MEASURES])
    steps = F.array(*[F.struct(F.lit(k).alias("measure"), F.round(F.col(m) / STEPS[k]).cast("long").alias("step"))
                      for k, m in enumerate(MEASURES)])
    counts = texts.select("lang", "source", F.inline(steps)).groupBy("lang", "source", "measure", "step").count()
    of_source = F.sum("count").over(Window.partitionBy("lang", "source", "measure"))
    weights = counts.withColumn("weight", F.col("count") * F.round(1e9 / F.sqrt(of_source)).cast("long")).groupBy(
        "lang", "measure", "step").agg(F.sum("count").alias("count"), F.sum("weight").alias("weight"))

    def usual(steps: pa.Table) -> pa.Table:
        row = {"lang": steps["lang"][0].as_py()}
        for k, m in enumerate(MEASURES):
            own = steps.filter(pc.equal(steps["measure"], k)).sort_by("step")
            low, high = shortest_half(own["step"].to_numpy(), own["weight"].to_numpy())
            row |= {"n_texts": pc.sum(own["count"]).as_py(), f"low_{m}": low * STEPS[k], f"high_{m}": high * STEPS[k]}
        return pa.Table.from_pylist([row], pa.schema(
            [("lang", pa.string()), ("n_texts", pa.int64())] + [(f"{e}_{m}", pa.float64()) for m in MEASURES for e in ("low", "high")]))

    return weights.groupBy("lang").applyInArrow(usual, USUAL)


def judge_quality(docs: DataFrame, tokenizer: str, min_words: int = 50, width: float = 4.0,
                  floor: float = 0.1) -> DataFrame:
    """Counts, tokenizer measures and verdict of each row of ``docs`` by ``doc_id``.

    ``base_failed``: fewer than ``min_words`` words, or over half of them in
    repeated three-word windows. The distinct texts of the others set the bands
    of their language (column ``lang``; null is a language of its own), with
    regard to their ``source`` if there is such a column: the range of
    :func:`usual_measures` and ``width`` times its length on either side, that
    length taken as at least ``floor`` of the range's middle or, for shares,
    ``floor`` itself over ``width``. Few texts tell little of what is usual, so
    for n of them the sides are 1 + 5 / (n - 1) times as wide. ``kept`` is false
    outside any of the three bands. Repeated rows stay repeated; other columns
    are left out.
    """
    source = F.col("source").cast("string") if "source" in docs.columns else F.lit(None).cast("string")
    measured = cut_lineage(docs.select("doc_id", "lang", source.alias("source"), F.xxhash64("text").alias("text_hash"),
                                       text_measures("text", tokenizer).alias("m"))
                           .select("doc_id", "lang", "source", "text_hash", "m.*").withColumn("base_failed", F.expr(
                               f"n_words < {min_words} or 100 * n_repeat_words > 50 * n_words")))
    usual = usual_measures(measured.filter("not base_failed"))
    few = 1 + 5 / F.greatest(F.col("n_texts") - 1, F.lit(1))
    within = F.lit(True)
    for m in MEASURES:
        low, high = F.col(f"low_{m}"), F.col(f"high_{m}")
        least = floor * (low + high) / 2 / width if m == "chars_per_token" else F.lit(floor / width)
        reach = few * width * F.greatest(high - low, least)
        within = within & F.col(m).between(low - reach, high + reach)
    return measured.join(F.broadcast(usual), measured["lang"].eqNullSafe(usual["lang"]), "left").select(
        "doc_id", *COUNTS, "base_failed", (~F.col("base_failed") & F.coalesce(within, F.lit(False))).alias("kept"),
        *MEASURES)
