"""Language identification by compression.

A text compresses best with a dictionary of its own language. For each language
a raw-content zstandard dictionary is made from labelled texts; the language
whose dictionary gives the smallest output wins, and a narrow win is no
decision.
"""

from __future__ import annotations

from functools import lru_cache

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from .words import in_slices

UNKNOWN = "und"

#: A-Z never reach the compressor, and other ASCII characters say nothing about the language.
LETTERS = bytes(c if c >= 0x80 or 0x61 <= c <= 0x7A else 0x20 for c in range(256))

#: Compressed apart, so that a long text can't serve as its own dictionary.
BLOCK_BYTES = 2048
#: Texts up to this length are measured in front of a tail from each language: zstandard stores very short input as it is.
SHORT_BYTES = 256
TAIL_BYTES = 200
#: Longer lines are cut for the dictionaries.
PIECE_CHARS = 1500


def letters(text: str) -> bytes:
    """The lower-case letters of ``text`` in UTF-8, with one space for whatever lies between them."""
    return b" ".join(text.lower().encode(errors="replace").translate(LETTERS).split())


def sample_languages(labelled: DataFrame, docs_per_language: int = 400,
                     dictionary_bytes: int = 65_536) -> list[tuple[str, int, bytes]]:
    """(language, labelled rows, dictionary content) from rows with ``doc_id``, ``text`` and ``lang``.

    The content comes from the distinct lines of at most ``docs_per_language``
    texts of each language, taken in the order of a hash of doc_id; long lines
    are cut into pieces, so that one text can't fill it. Row counts cover all
    rows. Rows without a language, text or doc_id teach nothing.
    """
    labelled = labelled.filter("lang is not null and text is not null")
    sizes = labelled.groupBy("lang").agg(F.count("*"), F.approx_count_distinct("doc_id")).collect()
    counts = {lang: rows for lang, rows, _ in sizes}
    # only ids with small hashes are ranked: about four times as many as needed, however many there are
    shares = labelled.sparkSession.createDataFrame(
        [(lang, 4 * docs_per_language / max(1, ids)) for lang, _, ids in sizes], "lang string, share double")
    few = (labelled.select("lang", "doc_id").join(F.broadcast(shares), "lang")
           .filter(F.xxhash64("doc_id") / 2.0 ** 64 + 0.5 <= F.col("share")).select("lang", "doc_id").distinct())
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = few.withColumn("n", F.row_number().over(order)).filter(F.col("n") <= docs_per_language)
    lines = (labelled.join(F.broadcast(chosen.drop("n")), ["lang", "doc_id"], "left_semi")
             .select("lang", F.explode(F.regexp_extract_all("text", F.lit(f"[^\n]{{1,{PIECE_CHARS}}}"), F.lit(0))).alias("line"))
             .distinct()
             .withColumn("before", F.sum(F.octet_length("line")).over(
                 Window.partitionBy("lang").orderBy(F.xxhash64("line"), "line")))
             .filter(F.col("before") <= 2 * (dictionary_bytes + TAIL_BYTES)))
    texts: dict[str, list[str]] = {}
    for row in lines.orderBy("lang", "before").collect():
        texts.setdefault(row["lang"], []).append(row["line"])
    return [(lang, counts[lang], b" ".join(map(letters, texts.get(lang, [])))[:dictionary_bytes + TAIL_BYTES])
            for lang in sorted(counts)]


class Languages:
    """Compressors for all languages, most frequent first: of equal sizes the first wins."""

    def __init__(self, languages: tuple[tuple[str, int, bytes], ...]):
        self.tails = [b" " + content[-TAIL_BYTES:] for _, _, content in languages]
        settings = zstandard.ZstdCompressionParameters.from_level(
            6, min_match=4, write_content_size=False, write_checksum=False, write_dict_id=False)
        self.compressors = []
        for name, _, content in sorted(languages, key=lambda x: (-x[1], x[0])):
            # the tail is held back unless the sample is too small for that; a dictionary has eight bytes at least
            own = content[:-TAIL_BYTES] if len(content) >= 4 * TAIL_BYTES else content
            content = zstandard.ZstdCompressionDict(own + b" " * 8,
                                                    dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            content.precompute_compress(compression_params=settings)
            compress = zstandard.ZstdCompressor(compression_params=settings, dict_data=content).compress
            self.compressors.append((name, compress, sum(len(compress(t)) for t in self.tails)))

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language and how much smaller its output is than the next one's, from 0 to 1."""
        content = letters(text or "")
        if not any(c.isalpha() for c in text or "") or not self.compressors:
            return UNKNOWN, 0.0
        if len(content) <= SHORT_BYTES:
            sizes = [max(1, sum(len(c(content + t)) for t in self.tails) - own) for _, c, own in self.compressors]
        else:
            blocks = [content[i:i + BLOCK_BYTES] for i in range(0, len(content), BLOCK_BYTES)]
            sizes = [sum(len(c(b)) for b in blocks) for _, c, _ in self.compressors]
        best = min(range(len(sizes)), key=sizes.__getitem__)
        others = sizes[:best] + sizes[best + 1:]
        return self.compressors[best][0], 1 - sizes[best] / min(others) if others else 1.0


@lru_cache(maxsize=1)
def compressors(languages: tuple[tuple[str, int, bytes], ...]) -> Languages:
    return Languages(languages)


def language(text: Column | str, languages: list[tuple[str, int, bytes]]) -> Column:
    """Struct of ``lang``, a language of :func:`sample_languages` or ``und``, and ``score``.

    The score is the relative margin to the second-best language. Texts that
    are null or have no letter are ``und`` with score 0. Texts of up to 256
    bytes are too short to compress alone; they count by what they add to a
    short sample of each language.
    """
    languages = tuple(languages)

    def predict(texts: pa.Array) -> pa.Array:
        found = [compressors(languages).predict(t) for t in texts.to_pylist()]
        return pa.StructArray.from_arrays(
            [pa.array([x for x, _ in found], pa.string()), pa.array([x for _, x in found], pa.float64())],
            ["lang", "score"])

    return arrow_udf(in_slices(predict), "lang string, score double")(text)


def identify_languages(docs: DataFrame, languages: list[tuple[str, int, bytes]],
                       min_margin: float = 0.005) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` and ``accepted``.

    A row is accepted unless its language is ``und`` or wins by less than
    ``min_margin``. Other columns stay, but for columns of these three names.
    """
    docs = docs.drop("lang_pred", "score", "accepted")
    found = docs.select(F.struct("*").alias("doc"), language("text", languages).alias("found"))
    return found.select("doc.*", F.col("found.lang").alias("lang_pred"), "found.score",
                        ((F.col("found.lang") != UNKNOWN) & (F.col("found.score") >= min_margin)).alias("accepted"))
