"""The corpus operators applied to the whole tables of a folder.

Each function takes the session and a folder with ``documents``, ``pages`` or
``benchmark`` as Parquet and returns one row for each document, page or piece.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import run_dir
from . import (decontamination, html_extraction, language_id, line_dedup, packing, quality, resampling, simhash,
               substring_dedup, token_counts, warc)

RECORD_ID = "urn:page:"


def table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def tokenizer(name: str) -> str:
    """A tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def predict_language(spark: SparkSession, base: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones; ``held_out`` marks the rest."""
    docs = table(spark, base, "documents").withColumn(
        "held_out", F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2)
    languages = language_id.sample_languages(docs.filter(~F.coalesce("held_out", F.lit(False))))
    return language_id.identify_languages(docs, languages).select(
        "doc_id", "held_out", "lang_pred", "score", "accepted")


def archive_pages(spark: SparkSession, base: str) -> DataFrame:
    """Every page written to WARC archives, equal pages once, and read back with its digest checked."""
    pages = warc.link_revisits(table(spark, base, "pages"))
    name = lambda c: F.concat(F.lit(RECORD_ID), F.col(c))
    archives = warc.write_archives(pages.select(name("page_id").alias("record_id"), "url", "html",
                                                name("first_id").alias("refers_to")), run_dir(spark, "warc"))
    number = lambda c: F.substring_index(c, ":", -1).cast("long")
    return warc.read_archives(spark, archives).select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        number("refers_to").alias("refers_to"), "digest_ok")


def drop_shared_lines(spark: SparkSession, base: str) -> DataFrame:
    """Lines of every document, how many of them go as boilerplate, and a digest of the text that stays."""
    kept = line_dedup.drop_repeated_lines(table(spark, base, "documents"))
    return kept.select("doc_id", F.size("lines").cast("long").alias("n_lines"), F.col("dropped").cast("long").alias("n_dropped"),
                       F.sha2("kept", 256).alias("kept_sha256"))


def find_benchmark_passages(spark: SparkSession, base: str) -> DataFrame:
    """Words of every document that lie in passages of the benchmark, and whose they are."""
    marked = decontamination.mark_contaminated(table(spark, base, "documents"), table(spark, base, "benchmark"))
    return marked.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                         F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
                         (F.col("n_hit") > 0).alias("contaminated"))


def pack_sequences(spark: SparkSession, base: str) -> DataFrame:
    """Every document packed into training sequences of 4,096 tokens."""
    return packing.pack_documents(table(spark, base, "documents"), tokenizer("word_bpe_49k.json"))


def extract_main_text(spark: SparkSession, base: str) -> DataFrame:
    """The article of every page."""
    return html_extraction.extract_articles(table(spark, base, "pages"))


def judge_documents(spark: SparkSession, base: str) -> DataFrame:
    """Quality counts of every document and the verdict of the tokenizer's measures."""
    return quality.judge_quality(table(spark, base, "documents"), tokenizer("piece_bpe_32k.model"))


def group_near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of near duplicates that it belongs to."""
    return simhash.near_duplicates(table(spark, base, "documents")).withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def count_document_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of 512."""
    return token_counts.count_tokens(table(spark, base, "documents"), tokenizer("byte_bpe_50k.json"))


def remove_shared_passages(spark: SparkSession, base: str) -> DataFrame:
    """Words of every document that go because an earlier document has the passage, and a digest of those that stay."""
    return substring_dedup.remove_repeated_passages(table(spark, base, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def draw_like_benchmark(spark: SparkSession, base: str) -> DataFrame:
    """Weight of every document by its likeness to the benchmark, and the rank of the tenth that is drawn."""
    return resampling.resample(table(spark, base, "documents"), table(spark, base, "benchmark"))
