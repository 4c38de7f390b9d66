"""Every operator on empty tables, and with extra columns named like its own working columns."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from greenmiles.llm import (chat_format, decontamination, html_extraction, language_id, line_dedup, packing, periodic_runs,
                            quality, resampling, simhash, substring_dedup, token_counts, warc)

DOCS = "doc_id long, text string, lang string, source string"
NAMES = """_row row _text _lost lost _language found doc cut spans runs of _part at id key lines batch size windows anchor region
    least bucket word words text_ position shard fingerprint_ piece pieces ids group counts measures turn segments""".split()


def tokenizer_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def operators(spark):
    items = spark.createDataFrame([(1, "a few words of a test")], "item_id long, text string")
    return {
        "language": lambda d: language_id.identify_languages(d, language_id.sample_languages(d)),
        "lines": line_dedup.drop_repeated_lines,
        "benchmark": lambda d: decontamination.mark_contaminated(d, items),
        "packing": lambda d: packing.pack_documents(d, tokenizer_file("word_bpe_49k.json")),
        "quality": lambda d: quality.judge_quality(d, tokenizer_file("piece_bpe_32k.model")),
        "near duplicates": simhash.near_duplicates,
        "tokens": lambda d: token_counts.count_tokens(d, tokenizer_file("byte_bpe_50k.json")),
        "passages": substring_dedup.remove_repeated_passages,
        "pages": lambda d: html_extraction.extract_articles(d.select(
            "*", F.col("doc_id").alias("page_id"), F.col("text").alias("html"), F.lit("http://a").alias("url"))
            .drop("doc_id", "text")),
        "archives": lambda d: warc.link_revisits(d.select("*", F.col("doc_id").alias("page_id"), F.col("text").alias("html"),
                                                                  F.lit("http://a").alias("url"))),
        "chats": lambda d: chat_format.format_conversations(d.select(
            "*", F.col("doc_id").alias("conv_id"), F.lit(0).alias("turn_"), F.lit("user").alias("role"))
            .drop("turn").withColumnRenamed("turn_", "turn")),
        "draws": lambda d: resampling.resample(d, items),
        "runs": periodic_runs.collapse_runs,
    }


@pytest.mark.parametrize("name", list(operators(type("", (), {"createDataFrame": lambda *_: None})())))
def test_extra_columns_and_empty_tables(spark, name):
    operator = operators(spark)[name]
    docs = spark.createDataFrame([(k, "a few words of a test\nand a line", "en", "s") for k in range(3)] + [(7, None, None, None)], DOCS)
    clashing = docs.select("*", *(F.lit(5).alias(c) for c in NAMES))
    assert operator(clashing).count() == operator(docs).count() >= 4
    assert operator(clashing.limit(0)).count() == 0
