"""From raw documents to packed training sequences.

``STAGES`` names the steps in their order. Each takes what the step before it
kept; all but the last return documents with their original columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from greenmiles.llm import decontamination, language_id, line_dedup, packing, simhash
from greenmiles.llm.queries import table, tokenizer
from greenmiles.session import run_dir


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language is clear; the labels in ``lang`` teach the languages."""
    found = language_id.identify_languages(docs, language_id.sample_languages(docs))
    return found.filter("accepted").select(*docs.columns)


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that many of them share; a document that loses all its lines goes."""
    kept = line_dedup.drop_repeated_lines(docs).filter("dropped = 0 or kept != ''")
    text = F.when(F.col("dropped") > 0, F.col("kept")).otherwise(F.col("text"))
    return kept.withColumns({"text": text, "n_chars": F.length(text).cast("long")}).select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest doc_id of each group of near duplicates; rows without a doc_id stay."""
    others = simhash.near_duplicates(docs).filter("doc_id != component_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark; rows without a doc_id stay."""
    marked = decontamination.mark_contaminated(docs, table(spark, sf_dir, "benchmark"))
    return docs.join(marked.filter("n_hit > 0").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return packing.pack_documents(docs, tokenizer("word_bpe_49k.json"))


STAGES = [
    ("language ID", keep_known_languages),
    ("line dedup", drop_boilerplate_lines),
    ("near duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``sf_dir``; each stage's result is stored in the shared folder."""
    docs = table(spark, sf_dir, "documents")
    folder = run_dir(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
