"""Token counts of documents."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from .pieces import sums, vocabulary
from .words import in_slices


def token_count(text: Column | str, tokenizer: str) -> Column:
    """Number of tokens that the tokenizer file makes of each whole text, without added special tokens.

    Only lengths leave the Python workers. Batches are re-cut to an even number
    of bytes, and texts are split where the tokenizer cuts them anyway, so a
    very long text costs no more memory than many short ones. A null or empty
    text has no tokens. The file must lie at the same path on every machine.
    """

    def lengths(texts: pa.Array) -> pa.Array:
        words = vocabulary(tokenizer)
        numbers, first = words.look_up(texts)
        return pa.array(sums(words.pieces.lengths(numbers), first), pa.int64())

    return arrow_udf(in_slices(lengths), "long")(text)


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 512) -> DataFrame:
    """Per row of ``docs``: doc_id, UTF-8 bytes, tokens, and whether the tokens exceed ``limit``."""
    counted = docs.select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_count("text", tokenizer).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
