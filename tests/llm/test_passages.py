"""Passages that earlier documents hold too."""

from __future__ import annotations

import random

from greenmiles.llm.substring_dedup import remove_repeated_passages
from pyspark.sql import functions as F

from .models import shared_passages


def removed(spark, docs, **options):
    rows = remove_repeated_passages(spark.createDataFrame(docs, "doc_id long, text string"), **options)
    return sorted(rows.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256)).collect(), key=repr)


def test_shared_passages_go_from_later_documents(spark):
    pick = random.Random(5)
    words = lambda n: " ".join(f"w{pick.randrange(4000)}" for _ in range(n))
    passage, other = words(80), words(50)
    docs = [(k, f"{words(30)} {passage}\n{words(20)}") for k in range(12)]
    docs += [(20, passage), (21, other), (22, f"{words(9)} {other} {words(9)}"), (23, words(49)), (24, docs[3][1])]
    # a document that repeats itself, and one that shares a part of that
    docs += [(30, " ".join(["one two three four five"] * 12)), (31, "x " + " ".join(["two three four five one"] * 40))]
    docs += [(40, None), (41, ""), (42, " \n"), (43, "é"), (None, passage), (None, None)]
    docs += [docs[4], docs[4], (5, passage)]
    assert removed(spark, docs) == sorted(shared_passages(docs), key=repr)


def test_empty_table_and_clashing_columns(spark):
    assert removed(spark, []) == []
    docs = spark.createDataFrame([(1, "a b", 9, "x")], "doc_id long, text string, n_words int, row string")
    assert [tuple(r) for r in remove_repeated_passages(docs).collect()] == [(1, "a b", "x", 2, 0, "a b")]
