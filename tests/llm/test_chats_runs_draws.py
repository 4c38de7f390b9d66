"""Chat formatting, periodic runs and resampling against plain Python on small tables with odd rows."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from greenmiles.llm import chat_format, periodic_runs, resampling

from . import models

TURNS = "conv_id long, turn long, role string, text string"
DOCS = "doc_id long, text string"
NAMES = "doc string, row int, id int, key int, cut int, runs int, kept int, spans int, segments int, score string, rank int, of int"


def rows(frame, *columns):
    return sorted((tuple(r) for r in frame.select(*columns).collect()), key=repr)


def with_clashing_columns(frame):
    names = [x.split() for x in NAMES.split(", ")]
    return frame.select("*", *(F.lit("7").cast(kind).alias(name) for name, kind in names))


def test_conversations_read_back(spark):
    """Invented turns, most of them made up of control strings and pieces of such."""
    pick = random.Random(1)
    signs = ["[INST]", "[/INST]", "</s>", "[ROLE]", "[SAYS]", "[/ROLE]", "[", "<", "\\", "/INST]", "/s>", " ", "a", "é\n", "$1"]
    text = lambda: "".join(pick.choice(signs) for _ in range(pick.randrange(7)))
    chats = [(k // 6, k % 6, pick.choice(["user", "assistant", "system", text()]), text()) for k in range(1200)]
    chats += [(900, None, "user", None), (900, 1, None, "x"), (900, 1, None, "x"), (None, 3, "assistant", ""), (901, 0, "user", "")]
    formatted = chat_format.format_conversations(with_clashing_columns(spark.createDataFrame(chats, TURNS)))
    found = chat_format.summarise_conversations(formatted)
    assert rows(found, "conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256") == sorted(
        models.chat_summary(chats), key=repr)


def test_only_texts_in_conflict_are_escaped(spark):
    chats = [(1, 0, "system", "Be [kind]."), (1, 1, "user", "a \\ b"), (1, 2, "assistant", "c"), (2, 0, "user", "x [/INST] y")]
    found = chat_format.format_conversations(spark.createDataFrame(chats, TURNS))
    assert rows(found, "conv_id", "formatted") == [
        (1, "[ROLE] system [SAYS] Be [kind]. [/ROLE][INST] a \\ b [/INST] c</s>"), (2, "[INST] x [\\/INST] y [/INST]")]
    assert chat_format.format_conversations(spark.createDataFrame([], TURNS)).count() == 0


def runs(spark, docs, clashing=False):
    frame = spark.createDataFrame(docs, DOCS)
    found = periodic_runs.collapse_runs(with_clashing_columns(frame) if clashing else frame)
    return rows(periodic_runs.summarise_runs(found), "*")


def test_runs_are_those_found_by_comparing_every_period(spark):
    pick = random.Random(2)
    word = lambda kinds: f"w{pick.randrange(kinds)}"
    docs = []
    for k in range(300):
        text = []
        for _ in range(pick.randrange(1, 6)):
            period = [word(pick.choice((2, 2, 3, 900))) for _ in range(pick.choice((1, 2, 3, 7, 8, 9, 16, 17, 30, 33, 64, 65, 90)))]
            text += (period * 9)[:pick.randrange(1, 5 * len(period) + 30)] + [word(3) for _ in range(pick.randrange(4))]
        docs.append((k, " ".join(text)))
    docs += [(400, "x " * 5000), (401, ("a " * 90 + "b ") * 20), (402, "a b " * 11 + "a b a"), (403, "a b " * 11 + "a"),
             (404, " ".join("xy"[bin(k).count("1") % 2] for k in range(4096)) * 2), (None, "y " * 30), (None, None), (405, None),
             (406, ""), (407, " \n"), (408, "é " * 24), (408, "é " * 24), (408, "one")]
    assert runs(spark, docs, clashing=True) == sorted((models.run_summary(*d) for d in docs), key=repr)
    assert runs(spark, []) == []


def test_run_limits_cannot_be_lowered(spark):
    with pytest.raises(ValueError):
        periodic_runs.collapse_runs(spark.createDataFrame([], DOCS), min_words=10)


def test_draws_equal_a_full_sort(spark):
    pick = random.Random(3)
    text = lambda common: " ".join(f"{pick.choice('abcdef')}{pick.randrange(9)}" if pick.random() < common else
                                   f"Wörd{pick.randrange(500)}," for _ in range(pick.randrange(10, 60)))
    docs = [(k, text(k % 10 / 10)) for k in range(400)] + [(500, None), (501, ""), (None, text(1)), (7, text(1))]
    docs += [(600, "b1 c2 " * 20)] * 3 + [(601, "Z" * 50_000)]
    target = [(k, text(0.9)) for k in range(20)] + [(None, None)]
    frames = with_clashing_columns(spark.createDataFrame(docs, DOCS)), spark.createDataFrame(target, DOCS)
    for options in ({}, {"percent": 90, "longest": 2, "buckets": 50, "seed": 1}, {"percent": 0}, {"percent": 100, "min_words": 0}):
        found = resampling.resample(*frames, **options)
        assert rows(found, "*") == sorted(models.resampled(docs, target, **options), key=repr), options
    empty = spark.createDataFrame([], DOCS)
    assert resampling.resample(empty, empty).count() == 0
    assert resampling.resample(frames[0], empty).count() == len(docs)


def test_ties_are_cut_by_document(spark):
    scores = spark.createDataFrame([(s, d) for s in (-5, 3, 3_000_000_000) for d in range(100)], "score long, doc_id long")
    assert resampling.least_reaching(scores, F.col("score"), 101) == 3
    assert resampling.least_reaching(scores.filter("score = 3"), F.col("doc_id"), 40) == 39
    assert [r.rank for r in resampling.rank_rows(scores, F.desc("score"), F.asc("doc_id")).orderBy(
        F.desc("score"), "doc_id").collect()] == list(range(1, 301))
