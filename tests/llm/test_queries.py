"""The queries over whole tables, odd rows included, and each stage of the corpus pipeline."""

from __future__ import annotations

import os
import random
import tempfile

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from greenmiles.llm import queries

from . import models

FIRST = {"drop_shared_lines": (models.shared_lines, "documents", 4), "remove_shared_passages": (models.shared_passages, "documents", 4),
         "group_near_duplicates": (models.near_groups, "documents", 3), "judge_documents": (models.quality_counts, "documents", 7),
         "archive_pages": (models.archived_pages, "pages", 5)}
COLUMNS = {"group_near_duplicates": ["doc_id", "fingerprint", "component_id"],
           "judge_documents": ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]}


def table(base, name):
    found = pq.read_table(os.path.join(base, f"{name}.parquet"))
    key, text = {"pages": ("page_id", "html"), "benchmark": ("item_id", "text")}.get(name, ("doc_id", "text"))
    return list(zip(found[key].to_pylist(), found[text].to_pylist()))


def rows(frame, columns=None, width=None):
    names = columns or frame.columns[:width]
    return sorted((tuple(r) for r in frame.select(*names).collect()), key=repr)


@pytest.mark.parametrize("name", FIRST)
def test_query_equals_plain_python(spark, odd, name):
    model, source, width = FIRST[name]
    assert rows(getattr(queries, name)(spark, odd), COLUMNS.get(name), width) == sorted(model(table(odd, source)), key=repr)


def test_queries_over_documents_and_benchmark(spark, odd):
    docs, items = table(odd, "documents"), table(odd, "benchmark")
    assert rows(queries.find_benchmark_passages(spark, odd), width=6) == sorted(models.benchmark_hits(docs, items), key=repr)
    assert rows(queries.draw_like_benchmark(spark, odd)) == sorted(models.resampled(docs, items), key=repr)


def test_held_out_languages_are_found(spark, sf001):
    found = queries.predict_language(spark, sf001).join(queries.table(spark, sf001, "documents").select("doc_id", "lang"), "doc_id")
    held_out = found.where("held_out and lang is not null and lang_pred != 'und'")
    assert held_out.where("lang = lang_pred").count() > 0.95 * held_out.count() > 0


def prose(seed, lang="en", size=60):
    words = {"en": "the of and to in that was with for this", "de": "der die und nicht mit sich auf ist eine werden"}[lang].split()
    pick = random.Random(seed)
    return " ".join(pick.choice(words) + pick.choice(("", " x%d" % pick.randrange(999))) for _ in range(size))


def test_each_stage_does_its_part(spark):
    """Documents and a benchmark item made up so that every stage has something to take away."""
    line = "this line of more than forty characters is on many pages"
    passage = prose(77, size=20)
    texts = {k: prose(k, "en" if k % 2 else "de") for k in range(40)}
    texts |= {100: "1 2 3", 101: None, 102: prose(5, size=40) + " " + passage, 103: texts[3], 104: texts[3] + " end"}
    texts |= {k: f"{texts[k]}\n{line}" for k in range(10, 20)}
    docs = spark.createDataFrame([(k, t, "en" if k % 2 else "de", "s", len(t or "")) for k, t in texts.items()],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    folder = tempfile.mkdtemp(prefix="greenmiles-corpus-")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    stages = dict(corpus_pipeline.STAGES)

    def ids(frame):
        assert frame.columns == docs.columns
        return {r.doc_id for r in frame.select("doc_id").collect()}

    assert set(texts) - ids(stages["language ID"](spark, docs, folder)) == {100, 101}
    kept = {r.doc_id: r for r in stages["line dedup"](spark, docs, folder).collect()}
    assert [k for k, r in kept.items() if line in (r.text or "")] == [19] and kept[11].n_chars == len(kept[11].text)
    assert set(texts) - ids(stages["near duplicates"](spark, docs, folder)) >= {103}
    assert {3, 5, 7} <= ids(stages["near duplicates"](spark, docs, folder))
    assert set(texts) - ids(stages["decontamination"](spark, docs, folder)) == {102}
    packed = stages["packing"](spark, docs, folder)
    assert {r.doc_id for r in packed.select("doc_id").collect()} == set(texts)
