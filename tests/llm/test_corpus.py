"""Corpus operators against plain Python on small tables with odd rows."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from greenmiles.llm import (decontamination, html_extraction, language_id, line_dedup, packing, quality, simhash,
                            token_counts, warc)

from . import models

DOCS = "doc_id long, text string"
ODD = [(None, None), (None, "a line of some length that a few documents share, indeed"), (900, None), (901, ""), (902, " \n\t"),
       (903, "é  ñ"), (904, "x" * 70_000), (905, "one two"), (905, "one two"), (906, "<|endoftext|> it's 12.5 % 's !'s")]


def rows(frame, *columns):
    return sorted((tuple(r) for r in frame.select(*columns).collect()), key=repr)


def prose(seed, size):
    pick = random.Random(seed)
    return " ".join("".join(pick.choice(["the", "on", "er", "in", "st", "a"]) for _ in range(pick.randint(1, 4)))
                    for _ in range(size))


def tokenizer_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_shared_lines_stay_in_the_largest_document_only(spark):
    line = "A line of some length that a few documents share, indeed"
    docs = ODD + [(k, f"{prose(k, 12)}\n{'  ' * k}{line.upper() if k % 2 else line}\t\n{line}\nshort") for k in range(7)]
    docs += [(k, "this one line is only in four documents, so it stays") for k in range(20, 24)]
    kept = line_dedup.drop_repeated_lines(spark.createDataFrame(docs, DOCS))
    assert rows(kept, "doc_id", F.size("lines"), "dropped", F.sha2("kept", 256)) == sorted(
        models.shared_lines(docs), key=repr)


def test_line_runs_merge_without_moving_or_sorting_their_rows(spark):
    lines = spark.range(600).selectExpr("id % 70 AS high", "id % 3 AS low", "id AS doc_id")
    runs = line_dedup.LineRuns(spark, fanout=3)
    runs.add(lines.filter("doc_id >= 400"))
    runs.add(lines.filter("doc_id BETWEEN 100 AND 399"))
    spark.conf.set(line_dedup.SORTED_BUCKETS, "true")
    plan = runs.merged(lines.filter("doc_id < 100"))._jdf.queryExecution().executedPlan().toString()
    spark.conf.unset(line_dedup.SORTED_BUCKETS)
    assert plan.count("SortMergeJoin") == 2 and plan.count("Exchange") == 1 and plan.count("Sort [") == 1
    runs.add(lines.filter("doc_id < 100"))
    assert [len(level) for level in runs.levels] == [0, 1]
    first_seen = lines.groupBy("high", "low").agg(F.count("*"), F.max("doc_id"))
    assert rows(runs.rows(), "*") == rows(first_seen, "*")
    runs.close()


def test_benchmark_passages_are_found_as_they_are_and_nearby(spark):
    items = [(1, prose(1, 30)), (2, "four short words only"), (3, None), (4, "..."), (10, prose(1, 30))]
    docs = ODD + [(1, prose(7, 20) + " " + prose(1, 30).upper() + "!"), (2, "Four, short; words\nonly"), (3, prose(1, 9))]
    docs, items = (spark.createDataFrame(x, kind) for x, kind in ((docs, DOCS), (items, "item_id long, text string")))
    marked = decontamination.mark_contaminated(docs, items)
    assert rows(marked, "doc_id", "n_words", "n_hit", F.size("item_ids"), F.sha2(F.array_join("item_ids", ","), 256),
                F.expr("n_hit > 0")) == sorted(models.benchmark_hits(*([tuple(r) for r in x.collect()] for x in (docs, items))),
                                               key=repr)
    index = decontamination.build_index(spark.createDataFrame([(1, "only words four and short")], DOCS))
    assert rows(decontamination.find_passages(index, items, reach=4), "item_ids", "near_ids") == [([], ["2"])]
    docs = spark.createDataFrame([(1, "only words four and short"), (2, "only words"), (3, "four short")], DOCS).coalesce(1)
    assert rows(decontamination.mark_contaminated(docs, items, reach=4), "doc_id", "n_hit", "near_ids") == [
        (1, 0, ["2"]), (2, 0, []), (3, 0, [])]


def test_near_duplicates_form_groups(spark):
    docs = ODD + [(k, prose(k // 4, 300) + " end" * (k % 4)) for k in range(24)]
    found = simhash.near_duplicates(spark.createDataFrame(docs, DOCS))
    assert rows(found, "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"), "component_id") == sorted(
        models.near_groups(docs), key=repr)


def test_token_counts_equal_those_of_whole_texts(spark):
    from tokenizers import Tokenizer

    path = tokenizer_file("byte_bpe_50k.json")
    whole = Tokenizer.from_file(path)
    pick = random.Random(3)
    signs = "ab Z9'.,!  \n\t  éñ²½“́=𝟘ß"
    docs = ODD + [(k, "".join(pick.choice(signs) for _ in range(60))) for k in range(400)]
    want = [(i, len((t or "").encode()), len(whole.encode(t or "", add_special_tokens=False).ids)) for i, t in docs]
    assert rows(token_counts.count_tokens(spark.createDataFrame(docs, DOCS), path), "doc_id", "n_bytes", "n_tokens") == sorted(
        want, key=repr)


def test_packing_is_an_exact_round_trip(spark):
    from tokenizers import Tokenizer

    path = tokenizer_file("word_bpe_49k.json")
    whole = Tokenizer.from_file(path)
    pick = random.Random(4)
    signs = "ab Z9'.,!  \n\t éñ²“́="
    texts = {k: "".join(pick.choice(signs) for _ in range(pick.randrange(900))) for k in range(200)} | {500: None, 501: ""}
    pieces = packing.pack_documents(spark.createDataFrame(list(texts.items()), DOCS), path, capacity=256).collect()
    documents, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        documents[p.doc_id].append(p)
        sequences[p.sequence_id].append((p.offset, p.length))
    for doc_id, text in texts.items():
        ids, at = models.document_tokens(text, whole), 0
        for p in sorted(documents[doc_id], key=lambda p: p.start):
            assert (p.start, p.doc_tokens, p.ids_crc32) == (at, len(ids), models.checksum(ids[at:at + p.length]))
            at += p.length
        assert at == len(ids)
    for parts in sequences.values():
        ends = [0, *(a + n for a, n in sorted(parts))]
        assert [a for a, _ in sorted(parts)] == ends[:-1] and ends[-1] <= 256
    assert len(sequences) * 256 < 1.1 * sum(p.length for p in pieces)


def test_quality_counts_and_outliers(spark):
    docs = ODD + [(k, prose(k, 120) + "\n# a\n# a") for k in range(40)] + [(50, " ".join(["of the"] * 60))]
    docs += [(51, " ".join(chr(0x1F300 + k) * 3 for k in range(80)))]  # only byte fallback
    frame = spark.createDataFrame([(*d, "en") for d in docs], DOCS + ", lang string")
    found = quality.judge_quality(frame, tokenizer_file("piece_bpe_32k.model"))
    assert rows(found, "doc_id", *quality.COUNTS, "base_failed") == sorted(models.quality_counts(docs), key=repr)
    assert {r.doc_id for r in found.filter("kept").collect()} == set(range(40))


def test_junk_and_copies_do_not_set_the_quality_bands(spark):
    pick = random.Random(8)
    junk = lambda: " ".join("".join(chr(0x1F300 + pick.randrange(200)) for _ in range(3)) for _ in range(80))
    docs = [(k, prose(k, 120), "en", f"s{k % 5}") for k in range(40)] + [(k, junk(), "en", "hot") for k in range(100, 120)]
    docs += [(k, prose(k, 120), "de", "s") for k in range(200, 204)] + [(k, "the " + " ".join(
        f"international{x}" for x in range(70)), "de", "s") for k in range(204, 230)]
    found = quality.judge_quality(spark.createDataFrame(docs, DOCS + ", lang string, source string"),
                                  tokenizer_file("piece_bpe_32k.model"))
    assert {r.doc_id for r in found.filter("kept and doc_id < 204").collect()} == {*range(40), *range(200, 204)}


def test_languages_are_told_apart(spark):
    words = {"en": "the of and to in that was with for this", "de": "der die und nicht mit sich auf ist eine werden"}
    pick = random.Random(6)
    text = lambda lang: " ".join(pick.choice(words[lang].split()) for _ in range(60))
    docs = spark.createDataFrame([(k, text(lang), lang) for k, lang in enumerate(["en", "de"] * 30)], DOCS + ", lang string")
    languages = language_id.sample_languages(docs.filter("doc_id < 40"))
    found = language_id.identify_languages(docs, languages).filter("doc_id >= 40")
    assert found.filter("lang = lang_pred and accepted and score between 0 and 1").count() == 20
    odd = language_id.identify_languages(spark.createDataFrame([(1, None), (2, ""), (3, "12 !")], DOCS), languages)
    assert {tuple(r) for r in odd.select("lang_pred", "score", "accepted").collect()} == {("und", 0.0, False)}


def test_a_language_with_a_tiny_sample_is_recognised():
    # made-up words of two languages; the first sample is shorter than what larger ones hold back
    small, large = "korvu melathi sunedra pilokat " * 4, " ".join(f"wend{k} harst" for k in range(60))
    languages = language_id.Languages((("a", 1, language_id.letters(small)), ("b", 9, language_id.letters(large))))
    assert languages.predict("sunedra korvu pilokat melathi korvu sunedra " * 8)[0] == "a"
    assert languages.predict("melathi sunedra")[0] == "a" and languages.predict("harst wend harst")[0] == "b"


def test_languages_of_long_or_short_lines_are_learned(spark):
    words = {"en": "the of and to in that was with for this", "de": "der die und nicht mit sich auf ist eine werden",
             "fr": "les des est dans pour que une sur pas avec"}
    pick = random.Random(7)
    text = lambda lang, size, gap=" ": gap.join(pick.choice(words[lang].split()) + " " + pick.choice(words[lang].split())
                                                for _ in range(size))
    docs = [(k, text("en", 400), "en") for k in range(9)] + [(k, text("de", 60, "\n"), "de") for k in range(9, 18)]
    docs += [(k, text("fr", 30), "fr") for k in range(18, 27)]
    languages = language_id.sample_languages(spark.createDataFrame(docs, DOCS + ", lang string"))
    known = language_id.Languages(tuple(languages))
    assert all(content for _, _, content in languages)
    assert [known.predict(text(lang, 40))[0] for lang in ("en", "de", "fr")] == ["en", "de", "fr"]


def test_archives_are_an_exact_round_trip(spark, tmp_path):
    pages = [(4, "<p>é</p>"), (2, "<p>é</p>"), (9, "<p>é</p>"), (1, None), (3, ""), (5, "x" * 300_000), (6, "a\r\n\r\nb"), (6, "a\r\n\r\nb")]
    frame = spark.createDataFrame([(*p, "http://a/\r\nb") for p in pages], "page_id long, html string, url string")
    linked = warc.link_revisits(frame).select(F.format_string("urn:page:%d", "page_id").alias("record_id"), "url", "html",
                                              F.format_string("urn:page:%s", "first_id").alias("refers_to"), "first_id")
    linked = linked.withColumn("refers_to", F.when(F.col("first_id").isNotNull(), F.col("refers_to")))
    archives = warc.write_archives(linked, f"file://{tmp_path}/archives", file_bytes=200)
    read = warc.read_archives(spark, archives, payloads=True)
    number = lambda c: F.substring_index(c, ":", -1).cast("long")
    assert rows(read, number("record_id"), "payload_bytes", "payload_digest", "record_type", number("refers_to")) == sorted(
        models.archived_pages(pages), key=repr)
    assert read.filter("not digest_ok").count() == 0
    assert {bytes(r.payload).decode() for r in read.filter("record_type = 'response'").collect()} == {h or "" for _, h in pages}


def test_damaged_archives_are_noticed():
    import io

    page = warc.page_record("urn:page:1", None, b"some text", None, "2026-01-01T00:00:00Z")
    with pytest.raises(EOFError):
        list(warc.read_records(io.BytesIO(page[:-20])))
    import gzip

    changed = gzip.compress(gzip.decompress(page).replace(b"some text", b"same text"))  # corrupted on purpose
    assert [r["digest_ok"] for r in warc.read_records(io.BytesIO(page + changed + page))] == [True, False, True]


def test_main_text_leaves_out_all_around_the_article():
    page = """<html><head><title>T</title><style>p{}</style></head><body><header>Site</header><nav><ul><li><a>Home</a></ul></nav>
      <div class="cookie-notice">We use cookies</div><div id="content"><article><header><h1>A &amp; B</h1></header>
      <p>First <b>bold<br>line</b>\n &eacute;<p>Second<script>var x="</p>"</script> one<ul><li>item<li>next</ul>
      <form><input>Send</form></article><aside>Side</aside><div class="comments"><p>Nice!</p></div></div><footer>(c)</footer>"""
    assert html_extraction.main_text(page) == "A & B\n\nFirst bold line é\n\nSecond one\n\nitem\n\nnext"
    assert [html_extraction.main_text(x) for x in (None, "", "<p", "plain")] == ["", "", "", "plain"]
    plain = "<div class=menu><a>x</a></div><div><div><p>" + "Long text here. " * 9 + "<p>" + "And more text. " * 9 + "</div></div>"
    assert html_extraction.main_text(plain).count("\n\n") == 1


def test_main_text_of_plain_divs_is_whole():
    section = lambda size: "<div>" + f"<p>{('Some plain words. ' * 30)[:size]}</p>" * 6 + "</div>"
    assert html_extraction.main_text("".join(map(section, (420, 400, 380)))).count("\n\n") == 17
    page = ("<div><a>Home</a> <a>About</a></div><div><h1>Title</h1></div><div>By A. Writer</div>" + section(420)
            + "Loose <b>text</b> with <a>a link</a>." + "<div><h2>Next</h2><p>Short.</p></div><div>(c)</div><div><a>More</a></div>")
    found = html_extraction.main_text(page).split("\n\n")
    assert found[:2] + found[8:] == ["Title", "By A. Writer", "Loose text with a link.", "Next", "Short."]


def test_wrappers_named_after_sidebars_keep_their_article():
    text = "".join(f"<p>{'Some plain words. ' * 9}{k}</p>" for k in range(6))
    noise = "<div class='sidebar'><p>Side</p></div><form><p>Your mail</p></form><div class='comments'><article><p>Nice!</article></div>"
    for page in (f"<div class='content-sidebar-wrap'><main>{text}</main>{noise}</div>",
                 f"<div class='has-sidebar'><div>{text}</div>{noise}</div>",
                 f"<form id='aspnetForm'><div>{text}</div><div class='sidebar'><p>Side</p></div></form>",
                 text.replace("<p>", "<div class='elementor-widget'><p>").replace("</p>", "</p></div>") + noise,
                 f"<article>{text}</article><div class='comments'><p>{'Nice! ' * 999}</p></div>",
                 f"<div>{text}</div><ol class='comment-list'><li><article><p>{'Nice! ' * 300}</p></article></li></ol>"):
        assert [x[-1] for x in html_extraction.main_text(page).split("\n\n")] == list("012345")


def test_empty_tables(spark):
    docs = spark.createDataFrame([], DOCS + ", lang string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert line_dedup.drop_repeated_lines(docs).count() == 0
    assert decontamination.mark_contaminated(docs, items).count() == 0
    assert simhash.near_duplicates(docs).count() == 0
    assert packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json")).count() == 0
    assert quality.judge_quality(docs, tokenizer_file("piece_bpe_32k.model")).count() == 0
    assert language_id.identify_languages(docs, language_id.sample_languages(docs)).count() == 0
