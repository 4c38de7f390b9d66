"""Main text on pages whose articles have marked parts, and text densities against a plain recursion."""

from __future__ import annotations

import math
import random
import time
from xml.etree import ElementTree

from greenmiles.llm import html_extraction

TEXT = "Some plain words that make up a sentence of the article. " * 5


def last_words(page):
    return [x.split()[-1] for x in html_extraction.main_text(page).split("\n\n")]


def test_named_headings_and_sections_of_an_article_stay():
    for tag, name in (("h2", 'id="related-work"'), ("h2", 'id="search"'), ("h2", 'id="social-impact"'), ("h3", 'class="share"')):
        page = f"<nav><a>Home</a></nav><article><p>{TEXT}0</p><{tag} {name}>Part 1</{tag}><p>{TEXT}2</p></article>"
        assert last_words(page) == list("012"), name
    for name in ('id="navigation"', 'class="social"', 'id="notice"'):
        page = f"<article><p>{TEXT}0</p><section {name}><h2>Part 1</h2><p>{TEXT}2</p><p>{TEXT}3</p></section></article>"
        assert last_words(page) == list("0123"), name


def test_adverts_links_and_comments_inside_an_article_go():
    noise = ("<div class='advert'><p>Buy now!</p></div><ul class='share'><li><a>Mail this</a></li></ul><form><p>Your mail</p></form>"
             f"<div class='comments'><p>{TEXT}</p></div><div id='comments'><p>{TEXT}</p></div>")
    assert last_words(f"<article><p>{TEXT}0</p><p>{TEXT}1</p>{noise}<p>{TEXT}2</p><p>{TEXT}3</p></article>") == list("0123")


def test_sibling_articles_stay_and_teasers_go():
    one = lambda k: f"<article><h2>Part {k}</h2>" + f"<p>{TEXT}{k}</p>" * 4 + "</article>"
    teasers = "<article><a href='x'><h3>Read this</h3></a><p>In short.</p></article>" * 3
    comment = f"<article class='comment'><p>{TEXT}x</p></article>"
    assert last_words(f"<div>{one(0)}{one(1)}{comment}{teasers}</div>") == list("0000011111")


def test_densities_equal_a_plain_recursion():
    pick = random.Random(5)

    def tree(depth):
        tag = pick.choice(("div", "p", "a", "span", "ul")) if depth else "body"
        inner = "".join(tree(depth + 1) if pick.random() < 0.6 and depth < 6 else f" {'word ' * pick.randrange(9)} "
                        for _ in range(pick.randrange(5)))
        return f"<{tag}>{inner}</{tag}>"

    def counts(e):
        """Characters, those in links, tags, those in links."""
        inner = [counts(c) for c in e]
        chars = len("".join("".join(e.itertext()).split()))
        tags = len(list(e.iter())) - 1
        return (chars, chars, tags, tags + 1) if e.tag == "a" else (chars, sum(c[1] for c in inner), tags, sum(c[3] for c in inner))

    checked = 0
    for _ in range(300):
        page = tree(0).replace("<p>", "<section>").replace("</p>", "</section>")
        body = ElementTree.fromstring(page)
        all_chars, all_links, *_ = counts(body)
        want = []
        for e in body.iter():
            chars, links, tags, link_tags = counts(e)
            base = math.log(chars / max(chars - links, 1) * links + all_links / max(all_chars, 1) * chars + math.e)
            want.append(0.0 if not chars else chars / max(tags, 1) * math.log(
                chars / max(links, 1) * max(tags, 1) / max(link_tags, 1) + 1) / math.log(base + 1))
        root = html_extraction.Page(page).root
        html_extraction.measure(root)
        found = [e.density for e in html_extraction.in_order(root)]
        assert all(math.isclose(a, b, rel_tol=1e-9) for a, b in zip(found, want, strict=True))
        checked += len(want)
    assert checked > 1000


def test_time_grows_with_depth_and_not_faster():
    def seconds(depth):
        page = "<div>" * depth + f"<p>{TEXT}" + "</div>" * depth
        began = time.process_time()
        assert html_extraction.main_text(page)
        return time.process_time() - began

    seconds(1000)
    assert seconds(40_000) < 25 * seconds(4000)
