"""Main text of web pages by composite text density.

For every element of a page the text density is its characters for each tag,
lowered by the share of them that is link text. The element whose children's
densities add up to the most holds the heart of the article. What lies beside it
on the way up to the body is article too if it is written text rather than links:
paragraphs and headings, or other text that is not far sparser than the heart.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from .words import in_slices

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that are never part of an article.
OUTSIDE = frozenset("""head title script style noscript template iframe object svg canvas nav footer aside button
    select textarea input dialog menu audio video""".split())
BLOCKS = frozenset("""address article aside blockquote body dd details div dl dt fieldset figcaption figure footer h1 h2 h3
    h4 h5 h6 header hgroup hr html li main nav ol p pre section summary table tbody td tfoot th thead tr ul""".split())
#: Elements that hold written text, unlike those that only lay out a page.
WRITTEN = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre figcaption dd".split())
#: Text beside the heart of an article belongs to it from this share of the heart's density on.
SPARSE = 0.1
#: So many characters directly in an element are written text whatever the element.
SENTENCE = 80
#: A start tag ends an open element of these kinds, unless one of the kinds after them lies between.
LIST, TABLE = frozenset(("ul", "ol", "menu")), frozenset(("table",))
ENDS = {"li": (frozenset(("li",)), LIST), "dt": (frozenset(("dt", "dd")), frozenset(("dl",))),
        "dd": (frozenset(("dt", "dd")), frozenset(("dl",))), "tr": (frozenset(("tr", "td", "th")), TABLE),
        "td": (frozenset(("td", "th")), TABLE), "th": (frozenset(("td", "th")), TABLE)}
#: Words in class, id and role that mark notices, adverts, menus, sidebars and reader comments. Names of wrappers and of
#: building blocks have them too, so they count only where little of the page's text is; see :func:`leave_out_marked`.
MARKS = re.compile(r"""(?:^|[\s_-])(ads?|advert\w*|banner|sponsor\w*|promo\w*|cookies?|consent|notice|popup|modal|overlay
    |newsletter|subscribe|signup|nav\w*|menu\w*|breadcrumbs?|pagination|pager|toolbar|sidebar\w*|side-?bar|widget\w*|footer
    |site-?header|page-?header|masthead|topbar|comments?|commentlist|respond|disqus\w*|replies|share|sharing|social\w*
    |related|recommended|skip-?link|complementary|contentinfo|navigation|search)(?=$|[\s_-])""", re.I | re.X)
REPLIES = frozenset("comment comments commentlist respond disqus replies".split())
#: Inside an article a marked element stays from this share of the article's density on, unless its text is mostly links.
DENSE = 0.5
#: A mark is the name of a wrapper if it holds more than this share of the text; reader comments may well outgrow an article.
WRAPPER, REPLIES_WRAPPER = 0.5, 0.9


class Element:
    __slots__ = ("tag", "parent", "children", "outside", "chars", "links", "tags", "link_tags", "density",
                 "block", "written", "marks", "anchor")

    def __init__(self, tag: str, parent: Element | None, outside: bool):
        self.tag, self.parent, self.outside = tag, parent, outside
        self.children: list[Element | str] = []
        self.chars = self.links = self.tags = self.link_tags = 0
        self.density = 0.0
        self.marks: frozenset[str] = frozenset()
        self.anchor = True  # all marks are in the id, which inside an article names a place in its text
        self.block, self.written = tag in BLOCKS, tag in WRITTEN  # itself or an element in it


class Page(HTMLParser):
    """Builds the tree of a page, closing elements as browsers do where an end tag is missing."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.root = self.at = Element("html", None, False)
        self.open: Counter[str] = Counter()  # open elements by tag
        last = html.rfind("<")
        unfinished = last >= 0 and ">" not in html[last:] and re.match(r"[a-zA-Z/!?]", html[last + 1:last + 2])
        self.feed(html[:last] if unfinished else html)
        self.close()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "body"):
            return
        if tag in BLOCKS:
            self.end(frozenset(("p",)), frozenset(("button", "object", "td", "th")))
        if tag in ENDS:
            self.end(*ENDS[tag])
        named, anchors = (frozenset(w.lower() for k, v in attrs if k in kinds for w in MARKS.findall(v or ""))
                          for kinds in (("class", "role"), ("id",)))
        page_header = tag == "header" and not (self.open["article"] or self.open["main"])
        hidden = any(k == "hidden" for k, _ in attrs)
        element = Element(tag, self.at, self.at.outside or tag in OUTSIDE or page_header or hidden)
        element.marks = named | anchors | ({tag} if tag == "form" else set())
        element.anchor = not named and tag != "form"
        if tag in ("article", "main"):
            element.marks &= REPLIES
        self.at.children.append(element)
        if tag not in VOID:
            self.at = element
            self.open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag not in ("html", "body"):
            self.end(frozenset((tag,)), frozenset())

    def handle_data(self, data: str) -> None:
        self.at.children.append(data)

    def end(self, tags: frozenset[str], stop: frozenset[str]) -> None:
        """Close the innermost open element of ``tags`` and all in it, unless one of ``stop`` lies between."""
        if not any(self.open[tag] for tag in tags):
            return
        closed, element = [], self.at
        while element.parent is not None and element.tag not in stop:
            closed.append(element.tag)
            if element.tag in tags:
                self.at = element.parent
                self.open.subtract(closed)
                return
            element = element.parent


def in_order(root: Element) -> list[Element]:
    """The elements of the article's part of the page, parents before children."""
    found, open_ = [], [root]
    while open_:
        element = open_.pop()
        found.append(element)
        open_ += [c for c in reversed(element.children) if isinstance(c, Element) and not c.outside]
    return found


def leave_out_marked(root: Element) -> None:
    """Put marked elements and forms outside the article, but for those that hold most of the page's text.

    Text is what the page's own ``article`` and ``main`` elements hold, or all
    of it if that is little; links don't count. A mark also means nothing if
    many elements bear it and hold most of the text together. Inside an article
    or main element headings, paragraphs and ids name what the text is about;
    other marked elements stay if they are about as dense as the article.
    """
    measure(root)
    held: dict[Element, list[int]] = {}  # text, text of article and main, text but for reader comments
    within: dict[Element, Element | None] = {}  # the article or main element around each marked one
    open_: list[tuple[Element, bool, Element | None, bool]] = [(root, False, None, False)]
    while open_:
        e, link, core, reply = open_.pop()
        if e.marks:
            within[e] = core
        link, reply = link or e.tag == "a", reply or not REPLIES.isdisjoint(e.marks)
        if e.tag in ("article", "main") and not reply:
            core = e
        n = 0 if link else sum(len("".join(c.split())) for c in e.children if isinstance(c, str))
        held[e] = [n, n * (core is not None), n * (not reply)]
        open_ += [(c, link, core, reply) for c in e.children if isinstance(c, Element) and not c.outside]
    for e in reversed(held):
        if e.parent is not None:
            held[e.parent] = [a + b for a, b in zip(held[e.parent], held[e])]
    text, core_text, others = held[root]
    kind = 1 if core_text and 4 * core_text >= others else 0
    total = (text, core_text)[kind]
    together: Counter[str] = Counter()
    around: set[tuple[Element, str]] = set()
    for e in reversed(held):
        for mark in e.marks:
            if (e, mark) not in around:  # no element in it bears the mark
                together[mark] += held[e][kind]
            above = e.parent
            while above is not None and (above, mark) not in around:
                around.add((above, mark))
                above = above.parent
    for e, article_around in within.items():
        if article_around is not None and (e.tag in WRITTEN or REPLIES.isdisjoint(e.marks) and (
                e.anchor or e.density >= DENSE * article_around.density and e.chars >= 2 * e.links)):
            continue
        e.outside = any(max(held[e][kind], together[mark]) <= total * (REPLIES_WRAPPER if mark in REPLIES else WRAPPER)
                        for mark in e.marks)


def density(e: Element, share: float) -> float:
    """Text density of a counted element; ``share`` is the part of the page's text that is link text."""
    if not e.chars:
        return 0.0
    tags, text = max(e.tags, 1), max(e.chars - e.links, 1)
    base = math.log(e.chars / text * e.links + share * e.chars + math.e)
    ratio = e.chars / max(e.links, 1) * tags / max(e.link_tags, 1)
    return e.chars / tags * max(0.0, math.log(ratio + 1)) / max(math.log(base + 1), 1e-9)


def count(e: Element) -> None:
    """Add up the text and tags of an element whose children are counted."""
    e.links = e.tags = e.link_tags = 0
    e.chars = sum(len("".join(c.split())) for c in e.children if isinstance(c, str))
    e.written |= e.chars >= SENTENCE
    for c in e.children:
        if isinstance(c, Element) and not c.outside:
            e.chars += c.chars
            e.links += c.links
            e.tags += c.tags + 1
            e.link_tags += c.link_tags
            e.block |= c.block
            e.written |= c.written
    if e.tag == "a":
        e.links, e.link_tags = e.chars, e.tags + 1


def measure(root: Element) -> float:
    """Fill in counts and text density of every element; returns the share of link text."""
    elements = in_order(root)
    for e in reversed(elements):
        count(e)
    share = root.links / max(root.chars, 1)
    for e in elements:
        e.density = density(e, share)
    return share


def stretches(parent: Element, share: float) -> list[Element]:
    """The blocks in ``parent``; text and inline elements between two blocks count as one block."""
    found: list[Element] = []
    loose = None
    for c in parent.children:
        if isinstance(c, Element) and (c.outside or c.block):
            loose = None
            if not c.outside:
                found.append(c)
        else:
            if loose is None:
                loose = Element("div", parent, False)
                found.append(loose)
            loose.children.append(c)
    for e in found:
        if e.parent is parent and not e.chars:
            count(e)
            e.density = density(e, share)
    return found


def article_parts(root: Element) -> list[Element]:
    """The subtrees that hold the article, in page order."""
    share = measure(root)
    elements = in_order(root)
    best = max(elements, key=lambda e: sum(c.density for c in e.children if isinstance(c, Element) and not c.outside))
    path, above = [], best
    while above is not None:
        path.append(above)
        above = above.parent
    for e in path:  # the page's own mark of its article settles how far up it reaches
        if e.tag in ("article", "main"):
            best = e
    if best.tag in ("article", "main"):
        beside = best.parent.children if best.parent is not None else [best]
        return [e for e in beside if e is best or isinstance(e, Element) and e.tag == best.tag and not e.outside
                and e.density >= DENSE * best.density]
    bar = min(SPARSE * best.density, *(e.density for e in path))
    parts = [best]
    for inner, outer in zip(path, path[1:]):
        inner.block = True
        beside = [e for e in stretches(outer, share) if e is inner or 0 < e.chars >= 2 * e.links]
        own = [k for k, e in enumerate(beside) if e is inner or e.written or e.density >= bar > 0]
        at = beside.index(inner)  # what lies between two parts of the article belongs to it
        parts = beside[own[0]:at] + parts + beside[at + 1:own[-1] + 1]
    return parts


def blocks(root: Element) -> list[str]:
    """The text of each block in page order, with single spaces."""
    found, text = [], []

    def end_block() -> None:
        line = " ".join("".join(text).split())
        if line:
            found.append(line)
        text.clear()

    open_: list[Element | str | None] = [root]
    while open_:
        node = open_.pop()
        if node is None:
            end_block()
        elif isinstance(node, str):
            text.append(node)
        elif node.tag == "br":
            text.append(" ")
        elif not node.outside:
            if node.tag in BLOCKS:
                end_block()
                open_.append(None)
            open_ += reversed(node.children)
    end_block()
    return found


def main_text(html: str | None) -> str:
    """The article of a page: blocks of text joined by an empty line; empty if there is none."""
    root = Page(html or "").root
    leave_out_marked(root)
    return "\n\n".join(line for part in article_parts(root) for line in blocks(part))


def article(html: Column | str) -> Column:
    """Main text of each whole page, without menus, headers, footers, sidebars, notices, adverts, forms and comments.

    Character references are decoded and white space within a block becomes
    one space. Null and empty pages give an empty text.
    """
    return arrow_udf(in_slices(lambda pages: pa.array(map(main_text, pages.to_pylist()), pa.string())), "string")(html)


def extract_articles(pages):
    """``page_id``, ``url``, ``text`` and its length ``n_chars`` for each row of ``pages``; other columns are left out."""
    return pages.select("page_id", "url", article("html").alias("text")).withColumn(
        "n_chars", F.length("text").cast("long"))
