"""Main text of web pages as the maximum-scoring run of words and tags.

Reading a page from left to right, every word and every tag has a weight: how
much likelier it is inside an article than outside, learnt from pages that mark
their article themselves. Words weigh positive and tags negative, words in
links or in parts that name themselves menus, adverts, comments and the like
weigh negative too. One scan finds the contiguous run with the highest sum; its
words, without those parts, are the text.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from math import log

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<[!?]|<(/?)([a-zA-Z][^\s/>]*)", re.DOTALL)
# The rest of a tag; quoted values may hold its closing sign.
REST_OF_TAG = re.compile(r"(?:[^>\"']|\"[^\"]*\"|'[^']*')*+>")
# Tags whose quotes do not close before a page stops being believed in its quotes; each costs a look at the whole rest.
BROKEN_TAGS = 50
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.IGNORECASE)
# Elements whose content is not text of the page.
RAW = {"head", "iframe", "math", "noscript", "object", "script", "style", "svg", "template", "textarea", "title"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img",
    "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u",
    "var", "wbr",
}
BLOCK = {
    "address", "blockquote", "caption", "center", "dd", "details", "div", "dl", "dt", "figcaption", "figure", "h1", "h2", "h3",
    "h4", "h5", "h6", "legend", "li", "ol", "p", "pre", "section", "summary", "table", "tbody", "td", "tfoot", "th", "thead",
    "tr", "ul",
}
# Elements, and words in class, id or role, by which parts say that they are not the article.
SIDE_ELEMENTS = {"aside", "button", "dialog", "fieldset", "footer", "form", "header", "menu", "nav", "select"}
SIDE_NAMES = {
    "ad", "ads", "advert", "advertisement", "alert", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
    "complementary", "consent", "contentinfo", "cookie", "cookies", "copyright", "disqus", "footer", "header", "login",
    "masthead", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "pager", "pagination", "popup",
    "promo", "related", "search", "share", "sharing", "sidebar", "signup", "social", "sponsor", "sponsored", "subscribe",
    "toolbar", "widget",
}
# Parts that are never a wrapper around the text, however long they are.
ALWAYS_SIDE = {"aside", "button", "dialog", "footer", "header", "menu", "nav", "select"}
ALWAYS_SIDE_NAMES = {
    "ad", "ads", "advert", "advertisement", "comment", "comments", "cookie", "cookies", "disqus", "promo", "sponsor", "sponsored",
}
# Such names tell what a wrapper has beside its text, as "has-sidebar" does, not what it is.
DESCRIPTIONS = re.compile(r"(?<![^\s\"'])(?:has|no|with|without)[-_][^\s\"']+")
PAGE = {"article", "body", "html", "main"}
NAMED = INLINE | BLOCK | RAW | VOID | SIDE_ELEMENTS | PAGE
WORD, LINK_WORD, SIDE_WORD = "word", "word in a link", "word in a side part"


# The weights that a kind may take, whatever was learnt: a link or an advert inside an article must not end it.
BOUNDS = {WORD: (0.05, 9.0), LINK_WORD: (-1.0, 0.0), SIDE_WORD: (-0.05, 0.0)}
TAG_BOUNDS = (-3.0, -0.01)


def _tags(page: str) -> Iterator[tuple[int, int, bool, str, str]]:
    """Start, end, closing or not, name and attributes of every tag; comments and declarations have no name.

    Each step goes on behind the last, so broken markup takes no longer than sound one.
    """
    at, broken = 0, 0
    while found := MARKUP.search(page, at):
        start, at = found.span()
        if not found[0].startswith("<!--"):
            rest = REST_OF_TAG.match(page, at) if broken < BROKEN_TAGS else None
            broken += rest is None
            end = rest.end() if rest else page.find(">", at) + 1
            if not end:
                return
            at = end
        yield start, at, bool(found[1]), (found[2] or "").lower(), page[found.end() : at - 1]
        if not found[1] and (found[2] or "").lower() in RAW:
            close = re.compile(f"</{re.escape(found[2])}", re.IGNORECASE).search(page, at)
            at = close.start() if close else len(page)


def page_parts(page: str) -> list[tuple[str, str, bool]]:
    """The page as ``(kind, text, inside an article element)``; the text of a tag is its name.

    A ``main`` or ``article`` element is text even where a side part encloses it,
    but not an article that is itself named a comment, an advert or the like. A
    form, or a part with a name such as "widget" or "search-page", that holds
    more than half of the page's words is a wrapper around the text, not a side part.
    """
    opened: list[tuple[str, int]] = []  # name, side part around it
    depth: Counter[str] = Counter()
    around, always, words = [0], [False], [0]  # of every side part: the one around it, and its words
    parts: list[tuple[str, str, bool, int]] = []
    side = at = 0

    def text_until(end: int) -> None:
        if end > at:
            parts.append((LINK_WORD if depth["a"] else WORD, page[at:end], depth["article"] + depth["main"] > 0, side))
            words[side] += len(page[at:end].split())

    raw = ""
    for start, end, closing, name, attributes in _tags(page):
        if not raw:
            text_until(start)
        at, raw = end, ""
        if not name:
            continue
        inside = depth["article"] + depth["main"] > 0
        if closing:
            while depth[name]:
                last, side = opened.pop()
                depth[last] -= 1
                if last == name:
                    break
        elif name in RAW:
            raw = name
        elif name not in VOID:
            values = (DESCRIPTIONS.sub("", v.lower()) for v in NAMES.findall(attributes))
            own = {w for v in values for w in re.split("[^a-z0-9]+", v)}
            opened.append((name, side))
            depth[name] += 1
            if name == "main" or name == "article" and SIDE_NAMES.isdisjoint(own):
                side = 0  # until it closes
            elif name not in PAGE and (name in SIDE_ELEMENTS or not SIDE_NAMES.isdisjoint(own)) or name == "article":
                around.append(side)
                always.append(name in ALWAYS_SIDE or not ALWAYS_SIDE_NAMES.isdisjoint(own))
                words.append(0)
                side = len(around) - 1
        parts.append(("tag", name, inside, 0))
    if not raw:
        text_until(len(page))

    total = sum(words)
    for i in range(len(words) - 1, 0, -1):
        words[around[i]] += words[i]
    beside = [False]
    for i in range(1, len(words)):
        beside.append(always[i] or 2 * words[i] <= total or beside[around[i]])
    return [(SIDE_WORD if kind != "tag" and beside[side] else kind, text, inside) for kind, text, inside, side in parts]


def extract_main_text(page: str, weights: dict[str, float]) -> str:
    """Text of the best contiguous run of ``page``; empty if no run has a positive sum.

    Character references are decoded, white space inside a block becomes one
    space, and blocks are joined by two line feeds.
    """
    parts = page_parts(page)
    best = total = 0.0
    start = first = last = 0
    for i, (kind, text, _) in enumerate(parts):
        if kind == "tag":
            total += weights.get(f"tag {text}", weights["tag other"])
        else:
            total += weights[kind] * len(text.split())
        if total > best:
            best, first, last = total, start, i + 1
        if total <= 0:
            total, start = 0.0, i + 1
    blocks, held = [], []
    for kind, text, _ in [*parts[first:last], ("tag", "p", False)]:
        if kind in (WORD, LINK_WORD):
            held.append(html.unescape(text))
        elif kind == "tag" and text == "br":
            held.append(" ")
        elif kind == "tag" and text not in INLINE:
            block = " ".join("".join(held).split())
            if block:
                blocks.append(block)
            held = []
    return "\n\n".join(blocks)


def learn_weights(pages: DataFrame, html_col: str = "html") -> dict[str, float]:
    """Log ratio of how often words and tags occur inside and outside the article of pages that mark it.

    Pages without an ``article`` or ``main`` element teach nothing. Spark adds
    up the counts of some hundred kinds. Without any labelled page the bounds
    of each kind give the weights.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        inside: Counter[str] = Counter()
        outside: Counter[str] = Counter()
        for batch in batches:
            for page in batch.column(0):
                parts = page_parts(page.as_py() or "")
                if any(within for _, _, within in parts):
                    for kind, text, within in parts:
                        name = f"tag {text if text in NAMED else 'other'}" if kind == "tag" else kind
                        (inside if within else outside)[name] += 1 if kind == "tag" else len(text.split())
        kinds = list(inside | outside)
        arrays = [pa.array(kinds, pa.string()), *(pa.array([c[k] for k in kinds], pa.int64()) for c in (inside, outside))]
        yield pa.record_batch(arrays, names=["kind", "inside", "outside"])

    sums = pages.select(html_col).mapInArrow(counted, "kind string, inside long, outside long").groupBy("kind")
    counts = {kind: (a, b) for kind, a, b in sums.agg(F.sum("inside"), F.sum("outside")).collect()}
    all_in, all_out = (sum(c[i] for c in counts.values()) + len(counts) + 1 for i in (0, 1))
    weights = {}
    for kind in {*counts, WORD, LINK_WORD, SIDE_WORD, "tag other"}:
        within, without = counts.get(kind, (0, 0))
        low, high = BOUNDS.get(kind, TAG_BOUNDS)
        weights[kind] = min(high, max(low, log((within + 1) / all_in) - log((without + 1) / all_out)))
    return weights


def with_main_text(pages: DataFrame, weights: dict[str, float] | None = None, html_col: str = "html") -> DataFrame:
    """Add ``text``, the main text of each whole page; a null page has an empty text.

    A column already called ``text`` is replaced; other columns and repeated
    rows stay. ``weights`` come from ``learn_weights`` over the same pages
    unless given.
    """
    weights = weights or learn_weights(pages, html_col)

    @F.pandas_udf("string")
    def main_text(column):
        return column.map(lambda page: extract_main_text(page or "", weights))

    return pages.withColumn("text", main_text(html_col))
