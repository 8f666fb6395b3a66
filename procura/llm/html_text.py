"""Main text of web pages: paragraphs give points to the elements around them, the best element wins."""

from __future__ import annotations

import re
from collections import Counter
from html import unescape

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|title|textarea|svg|iframe|select|button)\b[^>]*+>.*?(?:</\1\s*+>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*+)((?:[^>\"']|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|<[/!?a-z][^>]*+(?:>|\Z)", re.I | re.S)
_ATTRIBUTE = re.compile(r"""(?:^|\s)(class|id|role|hidden|aria-hidden|style)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""", re.I)

# Elements that end a run of text; all others are inline.
BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog div dl dt fieldset
figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol p pre search
section summary table tbody td tfoot th thead tr ul""".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Elements, roles and words of a class or id that mark what is not part of an article.
BOILERPLATE_TAGS = frozenset("aside dialog fieldset footer form head menu nav search".split())
BOILERPLATE_ROLES = frozenset("alert banner complementary contentinfo dialog form menu navigation search".split())
BOILERPLATE_WORDS = frozenset("""ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs
comment comments consent cookie cookies disqus footer form login masthead menu modal nav navbar navigation newsletter
notice notices pagination popup promo promotion related reply replies search share sharing sidebar signup social
sponsor sponsored subscribe toolbar widget""".split())
# What readers write may be longer than the article, so it counts as the article only with the page's title in it.
READER_WORDS = frozenset("comment comments disqus reply replies".split())
SINGLE_TAGS = frozenset("p h1 h2 h3 h4 h5 h6".split())
# Elements whose end tag may be left out, with the open elements that their start tag ends.
ENDED_BY_START = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
                  "td": {"td", "th"}, "th": {"td", "th"}}
PARAGRAPH_LENGTH = 25  # shorter runs of text give no points
LEVELS = 20  # elements above a run of text that it gives points to
MARKED_WEIGHT = 0.2  # of points in an element that its class or id marks, but that is too large to leave out


class _Element:
    __slots__ = ("tag", "parent", "skipped", "marks", "article", "points", "text", "linked")

    def __init__(self, tag: str, parent: "_Element | None", skipped: bool, marks: frozenset[str] = frozenset()) -> None:
        self.tag, self.parent, self.skipped, self.marks = tag, parent, skipped, marks
        self.points, self.text, self.linked = 0.0, 0, 0
        # The outermost article around it, if any.
        self.article = parent and parent.article or (self if tag in ("article", "main") else None)


def _is_boilerplate(tag: str, attributes: str, in_article: bool) -> bool:
    if tag in BOILERPLATE_TAGS or tag == "header" and not in_article:
        return True
    if not attributes or tag in ("html", "body", "article", "main"):
        return False
    for name, value in _ATTRIBUTE.findall(attributes):
        name, value = name.lower(), value.strip("\"'").lower()
        if name == "hidden" or name == "aria-hidden" and value == "true" or name == "role" and value in BOILERPLATE_ROLES:
            return True
        if name == "style" and re.search(r"display\s*:\s*none|visibility\s*:\s*hidden", value):
            return True
    return False


def _words(name: str) -> set[str]:
    return set(re.split(r"[^a-z]+", name))


def _marks(tag: str, attributes: str) -> set[str]:
    """Class names and ids with a word for what is not part of an article."""
    if not attributes or tag in ("html", "body", "article", "main"):
        return set()
    names = {own for name, value in _ATTRIBUTE.findall(attributes) if name.lower() in ("class", "id")
             for own in value.strip("\"'").lower().split()}
    if tag in SINGLE_TAGS:  # their names may tell what the text is about, as "related-work" or "share-price"
        return names & BOILERPLATE_WORDS
    return {own for own in names if not BOILERPLATE_WORDS.isdisjoint(_words(own))}


def _without_marked(blocks: list[tuple[_Element, str, int]]) -> list[tuple[_Element, str, int]]:
    """``blocks`` outside marked elements; a mark over most of the page's paragraphs does not count."""
    lengths: Counter[str] = Counter()
    total, titled = 0, set()
    for element, text, _ in blocks:
        if element.tag == "h1":
            titled |= element.marks
        if len(text) >= PARAGRAPH_LENGTH:
            total += len(text)
            for mark in element.marks:
                lengths[mark] += len(text)
    large = {mark for mark, length in lengths.items() if 2 * length > total and (
        length == total or mark in titled or READER_WORDS.isdisjoint(_words(mark)))}
    return [block for block in blocks if block[0].marks <= large]


def main_text(html: str | None) -> str:
    """The article of a page: its blocks of text in page order, one per line.

    Every run of text of some length gives a point, one more per comma and up to three for its length,
    to the element that holds it, half of them to the next one up and less to those above.  The sum is
    discounted by the share of text in links.  The element with most points is the article, with all next
    to it that are not mostly links; inside an ``article`` or ``main`` element it is all of that.
    Menus, forms, notices, comments and the like are left out by element, role, class or id.  A class or
    id that marks most of the page's paragraphs only lowers their points.
    """
    html = html or ""
    root = here = _Element("", None, False)
    elements = [root]
    blocks: list[tuple[_Element, str, int]] = []
    run: list[str] = []
    linked, in_link, at = 0, False, 0

    def end_run() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(run)).split()) if run else ""
        run.clear()
        if text and not here.skipped:
            blocks.append((here, text, min(linked, len(text))))
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        run.append(text)
        if in_link:
            linked += len(text.strip())

    for token in _TOKEN.finditer(html):
        if token.start() > at:
            add(html[at:token.start()])
        at = token.end()
        tag = (token[3] or "").lower()
        if tag == "a":
            in_link = not token[2]
        elif tag == "br":
            run.append(" ")
        if tag not in BLOCKS:
            continue
        end_run()
        if token[2]:
            element = here
            while element is not root and element.tag != tag:
                element = element.parent
            if element is not root:
                here = element.parent
            continue
        if here.tag == "p":
            here = here.parent
        while here.tag in ENDED_BY_START.get(tag, ()):
            here = here.parent
        if tag in VOID:
            continue
        marks = _marks(tag, token[4])
        here = _Element(tag, here, here.skipped or _is_boilerplate(tag, token[4], here.article is not None),
                        here.marks | marks if marks else here.marks)
        elements.append(here)
    if at < len(html):
        add(html[at:])
    end_run()
    blocks = _without_marked(blocks)
    if not blocks:
        return ""

    for holder, text, in_links in blocks:
        points = 1 + text.count(",") + min(len(text) / 100, 3) if len(text) >= PARAGRAPH_LENGTH else 0
        points *= MARKED_WEIGHT if holder.marks else 1
        element, level = holder.parent if holder.tag == "p" else holder, 0
        while element is not None and level < LEVELS:
            element.points += points / (1 if level == 0 else 2 if level == 1 else 3 * level)
            element, level = element.parent, level + 1
        holder.text += len(text)
        holder.linked += in_links
    for element in reversed(elements[1:]):  # those inside come after those around them
        element.parent.text += element.text
        element.parent.linked += element.linked

    holders = [element for element in elements if element.text]
    best = max((e for e in holders if e.tag != "p" or e.parent is root),
               key=lambda e: e.points * (1 - e.linked / max(1, e.text)))
    if best.points == 0:
        best = root
    kept = {id(best.article or best)}
    if best.article is None and best.parent is not None:
        kept |= {id(e) for e in holders if e.parent is best.parent and 3 * e.linked < e.text}
    for element in elements[1:]:
        if id(element.parent) in kept:
            kept.add(id(element))
    return "\n".join(text for element, text, _ in blocks if id(element) in kept)


def article_text(html: Column) -> Column:
    """:func:`main_text` of a column of pages."""
    def extract(pages: pd.Series) -> pd.Series:
        return pd.Series([main_text(page) for page in pages], dtype=object)

    return F.pandas_udf(extract, "string")(html)


def page_articles(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` (code points) per row of ``pages(page_id, url, html)``.

    A page that is NULL, empty or without text gives an empty text.  Other columns are ignored.
    """
    return pages.select("page_id", "url", article_text(F.col("html")).alias("text")).withColumn(
        "n_chars", F.char_length("text").cast("long"))


def article_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article of every page."""
    return page_articles(spark.read.parquet(f"{folder}/pages.parquet"))
