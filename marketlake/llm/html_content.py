"""Main text of web pages, by minimum cut between content and boilerplate.

A page is cut into blocks of text at its block-level tags.  A linear classifier
gives each block a score from what encloses it (menus, footers, adverts,
articles), its links and its length: positive for content, negative for
boilerplate.  Labelling a block against its score costs that score.  Labelling
two close blocks differently costs as well: neighbours in the page, and successive
blocks of one element.  So short lines within an article stay, though by
themselves they look like a menu, and a sentence among links goes.
The cheapest labelling is a minimum cut.  It is found by pushing flow from
content to boilerplate along the shortest open paths until none is left.

All work on a page happens in one call; pages are independent of each other.

Defined results: a null or empty page gives an empty text; markup that is
never closed ends with the page; character references are decoded; white
space within a block becomes one blank.
"""

from __future__ import annotations

import re
from collections import deque
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

#: A comment, a declaration, or a tag: its closing slash, name and attributes.
MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^'">])*+|[^>]*)(?:>|\Z)""", re.DOTALL
)
#: Elements whose content is not markup, or is never shown as text.
SKIPPED = {"script", "style", "template", "noscript", "textarea", "title", "svg", "iframe", "select", "object", "canvas", "annotation", "annotation-xml"}
#: Elements that hold other blocks.
CONTAINERS = {
    "html", "body", "div", "section", "article", "main", "nav", "header", "footer", "aside", "form", "fieldset", "ul", "ol",
    "dl", "table", "blockquote", "figure", "details", "dialog", "menu", "button", "address", "td", "th",
}
#: Elements that begin and end a block of text.
BREAKS = CONTAINERS | {
    "p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "dt", "dd", "tr", "thead", "tbody", "tfoot", "caption", "pre", "hr",
    "figcaption", "summary", "legend", "head", "option", "optgroup",
}
#: How strongly an element speaks for content, and against it.
CONTENT_TAGS = {"article": 4.0, "main": 3.0}
BOILERPLATE_TAGS = {
    "nav": -9.0, "footer": -9.0, "aside": -9.0, "form": -9.0, "menu": -9.0, "button": -9.0, "dialog": -9.0, "header": -7.0,
}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
BOILERPLATE_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "dialog", "alert", "menu", "menubar"}
#: What the words of a class or id say against content.  Only the first group outweighs
#: an article around it; text in the others stays there unless it consists of links.
BOILERPLATE_NAMES = {
    -9.0: "ad ads advert adverts advertisement sponsor sponsored promo cookie cookies consent popup modal newsletter subscribe"
    " signup login sidebar comment comments commentlist replies reply disqus skip",
    -7.0: "banner footer header",
    -5.0: "nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar share sharing social related recommended hidden",
    -3.0: "notice alert widget side",
}
NAME_SCORES = {word: score for score, words in BOILERPLATE_NAMES.items() for word in words.split()}
#: Words that name an article, and words that say nothing of what an element holds.
ARTICLE_NAMES = {"article", "content", "entry", "post", "story"}
ARTICLE_NAME = 3.0
PLAIN_NAMES = set("area bar block bottom box column container group inner item items left link links list main page posts"
                  " primary right row secondary section site text thread title top wrapper".split())
NAME_PARTS = re.compile(r"[A-Z]?[^\W\d_A-Z]+|[A-Z]+")
ATTRIBUTE = re.compile(r"""([a-zA-Z-]+)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))|\b(hidden)\b""")
NEIGHBOURS = 0.6
SAME_ELEMENT = 0.8


@dataclass
class Element:
    """An open element that holds blocks, with what it and those around it say
    for content (the strongest counts), against it (all add up), and how much of
    the latter comes from forms."""

    tag: str
    content: float = 0.0
    against: float = 0.0
    forms: float = 0.0
    last_block: int = -1


@dataclass
class Page:
    """The blocks of a page, their scores, and the costs of parting them."""

    texts: list[str] = field(default_factory=list)
    scores: list[float] = field(default_factory=list)
    ties: list[tuple[int, int, float]] = field(default_factory=list)


@lru_cache(maxsize=10_000)
def name_scores(value: str, in_article: bool) -> tuple[float, float]:
    """What a class or id says for content and against it.

    A name counts only if all its words are known: ``related-posts`` does, but
    ``related-work``, ``ad-hoc`` and ``side-by-side`` do not.  The header of an
    article belongs to it."""
    content = against = 0.0
    for name in value.split():
        words = {word.lower() for word in NAME_PARTS.findall(name)}
        if not words or not words <= NAME_SCORES.keys() | ARTICLE_NAMES | PLAIN_NAMES:
            continue
        if "header" in words and (in_article or words & ARTICLE_NAMES):
            continue
        worst = min(NAME_SCORES.get(word, 0.0) for word in words)
        against = min(against, worst)
        if not worst and words & ARTICLE_NAMES:
            content = ARTICLE_NAME
    return content, against


def element_scores(tag: str, attributes: str, in_article: bool) -> tuple[float, float]:
    """What an element says for its blocks being content, and against it."""
    content = CONTENT_TAGS.get(tag, 0.0)
    against = 0.0 if tag == "header" and in_article else BOILERPLATE_TAGS.get(tag, 0.0)
    if attributes.strip():
        for name, *values, hidden in ATTRIBUTE.findall(attributes):
            name, value = name.lower(), "".join(values)
            if hidden or (name == "aria-hidden" and value == "true") or (name == "style" and "display:none" in value.replace(" ", "")):
                against -= 12.0
            elif name == "role" and value.lower() in BOILERPLATE_ROLES:
                against -= 9.0
            # The id of a heading is an anchor made from its words.
            elif (name == "class" or name == "id" and tag not in HEADINGS) and tag not in ("html", "body", "article", "main"):
                named, unnamed = name_scores(value, in_article)
                content, against = max(content, named), against + unnamed
    return content, against


def text_score(text: str, linked: int, heading: bool) -> float:
    """What a block's own text says: long and ending like a sentence, or links."""
    return min(len(text) / 80, 2.0) - 0.6 - 4.0 * linked / len(text) + (1.0 if heading else 0.0) + (0.4 if text[-1] in ".!?…:;\"" else 0.0)


def read_page(html: str) -> Page:
    """Cut a page into scored blocks."""
    page, stack = Page(), [Element("")]
    pieces: list[str] = []
    linked, in_link, heading, own = 0, False, False, 0.0
    at, size = 0, len(html)

    def close_block() -> None:
        nonlocal linked, pieces
        if pieces:
            text = " ".join(unescape("".join(pieces)).split())
            if text:
                block, holder = len(page.texts), stack[-1]
                page.texts.append(text)
                page.scores.append(holder.content + holder.against + own + text_score(text, min(linked, len(text)), heading))
                if block:
                    page.ties.append((block - 1, block, NEIGHBOURS))
                if holder.last_block >= 0:
                    page.ties.append((holder.last_block, block, SAME_ELEMENT))
                holder.last_block = block
            pieces, linked = [], 0

    while at < size:
        found = MARKUP.search(html, at)
        start = found.start() if found else size
        if start > at:
            pieces.append(html[at:start])
            if in_link:
                linked += start - at
        if not found:
            break
        at = found.end()
        closing, tag, attributes = found.groups()
        if tag is None:
            continue
        tag = tag.lower()
        if tag in SKIPPED and not closing:
            if not attributes.endswith("/"):
                end = re.compile(rf"</{tag}\b[^>]*>", re.IGNORECASE).search(html, at)
                at = end.end() if end else size
            continue
        if tag == "a":
            in_link = not closing
        elif tag in ("br", "wbr"):
            pieces.append(" " if tag == "br" else "")
        elif tag in BREAKS:
            close_block()
            in_link, heading = False, not closing and tag in ("h1", "h2", "h3")
            own, inside = 0.0, stack[-1]
            if not closing:
                content, against = element_scores(tag, attributes, inside.content > 0)
                if tag not in CONTAINERS:
                    own = against
                else:
                    forms = inside.forms + (BOILERPLATE_TAGS[tag] if tag == "form" else 0.0)
                    if tag in CONTENT_TAGS:
                        # A form around a whole page says nothing about its article.
                        against, forms = against - forms, 0.0
                    stack.append(Element(tag, max(inside.content, content), inside.against + against, forms))
            elif tag in CONTAINERS:
                depth = next((d for d in range(len(stack) - 1, 0, -1) if stack[d].tag == tag), 0)
                if depth:
                    del stack[depth:]
    close_block()
    return page


def content_side(scores: list[float], ties: list[tuple[int, int, float]]) -> list[bool]:
    """Which blocks the minimum cut leaves with the content.

    ``scores`` are the net capacities from the source (positive) or to the
    sink (negative), ``ties`` the capacities between blocks, both ways.  When a
    block's supply finds no open path to a demand, all it reaches is content
    for good, and later searches leave that part out."""
    supply, settled = list(scores), [False] * len(scores)
    room: list[dict[int, float]] = [{} for _ in scores]
    for a, b, cost in ties:
        room[a][b] = room[a].get(b, 0.0) + cost
        room[b][a] = room[b].get(a, 0.0) + cost
    tiny = 1e-9
    for source in range(len(scores)):
        while supply[source] > tiny and not settled[source]:
            came, queue, target = {source: source}, deque([source]), -1
            while queue and target < 0:
                block = queue.popleft()
                for near, free in room[block].items():
                    if free > tiny and near not in came and not settled[near]:
                        came[near] = block
                        if supply[near] < -tiny:
                            target = near
                            break
                        queue.append(near)
            if target < 0:
                for block in came:
                    settled[block] = True
                break
            path, block = [], target
            while block != source:
                path.append((came[block], block))
                block = came[block]
            flow = min(supply[source], -supply[target], *(room[a][b] for a, b in path))
            for a, b in path:
                room[a][b] -= flow
                room[b][a] += flow
            supply[source] -= flow
            supply[target] += flow
    return settled


def main_text(html: str | None) -> str:
    """The main text of a whole page, its blocks parted by an empty line."""
    if not html:
        return ""
    page = read_page(html)
    content = content_side(page.scores, page.ties)
    return "\n\n".join(text for text, keep in zip(page.texts, content) if keep)


def extracted_text(html: Column | str) -> Column:
    """``main_text`` of a column of pages."""

    @pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pages.map(main_text, na_action=None)

    return extract(F.col(html) if isinstance(html, str) else html)
