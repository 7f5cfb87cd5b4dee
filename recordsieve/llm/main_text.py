"""Main text of web pages by line-block distribution.

A page's markup is stripped into blocks, in page order. Each block weighs as
much as its text is long, or nothing where most of it is links or where the
markup says that it is navigation, advertising, a form and the like. Such a mark
doesn't count on an element that holds most of the page's text, which is then
a wrapper around the article. Summed over a sliding window of blocks, the
weights surge where the article begins and dive where it ends; the blocks
between are its text, and so are short ones close to them. Where an element
marked as the main part or an article holds most of the text, only its blocks
are looked at.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordsieve.llm.tables import hand_over_texts

WINDOW = 3
#: A window surges from this many characters on and dives below them.
SURGE_CHARS = 80
#: A marked element is the article, or a wrapper around it, if it holds this share of the text around it.
MOST = 0.75

_TAG = re.compile(
    r"""<(?:!--.*?(?:--!?>|\Z)|[!?][^>]*>|(/?)([a-zA-Z][^\s/>]*)((?:[^<>"']++|"[^"]*+"|'[^']*+')*+)>|(/?)([a-zA-Z][^\s/>]*)([^<>]*)(?:>|(?=<)|\Z))""",
    re.S,
)
_ATTRIBUTE = re.compile(r"""([^\s=/"']+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"']+))?""")

# Elements whose content is not page text.
_SILENT = frozenset("script style noscript template textarea iframe svg math object select title xmp noembed noframes".split())
_BLOCKS = frozenset(
    "address article aside blockquote body button caption center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol optgroup option p pre search section summary table tbody td "
    "tfoot th thead tr ul".split()
)
_EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# A start tag of these ends an open element of the same kind.
_SELF_ENDING = frozenset("p li dt dd tr td th option".split())
_SIDE = frozenset("nav aside footer menu dialog button search".split())
_SIDE_ROLES = frozenset("navigation banner contentinfo complementary search form dialog alert alertdialog menu menubar toolbar tablist".split())
# Words in class and id names that mark what is not the article.
_SIDE_NAMES = frozenset(
    "ad ads adv advert adverts advertisement advertisements advertising sponsor sponsored sponsors promo promotion banner banners menu nav navbar "
    "navigation breadcrumb breadcrumbs sidebar sidebars header masthead footer comment comments commentlist respond disqus reply replies cookie "
    "cookies consent gdpr notice notices alert popup modal overlay newsletter subscribe subscription signup login share sharing social related "
    "recommended recommendations widget widgets toolbar pagination pager copyright disclaimer".split()
)
_COMMENT_NAMES = frozenset("comment comments commentlist respond disqus reply replies".split())
_MAIN_NAMES = frozenset("article content main post entry story body text".split())
# Words before a side name that tell of the page's layout instead.
_LAYOUT = frozenset("no has with without hide is".split())

# What an element is marked as. Side matter by its name alone, or a form, can
# also be a wrapper around the whole page.
_NOTHING, _MAIN, _NAMED_SIDE, _SIDE_MATTER = range(4)


@dataclass
class _Element:
    tag: str
    mark: int  # number of the innermost marked element around its text
    article: bool


@dataclass
class _Block:
    mark: int
    parts: list[str] = field(default_factory=list)
    linked: int = 0


@dataclass
class Line:
    """A block of text."""

    text: str
    linked: int  # characters in links
    mark: int  # number of the innermost marked element around it

    @property
    def plain(self) -> int:
        return 0 if self.linked * 2 > len(self.text) else len(self.text)


def _side_names(names: str) -> set[str]:
    """The parts of class and id names that mark side matter: ``sidebar`` in
    ``left-sidebar``, but none in ``no-sidebar`` or ``entry-header``."""
    found = set()
    for name in names.split():
        parts = re.findall(r"[a-z]+", name)
        for before, part in zip(["", *parts], parts):
            if part in _SIDE_NAMES and before not in _LAYOUT and not (part == "header" and _MAIN_NAMES & set(parts)):
                found.add(part)
    return found


def _kind(tag: str, attributes: str, in_article: bool) -> int:
    """What an element's tag and attributes mark it as."""
    found = {k.lower(): v.strip("\"'").lower() for k, v in _ATTRIBUTE.findall(attributes)} if attributes.strip() else {}
    role = found.get("role", "")
    names = _side_names(f"{found.get('class', '')} {found.get('id', '')}") if tag not in ("html", "body", "main") else set()
    hidden = "hidden" in found or "display:none" in found.get("style", "").replace(" ", "") or found.get("aria-hidden") == "true"
    if tag in _SIDE or tag == "header" and not in_article or role in _SIDE_ROLES - {"form"} or names & _COMMENT_NAMES or hidden:
        return _SIDE_MATTER
    if names or tag in ("form", "fieldset") or role == "form":
        return _NAMED_SIDE
    return _MAIN if tag in ("article", "main") or role == "main" or "articlebody" in found.get("itemprop", "") else _NOTHING


def blocks(html: str) -> tuple[list[Line], list[tuple[int, int]]]:
    """The page's blocks of text, and its marked elements by number, each with
    what it is marked as and the number of the one around it."""
    marks = [(_NOTHING, 0)]
    stack = [_Element("", 0, False)]
    found = [_Block(0)]
    link, at = False, 0

    def add(text: str) -> None:
        if text:
            if found[-1].mark != stack[-1].mark:
                found.append(_Block(stack[-1].mark))
            text = unescape(text)
            found[-1].parts.append(text)
            found[-1].linked += len(text) if link else 0

    while (tag := _TAG.search(html, at)) is not None:
        add(html[at : tag.start()])
        at = tag.end()
        closing, name, attributes = (tag[1], tag[2], tag[3]) if tag[2] else (tag[4], tag[5], tag[6])
        if not name:
            continue
        name = name.lower()
        if name in _SILENT:
            if not closing and not attributes.endswith("/"):
                end = re.compile(rf"</{re.escape(name)}\b[^>]*>?", re.I).search(html, at)
                at = end.end() if end else len(html)
            continue
        if name == "a":
            link = not closing
        if name == "br":
            add(" ")
        if name in _BLOCKS:
            found.append(_Block(stack[-1].mark))
        if closing:
            where = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == name), 0)
            if where:
                del stack[where:]
        elif name not in _EMPTY:
            if name in _BLOCKS and stack[-1].tag == "p" or name in _SELF_ENDING and stack[-1].tag == name:
                stack.pop()
            around = stack[-1]
            if kind := _kind(name, attributes, around.article):
                marks.append((kind, around.mark))
            if kind or name in _BLOCKS:
                stack.append(_Element(name, len(marks) - 1 if kind else around.mark, around.article or name == "article"))
    add(html[at:])
    lines = (Line(" ".join("".join(b.parts).split()), b.linked, b.mark) for b in found)
    return [line for line in lines if line.text], marks


def _held(weights: list[tuple[int, int]], marks: list[tuple[int, int]]) -> list[int]:
    """How much of the text each marked element holds, those in it included."""
    held = [0] * len(marks)
    for mark, weight in weights:
        held[mark] += weight
    for mark in range(len(marks) - 1, 0, -1):
        held[marks[mark][1]] += held[mark]
    return held


def _weighed(lines: list[Line], marks: list[tuple[int, int]]) -> tuple[list[tuple[Line, int]], int]:
    """The blocks of the article's element with their weights, and its number,
    which is 0 if that is the page."""
    held = _held([(line.mark, line.plain) for line in lines], marks)
    side = [False] * len(marks)
    for mark, (kind, around) in enumerate(marks[1:], 1):
        side[mark] = side[around] or kind == _SIDE_MATTER or kind == _NAMED_SIDE and held[mark] < MOST * held[0]
    weights = [0 if side[line.mark] else line.plain for line in lines]
    held = _held([(line.mark, weight) for line, weight in zip(lines, weights)], marks)
    article, inside = 0, [True] * len(marks)
    for mark, (kind, around) in enumerate(marks[1:], 1):
        inside[mark] = inside[around]
        if inside[mark] and kind == _MAIN and held[mark] and held[mark] >= MOST * held[article]:
            article, inside[:mark] = mark, [False] * mark
    return [(line, weight) for line, weight in zip(lines, weights) if inside[line.mark] and not (article and side[line.mark])], article


def main_text(html: str | None) -> str:
    """The article of a page, one line per block; empty if it has none."""
    found, article = _weighed(*blocks(html)) if html else ([], 0)
    weights = [weight for _, weight in found]
    surge = min(SURGE_CHARS, sum(weights))
    if not surge:
        return ""
    sums = [sum(weights[i : i + WINDOW]) for i in range(len(weights))]
    high = [i for i, total in enumerate(sums) if total >= surge] or [sums.index(max(sums))]
    dense = [i for i in range(high[0], min(high[-1] + WINDOW, len(found))) if weights[i]]
    begin, end = dense[0], dense[-1] + 1
    # Short text close to the article belongs to it, unless links or side matter
    # fill a window between them.
    while near := [i for i in range(max(0, begin - WINDOW), begin) if weights[i]]:
        begin = near[0]
    while near := [i for i in range(end, min(end + WINDOW, len(found))) if weights[i]]:
        end = near[-1] + 1
    return "\n".join(line.text for line, weight in found[begin:end] if weight or article and line.mark == article)


def extract(pages: DataFrame, html: str = "html", to: str = "text") -> DataFrame:
    """Add the main text of each page. A null, empty or text-free page gives an
    empty text. All other columns are kept."""

    hand_over_texts(pages)
    @F.pandas_udf("string")
    def article(source: pd.Series) -> pd.Series:
        return source.map(main_text, na_action=None)

    return pages.withColumn(to, article(F.col(html)))
