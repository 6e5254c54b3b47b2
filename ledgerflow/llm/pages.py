"""Main text of web pages, found with tag-path ratios.

A page is read as a sequence of text blocks, each with the path of tags from
the root to it. For every path, the mean length of its blocks (links aside) and the
mean number of their punctuation marks are taken. Both are smoothed over
neighbouring blocks and fused to one score. Articles have long, punctuated
blocks that share few paths; whatever scores far below the best is not part of
them. An ``article`` element with one block over the threshold is taken whole.
Elsewhere, the smallest container (a ``div``, say) around all such blocks and
their headline is, so short paragraphs, lists and tables between and beside them stay.

Elements that are never part of an article are left out before: by tag (menus,
scripts) or by the words in their class and id (adverts, comments, notices).
Such words can also stand on an article or on what is around it (a topic, a
layout), and whole pages can stand in a form. So an ``article`` or ``main`` element
and whatever holds most of the text are not left out for their name; there the
scores decide. Only a discussion that follows other prose is. Null and empty pages have an empty text; broken markup is read like
browsers do, as far as it matters for text. Other columns pass through.
"""

from __future__ import annotations

import re
from collections import defaultdict
from functools import lru_cache
from html import unescape
from os.path import commonprefix
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements whose content is no markup, up to their end tag.
_RAW = "script|style|title|textarea|noscript|iframe|template|xmp"
_TOKEN = re.compile(
    rf"""<!--.*?(?:-->|\Z)|<(?:{_RAW})\b.*?(?:</(?:{_RAW})\s*>|\Z)"""
    r"""|<(?P<close>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>"']|"[^"]*"|'[^']*')*+)>|<[a-z/!?][^>]*(?:>|\Z)""",
    re.IGNORECASE | re.DOTALL,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:[\s=/]|$)|display\s*:\s*none""", re.IGNORECASE)

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre section select summary table tbody td tfoot th thead tr ul".split()
)
CONTAINERS = frozenset("body div section td article main".split())
#: Elements that a new element of the same kind ends.
_ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
#: Elements that keep an end tag inside them from ending what is around them.
_SCOPES = frozenset("html body div section article main table td th ul ol dl form aside nav header footer blockquote".split())

LEFT_OUT_TAGS = frozenset("nav header footer aside button select option label svg canvas object audio video dialog menu".split())
LEFT_OUT_NAMES = frozenset(
    "ad ads advert adverts advertisement advertisements advertising sponsor sponsored promo promotion banner "
    "cookie cookies consent gdpr notice notices alert popup modal overlay newsletter subscribe subscription signup paywall "
    "comment comments commentlist respond response responses reply replies disqus discussion "
    "sidebar widget widgets related recommended recommendations trending teaser share sharing social "
    "menu nav navbar navigation breadcrumb breadcrumbs pagination pager header masthead topbar footer copyright "
    "login search form toolbar complementary contentinfo".split()
)
#: Those of them that name what readers add, which can be longer than the article.
DISCUSSION_NAMES = frozenset("comment comments commentlist respond response responses reply replies disqus discussion".split())
#: Words before such a name that make it say something else: ``no-sidebar``, ``entry-header``.
_NOT_AFTER = frozenset("no has with without".split())
_ARTICLE_NAMES = frozenset("article entry post story content".split())

PUNCTUATION = re.compile("[.,;:!?。，、；：！？]")
#: How much more a path through an ``article`` or ``main`` element counts.
LANDMARKS = {"article": 100.0, "main": 4.0}
#: Share of the best score from which a block is content.
THRESHOLD = 0.15


class _Element(NamedTuple):
    number: int
    tag: str
    path: str
    left_out: bool
    link: bool
    weight: float
    container: int
    around: tuple[tuple[int, str], ...]


class Block(NamedTuple):
    path: str
    container: int
    around: tuple[tuple[int, str], ...]
    weight: float
    text: str
    unlinked: int
    title: bool


class _Named(NamedTuple):
    """An element whose name says that it is outside the article."""

    number: int
    landmark: bool
    discussion: bool
    before: int


class _Piece(NamedTuple):
    number: int
    link: bool
    text: str


@lru_cache(10_000)
def _labels(attributes: str) -> tuple[str, frozenset[str], bool]:
    """Class and id without digits, the words in them that name something outside the article, and whether it is hidden."""
    values = " ".join(a or b or c for a, b, c in _NAMES.findall(attributes))
    words = [w.lower() for w in re.findall(r"[A-Z]?[a-z]+|[A-Z]+", values)]
    named = {w for before, w in zip(["", *words], words, strict=False) if w in LEFT_OUT_NAMES and before not in _NOT_AFTER and not (w == "header" and before in _ARTICLE_NAMES)}
    return ".".join(words), frozenset(named), bool(_HIDDEN.search(attributes))


def _prose(pieces: list[_Piece]) -> int:
    """How much a block reads like an article: its length, links aside, times its punctuation marks."""
    text = " ".join("".join(p.text for p in pieces if not p.link).split())
    return len(text) * (1 + len(PUNCTUATION.findall(text)))


def _outside(named: list[_Named], parents: list[int], blocks: list[list[_Piece]], headed: set[int]) -> list[bool]:
    """For each element, whether it is left out for its name or that of an element around it.

    ``headed`` has the elements that hold a main heading or a ``main`` element.
    """
    out = [False] * len(parents)
    if not named:
        return out
    sizes = [0] * len(parents)
    for pieces in blocks:
        for p in pieces:
            if not p.link:
                sizes[p.number] += len(p.text.strip())
    last = list(range(len(parents)))
    for k in range(len(parents) - 1, 0, -1):
        sizes[parents[k]] += sizes[k]
        last[parents[k]] = max(last[parents[k]], last[k])
    for e in named:
        if out[e.number]:
            continue
        kept = e.landmark or 2 * sizes[e.number] > sizes[0]
        if kept and e.discussion and e.number not in headed:
            own = max((_prose(b) for b in blocks[e.before :] if e.number <= b[0].number <= last[e.number]), default=0)
            kept = all(_prose([p for p in b if not out[p.number]]) < THRESHOLD * own for b in blocks[: e.before])
        if not kept:
            out[e.number : last[e.number] + 1] = [True] * (last[e.number] + 1 - e.number)
    return out


def text_blocks(html: str) -> list[Block]:
    """The non-empty blocks of a page in order, without the elements that are left out."""
    stack = [_Element(0, "", "", False, False, 1.0, 0, ())]
    parents = [0]
    named: list[_Named] = []
    headed: set[int] = set()
    found: list[tuple[_Element, list[_Piece]]] = []
    pieces: list[_Piece] = []
    end = containers = 0

    def finish() -> None:
        nonlocal pieces
        if any(not p.text.isspace() for p in pieces):
            found.append((next(e for e in reversed(stack) if e.tag in BLOCKS or not e.tag), pieces))
        pieces = []

    def add(text: str) -> None:
        if text and not stack[-1].left_out:
            pieces.append(_Piece(stack[-1].number, stack[-1].link, text))

    def leave(tags: set[str], scopes: frozenset[str]) -> None:
        """End the innermost of these elements that is open within the scope, and all in it."""
        for k in range(len(stack) - 1, 0, -1):
            if stack[k].tag in tags:
                del stack[k:]
                return
            if stack[k].tag in scopes:
                return

    for token in _TOKEN.finditer(html):
        add(html[end : token.start()])
        end = token.end()
        tag = (token["tag"] or "").lower()
        if not tag:
            continue
        if tag in BLOCKS:
            finish()
        elif tag == "br":
            add(" ")
        if token["close"]:
            leave({tag}, frozenset() if tag in _SCOPES else _SCOPES if tag in BLOCKS else BLOCKS)
            continue
        if tag in VOID or (tag == "svg" and token["attributes"].endswith("/")):
            continue
        if tag in BLOCKS:
            leave({"p"}, _SCOPES)
        if tag in _ENDED_BY:
            leave(_ENDED_BY[tag], _SCOPES - _ENDED_BY[tag])
        parent = stack[-1]
        label, names, hidden = _labels(token["attributes"])
        in_article = parent.weight > 1
        left_out = tag not in ("html", "body") and (hidden or (tag in LEFT_OUT_TAGS and not (tag == "header" and in_article)))
        number = len(parents)
        parents.append(parent.number)
        if tag not in ("html", "body") and (tag == "form" or names - {"header"} or (names and not in_article)):
            named.append(_Named(number, tag in LANDMARKS, not names.isdisjoint(DISCUSSION_NAMES), len(found)))
        if tag in ("h1", "main"):
            headed.update(e.number for e in stack)
            headed.add(number)
        container = parent.container
        if tag in CONTAINERS and parent.weight < LANDMARKS["article"]:
            containers += 1
            container = containers
        around = (*parent.around, (number, tag)) if tag in CONTAINERS else parent.around
        path = f"{parent.path}/{tag}.{label}" if tag in BLOCKS else parent.path
        stack.append(_Element(number, tag, path, parent.left_out or left_out, parent.link or tag == "a", max(parent.weight, LANDMARKS.get(tag, 1.0)), container, around))
    add(html[end:])
    finish()

    out = _outside(named, parents, [p for _, p in found], headed)
    blocks = []
    for block, pieces in found:
        inside = [p for p in pieces if not out[p.number]]
        text = " ".join(unescape("".join(p.text for p in inside)).split())
        if text:
            blocks.append(Block(block.path, block.container, block.around, block.weight, text, sum(len(p.text) for p in inside if not p.link), block.tag == "h1"))
    return blocks


def _smoothed(values: list[float], blocks: list[Block]) -> list[float]:
    """Each value with half the weight of its neighbours in the same container."""
    out = []
    for k, value in enumerate(values):
        near = [values[j] for j in (k - 1, k + 1) if 0 <= j < len(values) and blocks[j].container == blocks[k].container]
        out.append((2 * value + sum(near)) / (2 + len(near)))
    return out


def _common_ancestor(content: list[Block], before: list[Block]) -> tuple[tuple[int, str], ...]:
    """The containers around all content and the headline before it, if that is no link (to the start page, say).

    A table cell counts only if it has several blocks of content and all of it, as a column of the page.
    """
    headline = [b for b in before if b.title and b.unlinked][-1:]
    common = commonprefix([b.around for b in headline + content])
    while len(content) == 1 and common and common[-1][1] == "td":
        common = common[:-1]
    return common


def main_text(html: str | None) -> str:
    """The text of the article of a page, one line per block."""
    blocks = text_blocks(html or "")
    totals: dict[str, list[int]] = defaultdict(lambda: [0, 0, 0])
    for b in blocks:
        total = totals[b.path]
        total[0] += 1
        total[1] += b.unlinked
        total[2] += len(PUNCTUATION.findall(b.text)) if b.unlinked else 0
    lengths = _smoothed([totals[b.path][1] / totals[b.path][0] for b in blocks], blocks)
    marks = _smoothed([totals[b.path][2] / totals[b.path][0] for b in blocks], blocks)
    scores = [length * (1 + mark) * b.weight for length, mark, b in zip(lengths, marks, blocks, strict=True)]
    least = THRESHOLD * max(scores, default=0.0)
    content = [k for k, score in enumerate(scores) if score >= least and score > 0]
    articles = {blocks[k].container for k in content if blocks[k].weight >= LANDMARKS["article"]}
    others = [k for k in content if blocks[k].container not in articles]
    common = _common_ancestor([blocks[k] for k in others], blocks[: others[0]]) if others else None
    return "\n".join(b.text for b in blocks if b.title or b.container in articles or (common is not None and b.around[: len(common)] == common))


def add_main_text(pages: DataFrame, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """Add the main text of each page."""

    @F.pandas_udf("string")
    def extract(html: pd.Series) -> pd.Series:
        return html.map(main_text)

    return pages.withColumn(text_col, extract(F.col(html_col)))
