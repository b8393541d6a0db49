"""Main text of web pages by tag-path ratios.

A page is cut into text blocks, each with its path of tags from the root. Text
length and punctuation are summed for each path and set against the number of
blocks and links: running prose has long, punctuated blocks, while menus have
many short ones. The ratios are smoothed along the page, fused with those of
the paths around them, and split into two groups; the higher one is content.
What lies under the element that holds it belongs to the article, short lines
too, but not the paths of the lower group that hold nothing but links.
"""

from __future__ import annotations

import html
import math
import re
from collections import defaultdict
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import pandas_udf

from billfold.llm.frames import text_or_empty

_token = re.compile(
    r"<!--.*?(?:-->|\Z)|<(/?)([A-Za-z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|<[!?][^>]*>", re.S
)
_named = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_hidden = re.compile(r"""(?:^|\s)(?:hidden(?=[\s=/]|$)|aria-hidden\s*=\s*["']?true|style\s*=\s*["'][^"']*display\s*:\s*none)""", re.I)
_word = re.compile(r"[a-z]+")
_camel = re.compile(r"(?<=[a-z])(?=[A-Z])")
_mark = re.compile(r"[.,;:!?…、。，？！]")

#: Elements whose text a reader never sees as text.
RAW = {"script", "style", "template", "noscript", "textarea", "title", "iframe", "svg", "object", "xmp"}
#: Elements that never hold an article's text.
OUTSIDE = {"nav", "aside", "footer", "form", "button", "select", "menu", "dialog", "head", "label", "fieldset"}
#: Words in a class, id or role that name what surrounds an article.
OUTSIDE_NAMES = {
    "ad", "ads", "advert", "adverts", "advertisement", "advertising", "banner", "breadcrumb", "breadcrumbs",
    "comment", "comments", "consent", "contentinfo", "cookie", "cookies", "disqus", "footer", "masthead", "menu",
    "modal", "nav", "navbar", "navigation", "newsletter", "notice", "popup", "promo", "related", "replies",
    "respond", "search", "share", "sharing", "sidebar", "signup", "social", "sponsor", "sponsored", "subscribe",
    "toolbar", "widget",
}
#: Elements inside a line of text: they don't end a block.
INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font",
    "i", "img", "ins", "kbd", "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong",
    "sub", "sup", "time", "tt", "u", "var", "wbr",
}
VOID = {
    "area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr",
}
#: Elements that hold text rather than blocks, so none of them is an article.
TEXT_ELEMENTS = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "td", "th", "dt", "dd", "pre", "blockquote"}
#: The share of the selected text that the smallest element taken as the article holds.
HELD = 0.9
#: Elements that end an open paragraph.
_ENDS_P = {
    "address", "article", "aside", "blockquote", "details", "div", "dl", "fieldset", "figure", "footer", "form",
    "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "main", "menu", "nav", "ol", "p", "pre", "section",
    "table", "ul",
}
#: Elements that end an open sibling of the same kind.
_SIBLINGS = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
    "th": {"td", "th"}, "option": {"option"},
}


@dataclass
class Block:
    """A run of text without a block boundary, and the elements around it, root first."""

    text: str
    elements: tuple[int, ...]
    path: tuple[str, ...]
    outside: bool
    linked: int


def blocks_of(page: str) -> list[Block]:
    """The text blocks of ``page`` in order; white space is collapsed and references are decoded."""
    blocks: list[Block] = []
    stack: list[tuple[str, int, bool]] = []  # tag, number of the element, whether outside the article
    pieces: list[str] = []
    linked = in_link = number = 0

    def end_block() -> None:
        nonlocal linked
        if pieces:
            text = " ".join(html.unescape("".join(pieces)).split())
            if text:
                around = [x for x in stack if x[0] not in INLINE]
                blocks.append(Block(
                    text, tuple(x[1] for x in around), tuple(x[0] for x in around),
                    any(x[2] for x in stack), linked,
                ))
            pieces.clear()
        linked = 0

    def close(tags: set[str], until: set[str]) -> None:
        """End the innermost open element of ``tags`` and all inside it, unless ``until`` is nearer."""
        for i in range(len(stack) - 1, -1, -1):
            if stack[i][0] in tags:
                del stack[i:]
                return
            if stack[i][0] in until:
                return

    at = 0
    while match := _token.search(page, at):
        if match.start() > at:
            pieces.append(page[at:match.start()])
            linked += in_link * (match.start() - at)
        at = match.end()
        if not match[2]:
            continue
        tag, attributes = match[2].lower(), match[3]
        if tag not in INLINE:
            end_block()
        elif tag == "br":
            pieces.append(" ")
        if tag == "a":
            in_link = not match[1]
        if match[1]:
            close({tag}, set() if tag not in INLINE else {"td", "th", "table"})
            continue
        if tag in RAW and not attributes.endswith("/"):
            end = re.compile(rf"</{re.escape(tag)}[\s/>]", re.I).search(page, at)
            at = end.start() if end else len(page)
            end = page.find(">", at)
            at = end + 1 if end >= 0 else len(page)
            continue
        if tag in _ENDS_P:
            close({"p"}, {"table", "button", "object"})
        elif tag in _SIBLINGS:
            close(_SIBLINGS[tag], {"ul", "ol", "dl", "table", "select", "menu"})
        if tag in VOID or attributes.endswith("/"):
            continue
        number += 1
        names = " ".join(filter(None, (x for m in _named.findall(attributes) for x in m))) if attributes else ""
        outside = tag in OUTSIDE or bool(names) and tag not in ("html", "body", "article", "main") and not (
            OUTSIDE_NAMES.isdisjoint(_word.findall(_camel.sub(" ", names).lower()))
        ) or tag == "header" and not any(x[0] in ("article", "main") for x in stack) or bool(
            attributes and _hidden.search(attributes)
        )
        stack.append((tag, number, outside))
    pieces.append(page[at:])
    end_block()
    return blocks


def _path(block: Block) -> tuple[str, ...]:
    """The tag path of the text itself: that of a block which is all link ends in the link."""
    return (*block.path, "a") if block.linked >= len(block.text) else block.path


def path_ratios(blocks: list[Block]) -> list[float]:
    """For every block the ratio of its tag path, smoothed along the page and fused with related paths."""
    sums: dict[tuple[str, ...], list[int]] = defaultdict(lambda: [0, 0, 0])
    for block in blocks:
        own = sums[_path(block)]
        own[0] += max(0, len(block.text) - block.linked)  # the text of links counts as none
        own[1] += len(_mark.findall(block.text))
        own[2] += 1
    ratio = {path: text / n * (1 + marks / n) for path, (text, marks, n) in sums.items()}
    related: dict[tuple[str, ...], float] = defaultdict(float)  # by the path they hang from
    for path, r in ratio.items():
        related[path[:-1]] = max(related[path[:-1]], r)
    own = [ratio[_path(b)] for b in blocks]
    out = []
    for i, block in enumerate(blocks):
        near = own[max(0, i - 1):i + 2]
        out.append(math.sqrt(sum(near) / len(near) * related[_path(block)[:-1]]))
    return out


def content_from(ratios: list[float]) -> float:
    """The least ratio of content: where two groups of the ratios' logarithms lie farthest apart for their sizes."""
    logs = sorted(math.log1p(r) for r in ratios)
    total, below = sum(logs), 0.0
    best, least = 0.0, logs[0]
    for n in range(1, len(logs)):
        below += logs[n - 1]
        apart = n * (len(logs) - n) * (below / n - (total - below) / (len(logs) - n)) ** 2
        if logs[n] > logs[n - 1] and apart > best:
            best, least = apart, logs[n]
    return math.expm1(least) * (1 - 1e-9)


def main_text(page: str) -> str:
    """The article's blocks joined by newlines; empty if the page holds nothing but its surroundings."""
    blocks = [b for b in blocks_of(page) if not b.outside]
    if not blocks:
        return ""
    ratios = path_ratios(blocks)
    least = content_from(ratios)
    text_in: dict[int, int] = defaultdict(int)  # selected text by element, outer elements first
    tags: dict[int, str] = {}
    total = 0
    for block, ratio in zip(blocks, ratios, strict=True):
        if ratio >= least:
            total += len(block.text)
            for element, tag in zip(block.elements, block.path, strict=True):
                text_in[element] += len(block.text)
                tags[element] = tag
    article = {e for e in text_in if tags[e] in ("article", "main")}
    if sum(text_in[e] for e in article) < total / 2:
        holders = [e for e, n in text_in.items() if n >= HELD * total and tags[e] not in TEXT_ELEMENTS]
        article = {max(holders)} if holders else set()  # inner elements have higher numbers
    return "\n".join(
        b.text for b, ratio in zip(blocks, ratios, strict=True)
        if (ratio >= least or b.linked < len(b.text)) and (not article or not article.isdisjoint(b.elements))
    )


def extract_main_text(pages: DataFrame, page: str = "html") -> DataFrame:
    """Add ``text``: the main text of each page.

    Null and empty pages, and pages of menus only, give an empty text. Whole
    pages are read, however long. An existing column of that name is replaced.
    """

    @pandas_udf("string")
    def extracted(page_html: pd.Series) -> pd.Series:
        return pd.Series([main_text(x) for x in page_html], dtype=object)

    return pages.withColumn("text", extracted(text_or_empty(page)))
