"""Main text of web pages by line-block distribution.

Markup is stripped to one line of text per block element.  Lines of page
furniture (menus, footers, adverts, forms, comments, ...) and lines that are
mostly links weigh nothing; every other line weighs its length, and more in an
element that the page marks as its article.  Weights are summed over a sliding
window of lines.  Where the sum rises over a threshold the text surges, where
it falls to nothing or a marked element begins or ends it dives, and the text
between a surge and its dive is the page's main text.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.session import ship_package

# Lines in a window, and the text length at which a window counts as a surge.
# The mark of an article weighs as much as a surge, so that short articles stay;
# text outside of it has to surge by its own length and to be the greater part.
WINDOW = 3
SURGE = 86

# How many times as long as the marked text all other text has to be to stay.  A
# page with a marked teaser beside its body passes; a long notice beside an article doesn't.
UNMARKED_SHARE = 4

# Share of a line's text inside links from which on it is navigation.
LINK_SHARE = 0.6

# Elements whose content is no text.
RAW = ("script", "style", "noscript", "template", "textarea", "svg", "iframe", "object", "title",
       "select", "math", "canvas", "audio", "video")

# Elements that are page furniture wherever they stand.
FURNITURE = {"nav", "footer", "aside", "form", "menu", "dialog", "button", "fieldset"}

# Words of class, id and role attributes that mark page furniture.
FURNITURE_NAMES = frozenset("""
    ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments
    contentinfo cookie cookies consent disqus footer gdpr masthead menu modal nav navbar navigation
    newsletter notice notices outbrain pagination popup promo promoted recommended related replies
    respond share sharing sidebar signup social sponsor sponsored subscribe taboola toolbar widget
""".split())

# Elements that stand inside a line of text; every other one ends the line.
INLINE = frozenset("""
    a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q ruby rp
    rt s samp small span strike strong sub sup time tt u var wbr td th
""".split())

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)|<[!?][^>]*(?:>|\Z)"
    r"|<(?P<close>/?)(?P<name>[a-zA-Z][^\s/>]*)"
    # a quote opens a value only right after the equals sign; elsewhere it is an odd character
    r"(?P<attrs>(?:[^>=]|=\s*+(?:\"[^\"]*\"|'[^']*'|[^\s\"'>][^\s>]*|))*+)(?:>|\Z)",
    re.S)
_MARKED = re.compile(r"""(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_NAME_WORD = re.compile(r"[a-z]+")


class Line(NamedTuple):
    """Text of one block, the length of its links, and whether it may be main text."""

    text: str
    linked: int
    furniture: bool
    in_article: bool


def _is_furniture(name: str, attrs: str, in_article: bool) -> bool:
    if name in FURNITURE or (name == "header" and not in_article):
        return True
    if not attrs or name in ("html", "body", "main"):
        return False
    return any(word in FURNITURE_NAMES for found in _MARKED.finditer(attrs)
               for word in _NAME_WORD.findall("".join(filter(None, found.groups())).lower()))


def page_lines(page: str) -> list[Line]:
    """Blocks of a page in order, white space collapsed, empty ones left out."""
    lines: list[Line] = []
    parts: list[str] = []
    linked = article = links = depth = 0
    skipped = ""      # the furniture element that the reader is inside of
    seen_article = False

    def end_line() -> None:
        nonlocal linked
        if parts:
            text = " ".join(html.unescape("".join(parts)).split())
            if text:
                lines.append(Line(text, linked, bool(skipped), article > 0))
        parts.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        if text:
            parts.append(text)
            if links:
                linked += len(text.strip())

    at = 0
    while found := _TOKEN.search(page, at):
        add(page[at:found.start()])
        at = found.end()
        name = (found["name"] or "").lower()
        if not name:
            continue
        closing = bool(found["close"])
        if name in RAW:
            if not closing and not found["attrs"].endswith("/"):
                end = re.compile(rf"</{name}\s*>", re.I).search(page, at)
                at = end.end() if end else len(page)
            if name != "title":
                add(" ")
            continue
        if name not in INLINE:
            end_line()
        elif name in ("br", "td", "th"):
            add(" ")
        if name == "a":
            links = 0 if closing else 1
        if name in ("article", "main") and (closing or not _is_furniture(name, found["attrs"], True)):
            if not closing and not seen_article:
                skipped, seen_article = "", True  # ends furniture that was never closed
            if not skipped:
                article = max(0, article + (-1 if closing else 1))
                continue
        if skipped:
            if name == skipped and name not in VOID:
                depth += -1 if closing else 1
                if not depth:
                    end_line()
                    skipped = ""
        elif not closing and name not in VOID and _is_furniture(name, found["attrs"], article > 0):
            end_line()
            skipped, depth = name, 1
    add(page[at:])
    end_line()
    return lines


def main_text(page: str | None, window: int = WINDOW, surge: int = SURGE) -> str:
    """Main text of a page: its blocks joined by line feeds, or an empty text."""
    lines = page_lines(page or "")
    weights = [0 if line.furniture or (not line.in_article and line.linked >= LINK_SHARE * len(line.text))
               else len(line.text) + surge * line.in_article for line in lines]
    sums, end = [0] * len(lines), len(lines)
    for i in reversed(range(len(lines))):
        if i + 1 < len(lines) and lines[i].in_article != lines[i + 1].in_article:
            end = i + 1  # windows stay on one side of a mark
        sums[i] = sum(weights[i:min(i + window, end)])
    least = surge if max(sums, default=0) >= surge else 1
    kept, inside, marked = [], False, False
    for line, weight, total in zip(lines, weights, sums):
        inside = total > 0 and ((inside and line.in_article == marked) or total >= least)
        marked = line.in_article
        if inside and weight:
            kept.append(line)
    marked_chars = sum(len(line.text) for line in kept if line.in_article)
    if sum(len(line.text) for line in kept) < (1 + UNMARKED_SHARE) * marked_chars:
        kept = [line for line in kept if line.in_article]
    return "\n".join(line.text for line in kept)


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url",
                      html_col: str = "html") -> DataFrame:
    """Main text of every page: ``page_id``, ``url``, ``text``, ``n_chars``.

    One row per input row, in no order.  A null or empty page, or one without
    main text, gives an empty text.  Repeated rows give repeated results;
    other columns are ignored.
    """
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page) for page in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_pydict({
                "page_id": batch.column("page_id"), "url": batch.column("url"),
                "text": pa.array(texts, pa.string()),
                "n_chars": pa.array([len(t) for t in texts], pa.int64())})

    ship_package(pages.sparkSession)
    rows = pages.select(F.col(id_col).cast("long").alias("page_id"),
                        F.col(url_col).cast("string").alias("url"),
                        F.col(html_col).cast("string").alias("html"))
    return rows.mapInArrow(extract, "page_id long, url string, text string, n_chars long")
