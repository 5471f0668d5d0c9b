"""Main text of web pages by line-block distribution.

Markup is stripped and the visible text laid out as lines, one for each block
element.  Text lengths are summed over a sliding window of lines.  Where the sum
surges there is main text, which reaches as far as the dive points on both
sides, where the sum is nothing.  Menus, adverts and other page furniture leave blank
lines, so that they make the sum dive rather than add to it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

FURNITURE = frozenset(
    "nav header footer aside menu dialog form button select textarea noscript template svg iframe object canvas".split()
)
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rb rp rt ruby s samp small"
    " span strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
LANDMARKS = frozenset(["article", "main"])
# A class, id or role that marks page furniture, such as "ad", "site-footer" or "comments-list".
_MARK = re.compile(
    r"(?:(?!has|with|no|without)[a-z0-9]+[-_])*"
    r"(?:ads?|adverts?|advertisement|sponsored|promo|banner|sidebar|menu|nav|navbar|navigation|breadcrumbs?|header|footer"
    r"|cookies?|consent|gdpr|notice|popup|modal|newsletter|subscribe|share|sharing|social|related|comments?|replies|disqus"
    r"|widget|contentinfo|complementary)"
    r"(?:[-_][a-z0-9]+)*",
    re.I,
)
_ATTRIBUTES = r"(?:[^>\"']|\"[^\"]*\"|'[^']*')*+"
_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<(?P<raw>script|style|title)\b{_ATTRIBUTES}>.*?(?:</(?P=raw)\s*>|\Z)"
    rf"|<(?P<close>/?)(?P<name>[a-z][a-z0-9:-]*)(?P<attributes>{_ATTRIBUTES})(?:>|\Z)"
    r"|<[!?/][^>]*(?:>|\Z)",
    re.I | re.S,
)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)


def _is_furniture(name: str, attributes: str) -> bool:
    if name in FURNITURE:
        return True
    if not attributes or name in LANDMARKS and "omment" not in attributes or name in ("html", "body"):
        return False
    return any(_MARK.fullmatch(mark) for found in _NAMES.findall(attributes) for mark in "".join(found).split())


def text_lines(html: str) -> list[tuple[str, bool]]:
    """The page's blocks in order as (text, lies in an article), with a blank line for each piece of furniture."""
    lines: list[tuple[str, bool]] = []
    pieces: list[str] = []
    inside = 0  # open article elements
    hidden, depth = "", 0  # the furniture element being skipped, and how many of its name are open

    def end_line() -> None:
        if text := " ".join("".join(pieces).split()):
            lines.append((text, inside > 0))
        pieces.clear()

    at = 0
    for tag in _TAG.finditer(html):
        if not hidden:
            pieces.append(unescape(html[at : tag.start()]))
        at = tag.end()
        name = (tag["name"] or "").lower()
        if not name:
            continue
        if hidden:
            # An article also ends furniture that was never closed.
            if name not in LANDMARKS or hidden in LANDMARKS:
                depth += (name == hidden) * (-1 if tag["close"] else 1)
                hidden = hidden if depth else ""
                continue
            if tag["close"] or inside:
                continue
            hidden = ""
        if name not in INLINE:
            end_line()
        if tag["close"]:
            inside -= name in LANDMARKS and inside > 0
        elif name not in VOID and _is_furniture(name, tag["attributes"]):
            end_line()
            lines.append(("", inside > 0))
            hidden, depth = name, 1
        else:
            inside += name in LANDMARKS
    if not hidden:
        pieces.append(unescape(html[at:]))
    end_line()
    return lines


def main_text(html: str | None, window: int = 3, surge: int = 80) -> str:
    """The main text: its blocks in page order, joined by spaces; empty if the page has none.

    Lines between two dive points, where ``window`` lines in a row are blank, are kept together
    if any ``window`` of them hold ``surge`` characters, or as many as the densest lines of the
    page if those hold fewer.  So a short opening stays with the text that follows it.

    If the page marks its article, all lines outside it are blank, and furniture
    within it, such as a row of adverts, counts as one blank line.
    """
    lines = text_lines(html or "")
    if any(text and inside for text, inside in lines):
        lines = [(text if inside else "", inside) for text, inside in lines]
        lines = [line for k, line in enumerate(lines) if line[0] or not line[1] or k == 0 or lines[k - 1] != line]
    lengths = [len(text) for text, _ in lines]
    sums = [sum(lengths[k : k + window]) for k in range(len(lengths))]
    least = min(surge, max(sums, default=0))
    kept: list[str] = []
    for between_dives, part in groupby(zip(lines, sums, strict=True), key=lambda line: line[1] > 0):
        part = list(part)
        if between_dives and max(total for _, total in part) >= least:
            kept += [text for (text, _), _ in part if text]
    return " ".join(kept)


@F.arrow_udf(StringType())
def _main_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for pages in batches:
        yield pa.array([main_text(page.as_py()) for page in pages], type=pa.string())


def extract_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """``pages`` with a column ``text``, the main text of the whole page, in place of its markup.

    A NULL page and one without text give an empty text.  An existing
    ``text`` column is replaced.
    """
    others = [c for c in pages.columns if c not in (html, "text")]
    return pages.select(*others, _main_texts(F.col(html)).alias("text"))
