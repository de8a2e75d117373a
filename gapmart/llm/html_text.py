"""The main text of web pages.

A streaming parser cuts a page into lines, one per block of text, and counts the
tags around each.  Prose has much text per tag, menus and link lists have little:
the logarithm of the ratio is smoothed over neighbouring lines, and lines above a
fixed threshold mark the content, however long others are.  The content's container is then kept whole, so short paragraphs
inside an article survive.  Names of elements and classes only hint at menus, adverts
and the like: a part that is named so goes, unless it holds most of the page's prose,
and so must be around the article, or has a weak name and reads like prose.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_INLINE = frozenset("a abbr b bdi bdo cite code data dfn em font i kbd label mark q s samp small span strike strong sub sup "
                    "time tt u var wbr img".split())
#: Elements whose text is never part of a page's prose.
_SILENT = frozenset("head script style noscript template button select textarea iframe svg canvas object".split())
_ASIDE = frozenset("nav footer aside form menu dialog".split())
_REGIONS = frozenset(("article", "main"))
#: Elements that end an open paragraph, whether or not it has an end tag.
_END_P = frozenset("address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main "
                   "menu nav ol p pre section table ul".split())
#: Elements that are parts of a text; the others can be the container of one.
_PARTS = _INLINE | frozenset("p h1 h2 h3 h4 h5 h6 li ul ol dt dd dl pre blockquote figure figcaption".split())
#: Words in a class, id or role that name something other than the article; "has-sidebar" names its surroundings.
_START, _END = r"(?:^|[\s_-])(?<!has-)(?<!with-)(?<!no-)(?:", r")(?:$|[\s_-])"
_OTHER = re.compile(_START + r"ads?|adverts?|advertisement|advertising|sponsored|cookies?|consent|gdpr|notice|alert|popup|modal|overlay|"
                    r"sidebar|nav|navbar|navigation|breadcrumbs?|footer|masthead|comments?|disqus|replies|newsletter|subscribe|signup|"
                    r"login|contentinfo|complementary" + _END, re.IGNORECASE)
#: Words that are found in articles, too.
_MAYBE = re.compile(_START + "promo|banner|menu|share|sharing|social|related|recommended|search" + _END, re.IGNORECASE)
#: Parts that can be longer than the article.
_READERS = re.compile(_START + "comments?|disqus|replies" + _END, re.IGNORECASE)
#: Characters per tag from which a line counts as prose.
_PROSE = 10
#: How much more an article counts that has the page's heading.
_HEADED = 4
_KERNEL = np.exp(-np.arange(-2, 3) ** 2 / 2)


class Line(NamedTuple):
    text: str
    tags: int
    region: int  # number of the article or main element around it, or -1
    depth: int  # number of containers around it
    shared: int  # how many of them are also around the line before
    parts: tuple[int, ...]  # numbers of the elements around it that are named like something else
    heading: bool  # whether it is the page's heading


class _Open(NamedTuple):
    """An open element, with what holds for its content."""
    tag: str
    silent: bool
    region: int
    depth: int
    parts: tuple[int, ...]


class _Lines(HTMLParser):
    """Collects the lines of one page that may be content."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.parts: list[str] = []
        self.tags = 0
        self.open: list[_Open] = []
        self.names: list[str] = []  # for each part named like something else: the kind of its name
        self.regions = 0
        self.shared = 0

    def _end_line(self) -> None:
        if text := " ".join("".join(self.parts).split()):
            inner = self._innermost()
            self.lines.append(Line(text, self.tags, inner.region, inner.depth, self.shared, inner.parts, inner.tag == "h1"))
            self.tags, self.shared = 0, inner.depth
        self.parts.clear()

    def _innermost(self) -> _Open:
        return self.open[-1] if self.open else _Open("", False, -1, 0, ())

    def _close(self, first: int) -> None:
        """Closes the open elements from the given one on."""
        del self.open[first:]
        self.shared = min(self.shared, self._innermost().depth)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.tags += 1
        inner = self._innermost()
        named = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v) if tag not in ("html", "body", *_REGIONS) else ""
        silent = tag in _SILENT or any(k == "hidden" for k, _ in attrs)
        kind = ""
        if tag in _ASIDE or tag == "header" and inner.region < 0 or _OTHER.search(named):
            kind = "readers" if _READERS.search(named) else "other"
        elif _MAYBE.search(named):
            kind = "maybe"
        if tag not in _INLINE:
            self._end_line()
        elif not (silent or kind):
            return
        if self.open and (self.open[-1].tag == "p" and tag in _END_P or self.open[-1].tag == tag == "li"):
            self._close(-1)
        if tag in _VOID:
            return
        inner = self._innermost()
        region, parts = inner.region, inner.parts
        if tag in _REGIONS and region < 0 and not inner.silent:
            region, self.regions = self.regions, self.regions + 1
        if kind:
            parts = (*parts, len(self.names))
            self.names.append(kind)
        self.open.append(_Open(tag, inner.silent or silent, region, inner.depth + (tag not in _PARTS), parts))

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        if tag not in _INLINE:
            self._end_line()
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i].tag == tag:
                self._close(i)
                break
            if self.open[i].tag in _SILENT | _ASIDE and tag == "p":
                break

    def handle_data(self, data: str) -> None:
        if not self._innermost().silent:
            self.parts.append(data)


def prose_lines(lines: list[Line]) -> np.ndarray:
    """Marks lines of prose among prose."""
    ratio = np.log1p([len(line.text) / max(1, line.tags) for line in lines])
    weight = np.convolve(np.ones(len(ratio)), _KERNEL)[2:-2]
    smooth = np.convolve(ratio, _KERNEL)[2:-2] / weight
    return np.minimum(ratio, smooth) >= np.log1p(_PROSE)


def container(lines: list[Line], first: int, last: int) -> list[Line]:
    """All lines of the innermost container that holds both given ones."""
    depth = min([lines[first].depth, *(line.shared for line in lines[first + 1:last + 1])])
    while first > 0 and lines[first].shared >= depth:
        first -= 1
    while last + 1 < len(lines) and lines[last + 1].shared >= depth:
        last += 1
    return lines[first:last + 1]


def without_side_parts(lines: list[Line], names: list[str]) -> list[Line]:
    """The lines outside of parts that are named like menus, adverts and so on.

    A part that holds most of the page's prose is what the article is in, whatever its
    name; readers' comments must hold all of it.
    """
    prose = [len(line.text) * bool(c) for line, c in zip(lines, prose_lines(lines), strict=True)]
    held, size = [0] * len(names), [0] * len(names)
    for line, n in zip(lines, prose, strict=True):
        for part in line.parts:
            held[part] += n
            size[part] += len(line.text)
    total = sum(prose)
    left_out = {k for k, name in enumerate(names) if not (
        2 * held[k] > total if name != "readers" else held[k] == total > 0) and not (name == "maybe" and 2 * held[k] > size[k])}
    kept, shared = [], None
    for line in lines:
        shared = line.shared if shared is None else min(shared, line.shared)
        if left_out.isdisjoint(line.parts):
            kept.append(line._replace(shared=shared))
            shared = None
    return kept


def main_region(lines: list[Line]) -> int:
    """The article or main element with the most prose, or -1; one with the page's heading counts more."""
    weight: dict[int, float] = {}
    headed = {line.region for line in lines if line.heading}
    for line in lines:
        prose = min(1.0, len(line.text) / max(1, line.tags) / _PROSE) * len(line.text)
        weight[line.region] = weight.get(line.region, 0) + prose * (_HEADED if line.region in headed else 1)
    weight.pop(-1, None)
    return max(weight, key=weight.get, default=-1)


def main_text(html: str | None) -> str:
    """The article of a page, its blocks joined by one space."""
    parser = _Lines()
    parser.feed(html or "")
    parser.close()
    parser._end_line()
    lines = without_side_parts(parser.lines, parser.names) if parser.lines else []
    if not lines:
        return ""
    if (region := main_region(lines)) >= 0:
        return " ".join(line.text for line in lines if line.region == region)
    content = prose_lines(lines)
    first, last = np.flatnonzero(content if content.any() else ~content)[[0, -1]]
    return " ".join(line.text for line in container(lines, first, last))


def extract_pages(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and ``text`` of every row of ``pages`` (``html`` besides).

    A page without an article has the whole text of the innermost container around
    its content lines; a null or empty page has an empty text.  Repeated rows are kept.
    """
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py()) for html in batch.column(2)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(texts, pa.string())], ["page_id", "url", "text"])

    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
    return rows.mapInArrow(extract, "page_id long, url string, text string")
