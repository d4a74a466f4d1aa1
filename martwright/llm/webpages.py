"""Extracting the main text of web pages.

The page streams through the standard library's HTML parser, which cuts it into lines,
one per block element.  Each line has a ratio of text to tags; the ratios are smoothed
with a Gaussian along the page, and the lines that stay above a threshold are the
clusters around which the content lies.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements inside a line of text; the last ones hold no text of the page, but do not break the line either.
INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em embed font i img input ins kbd label map mark nobr q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var wbr "
    "button circle defs ellipse g iframe line noscript object optgroup option path polygon polyline rect script select style svg "
    "template textarea use".split()
)
# Elements that never hold the main text, and words that mark such elements in their class, id or role.
ASIDE = frozenset(
    "aside button dialog footer form head header iframe menu nav noscript object script select style svg template textarea title".split()
)
ASIDE_WORDS = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent contentinfo cookie cookies "
    "disqus footer gdpr header login masthead menu modal nav navbar navigation newsletter notice overlay pagination popup promo "
    "related replies reply search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
MAIN = frozenset(["article", "main"])
# Blocks of text stand aside only if a whole name says so; a part, as in "search-results-study", may be about the text.
TEXT_BLOCKS = frozenset("blockquote dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre td th".split())
# Any other element ends a head that is still open.
IN_HEAD = frozenset("base head link meta noscript script style template title".split())
# A new one of these ends the one before it, if that is still open.
CLOSES = {"li": ["li"], "dt": ["dt", "dd"], "dd": ["dt", "dd"], "tr": ["tr", "td", "th"], "td": ["td", "th"], "th": ["td", "th"]}
SPREAD = 1.0


class Line(NamedTuple):
    text: str
    tags: int
    aside: bool
    main: int  # the outermost main element around it, 0 if none
    home: int  # the element that holds its block
    heading: bool


class PageLines(HTMLParser):
    """Collects the ``lines`` of a page."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.open: list[tuple[str, bool, int, int]] = []  # tag, aside, main element, number
        self.text: list[str] = []
        self.left_out = False
        self.tags = self.mains = self.elements = 0

    def end_line(self) -> None:
        text = " ".join("".join(self.text).split())
        if text or self.left_out:
            blocks = [(0, ""), (0, ""), *((number, tag) for tag, _, _, number in self.open if tag not in INLINE)]
            heading = re.fullmatch("h[1-6]", blocks[-1][1]) is not None
            self.lines.append(Line(text, self.tags, not text, self.open[-1][2] if self.open else 0, blocks[-2][0], heading))
            self.tags = 0
        self.text, self.left_out = [], False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.tags += 1
        if tag not in IN_HEAD:
            self._end_head()
        if tag in INLINE:
            if tag == "br":
                self.text.append(" ")
            if tag in VOID:
                return
        else:
            self.end_line()
            self._close_before(tag)
            if tag in VOID:
                return
        _, aside, main, _ = self.open[-1] if self.open else ("", False, 0, 0)
        apart = r"\s+" if tag in TEXT_BLOCKS else r"[^a-z]+"
        named = {word for key, value in attrs if key in ("class", "id", "role") and value for word in re.split(apart, value.lower())}
        hidden = any(key == "hidden" for key, _ in attrs)
        now_aside = aside or tag in ASIDE or hidden or (tag not in ("html", "body") and not named.isdisjoint(ASIDE_WORDS))
        if not main and (tag in MAIN or "main" in named and tag not in ("html", "body")):
            self.mains += 1
            main = self.mains
        self.elements += 1
        self.open.append((tag, now_aside, main, self.elements))

    def _end_head(self) -> None:
        if self.open and self.open[-1][0] == "head":
            self.end_line()
            self.open.pop()

    def _close_before(self, tag: str) -> None:
        """End elements whose end tag may be left out: a paragraph by any block, an item by the next."""
        for at in range(len(self.open) - 1, -1, -1):
            name = self.open[at][0]
            if name == "p" or name in CLOSES.get(tag, ()):
                del self.open[at:]
            elif name not in INLINE:
                return

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] == tag:
                if tag not in INLINE:
                    self.end_line()
                del self.open[at:]
                return
            if tag in INLINE and self.open[at][0] not in INLINE:
                return

    def handle_data(self, data: str) -> None:
        if not data.isspace():
            self._end_head()
        if self.open and self.open[-1][1]:
            self.left_out = self.left_out or not data.isspace()
        else:
            self.text.append(data)


def smoothed_ratios(lines: list[Line]) -> np.ndarray:
    """Characters per tag of each line, 0 for lines that stand aside, smoothed along the page."""
    ratio = np.array([0.0 if line.aside else len(line.text) / (line.tags + 1) for line in lines])
    reach = np.arange(-3, 4)
    weights = np.exp(-(reach**2) / (2 * SPREAD**2))
    return np.convolve(ratio, weights / weights.sum())[3 : 3 + len(ratio)]


def main_text(html: str | None) -> str:
    """The blocks of the main text, in page order, one per line; empty if there are none.

    Lines above half the page's mean ratio form the clusters.  If one lies in an
    article or main element, the content is all of that element.  Otherwise it runs from
    the first cluster to the last, over the short blocks before and after that lie in the
    same element, with a heading just above.  Blocks that stand aside (menus, headers,
    footers, notices, adverts, forms, comments) never belong to it; a header inside an
    article counts as one.
    """
    parser = PageLines()
    parser.feed(html or "")
    parser.close()
    parser.end_line()
    lines = parser.lines
    if not lines:
        return ""
    smooth = smoothed_ratios(lines)
    core = [i for i, line in enumerate(lines) if not line.aside and smooth[i] >= smooth.mean() / 2]
    if not core:
        return ""
    inside = {lines[i].main for i in core} - {0}
    if inside:
        return "\n".join(line.text for line in lines if not line.aside and line.main in inside)
    first, last = core[0], core[-1]
    while first > 0 and not lines[first - 1].aside and lines[first - 1].home == lines[core[0]].home:
        first -= 1
    while last + 1 < len(lines) and not lines[last + 1].aside and lines[last + 1].home == lines[core[-1]].home:
        last += 1
    if first > 0 and lines[first - 1].heading and not lines[first - 1].aside:
        first -= 1
    return "\n".join(line.text for line in lines[first : last + 1] if not line.aside)


def extract_pages(pages: DataFrame) -> DataFrame:
    """The main text of every page: ``page_id``, ``url``, ``text``, ``n_chars``.

    Null and empty pages, and pages without content, have an empty text.  Whole
    pages are read, broken markup included.  Repeated rows come out repeated; other
    columns are not read.
    """

    def extract(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            texts = frame["html"].map(main_text)
            yield pd.DataFrame({"page_id": frame["page_id"], "url": frame["url"], "text": texts, "n_chars": texts.str.len()})

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInPandas(extract, f"page_id {kind}, url string, text string, n_chars long")
