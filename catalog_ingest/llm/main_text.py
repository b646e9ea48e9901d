"""Main text of web pages: parser events, text-to-tag ratios, smoothing and clustering."""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font",
          "i", "img", "ins", "kbd", "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong",
          "sub", "sup", "time", "tt", "u", "var", "wbr"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
LISTS = {"dl", "ol", "ul"}
REGIONS = {"article", "main", "section", "div", "td", "body"} | LISTS
# Elements whose text is no prose of the page.
NO_PROSE = {"button", "canvas", "iframe", "noscript", "object", "script", "select", "style", "svg", "template",
            "textarea", "title"}
ASIDE = {"aside", "dialog", "footer", "header", "menu", "nav"}
ASIDE_ROLES = {"alert", "banner", "complementary", "contentinfo", "dialog", "form", "menu", "navigation", "search"}
# Words in a class or id that name furniture of a page.
FURNITURE = {"ad", "ads", "advert", "adverts", "advertisement", "advertisements", "breadcrumb", "breadcrumbs", "consent",
             "cookie", "cookies", "footer", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice",
             "notices", "popup", "promo", "related", "share", "sharing", "sidebar", "social", "sponsor", "sponsored",
             "subscribe", "toolbar", "widget"}
REPLIES = {"comment", "comments", "disqus", "replies", "respond"}  # as rich in text as an article
PAGE_HEADS = {"banner", "header", "masthead"}  # furniture, unless they are the article's own
LAYOUT = {"has", "no", "with", "without"}  # as in "has-sidebar": said of what stands around the furniture
OWN = {"article", "content", "entry", "post", "story"}
# What a line's score is multiplied with for each mark on the elements around it.
ASIDE_WEIGHT, NAMED_WEIGHT, OUTSIDE_WEIGHT, LINKS_WEIGHT = 0.2, 0.4, 0.4, 0.3
LEAST_OF_MARKED = 1.1  # a marked region with a lower score isn't content, even if the page has nothing better


class _Element(NamedTuple):
    tag: str
    weight: float = 1.0
    region: int = 0
    in_article: bool = False
    in_link: bool = False
    in_heading: bool = False


class _Line(NamedTuple):
    text: str
    tags: int
    around: _Element
    linked: bool  # all its text is links


def weight_of_name(names: str, in_article: bool = False) -> float:
    """What a class or id attribute says of the text inside: 1 for text of the article."""
    weight = 1.0
    for name in names.lower().split():
        words = re.findall("[a-z]+", name)
        if not words or words[0] in LAYOUT:
            continue
        if not REPLIES.isdisjoint(words):
            return ASIDE_WEIGHT
        if not FURNITURE.isdisjoint(words) or not (in_article or words[0] in OWN or PAGE_HEADS.isdisjoint(words)):
            weight = NAMED_WEIGHT
    return weight


class _Lines(HTMLParser):
    """Collects the text of each block with its number of tags, its region and the weight of the marks around it.

    An article is one region, but for marked parts inside it.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open = [_Element("")]
        self.regions = 0
        self.lists: dict[int, int] = {}  # regions of lists, and what they stand in
        self.lines: list[_Line] = []
        self.parts: list[str] = []
        self.unlinked = False
        self.tags = 0

    def end_line(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.lines.append(_Line(text, self.tags, self.open[-1], not self.unlinked))
        self.parts, self.tags, self.unlinked = [], 0, False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.parts.append(" ")
        if tag not in INLINE:
            self.end_line()
        self.tags += 1
        if tag in VOID:
            return
        if tag == "body":
            self.open = [x for x in self.open if x.tag in ("", "html")]  # an unclosed head ends here
        around, named = self.open[-1], {k: v or "" for k, v in attrs}
        mark = 1.0
        if tag in NO_PROSE or "hidden" in named:
            mark = 0.0
        elif tag not in ("html", "body", "article", "main"):
            if (tag in ASIDE and not (tag == "header" and around.in_article)) or named.get("role") in ASIDE_ROLES:
                mark = ASIDE_WEIGHT
            else:
                mark = weight_of_name(f"{named.get('class', '')} {named.get('id', '')}", around.in_article)
                if tag == "form":  # some hold a search field, others the whole page
                    mark = min(mark, NAMED_WEIGHT)
        region = around.region
        if mark < 1 or (tag in REGIONS and not around.in_article):
            self.regions += 1
            region = self.regions
            if tag in LISTS and mark == 1:
                self.lists[region] = around.region
        self.open.append(_Element(tag, around.weight * mark, region, around.in_article or tag in ("article", "main"),
                                  tag == "a" or (tag in INLINE and around.in_link),
                                  tag in HEADINGS or (tag in INLINE and around.in_heading)))

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_line()
        self.tags += 1
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag == tag:
                del self.open[i:]
                break
            if tag in INLINE and self.open[i].tag not in INLINE:
                break  # an inline element never closes a block

    def handle_data(self, data: str) -> None:
        if self.open[-1].weight:
            self.parts.append(data)
            self.unlinked |= not self.open[-1].in_link and not data.isspace()


def smoothed(values: np.ndarray, sigma: float = 1.0) -> np.ndarray:
    """Gaussian smoothing over neighbouring lines; the ends count only lines that exist."""
    reach = np.arange(-3, 4)
    weights = np.exp(-reach ** 2 / (2 * sigma ** 2))
    full = np.convolve(values, weights)[3:-3]
    return full / np.convolve(np.ones(len(values)), weights)[3:-3]


def content_threshold(values: np.ndarray) -> float:
    """Boundary between two clusters of values (low and high), by moving means."""
    low, high = values.min(), values.max()
    for _ in range(20):
        middle = (low + high) / 2
        below, above = values[values <= middle], values[values > middle]
        if not len(above) or (below.mean(), above.mean()) == (low, high):
            break
        low, high = below.mean(), above.mean()
    return (low + high) / 2


def _regions(parser: _Lines) -> tuple[list[int], np.ndarray]:
    """Region and weight of each line. Lists belong to the text around them unless they hold only links,
    and headings to the text that they stand above."""
    lines = parser.lines
    with_text = {line.around.region for line in lines if not line.linked}
    article = any(line.around.in_article and line.around.weight == 1 for line in lines)
    regions, weights = [], []
    for line in lines:
        region, weight = line.around.region, line.around.weight
        if region in parser.lists and region not in with_text:
            weight *= LINKS_WEIGHT
        while region in parser.lists and region in with_text:
            region = parser.lists[region]
        regions.append(region)
        weights.append(weight * (OUTSIDE_WEIGHT if article and not line.around.in_article else 1))
    more = {region for region, line in zip(regions, lines) if not line.around.in_heading}
    for i in range(len(lines) - 2, -1, -1):
        if regions[i] not in more and weights[i] == weights[i + 1]:
            regions[i] = regions[i + 1]
    return regions, np.array(weights)


def main_text(html: str | None) -> str:
    """The article's blocks in page order, joined by newlines; empty without one.

    A line's score is its text for each tag, smoothed over the lines around it, and lowered if it
    stands in a menu, notice, form or other furniture, or outside the page's marked article. The boundary between
    the page's low and high scores selects regions (article, section, div, ...) by the mean score of their text. A
    selected region keeps all its lines, however short.
    """
    parser = _Lines()
    parser.feed(html or "")
    parser.close()
    parser.end_line()
    lines = parser.lines
    if not lines:
        return ""
    regions, weights = _regions(parser)
    sizes = np.array([len(line.text) for line in lines], dtype=float)
    scores = smoothed(np.log1p(sizes / np.maximum([line.tags for line in lines], 1))) * weights
    _, number = np.unique(regions, return_inverse=True)
    means = np.bincount(number, scores * sizes) / np.bincount(number, sizes)
    least = min(content_threshold(scores), np.log1p(25.0), means.max())
    chosen = (means[number] >= least) & ((weights == 1) | (means[number] >= LEAST_OF_MARKED))
    return "\n".join(line.text for line, kept in zip(lines, chosen) if kept)


def extract_main_text(pages: DataFrame, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """``pages`` with the main text of each page; null and empty pages have an empty text."""
    @F.pandas_udf("string")
    def extract(pages: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in pages:
            yield pd.Series([main_text(html) for html in batch], dtype=object)

    return pages.withColumn(text_col, extract(html_col))
