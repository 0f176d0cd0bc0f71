"""Main content extraction from web pages using text-to-tag ratios.

A streaming parser splits a page into *lines*, one per text block, and counts the tags for each
line. The text-to-tag ratios are smoothed with a Gaussian kernel and split into a dense and a
sparse cluster. A region that contains a dense line is classified as content and kept in full, so
headings and short paragraphs stay with their article. Ratios cannot distinguish an article from
plain-prose ads or comments, so the page's semantic markup takes precedence.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stencilmart.llm.batches import with_text_fields

# HTML tags grouped by layout behavior.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav "
    "ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
_CONTAINER_TAGS = frozenset("div section td".split())
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_IMPLICITLY_CLOSED_TAGS = frozenset("dd dt li td th tr".split())

# Tags, and keywords in a class, id or role attribute, that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog footer header masthead menu "
    "modal nav navbar navigation newsletter notice pagination popup promo related replies reply "
    "share sidebar social sponsor sponsored subscribe widget".split()
)
# Boilerplate names that also appear on full-page wrappers, such as "content-sidebar-wrap".
_WRAPPER_NAMES = frozenset("form sidebar widget".split())
_LAYOUT_CLASS = re.compile(r"(?<!\S)(?:has|no|with|without|tag|category)[-_]\S+")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

_FEED_CHARS = 1 << 20
_MIN_MENU_LINES = 3
_MIN_HEADLINE_REGION_SHARE = 0.25


@dataclass(slots=True, eq=False)
class _Region:
    """A container element covering the line range ``[first, end)``."""

    outer: _Region | None = None
    first: int = 0
    end: int | None = None


@dataclass(slots=True)
class _Element:
    """An open element, with content flags derived from its own markup and its ancestors."""

    tag: str
    region: _Region
    in_article: bool = False
    in_headline: bool = False
    furniture: bool = False
    unseen: bool = False
    title_block: bool = False


@dataclass(slots=True)
class Line:
    """A text block, with its non-link character count and the tag count since the last block."""

    text: str
    plain_chars: int
    tags: int
    element: _Element


class _LineParser(HTMLParser):
    """Converts parser events into lines using a stack of open elements, without building a DOM."""

    def __init__(self, ignored_names: frozenset[str]) -> None:
        super().__init__()
        self._ignored_names = ignored_names
        self.lines: list[Line] = []
        self._open = [_Element("", _Region())]
        self._open_tags = Counter()
        self._pieces: list[str] = []
        self._tags = self._plain_chars = 0
        self._owner: _Element | None = None

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            self.end_line()
            if tag != "br" and not self._open[-1].unseen:
                self._close("p")
            if tag in _IMPLICITLY_CLOSED_TAGS and self._open[-1].tag == tag:
                self._close(tag)
        self._tags += 1
        if tag not in _VOID_TAGS:
            self._open.append(self._element(tag, dict(attrs)))
            self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        self._tags += 1
        if tag in _BLOCK_TAGS:
            self.end_line()
        self._close(tag)

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if element.unseen or element.furniture:
            return
        self._pieces.append(data)
        if num_chars := len(data.strip()):
            self._owner = self._owner or element
            self._plain_chars += 0 if self._open_tags["a"] else num_chars

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...>`` as browsers do; the base class raises on unrecognized forms."""
        return self.parse_bogus_comment(i, report)

    def end_line(self) -> None:
        """Flush the current text block. An empty block's tag count carries over to the next."""
        if self._owner:
            text = " ".join("".join(self._pieces).split())
            self.lines.append(Line(text, self._plain_chars, self._tags, self._owner))
            self._tags = 0
        self._pieces, self._plain_chars, self._owner = [], 0, None

    def _close(self, tag: str) -> None:
        closed_tag = None if self._open_tags[tag] else tag
        while closed_tag != tag:
            element = self._open.pop()
            self._open_tags[closed_tag := element.tag] -= 1
            if element.region is not self._open[-1].region:
                element.region.end = len(self.lines)

    def _element(self, tag: str, attrs: dict[str, str | None]) -> _Element:
        parent = self._open[-1]
        is_main = tag == "main" or attrs.get("role") == "main"
        is_article = (
            is_main or tag == "article" or attrs.get("itemprop") == "articleBody"
        )
        boilerplate_names = (
            {tag} & _BOILERPLATE_TAGS
            if tag in ("html", "body")
            else _get_boilerplate_names(tag, attrs)
        )
        if not parent.in_article:
            boilerplate_names -= self._ignored_names
        is_title_block = (
            parent.in_article
            and not parent.furniture
            and boilerplate_names == {"header"}
        )
        is_title = parent.title_block and tag in _HEADING_TAGS
        is_hidden = "hidden" in attrs or bool(
            _HIDDEN_STYLE.search(attrs.get("style") or "")
        )
        opens_region = is_article or (tag in _CONTAINER_TAGS and not parent.in_article)
        return _Element(
            tag,
            region=(
                _Region(parent.region, len(self.lines))
                if opens_region
                else parent.region
            ),
            in_article=is_article or parent.in_article,
            in_headline=tag == "h1" or (parent.in_headline and tag not in _BLOCK_TAGS),
            furniture=(parent.furniture or bool(boilerplate_names))
            and not is_main
            and not is_title,
            unseen=parent.unseen or is_hidden or tag in _NON_TEXT_TAGS,
            title_block=is_title_block
            or (parent.title_block and not boilerplate_names),
        )


def _get_boilerplate_names(tag: str, attrs: dict[str, str | None]) -> set[str]:
    names = {tag} & _BOILERPLATE_TAGS
    if attr_text := " ".join(filter(None, map(attrs.get, ("class", "id", "role")))):
        words = _NAME_WORD.findall(_LAYOUT_CLASS.sub("", attr_text))
        names |= set(map(str.lower, words)) & _BOILERPLATE_KEYWORDS
    return names


def extract_page_lines(html: str) -> list[Line]:
    """Return a page's text blocks in order, excluding those marked as boilerplate or hidden.

    A form or layout wrapper may enclose the whole page. If no article or headline remains, fall
    back to searching inside such wrappers for an article with a headline.
    """
    lines = _parse_lines(html, frozenset())
    if any(line.element.in_article or line.element.in_headline for line in lines):
        return lines
    fallback_lines = [
        line for line in _parse_lines(html, _WRAPPER_NAMES) if line.element.in_article
    ]
    return (
        fallback_lines
        if any(line.element.in_headline for line in fallback_lines)
        else lines
    )


def _parse_lines(html: str, ignored_names: frozenset[str]) -> list[Line]:
    parser = _LineParser(ignored_names)
    for start in range(0, len(html), _FEED_CHARS):
        parser.feed(html[start : start + _FEED_CHARS])
    parser.close()
    parser.end_line()
    return parser.lines


def gaussian_smooth(ratios: np.ndarray, sigma: float) -> np.ndarray:
    """Smooth the ratios with a Gaussian kernel whose standard deviation is ``sigma`` lines."""
    radius = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    center = slice(radius, radius + len(ratios))
    return (
        np.convolve(ratios, kernel)[center]
        / np.convolve(np.ones_like(ratios), kernel)[center]
    )


def compute_density_threshold(values: np.ndarray) -> float:
    """Return the upper cluster's minimum in the two-way split with least within-cluster variance.

    A zero is appended to represent pure markup, so an entire page can be classified as content.
    """
    sorted_values = np.sort(np.append(values, 0.0))
    lower_sizes = np.arange(1, len(sorted_values))
    lower_sums = np.cumsum(sorted_values)[:-1]
    upper_sizes = len(sorted_values) - lower_sizes
    upper_sums = sorted_values.sum() - lower_sums
    return sorted_values[
        1 + np.argmax(lower_sums**2 / lower_sizes + upper_sums**2 / upper_sizes)
    ]


def _drop_menus(lines: list[Line]) -> list[Line]:
    """Drop runs of at least ``_MIN_MENU_LINES`` consecutive link-only lines."""
    runs = (list(run) for _, run in groupby(lines, lambda line: line.plain_chars > 0))
    return [
        line
        for run in runs
        if run[0].plain_chars or len(run) < _MIN_MENU_LINES
        for line in run
    ]


def _find_headline_region(lines: list[Line]) -> list[Line]:
    """Return the lines of the smallest headline region with enough of the page's text, if any."""
    region = next(
        (line.element.region for line in lines if line.element.in_headline), _Region()
    )
    cumulative_chars = np.cumsum(
        [0, *(line.plain_chars * (not line.element.in_headline) for line in lines)]
    )
    while region.outer:
        end = len(lines) if region.end is None else region.end
        if (
            cumulative_chars[end] - cumulative_chars[region.first]
            > _MIN_HEADLINE_REGION_SHARE * cumulative_chars[-1]
        ):
            return lines[region.first : end]
        region = region.outer
    return []


def select_content_lines(lines: list[Line], sigma: float) -> list[Line]:
    """Select the lines of regions that contain a dense line, plus prose nested in or between them.

    If the page has article markup or a headline region, only those lines are candidates.
    Ratios are compared on a log scale so that one very long paragraph does not make all the
    others look sparse.
    """
    article_lines = [
        line for line in lines if line.element.in_article
    ] or _find_headline_region(lines)
    if not (lines := article_lines or lines):
        return []
    ratios = np.log1p([line.plain_chars / max(line.tags, 1) for line in lines])
    density = gaussian_smooth(ratios, sigma)
    is_dense = (density >= compute_density_threshold(density)) & (
        ratios >= compute_density_threshold(ratios)
    )
    is_dense[np.argmax(ratios)] = True
    is_dense &= ratios > 0
    is_dense |= [bool(article_lines) and line.element.in_headline for line in lines]
    seeds = [
        (index, lines[index].element.region)
        for index in np.flatnonzero(is_dense).tolist()
    ]
    dense_regions = {region for _, region in seeds}
    first_seed_by_parent = {region.outer: index for index, region in reversed(seeds)}
    last_seed_by_parent = {region.outer: index for index, region in seeds}

    def is_content(index: int, line: Line) -> bool:
        region = line.element.region
        is_between = (
            first_seed_by_parent.get(region.outer, index)
            < index
            < last_seed_by_parent[region.outer]
        )
        is_nested = region.outer in dense_regions and region.outer.outer is not None
        return region in dense_regions or (
            (is_between or is_nested) and 2 * line.plain_chars > len(line.text)
        )

    return _drop_menus(
        [line for index, line in enumerate(lines) if is_content(index, line)]
    )


def extract_main_text(
    pages_df: DataFrame, html_col: str = "html", sigma: float = 1.0
) -> DataFrame:
    """Add each page's main content as ``text`` and its block count as ``n_blocks``.

    Character references are decoded, whitespace within a block is collapsed, and blocks are
    joined with a space in page order. Pages of any length are parsed in full, and malformed markup
    is tolerated. Null or empty HTML and pages without content produce an empty string.

    Requires no shuffle. Each input row, including duplicates, produces one output row with its
    other columns and nulls preserved. Existing ``text`` or ``n_blocks`` columns are overwritten.
    """

    def extract_batch(batch: pa.Array) -> list[tuple]:
        articles = (
            select_content_lines(extract_page_lines(page), sigma)
            for page in batch.to_pylist()
        )
        return [
            (" ".join(line.text for line in lines), len(lines)) for lines in articles
        ]

    return with_text_fields(
        pages_df, extract_batch, "text string, n_blocks int", html_col
    )
