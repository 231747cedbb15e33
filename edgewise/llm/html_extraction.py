"""Extract the main text of web pages using the line-block distribution of text density.

After stripping markup, a page is a sequence of lines with blank padding between layout regions. Text lengths are
summed over a sliding window of lines. The sum rises sharply where prose begins and drops to zero at the end of a
region or in a list of links. The article is the dense range with the most text; if it is interrupted, it extends to
the last dense range of the same region or of that region's sections. No shuffle is required.
"""

from __future__ import annotations

import itertools
import re
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgewise.llm.markup import (
    HEADING_TAGS,
    Element,
    Line,
    extract_page_title,
    extract_text_lines,
)
from edgewise.llm.per_text import map_texts

# Lines above this link density are treated as navigation and do not count toward the window sum.
MAX_LINK_SHARE = 0.7
# Score multiplier applied to a range once per landmark: it follows a title, that title matches the page title, or
# the markup identifies it as content.
LANDMARK_BONUS = 4
# A heading that shares fewer words with the page title may be just the site name.
MIN_HEADLINE_WORDS = 3
SENTENCE_ENDS = tuple(".!?…。")
# CSS classes commonly used for article containers.
CONTENT_CLASS = re.compile(r"(?<![a-z])(?:article|post|entry|story|content)(?![a-z])")
# A region with at most this many lines (title, byline and lead) is assumed not to hold the article body directly.
MAX_OPENING_LINES = 3


def extract_main_text(pages: DataFrame, window: int = 3, surge: int = 80) -> DataFrame:
    """Add ``text``, the article extracted from ``html``, and ``n_chars``, its length in code points.

    Prose begins where ``window`` lines contain ``surge`` characters, or as many as the page's densest window.
    Character references are decoded, whitespace within a block is collapsed to one space, and blocks are joined by
    line feeds.

    Returns one row per input row, including rows with null or duplicate ids. Null, empty and boilerplate-only pages
    produce an empty string. Existing columns with the output names are replaced. The input may be empty.
    """
    if window < 1:
        raise ValueError("window must be positive")
    text = map_texts(
        "html", lambda: partial(main_text, window=window, surge=surge), "string"
    )
    return pages.withColumn("text", text).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def main_text(page: str, window: int = 3, surge: int = 80) -> str:
    """Extract the article text from a single HTML page."""
    lines = _pad_regions(extract_text_lines(page), window)
    lengths = [_prose_length(line) for line in lines]
    window_sums = [sum(lengths[i : i + window]) for i in range(len(lines))]
    dense_ranges = _find_dense_ranges(lengths, window_sums)
    if not dense_ranges:
        return ""

    title_scores = _score_titles(lines, extract_page_title(page))
    range_scores = _score_ranges_by_title(
        lines, dense_ranges, title_scores, window, surge
    )

    def has_title(span: range) -> bool:
        return any(i in title_scores for i in span)

    def score_range(span: range) -> int:
        span_region = lines[span.start].region
        landmarks = range_scores.get(span, 0) + (
            span_region.in_content
            or (not title_scores and _has_content_class(span_region))
        )
        return (
            sum(
                lengths[i]
                for i in span
                if span in range_scores or i not in title_scores
            )
            * LANDMARK_BONUS**landmarks
        )

    best_range = max(dense_ranges, key=score_range)
    region = lines[best_range.start].region
    title_indices = [i for i in title_scores if i < best_range.stop][-1:]
    titles = [lines[i] for i in title_indices]
    if region.tag == "article":
        body_indices = [
            i for i, line in enumerate(lines) if line and line.region is region
        ]
    else:
        candidates = [
            span
            for span in dense_ranges
            if span is best_range
            or has_title(span)
            or max(window_sums[i] for i in span) >= surge
        ]
        body_ranges = [
            span
            for span in candidates
            if _is_continuation(lines[span.start].region, region, titles)
        ]
        title_ranges = [
            span
            for i in title_indices
            for span in _text_ranges_under_title(lines, dense_ranges, i)
        ]
        body_indices = _strip_surrounding_boxes(
            lines,
            body_ranges + title_ranges if best_range in title_ranges else body_ranges,
            region,
        )
    preceding_lines = [line for line in lines[: body_indices[0]] if line][-window:]
    is_headline = 2 in title_scores.values()
    detached_title = [
        title
        for title in titles
        if title in preceding_lines and (is_headline or not title.link_chars)
    ]
    body = [
        line
        for line in lines[body_indices[0] : body_indices[-1] + 1]
        if line and (line in titles or not _is_link_box(line))
    ]
    return "\n".join(line.text for line in (*detached_title, *body))


def _text_ranges_under_title(
    lines: Sequence[Line | None], dense_ranges: Sequence[range], title_index: int
) -> list[range]:
    """Return the title's dense range and later ones in the sections and body nested in the title's region."""
    title_region = lines[title_index].region
    direct_line_count = sum(
        line.region is title_region and not line.boxed
        for line in lines[title_index:]
        if line
    )
    lacks_body = (
        direct_line_count <= MAX_OPENING_LINES and not title_region.is_whole_page
    )
    regions, title_ranges = {title_region}, []
    for span in (span for span in dense_ranges if span.stop > title_index):
        first_line = lines[span.start]
        region = first_line.region
        is_section = region.tag == "section" and first_line.tag in HEADING_TAGS
        is_body = first_line.tag in ("p", "h2") and (
            _has_content_class(region) or (lacks_body and len(regions) == 1)
        )
        if (
            region.parent
            and region.parent.region in regions
            and (is_section or is_body)
        ):
            regions.add(region)
        if title_index in span or (region in regions and region is not title_region):
            title_ranges.append(span)
    return title_ranges


def _strip_surrounding_boxes(
    lines: Sequence[Line | None], body_ranges: Sequence[range], region: Element
) -> list[int]:
    """Return the article's line indices, excluding boxed lines if its paragraphs sit directly at page level."""
    indices = sorted({i for span in body_ranges for i in span if lines[i]})
    unboxed = [i for i in indices if not lines[i].boxed]
    paragraph_count = sum(lines[i].tag == "p" for i in unboxed)
    return (
        unboxed
        if region.is_whole_page and paragraph_count > len(indices) - len(unboxed)
        else indices
    )


def _has_content_class(region: Element) -> bool:
    return CONTENT_CLASS.search(region.names) is not None


def _is_link_box(line: Line) -> bool:
    """Check for a container with a single line of links, which is a teaser or button row even within an article."""
    return line.boxed and not _prose_length(line)


def _score_titles(lines: Sequence[Line | None], page_title: str) -> dict[int, int]:
    """Map title line indices to landmark scores: 2 for the headline matching the page title, or else 1 per h1."""
    headings = {
        i: line
        for i, line in enumerate(lines)
        if line and line.tag in ("h1", "h2", "h3")
    }

    def count_shared_words(i: int) -> int:
        shorter, longer = sorted((headings[i].text, page_title), key=len)
        return (
            len(shorter.split())
            if longer.startswith(shorter) or longer.endswith(shorter)
            else 0
        )

    h1_indices = [i for i, line in headings.items() if line.tag == "h1"]
    matching_indices = [
        i for i in headings if count_shared_words(i) >= MIN_HEADLINE_WORDS
    ]
    longest = max(
        matching_indices + h1_indices,
        key=lambda i: (len(headings[i].text), headings[i].tag == "h1"),
        default=None,
    )
    return {longest: 2} if longest in matching_indices else dict.fromkeys(h1_indices, 1)


def _score_ranges_by_title(
    lines: Sequence[Line | None],
    dense_ranges: Sequence[range],
    title_scores: dict[int, int],
    window: int,
    surge: int,
) -> dict[range, int]:
    """Assign title scores to ranges. A standalone title, with at most a byline, scores the prose just below it."""

    def has_body(span: range) -> bool:
        texts = [lines[i].text for i in span if i not in title_scores]
        is_prose = (
            any(text.endswith(SENTENCE_ENDS) for text in texts)
            or sum(map(len, texts)) >= surge
        )
        return is_prose or lines[span.start].region.tag == "article"

    range_scores = {}
    for range_index, span in enumerate(dense_ranges):
        if score := max(title_scores.get(i, 0) for i in span):
            range_scores[
                next(
                    filter(has_body, dense_ranges[range_index : range_index + window]),
                    span,
                )
            ] = score
    return range_scores


def _pad_regions(lines: Sequence[Line], window: int) -> list[Line | None]:
    """Insert ``window`` blanks after each region and in place of each run of at least ``window`` link lines."""
    padded: list[Line | None] = []
    for _, region_lines in itertools.groupby(lines, key=lambda line: line.region):
        for is_prose, group in itertools.groupby(
            region_lines, key=lambda line: _prose_length(line) > 0
        ):
            run = list(group)
            padded += run if is_prose or len(run) < window else [None] * window
        padded += [None] * window
    return padded


def _prose_length(line: Line | None) -> int:
    is_prose = line is not None and (
        line.tag == "h1" or line.link_chars <= MAX_LINK_SHARE * len(line.text)
    )
    return len(line.text) if is_prose else 0


def _find_dense_ranges(
    lengths: Sequence[int], window_sums: Sequence[int]
) -> list[range]:
    """Return the ranges that start at a prose line and end where the window sum next drops to zero."""
    dense_ranges, start = [], None
    for i, (length, total) in enumerate(zip(lengths, window_sums, strict=True)):
        if start is None and length:
            start = i
        elif start is not None and not total:
            dense_ranges.append(range(start, i))
            start = None
    return dense_ranges


def _is_continuation(other: Element, region: Element, titles: Sequence[Line]) -> bool:
    """Check if two regions form one article: sibling sections, same-class siblings, or siblings under the title."""
    is_matching_sibling = (other.parent, other.tag, other.names) == (
        region.parent,
        region.tag,
        region.names,
    )
    under_title = any(title.region is region.parent for title in titles)
    return other is region or (
        is_matching_sibling
        and (bool(region.names) or region.tag == "section" or under_title)
    )
