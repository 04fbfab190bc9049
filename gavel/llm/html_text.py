"""Main content extraction from web pages, based on line-block text density.

With the markup stripped, an article is a long span of dense lines, while boilerplate consists of
short lines, links and gaps. Text lengths are summed over a sliding window of lines. The article
starts where that sum rises to a threshold and ends where it drops to zero.
"""

import itertools
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame

from gavel.llm.html_lines import HEADING_TAGS, Element, Line, extract_visible_lines
from gavel.llm.texts import map_texts

_PROSE_TAGS = HEADING_TAGS | {"p", "blockquote", "pre"}
# A span is negligible if another outweighs it by more than this factor.
_DOMINANCE_RATIO = 4


def extract_main_text(
    pages: DataFrame,
    keep_columns: Sequence[str] = ("page_id", "url"),
    html_column: str = "html",
    window: int = 3,
    surge: int = 80,
) -> DataFrame:
    """Return `keep_columns` and the `text` extracted by `main_text` for each page.

    Null or empty HTML and pages with no article produce an empty string. Malformed markup is
    parsed on a best-effort basis, and long pages are not truncated. Ties between spans go to the
    first. All rows are preserved, including duplicates and rows with nulls. Other columns are
    ignored, and an empty table produces no rows.
    """

    def extract_batch(html_batch: pa.Array) -> list[list[str]]:
        return [[main_text(html, window, surge) for html in html_batch.to_pylist()]]

    return map_texts(pages, keep_columns, html_column, extract_batch, "text string")


def main_text(html: str, window: int = 3, surge: int = 80) -> str:
    """Return the article text in page order, with entities decoded and whitespace collapsed.

    A span needs at least `surge` characters within `window` lines, or the page's maximum if that
    is lower. An article interrupted by images, tables or adverts has several spans, and runs from
    the start of the first to the end of the last.
    """
    page = _Page(extract_visible_lines(html), window)
    spans = list(find_dense_spans(page.lengths, window, surge))
    return " ".join(line.text for line in page.article(spans)) if spans else ""


def find_dense_spans(
    lengths: Sequence[int], window: int, surge: int
) -> Iterator[range]:
    """Yield line ranges in which the sliding sum stays nonzero and reaches the threshold."""
    prefix_sums = list(itertools.accumulate([*lengths, *[0] * window], initial=0))
    window_sums = [end - start for start, end in zip(prefix_sums, prefix_sums[window:])]
    threshold = min(surge, max(window_sums))
    span_start = None
    is_dense = False
    for i, window_sum in enumerate(window_sums):
        if window_sum == 0:
            if is_dense:
                yield range(span_start, i)
            span_start, is_dense = None, False
        else:
            span_start = i if span_start is None and lengths[i] else span_start
            is_dense |= window_sum >= threshold


class _Page:
    """A page's lines, padded with blanks between regions to mimic HTML with one tag per line."""

    def __init__(self, lines: Sequence[Line], window: int) -> None:
        self.lines: list[Line | None] = []
        for _, region_lines in itertools.groupby(
            lines, lambda line: line.element.region
        ):
            self.lines += [*region_lines, *[None] * window]
        self.lengths = [_content_length(line) if line else 0 for line in self.lines]
        self._headlines = [
            i for i, x in enumerate(self.lines) if x and x.element.tag == "h1"
        ]

    def article(self, spans: Sequence[range]) -> list[Line]:
        """Return the lines of the core span, its continuation spans and its headline."""
        core = self._core(spans)
        first_line = self.lines[core.start]
        container = self._frame(core)
        content_indices = [
            i
            for i, x in enumerate(self.lines)
            if self.lengths[i] and _has_similar_structure(x, first_line)
        ]
        # If a region has both the headline and the core span, its whole subtree is article content.
        include_nested = (
            container is first_line.element.region and container.holds_headline
        )
        for span in spans:
            region = self._region(span)
            is_nested = (
                include_nested
                and 0 <= region.first_line - container.first_line < container.lines
            )
            in_container = container.tag != "body" and (
                is_nested or container in (region, _parent_region(region))
            )
            if in_container and _DOMINANCE_RATIO * self._weight(span) >= self._weight(
                core
            ):
                content_indices += span
        article_span = range(min(content_indices), max(content_indices) + 1)
        preceding = [i for i in range(article_span.start) if self.lines[i]][-1:]
        needs_headline = not any(i in article_span for i in self._headlines)
        indices = [
            *(i for i in preceding if needs_headline and i in self._headlines),
            *article_span,
        ]
        lines = ((self.lines[i], self.lengths[i]) for i in indices if self.lines[i])
        return [
            line for line, length in lines if length or line.element.tag in _PROSE_TAGS
        ]

    def _core(self, spans: Sequence[range]) -> range:
        """Return the top-scoring span, unless one in a headline's region has a comparable score.

        An `article` element with a headline takes precedence regardless of its length.
        """

        def score_span(span: range) -> int:
            has_semantic_tag = self._region(span).tag in ("article", "main")
            return self._weight(span) * (_DOMINANCE_RATIO if has_semantic_tag else 1)

        candidates = [*spans, *(range(i, i + 1) for i in self._headlines)]
        span_regions = zip(candidates, map(self._region, candidates))
        if article_spans := [
            s
            for s, region in span_regions
            if region.tag == "article" and region.holds_headline
        ]:
            return max(article_spans, key=score_span)
        best_span = max(spans, key=score_span)
        min_score = score_span(best_span) / _DOMINANCE_RATIO
        headline_by_region = {
            self.lines[i].element.region: i for i in reversed(self._headlines)
        }
        for span in spans:
            region = self._region(span)
            enclosing = (
                [region]
                if region.tag == "body" or _parent_region(region).tag == "body"
                else [region, _parent_region(region)]
            )
            follows_headline = any(
                headline_by_region.get(r, span.stop) < span.stop for r in enclosing
            )
            if follows_headline and score_span(span) >= min_score:
                return span
        return best_span

    def _frame(self, core: range) -> Element:
        """Return the region containing the whole article: the core span's region or its parent.

        The core's region is used if it has the headline, or if the parent has a menu above it.
        """
        region = self._region(core)
        if region.holds_headline or region.tag in ("article", "main", "body"):
            return region
        parent = _parent_region(region)
        preceding_lines = filter(None, self.lines[: core.start])
        menus = (
            line.element.region for line in preceding_lines if not _content_length(line)
        )
        return (
            region
            if any(parent in (menu, _parent_region(menu)) for menu in menus)
            else parent
        )

    def _region(self, span: range) -> Element:
        return self.lines[span.start].element.region

    def _weight(self, span: range) -> int:
        return sum(self.lengths[span.start : span.stop])


def _content_length(line: Line) -> int:
    """Return the line's length, or 0 if it is mostly links and is not article prose."""
    is_prose = line.element.tag in _PROSE_TAGS and line.element.region.tag == "article"
    return len(line.text) if is_prose or not line.is_link else 0


def _has_similar_structure(line: Line, other: Line) -> bool:
    """Return whether two lines share a region or are in sibling `div`s with the same purpose."""
    left = line.element.region
    right = other.element.region
    if left is right:
        return True
    if not left.tag == right.tag == "div" or (left.classes, _parent_region(left)) != (
        right.classes,
        _parent_region(right),
    ):
        return False
    are_paragraphs = (
        line.element is left
        and other.element is right
        and _parent_region(left).tag != "body"
    )
    return bool(left.classes) or are_paragraphs


def _parent_region(region: Element) -> Element | None:
    return region.parent and region.parent.region
