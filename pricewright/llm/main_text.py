"""Extract the main text of web pages using their line-block distribution.

Stripping the markup turns a page into a list of lines, with blank lines in place of layout tags.
Text lengths are summed over a sliding window of lines. The sum rises sharply where body text starts
and drops to zero where it ends, and the text in between is kept. Link text does not count toward a
line's length, and `html_hints` may down-weight the line.
"""

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewright.llm.html_hints import FULL, NONE, compute_element_weights, is_prose
from pricewright.llm.html_lines import HEADING_TAGS, Element, Line, extract_text_lines
from pricewright.llm.words import map_chunks

# A line with more than this fraction of its characters in links is treated as zero-length.
_LINK_DENSITY_THRESHOLD = 0.7
_ROOT_TAGS = ("", "html", "body")
_GENERIC_BLOCK_TAGS = (*_ROOT_TAGS, "div", "p")


class TextRegion(NamedTuple):
    """A run of `lines` with nonzero window sums, and the `dense` subrange that meets the threshold."""

    lines: range
    dense: range


def extract_main_text(
    pages: DataFrame, window: int = 3, threshold: int = 80
) -> DataFrame:
    """Add or overwrite `text` with the main text extracted from each row's `html`.

    See `extract_page_text`. A null page, or one without main text, gives an empty string. Pages are
    processed independently without a shuffle, so other columns and duplicate rows pass through, and
    empty input gives an empty result.
    """

    def extract_chunk(chunk: pa.Array) -> pa.Array:
        return pa.array(
            [extract_page_text(page, window, threshold) for page in chunk.to_pylist()],
            pa.string(),
        )

    @F.arrow_udf("string")
    def extract_text_udf(html: pa.Array) -> pa.Array:
        return map_chunks(extract_chunk, html)

    return pages.withColumn(
        "text", extract_text_udf(F.make_valid_utf8(F.coalesce("html", F.lit(""))))
    )


def extract_page_text(page: str, window: int = 3, threshold: int = 80) -> str:
    """Return a page's article text: its blocks in order, decoded, with whitespace collapsed.

    A region is dense where `window` consecutive lines have at least `threshold` characters. The
    article is the dense region with the most text, preferring one with a headline or article markup,
    plus any dense regions that continue it after a gap and the text between them. Sparse text inside
    the article's container is also kept. If no region is dense, the top-ranked region is used.
    """
    layout = _Layout(page, window, threshold)
    regions = [
        r
        for r in find_text_regions(layout.lengths, window, threshold)
        if r.dense or layout.is_trusted(r)
    ]
    if not regions:
        return ""
    main_region = max(regions, key=layout.rank)
    container = layout.main_box(main_region)
    extents = [
        layout.extent(r)
        for r in regions
        if r is main_region or layout.continues(r, container)
    ]
    bounds = [extents[0][0], extents[-1][-1], *layout.inside(container)]
    article_range = range(min(bounds), max(bounds) + 1)
    body_indices = [i for region in regions for i in region.lines if i in article_range]
    line_indices = (*layout.headline_before(body_indices[0]), *body_indices)
    return " ".join(layout.lines[i].text for i in line_indices if layout.weights[i])


def find_text_regions(
    lengths: Sequence[float], window: int, threshold: int
) -> Iterator[TextRegion]:
    """Split the lines into regions wherever the sliding sum of `window` lengths drops to zero."""

    def find_dense_end(start: int) -> int:
        return bisect_left(prefix_sums, prefix_sums[start] + threshold, start + 1)

    prefix_sums = list(accumulate([0, *lengths, *[0] * window]))
    window_sums = [
        after - before for before, after in zip(prefix_sums, prefix_sums[window:])
    ]
    region_start = None
    for i, window_sum in enumerate(window_sums):
        if region_start is None and window_sum and lengths[i]:
            region_start = i
        elif region_start is not None and not window_sum:
            dense_starts = [
                start
                for start in range(region_start, i)
                if window_sums[start] >= threshold
            ]
            dense = range(0)
            if dense_starts:
                # Trim lines that the first and last windows do not need to reach the threshold.
                first_end = find_dense_end(dense_starts[0])
                first_start = max(
                    start
                    for start in dense_starts[:window]
                    if find_dense_end(start) == first_end
                )
                dense = range(first_start, find_dense_end(dense_starts[-1]))
            yield TextRegion(range(region_start, i), dense)
            region_start = None


class _Layout:
    """A page's `lines` (None where blank), with their HTML hint `weights` and weighted `lengths`."""

    def __init__(self, page: str, window: int, threshold: int):
        lines, elements = extract_text_lines(page)
        element_weights = compute_element_weights(elements, lines)
        self._window = window
        self._paths = _assign_path_ids(elements)
        self.lines: list[Line | None] = []
        for prev_line, line in zip([*lines[:1], *lines], lines):
            same_weight = (
                element_weights[prev_line.block.number]
                == element_weights[line.block.number]
            )
            n_blanks = (
                _count_blank_lines_between(prev_line, line, window)
                if same_weight
                else window
            )
            self.lines += [*[None] * n_blanks, line]
        self.weights = [
            (
                element_weights[line.block.number]
                if line and not _is_byline(line, threshold)
                else NONE
            )
            for line in self.lines
        ]
        self.lengths = [
            w and w * _non_link_length(line)
            for w, line in zip(self.weights, self.lines)
        ]

    def is_trusted(self, region: TextRegion) -> bool:
        return any(self.weights[i] == FULL for i in region.lines)

    def rank(self, region: TextRegion) -> tuple:
        extent = self.extent(region)
        article = self.main_box(region).article
        has_headline = len(extent) > 1 and any(map(self._is_headline, extent))
        in_article = bool(article)
        has_article_tag = bool(article) and article.tag == "article"
        size = sum(self.lengths[extent.start : extent.stop])
        is_dense = bool(region.dense)
        is_trusted = self.is_trusted(region)
        return (
            in_article and has_headline,
            is_dense,
            in_article,
            is_trusted,
            has_headline,
            has_article_tag,
            size,
        )

    def main_box(self, region: TextRegion) -> Element:
        """Return the container element with the largest share of the region's text."""
        return self._sizes(region).most_common(1)[0][0]

    def continues(self, region: TextRegion, main_container: Element) -> bool:
        """Return whether a region is dense and belongs to the same article as the main container.

        If neither is in an article, the region must be inside that container or share its DOM path.
        """
        container = self.main_box(region)
        is_related = container.article is main_container.article and (
            main_container.article or self._is_akin(container, main_container)
        )
        return bool(region.dense and is_related)

    def extent(self, region: TextRegion) -> range:
        """Return the dense line range, extended to adjacent short lines in the same container.

        Excludes lines before the headline's container and lines in small, unrelated containers at
        either end.
        """
        if not region.dense:
            return region.lines
        sizes = self._sizes(region)
        main_container = self.main_box(region)
        headline_containers = {
            self.lines[i].box for i in region.lines if self._is_headline(i)
        }
        containers = headline_containers | {
            c
            for c in sizes
            if 2 * sizes[c] >= sizes[main_container] or self._is_akin(c, main_container)
        }
        line_indices = [
            i for i in region.dense if self.lines[i] and self.lines[i].box in containers
        ]
        start, end = line_indices[0], line_indices[-1] + 1
        while start > region.lines.start and _continues_text(self.lines[start - 1]):
            start -= 1
        while end < region.lines.stop and _continues_text(self.lines[end]):
            end += 1
        headline = next(filter(self._is_headline, range(start, end)), start)
        starts_container = not self.lines[headline - 1]
        in_first_half = sum(self.lengths[start:headline]) < sum(
            self.lengths[headline:end]
        )
        return range(headline if starts_container and in_first_half else start, end)

    def inside(self, main_container: Element) -> list[int]:
        """Return the indices of the full-weight lines in the article or main container.

        The result is empty if the container is not in an article and spans the whole page.
        """
        container = (
            main_container.article
            if main_container.article and main_container.article.tag == "article"
            else main_container
        )
        inside_mask = [
            bool(line) and container.holds(line.block) for line in self.lines
        ]
        if not container.article and (
            container.tag in _ROOT_TAGS or inside_mask[0] and inside_mask[-1]
        ):
            return []
        return [
            i
            for i, is_inside in enumerate(inside_mask)
            if is_inside and self.weights[i] == FULL
        ]

    def headline_before(self, start: int) -> list[int]:
        """Find a headline in a separate container just before text that has no leading heading."""
        if self.lines[start].block.tag in HEADING_TAGS:
            return []
        preceding = [i for i in range(start) if self.lines[i]][-self._window :]
        return [
            i for i in preceding if self._is_headline(i) and not self._is_site_name(i)
        ][-1:]

    def _sizes(self, region: TextRegion) -> Counter[Element]:
        sizes = Counter()
        for i in filter(self.lengths.__getitem__, region.dense or region.lines):
            sizes[self.lines[i].box] += self.lengths[i]
        return sizes

    def _is_akin(self, container: Element, main_container: Element) -> bool:
        is_inside = main_container.tag not in _ROOT_TAGS and main_container.holds(
            container
        )
        return (
            is_inside
            or self._paths[container.number] == self._paths[main_container.number]
        )

    def _is_site_name(self, index: int) -> bool:
        element = self.lines[index].box
        return (
            self.weights[index] < FULL
            and (element.parent or element).container.tag in _ROOT_TAGS
        )

    def _is_headline(self, index: int) -> bool:
        return bool(self.weights[index]) and self.lines[index].block.tag == "h1"


def _count_blank_lines_between(prev_line: Line, line: Line, window: int) -> int:
    """Count one blank per container boundary (minimum two), or a full window at an article boundary."""
    if prev_line.box is line.box:
        return 0
    if prev_line.block.article is not line.block.article:
        return window
    depths = prev_line.box.depth, line.box.depth
    return min(max(sum(depths) - 2 * min(line.shared_depth, *depths), 2), window)


def _non_link_length(line: Line) -> int:
    """Count the characters outside links. A link-heavy paragraph in an article still counts as 1."""
    if line.link_chars <= _LINK_DENSITY_THRESHOLD * len(line.text):
        return len(line.text) - line.link_chars
    return int(bool(line.block.article) and line.block.tag not in ("div", "li"))


def _is_byline(line: Line, threshold: int) -> bool:
    return (
        line.box.tag == "header" and len(line.text) < threshold and not is_prose(line)
    )


def _continues_text(line: Line | None) -> bool:
    """Return whether a line extends the text. Outside any container, a non-prose fragment ends it."""
    is_top_level = (
        line and line.box.tag in _ROOT_TAGS and line.block.tag in _GENERIC_BLOCK_TAGS
    )
    return bool(line) and (not is_top_level or is_prose(line))


def _assign_path_ids(elements: list[Element]) -> list[int]:
    """Assign the same ID to elements whose DOM paths have the same tags and classes."""
    path_ids, id_by_path = [0], {}
    for element in elements[1:]:
        path_key = (
            path_ids[element.parent.number],
            element.tag,
            element.attributes.get("class"),
        )
        path_ids.append(id_by_path.setdefault(path_key, len(id_by_path) + 1))
    return path_ids
