"""Extract the main text of web pages by diffing each page against the one with the most similar URL.

Neighbouring pages on a host share a template, so the lines they have in common are treated as boilerplate.
Ads and comments vary between pages and survive the diff, so they are filtered using the HTML markup instead.
"""

import json
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import accumulate, chain, groupby, pairwise
from os.path import commonprefix
from typing import NamedTuple

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from plyworks.llm import urls
from plyworks.llm.alignment import find_shared_lines
from plyworks.llm.html_outline import Container, Line, Outline, outline
from plyworks.llm.words import CHUNK_BYTES, chunk_slices, text_or_empty
from plyworks.runtime.session import get_shuffle_partitions

_SORT_KEYS = ("host", "path", "tie")
_PAGE_FIELDS = {"page_id": pa.int64(), "url": pa.string()}
_OUTLINES_SCHEMA = pa.schema(
    _PAGE_FIELDS
    | {"host": pa.binary(), "path": pa.binary(), "tie": pa.int64()}
    | {"stretch": pa.int32(), "is_lent": pa.bool_(), "outline": pa.binary()}
)
_TEXTS_SCHEMA = pa.schema(
    _PAGE_FIELDS
    | {"text": pa.string(), "n_chars": pa.int64()}
    | {"partner_id": pa.int64(), "n_lines": pa.int64(), "n_shared_lines": pa.int64()}
)

# A page with the same title that shares at least this fraction of the text is a duplicate.
_DUPLICATE_THRESHOLD = 0.8
# An article element with no headline is a teaser if it holds less than this fraction of the page's unique text.
_MIN_ARTICLE_FRACTION = 0.25
# Score multiplier for the container of the text following the headline, used to select the article container.
_LEAD_WEIGHT = 5
# These containers can hold anything, so siblings are not necessarily part of the same article.
_GENERIC_CONTAINER_TAGS = ("div", "td")
# Minimum number of consecutive link-only lines that count as a menu.
_MIN_MENU_LINES = 3


class _Page(NamedTuple):
    page_id: int | None
    url: str | None
    host: bytes
    path: bytes
    is_lent: bool
    outline: Outline


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return one row per page with ``page_id``, ``url``, the main ``text`` (one block per line) and ``n_chars``.

    ``partner_id`` is the page it was diffed against, and ``n_shared_lines`` of its ``n_lines`` were aligned.
    The partner is whichever of the two neighbours in the host's path order has the longer common path prefix.
    Ties go to the earlier one, and duplicates of the page are skipped. A page with no partner, such as one with a
    null URL, is extracted using markup only. Null or empty HTML yields empty text, long pages are not truncated,
    duplicate rows are preserved, and other columns are ignored.

    Pages are parsed map-side, and only their compressed lines are shuffled, once. They are evenly range-partitioned
    by URL, so a large host spans many tasks; each partition also gets a copy of the adjacent page on either side.
    """
    url = F.make_valid_utf8(F.col("url").cast("string"))
    keyed_df = pages.select(
        F.col("page_id").cast("long"),
        url.alias("url"),
        urls.host(url).cast("binary").alias("host"),
        urls.path(url).cast("binary").alias("path"),
        F.xxhash64("page_id", url).alias("tie"),
        text_or_empty("html").cast("binary").alias("html"),
    )
    partition_bounds = _compute_partition_bounds(keyed_df)
    outlines_df = keyed_df.mapInArrow(
        partial(_parse_pages, stretches=partition_bounds),
        from_arrow_schema(_OUTLINES_SCHEMA),
    )
    sorted_df = outlines_df.repartitionById(
        max(len(partition_bounds), 1), "stretch"
    ).sortWithinPartitions(*_SORT_KEYS, "outline")
    return sorted_df.mapInArrow(_diff_pages, from_arrow_schema(_TEXTS_SCHEMA))


def extract_article(page: Outline, shared_indices: set[int]) -> str:
    """Extract a page's article text, given the indices of the lines it shares with its partner.

    Shared lines are dropped. However, two articles can quote the same sentence, so a shared line is kept if it is
    styled like the article's prose and appears inside an article element or between lines of the article.
    """
    content_lengths = _content_lengths(page, shared_indices)
    marked_region = _find_marked_article(page, content_lengths)
    region = [
        index
        for index in marked_region or _find_densest_region(page, content_lengths)
        if not page.lines[index].is_furniture
    ]
    region = _drop_menus(page, _drop_widgets(page, region, shared_indices))
    content_indices = [index for index in region if content_lengths[index]]
    styles = {page.lines[index].style for index in content_indices}

    def is_quoted(index: int) -> bool:
        line = page.lines[index]
        in_article = bool(
            marked_region
            or content_indices
            and content_indices[0] < index < content_indices[-1]
        )
        return in_article and (line.is_plain_prose or line.style in styles)

    return "\n".join(
        page.lines[index].text
        for index in region
        if content_lengths[index] or is_quoted(index)
    )


def _content_lengths(page: Outline, shared_indices: set[int]) -> list[int]:
    """Return each line's length, or 0 for shared, boilerplate and link-only lines."""
    return [
        (
            0
            if index in shared_indices or line.is_furniture or line.is_links
            else len(line.text)
        )
        for index, line in enumerate(page.lines)
    ]


def _drop_menus(page: Outline, region: list[int]) -> list[int]:
    runs = (
        (is_links, list(run))
        for is_links, run in groupby(region, lambda index: page.lines[index].is_links)
    )
    return [
        index
        for is_links, run in runs
        if not is_links or len(run) < _MIN_MENU_LINES
        for index in run
    ]


def _drop_widgets(
    page: Outline, region: list[int], shared_indices: set[int]
) -> list[int]:
    """Drop template widgets (a shared heading followed only by nested containers) after the start of the article."""
    content_container_ids = {
        page.lines[index].box for index in region if index not in shared_indices
    }
    body_start = next(
        (
            index
            for index in region
            if index not in shared_indices and not page.lines[index].is_heading
        ),
        None,
    )
    widget_ranges = (
        range(container.first, container.end)
        for container_id, container in enumerate(page.boxes)
        if body_start is not None
        and container.first > body_start
        and container.first in shared_indices
        and container_id not in content_container_ids
        if page.lines[container.first].is_heading
    )
    return sorted(set(region).difference(*widget_ranges))


def _find_marked_article(page: Outline, content_lengths: list[int]) -> Sequence[int]:
    """Return the line indices of the best article element, provided it has a headline or enough content."""
    cumulative_lengths = [0, *accumulate(content_lengths)]
    cumulative_headlines = [0, *accumulate(line.is_headline for line in page.lines)]

    def score(container: Container) -> tuple[bool, int]:
        return (
            cumulative_headlines[container.end] > cumulative_headlines[container.first],
            cumulative_lengths[container.end] - cumulative_lengths[container.first],
        )

    best = max(
        (container for container in page.boxes if container.is_article),
        key=score,
        default=None,
    )
    return (
        range(best.first, best.end)
        if best
        and score(best) >= (False, _MIN_ARTICLE_FRACTION * cumulative_lengths[-1])
        else ()
    )


def _find_densest_region(page: Outline, content_lengths: list[int]) -> Sequence[int]:
    """Return the line indices of the container with the most unique text, its same-style siblings and the lead."""
    content_indices = [index for index, length in enumerate(content_lengths) if length]
    if not content_indices:
        return ()
    weights = Counter()
    for index in content_indices:
        weights[page.lines[index].box] += content_lengths[index]
    for lead_container_id in {
        page.lines[next_index].box
        for index, next_index in pairwise(content_indices)
        if page.lines[index].is_headline
    }:
        weights[lead_container_id] *= _LEAD_WEIGHT
    best = page.boxes[max(weights, key=weights.get)]
    siblings = (
        container
        for container in page.boxes
        if (container.style, container.parent) == (best.style, best.parent)
    )
    region = {
        index
        for container in ([best] if best.style in _GENERIC_CONTAINER_TAGS else siblings)
        for index in range(container.first, container.end)
    }
    if not any(page.lines[index].is_headline for index in region):
        region.update(
            _find_lead_lines(
                page, content_indices[: bisect_left(content_indices, min(region))]
            )
        )
    return sorted(region)


def _find_lead_lines(page: Outline, preceding_indices: list[int]) -> list[int]:
    """Return the last headline before the body and the prose after it in its container, or else a trailing heading."""
    headlines = [index for index in preceding_indices if page.lines[index].is_headline]
    if not headlines:
        return [
            index for index in preceding_indices[-1:] if page.lines[index].is_heading
        ]
    prose_indices = [
        index
        for index in preceding_indices
        if index > headlines[-1] and page.lines[index].is_plain_prose
    ]
    return [
        headlines[-1],
        *(
            index
            for index in prose_indices
            if page.lines[index].box == page.lines[headlines[-1]].box
        ),
    ]


def _compute_partition_bounds(keyed_df: DataFrame) -> list[tuple[tuple, tuple]]:
    """Range-partition by URL using the shuffle partition count, and return each partition's min and max key."""
    partitioned_df = keyed_df.select(*_SORT_KEYS).repartitionByRange(
        get_shuffle_partitions(keyed_df.sparkSession), *_SORT_KEYS
    )
    bounds_df = partitioned_df.groupBy(F.spark_partition_id()).agg(
        F.min(F.struct(*_SORT_KEYS)), F.max(F.struct(*_SORT_KEYS))
    )
    return sorted(
        (tuple(min_key), tuple(max_key)) for _, min_key, max_key in bounds_df.collect()
    )


def _parse_pages(
    batches: Iterable[pa.RecordBatch], stretches: list[tuple[tuple, tuple]]
) -> Iterator[pa.RecordBatch]:
    compress = zstandard.ZstdCompressor().compress
    upper_bounds = [max_key for _, max_key in stretches]
    for batch in batches:
        for chunk in chunk_slices(batch["html"]):
            rows = []
            for page in batch[chunk].to_pylist():
                parsed = outline(page.pop("html").decode("utf-8-sig", "replace"))
                page["outline"] = compress(
                    json.dumps(parsed, ensure_ascii=False).encode()
                )
                key = tuple(page[name] for name in _SORT_KEYS)
                partition_id = bisect_left(upper_bounds, key)
                rows.append(page | {"stretch": partition_id, "is_lent": False})
                for bound, adjacent_partition_id in zip(
                    stretches[partition_id], (partition_id - 1, partition_id + 1)
                ):
                    if key == bound and 0 <= adjacent_partition_id < len(stretches):
                        rows.append(
                            page | {"stretch": adjacent_partition_id, "is_lent": True}
                        )
            yield pa.RecordBatch.from_pylist(rows, _OUTLINES_SCHEMA)


def _deserialize_pages(batches: Iterable[pa.RecordBatch]) -> Iterator[_Page]:
    decompress = zstandard.ZstdDecompressor().decompress
    for row in chain.from_iterable(batch.to_pylist() for batch in batches):
        title, lines, containers = json.loads(decompress(row["outline"]))
        parsed = Outline(
            title, list(map(Line._make, lines)), list(map(Container._make, containers))
        )
        yield _Page(
            row["page_id"], row["url"], row["host"], row["path"], row["is_lent"], parsed
        )


def _find_partner_page(
    page: _Page, *neighbours: _Page | None
) -> tuple[int | None, set[int]]:
    """Return the id of the closest non-duplicate neighbour and the indices of the page's lines shared with it."""
    texts = [line.text for line in page.outline.lines]
    same_host_pages = [
        other for other in neighbours if other and page.host and other.host == page.host
    ]
    for other in sorted(
        same_host_pages, key=lambda other: -len(commonprefix([page.path, other.path]))
    ):
        shared_indices = find_shared_lines(
            texts, [line.text for line in other.outline.lines]
        )
        same_title = page.outline.title and page.outline.title == other.outline.title
        unique_chars_threshold = (
            (1 - _DUPLICATE_THRESHOLD) * sum(_content_lengths(page.outline, set()))
            if same_title
            else 0
        )
        if (
            not shared_indices
            or sum(_content_lengths(page.outline, shared_indices))
            > unique_chars_threshold
        ):
            return other.page_id, shared_indices
    return None, set()


def _diff_pages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = []
    buffered_chars = 0
    prev_page = None
    page = None
    for next_page in chain(_deserialize_pages(batches), [None]):
        if page and not page.is_lent:
            partner_id, shared_indices = _find_partner_page(page, prev_page, next_page)
            text = extract_article(page.outline, shared_indices)
            values = (
                page.page_id,
                page.url,
                text,
                len(text),
                partner_id,
                len(page.outline.lines),
                len(shared_indices),
            )
            rows.append(dict(zip(_TEXTS_SCHEMA.names, values)))
            buffered_chars += len(text) + len(page.url or " ")
        if buffered_chars > CHUNK_BYTES or next_page is None:
            yield pa.RecordBatch.from_pylist(rows, _TEXTS_SCHEMA)
            rows, buffered_chars = [], 0
        prev_page, page = page, next_page
