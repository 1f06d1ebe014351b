"""A positional inverted index over documents that supports exact phrase and proximity search.

The index is partitioned by document. Each *segment* covers a few megabytes of text, so posting lists do not grow
with the corpus, even for frequent terms, and the index is built without a shuffle.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from plyworks.llm.arrays import concat_ranges, sizes_to_offsets, slice_by_size
from plyworks.llm.words import (
    PUNCTUATION_TABLE,
    TokenizedTexts,
    select_id_and_text,
    chunk_batches,
    split_words,
    text_or_empty,
)
from plyworks.runtime.folders import literal
from plyworks.runtime.workspace import materialize

SEGMENT_BYTES = 8 * 2**20
QUERY_BLOCK_BYTES = 4 * 2**20

# ``positions`` holds word offsets within a segment as ascending 32-bit integers. The row with the empty term lists
# the segment's documents; its positions are their start offsets, followed by the end offset of the last one.
_POSTINGS_SCHEMA = pa.schema(
    {"segment": pa.int64(), "term": pa.string(), "positions": pa.binary()}
    | {"documents": pa.list_(pa.struct({"doc_id": pa.int64(), "n_words": pa.int64()}))}
)
_MATCHES_SCHEMA = pa.schema(
    dict.fromkeys(["segment", "slot", "doc_id", "item", "start", "end"], pa.int64())
)
_POSITION_DTYPE = np.dtype("<u4")
_CANDIDATES_PER_BATCH = 2**19


@dataclass(frozen=True)
class PositionalIndex:
    """A persisted postings table. Words are runs of ASCII letters, ASCII digits and any non-ASCII characters."""

    postings: DataFrame

    @classmethod
    def build(
        cls, documents: DataFrame, path: str, segment_bytes: int = SEGMENT_BYTES
    ) -> Self:
        """Index every word of every row and write the postings to a new directory."""
        build_postings = partial(_build_postings, segment_bytes=segment_bytes)
        postings_df = select_id_and_text(documents).mapInArrow(
            build_postings, from_arrow_schema(_POSTINGS_SCHEMA)
        )
        postings_df.write.option("parquet.enable.dictionary", False).parquet(path)
        return cls.open(documents.sparkSession, path)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Self:
        return cls(
            spark.read.schema(from_arrow_schema(_POSTINGS_SCHEMA)).parquet(
                literal(path)
            )
        )

    def documents(self) -> DataFrame:
        """Return ``doc_id`` and ``n_words`` per indexed row. (``segment``, ``slot``) is unique even for duplicates."""
        exploded_df = self.postings.where("term = ''").selectExpr(
            "segment", "posexplode(documents) AS (slot, document)"
        )
        return exploded_df.selectExpr("segment", "bigint(slot) AS slot", "document.*")

    def search(
        self,
        items: DataFrame,
        window_words: int | None = None,
        slop: int = 0,
        block_bytes: int = QUERY_BLOCK_BYTES,
    ) -> DataFrame:
        """Return matches for ``items`` as ``segment``, ``slot``, ``doc_id``, ``item_id``, ``start`` and ``end``.

        Each sliding window of ``window_words`` words in an item's text is a phrase. If the item is shorter or no
        window is given, the whole item is one phrase. A match is a minimal span containing the phrase's words in
        order, with at most ``slop`` other words among them. Overlapping matches of the same item are merged.
        ``start`` and ``end`` are zero-based word offsets in the document, and ``end`` is exclusive.

        Items are broadcast in blocks of about ``block_bytes``. Only the postings for their terms are shuffled. The
        matches are materialized, so they remain valid if the index is deleted.
        """
        items = items.select("item_id", text_or_empty("text").alias("text")).distinct()
        total_bytes = items.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 1
        n_blocks = math.ceil(total_bytes / block_bytes)
        block_col = F.pmod(F.xxhash64("item_id", "text"), n_blocks)
        match_dfs = [
            self._search_block(items.where(block_col == block_id), window_words, slop)
            for block_id in range(n_blocks)
        ]
        return reduce(DataFrame.union, match_dfs)

    def _search_block(
        self, items: DataFrame, window_words: int | None, slop: int
    ) -> DataFrame:
        spark, block = items.sparkSession, items.toArrow()
        tokens = split_words(block["text"].combine_chunks(), PUNCTUATION_TABLE)
        broadcast_tokens = spark.sparkContext.broadcast(tuple(tokens))

        def search(segment: pa.Table) -> pa.Table:
            return _search_segment(
                segment, TokenizedTexts(*broadcast_tokens.value), window_words, slop
            )

        terms_df = spark.createDataFrame(
            pa.table({"term": pa.concat_arrays([tokens.vocabulary, pa.array([""])])})
        )
        item_ids_df = spark.createDataFrame(
            pa.table({"item": np.arange(len(block)), "item_id": block["item_id"]})
        )
        query_postings_df = self.postings.join(
            F.broadcast(terms_df), "term", "left_semi"
        )
        matches_df = query_postings_df.groupBy("segment").applyInArrow(
            search, from_arrow_schema(_MATCHES_SCHEMA)
        )
        joined_df = matches_df.join(F.broadcast(item_ids_df), "item")
        materialized_df = materialize(
            joined_df.select("segment", "slot", "doc_id", "item_id", "start", "end")
        )
        broadcast_tokens.unpersist()
        return materialized_df


def _build_postings(
    batches: Iterable[pa.RecordBatch], segment_bytes: int
) -> Iterator[pa.RecordBatch]:
    for segment_id, chunk in enumerate(
        chunk_batches(batches, segment_bytes), TaskContext.get().partitionId() << 32
    ):
        tokens = split_words(chunk["text"], PUNCTUATION_TABLE)
        n_terms = len(tokens.vocabulary)
        positions = np.sort(
            tokens.ids.astype(np.int64) << 32 | np.arange(len(tokens.ids))
        ).astype(_POSITION_DTYPE)
        offsets = (
            sizes_to_offsets(np.bincount(tokens.ids, minlength=n_terms))
            * _POSITION_DTYPE.itemsize
        )
        posting_lists = pa.Array.from_buffers(
            pa.large_binary(), n_terms, [None, *map(pa.py_buffer, (offsets, positions))]
        )
        null_documents = pa.nulls(n_terms, _POSTINGS_SCHEMA.field("documents").type)
        yield pa.record_batch(
            [
                np.full(n_terms, segment_id),
                tokens.vocabulary,
                posting_lists,
                null_documents,
            ],
            _POSTINGS_SCHEMA,
        )
        documents = list(
            zip(chunk["doc_id"].to_pylist(), np.diff(tokens.bounds).tolist())
        )
        yield pa.record_batch(
            [
                [segment_id],
                [""],
                [tokens.bounds.astype(_POSITION_DTYPE).tobytes()],
                [documents],
            ],
            _POSTINGS_SCHEMA,
        )


class _PostingLists:
    """A segment's posting lists, indexed by row and concatenated so that one binary search covers them all."""

    _FAR = 2**31

    def __init__(self, positions: pa.ChunkedArray) -> None:
        self.sizes = (
            pc.binary_length(positions).to_numpy().astype(np.int64)
            // _POSITION_DTYPE.itemsize
        )
        self.starts = sizes_to_offsets(self.sizes)
        self.positions = np.frombuffer(b"".join(positions.to_pylist()), _POSITION_DTYPE)
        keys = np.repeat(np.arange(len(self.sizes)) << 32, self.sizes) + self.positions
        self._keys = np.concatenate([[-(2**62)], keys, [2**62]])

    def next(self, rows: np.ndarray, position: np.ndarray) -> np.ndarray:
        """Return each list's first position at or after ``position``, or the ``_FAR`` sentinel if there is none."""
        next_keys = self._keys[
            np.searchsorted(self._keys, (rows << 32) + np.maximum(position, 0))
        ]
        return np.minimum(next_keys - (rows << 32), self._FAR)

    def previous(self, rows: np.ndarray, position: np.ndarray) -> np.ndarray:
        """Return each list's last position at or before ``position``, or -1 if there is none."""
        prev_keys = self._keys[
            np.searchsorted(self._keys, (rows << 32) + position, "right") - 1
        ]
        return np.maximum(prev_keys - (rows << 32), -1)

    def occurrences(
        self, phrases: np.ndarray, slop: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (phrase index, start, end) match arrays for equal-length phrases given as posting list indices."""
        frequency_order = np.argsort(self.sizes[phrases], axis=1, kind="stable")
        rarest_terms = phrases[np.arange(len(phrases)), frequency_order[:, 0]]
        for batch in slice_by_size(self.sizes[rarest_terms], _CANDIDATES_PER_BATCH):
            sizes = self.sizes[rarest_terms[batch]]
            phrase_ids = np.repeat(np.arange(batch.start, batch.stop), sizes)
            starts = (
                self.positions[concat_ranges(self.starts[rarest_terms[batch]], sizes)]
                - frequency_order[phrase_ids, 0]
            )
            for rank in range(1, phrases.shape[1]):
                offset = frequency_order[phrase_ids, rank]
                within_slop = (
                    self.next(phrases[phrase_ids, offset], starts + offset - slop)
                    <= starts + offset + slop
                )
                phrase_ids = phrase_ids[within_slop]
                starts = starts[within_slop]
            if slop:
                yield self._tightest(
                    phrases, phrase_ids, frequency_order[phrase_ids, 0], starts, slop
                )
            else:
                yield phrase_ids, starts, starts + phrases.shape[1]

    def _tightest(
        self,
        phrases: np.ndarray,
        phrase_ids: np.ndarray,
        rarest_offsets: np.ndarray,
        starts: np.ndarray,
        slop: int,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Find minimal spans by scanning from the rarest term back to the first, forward to the last, then back."""
        length = phrases.shape[1]
        position = starts + rarest_offsets
        for offset in reversed(range(length - 1)):
            position = np.where(
                offset < rarest_offsets,
                self.previous(phrases[phrase_ids, offset], position - 1),
                position,
            )
        has_start = position >= 0
        for offset in range(1, length):
            position = self.next(phrases[phrase_ids, offset], position + 1)
        end = position + 1
        for offset in reversed(range(length - 1)):
            position = self.previous(phrases[phrase_ids, offset], position - 1)
        is_match = has_start & (end <= self._FAR) & (end - position <= length + slop)
        return phrase_ids[is_match], position[is_match], end[is_match]


def _merge_spans(spans: np.ndarray) -> np.ndarray:
    """Merge each item's overlapping spans. The input and output arrays have three rows: item, start and end."""
    item, start, end = spans[:, np.lexsort((spans[1], spans[0]))]
    running_max_end = np.maximum.accumulate(item << 32 | end)
    group_starts = np.flatnonzero(
        (item << 32 | start) >= np.append(0, running_max_end)[:-1]
    )
    return np.stack(
        [
            item[group_starts],
            start[group_starts],
            np.maximum.reduceat(end, group_starts),
        ]
    )


def _search_segment(
    segment: pa.Table, items: TokenizedTexts, window_words: int | None, slop: int
) -> pa.Table:
    posting_lists = _PostingLists(segment["positions"])
    metadata_row = pc.index(segment["term"], "").as_py()
    doc_bounds = np.frombuffer(
        segment["positions"][metadata_row].as_py(), _POSITION_DTYPE
    ).astype(np.int64)
    term_rows = (
        pc.index_in(items.vocabulary, segment["term"])
        .fill_null(-1)
        .to_numpy()
        .astype(np.int64)[items.ids]
    )
    cumulative_missing = sizes_to_offsets(term_rows < 0)
    item_lengths = np.diff(items.bounds)
    phrase_lengths = (
        np.minimum(item_lengths, window_words) if window_words else item_lengths
    )
    spans = [np.empty((3, 0), np.int64)]
    for length in np.unique(phrase_lengths[phrase_lengths > 0]):
        item_indices = np.flatnonzero(phrase_lengths == length)
        n_windows = item_lengths[item_indices] - length + 1
        window_starts = concat_ranges(items.bounds[item_indices], n_windows)
        item_indices = np.repeat(item_indices, n_windows)
        has_all_terms = (
            cumulative_missing[window_starts + length]
            == cumulative_missing[window_starts]
        )
        window_starts = window_starts[has_all_terms]
        item_indices = item_indices[has_all_terms]
        for phrase_ids, start, end in posting_lists.occurrences(
            term_rows[window_starts[:, None] + np.arange(length)], slop
        ):
            in_one_document = (
                end <= doc_bounds[np.searchsorted(doc_bounds, start, "right")]
            )
            spans.append(
                _merge_spans(
                    np.stack([item_indices[phrase_ids], start, end])[:, in_one_document]
                )
            )
    item, start, end = _merge_spans(np.concatenate(spans, axis=1))
    slot = np.searchsorted(doc_bounds, start, "right") - 1
    doc_ids = segment["documents"][metadata_row].values.field("doc_id").take(slot)
    segment_ids = np.full(len(slot), segment["segment"][0].as_py())
    return pa.table(
        [
            segment_ids,
            slot,
            doc_ids,
            item,
            start - doc_bounds[slot],
            end - doc_bounds[slot],
        ],
        schema=_MATCHES_SCHEMA,
    )
