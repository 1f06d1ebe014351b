"""Detect and remove training documents that contain benchmark text."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plyworks.llm.joins import exclude_documents
from plyworks.llm.positional_index import PositionalIndex
from plyworks.runtime.workspace import materialize, scratch_folder

WINDOW_WORDS = 10

_COVERED_WORDS_SQL = """
aggregate(
    spans,
    struct(0L AS words, 0L AS reached),
    (seen, span) -> struct(
        seen.words + greatest(span.end - greatest(span.start, seen.reached), 0) AS words,
        greatest(seen.reached, span.end) AS reached
    ),
    seen -> seen.words
)"""


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, ``contaminated``, ``item_ids`` and ``spans`` for each input row.

    A match is an occurrence of ``window_words`` consecutive words from a benchmark item (``item_id``, ``text``),
    or of the entire item if it is shorter, with up to ``slop`` inserted words. ``n_hit`` counts the words covered
    by matches, and ``spans`` lists each match's ``start`` and ``end`` word offsets and ``item_id``.

    Texts are not truncated. A null or empty document or item has no words and matches nothing. Items with a null
    ID still match but are omitted from ``item_ids``. Duplicate documents produce duplicate rows, duplicate items
    count once, and other columns are ignored.
    """
    with scratch_folder(documents.sparkSession, "postings") as index_dir:
        index = PositionalIndex.build(documents, index_dir)
        indexed_docs = materialize(index.documents())
        matches = index.search(benchmark, window_words, slop)
    spans = matches.groupBy("segment", "slot").agg(
        F.expr("sort_array(collect_set((start, end, item_id))) AS spans")
    )
    return (
        indexed_docs.join(spans, ["segment", "slot"], "left")
        .withColumn("spans", F.expr("nvl(spans, array())"))
        .selectExpr(
            "doc_id",
            "n_words",
            f"{_COVERED_WORDS_SQL} AS n_hit",
            "size(spans) > 0 AS contaminated",
            "sort_array(array_distinct(array_compact(spans.item_id))) AS item_ids",
            "spans",
        )
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """Drop contaminated documents, preserving all columns. Rows sharing an ID, even null, are dropped together."""
    with scratch_folder(documents.sparkSession, "postings") as index_dir:
        matches = PositionalIndex.build(documents, index_dir).search(
            benchmark, window_words, slop
        )
    return exclude_documents(documents, matches)
