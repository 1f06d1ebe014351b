"""Tests that compare the positional index with a brute-force scan of every span of every text."""

import random

import pytest

from plyworks.llm.decontamination import drop_contaminated, find_contamination
from plyworks.llm.positional_index import PositionalIndex
from tests.compare import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, make_dataframe


def contains_subsequence(span: list[str], phrase: list[str]) -> bool:
    remaining = iter(span)
    return all(word in remaining for word in phrase)


def find_matched_word_indices(
    words: list[str], item: list[str], window: int, slop: int
) -> set[int]:
    length = min(window, len(item))
    matched_indices = set()
    for phrase in (
        item[offset : offset + length]
        for offset in range(len(item) - length + 1)
        if item
    ):
        for start in range(len(words)):
            for end in range(
                start + length, min(start + length + slop, len(words)) + 1
            ):
                span = words[start:end]
                if (
                    contains_subsequence(span, phrase)
                    and not contains_subsequence(span[1:], phrase)
                    and not contains_subsequence(span[:-1], phrase)
                ):
                    matched_indices.update(range(start, end))
    return matched_indices


@pytest.mark.parametrize("window, slop", [(3, 0), (4, 2), (None, 1)])
def test_search_matches_brute_force_across_segments_and_query_blocks(
    spark, tmp_path, window, slop
):
    rng = random.Random(slop)
    texts = [rng.choices("aaabbcde", k=rng.randrange(30)) for _ in range(40)]
    items = [rng.choices("aabcdef", k=rng.randrange(8)) for _ in range(15)]
    PositionalIndex.build(
        documents(spark, map(" ".join, texts)),
        str(tmp_path / "index"),
        segment_bytes=200,
    )
    benchmark_df = make_dataframe(spark, "benchmark", enumerate(map(", ".join, items)))
    matches_df = PositionalIndex.open(spark, str(tmp_path / "index")).search(
        benchmark_df, window, slop, block_bytes=100
    )
    assert {
        (row.doc_id, row.item_id, pos)
        for row in matches_df.collect()
        for pos in range(row.start, row.end)
    } == {
        (doc_id, item_id, pos)
        for doc_id, words in enumerate(texts)
        for item_id, item in enumerate(items)
        for pos in find_matched_word_indices(words, item, window or 99, slop)
    }


def test_handles_edge_case_rows_and_match_at_end_of_long_text(spark):
    item = generate_text(1, 14)
    null_id_item = generate_text(2, 10)
    contaminated_rows = [
        (50, generate_text(3, 300_000) + " " + item),
        (None, null_id_item),
        (51, item.upper()),
        (51, item.upper()),
    ]
    documents_df = make_dataframe(
        spark,
        "documents",
        [
            *enumerate(EDGE_CASE_TEXTS[:3]),
            (52, " ".join(item.split()[:9])),
            *contaminated_rows,
        ],
    )
    benchmark_df = make_dataframe(
        spark,
        "benchmark",
        [(7, item), (7, item), (None, null_id_item), (8, None), (9, "")],
    )
    expected = [(n, 0, 0, []) for n in range(3)] + [
        (52, 9, 0, []),
        (50, 300_014, 14, [7]),
        (None, 10, 10, []),
    ]
    result_df = find_contamination(documents_df, benchmark_df).select(
        "doc_id", "n_words", "n_hit", "item_ids"
    )
    assert_same_rows(result_df, expected + [(51, 14, 14, [7])] * 2)
    assert_same_rows(
        drop_contaminated(documents_df, benchmark_df),
        documents_df.filter("doc_id IN (0, 1, 2, 52)"),
    )
