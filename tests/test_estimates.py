"""Tests that sketch-based estimates stay within their error bounds of the exact values."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from plyworks.queries import estimates
from plyworks.queries.statements import prepend_ctes
from tests.compare import normalize_rows, run_sql


@pytest.fixture(scope="module", params=["odd", "large_sample"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def positions(folder) -> list[tuple[str, int, str]]:
    sql = "SELECT corpus_id, ply, normalized_fen FROM placed_plies WHERE fen_before IS NOT NULL"
    return list(zip(*run_sql(folder, prepend_ctes(sql)).to_pydict().values()))


def test_distinct_positions(spark, folder, positions):
    exact = defaultdict(Counter)
    for corpus_id, _, position in positions:
        exact[corpus_id][position] += 1
        exact[None][position] += 1
    result = normalize_rows(estimates.approx_distinct_positions(spark, folder))
    assert {corpus_id: row_count for corpus_id, row_count, _ in result} == {
        name: counts.total() for name, counts in exact.items()
    }
    assert all(
        estimate == pytest.approx(len(exact[corpus_id]), rel=0.05, abs=2)
        for corpus_id, _, estimate in result
    )


def test_corpus_overlap(spark, folder, positions):
    books = defaultdict(set)
    for corpus_id, ply, position in positions:
        if ply <= 12:
            books[corpus_id].add(position)
    exact = {
        (a, b): len(books[a] & books[b]) / len(books[a] | books[b])
        for a, b in combinations(sorted(books), 2)
    }
    result = normalize_rows(estimates.approx_corpus_overlap(spark, folder))
    assert len(result) == len(exact)
    assert {(a, b): overlap for a, b, overlap in result} == pytest.approx(
        exact, abs=0.05
    )


def test_top_positions(spark, folder, positions):
    exact = Counter(position for _, _, position in positions)
    total = len(positions)
    result = normalize_rows(estimates.approx_top_positions(spark, folder))
    assert {position for position, _, _ in result} >= {
        position for position, n in exact.items() if n >= 0.001 * total
    }
    for position, estimate, total_rows in result:
        assert total_rows == total
        assert exact[position] >= 0.0005 * total >= abs(estimate - exact[position])


def test_think_time_quantiles(spark, folder):
    sql = """SELECT time_control, if(ply <= 12, 'book', 'later'), list(think_ms ORDER BY think_ms)
             FROM move_quality JOIN game_plies USING (corpus_id, game_id, ply)
             WHERE think_ms IS NOT NULL GROUP BY ALL"""
    exact = {
        (speed, stage): times
        for speed, stage, times in normalize_rows(run_sql(folder, prepend_ctes(sql)))
    }
    result = normalize_rows(estimates.approx_think_time_quantiles(spark, folder))
    assert {row[:2]: row[2] for row in result} == {
        group: len(times) for group, times in exact.items()
    }
    for speed, stage, move_count, *quantiles in result:
        for prob, value in zip((0.5, 0.9, 0.99), quantiles):
            low_rank = bisect_left(exact[speed, stage], value)
            high_rank = bisect_right(exact[speed, stage], value)
            assert (
                low_rank < high_rank
                and low_rank <= (prob + 0.01) * move_count
                and high_rank >= (prob - 0.01) * move_count
            )
