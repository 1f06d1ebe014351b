"""Test that queries with reference SQL match DuckDB and that every query handles empty input.

These are hundreds of small jobs dominated by planning time, so several run concurrently, each in its own session.
"""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from inspect import signature

import pytest
from pyspark.sql import SparkSession

from plyworks.functions.fen import START_POSITION
from plyworks.operators.skew import SKEW_THRESHOLD_SETTING
from plyworks.queries.catalog import QUERIES
from plyworks.queries.statements import has_sql_file, load_statement
from plyworks.runtime.session import ALWAYS_LARGE_SETTING
from plyworks.runtime.workspace import new_scratch_dir
from tests.compare import assert_matches_sql, assert_same_rows
from tests.odd_tables import SMALL_ROW_LIMIT

QUERIES_WITH_REFERENCE_SQL = [name for name in QUERIES if has_sql_file(name)]
MAX_CONCURRENCY = 5

# Exclude streams, which resume instead of rerunning, and the two queries on the run log, which grows with every run.
BATCH_WRITERS = [
    name
    for name, query in QUERIES.items()
    if "output" in signature(query).parameters
    and not name.startswith(("stream_", "analysis_resume", "analysis_run_records"))
]


def matches_its_statement(session: SparkSession, folder: str, name: str) -> None:
    assert_matches_sql(QUERIES[name](session, folder), folder, load_statement(name))


def matches_its_statement_with_crowded_games(
    session: SparkSession, folder: str, name: str
) -> None:
    session.conf.set(SKEW_THRESHOLD_SETTING, SMALL_ROW_LIMIT)
    session.conf.set(ALWAYS_LARGE_SETTING, "true")
    matches_its_statement(session, folder, name)


def gives_the_same_when_run_again(
    session: SparkSession, folder: str, name: str
) -> None:
    output_dir = new_scratch_dir(session, "twice")
    first_result = QUERIES[name](session, folder, output_dir).toArrow()
    assert_same_rows(QUERIES[name](session, folder, output_dir), first_result)


def finds_nothing(session: SparkSession, folder: str, name: str) -> None:
    """Assert an empty result, except for position_importance, whose random walk always includes the start position."""
    expected = [(START_POSITION, 1.0)] if name == "position_importance" else []
    assert QUERIES[name](session, folder).collect() == expected


CASES = [
    *(
        ("odd", matches_its_statement_with_crowded_games, name)
        for name in QUERIES_WITH_REFERENCE_SQL
    ),
    *(("sample", matches_its_statement, name) for name in QUERIES_WITH_REFERENCE_SQL),
    *(("odd", gives_the_same_when_run_again, name) for name in BATCH_WRITERS),
    *(("empty", finds_nothing, name) for name in QUERIES),
]


@pytest.fixture(scope="module")
def running(spark, request) -> Iterator[dict[tuple, Future]]:
    """Submit the checks selected for this test run in order and yield their futures, keyed by test case."""

    def run_check(check: Callable, folder: str, name: str) -> None:
        check(spark.newSession(), folder, name)

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(MAX_CONCURRENCY) as pool:
        yield {
            (tables, check, name): pool.submit(
                run_check, check, request.getfixturevalue(tables), name
            )
            for tables, check, name in map(dict.values, selected_cases)
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables, check, name", CASES)
def test_query(running, tables, check, name):
    running[tables, check, name].result()
