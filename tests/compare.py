"""Helpers for comparing results as multisets of rows, with a tolerance for floating-point values only."""

import datetime
import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from plyworks.schemas import INPUT_TABLES


def read_table(data_dir: str, name: str) -> pa.Table:
    return pq.read_table(Path(data_dir, f"{name}.parquet"))


def run_sql(data_dir: str, sql: str, **overrides: pa.Table) -> pa.Table:
    """Run ``sql`` in DuckDB against the tables in ``data_dir``, replacing any that are named in ``overrides``."""
    with duckdb.connect() as conn:
        for name in INPUT_TABLES:
            conn.from_arrow(
                overrides[name] if name in overrides else read_table(data_dir, name)
            ).create(name)
        return conn.sql(sql).to_arrow_table()


def normalize_rows(result: DataFrame | pa.Table | Iterable) -> list[tuple]:
    """Return rows as a sorted list of tuples, converting nested values to tuples and timestamps to naive UTC."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))
    return sorted(map(_normalize_value, result), key=_sort_key)


def assert_same_rows(actual, expected) -> None:
    actual = normalize_rows(actual)
    expected = normalize_rows(expected)
    for got, wanted in zip(actual, expected):
        assert got == wanted or _is_close(got, wanted), f"got {got}, expected {wanted}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(result_df: DataFrame, data_dir: str, sql: str) -> None:
    actual = result_df.toArrow()
    expected = run_sql(data_dir, sql)
    assert expected.num_rows, "these tables give the query nothing to find"
    assert actual.column_names == expected.column_names
    for got, wanted in zip(actual.schema, expected.schema):
        assert (
            got.type.id == wanted.type.id
        ), f"{got.name} is {got.type}, expected {wanted.type}"
    assert_same_rows(actual, expected)


def _normalize_value(value):
    if isinstance(value, dict):
        return tuple(map(_normalize_value, value.values()))
    if isinstance(value, list | tuple):
        return tuple(map(_normalize_value, value))
    if isinstance(value, datetime.datetime) and value.tzinfo:
        return value.astimezone(datetime.UTC).replace(tzinfo=None)
    return value


def _sort_key(row: tuple) -> tuple:
    return repr([value for value in row if not isinstance(value, float)]), [
        v for v in row if isinstance(v, float)
    ]


def _is_close(got, wanted) -> bool:
    if isinstance(got, tuple) and isinstance(wanted, tuple):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    if isinstance(got, float) and isinstance(wanted, int | float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-14)
    return got == wanted
