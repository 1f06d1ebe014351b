"""Helpers for building small test corpora and checking results against DuckDB. All texts are synthetic."""

import random
import zlib
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from plyworks.llm.statements import load_statement
from tests.compare import assert_same_rows, read_table

TABLES = {
    "documents": pa.schema(
        {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
    ),
    "labels": pa.schema(
        {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
    ),
    "benchmark": pa.schema({"item_id": pa.int64(), "text": pa.string()}),
    "pages": pa.schema(
        {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
    ),
}

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row match key spread salt score evidence document size draw copies count fingerprint component_id words lines "
    "host path verdict bad place entry turn a.b"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "One",
    "one TWO",
    "İSTANBUL ß É é\u00a0x \U0001f600",
    "a\x0bb\x0cc\rd\x00e",
]
EDGE_CASE_TEXTS += ["x" * 70_000]

_VOCABULARY = [
    a + b + c
    for a in "bdfgkl"
    for b in ("ana", "ero", "ilu", "omi", "use")
    for c in "mnprstvwz"
]


def generate_text(seed: int, num_words: int) -> str:
    return " ".join(random.Random(seed).choices(_VOCABULARY, k=num_words))


def make_arrow_table(name: str, rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table with the named table's schema, filling omitted trailing columns with null."""
    return pa.Table.from_pylist(
        [dict(zip(TABLES[name].names, row)) for row in rows], TABLES[name]
    )


def make_dataframe(
    spark: SparkSession, name: str, rows: Iterable[tuple] = ()
) -> DataFrame:
    """Build the named table in two partitions, with extra columns that collide with the operators' internal ones."""
    table = make_arrow_table(name, rows)
    for column_name in CONFLICTING_COLUMNS:
        table = table.append_column(
            column_name, pa.array(["extra"] * len(table), pa.string())
        )
    return spark.createDataFrame(table).coalesce(2)


def documents(spark: SparkSession, texts: Iterable[str | None] = ()) -> DataFrame:
    return make_dataframe(spark, "documents", enumerate(texts))


def write_tables(data_dir: Path, **rows_by_table: Iterable[tuple]) -> str:
    for name in TABLES:
        pq.write_table(
            make_arrow_table(name, rows_by_table.get(name, ())),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def assert_matches_reference_sql(
    result: pa.Table, data_dir: str, query_name: str
) -> None:
    """Assert that ``result`` matches the reference query in DuckDB, comparing only the columns the query returns."""
    with duckdb.connect() as conn:
        conn.create_function(
            "crc32", lambda text: zlib.crc32(text.encode()), ["VARCHAR"], "BIGINT"
        )
        for table_name in TABLES:
            conn.from_arrow(read_table(data_dir, table_name)).create(table_name)
        expected = conn.sql(load_statement(query_name)).to_arrow_table()
    assert expected.num_rows
    assert result.select(expected.column_names).schema.types == expected.schema.types
    assert_same_rows(result.select(expected.column_names), expected)
