"""Tests for text containing invalid UTF-8, as found in web crawls. The corruption is synthetic."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from plyworks.llm import queries
from plyworks.llm.words import split_unicode_words
from tests.compare import read_table
from tests.llm.corpus import generate_text, write_tables

# An invalid byte, a lone surrogate and a truncated multi-byte sequence.
INVALID_UTF8 = b"\xff\xed\xa0\x80\xc3"
N_ROWS = 60


def inject_invalid_utf8(texts: list[str]) -> pa.Array:
    """Return the texts as an Arrow string array with every tilde replaced by ``INVALID_UTF8``."""
    return pa.array([text.encode().replace(b"~", INVALID_UTF8) for text in texts]).view(
        pa.string()
    )


@pytest.fixture(scope="module")
def folder(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Path to a corrupted corpus split evenly among documents that are toxic, licensed or quote the benchmark."""
    root = tmp_path_factory.mktemp("damaged")
    benchmark_text = f"caf~ {generate_text(-1, 9)}"
    suffixes = ["~zq~", "~All rights reserved~", benchmark_text]
    data_dir = write_tables(
        root,
        documents=[
            (n, f"{generate_text(n + 2, 60)} {suffixes[n % 3]}", "web")
            for n in range(N_ROWS)
        ],
        labels=[(n, 1, int(n % 3 == 0)) for n in range(N_ROWS)],
        benchmark=[(1, benchmark_text)],
        pages=[
            (n, f"http://a~.org/{n}~", f"<article><p>{generate_text(n, 9)}~</article>")
            for n in range(N_ROWS)
        ],
    )
    for name, column in [
        ("documents", "text"),
        ("benchmark", "text"),
        ("pages", "url"),
        ("pages", "html"),
    ]:
        table = read_table(data_dir, name)
        corrupted = table.set_column(
            table.column_names.index(column),
            column,
            inject_invalid_utf8(table[column].to_pylist()),
        )
        pq.write_table(corrupted, root / f"{name}.parquet")
    return data_dir


def test_invalid_utf8_splits_words_without_affecting_other_texts():
    words = split_unicode_words(inject_invalid_utf8(["skipped", "One~Two", "Été"])[1:])
    assert words.vocabulary.take(words.ids).to_pylist() == [
        "one",
        "two",
        "été",
    ] and list(words.bounds) == [0, 2, 3]


@pytest.mark.parametrize("query", queries.QUERIES.values())
def test_query_preserves_row_count(spark, folder, query):
    assert query(spark, folder).toArrow().num_rows == N_ROWS


def test_detects_matches_adjacent_to_invalid_utf8(spark, folder):
    licensed_df = queries.document_licences(spark, folder).filter("licence IS NOT NULL")
    filtered_df = corpus_pipeline.run(spark, folder)
    for df in (licensed_df, filtered_df):
        assert sorted(row.doc_id for row in df.select("doc_id").collect()) == list(
            range(1, N_ROWS, 3)
        )
