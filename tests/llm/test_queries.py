"""Test the built-in queries against DuckDB for columns expressible in SQL, and on empty tables."""

import pytest
from pyspark.sql import functions as F

from plyworks.llm import queries
from plyworks.llm.__main__ import main
from tests.compare import read_table
from tests.llm.corpus import assert_matches_reference_sql

QUERIES_WITH_REFERENCE_SQL = {
    "benchmark_overlap": queries.benchmark_overlap,
    "source_targets": queries.source_mix,
    "base_quality_counts": queries.document_quality,
    "unigram_scores": queries.language_model_scores,
}


@pytest.fixture(params=["odd_corpus", "sample"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("name", QUERIES_WITH_REFERENCE_SQL)
def test_exact_columns_match_reference_sql(spark, folder, name):
    assert_matches_reference_sql(
        QUERIES_WITH_REFERENCE_SQL[name](spark, folder).toArrow(), folder, name
    )


def test_url_rules_match_reference_sql(spark, folder):
    rule_matches_df = queries.url_verdicts(spark, folder).withColumn(
        "verdict", F.expr("if(rule IS NULL, NULL, verdict)")
    )
    assert_matches_reference_sql(rule_matches_df.toArrow(), folder, "url_rule_matches")


def test_cli_writes_query_result(spark, odd_corpus, tmp_path):
    main(
        [
            "document_licences",
            "--tables",
            odd_corpus,
            "--result",
            str(tmp_path / "result"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "result")).count() == len(
        read_table(odd_corpus, "documents")
    )


@pytest.mark.parametrize("query", queries.QUERIES.values())
def test_empty_tables_produce_no_rows(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []
