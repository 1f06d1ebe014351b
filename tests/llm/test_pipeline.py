"""Tests for the pipeline from raw documents to shards. The toxic term is synthetic."""

from collections import Counter

import pytest

import corpus_pipeline
from plyworks.runtime.workspace import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_text,
    make_dataframe,
    write_tables,
)


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    clean = [(n, generate_text(n, 100), "abc"[n % 3]) for n in range(60)]
    toxic = [(n, generate_text(n, 99) + " zq", "a") for n in range(100, 120)]
    duplicates = [(200, generate_text(1, 100).upper(), "a")]
    contaminated = [(300, f"{generate_text(300, 80)} {generate_text(999, 12)}", "b")]
    labels = [(doc_id, 1, int(doc_id >= 100)) for doc_id, _, _ in clean + toxic[:15]]
    tables_dir = write_tables(
        tmp_path, labels=labels, benchmark=[(1, generate_text(999, 30))]
    )
    docs_df = input_df = make_dataframe(
        spark, "documents", clean + toxic + duplicates + contaminated
    )
    stage_outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == input_df.columns
        docs_df = materialize(stage(spark, docs_df, tables_dir))
        stage_outputs[name] = sorted(
            (row.doc_id, row.text, row.source) for row in docs_df.collect()
        )
    assert stage_outputs["toxicity"] == clean + duplicates + contaminated
    assert stage_outputs["near_duplicates"] == clean + contaminated
    assert stage_outputs["decontamination"] == clean
    assert Counter(source for _, _, source in stage_outputs["mixing"]) == {
        "a": 10,
        "b": 20,
        "c": 30,
    }
    assert (
        stage_outputs["sharding"] == stage_outputs["mixing"]
        and "shard" in docs_df.columns
    )


def test_handles_null_blank_and_duplicate_rows(spark, tmp_path):
    rows = [*enumerate(EDGE_CASE_TEXTS), (3, EDGE_CASE_TEXTS[3]), (None, "no id")]
    sharded_df = corpus_pipeline.run(
        spark, write_tables(tmp_path, documents=rows, labels=[(None, None, None)])
    )
    assert Counter(row.doc_id for row in sharded_df.collect()) == Counter(
        [0, *range(3, len(EDGE_CASE_TEXTS)), None]
    )


def test_empty_corpus_produces_no_shards(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).collect() == []


def test_cli_writes_shards(spark, tmp_path):
    tables_dir = write_tables(
        tmp_path, documents=[(n, generate_text(n % 3, 20), "a") for n in range(6)]
    )
    corpus_pipeline.main(["--tables", tables_dir, "--output", str(tmp_path / "shards")])
    assert sorted(
        row.doc_id for row in spark.read.parquet(str(tmp_path / "shards")).collect()
    ) == [0, 1, 2]


def test_rejects_existing_output_path_before_reading_input(spark, tmp_path):
    with pytest.raises(FileExistsError):
        corpus_pipeline.run(spark, str(tmp_path / "no-tables"), str(tmp_path))
