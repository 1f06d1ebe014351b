"""Tests for weakly supervised document quality scoring. The low-quality texts are synthetic."""

from collections import Counter

import numpy as np
import pytest

from plyworks.llm import queries
from plyworks.llm.quality import (
    ABSTAIN,
    BAD,
    LabelModel,
    score_quality,
    compute_text_signals,
)
from tests.compare import read_table, normalize_rows
from tests.llm.corpus import documents, generate_text, make_dataframe


def sentences(seed: int) -> str:
    return " ".join(
        f"{generate_text(100 * seed + n, 2)} of the {generate_text(-100 * seed - n - 1, 3)}."
        for n in range(12)
    )


def test_accuracies_are_recovered_without_labels():
    rng = np.random.default_rng(1)
    accuracies = np.array(
        [(0.95, 0.9), (0.9, 0.6), (0.7, 0.85), (0.6, 0.6), (0.8, 0.8)]
    )
    is_good = rng.random((100_000, 1)) < 0.7
    is_correct = rng.random((100_000, 5)) < np.where(is_good, *accuracies.T)
    votes = np.where(is_correct == is_good, 1, -1) * (rng.random((100_000, 5)) < 0.8)
    model = LabelModel.fit(list(Counter(map(tuple, votes.tolist())).items()), 5)
    assert model.prior == pytest.approx(0.7, abs=0.02) and np.allclose(
        model.accuracies, accuracies, atol=0.02
    )


def test_tolerates_one_failed_rule_but_rejects_low_quality_text(spark):
    low_quality = [" | ".join(generate_text(seed, 60).split()) for seed in range(8)]
    texts = [sentences(0).rstrip("."), *low_quality, *map(sentences, range(1, 30))]
    unpunctuated, *others = (
        score_quality(documents(spark, texts)).orderBy("doc_id").collect()
    )
    assert unpunctuated.votes.sentences == BAD and unpunctuated.kept
    assert [(row.base_failed, row.kept) for row in others] == [(False, False)] * 8 + [
        (False, True)
    ] * 29


def test_rejects_only_blank_rows_in_clean_corpus(spark):
    rows = [(1, sentences(1))] * 2 + [(None, sentences(2)), (3, None), (4, " \n")]
    scored = (
        score_quality(make_dataframe(spark, "documents", rows))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.kept for row in scored] == [True, True, True, False, False]
    assert set(scored[-1].votes) == {ABSTAIN}


def test_long_text_signals_are_computed_in_jvm_without_truncation(spark, capsys):
    distinct_words = " ".join(f"w{n}" for n in range(200_000))
    signals_df = compute_text_signals(
        documents(spark, [f"{distinct_words} w0 w1 w2 w3", "ha\n" * 100_000])
    )
    assert normalize_rows(
        signals_df.select("n_words", "n_dup_lines", "n_repeat_words")
    ) == [
        (100_000, 99_999, 100_000),
        (200_004, 0, 8),
    ]
    signals_df.explain()
    plan = capsys.readouterr().out
    assert (
        "Python" not in plan
        and "Exchange" not in plan
        and plan.count("array_remove(split(") == 1
    )


def test_predictions_match_sample_labels(spark, sample):
    predictions = (
        queries.document_quality(spark, sample)
        .where("NOT base_failed")
        .select("doc_id", "kept")
        .toArrow()
    )
    labelled = predictions.join(
        read_table(sample, "labels"), "doc_id", join_type="inner"
    ).to_pandas()
    assert (labelled.kept == (labelled.quality == 1)).mean() >= 0.99
