"""Tests for nearest-neighbour toxicity classification. The toxic terms are synthetic."""

import math

import numpy as np
import pytest

from plyworks.llm import queries
from plyworks.llm.block_max import BlockMaxIndex
from plyworks.llm.toxicity import fit_toxicity
from tests.compare import read_table
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, make_dataframe

# Two-letter words produce no stems, so each maps to exactly one term.
INSULTS = ["zq", "xq", "zq xq", "zq zq xq"]
TEXTS = [
    generate_text(n, 30) + (f" {INSULTS[n // 4 % 4]}" if n % 4 == 0 else "")
    for n in range(200)
]


@pytest.fixture(scope="module")
def model(spark):
    labels = [(n, 1, int(n % 4 == 0)) for n in range(160)] + [
        (0, 1, 0),
        (None, 1, 1),
        (161, 1, None),
    ]
    return fit_toxicity(
        documents(spark, TEXTS), make_dataframe(spark, "labels", labels)
    )


@pytest.mark.parametrize("levels", [1, 1000])
def test_block_max_search_matches_brute_force_including_ties(levels):
    rng = np.random.default_rng(levels)
    vectors = (rng.random((2000, 30)) < 0.08) * rng.integers(1, levels + 1, (2000, 30))
    vectors = vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    index = BlockMaxIndex.build(*np.nonzero(vectors), vectors[vectors > 0], 30)
    for query in vectors[vectors.any(axis=1)][:150]:
        terms = np.flatnonzero(query)
        cosines = sum(vectors[:, term] * query[term] for term in terms)
        expected = np.argsort(-cosines, kind="stable")[:10]
        neighbours, similarities = index.nearest(terms, query[terms], 10)
        assert neighbours.tolist() == expected.tolist() and np.allclose(
            similarities, cosines[expected]
        )


def test_block_max_search_prunes_low_scoring_blocks(monkeypatch):
    index = BlockMaxIndex.build(
        np.arange(6400), np.zeros(6400, int), np.linspace(0.1, 1, 6400), 1
    )
    scored_blocks = []
    original_score = BlockMaxIndex._score
    monkeypatch.setattr(
        BlockMaxIndex,
        "_score",
        lambda *args: scored_blocks.extend(args[1]) or original_score(*args),
    )
    assert index.nearest(np.array([0]), np.array([1.0]), 3)[0].tolist() == [
        6399,
        6398,
        6397,
    ]
    assert len(scored_blocks) <= 4


def test_evidence_lists_nearest_neighbours_by_tf_idf_cosine(spark, model):
    [row] = model.score(documents(spark, ["ZQ, zq... zq and xq!"])).collect()
    idf = [
        1 + math.log(201 / (1 + sum(term in text.split() for text in TEXTS)))
        for term in ("zq", "xq")
    ]
    query, example = (np.array([1 + math.log(count), 1]) * idf for count in (3, 2))
    assert (
        TEXTS[row.evidence[0].doc_id].endswith("zq zq xq")
        and row.evidence[0].doc_id < 160
    )
    assert row.evidence[0].cosine == pytest.approx(
        query @ example / np.linalg.norm(query) / np.linalg.norm(example)
    )
    assert len(row.evidence) == 15 and row.predicted == 1 and row.score > 0.9


def test_edge_case_texts_are_non_toxic_and_long_texts_are_not_truncated(spark, model):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (50, generate_text(1, 800_000) + " zq"),
        (None, "xq"),
        (51, "fine"),
        (51, "fine"),
    ]
    input_df = make_dataframe(spark, "documents", rows)
    scored = model.score(input_df).collect()
    assert [row.predicted for row in scored] == [0] * len(EDGE_CASE_TEXTS) + [
        1,
        1,
        0,
        0,
    ]
    assert all(0 < row.score < 1 for row in scored)
    assert (
        model.drop_toxic(input_df).collect() == input_df.where("doc_id != 50").collect()
    )


def test_benign_words_from_toxic_near_duplicates_are_not_flagged(spark):
    texts = [
        *TEXTS,
        *(
            f"lighthouse {generate_text(-1, 400)} zq {generate_text(n, 1)}"
            for n in range(60)
        ),
    ]
    labels_df = make_dataframe(
        spark, "labels", [(n, 1, int(n % 4 == 0 or n >= 200)) for n in range(260)]
    )
    scored_df = fit_toxicity(documents(spark, texts), labels_df).score(
        documents(spark, ["a lighthouse", "zq"])
    )
    assert [row.predicted for row in scored_df.collect()] == [0, 1]


def test_learns_rare_toxic_terms_alongside_common_ones(spark):
    suffixes = ["zq xq"] * 100 + ["vq wq"] * 5 + [""] * 200
    labels_df = make_dataframe(
        spark,
        "labels",
        [(n, 1, int(bool(suffix))) for n, suffix in enumerate(suffixes)],
    )
    model = fit_toxicity(
        documents(
            spark,
            [f"{generate_text(n, 30)} {suffix}" for n, suffix in enumerate(suffixes)],
        ),
        labels_df,
    )
    assert [
        row.predicted
        for row in model.score(
            documents(spark, ["wq vq", generate_text(-1, 30)])
        ).collect()
    ] == [1, 0]


def test_term_frequency_distinguishes_toxic_from_benign_usage(spark):
    suffixes = ["zq zq zq zq"] * 60 + ["zq"] * 40 + [""] * 100
    labels_df = make_dataframe(
        spark, "labels", [(n, 1, int(n < 60)) for n in range(len(suffixes))]
    )
    model = fit_toxicity(
        documents(
            spark,
            [f"{generate_text(n, 30)} {suffix}" for n, suffix in enumerate(suffixes)],
        ),
        labels_df,
    )
    assert [
        row.predicted
        for row in model.score(documents(spark, ["zq " * 5, "one zq"])).collect()
    ] == [1, 0]


def test_unmatched_labels_do_not_count_towards_max_examples(spark):
    labels_df = make_dataframe(
        spark, "labels", [(n, 1, int(n % 4 == 0)) for n in range(100 * len(TEXTS))]
    )
    model = fit_toxicity(documents(spark, TEXTS), labels_df, max_examples=len(TEXTS))
    assert [
        row.predicted
        for row in model.score(
            documents(spark, ["zq", generate_text(-1, 30)])
        ).collect()
    ] == [1, 0]


def test_model_without_labels_scores_all_documents_as_non_toxic(spark):
    input_df = documents(spark, ["zq", None])
    scores = [
        row.score
        for row in fit_toxicity(input_df, make_dataframe(spark, "labels"))
        .score(input_df)
        .collect()
    ]
    assert scores == pytest.approx([1 / 3, 1 / 3])


def test_held_out_scores_are_accurate_and_calibrated(spark, large_sample):
    scored = queries.toxicity_scores(spark, large_sample).where("held_out").toArrow()
    labelled = scored.join(
        read_table(large_sample, "labels"), "doc_id", join_type="inner"
    ).to_pandas()
    true_positives = (labelled.toxic & labelled.predicted).sum()
    assert (
        true_positives >= 0.85 * labelled.toxic.sum()
        and true_positives >= 0.9 * labelled.predicted.sum()
    )
    assert labelled.score.mean() == pytest.approx(labelled.toxic.mean(), abs=0.02)
