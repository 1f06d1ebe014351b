"""Tests for Elias-Fano encoding, and for the sharded trie against a dictionary-based Kneser-Ney reference."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from plyworks.llm import queries
from plyworks.llm.elias_fano import EliasFano, PackedInts
from plyworks.llm.language_model import DISCOUNT, TrigramModel
from plyworks.llm.trigram_trie import STEPS_PER_LOG10
from tests.llm.corpus import documents, generate_text, make_dataframe

NUMBERS = st.integers(0, 40) | st.integers(0, 2**63 - 1)


def trigrams(text: str | None) -> list[tuple]:
    words = ["", "", *(text or "").lower().split(), ""]
    return list(zip(words, words[1:], words[2:]))


class ReferenceModel:
    def __init__(self, texts: list[str | None]) -> None:
        trigram_counts = Counter(
            trigram for text in texts for trigram in trigrams(text)
        )
        self.words = Counter(trigram[2] for trigram in trigram_counts.elements())
        self.counts = trigram_counts + Counter(
            trigram[1:] for trigram in trigram_counts
        )
        self.totals = Counter(ngram[:-1] for ngram in self.counts.elements())
        self.types = Counter(ngram[:-1] for ngram in self.counts)

    def backoff(self, context: tuple) -> float:
        return (
            DISCOUNT * self.types[context] / self.totals[context]
            if self.totals[context]
            else 1
        )

    def chance(self, ngram: tuple) -> float:
        if len(ngram) == 1:
            return (self.words[ngram[0]] + 1) / (
                self.words.total() + len(self.words) + 1
            )
        discounted = (
            (self.counts[ngram] - DISCOUNT) / self.totals[ngram[:-1]]
            if self.counts[ngram]
            else 0
        )
        return discounted + self.backoff(ngram[:-1]) * self.chance(ngram[1:])

    def steps(self, ngram: tuple) -> int:
        """Return the quantized log probability, rounding each stored value independently."""
        if len(ngram) == 1 or self.counts[ngram]:
            return round(STEPS_PER_LOG10 * math.log10(self.chance(ngram)))
        return round(
            STEPS_PER_LOG10 * math.log10(self.backoff(ngram[:-1]))
        ) + self.steps(ngram[1:])


@settings(deadline=None)
@given(st.lists(NUMBERS), st.lists(NUMBERS))
def test_elias_fano_round_trip_and_successors(values, extra_targets):
    values, targets = np.sort(np.array(values, np.int64)), np.array(
        values + extra_targets, np.int64
    )
    sequence = EliasFano(
        np.frombuffer(EliasFano.encode(values).data.tobytes(), np.uint8)
    )
    indices, is_exact = sequence.successor(targets)
    assert sequence.at(np.arange(len(values))).tolist() == values.tolist()
    assert indices.tolist() == np.searchsorted(values, targets).tolist()
    assert is_exact.tolist() == np.isin(targets, values).tolist()


def test_sequences_are_compact_and_support_random_access():
    values = np.sort(np.random.default_rng(0).integers(0, 2**27, 2**17))
    sequence = EliasFano.encode(values)
    indices = np.arange(70_000, 70_900)
    assert 8 * len(sequence.data) / len(values) < 10 + 2.5
    assert (
        sequence.at(indices).tolist()
        == PackedInts.encode(values).at(indices).tolist()
        == values[indices].tolist()
    )


@pytest.mark.parametrize("shards", [1, 23])
def test_scores_match_kneser_ney_regardless_of_shard_count(spark, tmp_path, shards):
    rng = random.Random(3)
    words = (
        ["the"] * 150
        + ["Of"] * 40
        + list("abcde") * 8
        + [f"rare{n}" for n in range(200)]
    )
    texts = [
        None,
        "the " * 300,
        *(" ".join(rng.choices(words, k=rng.randrange(40))) for _ in range(70)),
    ]
    reference = ReferenceModel(texts[:50])
    model_dir = str(tmp_path / "model")
    assert sum(
        reference.chance(("of", "the", word)) for word in [*reference.words, "unseen"]
    ) == pytest.approx(1)

    TrigramModel.train(documents(spark, texts[:50]), model_dir, min_shards=shards)
    scored = (
        TrigramModel.open(spark, model_dir)
        .score(documents(spark, texts))
        .orderBy("doc_id")
        .collect()
    )
    for row, text in zip(scored, texts, strict=True):
        ngrams = trigrams(text)
        assert row.score == sum(map(reference.steps, ngrams)) / STEPS_PER_LOG10
        assert row.score == pytest.approx(
            sum(math.log10(reference.chance(ngram)) for ngram in ngrams),
            abs=0.024 * len(ngrams),
        )
        assert (row.n_tokens, row.n_known) == (
            len(ngrams),
            sum(ngram[2] in reference.words for ngram in ngrams),
        )
    with pytest.raises(FileExistsError):
        TrigramModel.train(documents(spark), model_dir)


def test_duplicate_ids_are_aggregated_and_long_texts_are_not_truncated(spark):
    input_df = make_dataframe(
        spark,
        "documents",
        [
            (1, "a b"),
            (2, "a b"),
            (2, "a b"),
            (None, None),
            (3, generate_text(0, 800_000)),
        ],
    )
    scored = {
        row.doc_id: row
        for row in TrigramModel.train(input_df, min_shards=2).score(input_df).collect()
    }
    assert {doc_id: row.n_tokens for doc_id, row in scored.items()} == {
        1: 3,
        2: 6,
        None: 1,
        3: 800_001,
    }
    assert scored[2].score == 2 * scored[1].score and scored[1].train_tokens == 800_011


def test_model_trained_on_empty_corpus_scores_zero(spark):
    [row] = (
        TrigramModel.train(documents(spark), min_shards=2)
        .score(documents(spark, ["new words"]))
        .collect()
    )
    assert tuple(row) == (0, 3, 0, 0, 0.0, 0.0)


def test_trigrams_outperform_unigram_baseline_on_held_out_text(spark, sample):
    held_out = queries.language_model_scores(spark, sample).where("held_out").toPandas()
    assert held_out.score.sum() > 0.95 * held_out.base_score.sum()
