"""Counting of terms (words and word stems), and feature selection for separating toxic texts from clean ones."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plyworks.llm.words import chunk_batches, split_unicode_words
from plyworks.runtime.workspace import materialize, scratch_folder

_STEM_LENGTHS = (3, 5, 7)
# A term that also occurs in clean texts can be discriminative when repeated, so texts are counted at each threshold.
_OCCURRENCE_THRESHOLDS = {"once": 1, "twice": 2, "thrice": 3}
# A toxic example counts as explained once it contains this many of the selected terms.
_MIN_EXPLAINING_TERMS = 2
_MAX_PASSES = 3
# Sentinel term for the total number of texts. No word is empty, so it can't collide with a real term.
_ALL_TEXTS_KEY = ""


class Vocabulary(NamedTuple):
    """Selected terms. The first ``free_uses`` occurrences of each term in a text are ignored."""

    terms: pa.Array
    free_uses: np.ndarray

    @classmethod
    def of(cls, free_uses: dict[str, int]) -> "Vocabulary":
        return cls(
            pa.array(list(free_uses), pa.string()),
            np.array(list(free_uses.values()), np.int64),
        )


class TermCounts(NamedTuple):
    """A sparse document-term count matrix, ordered by text and term."""

    vocabulary: pa.Array
    texts: np.ndarray
    terms: np.ndarray
    counts: np.ndarray

    def unit_weights(self, idf: np.ndarray) -> np.ndarray:
        return self._weights(idf) / self.lengths(idf)[self.texts]

    def lengths(self, idf: np.ndarray, n_texts: int = 0) -> np.ndarray:
        """Return the L2 norm of each text's TF-IDF vector."""
        return np.sqrt(np.bincount(self.texts, self._weights(idf) ** 2, n_texts))

    def _weights(self, idf: np.ndarray) -> np.ndarray:
        return (1 + np.log(self.counts)) * idf[self.terms]


def count_terms(texts: pa.Array, vocabulary: Vocabulary | None = None) -> TermCounts:
    """Count the vocabulary's terms in each text, or all terms if none is given. A stem is written as ``stem*``."""
    words = split_unicode_words(texts)
    forms = [words.vocabulary]
    for stem_length in _STEM_LENGTHS:
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(words.vocabulary, 0, stem_length), "*", ""
        )
        forms.append(
            pc.if_else(
                pc.greater_equal(pc.utf8_length(words.vocabulary), stem_length),
                stems,
                None,
            )
        )
    all_forms = pa.concat_arrays(forms)
    known_terms = vocabulary.terms if vocabulary else all_forms.drop_null().unique()
    text_indices, packed_pairs = words.owners(), []
    for word_to_term in np.split(
        pc.index_in(all_forms, known_terms).fill_null(-1).to_numpy(), len(forms)
    ):
        term_ids = word_to_term[words.ids]
        packed_pairs.append(text_indices[term_ids >= 0] << 32 | term_ids[term_ids >= 0])
    unique_pairs, counts = np.unique(np.concatenate(packed_pairs), return_counts=True)
    if vocabulary:
        counts -= vocabulary.free_uses[unique_pairs & 0xFFFFFFFF]
        unique_pairs = unique_pairs[counts > 0]
        counts = counts[counts > 0]
    return TermCounts(
        known_terms, unique_pairs >> 32, unique_pairs & 0xFFFFFFFF, counts
    )


def select_discriminative_terms(
    examples: DataFrame, max_terms: int, min_g_statistic: float, min_ratio: float
) -> Vocabulary:
    """Select up to ``max_terms`` terms associated with toxicity in materialized examples (``text``, ``toxic``).

    The most common kind of abuse masks the signal of rarer kinds, such as abuse in an underrepresented language.
    Each further pass therefore excludes the toxic examples that the selected terms explain and tests the rest.
    """
    selected: dict[str, int] = {}
    with scratch_folder(examples.sparkSession, "terms") as folder:
        clean_freqs = materialize(
            _count_document_frequencies(
                examples.filter("toxic = 0"), Vocabulary.of({})
            ),
            f"{folder}/clean",
        )
        n_clean = _count_texts(clean_freqs)
        for pass_index in range(_MAX_PASSES):
            toxic_freqs = materialize(
                _count_document_frequencies(
                    examples.filter("toxic = 1"), Vocabulary.of(selected)
                ),
                f"{folder}/toxic-{pass_index}",
            )
            class_sizes = _count_texts(toxic_freqs), n_clean
            joined = (
                toxic_freqs.filter(F.col("term") != _ALL_TEXTS_KEY)
                .alias("toxic")
                .join(clean_freqs.alias("clean"), "term", "left")
            )
            scored = joined.select(
                "term",
                *(
                    _g_statistic(name, *class_sizes, min_ratio).alias(name)
                    for name in _OCCURRENCE_THRESHOLDS
                ),
            )
            free_uses = F.coalesce(
                *(
                    F.when(F.col(name) >= min_g_statistic, min_count - 1)
                    for name, min_count in _OCCURRENCE_THRESHOLDS.items()
                )
            )
            ranked = (
                scored.withColumn("free", free_uses)
                .dropna(subset="free")
                .orderBy(F.greatest(*_OCCURRENCE_THRESHOLDS).desc(), "term")
            )
            updates = [
                (row.term, row.free)
                for row in ranked.take(max_terms)
                if row.free < selected.get(row.term, len(_OCCURRENCE_THRESHOLDS))
            ]
            selected.update(updates[: max_terms - len(selected)])
            if not updates:
                break
    return Vocabulary.of(selected)


def _count_document_frequencies(examples: DataFrame, selected: Vocabulary) -> DataFrame:
    """Count the examples containing each ``term`` at least 1, 2 and 3 times, skipping those ``selected`` explains."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches):
            texts = chunk["text"]
            if len(selected.terms):
                n_matched_terms = np.bincount(
                    count_terms(texts, selected).texts, minlength=len(texts)
                )
                texts = texts.filter(n_matched_terms < _MIN_EXPLAINING_TERMS)
            term_counts = count_terms(texts)
            doc_freqs = {
                name: np.bincount(
                    term_counts.terms[term_counts.counts >= min_count],
                    minlength=len(term_counts.vocabulary),
                )
                for name, min_count in _OCCURRENCE_THRESHOLDS.items()
            }
            yield pa.record_batch({"term": term_counts.vocabulary} | doc_freqs)
            yield pa.record_batch(
                {"term": [_ALL_TEXTS_KEY]}
                | dict.fromkeys(_OCCURRENCE_THRESHOLDS, [len(texts)])
            )

    partial_counts = examples.select("text").mapInArrow(
        count_partition,
        ", ".join(
            ["term string", *(f"{name} long" for name in _OCCURRENCE_THRESHOLDS)]
        ),
    )
    return partial_counts.groupBy("term").agg(
        *(F.sum(name).alias(name) for name in _OCCURRENCE_THRESHOLDS)
    )


def _count_texts(doc_freqs: DataFrame) -> int:
    return sum(
        row.once for row in doc_freqs.filter(F.col("term") == _ALL_TEXTS_KEY).collect()
    )


def _g_statistic(
    count_column: str, n_toxic: int, n_clean: int, min_ratio: float
) -> Column:
    """Return a term's G-test statistic, or null unless it is at least ``min_ratio`` times as common in toxic texts."""

    def log_likelihood(toxic: Column, clean: Column) -> Column:
        return sum(
            F.when(count > 0, count * F.log(count / (toxic + clean))).otherwise(0)
            for count in (toxic, clean)
        )

    toxic = F.col(f"toxic.{count_column}")
    clean = F.coalesce(f"clean.{count_column}", F.lit(0))
    statistic = 2 * (
        log_likelihood(toxic, clean)
        + log_likelihood(n_toxic - toxic, n_clean - clean)
        - log_likelihood(F.lit(n_toxic), F.lit(n_clean))
    )
    return F.when(toxic * n_clean >= min_ratio * clean * n_toxic, statistic)
