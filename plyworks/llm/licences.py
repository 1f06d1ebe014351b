"""Detect licences in documents using the Dice coefficient between sets of word bigrams.

A licence is a small part of a document, so each template is compared with the best-matching passage. Two sets can
only reach a coefficient t if each is at least t / (2 - t) times the size of the other. This size filter prunes
nearly all templates before any passage is scored, and limits how far a passage is extended.
"""

from collections import OrderedDict
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from plyworks.llm.arrays import run_bounds
from plyworks.llm.licence_templates import EQUIVALENT_WORDS, TEMPLATES, Template
from plyworks.llm.words import (
    TokenizedTexts,
    select_id_and_text,
    chunk_batches,
    split_unicode_words,
)

MIN_DICE = 0.9

_MATCH_TYPE = pa.struct(
    {
        "licence": pa.string(),
        "dice": pa.float64(),
        "start": pa.int64(),
        "end": pa.int64(),
    }
)
_SCAN_SCHEMA = pa.schema({"doc_id": pa.int64(), "matches": pa.list_(_MATCH_TYPE)})


class _Match(NamedTuple):
    licence: str
    dice: float
    start: int
    end: int


def scan_licences(
    documents: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_dice: float = MIN_DICE,
) -> DataFrame:
    """Return ``doc_id``, the best ``licence`` and its ``dice`` (null if none), and all ``matches`` for each row.

    Matching ignores case, punctuation, line breaks and spelling variants. Each template is matched to its
    highest-scoring passage in the full text (the earliest on a tie), given as word offsets [``start``, ``end``).
    Overlapping matches are resolved by highest score, then longest passage, then licence name, and each licence is
    listed once. Null or empty texts have no matches, duplicate rows produce duplicate results, and other columns
    are ignored. No shuffle is required.
    """
    if not 0 < min_dice <= 1:
        raise ValueError(f"min_dice must be above 0 and at most 1, got {min_dice}")

    def scan_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = _Matcher(templates, min_dice)
        for chunk in chunk_batches(batches):
            yield pa.record_batch(
                [chunk["doc_id"], matcher.matches(chunk["text"])], _SCAN_SCHEMA
            )

    matches_df = select_id_and_text(documents).mapInArrow(
        scan_partition, from_arrow_schema(_SCAN_SCHEMA)
    )
    return matches_df.selectExpr(
        "doc_id",
        "get(matches, 0).licence AS licence",
        "get(matches, 0).dice AS dice",
        "matches",
    )


class _Matcher:
    def __init__(self, templates: Sequence[Template], min_dice: float) -> None:
        self.licences = [template.licence for template in templates]
        self.min_dice = min_dice
        words = split_unicode_words(
            pa.array([template.text for template in templates], pa.string())
        )
        self.vocabulary = _normalize_spelling(words.vocabulary).unique()
        bigrams = self._bigrams(words)
        self.sets = [
            set(bigrams[start:end][:-1].tolist())
            for start, end in zip(words.bounds, words.bounds[1:])
        ]
        self.known = np.array(sorted(set().union(*self.sets)), np.int64)
        self.members = np.array(
            [
                [bigram in bigram_set for bigram_set in self.sets]
                for bigram in self.known.tolist()
            ],
            bool,
        )
        self.least_sizes = np.array(
            [
                len(bigram_set) * min_dice / (2 - min_dice) - 1e-9
                for bigram_set in self.sets
            ]
        )

    def _bigrams(self, words: TokenizedTexts) -> np.ndarray:
        """Encode each pair of adjacent words as one integer. Template words have the same IDs in every text."""
        encoded = pa.concat_arrays(
            [self.vocabulary, _normalize_spelling(words.vocabulary)]
        ).dictionary_encode()
        ids = encoded.indices.to_numpy()[len(self.vocabulary) :].astype(np.int64)[
            words.ids
        ]
        return ids << 32 | np.roll(ids, -1)

    def matches(self, texts: pa.Array) -> list[list[_Match]]:
        words = split_unicode_words(texts)
        bigrams = self._bigrams(words)
        matches_by_text: list[list[_Match]] = [[] for _ in range(len(texts))]
        for text_index, template_index in self._candidates(words, bigrams):
            text_bigrams = bigrams[
                words.bounds[text_index] : words.bounds[text_index + 1] - 1
            ].tolist()
            dice, start, end = find_best_passage(
                text_bigrams, self.sets[template_index], self.min_dice
            )
            if dice >= self.min_dice:
                matches_by_text[text_index].append(
                    _Match(self.licences[template_index], dice, start, end + 1)
                )
        return list(map(_drop_overlapping_matches, matches_by_text))

    def _candidates(
        self, words: TokenizedTexts, bigrams: np.ndarray
    ) -> Iterable[tuple[int, int]]:
        """Return the (text, template) index pairs that share enough bigrams to pass the size filter."""
        bigram_indices = (
            pc.index_in(bigrams, pa.array(self.known)).fill_null(-1).to_numpy()
        )
        pairs = np.unique(
            words.owners()[bigram_indices >= 0] << 32
            | bigram_indices[bigram_indices >= 0]
        )
        if not len(pairs):
            return ()
        text_offsets = run_bounds(pairs >> 32)[:-1]
        overlap_counts = np.add.reduceat(
            self.members[pairs & 0xFFFFFFFF], text_offsets, dtype=np.int32
        )
        row_indices, template_indices = np.nonzero(overlap_counts >= self.least_sizes)
        return zip(pairs[text_offsets[row_indices]] >> 32, template_indices)


def find_best_passage(
    bigrams: Sequence[int], template_bigrams: set[int], min_dice: float
) -> tuple[float, int, int]:
    """Return ``(dice, start, end)`` for the slice of ``bigrams`` most similar to the template.

    The result is only guaranteed to be optimal if it reaches ``min_dice``. The scan runs backwards and tracks the
    next occurrence of each distinct bigram in ``next_positions``, so duplicates add no work when extending a slice.
    """
    max_unmatched = 2 * len(template_bigrams) * (1 - min_dice) / min_dice + 1e-9
    best, next_positions = (0.0, 0, 0), OrderedDict()
    for start in reversed(range(len(bigrams))):
        next_positions[bigrams[start]] = start
        next_positions.move_to_end(bigrams[start], last=False)
        if bigrams[start] in template_bigrams:
            n_matched = 0
            for n_distinct, (bigram, position) in enumerate(next_positions.items(), 1):
                if bigram in template_bigrams:
                    n_matched += 1
                    best = max(
                        best,
                        (
                            2 * n_matched / (n_distinct + len(template_bigrams)),
                            -start,
                            -position - 1,
                        ),
                    )
                elif n_distinct - n_matched > max_unmatched:
                    break
    return best[0], -best[1], -best[2]


def _normalize_spelling(vocabulary: pa.Array) -> pa.Array:
    indices = pc.index_in(vocabulary, pa.array(list(EQUIVALENT_WORDS)))
    return pc.coalesce(
        pa.array(list(EQUIVALENT_WORDS.values())).take(indices), vocabulary
    )


def _drop_overlapping_matches(matches: list[_Match]) -> list[_Match]:
    selected: list[_Match] = []
    for match in sorted(
        matches, key=lambda match: (-match.dice, match.start - match.end, match.licence)
    ):
        if all(
            match.end <= other.start or other.end <= match.start for other in selected
        ):
            selected.append(match)
    return [
        match
        for rank, match in enumerate(selected)
        if all(match.licence != other.licence for other in selected[:rank])
    ]
