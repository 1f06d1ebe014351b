"""Score document quality with weak supervision: rules vote or abstain, and their accuracies are learned without labels.

No single rule rejects a document. Votes are weighted by how often each rule agrees with the consensus, as
estimated by expectation-maximisation (Dawid and Skene, 1979). All text processing uses Spark SQL functions.
"""

import math
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plyworks.llm.words import WORD_PATTERN, select_id_and_text
from plyworks.runtime.workspace import materialize

BAD, ABSTAIN, GOOD = -1, 0, 1

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

# The most common function words in English, German, French and Spanish.
STOP_WORDS = (
    "a and are as be by for in is it of on that the this to was with "
    "auf das dem den der des die ein eine für ist mit nicht sich und von zu "
    "dans de du en est et la le les par pas pour que qui sur un une "
    "al con del el las lo los no por se una y"
).split()

# There are at most 3 ** _MAX_RULES vote patterns, which bounds the size of the table used to fit the model.
_MAX_RULES = 12
_INITIAL_ACCURACY = 0.7
_ENDS_SENTENCE = r"""(?s)\A.*+(?<=[.!?…。]["')”»]?\s{0,3})"""
_MIN_ERROR_RATE = 0.001
_MAX_ITERATIONS = 200


class Rule(NamedTuple):
    """A labelling rule that votes on ``measure``, a SQL expression over the output of ``compute_text_signals``.

    ``good`` and ``bad`` are SQL comparison suffixes, such as ``>= 0.9``. If neither holds, the rule abstains.
    """

    name: str
    measure: str
    good: str
    bad: str

    def vote(self) -> Column:
        when_clauses = f"WHEN {self.measure} {self.bad} THEN {BAD} WHEN {self.measure} {self.good} THEN {GOOD}"
        return F.expr(
            f"CASE WHEN n_words = 0 THEN {ABSTAIN} {when_clauses} ELSE {ABSTAIN} END"
        )


RULES = (
    Rule("stop_words", "n_stop_words / n_words", good=">= 0.12", bad="< 0.05"),
    Rule("plain_words", "n_odd_runs / n_words", good="<= 0.1", bad="> 0.25"),
    Rule("symbols", "n_symbols / n_words", good="<= 0.02", bad="> 0.1"),
    Rule("capitals", "n_capitals / word_chars", good="<= 0.1", bad="> 0.3"),
    Rule(
        "word_length",
        "word_chars / n_words",
        good="BETWEEN 4 AND 7",
        bad="NOT BETWEEN 3 AND 10",
    ),
    Rule("sentences", "n_ended_lines / n_lines", good=">= 0.9", bad="< 0.3"),
    Rule("repeated_lines", "n_dup_lines / n_lines", good="<= 0.1", bad="> 0.35"),
    Rule("repeated_phrases", "n_repeat_words / n_words", good="<= 0.1", bad="> 0.35"),
)


@dataclass(frozen=True)
class LabelModel:
    """The prior probability that a document is good, and each rule's accuracy on good and on bad documents."""

    prior: float
    accuracies: tuple[tuple[float, float], ...]

    @classmethod
    def fit(
        cls, pattern_counts: Sequence[tuple[Sequence[int], int]], n_rules: int
    ) -> Self:
        """Fit the model to (vote pattern, document count) pairs, starting from an unweighted majority vote."""
        model = cls(0.5, ((_INITIAL_ACCURACY, _INITIAL_ACCURACY),) * n_rules)
        for _ in range(_MAX_ITERATIONS):
            prev_model = model
            model = model._improved(pattern_counts)
            if (
                math.dist(
                    sum(prev_model.accuracies, (prev_model.prior,)),
                    sum(model.accuracies, (model.prior,)),
                )
                < 1e-9
            ):
                break
        return model

    def weights(self) -> list[dict[int, float]]:
        """Return each rule's log-odds contribution per vote, clipped so that no rule counts as worse than chance."""
        return [
            {
                GOOD: max(math.log(sensitivity / (1 - specificity)), 0.0),
                BAD: min(math.log((1 - sensitivity) / specificity), 0.0),
                ABSTAIN: 0.0,
            }
            for sensitivity, specificity in self.accuracies
        ]

    def posterior(self, votes: Column) -> Column:
        """Return the probability that a document is good, given its array of votes."""
        weight_arrays = (
            F.lit([weight[vote] for vote in (BAD, ABSTAIN, GOOD)])
            for weight in self.weights()
        )
        log_odds = sum(
            weights[votes[rule] - BAD] for rule, weights in enumerate(weight_arrays)
        ) + _logit(self.prior)
        return 1 / (1 + F.exp(-log_odds))

    def _improved(self, pattern_counts: Sequence[tuple[Sequence[int], int]]) -> Self:
        """Run one EM iteration: compute expected good and bad counts, then re-estimate the prior and accuracies."""
        weights = self.weights()
        good_doc_votes = Counter()
        bad_doc_votes = Counter()
        n_good = 1
        n_total = 2
        for votes, count in pattern_counts:
            log_odds = _logit(self.prior) + sum(
                weight[vote] for weight, vote in zip(weights, votes)
            )
            expected_good = count / (1 + math.exp(-log_odds))
            n_good = n_good + expected_good
            n_total = n_total + count
            good_doc_votes.update(dict.fromkeys(enumerate(votes), expected_good))
            bad_doc_votes.update(dict.fromkeys(enumerate(votes), count - expected_good))
        accuracies = (
            (
                _smoothed_accuracy(
                    good_doc_votes[rule, GOOD], good_doc_votes[rule, BAD]
                ),
                _smoothed_accuracy(bad_doc_votes[rule, BAD], bad_doc_votes[rule, GOOD]),
            )
            for rule in range(len(weights))
        )
        return type(self)(n_good / n_total, tuple(accuracies))


def score_quality(
    documents: DataFrame, rules: Sequence[Rule] = RULES, min_quality: float = 0.5
) -> DataFrame:
    """Return each row's ``compute_text_signals`` columns, plus ``base_failed``, ``votes``, ``quality`` and ``kept``.

    ``quality`` is the posterior probability that the document is good, under a model fitted to the votes on all
    documents. A document is kept if that is at least ``min_quality``, unless it fails the base check by having fewer
    than 50 words or more than half of them in repeated phrases. For null or blank text, every rule abstains and the
    base check fails. Duplicate rows are preserved, and other columns are ignored.
    """
    if not 0 < len(rules) <= _MAX_RULES:
        raise ValueError(f"expected 1 to {_MAX_RULES} rules, got {len(rules)}")
    votes_df = materialize(compute_text_signals(documents)).withColumn(
        "votes", F.array(*(rule.vote() for rule in rules))
    )
    model = LabelModel.fit(
        sorted(votes_df.groupBy("votes").count().collect()), len(rules)
    )
    base_failed = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEATED_PERCENT} * n_words"
    return (
        votes_df.withColumn("base_failed", F.expr(base_failed))
        .withColumn("quality", model.posterior(F.col("votes")))
        .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= min_quality))
        .withColumn(
            "votes",
            F.struct(
                *(
                    F.col("votes")[index].alias(rule.name)
                    for index, rule in enumerate(rules)
                )
            ),
        )
    )


def compute_text_signals(documents: DataFrame) -> DataFrame:
    """Return ``doc_id`` and counts over the full text, all 0 for null text. Words are split on ASCII whitespace.

    - ``n_words``; ``word_chars``: code points in words; ``n_symbols``: characters from ``#*$%&|<>``.
    - ``n_lines``: lines containing a word; ``n_dup_lines``: duplicates of an earlier line.
    - ``n_ended_lines``: lines ending in terminal punctuation.
    - ``n_repeat_words``: words covered by a trigram that occurs more than once in the text.
    - ``n_stop_words``; ``n_odd_runs``: runs of digits and symbols, or of two or more ``!?``; ``n_capitals``.
    """
    text, words, lines, marks = map(F.col, ("text", "words", "lines", "marks"))
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": F.regexp_count(marks, F.lit(r"[#*$%&|<>]")),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_covered_words(F.col("repeats")),
        "n_lines": F.size(lines),
        "n_ended_lines": F.size(
            F.filter(lines, lambda line: line.rlike(_ENDS_SENTENCE))
        ),
        "n_stop_words": F.size(F.filter(words, lambda word: word.isin(STOP_WORDS))),
        "n_odd_runs": F.regexp_count(marks, F.lit(r"[0-9#*$%&|<>=_~^{}\\]+|[!?]{2,}")),
        "n_capitals": F.regexp_count(marks, F.lit(r"\p{Lu}")),
    }
    return (
        select_id_and_text(documents)
        .withColumn("words", F.array_remove(F.split(text, r"\s+"), ""))
        .withColumn(
            "lines",
            F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)),
        )
        .withColumn("marks", F.regexp_replace(text, "[a-z ,.]+", " "))
        .withColumn("hashed", _hash_trigrams(words))
        .withColumn("suspects", _find_candidate_repeats(words, F.col("hashed")))
        .withColumn("repeats", _find_repeated_starts(F.col("suspects")))
        .select(
            "doc_id",
            *(count.cast("long").alias(name) for name, count in counts.items()),
        )
    )


def _smoothed_accuracy(n_correct: float, n_incorrect: float) -> float:
    """Return the fraction of correct votes, smoothed with one pseudo-count and clipped away from 0 and 1."""
    return min(
        max(
            (n_correct + _INITIAL_ACCURACY) / (n_correct + n_incorrect + 1),
            _MIN_ERROR_RATE,
        ),
        1 - _MIN_ERROR_RATE,
    )


def _logit(probability: float) -> float:
    return math.log(probability / (1 - probability))


def _trigram_at(words: Column, start: Column) -> list[Column]:
    return [words[start], words[start + 1], words[start + 2]]


def _hash_trigrams(words: Column) -> Column:
    """Pack each trigram's 32-bit hash and start offset into a long, then sort. Longs sort much faster than strings."""
    first_words = F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0)))
    keys = F.transform(
        first_words,
        lambda _, start: F.shiftleft(F.xxhash64(*_trigram_at(words, start)), 32)
        + start,
    )
    return F.sort_array(keys)


def _find_candidate_repeats(words: Column, sorted_keys: Column) -> Column:
    """Return the text and ``start`` of trigrams whose hash occurs more than once, sorted so duplicates are adjacent."""

    def has_duplicate_hash(key: Column, index: Column) -> Column:
        matches_prev, matches_next = (
            F.shiftright(key.bitwiseXOR(F.get(sorted_keys, index + step)), 32) == 0
            for step in (-1, 1)
        )
        return matches_prev | matches_next

    def decode_trigram(key: Column) -> Column:
        start = key.bitwiseAND(2**31 - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", *_trigram_at(words, start)).alias("words"),
            start.alias("start"),
        )

    return F.sort_array(
        F.transform(F.filter(sorted_keys, has_duplicate_hash), decode_trigram)
    )


def _find_repeated_starts(trigrams: Column) -> Column:
    def is_repeated(trigram: Column, index: Column) -> Column:
        matches_prev, matches_next = (
            F.get(trigrams, index + step)["words"] == trigram["words"]
            for step in (-1, 1)
        )
        return matches_prev | matches_next

    return F.sort_array(F.filter(trigrams, is_repeated)["start"])


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by the trigrams at the given ascending start offsets."""
    new_word_counts = F.transform(
        starts, lambda start, index: F.least(F.lit(3), start - F.get(starts, index - 1))
    )
    return F.aggregate(new_word_counts, F.lit(0), lambda acc, count: acc + count)
