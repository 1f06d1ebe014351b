"""One shard of a trigram model as an Elias-Fano trie (Pibiri and Venturini, SIGIR 2017).

A trigram consists of a ``left`` word, a ``middle`` word and the ``right`` word they predict. The trie is rooted
at the middle word, because interpolated Kneser-Ney smoothing only relates trigrams that share it::

    middle word -> right word                 a bigram, with its probability
    middle word -> left word                  a context, with its back-off weight
                   left word -> right word    a trigram, with its probability

Probabilities and weights are stored as *costs*: negative log10 values quantised to integer steps.
"""

from typing import NamedTuple

import numpy as np

from plyworks.llm.arrays import (
    distinct,
    run_bounds,
    sizes_to_offsets,
    sort_with_indices,
)
from plyworks.llm.elias_fano import EliasFano, PackedInts
from plyworks.llm.lexicon import WILDCARD, MAX_RANK, Lexicon

STEPS_PER_LOG10 = 64


class Nodes(NamedTuple):
    """A shard's distinct entries as trie nodes. Each two-row array holds sorted (parent, child) pairs."""

    words: np.ndarray
    contexts: np.ndarray
    bigrams: np.ndarray
    entries: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, entries: np.ndarray) -> "Nodes":
        """Build nodes from rows of left, middle, right and count, summing the counts of duplicate entries."""
        words, (left, middle, right) = distinct(entries[:3], MAX_RANK + 1)
        contexts, context_ids = _distinct_pairs(middle, left)
        bigrams, bigram_ids = _distinct_pairs(middle, right)
        pairs, entry_ids = _distinct_pairs(context_ids, bigram_ids)
        return cls(
            words,
            contexts,
            bigrams,
            pairs,
            np.bincount(entry_ids, entries[3]).astype(np.int64),
        )

    def spelled(self) -> np.ndarray:
        """Decode the distinct entries into rows of left, middle, right and count."""
        (middle, left), right = (
            self.contexts[:, self.entries[0]],
            self.bigrams[1, self.entries[1]],
        )
        return np.stack(
            [self.words[left], self.words[middle], self.words[right], self.counts]
        )

    def patterns(self) -> np.ndarray:
        """Return the word, context and bigram nodes, in that order, as rows of left, middle and right."""
        patterns = np.full(
            (3, len(self.words) + self.contexts.shape[1] + self.bigrams.shape[1]),
            WILDCARD,
        )
        words, contexts, bigrams = self.by_level(patterns)
        words[1], contexts[1::-1], bigrams[1:] = (
            self.words,
            self.words[self.contexts],
            self.words[self.bigrams],
        )
        return patterns

    def by_level(self, columns: np.ndarray) -> list[np.ndarray]:
        return np.split(
            columns, np.cumsum([len(self.words), self.contexts.shape[1]]), axis=-1
        )

    def named_words(self) -> tuple[np.ndarray, np.ndarray]:
        """Return two masks: the entries with a non-wildcard left word, and those with a non-wildcard right word."""
        is_word = self.words != WILDCARD
        return (
            is_word[self.contexts[1]][self.entries[0]],
            is_word[self.bigrams[1]][self.entries[1]],
        )

    def tallies(self, lexicon: Lexicon) -> np.ndarray:
        """Return this shard's partial counts of tokens, distinct trigrams and distinct bigrams for ``patterns``."""
        (context, bigram), (has_left, has_right) = self.entries, self.named_words()
        is_trigram = has_left & has_right
        owned_by_shard = ~lexicon.is_split(self.words)[self.bigrams[0]]
        owned_by_shard[bigram[has_right & ~has_left]] = True
        node_counts = np.zeros(
            (3, len(self.words) + self.contexts.shape[1] + self.bigrams.shape[1]),
            np.int64,
        )
        levels = self.by_level(node_counts)
        for level, node in zip(levels, (self.contexts[0, context], context, bigram)):
            level[0] = np.bincount(node, self.counts * is_trigram, level.shape[1])
            level[1] = np.bincount(node[is_trigram], minlength=level.shape[1])
        levels[0][2] = np.bincount(
            self.bigrams[0, owned_by_shard], minlength=len(self.words)
        )
        return node_counts


class Level(NamedTuple):
    """One trie level: the children of all nodes in the level above, each with a cost.

    The children of parent p are those from ``pointers[p]`` up to ``pointers[p + 1]``. Their labels are offset by the
    previous parent's last value, so the whole level is one ascending sequence.
    """

    pointers: EliasFano
    labels: EliasFano
    costs: PackedInts

    @classmethod
    def encode(
        cls,
        n_parents: int,
        parents: np.ndarray,
        labels: np.ndarray,
        probabilities: np.ndarray,
    ) -> "Level":
        gaps = np.diff(labels, prepend=0)
        run_starts = run_bounds(parents)[:-1]
        gaps[run_starts] = labels[run_starts] + 1
        pointers = sizes_to_offsets(np.bincount(parents, minlength=n_parents))
        sequences = map(EliasFano.encode, (pointers, sizes_to_offsets(gaps)))
        return cls(*sequences, PackedInts.encode(quantise_probabilities(probabilities)))

    def find(
        self, parents: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Look up each parent's child by label. Return its node, sibling rank and cost, or (-1, -1, 0) if missing."""
        valid_indices = np.flatnonzero((parents >= 0) & (labels >= 0))
        runs = run_bounds(parents[valid_indices])
        begin, end = self.pointers.at(parents[valid_indices[runs[:-1]]] + [[0], [1]])
        begin, end, base = (
            np.repeat(values, np.diff(runs))
            for values in (begin, end, self.labels.at(begin))
        )
        positions, is_match = self.labels.successor(base + labels[valid_indices] + 1)
        is_match &= positions <= end
        matched = valid_indices[is_match]
        children = positions[is_match] - 1
        nodes = np.full(len(parents), -1)
        ranks = np.full(len(parents), -1)
        costs = np.zeros(len(parents), np.int64)
        nodes[matched], ranks[matched], costs[matched] = (
            children,
            children - begin[is_match],
            self.costs.at(children),
        )
        return nodes, ranks, costs


class Trie(NamedTuple):
    """An encoded shard. Ranked word ids come first and are dense, so they are stored separately from hashed ids.

    Only hashed words need a count here. A trigram's label is the rank of its last word among the successors of its
    middle word, which keeps labels small.
    """

    ranked_words: EliasFano
    hashed_words: EliasFano
    word_counts: PackedInts
    word_backoffs: PackedInts
    contexts: Level
    bigrams: Level
    trigrams: Level

    @classmethod
    def build(
        cls, nodes: Nodes, node_counts: np.ndarray, lexicon: Lexicon, discount: float
    ) -> "Trie":
        """Smooth and encode a shard, given the corpus-wide counts of its nodes."""
        word, context, bigram = nodes.by_level(node_counts)
        counts = lexicon.counts_of(nodes.words, otherwise=word[0])
        word_backoff = _backoff_weight(discount * word[2], word[1])
        context_backoff = _backoff_weight(discount * context[1], context[0])
        middle, right = nodes.bigrams
        bigram_prob = word_backoff[middle] * lexicon.unigram_chance(counts)[right]
        bigram_prob += np.maximum(bigram[1] - discount, 0) / np.maximum(
            word[1, middle], 1
        )
        is_trigram = np.logical_and(*nodes.named_words())
        context_ids, bigram_ids = nodes.entries[:, is_trigram]
        trigram_prob = (nodes.counts[is_trigram] - discount) / context[0, context_ids]
        trigram_prob += context_backoff[context_ids] * bigram_prob[bigram_ids]
        rank = np.arange(len(middle)) - sizes_to_offsets(np.bincount(middle))[middle]
        is_ranked = lexicon.is_ranked(nodes.words)
        return cls(
            EliasFano.encode(nodes.words[is_ranked]),
            EliasFano.encode(nodes.words[~is_ranked]),
            PackedInts.encode(np.where(is_ranked, 0, counts)),
            PackedInts.encode(quantise_probabilities(word_backoff)),
            Level.encode(len(nodes.words), *nodes.contexts, context_backoff),
            Level.encode(len(nodes.words), middle, right, bigram_prob),
            Level.encode(
                len(context_backoff), context_ids, rank[bigram_ids], trigram_prob
            ),
        )

    def arrays(self) -> list[np.ndarray]:
        return [part.data for level in (self[:4], *self[4:]) for part in level]

    @classmethod
    def from_arrays(cls, arrays: list[np.ndarray]) -> "Trie":
        level_arrays = (arrays[start : start + 3] for start in range(4, len(arrays), 3))
        levels = (
            Level(EliasFano(pointers), EliasFano(labels), PackedInts(costs))
            for pointers, labels, costs in level_arrays
        )
        return cls(*map(EliasFano, arrays[:2]), *map(PackedInts, arrays[2:4]), *levels)

    def answer(
        self, entries: np.ndarray, lexicon: Lexicon
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Score rows of left, middle and right. Return each entry's token flag, middle word count and cost.

        A token's cost in a back-off model is a sum of four terms that each depend on one node: the unigram cost and
        back-off of a word, the back-off of a context, and the corrections for a known bigram and a known trigram
        relative to backing off. An entry gets all four, or for a split word the one that its wildcards select. Every
        token of a text is the middle word once, so the entries' costs add up to the text's cost.
        """
        query_words, (left, middle, right) = distinct(entries, MAX_RANK + 1)
        node, is_known = self._find_words(query_words, lexicon)
        counts, backoffs = np.zeros((2, len(query_words)), np.int64)
        counts[is_known], backoffs[is_known] = self.word_counts.at(
            node[is_known]
        ), self.word_backoffs.at(node[is_known])
        node[~is_known | (query_words == WILDCARD)] = -1
        counts = lexicon.counts_of(query_words, otherwise=counts)
        unigram_costs = quantise_probabilities(lexicon.unigram_chance(counts))

        root = node[middle]
        context, _, context_cost = self.contexts.find(root, node[left])
        bigram, rank, bigram_cost = self.bigrams.find(root, node[right])
        trigram, _, trigram_cost = self.trigrams.find(context, rank)

        is_unsplit = ~lexicon.is_split(entries[1])
        no_left = entries[0] == WILDCARD
        no_right = entries[2] == WILDCARD
        is_token = is_unsplit | no_left & no_right
        is_bigram = (is_unsplit | no_left) & (bigram >= 0)
        cost = is_token * (unigram_costs + backoffs)[middle]
        cost += (is_unsplit | no_right) * context_cost
        cost += is_bigram * (bigram_cost - backoffs[middle] - unigram_costs[right])
        cost += (trigram >= 0) * (trigram_cost - context_cost - bigram_cost)
        return is_token, counts[middle], cost

    def _find_words(
        self, words: np.ndarray, lexicon: Lexicon
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's node and whether the shard contains it. ``words`` must be in ascending order."""
        is_ranked = lexicon.is_ranked(words)
        ranked, has_ranked = self.ranked_words.successor(words[is_ranked])
        hashed, has_hashed = self.hashed_words.successor(words[~is_ranked])
        return np.append(ranked, hashed + len(self.ranked_words)), np.append(
            has_ranked, has_hashed
        )


def quantise_probabilities(probabilities: np.ndarray) -> np.ndarray:
    return np.rint(-STEPS_PER_LOG10 * np.log10(probabilities)).astype(np.int64)


def _backoff_weight(discounted_mass: np.ndarray, total: np.ndarray) -> np.ndarray:
    """Return the probability mass reserved for back-off, which is 1 for an unseen context."""
    return np.where(total > 0, discounted_mass / np.maximum(total, 1), 1.0)


def _distinct_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct pairs as two rows, and the index of each input pair among them."""
    bits = int(second.max(initial=0)).bit_length()
    keys, order = sort_with_indices(first.astype(np.int64) << bits | second)
    is_new = np.diff(keys, prepend=-1) != 0
    inverse = np.empty(len(keys), np.int32)
    inverse[order] = np.cumsum(is_new, dtype=np.int32) - 1
    keys = keys[is_new]
    return (
        np.stack(
            [keys >> bits, keys & ((1 << bits) - 1)], dtype=np.int32, casting="unsafe"
        ),
        inverse,
    )
