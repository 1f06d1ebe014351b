"""Map a language model's words to integer IDs and assign its n-grams to shards."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from plyworks.llm.arrays import sizes_to_offsets, hash_int64
from plyworks.llm.words import WHITESPACE_TABLE, split_words

# Word ID that matches any word in an n-gram entry.
WILDCARD = 0

# Maximum number of ranked words. Bounds the size of the lexicon that every task loads.
MAX_RANK = 2**20

_HASHED_ID_FLAG = 1 << 62


class Tokens(NamedTuple):
    """The tokens of a batch of texts, dictionary-encoded as ``hashes[ids]``. Each text ends with an empty token."""

    hashes: np.ndarray
    ids: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Tokens":
        words = split_words(texts, WHITESPACE_TABLE)
        vocab_bytes = [
            *words.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False),
            b"",
        ]
        hashes = (
            np.fromiter(map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64) >> 2
        ).view(np.int64) | _HASHED_ID_FLAG
        return cls(
            hashes,
            np.insert(words.ids, words.bounds[1:], len(hashes) - 1),
            np.diff(words.bounds) + 1,
        )


class Lexicon(NamedTuple):
    """The vocabulary and global model statistics needed by every task.

    Words are identified by a 62-bit hash. To save space, the most frequent words, whose ``hashes`` are stored in
    sorted order, use their 1-based ``ranks`` instead. ``counts`` is indexed by rank. ``totals`` holds the number of
    training tokens, distinct tokens and shards. Ranks and shard assignments do not affect probabilities.
    """

    totals: np.ndarray
    hashes: np.ndarray
    ranks: np.ndarray
    counts: np.ndarray
    parts: np.ndarray

    @classmethod
    def of(
        cls,
        hashes: np.ndarray,
        counts: np.ndarray,
        n_tokens: int,
        n_words: int,
        n_shards: int,
    ) -> "Lexicon":
        """Build a lexicon from word hashes and counts.

        To limit skew, a word whose count exceeds the average tokens per shard is *split* into parts of at most
        that size.
        """
        count_order = np.lexsort((hashes, -counts))
        hashes = hashes[count_order]
        counts = counts[count_order]
        hash_order = np.argsort(hashes)
        n_parts = np.ceil(counts / max(n_tokens / n_shards, 1)).astype(np.int64)
        totals = np.array([n_tokens, n_words, n_shards])
        return cls(
            totals,
            np.append(hashes[hash_order], 2**63 - 1),
            hash_order + 1,
            np.append(0, counts),
            n_parts[n_parts > 1],
        )

    @property
    def n_tokens(self) -> int:
        return int(self.totals[0])

    @property
    def n_shards(self) -> int:
        return int(self.totals[2])

    def unigram_chance(self, counts: np.ndarray) -> np.ndarray:
        """Return add-one smoothed unigram probabilities, treating all out-of-vocabulary words as one extra word."""
        return (counts + 1) / (self.totals[0] + self.totals[1] + 1)

    def is_split(self, word_ids: np.ndarray) -> np.ndarray:
        return (word_ids != WILDCARD) & (word_ids <= len(self.parts))

    def is_ranked(self, word_ids: np.ndarray) -> np.ndarray:
        return word_ids < len(self.counts)

    def counts_of(self, word_ids: np.ndarray, otherwise: np.ndarray) -> np.ndarray:
        return np.where(
            self.is_ranked(word_ids),
            self.counts[np.minimum(word_ids, len(self.counts) - 1)],
            otherwise,
        )

    def entries(self, tokens: Tokens) -> np.ndarray:
        """Return n-gram entries as four rows (before, middle, after, text index) with one column per token.

        Each text is left-padded with two empty tokens. A split middle word produces three extra wildcard entries,
        because its own node, its contexts and its bigrams may each be in a different shard from the trigram.
        """
        word_ids = tokens.hashes.copy()
        indices = np.searchsorted(self.hashes, tokens.hashes)
        has_rank = self.hashes[indices] == word_ids
        word_ids[has_rank] = self.ranks[indices[has_rank]]
        after = word_ids[tokens.ids]
        middle = np.roll(after, 1)
        before = np.where(middle == word_ids[-1], middle, np.roll(after, 2))
        trigrams = np.stack(
            [
                before,
                middle,
                after,
                np.repeat(np.arange(len(tokens.lengths)), tokens.lengths),
            ]
        )
        split_trigrams = trigrams[:, self.is_split(middle)]
        keep_masks = np.array([[0, 1, 0, 1], [1, 1, 0, 1], [0, 1, 1, 1]], bool)
        return np.concatenate(
            [
                trigrams,
                *(
                    np.where(mask[:, None], split_trigrams, WILDCARD)
                    for mask in keep_masks
                ),
            ],
            axis=1,
        )

    def shards_of(self, entries: np.ndarray) -> np.ndarray:
        """Return the shard of each entry, based on its middle word.

        Words and the parts of split words are assigned round-robin. A hash of the other two words selects the part.
        """
        part_offsets = sizes_to_offsets(self.parts)
        split_indices = np.flatnonzero(self.is_split(entries[1]))
        shard_keys = entries[1] % self.n_shards + part_offsets[-1] - len(self.parts) - 1
        before, middle, after = entries[:3, split_indices]
        shard_keys[split_indices] = (
            part_offsets[middle - 1]
            + hash_int64(hash_int64(before) ^ after) % self.parts[middle - 1]
        )
        return shard_keys % self.n_shards
