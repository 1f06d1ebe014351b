"""Exact nearest neighbours by cosine similarity over a block-max inverted index (Ding and Suel, SIGIR 2011)."""

from typing import NamedTuple

import numpy as np

from plyworks.llm.arrays import concat_ranges, run_bounds

BLOCK_EXAMPLES = 64


class BlockMaxIndex(NamedTuple):
    """Inverted index of unit vectors, with postings sorted by term and then by example.

    Examples are split into blocks. A *run* holds one term's postings within one block, plus their maximum weight.
    """

    examples: np.ndarray
    weights: np.ndarray
    run_starts: np.ndarray
    run_blocks: np.ndarray
    run_maxima: np.ndarray
    term_starts: np.ndarray

    @classmethod
    def build(
        cls, examples: np.ndarray, terms: np.ndarray, weights: np.ndarray, n_terms: int
    ) -> "BlockMaxIndex":
        order = np.lexsort((examples, terms))
        examples = examples[order]
        terms = terms[order].astype(np.int64)
        weights = weights[order]
        blocks = examples // BLOCK_EXAMPLES
        run_starts = run_bounds(terms << 32 | blocks)
        starts = run_starts[:-1]
        term_starts = np.searchsorted(terms[starts], np.arange(n_terms + 1))
        return cls(
            examples,
            weights,
            run_starts,
            blocks[starts],
            np.maximum.reduceat(weights, starts),
            term_starts,
        )

    def nearest(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return up to ``k`` nearest neighbours of a unit vector and their cosine similarities, nearest first.

        Only examples that share a term with the query are considered. Blocks are scored in descending order of
        their upper bound until no remaining block can change the top k. Ties go to the lower example index.
        """
        run_counts = self.term_starts[terms + 1] - self.term_starts[terms]
        runs = concat_ranges(self.term_starts[terms], run_counts)
        query_weights = np.repeat(weights, run_counts)
        blocks = self.run_blocks[runs]
        upper_bounds = np.bincount(blocks, query_weights * self.run_maxima[runs])
        pending = np.argsort(-upper_bounds, kind="stable")[
            : np.count_nonzero(upper_bounds)
        ]
        top_ids = np.empty(0, np.int64)
        scores = np.empty(0)
        batch_size = 4
        while len(pending):
            in_batch = np.zeros(len(upper_bounds), bool)
            in_batch[pending[:batch_size]] = True
            batch_ids, batch_scores = self._score(
                runs[in_batch[blocks]], query_weights[in_batch[blocks]]
            )
            top_ids = np.concatenate([top_ids, batch_ids])
            scores = np.concatenate([scores, batch_scores])
            top_k = np.lexsort((top_ids, -scores))[:k]
            top_ids = top_ids[top_k]
            scores = scores[top_k]
            pending = pending[batch_size:]
            batch_size = 4 * batch_size
            if len(top_ids) == k:
                wins_tie = (upper_bounds[pending] == scores[-1]) & (
                    pending * BLOCK_EXAMPLES < top_ids[-1]
                )
                pending = pending[(upper_bounds[pending] > scores[-1]) | wins_tie]
        return top_ids, scores

    def _score(
        self, runs: np.ndarray, query_weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        sizes = self.run_starts[runs + 1] - self.run_starts[runs]
        postings = concat_ranges(self.run_starts[runs], sizes)
        example_ids, inverse = np.unique(self.examples[postings], return_inverse=True)
        return example_ids, np.bincount(
            inverse, np.repeat(query_weights, sizes) * self.weights[postings]
        )
