"""Bounded subset-sum solver that selects document counts by size to match a word budget as closely as possible."""

import numpy as np

from plyworks.llm.arrays import hash_int64

# Words of the budget reserved for dynamic programming. The reserve grows up to the maximum if no exact sum is found.
INITIAL_RESERVE = 2**14
MAX_RESERVE = 2**23


def fit_budget(
    sizes: np.ndarray, counts: np.ndarray, budget: int, seed: int = 0
) -> np.ndarray:
    """Return how many documents to select for each of the distinct ``sizes``, given the available ``counts``.

    The budget, minus a reserve, is allocated in proportion to the counts to preserve the length distribution.
    The reserve is filled by dynamic programming, so the DP table does not grow with the budget. The result is
    optimal for budgets up to ``MAX_RESERVE``; for larger budgets the error is less than one document.
    """
    order = np.argsort(hash_int64(sizes ^ seed))
    order = order[sizes[order] > 0]
    selected = np.zeros(len(sizes), np.int64)
    reserve = INITIAL_RESERVE
    sizes, counts = sizes[order], counts[order]
    while True:
        allocated = _allocate_proportionally(sizes, counts, max(budget - reserve, 0))
        selected[order] = allocated + _closest_subset_sum(
            sizes, counts - allocated, budget - int(allocated @ sizes)
        )
        if selected[order] @ sizes == budget or reserve >= min(budget, MAX_RESERVE):
            return selected
        reserve *= 8


def _allocate_proportionally(
    sizes: np.ndarray, counts: np.ndarray, budget: int
) -> np.ndarray:
    """Select the same fraction of each count, carrying rounding errors forward without exceeding the budget."""
    selected = np.zeros(len(sizes), np.int64)
    total = int(sizes @ counts)
    cumulative_words = 0
    used_words = 0
    for index, (size, count) in enumerate(zip(sizes.tolist(), counts.tolist())):
        cumulative_words += size * count
        quota = cumulative_words * budget // total - used_words
        n_docs = max(
            0, min(count, (quota + size // 2) // size, (budget - used_words) // size)
        )
        selected[index], used_words = n_docs, used_words + n_docs * size
    return selected


def _binary_split_counts(
    sizes: np.ndarray, counts: np.ndarray, limit: int
) -> list[tuple[int, int]]:
    """Split each count into bundles of 1, 2, 4, ... documents that can sum to any number up to that count."""
    bundles = []
    for index, remaining in enumerate(np.minimum(counts, limit // sizes).tolist()):
        n_docs = 1
        while remaining:
            bundles.append((index, min(n_docs, remaining)))
            remaining = remaining - bundles[-1][1]
            n_docs = 2 * n_docs
    return bundles


def _closest_subset_sum(
    sizes: np.ndarray, counts: np.ndarray, budget: int
) -> np.ndarray:
    """Return the counts whose total size is closest to the budget, preferring the smaller total on ties."""
    limit = budget + min(budget, int(sizes.max(initial=0)))
    bundles = _binary_split_counts(sizes, counts, limit)
    reachable = np.zeros(limit + 1, bool)
    backpointers = np.zeros(limit + 1, np.int32)
    reachable[0] = True
    for bundle_index, (index, n_docs) in enumerate(bundles):
        if reachable[budget]:
            break
        n_words = sizes[index] * n_docs
        new_sums = np.flatnonzero(reachable[:-n_words] > reachable[n_words:]) + n_words
        reachable[new_sums], backpointers[new_sums] = True, bundle_index
    sums = np.flatnonzero(reachable)
    selected = np.zeros(len(sizes), np.int64)
    total = sums[np.argmin(np.abs(sums - budget))]
    while total:
        index, n_docs = bundles[backpointers[total]]
        selected[index] += n_docs
        total -= sizes[index] * n_docs
    return selected
