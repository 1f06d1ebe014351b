"""Small NumPy idioms that several operators use inside their tasks."""

from collections.abc import Iterator

import numpy as np
import pandas as pd


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where each of several consecutive runs starts, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The integers of all the ranges ``[start, start + size)``, one range after another."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def run_bounds(keys: np.ndarray) -> np.ndarray:
    """Where each run of equal keys starts, followed by where the last one ends."""
    changes = np.flatnonzero(keys[1:] != keys[:-1]) + 1
    return (
        np.concatenate([[0], changes, [len(keys)]])
        if len(keys)
        else np.zeros(1, np.int64)
    )


def sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Non-negative keys in stable order, and where each came from.

    If a key and its index fit into one integer, sorting those is several times faster than sorting indices.
    """
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 63:
        order = np.argsort(keys, kind="stable")
        return keys[order], order
    packed = keys << index_bits
    packed |= np.arange(len(keys))
    packed.sort()
    return packed >> index_bits, packed & ((1 << index_bits) - 1)


def distinct(values: np.ndarray, dense_below: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct non-negative values in order, and the place of each value among them.

    Those below a bound are found with a table of that size, so only the others have to be sorted.
    """
    clipped = np.minimum(values, dense_below)
    occurs = np.zeros(dense_below + 1, bool)
    occurs[clipped] = True
    small = np.flatnonzero(occurs[:-1])
    is_large = clipped == dense_below
    place_of = np.empty(dense_below + 1, np.int32)
    place_of[small] = np.arange(len(small))
    places = place_of.take(clipped)
    large, large_places = np.unique(values[is_large], return_inverse=True)
    places[is_large] = len(small) + large_places
    return np.concatenate([small, large]), places


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut items into consecutive slices whose sizes add up to at most a limit. A larger item stands alone."""
    totals, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1, int(np.searchsorted(totals, totals[start] + limit, "right")) - 1
        )
        yield slice(start, stop)
        start = stop


def hash_int64(values: np.ndarray) -> np.ndarray:
    """A one-to-one hash of 64-bit integers."""
    return pd.util.hash_array(values).view(np.int64)
