"""Longest common subsequence (LCS) of two lists of lines, in linear memory (Hirschberg, CACM 1975)."""

from collections.abc import Iterator, Sequence

import numpy as np


def find_shared_lines(lines: Sequence[str], other_lines: Sequence[str]) -> set[int]:
    """Return the indices in ``lines`` of a longest common subsequence with ``other_lines``."""
    codes = {
        line: code for code, line in enumerate(set(lines).intersection(other_lines))
    }
    positions = [index for index, line in enumerate(lines) if line in codes]
    left = [codes[lines[index]] for index in positions]
    right = [codes[line] for line in other_lines if line in codes]
    if left == right:
        return set(positions)
    return {positions[index] for index in _align(np.array(left), np.array(right), 0)}


def _align(left: np.ndarray, right: np.ndarray, offset: int) -> Iterator[int]:
    if np.array_equal(left, right) or (len(left) == 1 and left[0] in right):
        yield from range(offset, offset + len(left))
    elif len(left) > 1 and len(right):
        mid = len(left) // 2
        split = np.argmax(
            _lcs_lengths(left[:mid], right)
            + _lcs_lengths(left[mid:][::-1], right[::-1])[::-1]
        )
        yield from _align(left[:mid], right[:split], offset)
        yield from _align(left[mid:], right[split:], offset + mid)


def _lcs_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the LCS length between ``left`` and each prefix of ``right``."""
    row = np.zeros(len(right) + 1, np.int32)
    for code in left:
        row[1:] = np.maximum.accumulate(np.where(right == code, row[:-1] + 1, row[1:]))
    return row
