"""Compressed integer sequences that support vectorized access and search without full decoding."""

from typing import NamedTuple

import numpy as np

from plyworks.llm.arrays import distinct, concat_ranges, sizes_to_offsets

# Each value must fit in a single 8-byte load starting at the byte that holds its first bit.
_MAX_WIDTH = 57
_BLOCK_BYTES = 64


class PackedInts(NamedTuple):
    """Bit-packed non-negative integers of fixed width. The first byte stores the bit width."""

    data: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray, width: int | None = None) -> "PackedInts":
        width = int(values.max(initial=0)).bit_length() if width is None else width
        value_bytes = values.astype("<i8").view(np.uint8).reshape(-1, 8)
        bits = np.unpackbits(value_bytes, axis=1, count=width, bitorder="little")
        return cls(
            np.concatenate(
                [
                    np.uint8([width]),
                    np.packbits(bits, bitorder="little"),
                    np.zeros(8, np.uint8),
                ]
            )
        )

    @property
    def width(self) -> int:
        return int(self.data[0])

    def at(self, indices: np.ndarray) -> np.ndarray:
        words = np.ndarray(len(self.data) - 8, "<i8", self.data, offset=1, strides=1)
        bit_offsets = indices * self.width
        return words[bit_offsets >> 3] >> (bit_offsets & 7) & ((1 << self.width) - 1)


class EliasFano:
    """Encodes n sorted integers below u in about 2 + log2(u / n) bits each (Elias, JACM 1974; Vigna, WSDM 2013).

    The low bits are bit-packed. The high bits are unary-coded: a 0 starts the next bucket and a 1 represents a
    value in it. ``data`` contains, in order: the number of 512-bit blocks of high bits, the cumulative count of
    ones before each block and after the last, the blocks themselves, and the low bits.
    """

    def __init__(self, data: np.ndarray) -> None:
        n_blocks = int(data[:8].view("<i8")[0])
        _, ones, self._high, low = np.split(
            data, np.cumsum([8, 8 * (n_blocks + 1), _BLOCK_BYTES * n_blocks])
        )
        self.data = data
        self._ones = ones.view("<i8")
        self._low = PackedInts(low)

    @classmethod
    def encode(cls, values: np.ndarray) -> "EliasFano":
        max_value = int(values.max(initial=0))
        width = min(
            max((max_value // max(len(values), 1)).bit_length() - 1, 0), _MAX_WIDTH
        )
        n_blocks = (len(values) + (max_value >> width) + 2) // (8 * _BLOCK_BYTES) + 1
        bits = np.zeros(8 * _BLOCK_BYTES * n_blocks, bool)
        bits[(values >> width) + np.arange(1, len(values) + 1)] = True
        high = np.packbits(bits)
        ones = sizes_to_offsets(
            np.bitwise_count(high).reshape(n_blocks, -1).sum(axis=1)
        )
        header = np.append(n_blocks, ones).astype("<i8").view(np.uint8)
        return cls(
            np.concatenate([header, high, PackedInts.encode(values, width).data])
        )

    def __len__(self) -> int:
        return int(self._ones[-1])

    def at(self, indices: np.ndarray) -> np.ndarray:
        return (
            self._select(indices, 1) - indices - 1
        ) << self._low.width | self._low.at(indices)

    def successor(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first value >= each target, and whether it is an exact match.

        A target's high bits identify its bucket, delimited by two zeros. Only those buckets' low bits are searched.
        """
        n_buckets = 8 * len(self._high) - len(self) - 1
        width = self._low.width
        buckets, inverse = distinct(
            np.minimum(targets >> width, n_buckets - 1), n_buckets
        )
        boundaries = np.stack([buckets, buckets + 1])
        starts, ends = self._select(boundaries, 0) - boundaries
        sizes = ends - starts
        candidates = np.repeat(buckets << width, sizes) | self._low.at(
            concat_ranges(starts, sizes)
        )
        pos = np.searchsorted(candidates, targets)
        return (starts - sizes_to_offsets(sizes)[:-1]).take(inverse) + pos, np.append(
            candidates, -1
        )[pos] == targets

    def _select(self, ranks: np.ndarray, bit: int) -> np.ndarray:
        """Return the positions of the ones or zeros with the given ranks, reading only the blocks they span."""
        if not ranks.size:
            return ranks
        block_ranks = (
            self._ones
            if bit
            else 8 * _BLOCK_BYTES * np.arange(len(self._ones)) - self._ones
        )
        first, last = (
            np.searchsorted(block_ranks, [ranks.min(), ranks.max()], "right") - 1
        )
        bits = np.unpackbits(
            self._high[first * _BLOCK_BYTES : (last + 1) * _BLOCK_BYTES]
        )
        return (
            np.flatnonzero(bits == bit)[ranks - block_ranks[first]]
            + 8 * _BLOCK_BYTES * first
        )
