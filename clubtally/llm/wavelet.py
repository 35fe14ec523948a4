"""A wavelet matrix (Claude, Navarro and Ordóñez, 2015) with vectorized queries.

A wavelet matrix is a pointerless wavelet tree. Level `i` stores the `i`-th most significant bit of
every value, after a stable sort by each preceding bit. The bit planes replace the original
sequence: they use the same space, but support access, rank and select in one step per level.
"""

from collections.abc import Sequence
from functools import cached_property
from typing import Self

import numpy as np

LOW_BITS = (np.uint64(1) << np.arange(64, dtype=np.uint64)) - np.uint64(1)


class BitPlane:
    """A bit vector with rank and select, packed into little-endian 64-bit words."""

    def __init__(self, packed: bytes, length: int):
        self.words = np.frombuffer(packed, "<u8")
        self.length = length

    @classmethod
    def of(cls, bits: np.ndarray) -> Self:
        packed = np.packbits(bits, bitorder="little").tobytes()
        return cls(packed.ljust(8 * (len(bits) // 64 + 1), b"\0"), len(bits))

    @cached_property
    def _ones_before_word(self) -> np.ndarray:
        counts = np.bitwise_count(self.words)
        return np.cumsum(counts, dtype=np.int64) - counts

    @cached_property
    def n_zeros(self) -> int:
        return self.length - int(np.bitwise_count(self.words).sum())

    def bits(self) -> np.ndarray:
        packed = self.words.view(np.uint8)
        return np.unpackbits(packed, count=self.length, bitorder="little").view(bool)

    def at(self, positions: np.ndarray) -> np.ndarray:
        return (
            self.words.view(np.uint8)[positions >> 3] >> (positions & 7) & 1
        ).astype(bool)

    def rank(self, ends: np.ndarray) -> np.ndarray:
        """Count the set bits before each position in `ends`."""
        word_idx = ends >> 6
        rank_in_word = np.bitwise_count(
            self.words.take(word_idx) & LOW_BITS.take(ends & 63)
        )
        return self._ones_before_word.take(word_idx) + rank_in_word

    def select(self, bit: bool, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the k-th occurrence of `bit` for each zero-based k in `ranks`."""
        prefix_counts = self._ones_before_word
        if not bit:
            prefix_counts = 64 * np.arange(len(prefix_counts)) - prefix_counts
        word_idx = np.searchsorted(prefix_counts, ranks, "right") - 1
        matching_bits = self.words[word_idx] if bit else ~self.words[word_idx]
        rank_in_word = ranks - prefix_counts[word_idx]
        bit_offsets = np.zeros(len(ranks), np.int64)
        for step in (32, 16, 8, 4, 2, 1):
            bit_offsets += step * (
                np.bitwise_count(matching_bits & LOW_BITS[bit_offsets + step])
                <= rank_in_word
            )
        return 64 * word_idx + bit_offsets

    def descend(self, positions: np.ndarray, bits: np.ndarray) -> np.ndarray:
        """Map `positions` to the next level, following the zero or one branch given by `bits`."""
        ones = self.rank(positions)
        zeros = positions - ones
        return zeros + bits * (self.n_zeros + ones - zeros)


class WaveletMatrix:
    """A sequence of non-negative integers, stored as one bit plane per binary digit."""

    def __init__(self, planes: Sequence[BitPlane]):
        self.planes = planes
        self._levels = [
            (plane, 1 << (len(planes) - 1 - level))
            for level, plane in enumerate(planes)
        ]

    @classmethod
    def of(cls, values: np.ndarray) -> Self:
        max_value = int(values.max(initial=1))
        values = values.astype(np.min_scalar_type(max_value))
        planes = []
        for shift in reversed(range(max_value.bit_length())):
            bits = values & (1 << shift) != 0
            planes.append(BitPlane.of(bits))
            values = np.concatenate([values.compress(~bits), values.compress(bits)])
        return cls(planes)

    @classmethod
    def from_bytes(cls, planes: Sequence[bytes], length: int) -> Self:
        return cls([BitPlane(packed, length) for packed in planes])

    def to_bytes(self) -> list[bytes]:
        return [plane.words.tobytes() for plane in self.planes]

    def __len__(self) -> int:
        return self.planes[0].length

    def values(self) -> np.ndarray:
        """Decode the full sequence by inverting the sorts, starting from the last level."""
        values = np.zeros(len(self), np.min_scalar_type((1 << len(self.planes)) - 1))
        for plane, bit_mask in reversed(self._levels):
            bits = plane.bits()
            parent_values = np.empty_like(values)
            parent_values[np.flatnonzero(~bits)] = values[: plane.n_zeros]
            parent_values[np.flatnonzero(bits)] = values[plane.n_zeros :] | bit_mask
            values = parent_values
        return values

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the values at `positions`."""
        values = np.zeros(len(positions), np.int64)
        for plane, bit_mask in self._levels:
            bits = plane.at(positions)
            values += bits * bit_mask
            positions = plane.descend(positions, bits)
        return values

    def sorted_places(self, values: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Map `positions` through all levels, following the bits of `values`.

        Equal values end up contiguous, so the difference between the results for two positions
        is the number of occurrences of the value between them.
        """
        for plane, bit_mask in self._levels:
            positions = plane.descend(positions, values & bit_mask != 0)
        return positions

    def count(self, values: np.ndarray) -> np.ndarray:
        """Count the occurrences of each of `values`."""
        start, end = self.sorted_places(values, np.array([[0], [len(self)]]))
        return np.where(values >> len(self.planes) == 0, end - start, 0)

    def occurrences(self, value: int) -> np.ndarray:
        """Return the positions of `value` in ascending order."""
        query = np.array([value])
        positions = self.sorted_places(query, np.array([0])) + np.arange(
            self.count(query)[0]
        )
        for plane, bit_mask in reversed(self._levels):
            bit = bool(value & bit_mask)
            positions = plane.select(bit, positions - bit * plane.n_zeros)
        return positions

    def minimum(self, bounds: np.ndarray) -> np.ndarray:
        """Return the minimum value in each non-empty, half-open range `[bounds[0], bounds[1])`."""
        min_values = np.zeros(bounds.shape[1], np.int64)
        for plane, bit_mask in self._levels:
            ones = plane.rank(bounds)
            zeros = bounds - ones
            only_ones = zeros[0] == zeros[1]
            min_values += only_ones * bit_mask
            bounds = np.where(only_ones, plane.n_zeros + ones, zeros)
        return min_values
