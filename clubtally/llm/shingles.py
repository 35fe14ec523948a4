"""Word shingle sets and MinHash signatures for a batch of texts."""

from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from clubtally.llm.words import (
    TokenizedTexts,
    as_lists,
    combine_hashes,
    sizes_to_offsets,
    concat_ranges,
)

DIGIT_BITS = 16
DIGITS_PER_LABEL = 64 // DIGIT_BITS


@dataclass(frozen=True)
class ShingleSets:
    """Sorted sets of 64-bit shingle hashes. Text `i` maps to `hashes[offsets[i]:offsets[i + 1]]`."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> Self:
        """Shingle ASCII-lowercased texts. A non-empty text under `width` words yields one shingle."""
        words = TokenizedTexts.of(pc.ascii_lower(texts))
        sizes = np.maximum(words.counts - width + 1, words.counts > 0)
        starts = concat_ranges(words.offsets[:-1], sizes)
        n_words = np.repeat(words.counts, sizes)
        word_hashes = words.hashes()
        hashes = word_hashes[starts]
        for step in range(1, width):
            next_hashes = word_hashes.take(starts + step, mode="clip")
            hashes = combine_hashes(hashes, next_hashes * (step < n_words))

        offsets = sizes_to_offsets(sizes)
        for start, end in pairwise(offsets.tolist()):
            hashes[start:end].sort()
        is_first = np.ones(len(hashes), bool)
        is_first[1:] = hashes[1:] != hashes[:-1]
        is_first[offsets[:-1][sizes > 0]] = True
        return cls(hashes[is_first], sizes_to_offsets(is_first)[offsets])

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def as_lists(self) -> pa.ListArray:
        return as_lists(self.offsets, self.hashes.view(np.int64))

    def digests(self) -> list[bytes]:
        """Return a 128-bit digest of each set."""
        bounds = pairwise(self.offsets.tolist())
        return [
            xxhash.xxh3_128_digest(self.hashes[start:end].tobytes())
            for start, end in bounds
        ]

    def labels(self, n_labels: int) -> pa.ListArray:
        """Return each set's signature: one digit per MinHash value, packed into bigints."""
        non_empty = np.flatnonzero(self.sizes)
        starts = self.offsets[non_empty]
        odd_hashes = (self.hashes >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
        permuted = np.empty_like(odd_hashes)
        digits = np.zeros((len(self.sizes), n_labels * DIGITS_PER_LABEL), np.uint16)
        for digit_index in range(digits.shape[1]):
            multiplier = np.uint32(xxhash.xxh32_intdigest(b"", digit_index) | 1)
            min_hashes = np.minimum.reduceat(
                np.multiply(odd_hashes, multiplier, out=permuted), starts
            )
            digits[non_empty, digit_index] = min_hashes * multiplier >> np.uint32(
                32 - DIGIT_BITS
            )
        return as_lists(
            np.arange(len(digits) + 1) * n_labels, digits.view(np.int64).ravel()
        )
