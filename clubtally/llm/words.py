"""Tokenized text batches stored as flat arrays for vectorized processing."""

from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# 2**64 divided by the golden ratio, the standard odd multiplier for hash mixing.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded tokens: text `i` is `vocabulary[codes[offsets[i]:offsets[i + 1]]]`."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        """Tokenize texts on ASCII whitespace."""
        return cls.of_lists(pc.ascii_split_whitespace(texts))

    @classmethod
    def of_lists(cls, token_lists: pa.ListArray) -> Self:
        """Build a batch from lists of tokens, dropping empty and whitespace-only tokens."""
        encoded = token_lists.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy().astype(np.int64)
        offsets = sizes_to_offsets(
            pc.list_value_length(token_lists).fill_null(0).to_numpy()
        )
        is_blank = (
            pc.binary_length(pc.ascii_ltrim_whitespace(encoded.dictionary)).to_numpy()
            == 0
        )
        if is_blank.any():
            blank_indices = np.flatnonzero(is_blank[codes])
            codes = np.delete(codes, blank_indices)
            offsets = offsets - np.searchsorted(blank_indices, offsets)
        return cls(encoded.dictionary, codes, offsets)

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of tokens in each text."""
        return np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each token belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def take(self, text_indices: np.ndarray) -> Self:
        """Return a batch containing the texts at the given indices."""
        token_indices = concat_ranges(
            self.offsets[text_indices], self.counts[text_indices]
        )
        return type(self)(
            self.vocabulary,
            self.codes[token_indices],
            sizes_to_offsets(self.counts[text_indices]),
        )

    def hashes(self, vocabulary: pa.Array | None = None) -> np.ndarray:
        """Return a 64-bit hash per token, optionally using an aligned replacement `vocabulary`."""
        vocabulary = self.vocabulary if vocabulary is None else vocabulary
        encoded = vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64)[
            self.codes
        ]

    def codes_within_texts(self) -> np.ndarray:
        """Return a code per token that identifies its (text, token) pair."""
        return factorize(self.owners * len(self.vocabulary) + self.codes)

    def is_first_in_text(self) -> np.ndarray:
        """Return a mask marking the first occurrence of each token within its text."""
        return np.diff(np.maximum.accumulate(self.codes_within_texts()), prepend=-1) > 0

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every window of `width` tokens that fits within one text."""
        return concat_ranges(self.offsets[:-1], np.maximum(self.counts - width + 1, 0))

    def total(self, token_values: np.ndarray) -> np.ndarray:
        """Sum per-token values within each text."""
        return np.diff(sizes_to_offsets(token_values)[self.offsets])

    def total_by_spelling(self, vocabulary_values: pa.Array) -> np.ndarray:
        """Look up each token in `vocabulary_values` and sum the results within each text."""
        return self.total(vocabulary_values.to_numpy(zero_copy_only=False)[self.codes])


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the window of `width` values starting at each index, truncated at the array's end."""
    combined = hashes.copy()
    for shift in range(1, min(width, len(hashes))):
        combined[:-shift] = combine_hashes(combined[:-shift], hashes[shift:])
    return combined


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two hash arrays element-wise. The result depends on argument order."""
    return (first ^ (first >> np.uint64(29))) * GOLDEN_RATIO_64 + second


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments, followed by the final end offset."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `sizes`."""
    offsets = sizes_to_offsets(sizes)
    indices = np.repeat(starts - offsets[:-1], sizes)
    indices += np.arange(offsets[-1])
    return indices


def factorize(values: np.ndarray) -> np.ndarray:
    """Encode values as zero-based integer codes in order of first occurrence."""
    return pa.array(values).dictionary_encode().indices.to_numpy().astype(np.int64)


def as_lists(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array from `offsets` and flat `values`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
