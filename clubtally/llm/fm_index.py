"""A word-level FM-index (Ferragina and Manzini, 2000) with vectorized batch search.

The original texts are not stored. The index consists of their Burrows-Wheeler transform (BWT) and
the document array, which maps each sorted suffix to its text. Both are stored as wavelet matrices.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np

from clubtally.llm.wavelet import WaveletMatrix


@dataclass(frozen=True)
class FmIndex:
    """An index of numbered texts. Symbol 0 is the terminator; a word's symbol is its code + 1."""

    transform: WaveletMatrix
    owners: WaveletMatrix
    # Per symbol, the offset from its run in the BWT's last wavelet level to its suffix array range.
    shifts: np.ndarray

    @classmethod
    def of(cls, codes: np.ndarray, text_lengths: np.ndarray) -> Self:
        """Build an index from the concatenated word codes and the word count of each text."""
        ends = np.cumsum(text_lengths)
        symbols = np.insert(codes + 1, ends, 0)
        suffix_array = _build_suffix_array(symbols)
        bwt = WaveletMatrix.of(symbols[suffix_array - 1])
        counts = np.bincount(symbols)
        alphabet = np.arange(len(counts))
        run_starts = bwt.sorted_places(alphabet, np.zeros_like(alphabet))
        doc_array = np.repeat(np.arange(len(text_lengths)), text_lengths + 1)[
            suffix_array
        ]
        return cls(
            bwt, WaveletMatrix.of(doc_array), np.cumsum(counts) - counts - run_starts
        )

    def matching_statistics(
        self,
        codes: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        limits: np.ndarray,
    ) -> np.ndarray:
        """Return the length of the longest suffix of each `codes[start:end]` found in the index.

        Each query matches only texts numbered below its limit. Backward search consumes one word
        at a time, narrowing the suffix array range to suffixes starting with the words consumed.
        """
        lengths = np.zeros(len(ends), np.int64)
        active = np.flatnonzero((starts < ends) & (limits > 0))
        bounds = np.repeat([[0], [len(self.transform)]], len(active), axis=1)
        while len(active):
            positions = ends[active] - lengths[active] - 1
            symbols = codes[positions] + 1
            prev_sizes = bounds[1] - bounds[0]
            bounds = self.transform.sorted_places(symbols, bounds)
            bounds += self.shifts.take(symbols, mode="clip")
            is_match = (bounds[0] < bounds[1]) & (symbols < len(self.shifts))
            # A range of unchanged size covers the same texts, so only recheck narrowed ranges.
            narrowed = np.flatnonzero(is_match & (bounds[1] - bounds[0] < prev_sizes))
            is_match[narrowed] = (
                self.owners.minimum(bounds.take(narrowed, 1)) < limits[active[narrowed]]
            )
            lengths[active[is_match]] += 1
            is_active = is_match & (positions > starts[active])
            active = active[is_active]
            bounds = bounds.compress(is_active, 1)
        return lengths

    def long_matches(
        self,
        codes: np.ndarray,
        offsets: np.ndarray,
        limits: np.ndarray,
        min_length: int,
    ) -> np.ndarray:
        """Find matches of at least `min_length` words in the texts delimited by `offsets`.

        The result has three rows: the text index, and the start and end within that text. Every
        matching window of `min_length` words lies in one of these intervals. A mismatch rules out
        all windows that span both the mismatched word and the search's end, so the next search
        skips to the last remaining candidate window (Gagie, 2024).
        """
        results = [np.zeros((3, 0), np.int64)]
        text_ids = np.flatnonzero(np.diff(offsets) >= min_length)
        ends = offsets[text_ids + 1]
        while len(text_ids):
            text_starts = offsets[text_ids]
            starts = ends - self.matching_statistics(
                codes, text_starts, ends, limits[text_ids]
            )
            intervals = np.stack([text_ids, starts - text_starts, ends - text_starts])
            results.append(intervals.compress(ends - starts >= min_length, 1))
            ends = np.minimum(ends, starts + min_length) - 1
            is_active = ends - text_starts >= min_length
            text_ids = text_ids[is_active]
            ends = ends[is_active]
        return np.concatenate(results, axis=1)


def _build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling.

    Each terminator gets a unique sort key, so comparisons never cross a text boundary.
    """
    is_terminator = symbols == 0
    keys = np.where(is_terminator, np.cumsum(is_terminator) - len(symbols), symbols)
    suffix_array = np.arange(len(symbols))
    ranks = np.zeros(len(symbols), np.int64)
    tied, prefix_length = suffix_array.copy(), 1
    while len(tied):
        sort_order = np.argsort(keys)
        suffixes = suffix_array[tied] = suffix_array[tied[sort_order]]
        is_group_start = np.diff(keys[sort_order], prepend=keys.min() - 1) > 0
        ranks[suffixes] = np.maximum.accumulate(tied * is_group_start)
        tied = tied[~(is_group_start & np.append(is_group_start[1:], True))]
        keys = (
            ranks[suffix_array[tied]] * len(symbols)
            + ranks[suffix_array[tied] + prefix_length]
        )
        prefix_length *= 2
    return suffix_array
