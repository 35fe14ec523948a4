"""A Bloom filter cascade, exact for a known universe of keys (Larisch et al., 2017).

The first level encodes the members. The second encodes the first level's false positives in the
universe, the third the members that are false positives of the second, and so on until a level has
no false positives. A key is a member if it passes an odd number of levels before being rejected.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from math import ceil, log, log2
from typing import Self

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or

from clubtally.llm.tasks import Columns, map_batches
from clubtally.llm.words import GOLDEN_RATIO_64, combine_hashes
from clubtally.sources.workspace import materialize_with_count

MAX_BYTES = 256 << 20
# One probe would give the smallest cascade, but each level costs two Spark jobs to build.
MIN_PROBES = 4


@dataclass(frozen=True)
class BloomHasher:
    """Maps keys to bit positions in a Bloom filter."""

    seed: int
    n_probes: int
    n_words: int

    def of(self, keys: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the word index and bitmask of every key, once per probe."""
        encoded = keys.cast(pa.binary()).to_numpy(zero_copy_only=False)
        hashes = (xxhash.xxh3_64_intdigest(key, self.seed) for key in encoded)
        state = np.fromiter(hashes, np.uint64)
        for _ in range(self.n_probes):
            state = combine_hashes(state, GOLDEN_RATIO_64)
            word_idx = (state >> np.uint64(6)) % np.uint64(self.n_words)
            yield word_idx.astype(np.int64), np.uint64(1) << (state & np.uint64(63))


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter that forms one level of a cascade."""

    probes: BloomHasher
    words: np.ndarray

    @classmethod
    def build(cls, keys_df: DataFrame, hasher: BloomHasher) -> Self:
        """Build a filter on `key`. Bits are aggregated in Spark; only the filter is collected."""

        def hash_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for batch in batches:
                for word_idx, mask in hasher.of(batch["key"]):
                    yield {"word": word_idx, "bits": mask.view(np.int64)}

        bits_df = map_batches(keys_df, hash_keys, "word bigint, bits bigint")
        merged = bits_df.groupBy("word").agg(bit_or("bits").alias("bits")).toArrow()
        words = np.zeros(hasher.n_words, np.uint64)
        words[merged["word"].to_numpy()] = merged["bits"].to_numpy().view(np.uint64)
        return cls(hasher, words)

    def passes(self, keys: pa.Array) -> np.ndarray:
        might_contain = np.ones(len(keys), bool)
        for word_idx, mask in self.probes.of(keys):
            might_contain &= self.words[word_idx] & mask != 0
        return might_contain

    def passing(self, keys_df: DataFrame) -> DataFrame:
        """Return the `key` values that pass the filter, deduplicated within each batch."""
        broadcast_filter = keys_df.sparkSession.sparkContext.broadcast(self)

        def filter_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for batch in batches:
                distinct_keys = batch["key"].unique()
                yield {
                    "key": distinct_keys.filter(
                        broadcast_filter.value.passes(distinct_keys)
                    )
                }

        return map_batches(keys_df, filter_keys, "key string")


@dataclass(frozen=True)
class BloomCascade:
    """A string set using a few bits per key. Keys outside its universe may be false positives."""

    levels: Sequence[BloomFilter]

    @classmethod
    def build(
        cls, members_df: DataFrame, universe_df: DataFrame, max_bytes: int = MAX_BYTES
    ) -> Self:
        """Build a cascade over `members_df` that is exact for every `key` in either DataFrame.

        Keys may be duplicated but not null. If the cascade would exceed `max_bytes`, making it too
        large to broadcast, raise `ValueError` before the oversized level is collected.
        """
        included_df, n_included = materialize_with_count(
            members_df.select("key").distinct()
        )
        excluded_df = universe_df.select("key")
        n_excluded = universe_df.count()
        levels = []
        while n_included:
            n_probes = max(ceil(log2(1 + n_excluded / n_included)), MIN_PROBES)
            hasher = BloomHasher(
                len(levels), n_probes, ceil(n_included * n_probes / log(2) / 64)
            )
            if 8 * hasher.n_words + cls(levels).n_bytes > max_bytes:
                raise ValueError(f"the cascade needs more than {max_bytes} bytes")
            levels.append(BloomFilter.build(included_df, hasher))
            false_positives_df = levels[-1].passing(excluded_df)
            if len(levels) == 1:
                false_positives_df = false_positives_df.distinct().join(
                    included_df, "key", "left_anti"
                )
            excluded_df, n_excluded = included_df, n_included
            included_df, n_included = materialize_with_count(false_positives_df)
        return cls(levels)

    @property
    def n_bytes(self) -> int:
        return sum(level.words.nbytes for level in self.levels)

    def contains(self, keys: pa.Array) -> np.ndarray:
        is_member = np.zeros(len(keys), bool)
        active_idx = np.arange(len(keys))
        for level in self.levels:
            active_idx = active_idx[level.passes(keys.take(active_idx))]
            is_member[active_idx] ^= True
        return is_member
