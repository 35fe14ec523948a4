"""Bloom filter pre-filtering, to avoid shuffling wide rows when few have a join match."""

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr, lit, pmod, xxhash64

KEYS_PER_WORD = 4
BITS_PER_KEY = 5
# Caps the broadcast size. Beyond tens of millions of keys, the false positive rate rises instead.
MAX_WORDS = 1 << 22
WORDS_PER_TASK = 1 << 16


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows whose `key` may be in `keys_df` and rows whose key definitely is not.

    Uses a blocked Bloom filter that keeps each key's bits within one 64-bit word, broadcast as a
    table of those words. `keys_df` should be materialized. An exact join is still needed to
    remove false positives, but only on the first result.
    """
    n_words = min(ceil((keys_df.count() + 1) / KEYS_PER_WORD), MAX_WORDS)
    word_index = pmod(xxhash64(key), lit(n_words))
    bloom_df = keys_df.groupBy(word_index.alias("_word")).agg(
        bit_or(_bits(key)).alias("_bits")
    )
    bloom_df = bloom_df.coalesce(ceil(n_words / WORDS_PER_TASK))
    may_match = (word_index == col("_word")) & (
        col("_bits").bitwiseAND(_bits(key)) == _bits(key)
    )
    return tuple(
        df.join(broadcast(bloom_df), may_match, how)
        for how in ("left_semi", "left_anti")
    )


def _bits(key: str) -> Column:
    bit_positions = (f"(hash({key}) >> {6 * i}) & 63" for i in range(BITS_PER_KEY))
    return expr(" | ".join(f"shiftleft(1L, {position})" for position in bit_positions))
