"""Detection and handling of hot keys, which have too many rows for one task.

Hot keys are estimated from a sample. This affects only how work is partitioned, never the results.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import cache
from math import ceil, prod, sqrt
from typing import Self

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    broadcast,
    desc,
    expr,
    lit,
    struct,
    xxhash64,
)

from clubtally.operators.rows import repartition_for_compute, union_all
from clubtally.session import get_shuffle_partitions
from clubtally.sources.workspace import checkpoint_with_metrics

# A key is hot if its work exceeds the average work per task divided by this value.
SPLITS_PER_TASK = 4
SAMPLE_FRACTION = 0.01
# A key with fewer sampled rows than this may be sampling noise, and is small in any case.
MIN_SAMPLED_ROWS = 3
# Each task returns its top keys. With more tasks than this, a shuffle first merges the lists.
MAX_LISTS = 256


@dataclass(frozen=True)
class HotKey:
    """A hot key's `xxhash64`, number of splits, and estimated row count on each side."""

    hash: int
    n_pieces: int
    n_rows: Sequence[float]


class KeyProfile:
    """A sample of a table's key columns, used in place of the table for hot key detection.

    The table is read once, on first use, and results are cached.
    """

    def __init__(self, columns: Sequence[str], draw_sample: Callable[[], DataFrame]):
        self.columns = list(columns)
        self.sample = cache(draw_sample)
        self.heavy = cache(
            lambda *keys: _find_hot_keys_in_samples(keys, [self.sample()])
        )
        self._filled = cache(
            lambda *keys: KeyProfile(columns, lambda: self.sample().dropna(subset=keys))
        )

    @classmethod
    def of(cls, df: DataFrame) -> Self:
        sample_df = df.sample(SAMPLE_FRACTION, seed=0)
        return cls(
            df.columns,
            lambda: checkpoint_with_metrics(sample_df, n_rows=F.count("*"))[0],
        )

    def dropna(self, subset: Sequence[str]) -> Self:
        """Return the profile of the rows with no nulls in the `subset` columns."""
        return self._filled(*subset)

    def count(self) -> int:
        """Estimate the table's row count from the sample."""
        return round(self.sample().count() / SAMPLE_FRACTION)


SkewSource = DataFrame | KeyProfile


def find_hot_keys(keys: Sequence[str], *sides: SkewSource) -> list[HotKey]:
    """Return the hot keys, measuring a key's work as the product of its row counts on all `sides`.

    Each hot key exceeds a fixed share of the total work, so their number is bounded by the number
    of tasks, regardless of the data.
    """
    if len(sides) == 1 and isinstance(sides[0], KeyProfile):
        return sides[0].heavy(*keys)
    samples = [
        (
            side.sample()
            if isinstance(side, KeyProfile)
            else side.sample(SAMPLE_FRACTION, seed=i)
        )
        for i, side in enumerate(sides)
    ]
    return _find_hot_keys_in_samples(keys, samples)


def _find_hot_keys_in_samples(
    keys: Sequence[str], samples: Sequence[DataFrame]
) -> list[HotKey]:
    key_hashes = union_all(
        sample.select(xxhash64(*keys).alias("hash"), lit(i).alias("side"))
        for i, sample in enumerate(samples)
    )
    row_estimates = [
        expr(f"greatest(count_if(side = {i}) / {SAMPLE_FRACTION}D, 1)")
        for i in range(len(samples))
    ]
    n_tasks = get_shuffle_partitions(key_hashes.sparkSession)
    n_splits = SPLITS_PER_TASK * n_tasks
    observation = Observation()
    candidates = (
        key_hashes.groupBy("hash")
        .agg(prod(row_estimates).alias("work"), array(*row_estimates).alias("n_rows"))
        .observe(observation, F.sum("work").alias("work"))
        .where(F.round(array_max("n_rows") * SAMPLE_FRACTION) >= MIN_SAMPLED_ROWS)
    )
    if n_tasks > MAX_LISTS:
        # A coalesce would run the aggregation of the whole sample in these few tasks.
        candidates = candidates.repartition(ceil(n_tasks * SAMPLE_FRACTION), "hash")
    top_keys = candidates.orderBy(desc("work")).take(n_splits)
    work_per_split = observation.get["work"] / n_splits if top_keys else 0
    return [
        HotKey(key_hash, ceil(work / work_per_split), row_counts)
        for key_hash, work, row_counts in top_keys
        if _may_exceed(
            work, work_per_split, n_sampled=round(max(row_counts) * SAMPLE_FRACTION)
        )
    ]


def _may_exceed(work: float, threshold: float, n_sampled: int) -> bool:
    """Check if `work` exceeds `threshold` after adding two standard errors, capped at 50%."""
    return work * (1 + min(2 / sqrt(n_sampled), 0.5)) > threshold


def salt_count(key_hash: str, counts: Iterable[tuple[int, int]]) -> Column:
    """Return the salt count for a key hash, defaulting to 1. Inlined to avoid a broadcast job."""
    by_count = defaultdict(list)
    for key, count in counts:
        by_count[count].append(f"{key}L")
    cases = (
        f"WHEN {key_hash} IN ({', '.join(keys)}) THEN {n}L"
        for n, keys in by_count.items()
    )
    return expr(f"CASE {' '.join(cases)} ELSE 1L END" if by_count else "1L")


def split_by_hot_keys(
    df: DataFrame, keys: Sequence[str], skewed_like: SkewSource
) -> tuple[DataFrame, DataFrame | None]:
    """Split `df` into regular and hot-key rows, the latter None if `skewed_like` has no hot key."""
    hot_keys = find_hot_keys(keys, skewed_like)
    if not hot_keys:
        return df, None
    is_hot = xxhash64(*keys).isin([key.hash for key in hot_keys])
    return df.where(~is_hot), df.where(is_hot)


def with_group_totals(
    df: DataFrame,
    keys: Sequence[str],
    skewed_like: SkewSource | None = None,
    **aggs: Column,
) -> DataFrame:
    """Add group aggregates to each row, like a window aggregation that tolerates skew.

    Regular groups are shuffled once. Hot-key rows are not shuffled and get their aggregates from
    a broadcast join, whose size is bounded by the number of hot keys.
    """
    regular_df, hot_df = split_by_hot_keys(
        df, keys, df if skewed_like is None else skewed_like
    )
    window = Window.partitionBy(*keys)
    windowed_df = regular_df.withColumns(
        {name: agg.over(window) for name, agg in aggs.items()}
    )
    if hot_df is None:
        return windowed_df
    hot_df = hot_df.withColumn("_group", struct(*keys))
    hot_totals = hot_df.groupBy("_group").agg(
        *(agg.alias(name) for name, agg in aggs.items())
    )
    return windowed_df.unionByName(
        hot_df.join(broadcast(hot_totals), "_group").drop("_group")
    )


def repartition_unless_skewed(
    df: DataFrame, key: str, skewed_like: SkewSource | None = None
) -> DataFrame:
    """Repartition by `key` once, for reuse by later aggregations and joins whose keys include it.

    If the key is skewed, `df` is returned unchanged. Each later step then does its own shuffle,
    after reducing the hot key's rows on the map side.
    """
    hot_keys = find_hot_keys([key], df if skewed_like is None else skewed_like)
    return df if hot_keys else repartition_for_compute(df, key)
