"""Skew-aware equi-joins.

A side is broadcast only if its size is within `spark.sql.autoBroadcastJoinThreshold`. Otherwise
both sides are shuffled, and each hot key is salted into buckets of normal size.

Detecting hot keys requires an extra scan. If the left side is expensive to compute, set
`skewed_like` to a stored table with a similar key distribution, or to that table's `KeyProfile`,
which can be reused across joins.
"""

from collections.abc import Sequence
from math import ceil, sqrt

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from clubtally.operators.rows import fits_broadcast, repartition_for_compute
from clubtally.operators.skew import HotKey, SkewSource, find_hot_keys, salt_count
from clubtally.session import get_shuffle_partitions

SALT_COLUMNS = ["_left_salt", "_right_salt"]
# Lookups replicate only one row per salt, so they can afford smaller buckets, which hash more evenly.
LOOKUP_SPLIT_FACTOR = 8


def join_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    keys: str | Sequence[str],
    how: str = "inner",
    skewed_like: SkewSource | None = None,
    hashed: bool = False,
) -> DataFrame:
    """Join facts to a dimension with at most one row per join key.

    `how` is 'inner', 'left', 'left_semi' or 'left_anti'. `skewed_like` may lack some of the keys.
    Set `hashed` to use a shuffle hash join when the dimension is much smaller than the facts: each
    task holds its dimension partition in memory and streams the facts without sorting or spilling.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    if fits_broadcast(dimension):
        return facts.join(broadcast(dimension), keys, how)
    skew_source = facts if skewed_like is None else skewed_like
    skew_keys = [key for key in keys if key in skew_source.columns]
    if how in ("inner", "left_semi"):
        skew_source = _drop_null_keys(skew_source, skew_keys)
    if hot_keys := find_hot_keys(skew_keys, skew_source):
        salt_grids = [
            (key.hash, key.n_pieces * LOOKUP_SPLIT_FACTOR, 1) for key in hot_keys
        ]
        facts, dimension = _add_salts(facts, dimension, skew_keys, salt_grids)
        keys += SALT_COLUMNS
    dimension = dimension.hint("shuffle_hash") if hashed else dimension
    return facts.join(dimension, keys, how).drop(*SALT_COLUMNS)


def join_children(
    parents: DataFrame,
    children: DataFrame,
    key: str,
    skewed_like: SkewSource | None = None,
) -> DataFrame:
    """Perform a one-to-many left join of parents, which must be unique per key, to children."""
    unmatched_parents = parents.join(children.select(key).distinct(), key, "left_anti")
    matched = join_dimension(children, parents, key, skewed_like=skewed_like)
    return unmatched_parents.unionByName(matched, allowMissingColumns=True)


def join_many_to_many(
    left: DataFrame,
    right: DataFrame,
    keys: str | Sequence[str],
    skewed_like: SkewSource | None = None,
) -> DataFrame:
    """Perform an inner join where a key may have many rows on both sides.

    The output can be far larger than the input, which adaptive query execution does not account
    for, so the work is partitioned by output size.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    if fits_broadcast(right):
        return repartition_for_compute(left).join(broadcast(right), keys)
    if fits_broadcast(left):
        return broadcast(left).join(repartition_for_compute(right), keys)
    skew_sources = (left if skewed_like is None else skewed_like, right)
    if hot_keys := find_hot_keys(
        keys, *(_drop_null_keys(side, keys) for side in skew_sources)
    ):
        left, right = _add_salts(
            left, right, keys, [_balanced_salt_grid(key) for key in hot_keys]
        )
        keys += SALT_COLUMNS
    n_partitions = get_shuffle_partitions(left.sparkSession)
    left, right = (side.repartition(n_partitions, *keys) for side in (left, right))
    return left.join(right, keys).drop(*SALT_COLUMNS)


def _drop_null_keys(skew_source: SkewSource, keys: Sequence[str]) -> SkewSource:
    """Drop rows with null join keys, as an inner join does before shuffling."""
    return skew_source.dropna(subset=keys)


def _balanced_salt_grid(hot_key: HotKey) -> tuple[int, int, int]:
    """Choose salt counts that give both sides similar bucket sizes, minimizing row replication."""
    n_left, n_right = hot_key.n_rows
    n_left_salts = min(
        ceil(sqrt(hot_key.n_pieces * n_left / n_right)), hot_key.n_pieces
    )
    return hot_key.hash, n_left_salts, ceil(hot_key.n_pieces / n_left_salts)


def _add_salts(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    salt_grids: Sequence[tuple[int, int, int]],
) -> tuple[DataFrame, DataFrame]:
    """Add `SALT_COLUMNS` to both sides, given each hot key's hash and left and right salt counts.

    Each row is assigned one salt for its own side and replicated for every salt of the other side.
    The assigned salt is a hash of the row and its partition ID, so identical rows in different
    partitions are spread out and a retried task produces the same salts.
    """
    hashes, *counts_by_side = zip(*salt_grids)
    salt_counts = {
        name: salt_count("_hash", zip(hashes, counts))
        for name, counts in zip(SALT_COLUMNS, counts_by_side)
    }

    def salt_side(df: DataFrame, assigned_col: str, replicated_col: str) -> DataFrame:
        row_hash = xxhash64(spark_partition_id(), *df.columns)
        return (
            df.withColumn("_hash", xxhash64(*keys))
            .withColumn(assigned_col, pmod(row_hash, salt_counts[assigned_col]))
            .withColumn(
                replicated_col,
                explode(sequence(lit(0), salt_counts[replicated_col] - 1)),
            )
            .drop("_hash")
        )

    return salt_side(left, *SALT_COLUMNS), salt_side(right, *reversed(SALT_COLUMNS))
