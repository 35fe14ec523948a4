"""An LSH forest (Bawa, Condie and Ganesan, 2005) implemented as sort orders of MinHash signatures.

Each tree sorts nodes by eight digits of their signatures. Nodes that share a prefix form a bucket,
and a longer prefix indicates higher similarity. A match requires at least the four-digit root
prefix. With 32 trees, the probability that two sets share no root bucket is 1 in 190,000 at
similarity 0.75, and 1 in 21 million at 0.8.

Depth adapts to bucket size. In a small root bucket, all nodes are paired. In a large one, each node
gets a single neighbour, taken from its deepest bucket that still contains a more central node.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    pmod,
    posexplode,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
    zip_with,
)

from clubtally.llm.shingles import DIGIT_BITS, DIGITS_PER_LABEL
from clubtally.operators.skew import with_group_totals

ROOT_KEYS = ("tree", "root")


@dataclass(frozen=True)
class ForestConfig:
    """LSH forest settings: the tree count and the root bucket size above which depth is adaptive.

    Root buckets with more than `piece_size` nodes are salted into separately sorted partitions.
    """

    n_trees: int = 32
    crowded_above: int = 8
    piece_size: int = 100_000


def find_shared_roots(nodes_df: DataFrame, config: ForestConfig) -> DataFrame:
    """Return one entry per node and tree, keeping only root buckets with at least two nodes.

    `nodes_df` has each `node`'s `labels` and set `size`. Each entry includes its bucket's `n_nodes`
    and its node's `rank`. The node with the most collisions across all trees ranks first, which
    favours the original that the rest of a group was derived from.
    """
    tail = col("labels")[(col("tree") + 1) % config.n_trees].alias("tail")
    entries_df = nodes_df.select(
        "node", "size", "labels", posexplode("labels").alias(*ROOT_KEYS)
    )
    entries_df = entries_df.select("node", "size", *ROOT_KEYS, tail)
    n_collisions = F.sum("n_nodes").over(Window.partitionBy("node"))
    return (
        with_group_totals(entries_df, ROOT_KEYS, n_nodes=count("*"))
        .where("n_nodes > 1")
        .withColumn("rank", struct((-n_collisions).alias("outlying"), "node", "size"))
    )


def find_candidate_pairs(entries_df: DataFrame, config: ForestConfig) -> DataFrame:
    """Return candidate pairs of a node `a` and a higher-ranked neighbour `b`, with their set sizes.

    `closeness` is the sum of their common prefix lengths over the trees that pair them.
    """
    salt = pmod(xxhash64("node", "tree"), ceil(col("n_nodes") / config.piece_size))
    digits = {f"digit_{i}": _digit(col("tail"), i) for i in range(DIGITS_PER_LABEL)}
    entries_df = entries_df.withColumns({"piece": salt, **digits})

    def build_candidates(extra_digits: int, ranks: Column) -> Column:
        return struct(
            lit(DIGITS_PER_LABEL + extra_digits).alias("depth"), ranks.alias("ranks")
        )

    def get_top_candidate(extra_digits: int) -> Column:
        bucket_window = Window.partitionBy(
            *ROOT_KEYS, "piece", *list(digits)[:extra_digits]
        )
        top_rank = F.min("rank").over(bucket_window)
        return when(
            top_rank != col("rank"), build_candidates(extra_digits, array(top_rank))
        )

    is_small = col("n_nodes") <= config.crowded_above
    root_ranks = collect_list(when(is_small, col("rank")))
    root_candidates = build_candidates(
        0, root_ranks.over(Window.partitionBy(*ROOT_KEYS, "piece"))
    )
    deepest_candidate = coalesce(
        *(get_top_candidate(n) for n in reversed(range(DIGITS_PER_LABEL + 1)))
    )
    return (
        entries_df.repartition(*ROOT_KEYS, "piece")
        .withColumn(
            "found", when(~is_small, deepest_candidate).otherwise(root_candidates)
        )
        .select("rank", "found.depth", explode("found.ranks").alias("other"))
        .where("other < rank")
        .selectExpr(
            "rank.node a",
            "rank.size a_size",
            "other.node b",
            "other.size b_size",
            "depth",
        )
        .groupBy("a", "a_size", "b", "b_size")
        .agg(F.sum("depth").alias("closeness"))
    )


def count_equal_digits(left_col: str, right_col: str) -> Column:
    """Count the digit positions at which two signatures are equal."""

    def add_equal_digits(acc: Column, xor: Column) -> Column:
        equal_flags = (_digit(xor, i) == 0 for i in range(DIGITS_PER_LABEL))
        return sum((flag.cast("int") for flag in equal_flags), acc)

    xors = zip_with(left_col, right_col, lambda left, right: left.bitwiseXOR(right))
    return aggregate(xors, lit(0), add_equal_digits)


def _digit(label: Column, position: int) -> Column:
    return shiftrightunsigned(label, position * DIGIT_BITS).bitwiseAND(
        (1 << DIGIT_BITS) - 1
    )
