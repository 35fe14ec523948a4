"""Temperature-based source mixing: compute per-source token quotas and sample documents to fit.

A source's weight is its share of the tokens raised to an exponent, then normalised. Exponent 1
preserves the original shares, and 0 makes them uniform. The weights split a token budget into
quotas. Each source is hashed into blocks, which are read in a new permutation every epoch until
the quota is reached. The sampling plan has one row per source, and applying it never sorts text.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    lit,
    log2,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from clubtally.llm.corpus import text_or_empty, split_words
from clubtally.operators.joins import join_dimension
from clubtally.operators.ordered import running, sum_before
from clubtally.sources.workspace import materialize

BISECTION_STEPS = 50


@dataclass(frozen=True)
class MixConfig:
    """Targets and limits for source mixing.

    `target_entropy` is a fraction of the entropy of uniform weights. It is met with as little
    flattening as possible, but the limit of `max_epochs` passes over any source takes
    precedence. `budget` is in tokens and defaults to the total token count of the corpus.
    """

    target_entropy: float = 0.95
    max_epochs: float = 2.0
    budget: int | None = None
    block_tokens: int = 1 << 16
    seed: int = 0


def mix_sources(
    docs: DataFrame, config: MixConfig = MixConfig(), n_tokens: Column | None = None
) -> DataFrame:
    """Resample `docs` to the source quotas, emitting each row zero or more times.

    `n_tokens` is the document length and defaults to the word count. It is added as a column,
    along with the source's `weight`, the zero-based `epoch`, the `block` and a `position`. Sorting
    by `position` interleaves the sources evenly. Existing columns with these names are replaced.

    Each source is within half a document of its quota, regardless of document length. Duplicate
    rows are sampled together and count as one document for this bound. A null source is treated
    as a separate source. Null and empty texts use no quota and are sampled with their block, but
    sources with no tokens are excluded. Empty input returns no rows.
    """
    n_tokens = size(split_words(text_or_empty())) if n_tokens is None else n_tokens
    n_tokens = coalesce(n_tokens.cast("bigint"), lit(0))
    source = struct("source")
    doc_hash = xxhash64(lit(config.seed), "doc_id", text_or_empty())
    sizes = materialize(
        docs.select(
            source.alias("_source"), doc_hash.alias("draw"), n_tokens.alias("n_tokens")
        )
    )
    plan = materialize(
        _with_epoch_cutoffs(_compute_quotas(sizes, config), sizes, config)
    )

    keyed_docs = docs.select(struct("*"), source, doc_hash, n_tokens).toDF(
        "row", *sizes.columns
    )
    in_last_epoch = _place(col("full_epochs"), config) <= col("last_place")
    n_copies = col("full_epochs") + when(in_last_epoch, 1).otherwise(0)
    progress = col("epoch") + _block_position(col("epoch"), config) / col("n_blocks")
    new_columns = {
        "n_tokens": col("n_tokens"),
        "weight": col("weight"),
        "epoch": col("epoch"),
        "block": _block_id(),
        "position": progress * col("total") / greatest("quota", lit(1)),
    }
    return (
        join_dimension(keyed_docs, plan, "_source", skewed_like=sizes)
        .withColumn(
            "epoch", explode(when(n_copies > 0, sequence(lit(0), n_copies - 1)))
        )
        .select(
            *(
                col("row")[name].alias(name)
                for name in docs.columns
                if name.lower() not in new_columns
            ),
            *(value.alias(name) for name, value in new_columns.items()),
        )
    )


def solve_exponent(
    totals: np.ndarray, n_sources: np.ndarray, config: MixConfig
) -> float:
    """Solve for the mixing exponent, given `n_sources[i]` sources with `totals[i]` tokens each."""
    budget = _token_budget(totals, n_sources, config)
    if budget > config.max_epochs * (totals @ n_sources):
        raise ValueError(
            f"{budget} tokens cannot be drawn in {config.max_epochs} epochs"
        )

    def compute_weights(exponent: float) -> np.ndarray:
        return totals**exponent / (totals**exponent @ n_sources)

    def meets_entropy_target(exponent: float) -> bool:
        entropy = (
            -(compute_weights(exponent) * np.log(compute_weights(exponent))) @ n_sources
        )
        return entropy >= config.target_entropy * np.log(n_sources.sum())

    def within_epoch_limit(exponent: float) -> bool:
        return (budget * compute_weights(exponent) / totals).max() <= config.max_epochs

    return max(
        _bisect_boundary(meets_entropy_target, 0.0, 1.0),
        _bisect_boundary(within_epoch_limit, 1.0, 0.0),
    )


def _bisect_boundary(
    predicate: Callable[[float], bool], feasible: float, target: float
) -> float:
    """Bisect from `feasible` to find the value closest to `target` that satisfies `predicate`."""
    if predicate(target):
        return target
    for _ in range(BISECTION_STEPS):
        midpoint = (feasible + target) / 2
        feasible, target = (
            (midpoint, target) if predicate(midpoint) else (feasible, midpoint)
        )
    return feasible


def _token_budget(totals: np.ndarray, n_sources: np.ndarray, config: MixConfig) -> int:
    return int(totals @ n_sources) if config.budget is None else config.budget


def _compute_quotas(sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Compute `total`, `weight`, `quota`, `full_epochs` and `n_blocks` per source with tokens."""
    sources = (
        sizes.groupBy("_source")
        .agg(F.sum("n_tokens").alias("total"))
        .where("total > 0")
    )
    sources = materialize(sources)
    # Safe to collect for any number of sources: T tokens give fewer than sqrt(2 T) distinct totals.
    histogram = sources.groupBy("total").count().toArrow().sort_by("total")
    totals, n_sources = (column.to_numpy() for column in histogram.columns)
    exponent = solve_exponent(totals, n_sources, config) if len(totals) else 1.0
    weight = F.pow("total", exponent) / float(totals**exponent @ n_sources)
    block_bits = greatest(ceil(log2(col("total") / config.block_tokens)), lit(0))
    return sources.withColumns(
        {
            "weight": weight,
            "quota": F.round(weight * _token_budget(totals, n_sources, config)).cast(
                "bigint"
            ),
            "n_blocks": F.pow(2, block_bits).cast("bigint"),
        }
    ).withColumn("full_epochs", expr("quota DIV total"))


def _with_epoch_cutoffs(
    quotas: DataFrame, sizes: DataFrame, config: MixConfig
) -> DataFrame:
    """Add `last_place`, the cutoff for each source's partial epoch, or null if that epoch is empty.

    Block totals identify the block where the quota is reached, so only its documents are sorted.
    """
    keyed_sizes = join_dimension(sizes, quotas, "_source").select(
        "_source",
        _place(col("full_epochs"), config).alias("place"),
        (col("quota") % col("total")).alias("left"),
        "n_tokens",
    )
    keyed_sizes = keyed_sizes.withColumn("slot", col("place.slot"))
    blocks = keyed_sizes.groupBy("_source", "slot", "left").agg(
        F.sum("n_tokens").alias("size")
    )
    last_blocks = (
        running(blocks, ["_source"], ["slot"], spent=sum_before(col("size")))
        .fillna(0, subset="spent")
        .where("spent < left AND left <= spent + size")
        .select("_source", "slot", "spent")
    )
    running_total = F.sum("size").over(Window.partitionBy("_source").orderBy("place"))
    cutoffs = (
        join_dimension(
            keyed_sizes,
            materialize(last_blocks),
            ["_source", "slot"],
            skewed_like=sizes,
        )
        .groupBy("_source", "place", "left", "spent")
        .agg(F.sum("n_tokens").alias("size"))
        .withColumn("middle", col("spent") + running_total - col("size") / 2)
        .where("middle <= left")
        .groupBy("_source")
        .agg(F.max("place").alias("last_place"))
    )
    return quotas.join(cutoffs, "_source", "left")


def _block_id() -> Column:
    return pmod("draw", "n_blocks")


def _block_position(epoch: Column, config: MixConfig) -> Column:
    """Return a block's position in an epoch. An odd stride gives a permutation of 2^k blocks."""
    stride, shift = (
        F.hash(lit(config.seed), lit(salt), "_source", epoch).cast("bigint")
        for salt in ("stride", "shift")
    )
    return pmod(stride.bitwiseOR(1) * _block_id() + shift, "n_blocks")


def _place(epoch: Column, config: MixConfig) -> Column:
    """Return the sort key for a source's documents within an epoch."""
    return struct(_block_position(epoch, config).alias("slot"), "draw")
