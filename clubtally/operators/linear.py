"""A join-based solver for large sparse linear systems.

Each unknown is keyed by `kind` and `node`, so IDs from different tables do not collide.
"""

from math import ceil, sqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, pmod, row_number, xxhash64

from clubtally.operators.joins import join_dimension
from clubtally.operators.rows import repartition_for_compute, union_all
from clubtally.sources.workspace import (
    checkpoint_with_metrics,
    materialize,
    materialize_with_count,
)

NODE_KEYS = ["kind", "node"]
TILE_KEYS = ["block", "other_block"]
# Approximate maximum size of a vector block, which is stored as a single array.
NODES_PER_BLOCK = 500_000
TILES_PER_CORE = 3
MAX_ITERATIONS = 500


def solve_symmetric(
    entries: DataFrame, nodes: DataFrame, tolerance: float
) -> DataFrame:
    """Solve a symmetric positive definite system and return the `solution` for each node.

    `nodes` has each equation's `diagonal` and right-hand side `target`. `entries` has the `value`
    between a node and (`other_kind`, `other`), for both triangles of the matrix, and may be read
    twice. Every equation's absolute residual is at most `tolerance`.

    Uses the Jacobi-preconditioned conjugate gradient method, in the variant that needs one pass
    per iteration (Chronopoulos and Gear, 1989). Nodes are hashed into a few blocks, which split
    the matrix into square tiles that are partitioned once and cached. Each tile reads one vector
    block and produces partial sums for one block, so an iteration shuffles only a few values per
    node, regardless of the number of matrix entries.
    """
    nodes, n_nodes = materialize_with_count(nodes)
    n_cores = nodes.sparkSession.sparkContext.defaultParallelism
    n_blocks = ceil(max(sqrt(TILES_PER_CORE * n_cores), n_nodes / NODES_PER_BLOCK))

    def get_block_id(*key_cols: str) -> Column:
        return pmod(xxhash64(*key_cols), lit(n_blocks))

    state = materialize(
        nodes.withColumn("block", get_block_id(*NODE_KEYS))
        .withColumn(
            "place",
            row_number().over(Window.partitionBy("block").orderBy(*NODE_KEYS)) - 1,
        )
        .selectExpr(
            *NODE_KEYS,
            "block",
            "place",
            "double(diagonal) AS diagonal",
            "0D AS solution",
            "double(target) AS residual",
            "0D AS direction",
            "0D AS image",
        )
    )
    tiled = join_dimension(
        entries, state.select(*NODE_KEYS, "block", "place"), NODE_KEYS, hashed=True
    )
    tiled = tiled.withColumn("other_block", get_block_id("other_kind", "other")).drop(
        *NODE_KEYS
    )
    matrix = (
        repartition_for_compute(tiled, *TILE_KEYS)
        .sortWithinPartitions("other")
        .persist()
    )
    try:
        return _run_conjugate_gradient(matrix, n_blocks, state, tolerance).select(
            *NODE_KEYS, "solution"
        )
    finally:
        matrix.unpersist()


def _run_conjugate_gradient(
    matrix: DataFrame, n_blocks: int, state: DataFrame, tolerance: float
) -> DataFrame:
    """Iterate to convergence, updating the search `direction` and its matrix product, `image`."""
    metric_exprs = {
        "worst": expr("coalesce(max(abs(residual)), 0)"),
        "norm": expr("sum(residual * residual / diagonal)"),
        "curvature": expr("sum(product * residual / diagonal)"),
    }
    previous_norm, alpha = float("inf"), 1.0
    for _ in range(MAX_ITERATIONS):
        state, metrics = checkpoint_with_metrics(
            _with_matrix_product(matrix, n_blocks, state), **metric_exprs
        )
        if metrics["worst"] <= tolerance:
            return state
        norm = metrics["norm"]
        beta = norm / previous_norm
        alpha = norm / (metrics["curvature"] - beta * norm / alpha)
        previous_norm = norm
        direction_sql = f"(residual / diagonal + {beta!r}D * direction)"
        image_sql = f"(product + {beta!r}D * image)"
        state = state.selectExpr(
            *NODE_KEYS,
            "block",
            "place",
            "diagonal",
            f"solution + {alpha!r}D * {direction_sql} AS solution",
            f"residual - {alpha!r}D * {image_sql} AS residual",
            f"{direction_sql} AS direction",
            f"{image_sql} AS image",
        )
    raise ArithmeticError(
        f"no solution within {tolerance} after {MAX_ITERATIONS} steps"
    )


def _with_matrix_product(
    matrix: DataFrame, n_blocks: int, state: DataFrame
) -> DataFrame:
    """Add `product`: the full matrix times the preconditioned residual, `residual / diagonal`."""
    vector = (
        state.groupBy("block")
        .agg(
            expr(
                "sort_array(collect_list(struct(place, residual / diagonal AS scaled))) parts"
            )
        )
        .select("block", "parts.scaled")
        .withColumn("other_block", expr(f"explode(sequence(0L, {n_blocks - 1}L))"))
    )
    off_diagonal = (
        matrix.join(vector.hint("shuffle_hash"), TILE_KEYS)
        .groupBy(col("other_kind").alias("kind"), col("other").alias("node"))
        .agg(expr("sum(value * scaled[place]) AS product"))
    )
    terms = union_all([state.selectExpr("*", "residual AS product"), off_diagonal])
    sums = (
        F.sum(column).alias(column)
        for column in terms.columns
        if column not in NODE_KEYS
    )
    return terms.groupBy(*NODE_KEYS).agg(*sums)
