"""Modularity-based community detection using the parallel Louvain method.

See Blondel et al. (2008), and Lu, Halappanavar and Kalyanaraman (2015) for the parallel variant.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from clubtally.operators.joins import join_dimension
from clubtally.operators.rows import repartition_for_compute
from clubtally.operators.skew import KeyProfile, find_hot_keys, salt_count
from clubtally.sources.workspace import (
    LoopScratch,
    materialize,
    materialize_with_metrics,
)

# Stop when a pass improves modularity (which is at most 1) by less than this threshold.
MIN_GAIN = 0.002


def find_communities(edges: DataFrame) -> DataFrame:
    """Assign each `node` to a `community` by greedily maximizing modularity.

    `edges` holds the `weight` between `node` and `other`, in both directions, and is read several
    times. Nodes first move to their best neighbouring community, then each community is collapsed
    into a single node. This repeats until the modularity gain falls below `MIN_GAIN`.
    """
    membership, modularity = _move_nodes(edges)
    level_membership = membership
    while True:
        edges = materialize(_aggregate_graph(edges, level_membership))
        level_membership, level_modularity = _move_nodes(edges)
        if level_modularity - modularity < MIN_GAIN:
            return membership
        modularity = level_modularity
        merged = join_dimension(
            membership, level_membership.toDF("community", "merged"), "community"
        )
        membership = materialize(merged.selectExpr("node", "merged AS community"))


def _move_nodes(edges: DataFrame) -> tuple[DataFrame, float]:
    """Run the local moving phase and return the best community assignment and its modularity."""
    degrees = edges.groupBy("node").agg(F.sum("weight").cast("double").alias("degree"))
    state, graph_metrics = materialize_with_metrics(
        degrees.withColumn("community", col("node")), volume=F.sum("degree")
    )
    best_state, best_modularity = state, -1.0
    if graph_metrics["volume"]:
        # Keep three passes: each reports the previous one's modularity, and the best may be one older.
        scratch = LoopScratch(edges.sparkSession, keep=3)
        profile = KeyProfile.of(edges)
        for pass_no in count():
            with scratch.next_pass():
                proposed_state, pass_metrics = materialize_with_metrics(
                    _best_moves(
                        edges, profile, state, graph_metrics["volume"], pass_no
                    ),
                    modularity=F.sum("share"),
                    n_moved=count_if("moved"),
                )
            gain = pass_metrics["modularity"] - best_modularity
            if gain > 0:
                best_state = state
                best_modularity = pass_metrics["modularity"]
            if gain < MIN_GAIN or not pass_metrics["n_moved"]:
                break
            state = proposed_state.select("node", "degree", "community")
    return best_state.select("node", "community"), best_modularity


def _candidate_communities(
    edges: DataFrame, profile: KeyProfile, state: DataFrame
) -> DataFrame:
    """Return one row per node and `target` community, covering its own and all neighbouring ones.

    `pull` is the edge weight from the node to the target, and `mass` is the target's total degree.
    Edges look up the target on `other`, then are partitioned by `node` for the remaining steps.
    High-degree nodes are salted by target to spread them across several tasks.
    """
    community_degrees = state.groupBy("community").agg(F.sum("degree").alias("mass"))
    community_lookup = join_dimension(
        state, community_degrees, "community", hashed=True
    )
    community_lookup = materialize(
        community_lookup.selectExpr("node AS other", "community AS target", "mass")
    )
    n_salts = salt_count(
        "hash", [(key.hash, key.n_pieces) for key in find_hot_keys(["node"], profile)]
    )
    salted_edges = (
        join_dimension(
            edges, community_lookup, "other", skewed_like=profile, hashed=True
        )
        .selectExpr(
            "node", "target", "mass", "weight", "if(node = other, weight, 0) AS loop"
        )
        .union(community_lookup.selectExpr("other", "target", "mass", "0", "0"))
        .withColumn("hash", xxhash64("node"))
        .withColumn("part", pmod(xxhash64("target"), n_salts))
        .drop("hash")
    )
    target_weights = (
        repartition_for_compute(salted_edges, "node", "part")
        .groupBy("node", "part", "target")
        .agg(
            F.sum("weight").alias("pull"),
            expr("sum(loop) loop"),
            expr("max(mass) mass"),
        )
    )
    replicated_state = state.withColumn("hash", xxhash64("node")).withColumn(
        "part", explode(sequence(lit(0), n_salts - 1))
    )
    return target_weights.join(replicated_state.hint("shuffle_hash"), ["node", "part"])


def _best_moves(
    edges: DataFrame,
    profile: KeyProfile,
    state: DataFrame,
    total_degree: float,
    pass_no: int,
) -> DataFrame:
    """Return each node's next `community` and its modularity contribution (`share`) before moving."""
    candidates = _candidate_communities(edges, profile, state)
    is_current_community = col("target") == col("community")
    other_members_degree = col("mass") - when(
        is_current_community, col("degree")
    ).otherwise(0)
    gain = (
        col("pull") - col("loop") - col("degree") * other_members_degree / total_degree
    )
    contribution = (
        col("pull") - col("degree") * col("mass") / total_degree
    ) / total_degree
    # To stop two nodes from swapping communities, a node whose ID labels its community may only move
    # to one whose total degree exceeds the node's degree. Ties are broken by a hash reseeded every
    # pass. If its best move is blocked, the node stays so that the other side can join it.
    target_priority = struct("mass", xxhash64("target", lit(pass_no)))
    current_priority = struct("degree", xxhash64("community", lit(pass_no)))
    can_move = (col("node") != col("community")) | (target_priority >= current_priority)
    return (
        candidates.withColumn(
            "next", when(can_move, col("target")).otherwise(col("community"))
        )
        # A leading numeric key keeps the sort fast regardless of the node ID type.
        .groupBy("hash", "node", "degree", "community")
        .agg(
            F.max(struct(gain, is_current_community, can_move, "next")).alias("choice"),
            F.sum(when(is_current_community, contribution)).alias("share"),
        )
        .selectExpr(
            "node",
            "degree",
            "share",
            "choice.next != community AS moved",
            "choice.next",
        )
        .withColumnRenamed("next", "community")
    )


def _aggregate_graph(edges: DataFrame, membership: DataFrame) -> DataFrame:
    """Sum edge weights between communities; edges within a community become a self-loop."""
    collapsed = edges
    for endpoint in ("node", "other"):
        community_lookup = membership.toDF(endpoint, "community")
        collapsed = join_dimension(
            collapsed, community_lookup, endpoint, skewed_like=edges, hashed=True
        )
        collapsed = collapsed.drop(endpoint).withColumnRenamed("community", endpoint)
    return collapsed.groupBy("node", "other").agg(F.sum("weight").alias("weight"))
