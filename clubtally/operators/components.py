"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from collections.abc import Iterator
from itertools import batched, chain
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, min_by, xxhash64

from clubtally.operators.joins import join_dimension
from clubtally.operators.rows import fits_broadcast
from clubtally.sources.workspace import materialize, materialize_with_count

EDGES_PER_TASK = 200_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return the `component` of each `node` connected to another by bigint columns `a` and `b`.

    A component is identified by one of its nodes. Each iteration contracts nodes into a local
    representative chosen by hash. This shrinks even a long path by a constant fraction, so the
    iteration count is logarithmic in the graph size and each is cheaper than the last. No task
    holds more than `edges_per_task` edges at a time.
    """
    mappings = []
    edges, n_edges = materialize_with_count(_normalize_edges(edges))
    while n_edges:
        coalesced_edges = edges.coalesce(ceil(n_edges / edges_per_task))
        representatives = materialize(
            _find_local_representatives(coalesced_edges, len(mappings), edges_per_task)
        )
        mappings.append(representatives)
        if n_edges <= edges_per_task:
            break
        contracted = edges
        for endpoint in ("a", "b"):
            contracted = join_dimension(
                contracted,
                representatives.toDF(endpoint, "leader"),
                endpoint,
                skewed_like=edges,
            )
            contracted = contracted.drop(endpoint).withColumnRenamed("leader", endpoint)
        edges, n_edges = materialize_with_count(_normalize_edges(contracted))

    components = (mappings.pop() if mappings else edges).toDF("node", "component")
    for representatives in reversed(mappings):
        resolved = join_dimension(
            representatives, components.toDF("leader", "component"), "leader", "left"
        )
        components = materialize(
            resolved.select("node", coalesce("component", "leader").alias("component"))
        )
    return components


def _normalize_edges(edges: DataFrame) -> DataFrame:
    edges = edges.coalesce(1) if fits_broadcast(edges) else edges
    return (
        edges.where("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _find_local_representatives(
    edges: DataFrame, seed: int, batch_size: int
) -> DataFrame:
    """Map each node to the lowest-hash node it is connected to within any single batch of edges."""

    def union_find_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        parents = {}

        def find_root(node):
            while (parent := parents.setdefault(node, node)) != node:
                parents[node] = node = parents[parent]
            return node

        edge_rows = chain.from_iterable(
            zip(*batch.to_pydict().values()) for batch in batches
        )
        for batch in batched(edge_rows, batch_size):
            parents.clear()
            for rank_a, a, rank_b, b in batch:
                low_root, high_root = sorted(
                    (find_root((rank_a, a)), find_root((rank_b, b)))
                )
                parents[high_root] = low_root
            rows = [(node[1], *find_root(node)) for node in parents]
            columns = [pa.array(column, pa.int64()) for column in zip(*rows)]
            yield pa.record_batch(columns, names=["node", "rank", "leader"])

    ranked_edges = edges.select(
        xxhash64("a", lit(seed)).alias("rank_a"),
        "a",
        xxhash64("b", lit(seed)).alias("rank_b"),
        "b",
    )
    candidates = ranked_edges.mapInArrow(
        union_find_batches, "node bigint, rank bigint, leader bigint"
    )
    return candidates.groupBy("node").agg(min_by("leader", "rank").alias("leader"))
