import numpy as np
import pytest

from clubtally.operators.linear import solve_symmetric
from tests.support import track_rows_shuffled, settings, tuples

N_NODES = 200


def test_iteration_shuffles_few_rows_per_node_regardless_of_partition_count(spark):
    entries_df = spark.range(N_NODES**2).selectExpr(
        "0 kind",
        f"id div {N_NODES} node",
        "0 other_kind",
        f"id % {N_NODES} other",
        "-1L value",
    )
    nodes_df = spark.range(N_NODES).selectExpr(
        "0 kind", "id node", "300 diagonal", "id target"
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "64"}), track_rows_shuffled(
        spark
    ) as shuffle_counts:
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            solution = tuples(
                solve_symmetric(entries_df.where("node != other"), nodes_df, 1e-9)
            )
    expected = np.linalg.solve(301 * np.eye(N_NODES) - 1, np.arange(N_NODES))
    assert [row[-1] for row in solution] == pytest.approx(expected)
    # Matrix entries are shuffled only during the initial partitioning.
    assert sum(count > 30 * N_NODES for count in shuffle_counts) == 2
