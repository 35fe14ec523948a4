import pytest

from clubtally.operators.skew import KeyProfile, find_hot_keys
from tests.support import rows_per_task, settings


@pytest.mark.parametrize("n_tasks", [12, 300])
@pytest.mark.parametrize(("n_sampled", "heavy_rows"), [(1, []), (10_000, [1_000_000])])
def test_sample_aggregation_is_balanced_across_tasks(
    spark, n_tasks, n_sampled, heavy_rows
):
    """The hot key, if any, is a quarter of the sample, and every other key occurs once."""
    sample_df = spark.range(0, 40_000, 1, 2).selectExpr(
        f"greatest(id, {n_sampled - 1}) AS key"
    )
    spark_conf = {"spark.sql.shuffle.partitions": str(n_tasks)}
    with settings(spark, spark_conf), rows_per_task(spark) as task_sizes:
        hot_keys = find_hot_keys(["key"], KeyProfile(["key"], lambda: sample_df))
    assert [(key.n_pieces, *key.n_rows) for key in hot_keys] == [
        (n_tasks, n) for n in heavy_rows
    ]
    assert max(task_sizes) <= 40_000 / n_tasks
