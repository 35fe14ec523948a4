import math

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, last, row_number

from clubtally.operators import ordered
from clubtally.operators.quantiles import exact_percentiles
from tests.support import create_df, largest_task_share, settings, tuples


@pytest.fixture(autouse=True)
def many_slices(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        yield


@pytest.fixture
def rows(spark):
    """Return two groups that span many partitions, with long runs of nulls, and many small groups."""
    return spark.range(6_000).selectExpr(
        "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id % 50 END AS key",
        "if(id % 11 = 0, null, id div 100) AS time",
        "id",
        "if(id % 997 < 3, hash(id) % 100, null) AS value",
    )


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_aggregates_match_plain_window(rows, keys):
    value = col("value")
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("time", "id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    aggregates = (F.sum(value), F.max(value), last(value, ignorenulls=True))
    result_df = ordered.running(
        rows,
        keys,
        ["time", "id"],
        total=ordered.sum_before(value),
        most=ordered.max_before(value),
        latest=ordered.last_before(value),
    )
    assert tuples(result_df) == tuples(
        rows.select("*", *(agg.over(preceding_window) for agg in aggregates))
    )


def test_row_numbering_distributes_single_group_across_tasks(spark):
    numbered_df = ordered.numbered(spark.range(6_000), [], ["id"], "place")
    assert tuples(numbered_df) == [(n, n + 1) for n in range(6_000)]
    assert largest_task_share(numbered_df) < 1 / 2


@pytest.mark.parametrize("is_profiled", [True, False])
def test_row_numbers_and_group_sizes_match_plain_window(rows, is_profiled):
    """With a key profile, the two large groups are range-partitioned; one has a null key."""
    window = Window.partitionBy("key")
    expected_cols = (
        row_number().over(window.orderBy("time", "id")),
        count("*").over(window),
    )
    profile = rows if is_profiled else None
    numbered_df = ordered.numbered(
        rows, ["key"], ["time", "id"], "place", "size", profile
    )
    assert numbered_df.columns == [*rows.columns, "place", "size"]
    assert tuples(numbered_df) == tuples(rows.select("*", *expected_cols))


def test_join_by_row_number_leaves_extra_left_rows_unmatched(spark):
    left_df = create_df(spark, "key guest", [(1, "b"), (1, "a"), (1, "c"), (2, "d")])
    right_df = create_df(spark, "key seat", [(1, 20), (1, 10), (3, 30)])
    joined_df = ordered.join_by_row_number(
        left_df, right_df, ["key"], ["guest"], ["seat"]
    )
    assert tuples(joined_df) == [
        (1, "a", 10),
        (1, "b", 20),
        (1, "c", None),
        (2, "d", None),
    ]


@pytest.fixture(params=["id", "if(id % 3 = 0, 1, id)"], ids=["light", "heavy"])
def skewed_like(request, spark):
    return spark.range(100_000).selectExpr(f"{request.param} AS key")


def test_as_of_join_uses_last_non_null_value_at_or_before_event(spark, skewed_like):
    versions = [
        (1, None, None, 5),
        (1, 10, 9, 6),
        (1, 10, 8, 7),
        (1, 20, 1, None),
        (2, 30, 1, 8),
    ]
    events = [(1, 9, 1), (1, 10, 2), (1, 25, 3), (2, 29, 4), (3, 50, 5)]
    joined_df = ordered.join_as_of(
        create_df(spark, "key time serial", events),
        create_df(spark, "key time serial price", versions),
        ["key"],
        "time",
        "serial",
        skewed_like,
    )
    assert [row[-1] for row in tuples(joined_df)] == [5, 6, 6, None, None]


def test_state_runs_end_at_nulls_and_state_changes(spark, skewed_like):
    states = [None, "a", "a", "b", None, None, "b", "b"]
    states_df = create_df(
        spark, "key time state", [(1, time, state) for time, state in enumerate(states)]
    )
    runs_df = ordered.collapse_state_runs(
        states_df, ["key"], ["time"], "state", "time", skewed_like
    )
    assert tuples(runs_df) == [
        (1, 1, "a", 1, 3),
        (1, 2, "b", 3, 4),
        (1, 3, "b", 6, None),
    ]


def test_exact_percentiles_use_nearest_rank(spark):
    groups = {
        1: [n * n % 101 for n in range(1_000)],
        2: [4],
        3: [1, 2],
        None: [5, 5, 5, 9],
    }
    df = create_df(
        spark, "key value", [(key, v) for key, values in groups.items() for v in values]
    )
    histogram_df = df.groupBy("key", "value").count()
    percentiles_df = exact_percentiles(
        histogram_df, ["key"], "value", "count", low=25, mid=50, high=95
    )
    assert {key: values for key, *values in tuples(percentiles_df)} == {
        key: [
            sorted(values)[math.ceil(p * len(values) / 100) - 1] for p in (25, 50, 95)
        ]
        for key, values in groups.items()
    }
