"""Running aggregates, row numbers and as-of joins over groups of any size.

A standard window sorts each group in a single task. `running` first range-partitions the rows
evenly over the full sort order, so a large group spans many partitions. Each partition is scanned
independently, then combined with the group's aggregates from preceding partitions.

Range partitioning costs an extra shuffle and a write. Functions given `skewed_like`, a cheap table
with a similar key distribution to the input, therefore apply it only to hot keys.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    isnotnull,
    last,
    lead,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    stack,
    struct,
    when,
)

from clubtally.operators.joins import join_dimension
from clubtally.operators.rows import repartition_for_compute, union_all
from clubtally.operators.skew import SkewSource, split_by_hot_keys
from clubtally.session import get_shuffle_partitions, together
from clubtally.sources.workspace import materialize

ROWS_PER_SORT = 1_000_000


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of `value` over the preceding rows of a group; null if there are none."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def sum_before(value: Column) -> RunningAggregate:
    """Define a running sum over the preceding rows."""
    return RunningAggregate(
        value, F.sum, lambda earlier, later: coalesce(earlier + later, earlier, later)
    )


def max_before(value: Column) -> RunningAggregate:
    """Define a running maximum over the preceding rows."""
    return RunningAggregate(value, F.max, greatest)


def last_before(value: Column) -> RunningAggregate:
    """Define an aggregate that takes the last non-null value from the preceding rows."""
    return RunningAggregate(
        value,
        lambda column: last(column, ignorenulls=True),
        lambda earlier, later: coalesce(later, earlier),
    )


def running(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    **measures: RunningAggregate,
) -> DataFrame:
    """Add or replace one running aggregate column per measure, grouped by `keys`.

    The `order` columns sort ascending with nulls first and must uniquely identify a group's rows.
    """
    local_measures = {f"_local_{name}": measure for name, measure in measures.items()}
    partitioned = (
        rows.repartitionByRange(*keys, *order)
        .withColumn("_slice", spark_partition_id())
        .repartitionById(get_shuffle_partitions(rows.sparkSession), "_slice")
    )
    local_aggregates = materialize(
        _running_over_window(partitioned, ["_slice", *keys], order, **local_measures)
    )

    group_key = _group(keys)
    prefix_aggregates = _partition_prefix_aggregates(
        local_aggregates, group_key, order, measures
    )
    join_condition = (col("_slice") == col("_into_slice")) & (
        group_key == col("_group")
    )
    return local_aggregates.join(
        broadcast(prefix_aggregates), join_condition, "left"
    ).select(
        *(column for column in rows.columns if column not in measures),
        *(
            measure.combine(col(f"_carried_{name}"), col(f"_local_{name}")).alias(name)
            for name, measure in measures.items()
        ),
    )


def with_skew_aware_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    skewed_like: SkewSource,
    **measures: RunningAggregate,
) -> DataFrame:
    """Add running aggregates like `running`, but range-partition only the hot keys."""

    def add_aggregates(subset: DataFrame, is_hot: bool) -> DataFrame:
        return (running if is_hot else _running_over_window)(
            subset, keys, order, **measures
        )

    return _process_by_skew(rows, keys, skewed_like, add_aggregates)


def numbered(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    name: str,
    size: str | None = None,
    skewed_like: SkewSource | None = None,
) -> DataFrame:
    """Add consecutive 1-based row numbers per group as `name`, and optionally its count as `size`."""

    def add_row_numbers(subset: DataFrame, is_hot: bool) -> DataFrame:
        if is_hot and (skewed_like is not None or not keys):
            return _add_partitioned_row_numbers(subset, keys, order, name, size)
        add_aggregates = running if is_hot else _running_over_window
        numbered_rows = add_aggregates(
            subset, keys, order, **{name: sum_before(lit(1))}
        )
        numbered_rows = numbered_rows.withColumn(name, coalesce(name, lit(0)) + 1)
        if not size:
            return numbered_rows
        if not is_hot:
            return numbered_rows.withColumn(
                size, count("*").over(Window.partitionBy(*keys))
            )
        numbered_rows = numbered_rows.withColumn("_group", _group(keys))
        group_sizes = materialize(
            numbered_rows.groupBy("_group").agg(count("*").alias(size))
        )
        return join_dimension(numbered_rows, group_sizes, "_group").drop("_group")

    return _process_by_skew(rows, keys, skewed_like, add_row_numbers)


def join_by_row_number(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_order: Sequence[str],
    right_order: Sequence[str],
) -> DataFrame:
    """Left join the n-th left row of each group to the n-th right row of the same group."""
    with together(left.sparkSession) as submit:
        left_future = submit(numbered, left, keys, left_order, "_no")
        right_future = submit(numbered, right, keys, right_order, "_no")
    return (
        left_future.result()
        .join(right_future.result(), [*keys, "_no"], "left")
        .drop("_no")
    )


def top_n_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    name: str,
) -> DataFrame:
    """Return the first `n` rows of each group, numbered from 1 in column `name`.

    For `n` below 1,000, Spark limits each group to `n` rows per task before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn(name, row_number).where(col(name) <= n)


def join_as_of(
    events: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    time_col: str,
    sequence_col: str,
    skewed_like: SkewSource | None = None,
) -> DataFrame:
    """Join each event to the values in effect for its key at the event time.

    Both sides have the `keys`, a `time_col` and a `sequence_col` that breaks ties. Every other
    column of `versions` is added to the events with its last non-null value at or before the
    event time. A version with a null time is treated as effective from the beginning.
    """
    value_cols = [
        column
        for column in versions.columns
        if column not in (*keys, time_col, sequence_col)
    ]
    latest_values = {column: last_before(col(column)) for column in value_cols}

    def forward_fill(subset: DataFrame, is_hot: bool) -> DataFrame:
        add_aggregates = running if is_hot else _running_over_window
        return add_aggregates(
            subset, keys, [time_col, "_is_event", sequence_col], **latest_values
        )

    timeline = union_all([events.withColumn("_is_event", lit(True)), versions])
    return (
        _process_by_skew(timeline, keys, skewed_like, forward_fill)
        .where("_is_event")
        .drop("_is_event")
    )


def collapse_state_runs(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    state_col: str,
    time_col: str,
    skewed_like: SkewSource | None = None,
) -> DataFrame:
    """Collapse each group's consecutive rows with the same state into runs; null states are gaps.

    Each run has the `keys`, a 1-based `run_no` and its `state_col`. `starts` is the `time_col` of
    its first row, and `ends` is that of the next row in another state, or null if there is none.
    Duplicate rows are allowed. Non-hot keys need one shuffle, one sort and no hash table.

    The sort uses at least one task per `ROWS_PER_SORT` rows of `skewed_like`, whose row count
    should be close to that of `rows`. A longer history thus adds tasks instead of enlarging them.
    """
    min_sort_tasks = (
        1 if skewed_like is None else ceil(skewed_like.count() / ROWS_PER_SORT)
    )
    previous_state = col("_previous")[state_col]
    closed_run_no = when(previous_state.isNotNull(), col("_n_opened"))
    opened_run_no = when(isnotnull(state_col), coalesce("_n_opened", lit(0)) + 1)
    null = lit(None)
    end_fields = (closed_run_no, null, null, time_col)
    start_fields = (opened_run_no, state_col, time_col, null)

    def collapse_runs(subset: DataFrame, is_hot: bool) -> DataFrame:
        add_aggregates = running if is_hot else _running_over_window
        subset = (
            subset.distinct()
            if is_hot
            else repartition_for_compute(subset, *keys, min_tasks=min_sort_tasks)
        )
        with_previous = add_aggregates(
            subset, keys, order, _previous=last_before(struct(state_col))
        )
        transitions = with_previous.where(~col(state_col).eqNullSafe(previous_state))
        boundaries = add_aggregates(
            transitions,
            keys,
            order,
            _n_opened=sum_before(isnotnull(state_col).cast("bigint")),
        )
        if not is_hot:
            next_transition_time = lead(time_col).over(
                Window.partitionBy(*keys).orderBy(*order)
            )
            runs = boundaries.select(
                *keys, opened_run_no, state_col, time_col, next_transition_time
            )
            return runs.toDF(*keys, "run_no", state_col, "starts", "ends").dropna(
                subset="run_no"
            )
        return (
            boundaries.select(*keys, stack(lit(2), *end_fields, *start_fields))
            .toDF(*keys, "run_no", state_col, "starts", "ends")
            .dropna(subset="run_no")
            .groupBy(*keys, "run_no")
            .agg(
                *(
                    F.max(column).alias(column)
                    for column in (state_col, "starts", "ends")
                )
            )
        )

    return _process_by_skew(rows, keys, skewed_like, collapse_runs)


def _process_by_skew(
    rows: DataFrame,
    keys: Sequence[str],
    skewed_like: SkewSource | None,
    transform: Callable[[DataFrame, bool], DataFrame],
) -> DataFrame:
    """Transform hot and non-hot keys separately. Without `skewed_like`, treat all keys as hot."""
    if skewed_like is None:
        return transform(rows, True)
    non_hot_rows, hot_rows = split_by_hot_keys(rows, keys, skewed_like)
    non_hot_result = transform(non_hot_rows, False)
    return (
        non_hot_result
        if hot_rows is None
        else non_hot_result.unionByName(transform(hot_rows, True))
    )


def _running_over_window(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    **measures: RunningAggregate,
) -> DataFrame:
    """Add running aggregates with a standard window, which processes each group in one task."""
    window = _preceding_rows_window(keys, order)
    return rows.withColumns(
        {
            name: measure.aggregate(measure.value).over(window)
            for name, measure in measures.items()
        }
    )


def _add_partitioned_row_numbers(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    name: str,
    size: str | None,
) -> DataFrame:
    """Number the rows of a bounded set of large groups in one shuffle, using partition offsets.

    The broadcast offset table has at most one row per partition plus one per group.
    """
    partitioned = rows.repartitionByRange(*keys, *order).sortWithinPartitions(
        *keys, *order
    )
    position_exprs = {
        "_slice": spark_partition_id(),
        "_place": monotonically_increasing_id(),
    }
    indexed = materialize(partitioned.withColumns(position_exprs)).withColumn(
        "_group", _group(keys)
    )
    n_preceding = coalesce(
        F.sum("n_rows").over(_preceding_rows_window(["_group"], ["_slice"])), lit(0)
    )
    offsets = (
        indexed.groupBy("_group", "_slice")
        .agg(F.min("_place").alias("first_place"), count("*").alias("n_rows"))
        .select(
            "_group",
            "_slice",
            (n_preceding + 1 - col("first_place")).alias("_offset"),
            F.sum("n_rows").over(Window.partitionBy("_group")).alias("_size"),
        )
    )
    output_exprs = {name: col("_place") + col("_offset")} | (
        {size: col("_size")} if size else {}
    )
    numbered_rows = indexed.join(broadcast(offsets), ["_group", "_slice"]).withColumns(
        output_exprs
    )
    return numbered_rows.drop("_place", *offsets.columns)


def _group(keys: Sequence[str]) -> Column:
    """Pack the keys into a struct that supports null-safe equality, even if `keys` is empty."""
    return struct(lit(0).alias("_all"), *keys)


def _preceding_rows_window(keys: Sequence[str], order: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _partition_prefix_aggregates(
    local_aggregates: DataFrame,
    group_key: Column,
    order: Sequence[str],
    measures: dict[str, RunningAggregate],
) -> DataFrame:
    """Return each partition's first group and that group's aggregates over preceding partitions."""
    inclusive_totals = struct(
        *(
            m.combine(col(f"_local_{name}"), m.value).alias(name)
            for name, m in measures.items()
        )
    )
    partition_summaries = local_aggregates.groupBy("_slice").agg(
        F.min(group_key).alias("first_group"),
        F.max(
            struct(group_key.alias("_group"), *order, inclusive_totals.alias("_totals"))
        ).alias("last"),
    )
    boundaries = partition_summaries.selectExpr(
        "_slice",
        """stack(2, false, first_group, null, true, last._group, last._totals)
           AS (is_end, _group, totals)""",
    )
    window = _preceding_rows_window(["_group"], ["_slice", "is_end"])
    prefix_exprs = {
        f"_carried_{name}": measure.aggregate(col("totals")[name]).over(window)
        for name, measure in measures.items()
    }
    return (
        boundaries.withColumns(prefix_exprs)
        .where("NOT is_end")
        .select(col("_slice").alias("_into_slice"), "_group", *prefix_exprs)
    )
