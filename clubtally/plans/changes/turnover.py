"""Point-in-time join and leave counts per activity, and turnover around fee changes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, lit, unix_micros, when

from clubtally.functions.utc import MICROS_PER_DAY
from clubtally.operators.ordered import (
    last_before,
    with_skew_aware_running_aggregates,
    sum_before,
)
from clubtally.operators.rows import union_all
from clubtally.plans.changes import versions
from clubtally.plans.membership.register import ENROLLMENT_KEY
from clubtally.sources.tables import GymTables
from clubtally.sources.workspace import materialize

RESPONSE_WINDOW_DAYS = 14


def with_turnover(cutoffs: DataFrame, tables: GymTables) -> DataFrame:
    """Add cumulative `n_joined` and `n_left` for each row's activity strictly before its `micros`.

    Snapshot enrollments count as joins that precede all events. Duplicate joins and leaves with no
    active enrollment are ignored, so `n_joined - n_left` is the number of enrolled members.
    """
    states = with_skew_aware_running_aggregates(
        versions.enrollment_versions(tables).distinct(),
        ENROLLMENT_KEY,
        versions.VERSION_ORDER,
        tables.enrollment_changes,
        was_enrolled=last_before(col("is_enrolled")),
    )
    is_join = col("is_enrolled")
    transitions = (
        states.where("is_enrolled != (was_enrolled IS TRUE)")
        .groupBy("activity_id", unix_micros("changed_at").alias("micros"))
        .agg(count_if(is_join).alias("joins"), count_if(~is_join).alias("leaves"))
    )
    timeline = materialize(union_all([cutoffs, transitions]))
    # Cutoff rows have null `joins`, so they sort before transitions with the same timestamp.
    order_by = ["micros", "joins", *cutoffs.drop("activity_id", "micros").columns]
    totals = {"n_joined": sum_before(col("joins")), "n_left": sum_before(col("leaves"))}
    return (
        with_skew_aware_running_aggregates(
            timeline, ["activity_id"], order_by, timeline, **totals
        )
        .where("joins IS NULL")
        .select(*cutoffs.columns, *totals)
        .fillna(0, subset=list(totals))
    )


def fee_change_response(
    tables: GymTables, window_days: int = RESPONSE_WINDOW_DAYS
) -> DataFrame:
    """Return each fee change with the member count at that time and the turnover before and after.

    Only the last change per activity and timestamp counts, and no-op changes are dropped. Both
    windows span `window_days`, with an inclusive start and an exclusive end.
    """
    fee_versions = versions.price_versions(tables).where(
        "change_id IS NULL OR extra_fee IS NOT NULL"
    )
    fees = versions.latest(
        fee_versions.select("activity_id", *versions.VERSION_ORDER, "extra_fee"),
        ["activity_id", "changed_at"],
    )
    changes = (
        with_skew_aware_running_aggregates(
            fees,
            ["activity_id"],
            ["changed_at"],
            tables.price_changes,
            old_fee=last_before(col("extra_fee")),
        )
        .where("change_id IS NOT NULL AND old_fee IS DISTINCT FROM extra_fee")
        .selectExpr(
            "change_id", "activity_id", "changed_at", "old_fee", "extra_fee AS new_fee"
        )
    )
    cutoffs = changes.withColumn("step", explode(lit([-1, 0, 1]))).withColumn(
        "micros",
        unix_micros("changed_at") + col("step") * (window_days * MICROS_PER_DAY),
    )

    def total_at(step: int, total_col: str) -> Column:
        return F.max(when(col("step") == step, col(total_col)))

    return (
        with_turnover(cutoffs, tables)
        .groupBy(*changes.columns)
        .agg(
            (total_at(0, "n_joined") - total_at(0, "n_left")).alias("n_members"),
            (total_at(0, "n_joined") - total_at(-1, "n_joined")).alias("joins_before"),
            (total_at(0, "n_left") - total_at(-1, "n_left")).alias("leaves_before"),
            (total_at(1, "n_joined") - total_at(0, "n_joined")).alias("joins_after"),
            (total_at(1, "n_left") - total_at(0, "n_left")).alias("leaves_after"),
        )
    )
