"""Monthly membership growth per activity."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    explode,
    lag,
    lead,
    lit,
    months_between,
    sequence,
)

from clubtally.functions.utc import utc_month
from clubtally.plans.membership.register import get_first_enrollments
from clubtally.sources.tables import GymTables
from clubtally.sources.workspace import materialize_with_metrics


def signup_growth(tables: GymTables) -> DataFrame:
    """Count new and cumulative members per activity and month.

    Each series runs from the activity's first month to the latest month overall, with gaps filled.
    """
    monthly_counts, metrics = materialize_with_metrics(
        get_first_enrollments(tables.enrollments.dropna(subset="enrolled_at"))
        .groupBy("activity_id", utc_month("first_enrolled_at").alias("busy_month"))
        .count(),
        latest=F.max("busy_month"),
    )
    next_active_month = lead("busy_month").over(
        Window.partitionBy("activity_id").orderBy("busy_month")
    )
    gap_end = coalesce(add_months(next_active_month, -1), lit(metrics["latest"]))
    gap_filled = (
        monthly_counts.withColumn(
            "n_quiet", months_between(gap_end, "busy_month").cast("int")
        )
        .withColumn("n_after", explode(sequence(lit(0), "n_quiet")))
        .selectExpr(
            "activity_id",
            "add_months(busy_month, n_after) AS month_start",
            "if(n_after = 0, count, 0) AS new_members",
        )
    )
    month_window = Window.partitionBy("activity_id").orderBy("month_start")
    return gap_filled.withColumns(
        {
            "total_members": F.sum("new_members").over(month_window),
            "change_on_previous": col("new_members")
            - lag("new_members").over(month_window),
        }
    )
