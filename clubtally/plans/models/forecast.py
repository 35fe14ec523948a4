"""Forecast weekly sign-ups per activity."""

from math import log

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    lit,
    median,
    sequence,
    try_divide,
    when,
)

from clubtally.plans.models.holdout import HELD_OUT_WEEKS, split_by_time
from clubtally.sources.journal import Entry, Journal
from clubtally.sources.tables import GymTables
from clubtally.sources.workspace import materialize

# Half-life of the exponential decay applied to sign-ups when estimating an activity's share.
HALF_LIFE_WEEKS = 12
# The chain-wide level is the median weekly total over this many recent weeks.
LEVEL_WEEKS = 4


def forecast_weekly_signups(history: DataFrame) -> DataFrame:
    """Return a `forecast` per activity, given its `count` of new members per `weeks_ago`.

    Weekly counts per activity are too noisy to forecast directly. Instead, estimate each
    activity's share of sign-ups from its full history and multiply it by the recent chain-wide
    level, which captures seasonality. The forecast is the median of a Poisson distribution with
    that rate, since the median minimizes absolute error.
    """
    weekly_totals = history.groupBy("weeks_ago").agg(F.sum("count").alias("total"))
    level = (
        weekly_totals.orderBy("weeks_ago")
        .limit(LEVEL_WEEKS)
        .agg(median("total"))
        .scalar()
    )
    decayed_sum = F.sum(col("count") * F.pow(0.5, col("weeks_ago") / HALF_LIFE_WEEKS))
    rate = try_divide(col("weight"), history.agg(decayed_sum).scalar()) * level
    poisson_median = when(rate > log(2), floor(rate + 1 / 3)).otherwise(0.0)
    return (
        history.groupBy("activity_id")
        .agg(decayed_sum.alias("weight"))
        .select("activity_id", poisson_median.alias("forecast"))
    )


def backtest_forecast(tables: GymTables, journal: Journal) -> Entry:
    """Forecast the latest four weeks from earlier data and publish `forecast` with the actuals.

    The entry's notes record the total absolute error of the forecast and of a naive baseline that
    repeats the last training week.
    """
    history, actuals = (
        pairs.dropna(subset="weeks_ago").groupBy("activity_id", "weeks_ago").count()
        for pairs in split_by_time(tables.enrollments)
    )
    history = materialize(history)
    forecast_with_actuals = (
        forecast_weekly_signups(history)
        .withColumn("weeks_ago", explode(sequence(lit(0), lit(HELD_OUT_WEEKS - 1))))
        .join(actuals, ["activity_id", "weeks_ago"], "left")
        .selectExpr(
            "activity_id",
            f"{HELD_OUT_WEEKS} - weeks_ago AS week_no",
            "coalesce(count, 0) AS actual",
            "forecast",
        )
    )
    naive_baseline = history.where(col("weeks_ago") == HELD_OUT_WEEKS)
    with journal.publish() as entry:
        entry.write("forecast", forecast_with_actuals)
        errors = (
            entry.read("forecast")
            .join(naive_baseline, "activity_id", "left")
            .selectExpr(
                "sum(abs(actual - forecast)) AS absolute_error",
                "sum(abs(actual - coalesce(count, 0))) AS last_week_error",
            )
        )
        entry.notes.update(errors.first().asDict())
    return entry
