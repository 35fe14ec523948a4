"""Approximate distinct member counts from HyperLogLog sketches, unaffected by duplicate rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    date_add,
    date_from_unix_date,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    sequence,
    when,
)

from clubtally.functions.utc import utc_day
from clubtally.operators.joins import join_dimension
from clubtally.operators.rows import union_all
from clubtally.plans.membership.register import HAS_BOTH_IDS
from clubtally.sources.journal import Entry, Journal
from clubtally.sources.tables import GymTables
from clubtally.sources.workspace import materialize

# 2 ** 14 registers give a standard error of 0.8% and use at most 16 kB per sketch.
SKETCH_PRECISION = 14
ROLLING_DAYS = (1, 7, 30)


def publish_activity_sketches(tables: GymTables, journal: Journal) -> Entry:
    """Publish `activity_sketches`, with one `sketch` of each activity's members."""
    enrollments = tables.enrollments.where(HAS_BOTH_IDS)
    with journal.publish() as entry:
        entry.write(
            "activity_sketches",
            enrollments.groupBy("activity_id").agg(_member_sketch()),
        )
    return entry


def estimate_member_reach(sketches: DataFrame, tables: GymTables) -> DataFrame:
    """Estimate distinct members per activity, room and professor without scanning enrollments."""
    scopes = union_all(
        table.selectExpr(
            f"'{scope}' AS scope_name", f"{scope}_id AS scope_id", "activity_id"
        )
        for scope, table in (("room", tables.timetable), ("professor", tables.teaches))
    ).dropna()
    merged_sketches = (
        join_dimension(scopes.distinct(), sketches, "activity_id", skewed_like=scopes)
        .groupBy("scope_name", "scope_id")
        .agg(hll_union_agg("sketch").alias("sketch"))
    )
    return merged_sketches.union(
        sketches.selectExpr("'activity'", "activity_id", "sketch")
    ).select(
        "scope_name", "scope_id", hll_sketch_estimate("sketch").alias("approx_members")
    )


def estimate_rolling_members(tables: GymTables) -> DataFrame:
    """Estimate rolling 1, 7 and 30-day distinct members for each day from first to last sign-up."""
    signups = tables.enrollments.where(HAS_BOTH_IDS).dropna(subset="enrolled_at")
    daily_sketches = materialize(
        signups.groupBy(utc_day("enrolled_at").alias("day")).agg(_member_sketch())
    )
    calendar = daily_sketches.selectExpr(
        "explode(sequence(unix_date(min(day)), unix_date(max(day)))) AS n"
    )

    def estimate_window(n_days: int) -> Column:
        merged_sketch = hll_union_agg(when(col("age") < n_days, col("sketch")))
        return hll_sketch_estimate(merged_sketch).alias(f"members_{n_days}d")

    estimates = (
        daily_sketches.withColumn(
            "age", explode(sequence(lit(0), lit(max(ROLLING_DAYS) - 1)))
        )
        .groupBy(date_add("day", "age").alias("signup_day"))
        .agg(*(estimate_window(n_days) for n_days in ROLLING_DAYS))
    )
    date_spine = calendar.select(date_from_unix_date("n").alias("signup_day"))
    return date_spine.join(estimates, "signup_day", "left").fillna(0)


def _member_sketch() -> Column:
    return hll_sketch_agg("member_id", SKETCH_PRECISION).alias("sketch")
