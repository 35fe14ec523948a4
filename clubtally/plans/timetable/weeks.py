"""Weekly member schedules and professor workloads."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    coalesce,
    col,
    collect_list,
    count,
    flatten,
    greatest,
    lit,
    size,
    sort_array,
    struct,
)

from clubtally.functions.week import MINUTES_PER_DAY, slot_minutes
from clubtally.operators.joins import join_dimension
from clubtally.operators.overlap import union_sizes
from clubtally.operators.rows import union_all
from clubtally.plans.membership.register import (
    get_enrolled_pairs,
    join_pairs_to_activities,
)
from clubtally.plans.timetable.slots import known_teaching, valid_slots
from clubtally.session import run_concurrently
from clubtally.sources.tables import GymTables
from clubtally.sources.workspace import materialize


def build_member_weekly_schedule(tables: GymTables) -> DataFrame:
    """Return each member's slots in chronological order, training day count and busy minutes."""
    sort_columns = ("iso_weekday", "start_minute", "slot_id")
    slot = struct(*sort_columns, "end_minute", "activity_id", "room_id")
    slots_by_activity = (
        valid_slots(tables)
        .dropna(subset="activity_id")
        .groupBy("activity_id")
        .agg(collect_list(slot).alias("slots"))
    )
    return (
        join_pairs_to_activities(tables, slots_by_activity)
        .groupBy("member_id")
        .agg(sort_array(flatten(collect_list("slots"))).alias("slots"))
        .withColumns(
            {
                "n_days": size(array_distinct("slots.iso_weekday")),
                "busy_minutes": _minutes_covered(col("slots")),
            }
        )
    )


def compute_professor_workload(tables: GymTables) -> DataFrame:
    """Count activities, solo-taught activities, slots, minutes and distinct members per professor."""
    teaching_pairs, enrolled_pairs = run_concurrently(
        tables.teaches.sparkSession,
        materialize,
        [known_teaching(tables), get_enrolled_pairs(tables.enrollments)],
    )
    slots = valid_slots(tables).select("activity_id", slot_minutes().alias("minutes"))
    activity_metrics = (
        union_all([teaching_pairs, slots])
        .groupBy("activity_id")
        .agg(
            lit(1).alias("n_activities"),
            (count("professor_id") == 1).cast("int").alias("n_sole_activities"),
            count("minutes").alias("n_slots"),
            F.sum("minutes").alias("weekly_minutes"),
        )
    )
    member_counts = union_sizes(
        teaching_pairs, enrolled_pairs, "professor_id", "activity_id", "member_id"
    )
    metric_columns = (
        "n_activities",
        "n_sole_activities",
        "n_slots",
        "weekly_minutes",
        "n_members",
    )
    partial_metrics = [
        tables.professors.select("professor_id"),
        join_dimension(teaching_pairs, activity_metrics, "activity_id"),
        member_counts.withColumnRenamed("n_reached", "n_members"),
    ]
    return (
        union_all(partial_metrics)
        .groupBy("professor_id")
        .agg(
            *(
                coalesce(F.sum(column), lit(0)).alias(column)
                for column in metric_columns
            )
        )
    )


def _minutes_covered(sorted_slots: Column) -> Column:
    """Sum the minutes covered by slots sorted by start time, counting overlaps only once."""

    def make_accumulator(max_end: Column, total_minutes: Column) -> Column:
        return struct(max_end.alias("reached"), total_minutes.alias("covered"))

    def merge_slot(acc: Column, slot: Column) -> Column:
        day_offset = slot["iso_weekday"] * MINUTES_PER_DAY
        start = greatest(day_offset + slot["start_minute"], acc["reached"])
        end = greatest(day_offset + slot["end_minute"], acc["reached"])
        return make_accumulator(end, acc["covered"] + end - start)

    return aggregate(sorted_slots, make_accumulator(lit(0), lit(0)), merge_slot)[
        "covered"
    ]
