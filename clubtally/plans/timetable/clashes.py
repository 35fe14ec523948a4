"""Detect double-booked rooms, professors and members."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from clubtally.operators.intervals import find_overlapping_pairs, drop_non_overlapping
from clubtally.operators.joins import join_many_to_many, join_dimension
from clubtally.operators.skew import split_by_hot_keys
from clubtally.plans.membership.register import select_enrollment_keys
from clubtally.plans.timetable.slots import (
    SLOT_TIME_COLUMNS,
    get_teaching_pairs,
    valid_slots,
)
from clubtally.sources.tables import GymTables
from clubtally.sources.workspace import materialize


def find_room_clashes(tables: GymTables) -> DataFrame:
    """Return the pairs of slots that overlap in the same room."""
    slots = (
        valid_slots(tables)
        .dropna(subset="room_id")
        .select("room_id", "slot_id", *SLOT_TIME_COLUMNS)
    )
    return find_overlapping_pairs(slots, ["room_id"], ["slot_id"]).selectExpr(
        "a.slot_id AS slot_a",
        "b.slot_id AS slot_b",
        "room_id",
        "iso_weekday",
        "overlap_start",
        "overlap_minutes",
    )


def find_professor_clashes(tables: GymTables) -> DataFrame:
    """Return each professor's overlapping slot pairs and whether either activity is co-taught."""
    teaching = get_teaching_pairs(tables)
    staffing = teaching.groupBy("activity_id").agg((count("*") > 1).alias("is_shared"))
    slots = join_dimension(valid_slots(tables), staffing, "activity_id")
    professor_slots = join_many_to_many(slots, teaching, "activity_id").select(
        "professor_id", "slot_id", *SLOT_TIME_COLUMNS, "is_shared"
    )
    return find_overlapping_pairs(
        materialize(professor_slots), ["professor_id"], ["slot_id"]
    ).selectExpr(
        "professor_id",
        "a.slot_id AS slot_a",
        "b.slot_id AS slot_b",
        "iso_weekday",
        "overlap_minutes",
        "a.is_shared OR b.is_shared AS has_colleague",
    )


def find_member_clashes(tables: GymTables) -> DataFrame:
    """Return each member's overlapping activity pairs, with clash count and total overlap minutes.

    An activity's slots with identical times, such as at multiple sites, are pre-aggregated into
    one row with a count to limit fan-out in the join to members.
    """
    activity_times = (
        valid_slots(tables)
        .groupBy("activity_id", *SLOT_TIME_COLUMNS)
        .agg(count("*").alias("n_slots"))
    )
    enrollments = select_enrollment_keys(tables.enrollments)
    regular_rows, hot_rows = split_by_hot_keys(
        enrollments.distinct(), ["member_id"], skewed_like=enrollments
    )
    member_slots = drop_non_overlapping(
        join_many_to_many(regular_rows, activity_times, "activity_id", enrollments),
        ["member_id"],
    )
    if hot_rows is not None:
        member_slots = member_slots.unionByName(
            join_many_to_many(hot_rows, activity_times, "activity_id")
        )
    return (
        find_overlapping_pairs(
            materialize(member_slots), ["member_id"], ["activity_id"]
        )
        .selectExpr(
            "member_id",
            "a.activity_id AS activity_a",
            "b.activity_id AS activity_b",
            "a.n_slots * b.n_slots AS n_clashes",
            "overlap_minutes",
        )
        .where("activity_a < activity_b")
        .groupBy("member_id", "activity_a", "activity_b")
        .agg(
            F.sum("n_clashes").alias("n_clashes"),
            F.sum(col("n_clashes") * col("overlap_minutes")).alias("overlap_minutes"),
        )
    )
