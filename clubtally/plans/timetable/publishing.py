"""Publish the member-facing timetable."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    collect_list,
    isnull,
    sort_array,
    struct,
    when,
)

from clubtally.functions.week import format_clock_time, has_valid_times
from clubtally.operators.joins import join_dimension
from clubtally.plans.timetable.slots import get_teaching_pairs
from clubtally.session import together
from clubtally.sources.journal import Entry, Journal
from clubtally.sources.tables import GymTables
from clubtally.sources.workspace import materialize


def publish_timetable(tables: GymTables, journal: Journal) -> Entry:
    """Publish `timetable` partitioned by weekday and `unpublished_slots` with rejection reasons."""
    slots = _validate_slots(tables)
    rejected_slots = slots.dropna(subset="reason").select(
        *tables.timetable.columns, "reason"
    )
    activity_professors = materialize(_collect_professors_by_activity(tables))
    enriched_slots = join_dimension(
        slots.where("reason IS NULL"),
        activity_professors,
        "activity_id",
        "left",
        skewed_like=tables.timetable,
    )
    timetable = enriched_slots.select(
        "slot_id",
        "iso_weekday",
        format_clock_time("start_minute").alias("starts"),
        format_clock_time("end_minute").alias("ends"),
        "activity_id",
        "activity_name",
        "room_id",
        "room_name",
        coalesce("professors", array()).alias("professors"),
    )
    with journal.publish() as entry, together(journal.spark) as submit:
        submit(entry.write, "timetable", timetable, ["iso_weekday"])
        submit(entry.write, "unpublished_slots", rejected_slots)
    return entry


def _validate_slots(tables: GymTables) -> DataFrame:
    activities = tables.activities.selectExpr("*", "true AS has_activity")
    rooms = tables.rooms.selectExpr("*", "true AS has_room")
    slots = join_dimension(tables.timetable, activities, "activity_id", "left")
    slots = join_dimension(
        slots, rooms, "room_id", "left", skewed_like=tables.timetable
    )
    reason = (
        when(isnull("has_activity"), "unknown_activity")
        .when(isnull("has_room"), "unknown_room")
        .when(~has_valid_times(), "invalid_times")
    )
    return slots.withColumn("reason", reason)


def _collect_professors_by_activity(tables: GymTables) -> DataFrame:
    professor = struct("professor_id", "professor_name")
    teaching = get_teaching_pairs(tables)
    return (
        join_dimension(
            teaching, tables.professors, "professor_id", skewed_like=tables.teaches
        )
        .groupBy("activity_id")
        .agg(sort_array(collect_list(professor)).alias("professors"))
    )
