"""Filters and basic reports for timetable slots and teaching assignments."""

from pyspark.sql import DataFrame

from clubtally.functions.week import has_valid_times
from clubtally.operators.joins import join_dimension, join_children
from clubtally.sources.tables import GymTables

SLOT_TIME_COLUMNS = ["iso_weekday", "start_minute", "end_minute"]


def valid_slots(tables: GymTables) -> DataFrame:
    """Return slots with valid times, without validating their room or activity."""
    return tables.timetable.where(has_valid_times())


def get_slots_with_room(tables: GymTables) -> DataFrame:
    """Return valid slots whose room exists."""
    return join_dimension(
        valid_slots(tables), tables.rooms.select("room_id"), "room_id", "left_semi"
    )


def get_slots_without_room(tables: GymTables) -> DataFrame:
    """Return valid slots whose `room_id` is null or has no match in `rooms`."""
    return join_dimension(
        valid_slots(tables), tables.rooms.select("room_id"), "room_id", "left_anti"
    )


def get_teaching_pairs(tables: GymTables) -> DataFrame:
    """Return distinct non-null (professor, activity) pairs, without checking foreign keys."""
    return tables.teaches.dropna().distinct()


def known_teaching(tables: GymTables) -> DataFrame:
    """Return teaching pairs whose professor and activity both exist."""
    pairs = get_teaching_pairs(tables)
    for parent_df, join_key in (
        (tables.professors, "professor_id"),
        (tables.activities, "activity_id"),
    ):
        pairs = join_dimension(
            pairs,
            parent_df.select(join_key),
            join_key,
            "left_semi",
            skewed_like=tables.teaches,
        )
    return pairs


def get_activity_timetable(tables: GymTables) -> DataFrame:
    """Left join activities to their slots, including invalid slots."""
    activity_names = tables.activities.select("activity_id", "activity_name")
    slots = tables.timetable.select("activity_id", "slot_id", *SLOT_TIME_COLUMNS)
    return join_children(activity_names, slots, "activity_id")


def get_timetable_rooms(tables: GymTables) -> DataFrame:
    """Inner join all slots, including invalid ones, to `rooms` to add the room name."""
    return join_dimension(tables.timetable, tables.rooms, "room_id").select(
        "slot_id", "activity_id", *SLOT_TIME_COLUMNS, "room_id", "room_name"
    )


def get_professor_activities(tables: GymTables) -> DataFrame:
    """Left join professors to the activities they teach, ignoring unknown activities."""
    activity_names = tables.activities.select("activity_id", "activity_name")
    assignments = join_dimension(
        get_teaching_pairs(tables),
        activity_names,
        "activity_id",
        skewed_like=tables.teaches,
    )
    return join_children(
        tables.professors, assignments, "professor_id", skewed_like=tables.teaches
    )
