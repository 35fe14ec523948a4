"""Entry points for the timetable."""

from pyspark.sql import DataFrame, SparkSession

from clubtally.plans.timetable import (
    clashes,
    occupancy,
    publishing,
    sessions,
    slots,
    weeks,
)
from clubtally.sources.journal import Journal
from clubtally.sources.tables import GymTables


def activity_timetable(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every activity with its slots as recorded. Unscheduled activities appear once."""
    return slots.get_activity_timetable(GymTables.read(spark, data_dir))


def timetable_rooms(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the slots that have a known room, with that room's name."""
    return slots.get_timetable_rooms(GymTables.read(spark, data_dir))


def professor_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every professor with their activities. Professors with no activities appear once."""
    return slots.get_professor_activities(GymTables.read(spark, data_dir))


def publish_timetable(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish weekly slots with clock times, rooms and professors, quarantining invalid slots."""
    tables = GymTables.read(spark, data_dir, verify=True)
    return publishing.publish_timetable(tables, Journal(spark, output_dir)).read(
        "timetable"
    )


def publish_session_calendar(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish every dated session, with its members and the number over room capacity."""
    tables = GymTables.read(spark, data_dir, verify=True)
    return sessions.publish_calendar(tables, Journal(spark, output_dir)).read(
        "calendar"
    )


def room_clashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the pairs of slots that double-book a room."""
    return clashes.find_room_clashes(GymTables.read(spark, data_dir))


def professor_clashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the pairs of slots that double-book a professor, and whether either is co-taught."""
    return clashes.find_professor_clashes(GymTables.read(spark, data_dir))


def member_clashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the members enrolled in two activities that run at the same time."""
    return clashes.find_member_clashes(GymTables.read(spark, data_dir))


def member_weekly_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each member's weekly schedule, with their training days and minutes."""
    return weeks.build_member_weekly_schedule(GymTables.read(spark, data_dir))


def professor_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each professor's weekly workload, member reach and sole teaching responsibilities."""
    return weeks.compute_professor_workload(GymTables.read(spark, data_dir))


def room_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure utilization and overbooking per room and weekday."""
    return occupancy.room_utilization(GymTables.read(spark, data_dir))


def free_room_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the periods in which each room is free for a new slot."""
    return occupancy.find_free_room_periods(GymTables.read(spark, data_dir))


def hourly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count slots, rooms and members for each hour of the week."""
    return occupancy.hourly_demand(GymTables.read(spark, data_dir))
