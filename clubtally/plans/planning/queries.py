"""Entry points for room allocation, staffing and scheduling."""

from pyspark.sql import DataFrame, SparkSession

from clubtally.operators.rows import union_all
from clubtally.plans.planning import admissions, rebuild, rooms, staffing
from clubtally.sources.journal import Journal
from clubtally.sources.tables import GymTables


def cover_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to three substitutes per slot: the least busy free professors who use its room."""
    return staffing.cover_candidates(GymTables.read(spark, data_dir))


def teaching_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group professors into teams that share no activities and can be scheduled independently."""
    return staffing.teaching_teams(GymTables.read(spark, data_dir))


def assign_lead_professors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each activity a lead professor so that no professor leads overlapping activities."""
    return staffing.assign_lead_professors(GymTables.read(spark, data_dir))


def resolve_room_clashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select which slots to keep or move per room and day, maximizing the members served."""
    return rooms.resolve_room_clashes(GymTables.read(spark, data_dir))


def assign_missing_rooms(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fill in missing rooms from each activity's free rooms and publish the completed timetable."""
    tables = GymTables.read(spark, data_dir, verify=True)
    return rooms.assign_missing_rooms(tables, Journal(spark, output_dir)).read(
        "assignments"
    )


def rebuild_timetable(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish a timetable with no double bookings and fewer schedule clashes for members."""
    tables = GymTables.read(spark, data_dir, verify=True)
    return rebuild.publish_rebuilt_timetable(tables, Journal(spark, output_dir)).read(
        "timetable"
    )


def allocate_class_places(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Allocate class places in sign-up order and publish admissions, waiting lists and clashes."""
    tables = GymTables.read(spark, data_dir, verify=True)
    entry = admissions.publish_allocation(tables, Journal(spark, output_dir))
    return union_all(map(entry.read, admissions.TABLE_BY_STATUS.values()))
