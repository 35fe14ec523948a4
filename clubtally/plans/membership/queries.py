"""Entry points for the member register."""

from pyspark.sql import DataFrame, SparkSession

from clubtally.plans.membership import duplicates, growth, register, rosters
from clubtally.sources.journal import Journal
from clubtally.sources.tables import GymTables


def members_with_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """List members with their type, excluding conflicting ids and unknown types."""
    return register.get_members_with_type(GymTables.read(spark, data_dir))


def gold_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """List members whose type is flagged as gold, regardless of the type name."""
    return register.get_gold_members(GymTables.read(spark, data_dir))


def member_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    """List distinct (member, activity) pairs with the member and activity names."""
    return register.member_activities(GymTables.read(spark, data_dir))


def publish_class_rosters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each activity's roster, numbered in sign-up order."""
    tables = GymTables.read(spark, data_dir, verify=True)
    return rosters.publish_rosters(tables, Journal(spark, output_dir)).read("rosters")


def double_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find same-name members who share two or more activities and may be one person billed twice."""
    return duplicates.find_duplicate_members(GymTables.read(spark, data_dir))


def merge_duplicate_members(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the register with duplicate members merged and return a summary per surviving id."""
    tables = GymTables.read(spark, data_dir, verify=True)
    return duplicates.merge_duplicates(tables, Journal(spark, output_dir)).read(
        "mergers"
    )


def signup_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new and cumulative members per activity and month, including months with no sign-ups."""
    return growth.signup_growth(GymTables.read(spark, data_dir))
