"""Entry points for approximate queries."""

from pyspark.sql import DataFrame, SparkSession

from clubtally.plans.sketches import distinct, frequencies
from clubtally.sources.journal import Journal
from clubtally.sources.tables import GymTables


def approx_member_reach(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct members per activity, room and professor from stored sketches."""
    tables = GymTables.read(spark, data_dir, verify=True)
    entry = distinct.publish_activity_sketches(tables, Journal(spark, output_dir))
    return distinct.estimate_member_reach(entry.read("activity_sketches"), tables)


def approx_rolling_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct members who signed up each day and in trailing 7 and 30-day windows."""
    return distinct.estimate_rolling_members(GymTables.read(spark, data_dir))


def approx_bill_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate seven percentiles of each member type's bills."""
    return frequencies.estimate_bill_quantiles(GymTables.read(spark, data_dir))


def approx_popular_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the activities that account for at least 0.5% of all sign-up rows."""
    return frequencies.find_popular_activities(GymTables.read(spark, data_dir))
