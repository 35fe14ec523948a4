"""Entry points for revenue reports."""

from pyspark.sql import DataFrame, SparkSession

from clubtally.plans.revenue import activities, bills
from clubtally.sources.tables import GymTables


def bill_summary_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize bills per member type and overall, with exact median and 95th percentile."""
    return bills.bill_summary_by_type(GymTables.read(spark, data_dir))


def unusual_bills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag bills that are high outliers for their member type, for review before sending."""
    return bills.find_outlier_bills(GymTables.read(spark, data_dir))


def gold_upgrade_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the members for whom a gold membership would be cheaper, and by how much."""
    return bills.compute_gold_upgrade_savings(GymTables.read(spark, data_dir))


def activity_revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break revenue and discounts down by activity and member type, with every subtotal."""
    return activities.build_activity_revenue_cube(GymTables.read(spark, data_dir))


def activity_revenue_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all activities by revenue, with the cumulative share of the total."""
    return activities.activity_revenue_ranking(GymTables.read(spark, data_dir))


def professor_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each activity's revenue among its professors, exact to the cent."""
    return activities.compute_professor_revenue_share(GymTables.read(spark, data_dir))


def undelivered_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find charges for activities that lack a usable slot or a professor."""
    return activities.find_undelivered_charges(GymTables.read(spark, data_dir))
