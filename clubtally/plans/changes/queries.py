"""Entry points for change log processing."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from clubtally.plans.changes import (
    erasure,
    history,
    lateness,
    merges,
    movement,
    prorating,
    rebilling,
    turnover,
)
from clubtally.sources.batches import split_by_receipt_time
from clubtally.sources.journal import Journal
from clubtally.sources.tables import GymTables


def merge_member_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge inserts, updates and deletes into the stored members table in batches."""
    tables = GymTables.read(spark, data_dir, verify=True)
    batches = split_by_receipt_time(tables.member_changes)
    return merges.merge_members(tables.members, batches, Journal(spark, output_dir))


def merge_enrollment_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge join and leave events into the stored enrollments table in batches."""
    tables = GymTables.read(spark, data_dir, verify=True)
    batches = split_by_receipt_time(tables.enrollment_changes)
    return merges.merge_enrollments(
        tables.enrollments, batches, Journal(spark, output_dir)
    )


def merge_price_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the catalog with its latest fees and discounts, quarantining invalid changes."""
    tables = GymTables.read(spark, data_dir, verify=True)
    return merges.merge_prices(tables, Journal(spark, output_dir)).read("activities")


def cascade_member_deletes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the tables without deleted members, and count the rows removed for each."""
    tables = GymTables.read(spark, data_dir, verify=True)
    return erasure.erase_deleted_members(tables, Journal(spark, output_dir)).read(
        "receipt"
    )


def member_type_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each member's type history with validity intervals (SCD Type 2)."""
    tables = GymTables.read(spark, data_dir, verify=True)
    return history.publish_type_history(tables, Journal(spark, output_dir)).read(
        "type_history"
    )


def enrollment_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the enrollment periods for each member and activity."""
    return history.enrollment_spells(GymTables.read(spark, data_dir))


def charges_at_join_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price each join event using the fee, discount and member type as of its event time."""
    return history.charges_at_join_time(GymTables.read(spark, data_dir))


def bill_adjustments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply all changes to the stored bills, and return the adjustment for each changed total."""
    tables = GymTables.read(spark, data_dir, verify=True)
    return rebilling.refresh_bills(tables, Journal(spark, output_dir))


def month_end_billing(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    redo: Sequence[date] = (),
) -> DataFrame:
    """Backfill bills for months that are unpublished or in `redo`, and return monthly totals."""
    journal = Journal(spark, output_dir)
    rebilling.backfill_months(
        GymTables.read(spark, data_dir, verify=True), journal, redo
    )
    return rebilling.monthly_totals(journal)


def prorated_bills(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    redo: Sequence[date] = (),
) -> DataFrame:
    """Backfill bills, prorated by day, for months that are unpublished or in `redo`."""
    tables = GymTables.read(spark, data_dir, verify=True)
    journal = Journal(spark, output_dir)
    rebilling.backfill_months(
        tables, journal, redo, months_per_pass=12, bill=prorating.prorated_bills
    )
    return prorating.read_published_bills(journal)


def fee_change_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each activity's join and leave counts before and after a fee change."""
    return turnover.fee_change_response(GymTables.read(spark, data_dir))


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute the change in billed revenue since the snapshot to six causes, to the cent."""
    return movement.revenue_bridge(GymTables.read(spark, data_dir))


def enrollment_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-by-month retention for each monthly cohort of new enrollments."""
    return movement.enrollment_retention(GymTables.read(spark, data_dir))


def feed_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count late, duplicate and out-of-order rows per feed and day."""
    return lateness.feed_lateness(GymTables.read(spark, data_dir))
