"""Entry points for prices and bills."""

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession

from clubtally.plans.billing import pricing, run, screening, statements
from clubtally.sources.batches import DEFAULT_BATCHES
from clubtally.sources.journal import Journal
from clubtally.sources.tables import GymTables


def member_bill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Run billing: validate the tables, publish charges and bills, and quarantine invalid rows."""
    tables = GymTables.read(spark, data_dir, verify=True)
    return run.run_billing(tables, Journal(spark, output_dir), strict).read("bills")


def billing_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Start or resume a batched billing run, and total the published bills per membership type."""
    journal = Journal(spark, output_dir)
    run.bill_in_batches(
        GymTables.read(spark, data_dir, verify=True), journal, n_batches
    )
    return run.control_totals(journal.read_appended("bills"))


def billing_run_restart(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Simulate failure recovery for `billing_run`: interrupt it, resume it, then rerun it.

    The run is interrupted after the second batch is written but before it is published.
    """
    tables = GymTables.read(spark, data_dir, verify=True)
    journal = Journal(spark, output_dir)
    with suppress(run.RunStopped):
        run.bill_in_batches(
            tables, journal, DEFAULT_BATCHES, lambda batch_no: batch_no == 1
        )
    run.bill_in_batches(tables, journal, DEFAULT_BATCHES)
    return billing_run(spark, data_dir, journal.path)


def member_statements(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export a numbered JSON statement per member, with a line item for each activity."""
    tables = GymTables.read(spark, data_dir, verify=True)
    export = statements.export_statements(tables, Journal(spark, output_dir))
    return statements.read_statements(export)


def activity_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the available activities: those with a valid fee and gold discount."""
    return pricing.activity_catalog(GymTables.read(spark, data_dir))


def gold_activity_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calculate the discount and price of each activity for gold members."""
    return pricing.gold_activity_prices(GymTables.read(spark, data_dir))


def membership_fee(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each member's base membership fee."""
    return pricing.membership_fee(GymTables.read(spark, data_dir))


def activity_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calculate the amount due per member and activity."""
    return pricing.activity_charges(GymTables.read(spark, data_dir))


def member_extras(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total the charges of each member who has at least one."""
    return pricing.member_extras(GymTables.read(spark, data_dir))


def charge_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile every enrollment row as charged or rejected, with the unbilled value per reason."""
    return screening.charge_reconciliation(GymTables.read(spark, data_dir))
