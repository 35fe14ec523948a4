"""The billing pipeline, from source tables to published bills."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    isnull,
    lit,
    pmod,
    xxhash64,
)

from clubtally.functions.money import sum_money
from clubtally.plans.billing import pricing
from clubtally.plans.billing.screening import validate_enrollments, validate_members
from clubtally.plans.loading.audit import validate_integrity
from clubtally.plans.membership.register import select_enrollment_keys
from clubtally.session import together
from clubtally.sources.journal import Entry, Journal
from clubtally.sources.tables import GymTables
from clubtally.sources.workspace import materialize

BILLING_TABLES = ("member_types", "members", "activities", "enrollments")
PARTITIONED_TABLES = ("members", "enrollments")
# Missing names and timestamps don't affect amounts, so they don't fail even a strict run.
DESCRIPTIVE_COLUMNS = (
    "type_name",
    "member_name",
    "activity_name",
    "enrolled_at",
    "received_at",
)


class RunStopped(Exception):
    """Raised when a run is stopped on request. A restart resumes after the last published batch."""


def run_billing(tables: GymTables, journal: Journal, strict: bool = False) -> Entry:
    """Atomically publish `bills`, `charges`, `unbilled_members` and `uncharged_enrollments`.

    Keys, references and prices are validated before anything is billed. A strict run raises
    `IntegrityError` on any violation; otherwise invalid rows are quarantined in the last two
    tables, each with its rejection reason.
    """
    tables.open_all(journal.spark, BILLING_TABLES)
    if strict:
        validate_integrity(tables, BILLING_TABLES, ignore_columns=DESCRIPTIVE_COLUMNS)
    members = materialize(validate_members(tables))
    enrollments = materialize(validate_enrollments(tables, members))
    is_valid = isnull("reason")
    valid_enrollments = enrollments.where(is_valid)
    with journal.publish() as entry:
        entry.write_all(
            bills=pricing.total_up(members.where(is_valid), valid_enrollments).select(
                *pricing.BILL_COLUMNS
            ),
            charges=valid_enrollments.withColumns(pricing.charge_amounts()).select(
                *pricing.CHARGE_COLUMNS
            ),
            unbilled_members=members.where(~is_valid).select("member_id", "reason"),
            uncharged_enrollments=enrollments.where(~is_valid).select(
                "member_id", "activity_id", "n_rows", "reason"
            ),
        )
    return entry


def bill_in_batches(
    tables: GymTables,
    journal: Journal,
    n_batches: int,
    should_stop: Callable[[int], bool] = lambda batch_no: False,
) -> list[int]:
    """Append to the `bills` table in batches, and return the batch numbers written by this call.

    Members are hash-partitioned by id, and batch n is journal entry n, so the journal also serves
    as the progress checkpoint. A restart processes only the missing batches. Inputs are staged
    once, partitioned by batch, so each batch reads only its own partition and a restart uses the
    original snapshot. `should_stop` is called just before each batch is published.
    """
    _require_same_batch_count(journal, n_batches)
    pending = list(range(journal.next_number(), n_batches))
    inputs = _get_or_stage_inputs(
        tables, Journal(journal.spark, f"{journal.path}/inputs"), n_batches
    )
    staged = GymTables(inputs.read)
    for batch_no in pending:
        in_batch = col("batch_no") == batch_no
        batch = staged.replace(
            **{name: staged[name].where(in_batch) for name in PARTITIONED_TABLES}
        )
        with journal.publish() as entry:
            entry.notes["n_batches"] = n_batches
            entry.write(
                "bills", pricing.bills(batch).select(*pricing.BILL_COLUMNS, "type_id")
            )
            if should_stop(batch_no):
                raise RunStopped(
                    f"stopped with {batch_no} of {n_batches} batches published"
                )
    return pending


def control_totals(bills: DataFrame) -> DataFrame:
    """Return the bill count, member count and total due per membership type.

    Double billing shows up as more bills than members.
    """
    return bills.groupBy("type_id").agg(
        count("*").alias("n_bills"),
        count_distinct("member_id").alias("n_members"),
        sum_money("total_due").alias("total_due"),
    )


def _get_or_stage_inputs(tables: GymTables, journal: Journal, n_batches: int) -> Entry:
    """Return the run's snapshot of its input tables, staging it first if it doesn't exist."""
    _require_same_batch_count(journal, n_batches)
    if not journal.latest():
        inputs = tables.replace(enrollments=select_enrollment_keys(tables.enrollments))
        batch_no = pmod(xxhash64("member_id"), lit(n_batches))
        with journal.publish() as entry, together(journal.spark) as submit:
            entry.notes["n_batches"] = n_batches
            for name in BILLING_TABLES:
                if name in PARTITIONED_TABLES:
                    batched_df = inputs[name].withColumn("batch_no", batch_no)
                    submit(entry.write, name, batched_df, ["batch_no"])
                else:
                    submit(entry.write, name, inputs[name])
    return journal.latest()


def _require_same_batch_count(journal: Journal, n_batches: int) -> None:
    latest = journal.latest()
    if latest and latest.notes.get("n_batches") != n_batches:
        raise ValueError(f"{journal.path} does not hold a run of {n_batches} batches")
