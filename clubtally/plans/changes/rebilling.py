"""Recompute bills after changes: adjust stored bills and backfill past months."""

from collections.abc import Callable, Iterator, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    count,
    explode,
    expr,
    inline,
    isnull,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from clubtally.functions.money import MONEY_TYPE, to_money, sum_money
from clubtally.functions.utc import utc_month
from clubtally.operators.joins import join_dimension
from clubtally.operators.rows import union_all
from clubtally.operators.skew import KeyProfile, repartition_unless_skewed
from clubtally.plans.billing import pricing
from clubtally.plans.changes import versions
from clubtally.plans.membership.register import ENROLLMENT_KEY, pair_profile
from clubtally.session import together
from clubtally.sources.journal import Journal
from clubtally.sources.keyed import KeyedTable
from clubtally.sources.tables import GymTables
from clubtally.sources.workspace import materialize, materialize_with_count

CHANGE_LOGS = ("member_changes", "enrollment_changes", "price_changes")
# Months billed per scan of the tables. Also caps the work lost if a backfill is interrupted.
MONTHS_PER_PASS = 3


def compute_current_bills(tables: GymTables) -> DataFrame:
    """Compute the bills after applying all changes to the snapshot."""
    members = versions.latest(versions.member_versions(tables), ["member_id"])
    enrollments = versions.latest(
        repartition_unless_skewed(versions.enrollment_versions(tables), "member_id"),
        ENROLLMENT_KEY,
    )
    prices = materialize(pricing.get_valid_prices(versions.current_catalog(tables)))
    active_enrollments = enrollments.where("is_enrolled").select(*ENROLLMENT_KEY)
    with_prices = join_dimension(
        active_enrollments, prices, "activity_id", skewed_like=pair_profile(tables)
    )
    return pricing.total_up(_join_member_types(members, tables), with_prices).select(
        *pricing.BILL_COLUMNS
    )


def get_bills_table(journal: Journal) -> KeyedTable:
    """Return the journal's `bills` table, maintained by `refresh_bills`."""
    return KeyedTable(journal, "bills", ["member_id"])


def refresh_bills(tables: GymTables, journal: Journal) -> DataFrame:
    """Update the stored bills and return the net adjustments since the snapshot.

    An empty journal is initialized from the snapshot's bills. Bills are diffed against the stored
    table and published atomically with their adjustments, so reruns are idempotent. The
    `adjustments` table keeps the full history; the result nets it to one row per member.
    """
    bills = get_bills_table(journal)
    if not journal.latest():
        with journal.publish() as entry:
            bills.create(entry, pricing.member_bill(tables))

    bill = struct(*(column for column in pricing.BILL_COLUMNS if column != "member_id"))
    changed_bills, n_changed = materialize_with_count(
        bills.read()
        .select("member_id", bill.alias("old"))
        .join(
            compute_current_bills(tables).select("member_id", bill.alias("new")),
            "member_id",
            "full",
        )
        .where("old IS DISTINCT FROM new")
    )
    if n_changed or "adjustments" not in journal.latest().schemas:
        adjustments = _filter_changed_totals(
            changed_bills.select("member_id", "old.total_due", "new.total_due")
        )
        new_bills = changed_bills.selectExpr(
            "member_id", "new.*", "new IS NULL AS is_unbilled"
        )
        with journal.publish() as entry, together(journal.spark) as submit:
            submit(
                entry.write,
                "adjustments",
                adjustments.withColumn("run_no", lit(entry.number)),
            )
            submit(bills.upsert, entry, new_bills, "is_unbilled")
    by_member = journal.read_appended("adjustments").groupBy("member_id")
    return _filter_changed_totals(
        by_member.agg(min_by("old_total", "run_no"), max_by("new_total", "run_no"))
    )


def months_with_changes(tables: GymTables) -> list[date]:
    """Return the first day of every UTC month in which a change takes effect."""
    change_times = union_all(
        tables[table_name].select("changed_at") for table_name in CHANGE_LOGS
    )
    return sorted(
        month
        for (month,) in change_times.select(utc_month("changed_at"))
        .distinct()
        .collect()
    )


def month_end_bills(tables: GymTables, months: Sequence[date]) -> DataFrame:
    """Compute the bills for each `month_start` from the state as of that month's end.

    Each member, enrollment and activity uses one row for all months until the final explode.
    """
    members = _month_end_states(
        versions.member_versions(tables),
        ["member_id"],
        months,
        lambda is_effective: versions.latest_version(
            ["member_name", "type_id"], is_effective
        ),
    )
    with_charges = members.join(_month_end_charges(tables, months), "member_id", "left")
    member_months = _explode_months(with_charges, months, "state", "charges")
    return pricing.with_totals(_join_member_types(member_months, tables)).select(
        *pricing.BILL_COLUMNS, "month_start"
    )


def backfill_months(
    tables: GymTables,
    journal: Journal,
    redo: Sequence[date] = (),
    months_per_pass: int = MONTHS_PER_PASS,
    bill: Callable[[GymTables, Sequence[date]], DataFrame] | None = None,
) -> list[date]:
    """Bill each month with changes that is either unpublished or listed in `redo`.

    Each journal entry has a `bills` table partitioned by month and computed by `bill`, which
    defaults to `month_end_bills`. Returns the months billed in this run.
    """
    bill = bill or month_end_bills
    published = {
        month for entry in journal.newest_first() for month in entry.notes["months"]
    }
    pending = [
        m for m in months_with_changes(tables) if m in redo or str(m) not in published
    ]
    for offset in range(0, len(pending), months_per_pass):
        months = pending[offset : offset + months_per_pass]
        with journal.publish() as entry:
            entry.notes["months"] = [str(month) for month in months]
            entry.write("bills", bill(tables, months), partition_by=["month_start"])
    return pending


def read_latest_monthly_bills(journal: Journal) -> Iterator[DataFrame]:
    """Yield each journal entry's bills, excluding months superseded by a later entry."""
    seen_months: set[str] = set()
    for entry in journal.newest_first():
        unseen_months = sorted(set(entry.notes["months"]) - seen_months)
        yield entry.read("bills").where(col("month_start").isin(unseen_months))
        seen_months.update(unseen_months)


def monthly_totals(journal: Journal) -> DataFrame:
    """Return the bill count and total due for each backfilled month, from its latest run."""
    months = sorted(
        {month for entry in journal.newest_first() for month in entry.notes["months"]}
    )
    month_spine = journal.spark.range(1).select(
        explode(lit(months).cast("array<date>")).alias("month_start"),
        lit(None).cast(MONEY_TYPE).alias("total_due"),
    )
    return (
        union_all([month_spine, *read_latest_monthly_bills(journal)])
        .groupBy("month_start")
        .agg(
            count("total_due").alias("n_bills"),
            sum_money("total_due").alias("total_due"),
        )
    )


def _filter_changed_totals(totals: DataFrame) -> DataFrame:
    """Keep members whose old and new totals differ, and add the difference as `adjustment`."""
    return (
        totals.toDF("member_id", "old_total", "new_total")
        .where("old_total IS DISTINCT FROM new_total")
        .withColumn(
            "adjustment", to_money(to_money("new_total") - to_money("old_total"))
        )
    )


def _month_end_states(
    df: DataFrame,
    keys: Sequence[str],
    months: Sequence[date],
    agg_fn: Callable[[Column], Column],
) -> DataFrame:
    """Return each key's month-end states as a `state` array in the order of `months`.

    `agg_fn` aggregates a key's versions, given a predicate for those effective by month end.
    """
    states = (
        agg_fn(isnull("changed_in") | (col("changed_in") <= month)) for month in months
    )
    with_month = df.withColumn("changed_in", utc_month("changed_at"))
    return with_month.groupBy(*keys).agg(array(*states).alias("state"))


def _explode_months(
    df: DataFrame, months: Sequence[date], *array_cols: str
) -> DataFrame:
    """Explode per-month arrays into one row per `month_start`, flattening their struct fields."""
    other_cols = df.drop(*array_cols).columns
    non_null_arrays = (coalesce(name, array()).alias(name) for name in array_cols)
    zipped = arrays_zip(lit(list(months)).alias("month_start"), *non_null_arrays)
    fields = (f"{name}.*" for name in array_cols)
    return df.select(*other_cols, inline(zipped)).select(
        *other_cols, "month_start", *fields
    )


def _month_end_charges(tables: GymTables, months: Sequence[date]) -> DataFrame:
    """Return each member's month-end activity counts, fees and rebates as a `charges` array."""
    catalog = _month_end_states(
        versions.price_versions(tables), ["activity_id"], months, versions.last_prices
    )
    prices = pricing.get_valid_prices(
        _explode_months(catalog, months, "state"), keep=["month_start"]
    )
    pivot_aggs = (
        F.max(when(col("month_start") == month, col(name))).alias(f"{name}_{i}")
        for i, month in enumerate(months)
        for name in ("fee_cents", "rebate_cents")
    )
    prices = materialize(prices.groupBy("activity_id").agg(*pivot_aggs))

    enrollment_log = versions.enrollment_versions(tables)
    profile = KeyProfile.of(enrollment_log.select(*ENROLLMENT_KEY))
    enrollments = _month_end_states(
        repartition_unless_skewed(enrollment_log, "member_id", profile),
        ENROLLMENT_KEY,
        months,
        lambda is_effective: versions.latest_version(["is_enrolled"], is_effective)[
            "is_enrolled"
        ],
    ).where("array_contains(state, true)")
    with_prices = join_dimension(
        enrollments, prices, "activity_id", skewed_like=profile, hashed=True
    )
    charges = (
        struct(
            expr(f"count(if(state[{i}], fee_cents_{i}, null))").alias("n_activities"),
            expr(f"sum(if(state[{i}], fee_cents_{i}, null))").alias("fee_cents"),
            expr(f"sum(if(state[{i}], rebate_cents_{i}, null))").alias("rebate_cents"),
        )
        for i in range(len(months))
    )
    by_member = repartition_unless_skewed(with_prices, "member_id", profile).groupBy(
        "member_id"
    )
    return by_member.agg(array(*charges).alias("charges"))


def _join_member_types(members: DataFrame, tables: GymTables) -> DataFrame:
    """Join members to their types. Deleted members have no type, so they are not billed."""
    return join_dimension(
        members, tables.member_types, "type_id", skewed_like=tables.members
    )
