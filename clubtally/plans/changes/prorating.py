"""Prorate monthly bills by the days each member type, enrollment and price was in effect.

The days of a month are encoded as a bitmask, which avoids exploding to one row per day. The number
of days charged at a price is the bit count of the bitwise AND of the member, enrollment and price
masks. Per-month values are stored in arrays, so only the final bills have one row per month.
"""

from calendar import monthrange
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_count,
    bit_or,
    col,
    collect_list,
    dayofmonth,
    expr,
    inline,
    last,
    last_day,
    lead,
    lit,
    struct,
    when,
)

from clubtally.functions.money import MONEY_TYPE, from_cents, to_cents
from clubtally.functions.utc import utc_day
from clubtally.operators.joins import join_dimension
from clubtally.operators.rows import empty_dataframe, union_all
from clubtally.operators.skew import KeyProfile, repartition_unless_skewed
from clubtally.plans.billing.pricing import get_valid_prices
from clubtally.plans.changes import versions
from clubtally.plans.changes.rebilling import read_latest_monthly_bills
from clubtally.plans.membership.register import ENROLLMENT_KEY
from clubtally.sources.journal import Journal
from clubtally.sources.tables import GymTables
from clubtally.sources.workspace import materialize

BILL_SCHEMA = (
    f"member_id bigint, month_start date, billed_days int, total_due {MONEY_TYPE}"
)


def prorated_bills(tables: GymTables, months: Sequence[date]) -> DataFrame:
    """Compute a prorated bill for each member and `month_start` with at least one billable day.

    Each day is billed from its end-of-day state. The daily rates are summed, divided by the number
    of days in the month, and only then rounded half-up to cents.
    """
    members = materialize(_member_days(tables, months))
    enrollment_log = versions.enrollment_versions(tables)
    profile = KeyProfile.of(enrollment_log.select(*ENROLLMENT_KEY))
    enrollments = _end_of_day_states(
        repartition_unless_skewed(enrollment_log, "member_id", profile),
        ENROLLMENT_KEY,
        versions.latest_version(["is_enrolled"]),
    )
    enrollments = enrollments.where("is_enrolled").select(
        *ENROLLMENT_KEY, "day", "until"
    )
    billable = join_dimension(
        enrollments, members.drop("cents"), "member_id", skewed_like=profile
    )
    prices = _price_days(tables, months)
    with_prices = join_dimension(
        billable, prices, "activity_id", skewed_like=profile, hashed=True
    )

    def compute_charge(month_idx: int) -> Column:
        def add_charge(acc: Column, price: Column) -> Column:
            def count_days(member_mask_col: str) -> Column:
                overlap_mask = price["days"].bitwiseAND(col("days")[month_idx])
                return bit_count(
                    overlap_mask.bitwiseAND(col(member_mask_col)[month_idx])
                )

            return (
                acc
                + price.fee_cents * count_days("billed")
                - price.rebate_cents * count_days("gold")
            )

        return aggregate(col("prices")[month_idx], lit(0).cast("bigint"), add_charge)

    charges = with_prices.withColumn(
        "days", _monthly_array(months, lambda mask: mask)
    ).select(
        "member_id", array(*map(compute_charge, range(len(months)))).alias("cents")
    )
    monthly_aggs = (
        struct(
            lit(month).alias("month_start"),
            bit_count(F.max(col("billed")[month_idx])).alias("billed_days"),
            F.sum(col("cents")[month_idx]).alias("cents"),
        )
        for month_idx, month in enumerate(months)
    )
    prorated_cents = col("cents").cast("decimal(20,0)") / dayofmonth(
        last_day("month_start")
    )
    return (
        repartition_unless_skewed(union_all([members, charges]), "member_id", profile)
        .groupBy("member_id")
        .agg(array(*monthly_aggs).alias("sums"))
        .select("member_id", inline("sums"))
        .where("billed_days > 0")
        .withColumn("total_due", from_cents(F.round(prorated_cents)))
        .drop("cents")
    )


def read_published_bills(journal: Journal) -> DataFrame:
    """Read the prorated bills from each month's latest run."""
    return union_all(
        [
            empty_dataframe(journal.spark, BILL_SCHEMA),
            *read_latest_monthly_bills(journal),
        ]
    )


def _member_days(tables: GymTables, months: Sequence[date]) -> DataFrame:
    """Return each member's monthly `billed` and `gold` day masks, and base fees in `cents`."""
    states = _end_of_day_states(
        versions.member_versions(tables),
        ["member_id"],
        versions.latest_version(["type_id"]),
    )
    with_types = join_dimension(
        states, tables.member_types, "type_id", skewed_like=tables.members
    )
    base_fee = to_cents("base_fee")
    is_gold = col("is_gold")
    return with_types.groupBy("member_id").agg(
        _monthly_array(months, bit_or).alias("billed"),
        _monthly_array(
            months, lambda mask: bit_or(when(is_gold, mask).otherwise(0))
        ).alias("gold"),
        _monthly_array(months, lambda mask: F.sum(base_fee * bit_count(mask))).alias(
            "cents"
        ),
    )


def _price_days(tables: GymTables, months: Sequence[date]) -> DataFrame:
    """Return each activity's valid `prices` per month, each with a mask of its effective `days`."""
    states = _end_of_day_states(
        versions.price_versions(tables),
        ["activity_id"],
        versions.last_prices(lit(True)),
    )
    forward_fill_window = Window.partitionBy("activity_id").orderBy("day")
    states = states.withColumns(
        {
            name: last(name, ignorenulls=True).over(forward_fill_window)
            for name in versions.PRICE_COLUMNS
        }
    )

    def collect_effective_prices(mask: Column) -> Column:
        price = struct(mask.alias("days"), "fee_cents", "rebate_cents")
        return collect_list(when(mask != 0, price))

    prices = get_valid_prices(states, keep=["day", "until"]).groupBy("activity_id")
    return materialize(
        prices.agg(_monthly_array(months, collect_effective_prices).alias("prices"))
    )


def _end_of_day_states(
    df: DataFrame, keys: Sequence[str], state_agg: Column
) -> DataFrame:
    """Return each key's end-of-day states, valid from `day` (inclusive) to `until` (exclusive).

    `day` is null for the snapshot, and `until` is null for the latest state. Aggregating by day
    first limits the window sort to one row per key and day.
    """
    return (
        df.groupBy(*keys, utc_day("changed_at").alias("day"))
        .agg(state_agg.alias("state"))
        .select(*keys, "day", "state.*")
        .withColumn("until", lead("day").over(Window.partitionBy(*keys).orderBy("day")))
    )


def _monthly_array(
    months: Sequence[date], value_fn: Callable[[Column], Column]
) -> Column:
    """Build an array by applying `value_fn` to each month's mask of days in [`day`, `until`)."""

    def build_day_mask(month: date) -> Column:
        n_days = monthrange(month.year, month.month)[1]
        start_bit = f"least(greatest(datediff(day, DATE '{month}'), 0), {n_days})"
        end_bit = f"greatest(least(datediff(until, DATE '{month}'), {n_days}), 0)"
        return expr(f"int(shiftleft(1L, {end_bit}) - shiftleft(1L, {start_bit}))")

    return array(*(value_fn(build_day_mask(month)) for month in months))
