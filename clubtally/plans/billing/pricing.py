"""Prices, charges and bills.

A member pays their type's base fee, which is never discounted, and one charge for each distinct
activity with a valid price. Gold members get an activity-specific discount on each charge.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from clubtally.functions.money import (
    from_cents,
    gold_rebate,
    has_valid_price,
    rebate_if_gold,
    to_money,
    to_cents,
)
from clubtally.plans.membership.register import (
    join_pairs_to_activities,
    typed_members,
    join_billable_members,
)
from clubtally.sources.tables import GymTables

CHARGE_COLUMNS = [
    "member_id",
    "activity_id",
    "extra_fee",
    "discount_amount",
    "amount_due",
]
FEE_COLUMNS = ["member_id", "member_name", "type_name", "base_fee"]
EXTRAS_COLUMNS = ["n_activities", "extras_gross", "discount_total", "extras_due"]
BILL_COLUMNS = [*FEE_COLUMNS, *EXTRAS_COLUMNS, "total_due"]


def activity_catalog(tables: GymTables) -> DataFrame:
    """Return the chargeable activities: those with a valid price."""
    return tables.activities.where(has_valid_price())


def price_columns() -> list[Column]:
    """Return the `extra_fee` and `gold_rebate` columns, plus both in cents for aggregation."""
    return [
        col("extra_fee"),
        gold_rebate().alias("gold_rebate"),
        to_cents("extra_fee").alias("fee_cents"),
        to_cents(gold_rebate()).alias("rebate_cents"),
    ]


def get_valid_prices(activities: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return the prices of each chargeable activity, plus the columns in `keep`."""
    return activities.where(has_valid_price()).select(
        "activity_id", *keep, *price_columns()
    )


def gold_activity_prices(tables: GymTables) -> DataFrame:
    """Return each chargeable activity's fee, gold discount and discounted price."""
    return get_valid_prices(tables.activities).select(
        "activity_id",
        "extra_fee",
        col("gold_rebate").alias("discount_amount"),
        to_money(col("extra_fee") - col("gold_rebate")).alias("gold_price"),
    )


def membership_fee(tables: GymTables) -> DataFrame:
    """Return the base fee of each billable member."""
    return typed_members(tables).select(*FEE_COLUMNS)


def get_priced_enrollments(tables: GymTables, keep: Sequence[str] = ()) -> DataFrame:
    """Join each distinct enrollment in a chargeable activity to its `get_valid_prices` row."""
    return join_pairs_to_activities(tables, get_valid_prices(tables.activities, keep))


def charge_amounts() -> dict[str, Column]:
    """Derive `discount_amount` and `amount_due` from `extra_fee`, `gold_rebate` and `is_gold`."""
    discount = rebate_if_gold("gold_rebate")
    return {
        "discount_amount": discount,
        "amount_due": to_money(col("extra_fee") - discount),
    }


def charges(tables: GymTables, keep: Sequence[str] = ()) -> DataFrame:
    """Return one row per charge, with amounts, member, type and the activity columns in `keep`."""
    return join_billable_members(
        get_priced_enrollments(tables, keep), tables
    ).withColumns(charge_amounts())


def activity_charges(tables: GymTables) -> DataFrame:
    """Return the line items of a billing run, including those for free activities."""
    return charges(tables).select(*CHARGE_COLUMNS)


def total_up(members: DataFrame, priced: DataFrame) -> DataFrame:
    """Add the totals of the `priced` enrollments to `members`, which must have their type columns.

    Enrollments are aggregated before the join, so it is one-to-one however many activities a
    member has. `gold_rebate_total` is the discount a gold membership would give.
    """
    member_totals = priced.groupBy("member_id").agg(
        count("*").alias("n_activities"),
        F.sum("fee_cents").alias("fee_cents"),
        F.sum("rebate_cents").alias("rebate_cents"),
    )
    return with_totals(members.join(member_totals, "member_id", "left"))


def with_totals(members: DataFrame) -> DataFrame:
    """Add bill amounts from the aggregated `n_activities`, `fee_cents` and `rebate_cents`."""
    gross = from_cents("fee_cents")
    rebate = from_cents("rebate_cents")
    discount = rebate_if_gold(rebate)
    return members.withColumns(
        {
            "n_activities": coalesce("n_activities", lit(0)),
            "extras_gross": gross,
            "gold_rebate_total": rebate,
            "discount_total": discount,
            "extras_due": to_money(gross - discount),
            "total_due": to_money(col("base_fee") + gross - discount),
        }
    )


def bills(tables: GymTables) -> DataFrame:
    """Return one row per billable member, with all totals and membership type columns."""
    return total_up(typed_members(tables), get_priced_enrollments(tables))


def member_extras(tables: GymTables) -> DataFrame:
    """Return the charge totals of each member with at least one charge."""
    return bills(tables).where("n_activities > 0").select("member_id", *EXTRAS_COLUMNS)


def member_bill(tables: GymTables) -> DataFrame:
    """Return the bills in their published schema, without writing anything."""
    return bills(tables).select(*BILL_COLUMNS)
