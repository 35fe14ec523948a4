"""Business impact of the change logs: revenue bridge and enrollment cohort retention."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bool_or,
    col,
    count_if,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    months_between,
    sequence,
    struct,
    when,
)

from clubtally.functions.money import from_cents, to_cents
from clubtally.functions.utc import utc_month
from clubtally.operators.joins import join_dimension
from clubtally.operators.skew import repartition_unless_skewed
from clubtally.plans.billing.pricing import get_valid_prices
from clubtally.plans.changes import versions
from clubtally.plans.changes.history import enrollment_spells
from clubtally.plans.membership.register import (
    ENROLLMENT_KEY,
    get_non_conflicting_members,
)
from clubtally.sources.tables import GymTables
from clubtally.sources.workspace import materialize

# Per-member sums for the revenue bridge, as segment name -> (enrollment filter, price version).
ENROLLMENT_SEGMENTS = {
    "given_up": ("was_enrolled AND NOT is_enrolled", "old"),
    "kept_before": ("was_enrolled AND is_enrolled", "old"),
    "kept_after": ("was_enrolled AND is_enrolled", "new"),
    "taken_up": ("NOT was_enrolled AND is_enrolled", "new"),
}


def revenue_bridge(tables: GymTables) -> DataFrame:
    """Break the change from snapshot to current revenue into steps that reconcile to the cent.

    A member billed only before or only after counts in full as a departure or a new member. For
    all other members, the attribution order is leaves, type changes, price changes, then joins.
    """
    current_members = versions.latest(versions.member_versions(tables), ["member_id"])
    members = (
        _member_pricing(get_non_conflicting_members(tables.members), tables, "old")
        .join(_member_pricing(current_members, tables, "new"), "member_id", "full")
        .join(_segment_totals(tables), "member_id", "left")
    )

    def net_fees(segment: str, pricing_col: str) -> Column:
        return expr(
            f"coalesce({segment}.fees - if({pricing_col}.is_gold, {segment}.rebates, 0), 0)"
        )

    def bill_total(pricing_col: str, *segments: str) -> Column:
        return sum(
            (net_fees(segment, pricing_col) for segment in segments),
            col(f"{pricing_col}.base_fee"),
        )

    opening = bill_total("old", "kept_before", "given_up")
    closing = bill_total("new", "kept_after", "taken_up")
    is_retained = isnotnull("old") & isnotnull("new")
    steps = {
        "opening": opening,
        "departures": when(isnull("new"), -opening),
        "leaves": when(is_retained, -net_fees("given_up", "old")),
        "type_changes": when(
            is_retained,
            bill_total("new", "kept_before") - bill_total("old", "kept_before"),
        ),
        "price_changes": when(
            is_retained, net_fees("kept_after", "new") - net_fees("kept_before", "new")
        ),
        "joins": when(is_retained, net_fees("taken_up", "new")),
        "new_members": when(isnull("old"), closing),
        "closing": closing,
    }
    totals = members.agg(
        *(
            struct(count_if(cents != 0), from_cents(F.sum(cents))).alias(step)
            for step, cents in steps.items()
        )
    )
    stack_args = ", ".join(
        f"{step_no}, '{step}', {step}" for step_no, step in enumerate(steps, start=1)
    )
    return (
        totals.selectExpr(
            f"stack({len(steps)}, {stack_args}) AS (step_no, step, figures)"
        )
        .select("step_no", "step", "figures.*")
        .toDF("step_no", "step", "n_members", "amount")
    )


def enrollment_retention(tables: GymTables) -> DataFrame:
    """Compute each monthly enrollment cohort's retention at every month end since it started.

    Cohorts include only join events from the change log. The snapshot holds only enrollments that
    were still active, so including it would introduce survivorship bias.
    """
    undated_snapshot = tables.enrollments.withColumn(
        "enrolled_at", lit(None).cast("timestamp")
    )
    periods = enrollment_spells(tables.replace(enrollments=undated_snapshot)).dropna(
        subset="started_at"
    )
    last_month = tables.enrollment_changes.agg(utc_month(F.max("changed_at"))).scalar()
    cohort_counts = periods.groupBy(
        utc_month("started_at").alias("cohort_month"),
        utc_month("ended_at").alias("end_month"),
    ).count()
    n_months = months_between(last_month, "cohort_month").cast("int")
    has_ended = col("end_month") <= add_months("cohort_month", "months_after")
    return (
        cohort_counts.withColumn("n_months", n_months)
        .withColumn("months_after", explode(sequence(lit(0), "n_months")))
        .groupBy("cohort_month", "months_after")
        .agg(
            F.sum("count").alias("n_started"),
            F.sum(when(has_ended, 0).otherwise(col("count"))).alias("n_lasting"),
        )
        .withColumn("retention", col("n_lasting") / col("n_started"))
    )


def _member_pricing(
    members: DataFrame, tables: GymTables, output_col: str
) -> DataFrame:
    """Return each billable member's base fee in cents and gold flag as the struct `output_col`."""
    pricing = struct(to_cents("base_fee").alias("base_fee"), "is_gold").alias(
        output_col
    )
    with_types = join_dimension(
        members, tables.member_types, "type_id", skewed_like=tables.members
    )
    return with_types.select("member_id", pricing)


def _segment_totals(tables: GymTables) -> DataFrame:
    """Sum each member's `fees` and `rebates` in cents for every enrollment segment."""
    price = struct("fee_cents", "rebate_cents")
    old_prices = get_valid_prices(tables.activities).select(
        "activity_id", price.alias("old")
    )
    new_prices = get_valid_prices(versions.current_catalog(tables)).select(
        "activity_id", price.alias("new")
    )
    prices = materialize(old_prices.join(new_prices, "activity_id", "full"))
    enrollments = (
        repartition_unless_skewed(versions.enrollment_versions(tables), "member_id")
        .groupBy(*ENROLLMENT_KEY)
        .agg(
            bool_or(isnull("change_id")).alias("was_enrolled"),
            versions.latest_version(["is_enrolled"])["is_enrolled"].alias(
                "is_enrolled"
            ),
        )
    )
    segment_aggs = (
        struct(
            expr(f"sum({price_col}.fee_cents) FILTER (WHERE {condition})").alias(
                "fees"
            ),
            expr(f"sum({price_col}.rebate_cents) FILTER (WHERE {condition})").alias(
                "rebates"
            ),
        ).alias(segment)
        for segment, (condition, price_col) in ENROLLMENT_SEGMENTS.items()
    )
    with_prices = join_dimension(
        enrollments, prices, "activity_id", skewed_like=tables.enrollments
    )
    return with_prices.groupBy("member_id").agg(*segment_aggs)
