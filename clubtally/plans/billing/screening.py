"""Billing validation: rejection reasons for members and enrollments."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, expr, isnotnull, isnull, when

from clubtally.functions.money import has_valid_price, sum_money
from clubtally.operators.joins import join_dimension
from clubtally.operators.skew import KeyProfile
from clubtally.plans.billing.pricing import price_columns
from clubtally.plans.membership.register import (
    deduplicate_and_join_activities,
    deduplicate_members,
)
from clubtally.sources.tables import GymTables


def validate_members(tables: GymTables) -> DataFrame:
    """Return one row per member id, with its type columns and rejection `reason`, if any."""
    members = deduplicate_members(tables.members)
    members_with_type = join_dimension(
        members, tables.member_types, "type_id", "left", skewed_like=tables.members
    )
    reason = when(col("in_conflict"), "conflicting_member")
    return members_with_type.withColumn(
        "reason", reason.when(isnull("is_gold"), "unknown_type")
    )


def validate_enrollments(tables: GymTables, validated_members: DataFrame) -> DataFrame:
    """Return one row per member-activity pair, with its first rejection `reason`, if any.

    Pairs with null ids are included, and `n_rows` counts each pair's source rows. The activity's
    prices and the member's `is_gold` are populated where available.
    """
    members = validated_members.selectExpr(
        "member_id", "is_gold", "reason AS member_fault", "true AS is_registered"
    )
    is_priced = has_valid_price().alias("is_priced")
    activities = tables.activities.select("activity_id", is_priced, *price_columns())
    # Null member ids are common enough to be a hot key, so use the activity id as their join key
    # to spread them across partitions. Any member matched this way is ignored.
    enrollment_keys = tables.enrollments.selectExpr(
        "coalesce(member_id, activity_id) AS member_id",
        "activity_id",
        "member_id IS NOT NULL AS has_member",
    )
    profile = KeyProfile.of(enrollment_keys)
    enrollments = deduplicate_and_join_activities(
        enrollment_keys, profile, activities, "left"
    )
    enrollments = join_dimension(enrollments, members, "member_id", "left", profile)
    has_member = col("has_member")
    reason = (
        when(~has_member | isnull("activity_id"), "null_id")
        .when(isnull("is_registered"), "unknown_member")
        .when(isnotnull("member_fault"), col("member_fault"))
        .when(isnull("is_priced"), "unknown_activity")
        .when(~col("is_priced"), "bad_price")
    )
    member_cols = {
        name: when(has_member, col(name)) for name in ("member_id", "is_gold")
    }
    return enrollments.withColumns({"reason": reason, **member_cols}).drop(
        "has_member", "is_registered", "member_fault", "is_priced"
    )


def charge_reconciliation(tables: GymTables) -> DataFrame:
    """Return row count, member count and list value per outcome, over all raw enrollment rows.

    One row per member-activity pair gets the pair's outcome and its duplicates count as 'repeat'.
    Rows with a null id are not treated as duplicates and all count as 'null_id'.
    """
    outcomes = (
        validate_enrollments(tables, validate_members(tables))
        .withColumn("n_first", expr("if(reason = 'null_id', n_rows, 1)"))
        .selectExpr(
            "member_id",
            "greatest(extra_fee, 0) AS list_price",
            """stack(2, coalesce(reason, 'charged'), n_first, 'repeat', n_rows - n_first)
               AS (outcome, n_rows)""",
        )
        .where("n_rows > 0")
    )
    return outcomes.groupBy("outcome").agg(
        F.sum("n_rows").alias("n_rows"),
        count_distinct("member_id").alias("n_members"),
        sum_money(col("list_price") * col("n_rows")).alias("list_value"),
    )
