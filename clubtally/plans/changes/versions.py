"""Versioned records for members, enrollments and prices.

A version consists of a key, `changed_at`, `change_id` and the values effective from that time.
Versions are ordered by `changed_at`, then `change_id`, regardless of arrival time. Snapshot
versions have nulls in both columns, so they sort first.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnotnull, isnull, lit, struct, when

from clubtally.operators.joins import join_dimension
from clubtally.plans.loading.constraints import OUT_OF_RANGE_CONDITIONS
from clubtally.plans.membership.register import (
    HAS_BOTH_IDS,
    ENROLLMENT_KEY,
    get_non_conflicting_members,
)
from clubtally.sources.tables import GymTables

VERSION_ORDER = ["changed_at", "change_id"]
MEMBER_CHANGE_TYPES = ["insert", "update", "delete"]
PRICE_COLUMNS = ["extra_fee", "gold_discount"]


def member_changes(log: DataFrame) -> DataFrame:
    """Convert member inserts and updates to full-row versions, and deletes to tombstones."""
    return log.where(col("kind").isin(MEMBER_CHANGE_TYPES)).selectExpr(
        "member_id",
        *VERSION_ORDER,
        "kind != 'delete' AS is_member",
        "if(kind != 'delete', member_name, null) AS member_name",
        "if(kind != 'delete', type_id, null) AS type_id",
    )


def enrollment_changes(log: DataFrame) -> DataFrame:
    """Convert join and leave events to versions, with `is_enrolled` true for joins."""
    return log.where("kind IN ('join', 'leave')").selectExpr(
        *ENROLLMENT_KEY, *VERSION_ORDER, "kind = 'join' AS is_enrolled"
    )


def joins(log: DataFrame) -> DataFrame:
    """Return the deduplicated join events from the enrollment log."""
    return (
        log.where("kind = 'join'")
        .select("change_id", *ENROLLMENT_KEY, "changed_at")
        .distinct()
    )


def validate_price_changes(tables: GymTables) -> DataFrame:
    """Deduplicate and validate price changes. A non-null `reason` rejects the whole change."""
    log = tables.price_changes
    known_activities = tables.activities.selectExpr("activity_id", "true AS is_known")
    out_of_range = OUT_OF_RANGE_CONDITIONS["activities"]
    reason = (
        when(isnull("is_known"), "unknown_activity")
        .when(expr(out_of_range["extra_fee"]), "negative_fee")
        .when(expr(out_of_range["gold_discount"]), "discount_out_of_range")
    )
    changes = join_dimension(
        log.distinct(), known_activities, "activity_id", "left", skewed_like=log
    )
    return changes.select(*log.columns, reason.alias("reason"))


def snapshot_to_versions(snapshot: DataFrame, flag_col: str) -> DataFrame:
    """Convert snapshot rows to versions that precede all changes, with `flag_col` set to true."""
    return snapshot.selectExpr(
        "*",
        "timestamp(null) AS changed_at",
        "bigint(null) AS change_id",
        f"true AS {flag_col}",
    )


def member_versions(tables: GymTables) -> DataFrame:
    """Union the snapshot's non-conflicting members with all member changes."""
    snapshot = snapshot_to_versions(
        get_non_conflicting_members(tables.members), "is_member"
    )
    return snapshot.unionByName(member_changes(tables.member_changes))


def enrollment_versions(tables: GymTables) -> DataFrame:
    """Union the snapshot's enrollments, including duplicates, with all join and leave events."""
    snapshot = snapshot_to_versions(
        tables.enrollments.where(HAS_BOTH_IDS).select(*ENROLLMENT_KEY), "is_enrolled"
    )
    return snapshot.unionByName(enrollment_changes(tables.enrollment_changes))


def price_versions(tables: GymTables) -> DataFrame:
    """Union the catalog with its valid price changes. A null fee or discount means unchanged."""
    valid_changes = validate_price_changes(tables).where("reason IS NULL")
    return tables.activities.unionByName(
        valid_changes.select("activity_id", *VERSION_ORDER, *PRICE_COLUMNS),
        allowMissingColumns=True,
    )


def latest_version(value_cols: Sequence[str], among: Column | None = None) -> Column:
    """Aggregate a group to its latest version as a struct, optionally filtering by `among` first."""
    version = struct(*VERSION_ORDER, *value_cols)
    return F.max(version if among is None else when(among, version))


def latest(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest version per key. Partial aggregation reduces hot keys before the shuffle."""
    value_cols = [
        column for column in df.columns if column not in (*keys, *VERSION_ORDER)
    ]
    latest_by_key = df.groupBy(*keys).agg(latest_version(value_cols).alias("last"))
    return latest_by_key.select(
        *(key for key in keys if key not in VERSION_ORDER), "last.*"
    )


def last_prices(among: Column) -> Column:
    """Aggregate versions matching `among` to a struct of the latest non-null fee and discount."""
    latest_non_null = {
        name: latest_version([name], among & isnotnull(name)) for name in PRICE_COLUMNS
    }
    return struct(
        *(version[name].alias(name) for name, version in latest_non_null.items())
    )


def current_catalog(tables: GymTables) -> DataFrame:
    """Return every activity with its latest fee and discount, and its `n_changes`."""
    return (
        price_versions(tables)
        .groupBy("activity_id")
        .agg(
            F.max("activity_name").alias("activity_name"),
            last_prices(among=lit(True)).alias("prices"),
            count("change_id").alias("n_changes"),
        )
        .select("activity_id", "activity_name", "prices.*", "n_changes")
    )
