"""Deduplicated views of members and enrollments.

A member id may appear in several rows. Exact duplicates count as one row. An id whose rows differ
is in conflict, and is excluded from reports and billing until the source data is corrected.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, first, struct

from clubtally.operators.joins import join_dimension
from clubtally.operators.rows import fits_broadcast, repartition_for_compute
from clubtally.operators.skew import (
    KeyProfile,
    SkewSource,
    repartition_unless_skewed,
    find_hot_keys,
)
from clubtally.sources.tables import GymTables
from clubtally.sources.workspace import materialize

ENROLLMENT_KEY = ["member_id", "activity_id"]
HAS_BOTH_IDS = "member_id IS NOT NULL AND activity_id IS NOT NULL"


def deduplicate_members(members: DataFrame) -> DataFrame:
    """Return one row per id, with an `in_conflict` flag and the name and type from one of its rows."""
    row = struct("member_name", "type_id")
    return (
        members.groupBy("member_id")
        .agg(F.min(row).alias("lowest"), F.max(row).alias("highest"))
        .selectExpr("member_id", "lowest.*", "lowest != highest AS in_conflict")
    )


def get_non_conflicting_members(members: DataFrame) -> DataFrame:
    """Return deduplicated members, excluding ids with conflicting rows."""
    return deduplicate_members(members).where("NOT in_conflict").drop("in_conflict")


def typed_members(tables: GymTables) -> DataFrame:
    """Return billable members (non-conflicting, with a known type) joined to their member type."""
    members = get_non_conflicting_members(tables.members)
    return join_dimension(
        members, tables.member_types, "type_id", skewed_like=tables.members
    )


def select_enrollment_keys(enrollments: DataFrame) -> DataFrame:
    """Select `member_id` and `activity_id` from rows where both are non-null."""
    return enrollments.where(HAS_BOTH_IDS).select(*ENROLLMENT_KEY)


def get_enrolled_pairs(enrollments: DataFrame) -> DataFrame:
    """Return the distinct (member, activity) pairs."""
    return select_enrollment_keys(enrollments).distinct()


def pair_profile(tables: GymTables) -> KeyProfile:
    """Return the key distribution profile of enrollments where both ids are non-null."""
    return tables.profile("enrollments").dropna(ENROLLMENT_KEY)


def materialize_enrolled_pairs(
    enrollments: DataFrame, among: DataFrame | None = None
) -> DataFrame:
    """Materialize the enrolled pairs for reuse, optionally filtered to the activities in `among`.

    Pairs are co-located by member, so later groupings by member benefit from partial aggregation.
    """
    pairs = repartition_unless_skewed(
        select_enrollment_keys(enrollments), "member_id"
    ).distinct()
    return materialize(
        pairs if among is None else filter_by_activities(pairs, among, enrollments)
    )


def filter_by_activities(
    pairs: DataFrame, activities: DataFrame, skewed_like: SkewSource
) -> DataFrame:
    """Filter `pairs` to the given activities."""
    return join_dimension(
        pairs, activities.select("activity_id"), "activity_id", "left_semi", skewed_like
    )


def join_pairs_to_activities(tables: GymTables, activities: DataFrame) -> DataFrame:
    """Join each enrolled pair to its activity, adding the pair's source row count as `n_rows`."""
    return deduplicate_and_join_activities(
        select_enrollment_keys(tables.enrollments), pair_profile(tables), activities
    )


def deduplicate_and_join_activities(
    keys_df: DataFrame, profile: KeyProfile, activities: DataFrame, how: str = "inner"
) -> DataFrame:
    """Deduplicate `keys_df` and join it to `activities`, adding the source row count as `n_rows`.

    Deduplication shuffles by member, and downstream steps reuse that partitioning. To preserve it,
    a shuffle join runs before deduplication and a broadcast join after. Only if `member_id` has
    hot keys are the rows aggregated map-side and shuffled by (member, activity) instead.
    """

    def deduplicate(df: DataFrame) -> DataFrame:
        first_values = (
            first(name).alias(name)
            for name in df.columns
            if name not in keys_df.columns
        )
        return df.groupBy(*keys_df.columns).agg(
            count("*").alias("n_rows"), *first_values
        )

    if find_hot_keys(["member_id"], profile):
        return join_dimension(
            deduplicate(keys_df), activities, "activity_id", how, profile
        )
    if fits_broadcast(activities):
        return join_dimension(
            deduplicate(repartition_for_compute(keys_df, "member_id")),
            activities,
            "activity_id",
            how,
        )
    return deduplicate(
        repartition_for_compute(
            join_dimension(keys_df, activities, "activity_id", how, profile),
            "member_id",
        )
    )


def get_first_enrollments(enrollments: DataFrame) -> DataFrame:
    """Return each enrolled pair with its earliest known sign-up time as `first_enrolled_at`."""
    earliest = F.min("enrolled_at").alias("first_enrolled_at")
    return enrollments.where(HAS_BOTH_IDS).groupBy(*ENROLLMENT_KEY).agg(earliest)


def class_sizes(pairs: DataFrame) -> DataFrame:
    """Count members per activity as `n_members`. `pairs` must already be deduplicated."""
    return pairs.groupBy("activity_id").agg(count("*").alias("n_members"))


def join_billable_members(pairs: DataFrame, tables: GymTables) -> DataFrame:
    """Filter enrollments to billable members, adding the member and member type columns."""
    members = get_non_conflicting_members(tables.members)
    pairs_with_members = join_dimension(
        pairs, members, "member_id", skewed_like=pair_profile(tables)
    )
    return join_dimension(
        pairs_with_members, tables.member_types, "type_id", skewed_like=tables.members
    )


def get_members_with_type(tables: GymTables) -> DataFrame:
    """Return non-conflicting members of a known type, with the type name and gold flag."""
    return typed_members(tables).select(
        "member_id", "member_name", "type_id", "type_name", "is_gold"
    )


def get_gold_members(tables: GymTables) -> DataFrame:
    """Return the members eligible for the gold discount."""
    return typed_members(tables).where("is_gold").select("member_id", "member_name")


def member_activities(tables: GymTables) -> DataFrame:
    """Return each non-conflicting member's known activities, regardless of member type or price."""
    members = get_non_conflicting_members(tables.members)
    pairs = join_pairs_to_activities(
        tables, tables.activities.select("activity_id", "activity_name")
    )
    return join_dimension(
        pairs, members, "member_id", skewed_like=pair_profile(tables)
    ).select("member_id", "member_name", "activity_id", "activity_name")
