"""Class rosters."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnull

from clubtally.operators.ordered import numbered
from clubtally.plans.membership.register import (
    get_first_enrollments,
    filter_by_activities,
    pair_profile,
    join_billable_members,
)
from clubtally.sources.journal import Entry, Journal
from clubtally.sources.tables import GymTables
from clubtally.sources.workspace import materialize


def build_class_rosters(tables: GymTables) -> DataFrame:
    """Return each known activity's members, numbered by sign-up time with nulls last."""
    profile = pair_profile(tables)
    pairs = filter_by_activities(
        get_first_enrollments(tables.enrollments), tables.activities, profile
    )
    roster_rows = join_billable_members(pairs, tables).select(
        "activity_id",
        "member_id",
        "member_name",
        "type_name",
        "first_enrolled_at",
        isnull("first_enrolled_at").alias("is_undated"),
    )
    sort_keys = ["is_undated", "first_enrolled_at", "member_id"]
    # Large and small classes are numbered separately, so materialize to avoid recomputing the input.
    roster_rows = materialize(roster_rows)
    rosters = numbered(
        roster_rows, ["activity_id"], sort_keys, "roster_no", "class_size", profile
    )
    return rosters.drop("is_undated")


def publish_rosters(tables: GymTables, journal: Journal) -> Entry:
    """Publish the `rosters` table, superseding earlier versions."""
    with journal.publish() as entry:
        entry.write("rosters", build_class_rosters(tables))
    return entry
