"""Point-in-time history of membership types, enrollments and prices."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, when

from clubtally.functions.money import (
    gold_rebate,
    has_valid_price,
    rebate_if_gold,
    to_money,
)
from clubtally.operators.joins import join_dimension
from clubtally.operators.ordered import join_as_of, collapse_state_runs
from clubtally.plans.changes import versions
from clubtally.plans.membership.register import HAS_BOTH_IDS, ENROLLMENT_KEY
from clubtally.sources.journal import Entry, Journal
from clubtally.sources.tables import GymTables
from clubtally.sources.workspace import materialize


def member_type_history(tables: GymTables) -> DataFrame:
    """Build an SCD Type 2 history: one row per member and continuous period with the same type.

    `valid_from` is null for the period in effect at the snapshot, and `valid_to` is null for an
    open period. Only the last change per timestamp applies, so no period is empty.
    """
    member_versions = versions.latest(
        versions.member_versions(tables).drop("member_name"),
        ["member_id", "changed_at"],
    )
    states = member_versions.selectExpr(
        "member_id", "changed_at", "if(is_member, struct(type_id), null) AS state"
    )
    member_ids = tables.members.select("member_id").union(
        tables.member_changes.select("member_id")
    )
    periods = collapse_state_runs(
        states,
        ["member_id"],
        ["changed_at"],
        "state",
        "changed_at",
        skewed_like=member_ids,
    )
    return periods.selectExpr(
        "member_id",
        "int(run_no) AS version_no",
        "state.type_id AS type_id",
        "starts AS valid_from",
        "ends AS valid_to",
    )


def publish_type_history(tables: GymTables, journal: Journal) -> Entry:
    """Publish the `type_history` table, superseding earlier versions."""
    with journal.publish() as entry:
        entry.write("type_history", member_type_history(tables))
    return entry


def enrollment_spells(tables: GymTables) -> DataFrame:
    """Return one row per continuous enrollment period; `ended_at` is null for an open period.

    Enrollments in the snapshot start at their earliest sign-up. Duplicate join events, and leave
    events without an active enrollment, are ignored.
    """
    snapshot = tables.enrollments.where(HAS_BOTH_IDS).selectExpr(
        *ENROLLMENT_KEY,
        "enrolled_at IS NULL AS is_undated",
        "enrolled_at AS moment",
        "true AS state"
    )
    changes = versions.enrollment_changes(tables.enrollment_changes).selectExpr(
        *ENROLLMENT_KEY,
        *versions.VERSION_ORDER,
        "changed_at AS moment",
        "nullif(is_enrolled, false) AS state"
    )
    states = changes.unionByName(snapshot, allowMissingColumns=True)
    # In this sort order duplicates only extend a run, so tasks need not track the keys already seen.
    order_by = [*versions.VERSION_ORDER, "is_undated", "moment"]
    periods = collapse_state_runs(
        states,
        ENROLLMENT_KEY,
        order_by,
        "state",
        "moment",
        skewed_like=states.select(*ENROLLMENT_KEY),
    )
    return periods.selectExpr(
        *ENROLLMENT_KEY,
        "int(run_no) AS spell_no",
        "starts AS started_at",
        "ends AS ended_at"
    )


def charges_at_join_time(tables: GymTables) -> DataFrame:
    """Price each join event using the membership type, fee and discount as of the event time."""
    memberships = (
        versions.member_versions(tables)
        .selectExpr(
            "member_id", *versions.VERSION_ORDER, "struct(type_id) AS membership"
        )
        .distinct()
    )
    prices = versions.price_versions(tables).drop("activity_name")
    events = versions.joins(tables.enrollment_changes)
    for key, history_df, change_log in (
        ("activity_id", prices, tables.price_changes),
        ("member_id", memberships, tables.member_changes),
    ):
        # Materialize because hot and regular keys are joined separately, and both read the events.
        events = materialize(events)
        keys_df = events.select(key).union(change_log.select(key))
        events = join_as_of(
            events, history_df, [key], *versions.VERSION_ORDER, skewed_like=keys_df
        )
    events = events.select("*", "membership.type_id")
    is_chargeable = isnotnull("is_gold") & has_valid_price()
    amount_due = when(
        is_chargeable, to_money(col("extra_fee") - rebate_if_gold(gold_rebate()))
    )
    return join_dimension(
        events, tables.member_types, "type_id", "left", tables.members
    ).select(
        "change_id",
        *ENROLLMENT_KEY,
        "type_id",
        *versions.PRICE_COLUMNS,
        amount_due.alias("amount_due")
    )
