"""Merge change logs into stored tables.

Each stored row records the last change applied to it, and deleted members and ended enrollments
are kept as tombstones. A change applies only if it is newer than the stored version. Merges are
therefore idempotent and order-independent, and a late update never restores a deleted member.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, struct

from clubtally.operators.joins import join_dimension
from clubtally.plans.changes import versions
from clubtally.plans.membership.register import (
    ENROLLMENT_KEY,
    get_enrolled_pairs,
    deduplicate_members,
    get_non_conflicting_members,
)
from clubtally.session import together
from clubtally.sources.journal import Entry, Journal
from clubtally.sources.keyed import KeyedTable
from clubtally.sources.schemas import get_schema_ddl
from clubtally.sources.tables import GymTables


@dataclass(frozen=True)
class MergeTarget:
    """A table of each key's latest version. `in_snapshot` flags keys from the initial snapshot."""

    table: KeyedTable
    flag: str
    to_versions: Callable[[DataFrame], DataFrame]

    def start(self, entry: Entry, snapshot: DataFrame) -> None:
        initial_versions = versions.snapshot_to_versions(snapshot, self.flag)
        self.table.create(entry, initial_versions.withColumn("in_snapshot", lit(True)))

    def effects(self, batch: DataFrame) -> DataFrame:
        """Return the rows to upsert for a batch, each with the row it replaces in `before`."""
        keys = list(self.table.keys)
        changes = self.to_versions(batch)
        existing = self.table.read(among=changes.select(*keys).distinct())
        before = struct(*(column for column in existing.columns if column not in keys))
        return (
            versions.latest(changes, keys)
            .join(existing.select(*keys, before.alias("before")), keys, "left")
            .where("(changed_at, change_id) > (before.changed_at, before.change_id)")
            .withColumn("in_snapshot", expr("before.in_snapshot IS TRUE"))
        )

    def apply(self, entry: Entry, updates: DataFrame) -> None:
        self.table.upsert(entry, updates.drop("before"))

    def current(self) -> DataFrame:
        """Return the active rows, with the last change applied to each as `last_change_id`."""
        return (
            self.table.read()
            .where(self.flag)
            .withColumnRenamed("change_id", "last_change_id")
        )


def member_merge_target(journal: Journal) -> MergeTarget:
    """Return the journal's `members` table as the merge target for member changes."""
    table = KeyedTable(journal, "members", ["member_id"])
    return MergeTarget(table, "is_member", versions.member_changes)


def enrollment_merge_target(journal: Journal) -> MergeTarget:
    """Return the journal's `enrollments` table as the merge target for join and leave events."""
    table = KeyedTable(journal, "enrollments", ENROLLMENT_KEY)
    return MergeTarget(table, "is_enrolled", versions.enrollment_changes)


def unknown_kinds(journal: Journal) -> KeyedTable:
    """Return the quarantine table for member changes other than insert, update or delete."""
    return KeyedTable(journal, "unknown_kinds", ["change_id"])


def merge_members(
    members: DataFrame, batches: Sequence[DataFrame], journal: Journal
) -> DataFrame:
    """Merge member changes, one journal entry per batch, and return the active members.

    An empty journal is initialized from `members`. Changes of an unknown kind are quarantined in
    `unknown_kinds`, and `conflicts` holds the conflicting rows that no change has resolved yet.
    """
    target = member_merge_target(journal)
    if not journal.latest():
        conflicting_ids = (
            deduplicate_members(members).where("in_conflict").select("member_id")
        )
        conflicts = join_dimension(
            members.distinct(), conflicting_ids, "member_id", "left_semi", members
        )
        with journal.publish() as entry, together(journal.spark) as submit:
            submit(target.start, entry, get_non_conflicting_members(members))
            submit(entry.write, "conflicts", conflicts)
            submit(entry.write_empty, "unknown_kinds", get_schema_ddl("member_changes"))
    for batch in batches:
        changed_ids = versions.member_changes(batch).select("member_id").distinct()
        conflicts = join_dimension(
            journal.read("conflicts"), changed_ids, "member_id", "left_anti"
        )
        quarantined = batch.where(
            ~col("kind").isin(versions.MEMBER_CHANGE_TYPES)
        ).distinct()
        with journal.publish() as entry, together(journal.spark) as submit:
            submit(entry.write, "conflicts", conflicts)
            submit(unknown_kinds(journal).upsert, entry, quarantined)
            submit(target.apply, entry, target.effects(batch))
    return target.current().select(
        "member_id", "member_name", "type_id", "last_change_id"
    )


def merge_enrollments(
    enrollments: DataFrame, batches: Sequence[DataFrame], journal: Journal
) -> DataFrame:
    """Merge enrollment changes, one journal entry per batch, and return the active enrollments.

    An empty journal is initialized from `enrollments`.
    """
    target = enrollment_merge_target(journal)
    if not journal.latest():
        with journal.publish() as entry:
            target.start(entry, get_enrolled_pairs(enrollments))
    for batch in batches:
        with journal.publish() as entry:
            target.apply(entry, target.effects(batch))
    return target.current().select(*ENROLLMENT_KEY, "in_snapshot", "last_change_id")


def merge_prices(tables: GymTables, journal: Journal) -> Entry:
    """Publish the updated `activities`, and the `rejected_changes` with their reasons.

    Both are derived only from the catalog and the full change log, so reruns give the same tables.
    """
    with journal.publish() as entry:
        entry.write_all(
            activities=versions.current_catalog(tables),
            rejected_changes=versions.validate_price_changes(tables).dropna(
                subset="reason"
            ),
        )
    return entry
