"""Erasure of deleted members from the tables that reference them."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from clubtally.operators.joins import join_dimension
from clubtally.operators.rows import union_all
from clubtally.plans.changes import versions
from clubtally.sources.journal import Entry, Journal
from clubtally.sources.tables import GymTables
from clubtally.sources.workspace import materialize

# Maps each table to erase from to the receipt column that counts its removed rows.
RECEIPT_COLUMNS = {
    "members": "n_member_rows",
    "enrollments": "n_enrollment_rows",
    "enrollment_changes": "n_change_rows",
}


def get_deleted_members(tables: GymTables) -> DataFrame:
    """Return the ids of members whose latest change is a delete."""
    changes = versions.member_changes(tables.member_changes).drop(
        "member_name", "type_id"
    )
    return (
        versions.latest(changes, ["member_id"])
        .where("NOT is_member")
        .select("member_id")
    )


def erase_deleted_members(tables: GymTables, journal: Journal) -> Entry:
    """Publish copies of the three tables without deleted members, plus an erasure `receipt`.

    The written files are checked for remaining rows of those members before publishing. The input
    is not modified, so an interrupted run can safely be rerun.
    """
    deleted_ids = materialize(get_deleted_members(tables))
    filtered_tables = {
        name: join_dimension(
            tables[name], deleted_ids, "member_id", "left_anti"
        ).select(*tables[name].columns)
        for name in RECEIPT_COLUMNS
    }
    receipt = deleted_ids.join(
        _count_rows_per_member(tables), "member_id", "left"
    ).fillna(0)
    with journal.publish() as entry:
        entry.write_all(**filtered_tables, receipt=receipt)
        written_ids = union_all(
            entry.read(name).select("member_id") for name in RECEIPT_COLUMNS
        )
        if n_remaining := join_dimension(
            written_ids, deleted_ids, "member_id", "left_semi"
        ).count():
            raise RuntimeError(
                f"{n_remaining} rows of departed members remain in {entry.path}"
            )
    return entry


def _count_rows_per_member(tables: GymTables) -> DataFrame:
    tagged_rows = union_all(
        tables[name].select("member_id", lit(1).alias(column))
        for name, column in RECEIPT_COLUMNS.items()
    )
    return tagged_rows.groupBy("member_id").agg(
        *(count(column).alias(column) for column in RECEIPT_COLUMNS.values())
    )
