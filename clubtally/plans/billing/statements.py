"""Itemized statements, exported for downstream printing and delivery systems."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, collect_list, sort_array, struct

from clubtally.functions.money import to_money
from clubtally.operators.ordered import numbered
from clubtally.plans.billing.pricing import charges
from clubtally.plans.membership.register import typed_members
from clubtally.sources.journal import Entry, Journal
from clubtally.sources.tables import GymTables

STATEMENT_SCHEMA = """
    member_id bigint,
    statement_no bigint,
    member_name string,
    base_fee decimal(12,2),
    charge_lines array<struct<activity_id bigint, activity_name string, amount_due decimal(18,2)>>,
    total_due decimal(18,2)
"""
STATEMENTS_FOLDER = "statements.json"


def statements(tables: GymTables) -> DataFrame:
    """Build one statement per billed member, numbered consecutively in member id order."""
    members = typed_members(tables).select("member_id", "member_name", "base_fee")
    line_item = struct("activity_id", "activity_name", "amount_due")
    member_charges = (
        charges(tables, keep=["activity_name"])
        .groupBy("member_id")
        .agg(
            sort_array(collect_list(line_item)).alias("lines"),
            F.sum("amount_due").alias("extras"),
        )
    )
    return (
        numbered(members, [], ["member_id"], "statement_no")
        .join(member_charges, "member_id", "left")
        .select(
            "member_id",
            "statement_no",
            "member_name",
            "base_fee",
            coalesce("lines", array()).alias("charge_lines"),
            to_money(col("base_fee") + to_money("extras")).alias("total_due"),
        )
    )


def export_statements(tables: GymTables, journal: Journal) -> Entry:
    """Publish the statements in JSON Lines format."""
    with journal.publish() as entry:
        path = f"{entry.path}/{STATEMENTS_FOLDER}"
        statements(tables).write.json(path, ignoreNullFields=False)
    return entry


def read_statements(entry: Entry) -> DataFrame:
    """Read exported statements, failing on any malformed record."""
    path = f"{entry.path}/{STATEMENTS_FOLDER}"
    return entry.spark.read.json(path, STATEMENT_SCHEMA, mode="FAILFAST")
