"""Streaming billing jobs for incoming enrollments."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnotnull, isnull, lit, when

from clubtally.functions.money import from_cents, rebate_if_gold, to_money
from clubtally.operators.joins import join_dimension
from clubtally.operators.rows import union_all
from clubtally.plans.billing.pricing import charge_amounts, get_valid_prices
from clubtally.plans.membership.register import (
    HAS_BOTH_IDS,
    ENROLLMENT_KEY,
    typed_members,
)
from clubtally.sources.journal import Entry
from clubtally.sources.keyed import FixedTable, KeyedTable
from clubtally.sources.schemas import get_schema_ddl
from clubtally.streaming.job import StreamingJob, deduplicate_stream


def deduplicate_pairs(enrollments: DataFrame) -> DataFrame:
    """Emit the first occurrence of each (member, activity) pair, dropping rows with a null ID."""
    return deduplicate_stream(enrollments.where(HAS_BOTH_IDS).select(*ENROLLMENT_KEY))


class MemberBills(StreamingJob):
    """Maintain each member's bill as the base fee plus a charge for each new activity."""

    feeds = ("enrollments",)

    @property
    def bills(self) -> KeyedTable:
        return KeyedTable(self.journal, "bills", ["member_id"])

    def set_up(self, entry: Entry) -> None:
        initial_bills = typed_members(self.tables).select(
            "member_id",
            "is_gold",
            lit(0).cast("bigint").alias("n_activities"),
            to_money(lit(0)).alias("extras_due"),
            to_money("base_fee").alias("total_due"),
        )
        self.bills.create(entry, initial_bills)

    def stream(self, enrollments: DataFrame) -> DataFrame:
        return deduplicate_pairs(enrollments)

    def apply(self, batch: DataFrame, entry: Entry) -> None:
        new_charges = (
            join_dimension(
                batch, get_valid_prices(self.tables.activities), "activity_id"
            )
            .groupBy("member_id")
            .agg(
                count("*").alias("n_new"),
                from_cents(F.sum("fee_cents")).alias("fees"),
                from_cents(F.sum("rebate_cents")).alias("rebates"),
            )
        )
        net_fees = col("fees") - rebate_if_gold("rebates")
        existing_bills = self.bills.read(among=batch.select("member_id").distinct())
        updated_bills = existing_bills.join(new_charges, "member_id").withColumns(
            {
                "n_activities": col("n_activities") + col("n_new"),
                "extras_due": to_money(col("extras_due") + net_fees),
                "total_due": to_money(col("total_due") + net_fees),
            }
        )
        self.bills.upsert(entry, updated_bills.select(*existing_bills.columns))

    def result(self) -> DataFrame:
        return self.bills.read().drop("is_gold")


class ChargeLedger(StreamingJob):
    """Maintain an append-only `ledger` with one charge or rejection per (member, activity) pair.

    Rows with a null ID are written to `quarantine` unchanged.
    """

    feeds = ("enrollments",)
    starts_empty = {
        "ledger": "member_id bigint, activity_id bigint, status string, amount_due decimal(18,2)",
        "quarantine": get_schema_ddl("enrollments"),
    }

    @property
    def members(self) -> FixedTable:
        return FixedTable(self.journal, "members", ["member_id"])

    def set_up(self, entry: Entry) -> None:
        self.members.create(
            entry, typed_members(self.tables).select("member_id", "is_gold")
        )

    def stream(self, enrollments: DataFrame) -> DataFrame:
        return union_all(
            [enrollments.where(~expr(HAS_BOTH_IDS)), deduplicate_pairs(enrollments)]
        )

    def apply(self, batch: DataFrame, entry: Entry) -> None:
        pairs = batch.where(HAS_BOTH_IDS).select(*ENROLLMENT_KEY)
        members = self.members.read(among=pairs.select("member_id").distinct())
        priced_df = join_dimension(
            pairs, get_valid_prices(self.tables.activities), "activity_id", "left"
        )
        enriched_df = join_dimension(
            priced_df, members, "member_id", "left", skewed_like=pairs
        )
        is_charged = isnotnull("is_gold") & isnotnull("extra_fee")
        status = (
            when(is_charged, "charged")
            .when(isnull("is_gold"), "bad_member")
            .otherwise("bad_activity")
        )
        amount_due = when(is_charged, charge_amounts()["amount_due"])
        entry.write_all(
            ledger=enriched_df.select(
                *ENROLLMENT_KEY, status.alias("status"), amount_due.alias("amount_due")
            ),
            quarantine=batch.where(~expr(HAS_BOTH_IDS)),
        )

    def result(self) -> DataFrame:
        return self.journal.read_appended("ledger")
