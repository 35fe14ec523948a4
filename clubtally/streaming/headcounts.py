"""Streaming member counts per membership type and per activity.

Each job merges its change feed into a target table. The merge exposes each changed row's previous
state, so counts are updated incrementally from the deltas and never fully recomputed.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit

from clubtally.functions.money import to_money
from clubtally.plans.changes.merges import enrollment_merge_target, member_merge_target
from clubtally.plans.membership.register import (
    class_sizes,
    get_enrolled_pairs,
    get_non_conflicting_members,
)
from clubtally.session import together
from clubtally.sources.journal import Entry
from clubtally.sources.keyed import KeyedTable
from clubtally.sources.workspace import materialize
from clubtally.streaming.job import StreamingJob


class TypeHeadcount(StreamingJob):
    """Maintain the current member count and base-fee income for each membership type."""

    feeds = ("member_changes",)

    @property
    def headcounts(self) -> KeyedTable:
        return KeyedTable(self.journal, "headcounts", ["type_id"])

    def set_up(self, entry: Entry) -> None:
        member_merge_target(self.journal).start(
            entry, get_non_conflicting_members(self.tables.members)
        )
        initial_deltas = entry.read("members").selectExpr("type_id", "1 AS step")
        self.headcounts.create(entry, self._by_type(initial_deltas))

    def stream(self, member_changes: DataFrame) -> DataFrame:
        return member_changes

    def apply(self, batch: DataFrame, entry: Entry) -> None:
        target = member_merge_target(self.journal)
        changes = materialize(target.effects(batch))
        deltas = changes.selectExpr(
            "stack(2, type_id, 1, before.type_id, -1) AS (type_id, step)"
        )
        with together(self.spark) as submit:
            submit(target.apply, entry, changes)
            submit(self.headcounts.add, entry, self._by_type(deltas))

    def result(self) -> DataFrame:
        return self.headcounts.read()

    def _by_type(self, deltas: DataFrame) -> DataFrame:
        totals = deltas.groupBy("type_id").agg(F.sum("step").alias("n_members"))
        return self.tables.member_types.join(totals, "type_id", "left").select(
            "type_id",
            coalesce("n_members", lit(0)).alias("n_members"),
            to_money(col("n_members") * col("base_fee")).alias("base_income"),
        )


class ClassSizes(StreamingJob):
    """Maintain each activity's member count and the members gained and lost since the snapshot."""

    feeds = ("enrollment_changes",)

    @property
    def sizes(self) -> KeyedTable:
        return KeyedTable(self.journal, "class_sizes", ["activity_id"])

    def set_up(self, entry: Entry) -> None:
        enrollment_merge_target(self.journal).start(
            entry, get_enrolled_pairs(self.tables.enrollments)
        )
        sizes = class_sizes(entry.read("enrollments"))
        self.sizes.create(
            entry, sizes.selectExpr("*", "0L AS n_gained", "0L AS n_lost")
        )

    def stream(self, enrollment_changes: DataFrame) -> DataFrame:
        return enrollment_changes

    def apply(self, batch: DataFrame, entry: Entry) -> None:
        target = enrollment_merge_target(self.journal)
        changes = materialize(target.effects(batch))
        deltas = (
            changes.withColumn(
                "step", expr("int(is_enrolled) - int(before.is_enrolled IS TRUE)")
            )
            .groupBy("activity_id")
            .agg(
                expr("sum(step) AS n_members"),
                expr("sum(if(in_snapshot, 0, step)) AS n_gained"),
                expr("sum(if(in_snapshot, -step, 0)) AS n_lost"),
            )
        )
        with together(self.spark) as submit:
            submit(target.apply, entry, changes)
            submit(self.sizes.add, entry, deltas)

    def result(self) -> DataFrame:
        return self.sizes.read()
