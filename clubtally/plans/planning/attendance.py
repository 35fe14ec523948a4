"""Weekly schedules of the members enrolled in activities that need rescheduling.

A `week` is an array of seven daily bitmasks with one bit per time cell. A member's week is the
bitwise OR of their activities' weeks. All enrollments are scanned once. After that, only those
of pending activities are carried forward, so an iteration's cost scales with the remaining work.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_repeat,
    bit_or,
    col,
    collect_list,
    expr,
    lit,
    posexplode,
    struct,
    when,
)

from clubtally.functions.week import MINUTES_PER_DAY, slot_bin_mask
from clubtally.operators.joins import join_dimension
from clubtally.operators.rows import repartition_for_compute
from clubtally.operators.skew import KeyProfile, split_by_hot_keys
from clubtally.plans.planning.bidding import CELL_MINUTES
from clubtally.plans.planning.claims import ActivityRelations
from clubtally.sources.workspace import materialize

DAYS = range(7)
CELLS_PER_DAY = MINUTES_PER_DAY // CELL_MINUTES


@dataclass(frozen=True)
class Attendance:
    """Enrollments (`pairs`) with each member's `week`, and their key distribution (`profile`)."""

    pairs: DataFrame
    profile: KeyProfile

    @classmethod
    def of(cls, relations: ActivityRelations) -> Self:
        """Create the initial state, with an empty week for every member."""
        empty_week = array_repeat(lit(0).cast("bigint"), len(DAYS))
        return cls(
            relations.pairs.withColumn("week", empty_week), relations.pair_profile
        )

    def after(self, slots: DataFrame, requests: DataFrame) -> Self:
        """Return a copy with `slots` added to members' weeks, limited to activities in `requests`."""
        mask = slot_bin_mask(CELL_MINUTES)
        daily_masks = (
            when(col("iso_weekday") == day + 1, mask).otherwise(0) for day in DAYS
        )
        member_masks = (
            self._enrolled_in(
                slots.groupBy("activity_id").agg(_merge_masks(*daily_masks))
            )
            .groupBy("member_id")
            .agg(_merge_masks(*(col("gained")[day] for day in DAYS)))
        )
        pending = self._enrolled_in(requests.select("activity_id").distinct())
        week = array(
            *(expr(f"week[{day}] | coalesce(gained[{day}], 0)") for day in DAYS)
        )
        enrollments = join_dimension(
            pending, member_masks, "member_id", "left", self.profile
        )
        enrollments = enrollments.select("activity_id", "member_id", week.alias("week"))
        return type(self)(materialize(enrollments), self.profile)

    def due(self) -> DataFrame:
        """Return each activity's nonzero counts of busy members per cell, as the `due` array.

        Counts are much larger than bitmasks, so only hot keys are pre-aggregated before a shuffle.
        """
        weeks = self.pairs.select("activity_id", "week")
        regular_rows, hot_rows = split_by_hot_keys(weeks, ["activity_id"], self.profile)
        cell_counts = _count_cells(repartition_for_compute(regular_rows, "activity_id"))
        return (
            cell_counts
            if hot_rows is None
            else cell_counts.union(_count_cells(hot_rows))
        )

    def _enrolled_in(self, activities: DataFrame) -> DataFrame:
        return join_dimension(
            self.pairs, activities, "activity_id", "inner", self.profile
        )


def _count_cells(weeks: DataFrame) -> DataFrame:
    counts_sql = ", ".join(f"sum(bit_get(mask, {bit}))" for bit in range(CELLS_PER_DAY))
    cell = (col("day") * CELLS_PER_DAY + col("bit")).alias("cell")
    return (
        weeks.select("activity_id", posexplode("week").alias("day", "mask"))
        .where("mask != 0")
        .groupBy("activity_id", "day")
        .agg(expr(f"array({counts_sql})").alias("counts"))
        .select("activity_id", "day", posexplode("counts").alias("bit", "count"))
        .where("count > 0")
        .groupBy("activity_id")
        .agg(collect_list(struct(cell, "count")).alias("due"))
    )


def _merge_masks(*masks: Column) -> Column:
    return array(*map(bit_or, masks)).alias("gained")
