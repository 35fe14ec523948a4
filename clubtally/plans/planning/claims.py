"""Conflict resolution for slots that claim the same room, professor or activity at the same time.

Times have minute precision. Each slot is exploded into one row per `hour` of the week it spans,
with the occupied `minutes` as a 60-bit mask, so bitwise aggregations can detect overlaps.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    collect_list,
    count,
    desc,
    explode,
    expr,
    lit,
    struct,
    xxhash64,
)

from clubtally.functions.week import explode_slot_hours
from clubtally.operators.joins import join_many_to_many, join_dimension
from clubtally.operators.rows import repartition_for_compute, union_all
from clubtally.operators.skew import KeyProfile, split_by_hot_keys
from clubtally.sources.workspace import materialize

RESOURCE_COLUMNS = ["room_id", "activity_id", "professor_id"]


@dataclass(frozen=True)
class ActivityRelations:
    """Schedule-independent activity data: professors, enrollments, headcounts and key profiles."""

    teaching: DataFrame
    pairs: DataFrame
    headcounts: DataFrame
    slot_profile: KeyProfile
    pair_profile: KeyProfile

    @classmethod
    def of(
        cls, teaching: DataFrame, enrollments: DataFrame, slot_profile: KeyProfile
    ) -> Self:
        """Build from deduplicated teaching assignments and enrollments. Both are read repeatedly."""
        by_activity = union_all([teaching, enrollments]).groupBy("activity_id")
        headcounts = by_activity.agg(
            count("member_id").alias("n_members"),
            count("professor_id").alias("n_professors"),
        )
        return cls(
            teaching,
            enrollments,
            materialize(headcounts),
            slot_profile,
            KeyProfile.of(enrollments),
        )

    def per_professor(self, activity_hours: DataFrame) -> DataFrame:
        """Expand each activity row into one row per assigned professor."""
        return join_many_to_many(
            activity_hours, self.teaching, "activity_id", self.slot_profile
        ).drop("activity_id")


@dataclass(frozen=True)
class ResourceBookings:
    """Booked `minutes` per resource and `hour`.

    Each row sets one of the `RESOURCE_COLUMNS`; the others are null.
    """

    programme: ActivityRelations
    rows: DataFrame | None = None

    def after(self, slots: DataFrame) -> Self:
        """Return a copy with `slots` added to the bookings."""

        def merge_bookings(df: DataFrame, *resource_cols: str) -> DataFrame:
            return df.groupBy(*resource_cols, "hour").agg(
                bit_or("minutes").alias("minutes")
            )

        slot_hours = slots.select("room_id", "activity_id", explode_slot_hours())
        activity_hours = merge_bookings(
            slot_hours.dropna(subset="activity_id"), "activity_id"
        )
        bookings = [
            slot_hours.drop("activity_id"),
            activity_hours,
            self.programme.per_professor(activity_hours),
        ]
        bookings += [] if self.rows is None else [self.rows]
        return type(self)(
            self.programme,
            materialize(merge_bookings(union_all(bookings), *RESOURCE_COLUMNS)),
        )

    def of(self, resource_col: str) -> DataFrame:
        return self.rows.dropna(subset=resource_col).select(
            resource_col, "hour", "minutes"
        )

    def of_staff(self, activities: DataFrame) -> DataFrame:
        """Return the bookings of each given activity, merged with those of its professors."""
        activity_ids = activities.select("activity_id").distinct()
        teaching = join_dimension(
            self.programme.teaching, activity_ids, "activity_id", "left_semi"
        )
        professor_bookings = join_many_to_many(
            teaching, self.of("professor_id"), "professor_id"
        )
        activity_bookings = self.of("activity_id").join(
            activity_ids, "activity_id", "left_semi"
        )
        grouped = union_all([activity_bookings, professor_bookings]).groupBy(
            "activity_id", "hour"
        )
        return grouped.agg(bit_or("minutes").alias("minutes"))

    def still_free(self, slots: DataFrame) -> DataFrame:
        """Return the slots that do not overlap an existing booking of their room or staff."""
        slot_hours = slots.select(
            "slot_id", "room_id", "activity_id", explode_slot_hours()
        )
        profile = self.programme.slot_profile
        with_bookings = union_all(
            join_dimension(
                slot_hours,
                bookings.withColumnRenamed("minutes", "booked"),
                join_keys,
                "inner",
                profile,
            )
            for join_keys, bookings in (
                (["room_id", "hour"], self.of("room_id")),
                (["activity_id", "hour"], self.of_staff(slots)),
            )
        )
        return slots.join(
            with_bookings.where("minutes & booked != 0"), "slot_id", "left_anti"
        )


def select_winning_claims(claims: DataFrame, relations: ActivityRelations) -> DataFrame:
    """Return claims that outrank every overlapping claim on their room, activity and professors.

    Claims with more members have higher priority. A claim is accepted if the number of
    resource-hours it wins equals the number it needs, which avoids pairwise comparisons. The
    result has the input columns plus `n_members`.
    """
    n_resources = expr("1 + int(activity_id IS NOT NULL) + coalesce(n_professors, 0)")
    # Break ties by hash: ordering by time would resolve a chain of overlaps one slot per iteration.
    claim = struct(
        "n_members",
        xxhash64(*claims.columns).alias("luck"),
        *claims.columns,
        "n_needed"
    )
    hourly_claims = (
        join_dimension(
            claims, relations.headcounts, "activity_id", "left", relations.slot_profile
        )
        .withColumn("n_needed", _hours_spanned() * n_resources)
        .select("activity_id", "room_id", explode_slot_hours(), claim.alias("claim"))
    )
    activity_claims = _get_highest_claims(
        hourly_claims.dropna(subset="activity_id"), "activity_id"
    )
    hourly_claims = union_all(
        [
            hourly_claims.drop("activity_id"),
            activity_claims,
            relations.per_professor(activity_claims),
        ]
    )
    return (
        _get_hourly_winners(hourly_claims, *RESOURCE_COLUMNS)
        .groupBy("claim")
        .count()
        .where("count = claim.n_needed")
        .select("claim.*")
        .drop("luck", "n_needed")
    )


def add_clashing_member_count(
    slots: DataFrame, relations: ActivityRelations
) -> DataFrame:
    """Add `n_torn`: the peak hourly count of a slot's members who have a clash with a larger class.

    Class size is read from `n_members`. Slots of the same activity must not overlap. This bounds
    their number per week, so each enrollment row can carry all of them in an array, with each
    slot bit-packed into one integer (`times`).
    """
    packed_slots = slots.withColumn(
        "times",
        expr("shiftleft(iso_weekday, 22) + shiftleft(start_minute, 11) + end_minute"),
    )
    schedules = packed_slots.groupBy("activity_id", "n_members").agg(
        collect_list("times").alias("week")
    )
    schedules = materialize(schedules.dropna(subset="activity_id"))
    profile = relations.pair_profile
    enrollments = join_dimension(
        relations.pairs, schedules, "activity_id", skewed_like=profile, hashed=True
    )

    def explode_member_hours(df: DataFrame) -> DataFrame:
        member_slots = df.withColumn("times", explode("week")).selectExpr(
            "member_id",
            "struct(n_members, activity_id, times) AS claim",
            "shiftright(times, 22) AS iso_weekday",
            "shiftright(times, 11) & 2047 AS start_minute",
            "times & 2047 AS end_minute",
        )
        return member_slots.select(
            "member_id", "claim", explode_slot_hours(), lit(1).alias("n_missed")
        )

    regular_rows, hot_rows = split_by_hot_keys(enrollments, ["member_id"], profile)
    missed = _add_preempted_minutes(
        explode_member_hours(repartition_for_compute(regular_rows, "member_id")),
        "member_id",
    ).where("gone & minutes > 0")
    if hot_rows is not None:
        attended = _get_hourly_winners(
            explode_member_hours(hot_rows), "member_id"
        ).withColumn("n_missed", lit(-1))
        missed = union_all([missed, explode_member_hours(hot_rows), attended])
    clash_counts = (
        missed.groupBy("claim.activity_id", "claim.times", "hour")
        .agg(F.sum("n_missed").alias("n_missed"))
        .groupBy("activity_id", "times")
        .agg(F.max("n_missed").alias("n_torn"))
    )
    n_clashing = coalesce("n_torn", lit(0)).alias("n_torn")
    return packed_slots.join(clash_counts, ["activity_id", "times"], "left").select(
        *slots.columns, n_clashing
    )


def _get_highest_claims(hourly_claims: DataFrame, *resource_cols: str) -> DataFrame:
    return hourly_claims.groupBy(*resource_cols, "hour", "minutes").agg(
        F.max("claim").alias("claim")
    )


def _get_hourly_winners(hourly_claims: DataFrame, *resource_cols: str) -> DataFrame:
    """Return, per resource and hour, each `claim` that overlaps no higher-priority claim.

    Claims are first deduplicated by minute mask, leaving at most 1,830 rows to sort per window.
    """
    return _add_preempted_minutes(
        _get_highest_claims(hourly_claims, *resource_cols), *resource_cols
    ).where("coalesce(gone, 0) & minutes = 0")


def _add_preempted_minutes(hourly_claims: DataFrame, *resource_cols: str) -> DataFrame:
    """Add `gone`: the minute mask of higher-priority claims per resource and hour, null if none."""
    priority_window = Window.partitionBy(*resource_cols, "hour").orderBy(desc("claim"))
    preempted = bit_or("minutes").over(
        priority_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return hourly_claims.withColumn("gone", preempted)


def _hours_spanned() -> Column:
    return expr("(end_minute - 1) div 60 - start_minute div 60 + 1")
