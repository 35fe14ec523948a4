"""Resolve double-booked rooms and assign rooms to slots that have none."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    coalesce,
    col,
    collect_list,
    count,
    element_at,
    expr,
    flatten,
    lit,
    sort_array,
    struct,
    when,
)

from clubtally.functions.week import MINUTES_PER_DAY, periods_overlap, slot_period
from clubtally.operators.booking import book_resources
from clubtally.operators.intervals import aggregate_busy_periods
from clubtally.operators.joins import join_many_to_many, join_dimension
from clubtally.operators.ordered import join_by_row_number
from clubtally.plans.membership.register import class_sizes, get_enrolled_pairs
from clubtally.plans.timetable.slots import (
    get_slots_with_room,
    get_slots_without_room,
    valid_slots,
)
from clubtally.sources.journal import Entry, Journal
from clubtally.sources.tables import GymTables
from clubtally.sources.workspace import materialize

ROOM_DAY_KEY = ["room_id", "iso_weekday"]

# A slot scores one point plus this many per member. This exceeds the number of slots that fit in
# a day, so member count always takes priority, and an empty slot is still kept wherever it fits.
POINTS_PER_MEMBER = MINUTES_PER_DAY + 1


def resolve_room_clashes(tables: GymTables) -> DataFrame:
    """Select the non-overlapping slots that serve the most members per room and weekday.

    The rest are listed in `moved_slots`. Among slots with identical times only the best attended
    is a candidate, so the search covers a day's distinct times regardless of the slot count.
    """
    slots = join_dimension(
        valid_slots(tables).dropna(subset="room_id"),
        materialize(class_sizes(get_enrolled_pairs(tables.enrollments))),
        "activity_id",
        "left",
    ).fillna(0, subset="n_members")
    intervals = slots.groupBy(*ROOM_DAY_KEY, "end_minute", "start_minute").agg(
        expr("min_by(slot_id, (-n_members, slot_id))").alias("slot_id"),
        (F.max("n_members") * POINTS_PER_MEMBER + 1).alias("points"),
        F.sum("n_members").alias("weight"),
        collect_list("slot_id").alias("slot_ids"),
    )
    candidate = struct("end_minute", "start_minute", "points", "slot_id")
    room_days = intervals.groupBy(*ROOM_DAY_KEY).agg(
        F.sum("weight").alias("total_weight"),
        sort_array(collect_list(candidate)).alias("choices"),
        flatten(collect_list("slot_ids")).alias("slot_ids"),
    )
    return room_days.withColumn(
        "best", _solve_interval_scheduling(col("choices"))
    ).selectExpr(
        *ROOM_DAY_KEY,
        "total_weight",
        f"best.points div {POINTS_PER_MEMBER} AS kept_weight",
        "sort_array(best.kept) AS kept_slots",
        "sort_array(array_except(slot_ids, best.kept)) AS moved_slots",
    )


def compute_room_assignments(tables: GymTables) -> DataFrame:
    """Assign each valid slot without a known room a free room used by its activity, if available.

    Slots of one activity at the same time are interchangeable, so they are grouped into a single
    request for that many rooms. Candidate rows then scale with rooms, not rooms times slots.
    """
    placed_slots = get_slots_with_room(tables).withColumn("period", slot_period())
    request = struct("activity_id", slot_period().alias("period")).alias("request")
    unassigned = get_slots_without_room(tables).select(
        "slot_id", "activity_id", request
    )
    requests = unassigned.groupBy("activity_id", "request").agg(
        count("*").alias("demand")
    )
    activity_rooms = materialize(
        placed_slots.select("activity_id", "room_id").distinct()
    )
    bookings = materialize(aggregate_busy_periods(placed_slots, "room_id"))
    candidates = materialize(
        join_dimension(
            join_many_to_many(requests, activity_rooms, "activity_id"),
            bookings,
            "room_id",
        )
        .withColumn("periods", array("request.period"))
        .where(~periods_overlap("periods", "busy"))
        .select("request", col("room_id").alias("resource"), "periods", "demand")
    )
    candidate_counts = candidates.groupBy("request").agg(
        count("*").alias("n_candidates")
    )
    assigned = join_by_row_number(
        unassigned, book_resources(candidates), ["request"], ["slot_id"], ["resource"]
    )
    return join_dimension(
        assigned, candidate_counts, "request", "left", skewed_like=unassigned
    ).selectExpr(
        "slot_id",
        "coalesce(n_candidates, 0) AS n_candidates",
        "resource AS assigned_room_id",
    )


def assign_missing_rooms(tables: GymTables, journal: Journal) -> Entry:
    """Publish the `assignments` and the full `timetable` with the assigned rooms filled in."""
    with journal.publish() as entry:
        entry.write("assignments", compute_room_assignments(tables))
        updated_timetable = tables.timetable.join(
            entry.read("assignments"), "slot_id", "left"
        ).withColumn("room_id", coalesce("assigned_room_id", "room_id"))
        entry.write("timetable", updated_timetable.select(*tables.timetable.columns))
    return entry


def _solve_interval_scheduling(candidates: Column) -> Column:
    """Solve weighted interval scheduling over slots sorted by end time.

    Return the total `points` and the `kept` slot ids. The accumulator holds one schedule for each
    end minute at which the score improves, so it has at most 1,441 entries.
    """

    def make_schedule(free_from: Column, points: Column, slot_ids: Column) -> Column:
        return struct(
            free_from.alias("free_from"), points.alias("points"), slot_ids.alias("kept")
        )

    def get_best(schedules: Column) -> Column:
        return element_at(schedules, -1)

    def update_schedules(schedules: Column, slot: Column) -> Column:
        base = get_best(
            F.filter(
                schedules,
                lambda schedule: schedule["free_from"] <= slot["start_minute"],
            )
        )
        points = base["points"] + slot["points"]
        extended = make_schedule(
            slot["end_minute"], points, array_append(base["kept"], slot["slot_id"])
        )
        earlier = F.filter(
            schedules, lambda schedule: schedule["free_from"] < slot["end_minute"]
        )
        is_better = points > get_best(schedules)["points"]
        return when(is_better, array_append(earlier, extended)).otherwise(schedules)

    empty_schedule = make_schedule(
        lit(0), lit(0).cast("bigint"), array().cast("array<bigint>")
    )
    return aggregate(candidates, array(empty_schedule), update_schedules, get_best)
