"""Iterative assignment of new times and rooms to slots.

Slots with the same activity and length are grouped into one request, whose `demand` is the slot
count. All requests bid in parallel for the free placements with the fewest member clashes. When
bids conflict, one wins and the other requests retry in the next iteration.

Each request searches its nearby rooms plus a number of spare rooms given by `circle`. That number
grows whenever the search finds nothing, so a request is dropped only when no room can fit it.
"""

from dataclasses import dataclass
from itertools import count
from typing import Self

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    collect_list,
    expr,
    isnull,
    least,
    lit,
    max_by,
    pmod,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from clubtally.functions.week import MINUTES_PER_DAY, slot_minutes
from clubtally.operators.joins import join_many_to_many, join_dimension
from clubtally.operators.ordered import numbered, join_by_row_number
from clubtally.operators.rows import repeat_rows, repartition_for_compute, union_all
from clubtally.plans.planning.attendance import Attendance
from clubtally.plans.planning.bidding import CLOSED_HOURS_COST, offers
from clubtally.plans.planning.claims import ResourceBookings, select_winning_claims
from clubtally.plans.timetable.slots import SLOT_TIME_COLUMNS, get_slots_with_room
from clubtally.session import together
from clubtally.sources.tables import GymTables
from clubtally.sources.workspace import LoopScratch, materialize, materialize_with_count

INITIAL_SEARCH_SIZE = 2
SEARCH_GROWTH_FACTOR = 8
# The number of bids a pending request makes beyond its demand grows by this much per iteration.
N_EXTRA_BIDS = 3

# Room costs use the same unit as the start time costs in `bidding`.
PROFESSOR_ROOM_COST = 1
SPARE_ROOM_COST = 10**6

PLACEMENT_COLUMNS = ["room_id", "iso_weekday", "start_minute"]


@dataclass(frozen=True)
class CandidateRooms:
    """Each activity's `nearby` rooms with their `room_cost`, and all rooms indexed by `room_no`."""

    nearby: DataFrame
    numbered: DataFrame
    n_rooms: int

    @classmethod
    def of(cls, tables: GymTables, teaching: DataFrame) -> Self:
        """Build the candidates. Nearby rooms are an activity's own and each professor's most used."""
        activity_rooms = materialize(
            get_slots_with_room(tables).groupBy("activity_id", "room_id").count()
        )
        professor_rooms = materialize(
            join_many_to_many(activity_rooms, teaching, "activity_id")
            .groupBy("professor_id", "room_id")
            .agg(F.sum("count").alias("n_slots"))
            .groupBy("professor_id")
            .agg(max_by("room_id", struct("n_slots", "room_id")).alias("room_id"))
        )
        room_cost = when(F.count("count") > 0, 0).otherwise(PROFESSOR_ROOM_COST)
        nearby = (
            union_all(
                [
                    activity_rooms,
                    join_dimension(teaching, professor_rooms, "professor_id"),
                ]
            )
            .groupBy("activity_id", "room_id")
            .agg(room_cost.alias("room_cost"))
        )
        all_rooms = numbered(tables.rooms.select("room_id"), [], ["room_id"], "room_no")
        return cls(materialize(nearby), *materialize_with_count(all_rooms))


def find_new_placements(
    slots_to_move: DataFrame,
    fixed_slots: DataFrame,
    bookings: ResourceBookings,
    rooms: CandidateRooms,
) -> DataFrame:
    """Return each `slot_id` to move with its `new` placement, or null if `bookings` leave none free.

    Members are assumed to attend `fixed_slots`. A slot flagged `is_restless` has a fallback
    placement, so it is never moved to a spare room or outside opening hours.
    """
    request_key = struct(
        "activity_id",
        slot_minutes().alias("length"),
        "is_restless",
        when(isnull("activity_id"), col("slot_id")).alias("lone_slot"),
    )
    slots_to_move = materialize(
        slots_to_move.select("slot_id", request_key.alias("request"))
    )
    requests = slots_to_move.groupBy("request", "request.activity_id").agg(
        F.count("*").alias("demand"),
        when(col("request.is_restless"), 0)
        .otherwise(INITIAL_SEARCH_SIZE)
        .alias("circle"),
    )
    requests = materialize(requests)
    accepted_bids = []
    scratch = LoopScratch(slots_to_move.sparkSession)
    attendance = Attendance.of(bookings.programme)
    for iteration in count():
        with scratch.next_pass():
            with together(slots_to_move.sparkSession) as submit:
                attendance_future = submit(
                    attendance.after,
                    accepted_bids[-1] if accepted_bids else fixed_slots,
                    requests,
                )
                bookings = (
                    bookings.after(accepted_bids[-1]) if accepted_bids else bookings
                )
            attendance = attendance_future.result()
            bids = materialize(
                _compute_bids(
                    _build_room_options(
                        requests, rooms, bookings, attendance.due(), iteration
                    )
                )
            )
        winning_bids = select_winning_claims(
            bids.dropna(subset="cost"), bookings.programme
        )
        accepted_bids.append(materialize(_limit_to_demand(winning_bids)))
        requests, n_requests = materialize_with_count(
            _get_pending_requests(bids, accepted_bids[-1], rooms.n_rooms)
        )
        if not n_requests:
            placements = union_all(accepted_bids).select(
                "request", struct(*PLACEMENT_COLUMNS).alias("new")
            )
            return join_by_row_number(
                slots_to_move, placements, ["request"], ["slot_id"], ["new"]
            ).drop("request")


def _build_room_options(
    requests: DataFrame,
    rooms: CandidateRooms,
    bookings: ResourceBookings,
    busy_counts: DataFrame,
    iteration: int,
) -> DataFrame:
    """Return one row per request and candidate room, with the inputs for the start time search.

    Arrays of structs are shuffled as one primitive array per field. The per-activity arrays are
    the largest, so they are joined last and their copies stay in the task that searches them.
    """

    def collect_bookings(df: DataFrame, resource_col: str, prefix: str) -> DataFrame:
        booked = sort_array(
            collect_list(struct(expr("smallint(hour) AS hour"), "minutes"))
        )
        collected = df.groupBy(resource_col).agg(booked.alias("booked"))
        return collected.selectExpr(
            resource_col,
            f"booked.hour {prefix}_hours",
            f"booked.minutes {prefix}_masks",
        )

    n_rooms = max(rooms.n_rooms, 1)
    profile = bookings.programme.slot_profile
    repeated_requests = repeat_rows(
        requests.withColumn("n", least("circle", lit(n_rooms))), "n", "draw"
    )
    room_no = (pmod(xxhash64("request"), n_rooms) + col("draw")) % n_rooms + 1
    spare_options = repeated_requests.withColumn("room_no", room_no).join(
        rooms.numbered, "room_no"
    )
    options = union_all(
        [join_many_to_many(requests, rooms.nearby, "activity_id"), spare_options]
    )
    options = materialize(options.select(*requests.columns, "room_id", "room_cost"))

    room_schedules = collect_bookings(bookings.of("room_id"), "room_id", "room")
    activity_schedules = collect_bookings(
        bookings.of_staff(requests), "activity_id", "staff"
    ).join(
        busy_counts.select("activity_id", "due.cell", "due.count"),
        "activity_id",
        "full",
    )
    with_room_schedules = join_dimension(
        repartition_for_compute(options, "request", "room_id"),
        room_schedules,
        "room_id",
        "left",
        profile,
    )
    return join_dimension(
        with_room_schedules, activity_schedules, "activity_id", "left", options
    ).select(
        *requests.columns,
        "room_id",
        "request.length",
        arrays_zip("room_hours", "room_masks").alias("room_booked"),
        arrays_zip("staff_hours", "staff_masks").alias("staff_booked"),
        arrays_zip("cell", "count").alias("due"),
        coalesce("room_cost", lit(SPARE_ROOM_COST)).alias("room_cost"),
        (col("demand") + N_EXTRA_BIDS * iteration).alias("n_lots"),
        F.hash("request", lit(iteration)).alias("seed"),
    )


def _compute_bids(options: DataFrame) -> DataFrame:
    """Return the lowest-cost placement per request and bucket (`lot`).

    A request also gets a row with a null `cost` if one of its candidate rooms is full.
    """
    total_cost = (col("cost") + col("room_cost")).alias("cost")
    offer = struct(
        total_cost, xxhash64("request", "room_id", "start"), "room_id", "start"
    )
    return (
        offers(options)
        .where(~col("request.is_restless") | (col("cost") < CLOSED_HOURS_COST))
        .groupBy("request", "activity_id", "demand", "circle", "lot")
        .agg(F.min(offer).alias("best"))
        .selectExpr(
            *(
                "request",
                "activity_id",
                "demand",
                "circle",
                "best.cost",
                "best.room_id",
            ),
            f"int(best.start div {MINUTES_PER_DAY}) + 1 AS iso_weekday",
            f"int(best.start % {MINUTES_PER_DAY}) AS start_minute",
            "start_minute + request.length AS end_minute",
        )
    )


def _limit_to_demand(winning_bids: DataFrame) -> DataFrame:
    """Keep each request's lowest-cost winning bids, up to its `demand`.

    The size of each window partition is bounded by the number of cells in a week.
    """
    cost_window = Window.partitionBy("request").orderBy("cost", *SLOT_TIME_COLUMNS)
    return winning_bids.withColumn("place", row_number().over(cost_window)).where(
        "place <= demand"
    )


def _get_pending_requests(
    bids: DataFrame, accepted_bids: DataFrame, n_rooms: int
) -> DataFrame:
    """Return requests with unmet demand, except those that searched all rooms without a bid."""
    next_search_size = when(col("has_bid"), col("circle")).otherwise(
        col("circle") * SEARCH_GROWTH_FACTOR
    )
    return (
        union_all([bids, accepted_bids])
        .groupBy("request", "activity_id", "circle")
        .agg(
            expr("max(demand) - count(place) AS demand"),
            expr("count(cost) > 0 AS has_bid"),
        )
        .where(f"demand > 0 AND (has_bid OR circle < {n_rooms})")
        .select(
            "request",
            "activity_id",
            "demand",
            next_search_size.cast("bigint").alias("circle"),
        )
    )
