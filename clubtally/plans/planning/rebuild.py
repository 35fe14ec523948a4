"""Rebuild the timetable so that no room, professor or activity is double-booked.

Slots keep their placement where possible. When slots conflict, the better attended one is
retained and the others must move. A retained slot that clashes for many of its members is flagged
`is_restless`: it is also considered for a move, and keeps its placement if no other is found.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    expr,
    isnull,
    lit,
    struct,
    when,
)

from clubtally.functions.week import has_valid_times, slot_minutes
from clubtally.operators.rows import union_all
from clubtally.plans.membership.register import materialize_enrolled_pairs
from clubtally.plans.planning.claims import (
    ResourceBookings,
    ActivityRelations,
    select_winning_claims,
    add_clashing_member_count,
)
from clubtally.plans.planning.placement import (
    PLACEMENT_COLUMNS,
    CandidateRooms,
    find_new_placements,
)
from clubtally.plans.timetable.slots import get_slots_with_room, get_teaching_pairs
from clubtally.session import together
from clubtally.sources.journal import Entry, Journal
from clubtally.sources.tables import GymTables
from clubtally.sources.workspace import (
    LoopScratch,
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

# Try to move a slot if at least this fraction of its members has a larger class at the same time.
CLASH_TOLERANCE = 0.05


def rebuild_timetable(tables: GymTables) -> DataFrame:
    """Return every slot with its new placement, its `status` and its former placement.

    Placed slots have status 'kept' or 'moved'. The rest have a null placement and are 'invalid'
    if they have no valid times and thus no duration, or 'unplaced' if no room has a gap anywhere
    in the week that suits both the slot and its professors.
    """
    teaching = materialize(get_teaching_pairs(tables))
    with together(teaching.sparkSession) as submit:
        rooms_future = submit(CandidateRooms.of, tables, teaching)
        enrolled_pairs = materialize_enrolled_pairs(tables.enrollments)
        relations = ActivityRelations.of(
            teaching, enrolled_pairs, tables.profile("timetable")
        )
        retained, bookings = _select_retained_slots(
            get_slots_with_room(tables), relations
        )
        has_many_clashes = expr(
            f"n_torn > 0 AND n_torn >= n_members * {CLASH_TOLERANCE}"
        )
        retained = add_clashing_member_count(retained, relations)
        retained = materialize(retained.withColumn("is_restless", has_many_clashes))

    def add_new_placements(slots: DataFrame, bookings: ResourceBookings) -> DataFrame:
        slots_to_move = slots.where(
            has_valid_times() & (isnull("place") | col("is_restless"))
        )
        fixed_slots = _apply_placements(slots.where("NOT is_restless"))
        return slots.join(
            find_new_placements(
                slots_to_move, fixed_slots, bookings, rooms_future.result()
            ),
            "slot_id",
            "left",
        )

    placements = retained.select(
        "slot_id", "is_restless", struct(*PLACEMENT_COLUMNS).alias("place")
    )
    slots = tables.timetable.join(placements, "slot_id", "left").fillna(
        {"is_restless": False}
    )
    placement_updates = {"place": coalesce("new", "place"), "is_restless": lit(False)}
    slots, metrics = materialize_with_metrics(
        add_new_placements(slots, bookings).withColumns(placement_updates).drop("new"),
        n_unplaced=count_if(has_valid_times() & isnull("place")),
    )
    if metrics["n_unplaced"]:
        # Retry, since placements vacated by `is_restless` slots only become available now.
        slots = add_new_placements(
            slots, ResourceBookings(relations).after(_apply_placements(slots))
        ).withColumns(placement_updates)
    return _build_slot_outcomes(slots)


def publish_rebuilt_timetable(tables: GymTables, journal: Journal) -> Entry:
    """Publish the rebuilt `timetable`, which other jobs can read like the original."""
    with journal.publish() as entry:
        entry.write("timetable", rebuild_timetable(tables))
    return entry


def _select_retained_slots(
    slots: DataFrame, relations: ActivityRelations
) -> tuple[DataFrame, ResourceBookings]:
    """Return the retained slots and their bookings. Every other slot conflicts with one of them."""
    retained = []
    bookings = ResourceBookings(relations)
    scratch = LoopScratch(slots.sparkSession)
    while True:
        retained.append(materialize(select_winning_claims(slots, relations)))
        with scratch.next_pass():
            bookings = bookings.after(retained[-1])
            slots, n_remaining = materialize_with_count(bookings.still_free(slots))
        if not n_remaining:
            return union_all(retained), bookings


def _apply_placements(slots: DataFrame) -> DataFrame:
    """Return the slots with a non-null `place`, using that placement's room and times."""
    end_minute = (col("place.start_minute") + slot_minutes()).alias("end_minute")
    return slots.dropna(subset="place").select("activity_id", "place.*", end_minute)


def _build_slot_outcomes(slots: DataFrame) -> DataFrame:
    former_placement = struct(*PLACEMENT_COLUMNS)
    placement = col("place")
    status = (
        when(~has_valid_times(), "invalid")
        .when(placement.isNull(), "unplaced")
        .when(placement == former_placement, "kept")
        .otherwise("moved")
    )
    return slots.select(
        "slot_id",
        "activity_id",
        *(placement[column].alias(column) for column in PLACEMENT_COLUMNS),
        (placement["start_minute"] + when(has_valid_times(), slot_minutes())).alias(
            "end_minute"
        ),
        status.alias("status"),
        *(
            col(column).alias(f"former_{column}")
            for column in (*PLACEMENT_COLUMNS, "end_minute")
        ),
    )
