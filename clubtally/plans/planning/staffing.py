"""Teaching teams, lead professor assignments and substitute candidates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode

from clubtally.functions.week import periods_overlap, slot_minutes, slot_period
from clubtally.operators.booking import book_resources
from clubtally.operators.components import connected_components
from clubtally.operators.intervals import aggregate_busy_periods
from clubtally.operators.joins import join_many_to_many, join_dimension
from clubtally.operators.ordered import top_n_per_group, numbered
from clubtally.operators.rows import repartition_for_compute, union_all
from clubtally.plans.timetable.slots import (
    known_teaching,
    get_teaching_pairs,
    valid_slots,
)
from clubtally.session import run_concurrently
from clubtally.sources.tables import GymTables
from clubtally.sources.workspace import materialize, materialize_with_count

N_SUBSTITUTES = 3
# Professors checked per room in the first iteration, and the factor by which that limit grows.
INITIAL_SEARCH_SIZE = 16
SEARCH_GROWTH_FACTOR = 4


def teaching_teams(tables: GymTables) -> DataFrame:
    """Return each professor's team: their connected component in the co-teaching graph.

    Each activity adds an edge from each professor to its lowest-id professor, not to all others.
    """
    teaching = materialize(known_teaching(tables))
    anchors = teaching.groupBy("activity_id").agg(F.min("professor_id").alias("anchor"))
    edges = join_dimension(teaching, anchors, "activity_id").selectExpr(
        "professor_id AS a", "anchor AS b"
    )
    components = connected_components(edges).withColumnRenamed("node", "professor_id")
    anchor_counts = anchors.groupBy(col("anchor").alias("professor_id")).count()
    professor_teams = materialize(
        tables.professors.join(components, "professor_id", "left")
        .join(anchor_counts, "professor_id", "left")
        .selectExpr(
            "professor_id",
            "coalesce(component, professor_id) AS team",
            "coalesce(count, 0) AS n_anchored",
        )
    )
    teams = professor_teams.groupBy("team").agg(
        F.min("professor_id").alias("team_id"),
        count("*").alias("team_size"),
        F.sum("n_anchored").alias("team_activities"),
    )
    return join_dimension(professor_teams, teams, "team").drop("team", "n_anchored")


def assign_lead_professors(tables: GymTables) -> DataFrame:
    """Assign each scheduled activity a lead, unless all its professors lead an overlapping one."""
    busy_periods = aggregate_busy_periods(
        valid_slots(tables).withColumn("period", slot_period()), "activity_id"
    )
    scheduled = materialize(
        busy_periods.join(tables.activities, "activity_id", "left_semi")
    )
    staffed = join_dimension(
        known_teaching(tables), scheduled, "activity_id", skewed_like=tables.teaches
    )
    candidates = materialize(
        staffed.selectExpr(
            "activity_id AS request",
            "professor_id AS resource",
            "busy AS periods",
            "1L AS demand",
        )
    )
    return (
        scheduled.selectExpr("activity_id AS request")
        .join(candidates.groupBy("request").count(), "request", "left")
        .join(book_resources(candidates), "request", "left")
        .selectExpr(
            "request AS activity_id",
            "coalesce(count, 0) AS n_candidates",
            "resource AS lead_professor_id",
        )
    )


def cover_candidates(
    tables: GymTables, first_circle: int = INITIAL_SEARCH_SIZE
) -> DataFrame:
    """For each slot, return the three least busy available professors who teach in its room.

    A room's professors are checked by ascending workload in growing batches, starting with
    `first_circle` professors, until three are available or none remain. This avoids joining every
    slot of a busy room to all of its professors.
    """
    slots = (
        valid_slots(tables)
        .dropna(subset="activity_id")
        .withColumn("period", slot_period())
    )
    teaching = get_teaching_pairs(tables)
    bookings, ranked_staff = run_concurrently(
        slots.sparkSession,
        materialize,
        [_get_professor_bookings(slots, teaching), _rank_room_staff(slots, teaching)],
    )
    room_period_key = ["room_id", "period"]
    slots = slots.dropna(subset="room_id").select("slot_id", *room_period_key)
    pending = slots.select(*room_period_key).distinct()
    matches = []
    last_rank = 0
    rank_limit = first_circle
    n_pending = 1
    while n_pending:
        batch = ranked_staff.where(col("place").between(last_rank + 1, rank_limit))
        candidates = join_dimension(
            join_many_to_many(pending, batch, "room_id"), bookings, "professor_id"
        )
        available = candidates.where(~periods_overlap(array("period"), "busy")).drop(
            "busy"
        )
        matches.append(
            materialize(
                top_n_per_group(
                    available, room_period_key, ["place"], N_SUBSTITUTES, "choice_no"
                )
            )
        )
        completed = (
            union_all(matches)
            .groupBy(*room_period_key)
            .count()
            .where(col("count") >= N_SUBSTITUTES)
        )
        rooms_with_more_staff = ranked_staff.where(col("place") == rank_limit + 1)
        pending, n_pending = materialize_with_count(
            join_dimension(pending, rooms_with_more_staff, "room_id", "left_semi").join(
                completed, room_period_key, "left_anti"
            )
        )
        last_rank = rank_limit
        rank_limit = rank_limit * SEARCH_GROWTH_FACTOR

    substitutes = top_n_per_group(
        union_all(matches), room_period_key, ["place"], N_SUBSTITUTES, "choice_no"
    )
    return join_many_to_many(slots, substitutes, room_period_key).select(
        "slot_id", "choice_no", "professor_id", "weekly_minutes"
    )


def _get_professor_bookings(slots: DataFrame, teaching: DataFrame) -> DataFrame:
    """Return each professor's `busy` periods."""
    teaching_periods = join_dimension(
        repartition_for_compute(teaching),
        aggregate_busy_periods(slots, "activity_id"),
        "activity_id",
    )
    return aggregate_busy_periods(
        teaching_periods.withColumn("period", explode("busy")), "professor_id"
    )


def _rank_room_staff(slots: DataFrame, teaching: DataFrame) -> DataFrame:
    """Rank each room's professors by ascending weekly workload, with the rank in `place`."""
    activity_minutes = slots.groupBy("activity_id").agg(
        F.sum(slot_minutes()).alias("minutes")
    )
    workloads = materialize(
        join_dimension(teaching, activity_minutes, "activity_id")
        .groupBy("professor_id")
        .agg(F.sum("minutes").alias("weekly_minutes"))
    )
    activity_rooms = (
        slots.dropna(subset="room_id").select("activity_id", "room_id").distinct()
    )
    staff = (
        join_many_to_many(activity_rooms, teaching, "activity_id")
        .select("room_id", "professor_id")
        .distinct()
    )
    staff = join_dimension(staff, workloads, "professor_id", skewed_like=teaching)
    return numbered(staff, ["room_id"], ["weekly_minutes", "professor_id"], "place")
