from collections import Counter
from functools import partial
from pathlib import Path

from pyspark.sql import functions as F
from pyspark.sql.functions import inline

from clubtally import GymTables
from clubtally.operators.booking import book_resources
from clubtally.operators.skew import KeyProfile
from clubtally.plans.planning import admissions, rebuild, rooms, staffing
from clubtally.plans.planning.attendance import Attendance
from clubtally.plans.planning.claims import ActivityRelations
from clubtally.plans.timetable import clashes, publishing
from tests import brute_force, golden
from tests.support import (
    ask,
    assert_matches_reference,
    create_df,
    tuples,
    create_typed_df,
)


def test_publishing_replaces_entire_timetable(gym, journal):
    publishing.publish_timetable(gym(**golden.ROWS), journal)
    slots = [
        (1, 10, 1, 2, 5, 1440),
        (2, 99, 1, 2, 0, 9),
        (3, 10, 9, 2, 0, 9),
        (4, 10, 1, 8, 0, 9),
    ]
    entry = publishing.publish_timetable(
        gym(**golden.ROWS | {"timetable": slots}), journal
    )
    assert [row[:4] for row in tuples(journal.read("timetable"))] == [
        (1, 2, "00:05", "24:00")
    ]
    assert Path(entry.path, "timetable.parquet", "iso_weekday=2").is_dir()
    reasons = [row[-1] for row in tuples(entry.read("unpublished_slots"))]
    assert reasons == ["unknown_activity", "unknown_room", "invalid_times"]


def test_room_clash_resolution_prefers_two_short_slots_only_with_more_members(gym):
    def make_day_slots(weekday, long_activity):
        intervals = [
            (long_activity, 0, 120),
            (11, 0, 60),
            (13, 60, 120),
            (None, 120, 180),
        ]
        return [
            (weekday * 10 + n, a, 1, weekday, s, e)
            for n, (a, s, e) in enumerate(intervals)
        ]

    extra_enrollments = [(member, 15, None, golden.SIGNUP_TIME) for member in range(4)]
    tables = gym(
        **golden.with_extra_rows(enrollments=extra_enrollments)
        | {"timetable": make_day_slots(1, 10) + make_day_slots(2, 15)}
    )
    assert tuples(rooms.resolve_room_clashes(tables)) == [
        (1, 1, 5, 3, [11, 12, 13], [10]),
        (1, 2, 7, 4, [20, 23], [21, 22]),
    ]


def test_concurrent_slots_get_distinct_rooms_until_none_are_available(gym, journal):
    assigned_slots = [(room, 10, room, 1, 0, 60) for room in (1, 2, 3)]
    unassigned_slots = [(slot, 10, None, 2, 0, 60) for slot in range(10, 15)]
    tables = gym(**golden.ROWS | {"timetable": assigned_slots + unassigned_slots})
    timetable = tuples(rooms.assign_missing_rooms(tables, journal).read("timetable"))
    assert timetable[:3] == assigned_slots
    assert Counter(slot[2] for slot in timetable[3:]) == {1: 1, 2: 1, 3: 1, None: 2}


def test_bids_deferred_to_later_pass_are_granted(spark):
    periods_expr = "array(named_struct('starts', int(id), 'ends', int(id) + 1))"
    candidates_df = spark.range(7).selectExpr(
        "id AS request", "1 AS resource", f"{periods_expr} AS periods", "1L AS demand"
    )
    assert tuples(book_resources(candidates_df, bids_per_pass=3)) == [
        (n, 1) for n in range(7)
    ]


def test_substitutes_are_found_beyond_initial_candidate_pool(spark, small_dir):
    candidates_df = staffing.cover_candidates(
        GymTables.read(spark, small_dir), first_circle=1
    )
    assert_matches_reference("cover_candidates", candidates_df, small_dir)


def test_attendance_accumulates_across_scheduling_passes(spark, no_broadcast):
    def make_slots_df(*rows):
        schema = "activity_id bigint, iso_weekday int, start_minute int, end_minute int"
        return create_typed_df(spark, schema, rows)

    def make_pending_df(*activity_ids):
        return create_df(spark, "activity_id", list(zip(activity_ids)))

    def collect_busy_counts(attendance):
        return tuples(attendance.due().select("activity_id", inline("due")))

    enrollments_df = create_df(
        spark, "member_id activity_id", [(1, 1), (1, 2), (1, 3), (2, 2), (2, 3), (3, 3)]
    )
    teaching_df = create_df(spark, "professor_id activity_id", [(1, 1)])
    initial = Attendance.of(
        ActivityRelations.of(teaching_df, enrollments_df, KeyProfile.of(teaching_df))
    )
    first_pass = initial.after(make_slots_df((1, 1, 0, 31)), make_pending_df(2, 3))
    assert collect_busy_counts(first_pass) == [
        (2, 0, 1),
        (2, 1, 1),
        (3, 0, 1),
        (3, 1, 1),
    ]
    second_pass = first_pass.after(
        make_slots_df((2, 1, 30, 60), (2, 7, 1410, 1440)), make_pending_df(3)
    )
    assert collect_busy_counts(second_pass) == [(3, 0, 1), (3, 1, 2), (3, 335, 2)]
    assert second_pass.pairs.count() == 3


def test_rebuild_leaves_valid_timetable_unchanged(gym):
    rebuilt_rows = tuples(rebuild.rebuild_timetable(gym(**golden.ROWS)))
    assert [row[:7] for row in rebuilt_rows] == [
        (*slot, "kept") for slot in golden.ROWS["timetable"]
    ]


def statuses_after_rebuilding(
    gym, slots: list[tuple], **table_overrides: list[tuple]
) -> list[str]:
    tables = gym(
        **{"rooms": golden.ROWS["rooms"], "timetable": slots} | table_overrides
    )
    return [row[6] for row in tuples(rebuild.rebuild_timetable(tables))]


def test_rebuild_moves_slots_only_when_required(gym):
    """Slots 1 and 2 are adjacent, 3 displaces 4 so 5 can stay, and 6 and 7 share one member."""
    slots = [(1, 1, 1, 1, 600, 632), (2, 2, 1, 1, 632, 660)]
    slots += [(3, 3, 1, 2, 600, 660), (4, 4, 1, 2, 650, 720), (5, 5, 1, 2, 710, 780)]
    slots += [
        (6, 6, 1, 3, 600, 660),
        (7, 7, 2, 3, 659, 720),
        (8, None, None, 4, 600, 660),
    ]
    enrollment_keys = [(1, 1), (1, 2), (2, 3), (3, 3), (4, 4), (5, 6), (5, 7), (6, 6)]
    enrollments = [(*key, None, golden.SIGNUP_TIME) for key in enrollment_keys]
    statuses = statuses_after_rebuilding(gym, slots, enrollments=enrollments)
    assert statuses == "kept kept kept moved kept kept moved moved".split()


def test_rebuild_expands_search_to_all_rooms(gym):
    slots = [
        (7 * a + day, a, 1, day, 360, 1320) for a in range(18) for day in range(1, 8)
    ]
    statuses = statuses_after_rebuilding(
        gym, slots, rooms=[(n, None) for n in range(20)]
    )
    assert Counter(statuses) == {"kept": 7, "moved": 119}


def test_rebuild_finds_last_free_interval_at_minute_granularity(gym):
    full_day_slots = [(day, day, 1, day, 0, 1440) for day in range(2, 8)]
    slots = [(0, 0, 1, 1, 0, 607), (1, 1, 1, 1, 618, 1440), *full_day_slots]
    slots += [(8, 8, None, 3, 0, 11), (9, 9, None, 3, 0, 12)]
    statuses = statuses_after_rebuilding(gym, slots, rooms=[(1, None)])
    assert statuses == ["kept"] * 8 + ["moved", "unplaced"]


def test_allocation_matches_reference_with_small_signup_chunks(
    spark, awkward_dir, no_broadcast
):
    allocation_df = admissions.allocate_places(
        GymTables.read(spark, awkward_dir), run_length=4
    )
    result = assert_matches_reference(
        "allocate_class_places", allocation_df, awkward_dir
    )
    assert set(result["status"].to_pylist()) == set(admissions.TABLE_BY_STATUS)


def test_allocation_publishes_one_table_per_status_despite_nulls_and_duplicates(
    gym, journal
):
    """Class 1 has unlimited capacity and overlaps 2 (capacity 1); 3 has capacity 0; 4 has no slot."""
    dated_keys = [
        (1, 1),
        (1, 2),
        (2, 2),
        (3, 1),
        (3, 2),
        (5, 2),
        (2, 2),
        (5, 3),
        (5, 4),
        (None, 2),
    ]
    signups = [(*key, f"2026-01-{10 + n}") for n, key in enumerate(dated_keys)]
    signups += [(4, 2, None), (4, 2, None), (2, 2, None), (6, None, None)]
    tables = gym(
        timetable=[
            (1, 1, None, 1, 600, 660),
            (2, 2, 1, 1, 630, 690),
            (3, 3, 2, 2, 600, 660),
        ],
        room_sites=[(1, 1, 1), (2, 1, 0)],
        enrollments=[(*signup, golden.SIGNUP_TIME) for signup in signups],
    )
    entry = admissions.publish_allocation(tables, journal)
    assert {table: tuples(entry.read(table)) for table in entry.schemas} == {
        "admissions": [
            (*key, "admitted", None) for key in [(1, 1), (2, 2), (3, 1), (5, 4)]
        ],
        "waiting_lists": [
            (4, 2, "waiting", 2),
            (5, 2, "waiting", 1),
            (5, 3, "waiting", 1),
        ],
        "clashes": [(1, 2, "clash", None), (3, 2, "clash", None)],
    }


def test_rebuild_schedules_every_slot_and_halves_member_clashes(
    spark, medium_dir, journal
):
    original_tables = GymTables.read(spark, medium_dir)
    entry = rebuild.publish_rebuilt_timetable(original_tables, journal)
    rows = tuples(entry.read("timetable"))
    brute_force.rebuild_timetable(rows, partial(ask, medium_dir))
    status_counts = Counter(row[6] for row in rows)
    assert (
        status_counts["unplaced"] == 0
        and status_counts["kept"] > status_counts["moved"]
    )

    rebuilt_tables = original_tables.replace(
        timetable=GymTables.read(spark, entry.path).timetable
    )
    n_clashes_before, n_clashes_after = (
        clashes.find_member_clashes(tables).agg(F.sum("n_clashes")).first()[0]
        for tables in (original_tables, rebuilt_tables)
    )
    assert n_clashes_after < n_clashes_before / 2
