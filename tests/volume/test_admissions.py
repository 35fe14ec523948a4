from clubtally.plans.planning import admissions
from tests import golden
from tests.support import track_rows_read, track_rows_shuffled, tuples


def test_cascading_reallocations_do_not_reshuffle_unaffected_members(spark, gym):
    """Each clash frees a class's only seat for the next member, requiring one pass per member."""
    cascading_signups = [(n // 2, (n + 1) // 2, f"2026-01-{n + 10}") for n in range(8)]
    unaffected_signups = [
        (member, activity, None) for member in range(10, 1_010) for activity in (8, 9)
    ]
    tables = gym(
        timetable=[(n, n, 1 if n < 8 else None, 1, 600, 660) for n in range(10)],
        room_sites=[(1, 1, 1)],
        enrollments=[
            (*signup, golden.SIGNUP_TIME)
            for signup in cascading_signups + unaffected_signups
        ],
    )
    with track_rows_shuffled(spark) as shuffle_counts:
        statuses = [row[2] for row in tuples(admissions.allocate_places(tables))]
    assert statuses == ["admitted", "clash"] * 1_004
    assert sum(count >= len(unaffected_signups) for count in shuffle_counts) <= 4


def test_admitted_enrollments_are_scanned_at_most_five_times(spark, gym, journal):
    """One scan each to profile and rank enrollments, then to find clashing, waitlisted and admitted rows."""
    enrollment_keys = [(member, member % 1_000) for member in range(2_000)]
    tables = gym(
        timetable=[(n, n, 1, 1, 600, 660) for n in range(1_000)],
        room_sites=[(1, 1, 2)],
        enrollments=[(*key, None, golden.SIGNUP_TIME) for key in enrollment_keys],
    )
    with track_rows_read(spark) as read_counts:
        entry = admissions.publish_allocation(tables, journal)
    assert tuples(entry.read("admissions")) == [
        (*key, "admitted", None) for key in enrollment_keys
    ]
    assert sum(count // len(enrollment_keys) for count in read_counts) <= 5
