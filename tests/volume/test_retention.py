from clubtally.plans.changes import movement
from tests.support import track_rows_shuffled, tuples


def test_retention_shuffles_each_change_once(spark, gym):
    joins = [(n, n, 1, "join", "2026-01-15", "2026-01-15") for n in range(4_000)]
    leaves = [
        (4_000 + n, n, 1, "leave", "2026-02-15", "2026-02-15") for n in range(1_000)
    ]
    with track_rows_shuffled(spark) as shuffle_counts:
        rows = tuples(
            movement.enrollment_retention(gym(enrollment_changes=joins + leaves))
        )
    assert [row[1:] for row in rows] == [
        (0, 4_000, 4_000, 1.0),
        (1, 4_000, 3_000, 0.75),
    ]
    assert sum(shuffle_counts) < 1.1 * len(joins + leaves)
