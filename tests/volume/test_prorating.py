from datetime import date

from clubtally.plans.changes import prorating
from tests.support import track_rows_shuffled, tuples


def test_prorated_bills_shuffle_at_most_one_row_per_enrollment_and_member(
    spark, busy_gym, no_broadcast
):
    months = [date(2026, month, 1) for month in range(1, 13)]
    with track_rows_shuffled(spark) as shuffle_counts:
        bills = tuples(prorating.prorated_bills(busy_gym, months))
    assert sum(billed_days for _, _, billed_days, _ in bills) == 500 * 365
    assert (
        max(shuffle_counts) <= busy_gym.enrollments.count() + busy_gym.members.count()
    )
