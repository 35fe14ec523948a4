from datetime import date

from clubtally.plans.changes import rebilling
from tests.support import track_rows_shuffled, tuples


def test_month_end_bills_shuffle_at_most_one_row_per_enrollment(
    spark, busy_gym, no_broadcast
):
    months = [date(2026, month, 1) for month in (1, 2, 3)]
    tables = busy_gym.replace(enrollments=busy_gym.enrollments.where("member_id > 0"))
    with track_rows_shuffled(spark) as shuffle_counts:
        bills = tuples(rebilling.month_end_bills(tables, months))
    current_bills = tuples(rebilling.compute_current_bills(tables))
    assert bills == [(*bill, month) for bill in current_bills for month in months]
    assert max(shuffle_counts) <= tables.enrollments.count()
