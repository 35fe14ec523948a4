from clubtally.sources.workspace import materialize
from clubtally.streaming.signups import TrendingActivities
from tests.support import track_rows_read

N_ACTIVITIES = 5_000


def count_scans_to_populate_day(job: TrendingActivities, day: int) -> int:
    columns = [
        "1L AS member_id",
        "id AS activity_id",
        f"timestamp({day * 86_400}) AS enrolled_at",
    ]
    batch_df = materialize(job.spark.range(N_ACTIVITIES).selectExpr(*columns))
    with track_rows_read(job.spark) as read_counts, job.journal.publish() as entry:
        job.apply(batch_df, entry)
    return sum(read_counts) // N_ACTIVITIES


def test_scans_batch_once_and_batch_counts_once_per_table(gym, journal):
    job = TrendingActivities(gym(), journal)
    job.catch_up()
    assert count_scans_to_populate_day(job, day=0) == 3
    assert count_scans_to_populate_day(job, day=100) == 3
    # Stored counts are read only for a previously seen day, adding one scan per table.
    assert count_scans_to_populate_day(job, day=100) == 5
