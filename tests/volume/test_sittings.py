import pytest

from clubtally.sources.keyed import N_KEYS_PROBED
from clubtally.sources.workspace import materialize
from clubtally.streaming.signups import SignupSessions
from tests.support import track_rows_read

N_MEMBERS = 4 * N_KEYS_PROBED


@pytest.fixture
def job(gym, journal) -> SignupSessions:
    job = SignupSessions(gym(), journal)
    job.catch_up()
    return job


def count_scans_for_bulk_signup(job: SignupSessions, minute: int) -> int:
    columns = [
        "id AS member_id",
        "1L AS activity_id",
        f"timestamp({minute * 60}) AS enrolled_at",
    ]
    batch_df = materialize(job.spark.range(N_MEMBERS).selectExpr(*columns))
    with track_rows_read(job.spark) as read_counts, job.journal.publish() as entry:
        job.apply(batch_df, entry)
    return sum(read_counts) // N_MEMBERS


def test_scans_stored_sessions_once_and_batch_at_most_twice(spark, job):
    assert count_scans_for_bulk_signup(job, minute=0) == 1
    assert count_scans_for_bulk_signup(job, minute=30) == 3
    with track_rows_read(spark) as read_counts:
        sessions = job.result().toArrow()
    assert sessions["n_signups"].to_pylist() == [2] * N_MEMBERS
    assert sum(read_counts) == 2 * N_MEMBERS
