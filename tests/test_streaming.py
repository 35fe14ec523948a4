import shutil
from itertools import count
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from clubtally import GymTables
from clubtally.sources.files import Folder
from clubtally.sources.journal import Entry
from clubtally.streaming import billing, checks, headcounts, queries, signups
from clubtally.streaming.job import StreamingJob
from tests import golden
from tests.support import assert_matches_reference, tuples, parse_utc

NOW = "2026-06-01"
INCOMPLETE_ENROLLMENTS = [(None, 10, NOW, NOW), (1, None, NOW, NOW), (1, 10, None, NOW)]


@pytest.fixture
def send(gym):
    """Provide a helper that writes rows to a job's feeds, processes them and returns the result."""

    def send_and_process(job, **rows_by_feed):
        input_tables = gym(**rows_by_feed)
        for feed in rows_by_feed:
            job.deliver(feed, input_tables[feed])
        job.catch_up()
        return tuples(job.result())

    return send_and_process


@pytest.mark.parametrize("is_published", [False, True])
def test_rows_are_processed_exactly_once_after_crash_around_commit(
    gym, journal, send, monkeypatch, is_published
):
    tables = gym(**golden.ROWS)
    enrollments = golden.ROWS["enrollments"]
    send(billing.MemberBills(tables, journal), enrollments=enrollments[:3])
    original_seal = Entry.seal

    def crash_on_commit(entry):
        if is_published:
            original_seal(entry)
        raise OSError("injected fault")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="injected"
    ):
        patch.setattr(Entry, "seal", crash_on_commit)
        send(billing.MemberBills(tables, journal), enrollments=enrollments[3:])
    bills = send(billing.MemberBills(tables, journal), enrollments=enrollments)
    assert bills == [(bill[0], bill[4], *bill[-2:]) for bill in golden.EXPECTED_BILLS]


@pytest.mark.parametrize("step", [(Folder, "move_to"), (StreamingJob, "catch_up")])
def test_interrupted_or_repeated_replay_delivers_rows_exactly_once(
    spark, awkward_dir, journal, monkeypatch, step
):
    original_method = getattr(*step)
    call_counter = count()

    def fail_on_second_call(*args):
        if next(call_counter) == 1:
            raise OSError("injected fault")
        original_method(*args)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="injected fault"):
        patch.setattr(*step, fail_on_second_call)
        queries.stream_charge_ledger(spark, awkward_dir, journal.path)
    rows = tuples(GymTables.read(spark, awkward_dir).enrollments)
    for _ in range(2):
        ledger_df = queries.stream_charge_ledger(spark, awkward_dir, journal.path)
        assert_matches_reference("stream_charge_ledger", ledger_df, awkward_dir)
        assert tuples(journal.read_appended("quarantine")) == [
            r for r in rows if None in r[:2]
        ]


def test_trending_recomputes_only_affected_windows(gym, journal, send):
    job = signups.TrendingActivities(gym(), journal)
    send(job, enrollments=[(1, 10, "2026-03-01", NOW)])
    rankings = send(
        job, enrollments=[(1, 11, "2026-01-01", NOW), (1, 12, "2026-05-01", NOW)]
    )
    assert (
        len(rankings) == 21 and journal.latest().read("trending_upserts").count() == 14
    )


def test_trending_counts_complete_signups_once_and_upserts_only_changed_counts(
    gym, journal, send
):
    job = signups.TrendingActivities(gym(), journal)
    event_time = "1969-12-31 23:59"
    first = (1, 10, event_time, NOW)
    second = (1, 11, event_time, NOW)
    late = (2, 11, event_time, NOW)
    assert send(job, enrollments=INCOMPLETE_ENROLLMENTS) == []
    rankings = send(job, enrollments=[first, first, second])
    assert send(job, enrollments=[first, *INCOMPLETE_ENROLLMENTS]) == rankings
    assert send(job, enrollments=[first, late]) == [
        (parse_utc(f"1969-12-{day}"), *ranked_activity)
        for day in range(25, 32)
        for ranked_activity in [(1, 11, 2), (2, 10, 1)]
    ]
    upserts_df = journal.latest().read("daily_signups_upserts")
    assert tuples(upserts_df.select("activity_id", "n_signups")) == [(11, 2)]


def test_stream_picks_up_files_added_to_initially_empty_feed(
    spark, awkward_dir, tmp_path
):
    def run_stream():
        return queries.stream_charge_ledger(
            spark, awkward_dir, f"{tmp_path}/out", str(tmp_path)
        )

    assert run_stream().isEmpty()
    shutil.copy(f"{awkward_dir}/enrollments.parquet", tmp_path / "enrollments.parquet")
    assert_matches_reference("stream_charge_ledger", run_stream(), awkward_dir)


def test_ledger_is_append_only_and_quarantines_null_ids(gym, journal, send):
    job = billing.ChargeLedger(gym(**golden.ROWS), journal)
    send(
        job,
        enrollments=[(1, 10, None, NOW), (None, 10, None, NOW), (None, 10, None, NOW)],
    )
    original_files = {
        path: path.read_bytes() for path in Path(journal.latest().path).rglob("part-*")
    }
    ledger = send(
        job, enrollments=[(1, 10, NOW, NOW), (1, 99, NOW, NOW), (99, 99, NOW, NOW)]
    )
    assert ledger == [
        (1, 10, "charged", *golden.parse_amounts("9.04")),
        (1, 99, "bad_activity", None),
        (99, 99, "bad_member", None),
    ]
    assert all(path.read_bytes() == content for path, content in original_files.items())
    assert (
        tuples(journal.read_appended("quarantine"))
        == [(None, 10, None, parse_utc(NOW))] * 2
    )


def test_late_rows_are_written_to_side_output_once(gym, journal, send):
    job = signups.SignupsPerHour(gym(), journal)
    on_time = (1, 10, "2026-01-01 10:15", "2026-01-02 10:15")
    late = (2, 10, "2026-01-01 10:15", "2026-01-02 10:15:00.000001")
    send(job, enrollments=[on_time, late])
    hourly_counts = send(job, enrollments=[late, (1, 11, *on_time[2:])])
    assert hourly_counts == [(parse_utc("2026-01-01 10:00"), 2, 1, 1)]
    assert [row[:2] for row in tuples(journal.read_appended("late"))] == [(2, 10)]


def test_late_signup_merges_two_sessions(gym, journal, send):
    job = signups.SignupSessions(gym(), journal)
    start, midpoint, end = (
        f"2026-01-01 {time}" for time in ("10:00", "10:30", "11:00")
    )
    assert len(send(job, enrollments=[(1, 12, start, NOW), (1, 10, end, NOW)])) == 2
    sessions = send(job, enrollments=[(1, 12, midpoint, NOW)])
    assert sessions == [(1, parse_utc(start), parse_utc(end), 3, [10, 12])]


def test_sessions_ignore_incomplete_and_duplicate_signups(gym, journal, send):
    job = signups.SignupSessions(gym(), journal)
    signup = (1, 10, NOW, NOW)
    assert send(job, enrollments=INCOMPLETE_ENROLLMENTS) == []
    for _ in range(2):
        sessions = send(job, enrollments=[signup, signup, *INCOMPLETE_ENROLLMENTS])
        assert sessions == [(1, parse_utc(NOW), parse_utc(NOW), 1, [10])]


def test_quick_cancellations_handle_out_of_order_events(gym, journal, send):
    job = checks.QuickCancellations(gym(), journal)
    join_event = (2, 1, 10, "join", "2026-01-01", NOW)
    leave_event = (1, 1, 10, "leave", "2026-01-02", NOW)
    assert send(job, enrollment_changes=[leave_event]) == []
    assert [
        row[:2] for row in send(job, enrollment_changes=[join_event, leave_event])
    ] == [(2, 1)]


def test_late_member_changes_add_and_retract_findings(gym, journal, send):
    job = checks.OrphanJoins(gym(**golden.ROWS), journal)
    join_events = [
        (1, 1, 10, "join", "2026-02-01", NOW),
        (2, 99, 10, "join", "2026-02-01", NOW),
    ]
    assert [(row[0], row[-1]) for row in send(job, enrollment_changes=join_events)] == [
        (2, "unknown")
    ]
    changes = [
        (1, 1, "delete", None, None, "2026-02-01", NOW),
        (2, 99, "insert", "New", 0, "2026-01-31", NOW),
    ]
    assert [(row[0], row[-1]) for row in send(job, member_changes=changes)] == [
        (1, "deleted")
    ]


@pytest.mark.parametrize(
    ("name", "job_type"),
    [
        ("stream_trending_activities", signups.TrendingActivities),
        ("stream_type_headcount", headcounts.TypeHeadcount),
        ("stream_class_sizes", headcounts.ClassSizes),
    ],
)
def test_result_is_independent_of_arrival_order(
    spark, awkward_dir, journal, name, job_type
):
    job = job_type(GymTables.read(spark, awkward_dir), journal)
    (feed,) = job.feeds
    for predicate in ("hash(*) > 0", "hash(*) < 500000000"):
        job.deliver(feed, job.tables[feed].where(predicate))
        job.catch_up()
    assert_matches_reference(name, job.result(), awkward_dir)
