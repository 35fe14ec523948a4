"""Entry points for the streaming jobs.

Given a `feed_dir`, a job processes the files added there since its last run with the same
`output_dir`. Without one, it replays the stored tables as its feed.
"""

from pyspark.sql import DataFrame, SparkSession

from clubtally.sources.journal import Journal
from clubtally.sources.tables import GymTables
from clubtally.streaming import billing, checks, headcounts, signups
from clubtally.streaming.job import StreamingJob


def stream_member_bill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feed_dir: str | None = None,
) -> DataFrame:
    """Update each member's bill as sign-ups arrive."""
    return _run(billing.MemberBills, spark, data_dir, output_dir, feed_dir)


def stream_charge_ledger(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feed_dir: str | None = None,
) -> DataFrame:
    """Post each new sign-up to a ledger exactly once, as a charge or a rejection with a reason."""
    return _run(billing.ChargeLedger, spark, data_dir, output_dir, feed_dir)


def stream_signups_per_hour(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feed_dir: str | None = None,
) -> DataFrame:
    """Count sign-ups and members per hour, tracking rows over a day late separately."""
    return _run(signups.SignupsPerHour, spark, data_dir, output_dir, feed_dir)


def stream_trending_activities(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feed_dir: str | None = None,
) -> DataFrame:
    """Maintain the top ten activities by sign-up count for each seven-day sliding window."""
    return _run(signups.TrendingActivities, spark, data_dir, output_dir, feed_dir)


def stream_signup_sessions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feed_dir: str | None = None,
) -> DataFrame:
    """Sessionize each member's sign-ups so that one confirmation can cover each session."""
    return _run(signups.SignupSessions, spark, data_dir, output_dir, feed_dir)


def stream_type_headcount(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feed_dir: str | None = None,
) -> DataFrame:
    """Maintain the member count and base-fee income for each membership type."""
    return _run(headcounts.TypeHeadcount, spark, data_dir, output_dir, feed_dir)


def stream_class_sizes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feed_dir: str | None = None,
) -> DataFrame:
    """Update each activity's class size as members join and leave."""
    return _run(headcounts.ClassSizes, spark, data_dir, output_dir, feed_dir)


def stream_quick_cancellations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feed_dir: str | None = None,
) -> DataFrame:
    """Report enrollments cancelled within 24 hours so that their charges can be reviewed."""
    return _run(checks.QuickCancellations, spark, data_dir, output_dir, feed_dir)


def stream_orphan_joins(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feed_dir: str | None = None,
) -> DataFrame:
    """Report join events with no active member at event time, correcting for late changes."""
    return _run(checks.OrphanJoins, spark, data_dir, output_dir, feed_dir)


def _run(
    job_type: type[StreamingJob],
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    feed_dir: str | None,
) -> DataFrame:
    tables = GymTables.read(spark, data_dir, verify=True)
    job = job_type(tables, Journal(spark, output_dir), feed_dir)
    if feed_dir:
        job.catch_up()
    else:
        job.replay()
    return job.result()
