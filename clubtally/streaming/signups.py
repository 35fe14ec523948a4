"""Streaming sign-up aggregations by hour, seven-day sliding window and session."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    broadcast,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    date_from_unix_date,
    date_sub,
    desc,
    explode,
    expr,
    isnull,
    lit,
    sequence,
    unix_date,
)

from clubtally.functions.utc import (
    MICROS_PER_HOUR,
    MICROS_PER_MINUTE,
    floor_timestamp,
    is_late,
    micros_between,
    utc_day,
    utc_midnight,
)
from clubtally.operators.ordered import top_n_per_group
from clubtally.operators.rows import union_all
from clubtally.plans.membership.register import ENROLLMENT_KEY
from clubtally.session import together
from clubtally.sources.journal import Entry
from clubtally.sources.keyed import KeyedTable
from clubtally.sources.schemas import COLUMNS, get_schema_ddl
from clubtally.sources.workspace import materialize_with_metrics
from clubtally.streaming.job import StreamingJob, deduplicate_stream

SIGNUP_KEY = [*ENROLLMENT_KEY, "enrolled_at"]
WINDOW_DAYS = 7
N_TRENDING = 10
SESSION_GAP_MICROS = 30 * MICROS_PER_MINUTE


def deduplicate_signups(enrollments: DataFrame) -> DataFrame:
    """Emit each sign-up once, on first arrival, dropping rows with a null key column."""
    return deduplicate_stream(enrollments.select(*SIGNUP_KEY).dropna())


class SignupsPerHour(StreamingJob):
    """Count sign-ups and distinct members per hour.

    Rows over a day late are counted separately and stored in `late`. Lateness is based on each
    row's `enrolled_at` and `received_at` rather than a watermark, so it does not depend on batch
    boundaries.
    """

    feeds = ("enrollments",)
    starts_empty = {
        "hours": "hour_start timestamp, n_on_time bigint, n_late bigint, n_members bigint",
        "late": get_schema_ddl("enrollments"),
    }

    @property
    def hours(self) -> KeyedTable:
        return KeyedTable(self.journal, "hours", ["hour_start"])

    def stream(self, enrollments: DataFrame) -> DataFrame:
        """Emit deduplicated rows, plus one marker (null `is_late`) per hour and on-time member."""
        signups = enrollments.dropna(subset=SIGNUP_KEY).withColumns(
            {
                "hour_start": floor_timestamp("enrolled_at", MICROS_PER_HOUR),
                "is_late": is_late("enrolled_at"),
            }
        )
        member_markers = signups.where("NOT is_late").select("hour_start", "member_id")
        return deduplicate_stream(union_all([signups, member_markers]))

    def apply(self, batch: DataFrame, entry: Entry) -> None:
        deltas = batch.groupBy("hour_start").agg(
            count_if(~col("is_late")).alias("n_on_time"),
            count_if("is_late").alias("n_late"),
            count_if(isnull("is_late")).alias("n_members"),
        )
        with together(self.spark) as submit:
            submit(
                entry.write,
                "late",
                batch.where("is_late").select(*COLUMNS["enrollments"]),
            )
            submit(self.hours.add, entry, deltas)

    def result(self) -> DataFrame:
        return self.hours.read()


class TrendingActivities(StreamingJob):
    """Rank the top ten activities by sign-ups in seven-day windows starting at each UTC midnight.

    Each micro-batch increments the counts per day and activity, then re-aggregates and re-ranks
    the windows that contain any of its days.
    """

    feeds = ("enrollments",)
    starts_empty = {
        "daily_signups": "day date, activity_id bigint, n_signups bigint",
        "trending": "window_start timestamp, place_no int, activity_id bigint, n_signups bigint",
    }

    @property
    def daily(self) -> KeyedTable:
        return KeyedTable(self.journal, "daily_signups", ["day", "activity_id"])

    @property
    def lists(self) -> KeyedTable:
        return KeyedTable(self.journal, "trending", ["window_start", "place_no"])

    def stream(self, enrollments: DataFrame) -> DataFrame:
        return deduplicate_signups(enrollments)

    def apply(self, batch: DataFrame, entry: Entry) -> None:
        by_day = batch.groupBy(utc_day("enrolled_at").alias("day"), "activity_id")
        deltas, metrics = materialize_with_metrics(
            by_day.agg(count("*").alias("n_signups")),
            days=collect_set(unix_date("day")),
        )
        # These driver-side sets are bounded by the date range, regardless of sign-up volume.
        batch_days = set(metrics["days"])
        window_starts = {day - n for day in batch_days for n in range(WINDOW_DAYS)}
        covered_days = {day + n for day in window_starts for n in range(WINDOW_DAYS)}
        windows = _create_dates_df(self.spark, "first_day", window_starts)
        with together(self.spark) as submit:
            submit(self.daily.add, entry, deltas, self._stored_counts(batch_days))
            counts = self._stored_counts(covered_days).unionByName(deltas)
            # Counts only increase, so a ranking never shrinks and the upsert needs no deletes.
            self.lists.upsert(entry, _rank_top_activities(counts, windows))

    def result(self) -> DataFrame:
        return self.lists.read()

    def _stored_counts(self, days: set[int]) -> DataFrame:
        """Read the stored counts for the given days.

        The range filter enables Parquet page skipping even when the days span many buckets.
        """
        bounds = min(days, default=0), max(days, default=0)
        in_range = col("day").between(
            *(date_from_unix_date(lit(day)) for day in bounds)
        )
        return self.daily.read(among=_create_dates_df(self.spark, "day", days)).where(
            in_range
        )


class SignupSessions(StreamingJob):
    """Sessionize each member's sign-ups, starting a new session after a gap of over 30 minutes.

    Spark's session windows need a watermark and would drop late rows. This job merges a member's
    stored sessions with their new sign-ups instead, so a late row can extend or merge any of them.
    """

    feeds = ("enrollments",)
    starts_empty = {
        "sessions": """member_id bigint, session_start timestamp, session_end timestamp,
                       n_signups bigint, activity_ids array<bigint>"""
    }

    @property
    def sittings(self) -> KeyedTable:
        return KeyedTable(self.journal, "sessions", ["member_id", "session_start"])

    def stream(self, enrollments: DataFrame) -> DataFrame:
        return deduplicate_signups(enrollments)

    def apply(self, batch: DataFrame, entry: Entry) -> None:
        stored = self.sittings.read(
            among=batch.select("member_id").distinct(), keyed_like=batch
        )
        stored = stored.withColumn("stored_as", col("session_start"))
        partial_sessions = union_all([stored, _aggregate_half_hours(batch)])
        self.sittings.upsert(
            entry,
            _to_change_records(_merge_sessions(partial_sessions)),
            deleted_if="is_swallowed",
        )

    def result(self) -> DataFrame:
        return self.sittings.read()


def _create_dates_df(spark: SparkSession, column: str, days: set[int]) -> DataFrame:
    """Create an in-memory DataFrame of dates from days since the Unix epoch, with no file scan."""
    return spark.createDataFrame(
        pa.table({column: pa.array(sorted(days), pa.date32())})
    )


def _explode_windows(df: DataFrame) -> DataFrame:
    """Explode each row into one row per window containing its `day`, identified by `first_day`."""
    window_starts = sequence(date_sub("day", WINDOW_DAYS - 1), "day")
    return df.withColumn("first_day", explode(window_starts))


def _rank_top_activities(daily_counts: DataFrame, windows: DataFrame) -> DataFrame:
    """Rank the top activities in each of the given windows.

    There is at most one window per calendar day, so `windows` is small enough to broadcast.
    """
    totals = (
        _explode_windows(daily_counts)
        .join(broadcast(windows), "first_day", "left_semi")
        .groupBy(utc_midnight("first_day").alias("window_start"), "activity_id")
        .agg(F.sum("n_signups").alias("n_signups"))
    )
    sort_order = [desc("n_signups"), "activity_id"]
    return top_n_per_group(totals, ["window_start"], sort_order, N_TRENDING, "place_no")


def _aggregate_half_hours(signups: DataFrame) -> DataFrame:
    """Pre-aggregate each member's sign-ups into partial sessions by 30-minute tumbling window.

    Sign-ups in the same window always share a session. Aggregating them first bounds the rows to
    sort per member by the time range rather than the sign-up volume.
    """
    half_hour = floor_timestamp("enrolled_at", SESSION_GAP_MICROS).alias("half_hour")
    return signups.groupBy("member_id", half_hour).agg(
        F.min("enrolled_at").alias("session_start"),
        F.max("enrolled_at").alias("session_end"),
        count("*").alias("n_signups"),
        collect_set("activity_id").alias("activity_ids"),
    )


def _merge_sessions(partial_sessions: DataFrame) -> DataFrame:
    """Merge partial sessions that overlap or are separated by at most the session gap."""
    member_window = Window.partitionBy("member_id").orderBy("session_start")
    max_previous_end = F.max("session_end").over(
        member_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        partial_sessions.withColumn(
            "is_first",
            micros_between(max_previous_end, "session_start") > SESSION_GAP_MICROS,
        )
        .withColumn("sitting_no", count_if("is_first").over(member_window))
        .groupBy("member_id", "sitting_no")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("n_signups").alias("n_signups"),
            expr(
                "sort_array(array_distinct(flatten(collect_list(activity_ids))))"
            ).alias("activity_ids"),
            collect_list("stored_as").alias("stored_as"),
        )
    )


def _to_change_records(sessions: DataFrame) -> DataFrame:
    """Emit an upsert per session, keyed by start, and deletes for other sessions merged into it."""
    keys = array_union("stored_as", array("session_start"))
    return sessions.withColumn("key", explode(keys)).selectExpr(
        "member_id",
        "key AS session_start",
        "session_end",
        "n_signups",
        "if(key = session_start, activity_ids, null) AS activity_ids",
        "key != session_start AS is_swallowed",
    )
