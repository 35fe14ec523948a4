"""Expand the weekly timetable into a calendar of dated sessions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    datediff,
    explode,
    expr,
    floor,
    lit,
    pmod,
    sequence,
    unix_micros,
    weekday,
)

from clubtally.functions.utc import MICROS_PER_MINUTE, utc_day, utc_midnight
from clubtally.operators.joins import join_dimension
from clubtally.operators.rows import repartition_for_compute
from clubtally.plans.changes.turnover import with_turnover
from clubtally.plans.timetable.slots import valid_slots
from clubtally.sources.journal import Entry, Journal
from clubtally.sources.tables import GymTables


def build_session_calendar(tables: GymTables) -> DataFrame:
    """Return one row per activity session within the enrollment log's UTC date range.

    `n_members` counts the members enrolled at the session's start, including changes at that exact
    timestamp. `n_over` is the number of members in excess of the room's `capacity`. Both `n_over`
    and `capacity` are null for rooms with no survey data.
    """
    date_bounds = (utc_day(agg_func("changed_at")) for agg_func in (F.min, F.max))
    start_date, end_date = (
        lit(day).cast("date")
        for day in tables.enrollment_changes.agg(*date_bounds).first()
    )
    slots = valid_slots(tables).dropna(subset="activity_id")
    first_session_date = date_add(
        start_date, pmod(col("iso_weekday") - 1 - weekday(start_date), 7)
    )
    micros_since_midnight = col("start_minute").cast("bigint") * MICROS_PER_MINUTE
    start_micros = unix_micros(utc_midnight("session_date")) + micros_since_midnight
    sessions = (
        repartition_for_compute(
            join_dimension(slots, tables.room_sites, "room_id", "left").where(
                first_session_date <= end_date
            )
        )
        .withColumn(
            "week",
            explode(
                sequence(lit(0), floor(datediff(end_date, first_session_date) / 7))
            ),
        )
        .withColumn("session_date", date_add(first_session_date, expr("int(7 * week)")))
        .select(
            *("slot_id", "session_date", "activity_id", "room_id", "capacity"),
            (start_micros + 1).alias("micros"),
        )
    )
    return with_turnover(sessions, tables).selectExpr(
        *("slot_id", "session_date", "activity_id", "room_id"),
        "timestamp_micros(micros - 1) AS starts_at",
        "n_joined - n_left AS n_members",
        "capacity",
        "greatest(n_members, capacity) - capacity AS n_over",
    )


def publish_calendar(tables: GymTables, journal: Journal) -> Entry:
    """Publish the `calendar` table, superseding any previous version."""
    with journal.publish() as entry:
        entry.write("calendar", build_session_calendar(tables))
    return entry
