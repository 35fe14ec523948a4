"""Room utilization and hourly demand."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lead,
    least,
    lit,
)

from clubtally.functions.week import (
    MINUTES_PER_DAY,
    slot_bin_mask,
    slot_bins,
    explode_weekdays,
    slot_minutes,
)
from clubtally.operators.rows import union_all
from clubtally.plans.membership.register import join_pairs_to_activities
from clubtally.plans.timetable.slots import get_slots_with_room, valid_slots
from clubtally.sources.tables import GymTables

HOUR_KEY = ["iso_weekday", "hour_of_day"]
WEEKDAYS = range(1, 8)


def room_utilization(tables: GymTables) -> DataFrame:
    """Return slot count, booked and occupied minutes, and peak concurrency per room and weekday."""
    return (
        _get_room_intervals(tables)
        .groupBy("room_id", "iso_weekday")
        .agg(
            F.sum("n_starting").alias("n_slots"),
            F.sum(col("n_running") * slot_minutes()).alias("booked_minutes"),
            F.sum(least("n_running", lit(1)) * slot_minutes())
            .cast("int")
            .alias("occupied_minutes"),
            F.max("n_running").alias("peak_slots"),
        )
    )


def find_free_room_periods(tables: GymTables) -> DataFrame:
    """Return the maximal free intervals of each room on each weekday."""
    return (
        _get_room_intervals(tables)
        .where("n_running = 0")
        .select(
            "room_id",
            "iso_weekday",
            col("start_minute").alias("free_from"),
            col("end_minute").alias("free_until"),
            slot_minutes().alias("free_minutes"),
        )
    )


def hourly_demand(tables: GymTables) -> DataFrame:
    """Count slots, rooms, members and peak concurrent slots for each of the week's 168 hours."""
    slots = valid_slots(tables)
    hour_of_day = explode(slot_bins(60)).alias("hour_of_day")
    hourly_counts = (
        slots.select("iso_weekday", hour_of_day, "room_id")
        .groupBy(*HOUR_KEY)
        .agg(count("*").alias("n_slots"), count_distinct("room_id").alias("n_rooms"))
    )
    weekdays = slots.sparkSession.range(1).select(explode_weekdays())
    concurrency = _split_into_intervals(slots, weekdays).select(
        "iso_weekday", hour_of_day, col("n_running").alias("peak_slots")
    )
    measures = ("n_slots", "n_rooms", "n_members", "peak_slots")
    return (
        union_all([concurrency, hourly_counts, _count_members_per_hour(slots, tables)])
        .groupBy(*HOUR_KEY)
        .agg(*(coalesce(F.max(measure), lit(0)).alias(measure) for measure in measures))
    )


def _get_room_intervals(tables: GymTables) -> DataFrame:
    return _split_into_intervals(
        get_slots_with_room(tables), tables.rooms.select("room_id", explode_weekdays())
    )


def _split_into_intervals(slots: DataFrame, days: DataFrame) -> DataFrame:
    """Split each of the `days` at slot boundaries and count the active slots in each interval.

    Start and end events are pre-aggregated per minute, so a day has at most 1,440 rows to sort.
    """
    keys = days.columns
    events = slots.selectExpr(
        *keys, "stack(2, start_minute, 1, end_minute, -1) AS (start_minute, step)"
    ).union(days.selectExpr(*keys, "0", "0"))
    day_window = Window.partitionBy(*keys).orderBy("start_minute")
    return (
        events.where(col("start_minute") < MINUTES_PER_DAY)
        .groupBy(*keys, "start_minute")
        .agg(F.sum("step").alias("step"), count_if(col("step") > 0).alias("n_starting"))
        .withColumns(
            {
                "n_running": F.sum("step").over(day_window),
                "end_minute": lead("start_minute", default=MINUTES_PER_DAY).over(
                    day_window
                ),
            }
        )
    )


def _count_members_per_hour(slots: DataFrame, tables: GymTables) -> DataFrame:
    """Count exact distinct members per hour without exploding to a row per member, slot and hour.

    An activity's hours are encoded as one 24-bit mask per weekday. A member's hours are the
    bitwise OR of their activities' masks.
    """
    day_columns = [f"day_{weekday}" for weekday in WEEKDAYS]
    activity_hours = (
        slots.groupBy("activity_id")
        .pivot("iso_weekday", list(WEEKDAYS))
        .agg(bit_or(slot_bin_mask(60)))
        .toDF("activity_id", *day_columns)
    )
    member_hours = (
        join_pairs_to_activities(tables, activity_hours)
        .groupBy("member_id")
        .agg(array(*(bit_or(column) for column in day_columns)).alias("masks"))
    )
    return (
        member_hours.selectExpr("posexplode(masks) AS (at, mask)")
        .where("mask > 0")
        .selectExpr(
            "at + 1 AS iso_weekday", "explode(sequence(0, 23)) AS hour_of_day", "mask"
        )
        .where("bit_get(mask, hour_of_day) = 1")
        .groupBy(*HOUR_KEY)
        .agg(count("*").alias("n_members"))
    )
