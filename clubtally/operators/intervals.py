"""Overlap detection for weekly slots: rows with `iso_weekday`, `start_minute` and `end_minute`."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, explode, lead, struct

from clubtally.functions.week import slot_bins, merge_periods
from clubtally.operators.joins import join_many_to_many

BIN_MINUTES = 60


def find_overlapping_pairs(
    slots: DataFrame, keys: Sequence[str], id_cols: Sequence[str]
) -> DataFrame:
    """Return each pair of overlapping slots within a group exactly once.

    The result has the `keys`, `iso_weekday`, `overlap_start`, `overlap_minutes`, and the slots'
    other columns in the structs `a` and `b`, where `a` sorts first by `id_cols`.

    When two slots overlap, one starts while the other is active. Each slot is therefore joined
    only to slots active in the hourly bin where it starts, so the cost scales with the number of
    overlaps rather than quadratically with group size.
    """
    group_cols = [*keys, "iso_weekday"]
    other_cols = [
        column for column in slots.columns if column not in (*group_cols, *id_cols)
    ]
    slot = struct(*id_cols, *other_cols)
    bins = slot_bins(BIN_MINUTES)
    starting_slots = slots.select(
        *group_cols, bins[0].alias("cell"), slot.alias("later")
    )
    active_slots = slots.select(
        *group_cols, explode(bins).alias("cell"), slot.alias("earlier")
    )
    return (
        join_many_to_many(starting_slots, active_slots, [*group_cols, "cell"])
        .where("later.start_minute < earlier.end_minute")
        .where("""earlier.start_minute < later.start_minute
               OR earlier.start_minute = later.start_minute AND earlier < later""")
        .selectExpr(
            *group_cols,
            "later.start_minute AS overlap_start",
            "least(earlier.end_minute, later.end_minute) - later.start_minute AS overlap_minutes",
            "least(earlier, later) AS a",
            "greatest(earlier, later) AS b",
        )
    )


def drop_non_overlapping(slots: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop slots that overlap no other slot in their group. Uses one sort; requires no hot keys."""
    window = Window.partitionBy(*keys, "iso_weekday").orderBy("start_minute")
    max_previous_end = F.max("end_minute").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    next_start = lead("start_minute").over(window)
    has_overlap = (col("start_minute") < max_previous_end) | (
        next_start < col("end_minute")
    )
    return (
        slots.withColumn("_overlaps", has_overlap).where("_overlaps").drop("_overlaps")
    )


def aggregate_busy_periods(df: DataFrame, key: str) -> DataFrame:
    """Merge each key's `period` values into a single `busy` array.

    Only the longest period per start minute is collected, so the array size is bounded by the
    number of minutes in a week, regardless of how many rows a key has.
    """
    longest_periods = df.groupBy(key, col("period.starts").alias("starts")).agg(
        F.max("period.ends").alias("ends")
    )
    collected = longest_periods.groupBy(key).agg(
        collect_list(struct("starts", "ends")).alias("busy")
    )
    return collected.withColumn("busy", merge_periods(col("busy")))
