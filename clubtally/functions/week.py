"""Column expressions for weekly timetable slots and periods.

A period is a half-open interval: a struct of `starts` and `ends` in minutes since Monday 00:00.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    col,
    exists,
    explode,
    expr,
    floor,
    format_string,
    greatest,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    try_element_at,
    when,
)

MINUTES_PER_DAY = 1440
PERIODS_TYPE = "array<struct<starts: int, ends: int>>"


def has_valid_times() -> Column:
    """Check that a slot lies within one weekday and lasts at least a minute. Never returns null."""
    return expr(
        """iso_weekday IS NOT NULL AND start_minute IS NOT NULL AND end_minute IS NOT NULL
           AND iso_weekday >= 1 AND iso_weekday <= 7
           AND start_minute >= 0 AND start_minute < end_minute AND end_minute <= 1440"""
    )


def explode_weekdays() -> Column:
    """Explode each row into one row per `iso_weekday`."""
    return explode(sequence(lit(1), lit(7))).alias("iso_weekday")


def slot_minutes() -> Column:
    """Return the duration of a slot in minutes."""
    return col("end_minute") - col("start_minute")


def slot_bins(bin_minutes: int) -> Column:
    """Return the indices of the fixed-width time-of-day bins that a slot overlaps."""
    first_bin, last_bin = _bin_bounds(bin_minutes)
    return expr(f"sequence({first_bin}, {last_bin})")


def slot_bin_mask(bin_minutes: int) -> Column:
    """Return the bins a slot overlaps as a bigint bitmask. Bins must be at least 30 minutes."""
    first_bin, last_bin = _bin_bounds(bin_minutes)
    return expr(f"shiftleft(2L, {last_bin}) - shiftleft(1L, {first_bin})")


def explode_slot_hours() -> Column:
    """Explode a slot into one row per `hour` of the week it overlaps, with a `minutes` bitmask."""

    def minute_bit_sql(minute_col: str) -> str:
        return f"shiftleft(1L, least(greatest({minute_col} - 60 * cell, 0), 60))"

    mask_sql = f"{minute_bit_sql('end_minute')} - {minute_bit_sql('start_minute')}"
    struct_sql = (
        f"named_struct('hour', (iso_weekday - 1) * 24 + cell, 'minutes', {mask_sql})"
    )
    first_bin, last_bin = _bin_bounds(60)
    return expr(
        f"inline(transform(sequence({first_bin}, {last_bin}), cell -> {struct_sql}))"
    )


def format_clock_time(minute_col: str) -> Column:
    """Format minutes since midnight as HH:MM; the end of the day is 24:00."""
    return format_string("%02d:%02d", floor(col(minute_col) / 60), col(minute_col) % 60)


def slot_period() -> Column:
    """Convert a valid slot to a period of the week."""
    day_offset = (col("iso_weekday") - 1) * MINUTES_PER_DAY
    return _period(day_offset + col("start_minute"), day_offset + col("end_minute"))


def merge_periods(periods: Column) -> Column:
    """Merge overlapping and adjacent periods into a sorted array of disjoint periods."""

    def merge_next(acc: Column, period: Column) -> Column:
        last = try_element_at(acc, lit(-1))
        extended = _period(last["starts"], greatest(last["ends"], period["ends"]))
        return when(
            period["starts"] <= last["ends"],
            array_append(F.slice(acc, 1, size(acc) - 1), extended),
        ).otherwise(array_append(acc, period))

    return aggregate(sort_array(periods), array().cast(PERIODS_TYPE), merge_next)


def periods_overlap(left: Column | str, right: Column | str) -> Column:
    """Check whether any period in `left` overlaps any period in `right`."""
    return exists(
        left,
        lambda a: exists(
            right, lambda b: (a["starts"] < b["ends"]) & (b["starts"] < a["ends"])
        ),
    )


def _bin_bounds(bin_minutes: int) -> tuple[str, str]:
    return (
        f"int(start_minute div {bin_minutes})",
        f"int((end_minute - 1) div {bin_minutes})",
    )


def _period(start: Column, end: Column) -> Column:
    return struct(start.alias("starts"), end.alias("ends"))
