"""Range constraints for the gym tables. Primary and foreign keys are declared with the schemas."""

# SQL predicates that match out-of-range values, keyed by table and column.
OUT_OF_RANGE_CONDITIONS: dict[str, dict[str, str]] = {
    "member_types": {"base_fee": "base_fee < 0"},
    "activities": {
        "extra_fee": "extra_fee < 0",
        "gold_discount": "gold_discount < 0 OR gold_discount > 1",
    },
    "timetable": {
        "iso_weekday": "iso_weekday < 1 OR iso_weekday > 7",
        "start_minute": "start_minute < 0 OR start_minute > 1439",
        "end_minute": "end_minute > 1440 OR end_minute <= start_minute",
    },
}
