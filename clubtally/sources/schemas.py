"""Schemas, primary keys and foreign keys of the gym's tables."""

MEMBER_ID = {"member_id": "bigint"}
ACTIVITY_ID = {"activity_id": "bigint"}
PRICE_COLUMNS = {"extra_fee": "decimal(12,2)", "gold_discount": "decimal(5,4)"}
CHANGE_TIME_COLUMNS = {"changed_at": "timestamp", "received_at": "timestamp"}

COLUMNS: dict[str, dict[str, str]] = {
    "member_types": {
        "type_id": "bigint",
        "type_name": "string",
        "base_fee": "decimal(12,2)",
        "is_gold": "boolean",
    },
    "members": {**MEMBER_ID, "member_name": "string", "type_id": "bigint"},
    "activities": {**ACTIVITY_ID, "activity_name": "string", **PRICE_COLUMNS},
    "rooms": {"room_id": "bigint", "room_name": "string"},
    "timetable": {
        "slot_id": "bigint",
        **ACTIVITY_ID,
        "room_id": "bigint",
        "iso_weekday": "int",
        "start_minute": "int",
        "end_minute": "int",
    },
    "professors": {"professor_id": "bigint", "professor_name": "string"},
    "teaches": {"professor_id": "bigint", **ACTIVITY_ID},
    "enrollments": {
        **MEMBER_ID,
        **ACTIVITY_ID,
        "enrolled_at": "timestamp",
        "received_at": "timestamp",
    },
    "member_changes": {
        "change_id": "bigint",
        **MEMBER_ID,
        "kind": "string",
        "member_name": "string",
        "type_id": "bigint",
        **CHANGE_TIME_COLUMNS,
    },
    "enrollment_changes": {
        "change_id": "bigint",
        **MEMBER_ID,
        **ACTIVITY_ID,
        "kind": "string",
        **CHANGE_TIME_COLUMNS,
    },
    "price_changes": {
        "change_id": "bigint",
        **ACTIVITY_ID,
        **PRICE_COLUMNS,
        **CHANGE_TIME_COLUMNS,
    },
    "signup_lines": {"line_id": "bigint", "file_name": "string", "raw_line": "string"},
    "room_sites": {"room_id": "bigint", "site_id": "bigint", "capacity": "int"},
}

# These tables form a point-in-time snapshot of the gym; the others hold data recorded later.
SNAPSHOT_TABLES = (
    "member_types",
    "members",
    "activities",
    "rooms",
    "timetable",
    "professors",
    "teaches",
    "enrollments",
)

PRIMARY_KEYS = {
    "member_types": "type_id",
    "members": "member_id",
    "activities": "activity_id",
    "rooms": "room_id",
    "timetable": "slot_id",
    "professors": "professor_id",
}

# Each foreign key column has the same name as the parent table's primary key.
PARENT_TABLES = {
    "members": ("member_types",),
    "timetable": ("activities", "rooms"),
    "teaches": ("professors", "activities"),
    "enrollments": ("members", "activities"),
}


def get_schema_ddl(table: str) -> str:
    """Return a table's declared schema as a DDL string for Spark readers."""
    return ", ".join(f"{column} {dtype}" for column, dtype in COLUMNS[table].items())
