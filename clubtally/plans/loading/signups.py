"""Import sign-ups from CSV files entered manually at the front desks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    get,
    isnull,
    length,
    lit,
    regexp_extract_all,
    replace,
    size,
    substring,
    trim,
    when,
)

from clubtally.operators.rows import union_all
from clubtally.sources.journal import Journal
from clubtally.sources.workspace import materialize_with_count

FIELDS = ["member_id", "activity_id", "enrolled_at", "note"]
HEADER = ",".join(FIELDS)

# Spark's CSV reader repairs stray quotes instead of reporting them, so lines are parsed with a
# regex. Possessive quantifiers keep matching linear in time, even for very long notes.
FIELD_PATTERN = r'("[^"]*+(?:""[^"]*+)*+"|[^",]*+),'
ID_PATTERN = r"\A[0-9]{1,18}\z"
TIME_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
)

IMPORT_TABLES = ("signups", "quarantine", "skipped")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add each line's `status` and four typed fields, which are null unless it is 'accepted'.

    The other statuses are 'blank', 'header', 'bad_shape' (wrong field count or invalid quoting)
    and 'bad_value' (an invalid id or timestamp).
    """
    line = col("raw_line")
    # Each match is anchored to the end of the previous one, so a malformed field stops extraction.
    raw_fields = regexp_extract_all(concat(line, lit(",")), lit(rf"\G{FIELD_PATTERN}"))
    tokenized = lines.withColumn("cut", raw_fields).withColumns(
        {field: _unquote(get("cut", i)) for i, field in enumerate(FIELDS)}
    )
    is_well_formed = (size("cut") == len(FIELDS)) & (array_join("cut", ",") == line)
    typed = tokenized.withColumns(
        {
            "member_id": _match_or_null("member_id", ID_PATTERN).cast("bigint"),
            "activity_id": _match_or_null("activity_id", ID_PATTERN).cast("bigint"),
            "enrolled_at": concat(
                _match_or_null("enrolled_at", TIME_PATTERN), lit("Z")
            ).try_cast("timestamp"),
            "note": when(col("note") != "", col("note")),
        }
    )
    has_invalid_value = (
        isnull("member_id") | isnull("activity_id") | isnull("enrolled_at")
    )
    status = (
        when(line.isNull() | (line == ""), "blank")
        .when(line == HEADER, "header")
        .when(~is_well_formed, "bad_shape")
        .when(has_invalid_value, "bad_value")
        .otherwise("accepted")
    )
    is_accepted = col("status") == "accepted"
    return typed.withColumn("status", status).select(
        *lines.columns,
        "status",
        *(when(is_accepted, col(name)).alias(name) for name in FIELDS),
    )


def import_lines(lines: DataFrame, journal: Journal) -> int:
    """Incrementally import lines into three tables and return the number of new lines.

    Accepted rows are appended to `signups`, invalid lines with their raw text to `quarantine`,
    and headers and blank lines to `skipped`. Imports are tracked per line, so re-importing a
    file that has grown adds only its new lines.
    """
    is_initial_load = journal.latest() is None
    if not is_initial_load:
        lines = lines.join(
            _read_imported_lines(journal), ["file_name", "line_id"], "left_anti"
        )
    parsed, n_lines = materialize_with_count(parse_lines(lines))
    if n_lines or is_initial_load:
        metadata_columns = ["file_name", "line_id", "status"]
        with journal.publish() as entry:
            entry.write_all(
                signups=parsed.where("status = 'accepted'").select(
                    *metadata_columns, *FIELDS
                ),
                quarantine=parsed.where("status IN ('bad_shape', 'bad_value')").select(
                    *metadata_columns, "raw_line"
                ),
                skipped=parsed.where("status IN ('blank', 'header')").select(
                    *metadata_columns
                ),
            )
    return n_lines


def import_report(journal: Journal) -> DataFrame:
    """Return the status and parsed fields of every line imported so far."""
    return _read_imported_lines(journal).select("line_id", "status", *FIELDS)


def _read_imported_lines(journal: Journal) -> DataFrame:
    return union_all(journal.read_appended(table) for table in IMPORT_TABLES)


def _unquote(field: Column) -> Column:
    inner = substring(field, 2, length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )


def _match_or_null(field: str, pattern: str) -> Column:
    trimmed = trim(field)
    return when(trimmed.rlike(pattern), trimmed)
