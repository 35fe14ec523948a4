"""Dump the snapshot to TSV for bulk loading into a relational database, and restore it.

Each row is one UTF-8 line, with no header or quoting. Booleans are written as 1 or 0, and
timestamps in UTC with microsecond precision.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    floor,
    format_string,
    get,
    lit,
    pmod,
    replace,
    split,
    substring,
    timestamp_micros,
    transform,
    unix_micros,
    when,
)

from clubtally.functions.utc import MICROS_PER_DAY, utc_day, utc_midnight
from clubtally.operators.rows import union_all
from clubtally.session import run_concurrently
from clubtally.sources.journal import Entry, Journal
from clubtally.sources.schemas import COLUMNS, SNAPSHOT_TABLES
from clubtally.sources.tables import GymTables

NULL_MARKER = r"\N"
BACKSLASH = "\\"
# Escape sequences for string fields. Backslashes are escaped separately, by doubling.
ESCAPES = {"\t": r"\t", "\n": r"\n", "\r": r"\r", "\0": r"\0"}
TIME_OF_DAY_FORMAT = "%02d:%02d:%02d.%06d"
# (microseconds per unit, modulus) for hours, minutes, seconds and microseconds.
TIME_UNITS = ((3_600_000_000, 24), (60_000_000, 60), (1_000_000, 60), (1, 1_000_000))


class CorruptDumpError(ValueError):
    """Raised when a dump cannot be parsed or the restored table differs from the original."""


def dump_and_restore(tables: GymTables, journal: Journal) -> Entry:
    """Publish each table's dump as `<table>.tsv`, along with the table restored from it.

    Nothing is published unless every restored table matches its original, including duplicates.
    """

    def round_trip(table_name: str) -> None:
        dump_table(tables[table_name], entry.path, table_name)
        restore_table(entry.path, table_name, entry)
        signed_dfs = (
            tables[table_name].selectExpr("*", "1 n"),
            entry.read(table_name).selectExpr("*", "-1 n"),
        )
        count_diffs = (
            union_all(signed_dfs)
            .groupBy(*COLUMNS[table_name])
            .agg(F.sum("n").alias("n"))
        )
        if not count_diffs.where("n != 0").isEmpty():
            raise CorruptDumpError(
                f"{table_name} differs from its original after restoring"
            )

    tables.open_all(journal.spark, SNAPSHOT_TABLES)
    with journal.publish() as entry:
        run_concurrently(journal.spark, round_trip, SNAPSHOT_TABLES)
    return entry


def dump_table(df: DataFrame, dump_dir: str, table_name: str) -> None:
    """Serialize a table to new text files in `<dump_dir>/<table_name>.tsv`."""
    df.select(_serialize_row(table_name)).write.text(f"{dump_dir}/{table_name}.tsv")


def restore_table(dump_dir: str, table_name: str, entry: Entry) -> None:
    """Restore a table into `entry` using only its dump files.

    A line is valid if parsing and re-serializing it reproduces the line exactly. Any invalid
    line raises `CorruptDumpError`.
    """
    fields = split("dump_line", "\t")
    parsed_columns = (
        _parse_field(get(fields, i), data_type).alias(name)
        for i, (name, data_type) in enumerate(COLUMNS[table_name].items())
    )
    corrupt_line = when(
        col("dump_line") != _serialize_row(table_name), col("dump_line")
    )
    observation = Observation()
    parsed = _read_dump_lines(entry.spark, dump_dir, table_name).select(
        "dump_line", *parsed_columns
    )
    entry.write(
        table_name,
        parsed.observe(observation, F.min(corrupt_line).alias("line")).drop(
            "dump_line"
        ),
    )
    if observation.get["line"] is not None:
        raise CorruptDumpError(
            f"{table_name} has a line that cannot be read: {observation.get['line'][:200]!r}"
        )


def count_dump_lines(entry: Entry) -> DataFrame:
    """Count the occurrences of each distinct line in each table's dump."""
    lines = (
        _read_dump_lines(entry.spark, entry.path, table_name).withColumn(
            "table_name", lit(table_name)
        )
        for table_name in SNAPSHOT_TABLES
    )
    return (
        union_all(lines)
        .groupBy("table_name", "dump_line")
        .agg(count("*").alias("n_rows"))
    )


def _read_dump_lines(spark: SparkSession, dump_dir: str, table_name: str) -> DataFrame:
    return spark.read.text(f"{dump_dir}/{table_name}.tsv", lineSep="\n").toDF(
        "dump_line"
    )


def _serialize_row(table_name: str) -> Column:
    fields = (
        _serialize_field(col(name), data_type)
        for name, data_type in COLUMNS[table_name].items()
    )
    return concat_ws("\t", *(coalesce(field, lit(NULL_MARKER)) for field in fields))


def _serialize_field(value: Column, data_type: str) -> Column:
    if data_type == "string":
        return _replace_all(value, {BACKSLASH: 2 * BACKSLASH, **ESCAPES})
    if data_type == "timestamp":
        micros = pmod(unix_micros(value), lit(MICROS_PER_DAY))
        time_parts = (floor(micros / unit) % modulus for unit, modulus in TIME_UNITS)
        day = utc_day(value).cast("string")
        return concat(day, lit(" "), format_string(TIME_OF_DAY_FORMAT, *time_parts))
    return (value.cast("int") if data_type == "boolean" else value).cast("string")


def _parse_field(field: Column, data_type: str) -> Column:
    if data_type == "string":
        unescape_map = {escape: character for character, escape in ESCAPES.items()}
        segments = transform(
            split(field, r"\\\\"), lambda segment: _replace_all(segment, unescape_map)
        )
        return when(field != NULL_MARKER, array_join(segments, BACKSLASH))
    if data_type == "timestamp":
        parts = split(field, "[ :.]")
        offsets_micros = (
            get(parts, i).try_cast("bigint") % modulus * unit
            for i, (unit, modulus) in enumerate(TIME_UNITS, start=1)
        )
        midnight = utc_midnight(substring(field, 1, 10).try_cast("date"))
        return timestamp_micros(sum(offsets_micros, unix_micros(midnight)))
    return field.try_cast(data_type)


def _replace_all(text: Column, replacements: dict[str, str]) -> Column:
    return reduce(
        lambda acc, pair: replace(acc, *map(lit, pair)), replacements.items(), text
    )
