"""Entry points for loading, auditing and archiving."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from clubtally.functions.utc import utc_midnight, utc_month
from clubtally.plans.loading import archive, audit, dumps, load, signups
from clubtally.sources.journal import Journal
from clubtally.sources.tables import GymTables, TableExistsError, table_path
from clubtally.sources.workspace import resolve_output_folder

log = logging.getLogger(__name__)


def load_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Copy the eight snapshot tables using their declared schemas and return control counts."""
    tables = GymTables.read(spark, data_dir, verify=True)
    entry = load.load_raw(tables, Journal(spark, output_dir))
    return load.compute_control_counts(GymTables.read(spark, entry.path))


def integrity_audit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Publish counts of the snapshot's nulls, duplicate keys, orphans and out-of-range values.

    An empty result means the audit passed. A failed audit still publishes its findings, then
    raises `IntegrityError` if `strict` is set and logs a warning otherwise.
    """
    tables = GymTables.read(spark, data_dir, verify=True)
    report = audit.run_audit(tables, Journal(spark, output_dir))
    if not report.passed:
        if strict:
            raise audit.IntegrityError(report.findings.collect())
        log.warning("The tables in %s did not pass the integrity audit", data_dir)
    return report.findings


def validated_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish valid rows, quarantine the rest, and return row counts per table and outcome."""
    tables = GymTables.read(spark, data_dir, verify=True)
    return load.count_load_outcomes(
        load.load_validated(tables, Journal(spark, output_dir))
    )


def write_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Exercise the write modes on a new enrollment archive and return its monthly totals.

    Create the archive from the closed months, append the open month, then overwrite that month's
    partition. A final write in the default mode must fail because the archive already exists.
    """
    enrollments = GymTables.read(spark, data_dir, verify=True).enrollments
    path = table_path(resolve_output_folder(spark, output_dir), "enrollment_archive")
    open_month = enrollments.agg(utc_month(F.max("received_at"))).first()[0]
    is_open = col("received_at") >= utc_midnight(lit(open_month))

    archive.write_archive(enrollments.where(~is_open), path)
    archive.write_archive(enrollments.where(is_open), path, "append")
    archive.write_archive(enrollments.where(is_open), path, "replace_partitions")
    try:
        archive.write_archive(enrollments, path)
    except TableExistsError:
        return archive.monthly_totals(archive.read_archive(spark, path))
    raise RuntimeError(
        f"the archive in {path} was not protected from being written over"
    )


def dump_and_restore(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the snapshot as TSV for bulk loading, verify the round trip, and return line counts."""
    tables = GymTables.read(spark, data_dir, verify=True)
    return dumps.count_dump_lines(
        dumps.dump_and_restore(tables, Journal(spark, output_dir))
    )


def import_signup_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse front desk CSV lines into typed sign-ups, quarantining malformed lines."""
    journal = Journal(spark, output_dir)
    signups.import_lines(
        GymTables.read(spark, data_dir, verify=True).signup_lines, journal
    )
    return signups.import_report(journal)
