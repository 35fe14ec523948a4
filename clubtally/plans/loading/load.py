"""Load the snapshot tables, either raw or with constraints enforced.

Each load publishes one journal entry, whose directory can be used as input for any other job.
"""

from graphlib import TopologicalSorter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr, lit, struct, when

from clubtally.operators.joins import join_dimension
from clubtally.operators.rows import repeat_rows, union_all
from clubtally.plans.loading.constraints import OUT_OF_RANGE_CONDITIONS
from clubtally.session import run_concurrently
from clubtally.sources.journal import Entry, Journal
from clubtally.sources.schemas import (
    COLUMNS,
    PARENT_TABLES,
    PRIMARY_KEYS,
    SNAPSHOT_TABLES,
)
from clubtally.sources.tables import GymTables
from clubtally.sources.workspace import materialize


def load_raw(tables: GymTables, journal: Journal) -> Entry:
    """Publish a copy of the eight snapshot tables without filtering or cleaning."""
    tables.open_all(journal.spark, SNAPSHOT_TABLES)
    with journal.publish() as entry:
        entry.write_all(**{name: tables[name] for name in SNAPSHOT_TABLES})
    return entry


def compute_control_counts(tables: GymTables) -> DataFrame:
    """Compute row, null and exact distinct counts per column to reconcile a copy with its source."""

    def profile_table(table_name: str) -> DataFrame:
        stack_args = ", ".join(
            f"'{column}', count(*), count_if({column} IS NULL), count(DISTINCT {column})"
            for column in COLUMNS[table_name]
        )
        return tables[table_name].selectExpr(
            f"'{table_name}' AS table_name",
            f"stack({len(COLUMNS[table_name])}, {stack_args}) AS (column_name, n_rows, n_null, n_distinct)",
        )

    return union_all(profile_table(name) for name in SNAPSHOT_TABLES)


def load_validated(tables: GymTables, journal: Journal) -> Entry:
    """Publish each table's valid rows and write its rejected rows to `<table>_quarantine`.

    Parent tables are loaded first, and child tables are validated against accepted parent rows
    only. Rejections therefore cascade, and the accepted rows satisfy every constraint.
    """
    tables.open_all(journal.spark, SNAPSHOT_TABLES)
    sorter = TopologicalSorter(
        {name: PARENT_TABLES.get(name, ()) for name in SNAPSHOT_TABLES}
    )
    sorter.prepare()
    with journal.publish() as entry:
        outputs: dict[str, DataFrame] = {}
        while ready := sorter.get_ready():
            validated_dfs = run_concurrently(
                journal.spark,
                lambda name: materialize(_validate_rows(tables[name], name, outputs)),
                ready,
            )
            for name, df in zip(ready, validated_dfs):
                outputs[name] = df.where("outcome = 'accepted'").select(*COLUMNS[name])
                outputs[f"{name}_quarantine"] = _get_rejected_rows(df, name)
            sorter.done(*ready)
        entry.write_all(**outputs)
    return entry


def count_load_outcomes(entry: Entry) -> DataFrame:
    """Count the rows written by a validated load, per table and outcome."""
    outcomes = union_all(
        entry.read(output_table).selectExpr(
            f"'{name}' AS table_name", f"{outcome_expr} AS outcome"
        )
        for name in SNAPSHOT_TABLES
        for output_table, outcome_expr in (
            (name, "'accepted'"),
            (f"{name}_quarantine", "outcome"),
        )
    )
    return outcomes.groupBy("table_name", "outcome").agg(count("*").alias("n_rows"))


def _validate_rows(
    df: DataFrame, table_name: str, accepted_tables: dict[str, DataFrame]
) -> DataFrame:
    """Return distinct rows with their validation `outcome` and number of extra copies, `n_repeats`."""
    deduped = df.groupBy(*COLUMNS[table_name]).agg((count("*") - 1).alias("n_repeats"))
    rules: dict[str, list[str]] = {}
    if key := PRIMARY_KEYS.get(table_name):
        row = struct(*COLUMNS[table_name])
        key_conflicts = df.groupBy(key).agg(
            (F.min(row) != F.max(row)).alias("is_disputed")
        )
        deduped = join_dimension(
            deduped, key_conflicts.where("is_disputed"), key, "left", skewed_like=df
        )
        rules["duplicate_key"] = ["is_disputed"]
    rules["null_value"] = [f"{column} IS NULL" for column in COLUMNS[table_name]]
    rules["out_of_range"] = list(OUT_OF_RANGE_CONDITIONS.get(table_name, {}).values())
    rules["orphan"] = []
    for parent in PARENT_TABLES.get(table_name, ()):
        parent_keys = accepted_tables[parent].selectExpr(
            PRIMARY_KEYS[parent], f"true AS in_{parent}"
        )
        deduped = join_dimension(
            deduped, parent_keys, PRIMARY_KEYS[parent], "left", skewed_like=df
        )
        rules["orphan"].append(f"in_{parent} IS NULL")
    violations = (
        when(expr(" OR ".join(conditions)), rule)
        for rule, conditions in rules.items()
        if conditions
    )
    outcome = coalesce(*violations, lit("accepted"))
    return deduped.select(*COLUMNS[table_name], outcome.alias("outcome"), "n_repeats")


def _get_rejected_rows(validated: DataFrame, table_name: str) -> DataFrame:
    duplicates = repeat_rows(validated, "n_repeats", "copy_no").withColumn(
        "outcome", lit("repeat")
    )
    rejected = validated.where("outcome != 'accepted'")
    return union_all([rejected, duplicates]).select(*COLUMNS[table_name], "outcome")
