"""Data quality checks that count constraint violations."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import count, lit

from clubtally.operators.rows import union_all
from clubtally.plans.loading.constraints import OUT_OF_RANGE_CONDITIONS
from clubtally.sources.journal import Journal
from clubtally.sources.schemas import (
    COLUMNS,
    PARENT_TABLES,
    PRIMARY_KEYS,
    SNAPSHOT_TABLES,
)
from clubtally.sources.tables import GymTables


class IntegrityError(Exception):
    """Raised when tables violate their constraints; `findings` holds the violation counts."""

    def __init__(self, findings: Sequence[Row]):
        self.findings = sorted(findings)
        lines = (
            f"{f.table_name}.{f.column_name}: {f.rule} ({f.n_rows})"
            for f in self.findings
        )
        super().__init__("; ".join(lines))


@dataclass(frozen=True)
class AuditReport:
    """The published audit findings; `passed` is True if there are none."""

    findings: DataFrame
    passed: bool


def find_integrity_violations(
    tables: GymTables, table_names: Sequence[str] = SNAPSHOT_TABLES
) -> DataFrame:
    """Count violating rows per table, column and rule. The result is empty if all checks pass.

    The rules are 'null_value', 'out_of_range', 'duplicate_key' and 'orphan'. Only 'null_value'
    applies to nulls, and a row may violate several rules.
    """
    counts = [_count_value_violations(tables, name) for name in table_names]
    counts += [
        _count_key_violations(tables, name, table_names)
        for name in table_names
        if name in PRIMARY_KEYS
    ]
    return union_all(counts).where("n_rows > 0")


def run_audit(tables: GymTables, journal: Journal) -> AuditReport:
    """Publish the `findings` table and record the audit result in the entry's `passed` note."""
    tables.open_all(journal.spark, SNAPSHOT_TABLES)
    with journal.publish() as entry:
        entry.write("findings", find_integrity_violations(tables))
        findings = entry.read("findings")
        entry.notes["passed"] = findings.isEmpty()
    return AuditReport(findings, entry.notes["passed"])


def validate_integrity(
    tables: GymTables, table_names: Sequence[str], ignore_columns: Sequence[str] = ()
) -> None:
    """Raise `IntegrityError` if the given tables have violations outside `ignore_columns`."""
    findings = find_integrity_violations(tables, table_names).collect()
    findings = [
        finding for finding in findings if finding.column_name not in ignore_columns
    ]
    if findings:
        raise IntegrityError(findings)


def _count_value_violations(tables: GymTables, table_name: str) -> DataFrame:
    """Count null and out-of-range values for all columns in a single scan."""
    conditions = {
        (table_name, column, "null_value"): f"{column} IS NULL"
        for column in COLUMNS[table_name]
    }
    for column, condition in OUT_OF_RANGE_CONDITIONS.get(table_name, {}).items():
        conditions[table_name, column, "out_of_range"] = condition
    return _aggregate_violations(
        tables[table_name],
        {rule: f"count_if({condition})" for rule, condition in conditions.items()},
    )


def _count_key_violations(
    tables: GymTables, parent: str, table_names: Sequence[str]
) -> DataFrame:
    """Count duplicate primary keys and orphaned child rows from a single aggregation by key."""
    key = PRIMARY_KEYS[parent]
    children = [name for name in table_names if parent in PARENT_TABLES.get(name, ())]
    related_tables = [parent, *children]
    key_counts = (
        union_all(
            tables[name].select(key, lit(True).alias(name)) for name in related_tables
        )
        .dropna(subset=key)
        .groupBy(key)
        .agg(*(count(name).alias(name) for name in related_tables))
    )
    agg_exprs = {
        (child, key, "orphan"): f"sum(if({parent} = 0, {child}, 0))"
        for child in children
    }
    agg_exprs[parent, key, "duplicate_key"] = f"sum(if({parent} > 1, {parent}, 0))"
    return _aggregate_violations(key_counts, agg_exprs)


def _aggregate_violations(
    df: DataFrame, agg_exprs: dict[tuple[str, str, str], str]
) -> DataFrame:
    """Evaluate the SQL aggregates over `df` and unpivot to one row per (table, column, rule)."""
    stack_args = ", ".join(
        f"'{table}', '{column}', '{rule}', {agg_expr}"
        for (table, column, rule), agg_expr in agg_exprs.items()
    )
    columns = "table_name, column_name, rule, n_rows"
    return df.selectExpr(f"stack({len(agg_exprs)}, {stack_args}) AS ({columns})")
