"""Helpers for building small test inputs and comparing results."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager
from datetime import UTC, datetime
from decimal import Decimal
from functools import partial
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import assert_true, spark_partition_id, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clubtally.plain_sql import load_sql_queries, with_common_ctes
from clubtally.sources.schemas import COLUMNS
from tests import brute_force

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
    "decimal(12,2)": pa.decimal128(12, 2),
    "decimal(5,4)": pa.decimal128(5, 4),
}


def parse_utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def write_tables(output_dir: Path, rows: Mapping[str, Sequence[tuple]]) -> str:
    """Write all gym tables as Parquet. Decimals and timestamps may be passed as strings."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for table, columns in COLUMNS.items():
        table_rows = rows.get(table, ())
        arrays = {
            column: pa.array(
                [_coerce_value(row[i], dtype) for row in table_rows], ARROW_TYPES[dtype]
            )
            for i, (column, dtype) in enumerate(columns.items())
        }
        pq.write_table(pa.table(arrays), output_dir / f"{table}.parquet")
    return str(output_dir)


def create_df(spark: SparkSession, columns: str, rows: Sequence[tuple]) -> DataFrame:
    """Create a DataFrame from space-separated column names, inferring types from the values."""
    return spark.createDataFrame(pa.table(dict(zip(columns.split(), zip(*rows)))))


def create_typed_df(spark: SparkSession, ddl: str, rows: Sequence[tuple]) -> DataFrame:
    """Create a DataFrame with an explicit schema, allowing empty input and all-null columns."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def tuples(rows: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as sorted tuples, with nulls first and timestamps in UTC."""
    table = rows if isinstance(rows, pa.Table) else rows.toArrow()
    values = zip(*(column.to_pylist() for column in table.columns))
    return sorted(values, key=lambda row: [(value is not None, value) for value in row])


def largest_task_share(rows: DataFrame) -> float:
    """Return the fraction of rows in the largest partition, as a measure of skew."""
    counts = [
        row["count"] for row in rows.groupBy(spark_partition_id()).count().collect()
    ]
    return max(counts) / sum(counts)


def track_rows_read(spark: SparkSession) -> AbstractContextManager[list[int]]:
    """Track rows read from files by each stage in the block. The list is populated on exit."""
    return _track_stage_metric(spark, "inputRecords")


def track_rows_shuffled(spark: SparkSession) -> AbstractContextManager[list[int]]:
    """Track shuffle records written by each stage in the block. The list is populated on exit."""
    return _track_stage_metric(spark, "shuffleWriteRecords")


@contextmanager
def rows_per_task(spark: SparkSession) -> Iterator[list[float]]:
    """Track each stage's mean shuffle records read per task. The list is populated on exit."""
    averages = []
    with _track_stage_metric(
        spark, "shuffleReadRecords"
    ) as row_counts, _track_stage_metric(spark, "numTasks") as task_counts:
        yield averages
    averages.extend(
        n_rows / n_tasks for n_rows, n_tasks in zip(row_counts, task_counts) if n_rows
    )


@contextmanager
def _track_stage_metric(spark: SparkSession, metric: str) -> Iterator[list[int]]:
    jvm_context = spark.sparkContext._jsc.sc()
    counts = []
    first_stage_id = jvm_context.dagScheduler().nextStageId()
    yield counts
    jvm_context.listenerBus().waitUntilEmpty()
    for stage_id in range(first_stage_id, jvm_context.dagScheduler().nextStageId()):
        if spark.sparkContext.statusTracker().getStageInfo(stage_id):
            counts.append(
                getattr(jvm_context.statusStore().lastStageAttempt(stage_id), metric)()
            )


def make_failing_df(rows: DataFrame) -> DataFrame:
    """Return a DataFrame with the same schema that raises an error when evaluated."""
    return rows.where(
        assert_true(xxhash64(*rows.columns) == 0, "injected fault").isNull()
    )


@contextmanager
def database(data_dir: str) -> Iterator[duckdb.DuckDBPyConnection]:
    """Yield an in-process DuckDB connection with a view for each table."""
    with duckdb.connect() as connection:
        for table in COLUMNS:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        yield connection


def ask(data_dir: str, sql: str) -> list[tuple]:
    """Run a DuckDB query and return its rows. It may use the reference SQL's common CTEs."""
    with database(data_dir) as db:
        return db.sql(with_common_ctes(sql)).fetchall()


def assert_matches_reference(
    query_name: str, result_df: DataFrame, data_dir: str
) -> pa.Table:
    """Assert that a result matches its reference SQL, including types and duplicate rows.

    Falls back to a brute-force check if the query has no reference SQL.
    """
    result_table = result_df.toArrow()
    if query_name not in load_sql_queries():
        getattr(brute_force, query_name)(tuples(result_table), partial(ask, data_dir))
        return result_table
    with database(data_dir) as db:
        db.register("actual", result_table)
        db.execute(f"CREATE TABLE expected AS {load_sql_queries()[query_name]}")
        actual = db.table("actual")
        expected = db.table("expected")
        assert (actual.columns, actual.types) == (expected.columns, expected.types)
        assert db.sql("FROM actual EXCEPT ALL FROM expected").fetchall() == []
        assert db.sql("FROM expected EXCEPT ALL FROM actual").fetchall() == []
    return result_table


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_values = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)


def _coerce_value(value, dtype: str):
    if isinstance(value, str) and dtype == "timestamp":
        return parse_utc(value)
    if isinstance(value, str) and dtype.startswith("decimal"):
        return Decimal(value)
    return value
