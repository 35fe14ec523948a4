"""Read the gym's tables with their declared schemas and write plain Parquet tables."""

from collections.abc import Callable, Sequence
from functools import cache
from typing import Literal, Self

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from clubtally.operators.skew import KeyProfile
from clubtally.session import run_concurrently
from clubtally.sources.schemas import COLUMNS, PRIMARY_KEYS, get_schema_ddl

WriteMode = Literal["create", "append", "replace_partitions"]
SAVE_MODES = {
    "create": "errorifexists",
    "append": "append",
    "replace_partitions": "overwrite",
}


class TableExistsError(FileExistsError):
    """Raised when creating a table at a path that already exists."""


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing from a stored table or has a different type."""


def table_path(folder: str, table: str) -> str:
    """Return the table's path in `folder`, which may be a Parquet file or a folder of them."""
    return f"{str(folder).rstrip('/')}/{table}.parquet"


def read_table(
    spark: SparkSession, folder: str, table: str, verify: bool = False
) -> DataFrame:
    """Read a table with its declared schema.

    Spark fills missing columns with nulls and detects type mismatches only when it reads the
    values. Set `verify` to validate the Parquet footers against the declared schema first.
    """
    path = table_path(folder, table)
    if verify:
        actual_types = dict(
            spark.read.option("mergeSchema", "true").parquet(path).dtypes
        )
        for column, expected_type in COLUMNS[table].items():
            if column not in actual_types:
                raise SchemaMismatchError(f"{table}.{column} is missing")
            if actual_types[column] != expected_type:
                raise SchemaMismatchError(
                    f"{table}.{column} is {actual_types[column]}, expected {expected_type}"
                )
    return (
        spark.read.schema(get_schema_ddl(table)).parquet(path).select(*COLUMNS[table])
    )


def write_table(
    df: DataFrame,
    path: str,
    mode: WriteMode = "create",
    partition_by: Sequence[str] = (),
) -> None:
    """Write a DataFrame as a plain Parquet table that any reader can open.

    'create' fails if the table exists. 'replace_partitions' uses dynamic partition overwrite to
    replace only the partitions present in `df`. No mode overwrites the entire table.
    """
    if mode not in SAVE_MODES:
        raise ValueError(f"mode must be one of {sorted(SAVE_MODES)}, not {mode!r}")
    if mode == "replace_partitions" and not partition_by:
        raise ValueError("replacing partitions needs partition columns")
    writer = df.write.mode(SAVE_MODES[mode]).option("partitionOverwriteMode", "dynamic")
    try:
        writer.partitionBy(*partition_by).parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_ALREADY_EXISTS":
            raise TableExistsError(path) from error
        raise


class GymTables:
    """Access to the gym's tables by name, as `tables.members` or `tables["members"]`.

    Tables are loaded lazily on first access, so only the tables a job uses need to exist.
    """

    def __init__(self, load_table: Callable[[str], DataFrame]):
        self._open = cache(load_table)
        self._profiles: dict[str, KeyProfile] = {}

    @classmethod
    def read(cls, spark: SparkSession, folder: str, verify: bool = False) -> Self:
        """Create an instance that reads tables from a folder; see `read_table`."""
        return cls(lambda table: read_table(spark, folder, table, verify))

    @classmethod
    def of(cls, **dfs: DataFrame) -> Self:
        """Wrap DataFrames from any other source, such as a catalog or JDBC."""
        return cls(dfs.__getitem__)

    def replace(self, **overrides: DataFrame) -> Self:
        """Return a new instance with the given tables overridden."""
        return type(self)(
            lambda table: overrides[table] if table in overrides else self[table]
        )

    def open_all(self, spark: SparkSession, names: Sequence[str]) -> None:
        """Load tables eagerly and concurrently so that a job fails fast if one is missing."""
        run_concurrently(spark, self._open, names)

    def profile(self, table: str) -> KeyProfile:
        """Return the distribution of a table's ID columns, cached for reuse across joins."""
        if table not in self._profiles:
            id_columns = [
                name for name in self[table].columns if name in PRIMARY_KEYS.values()
            ]
            self._profiles[table] = KeyProfile.of(self[table].select(*id_columns))
        return self._profiles[table]

    def __getitem__(self, table: str) -> DataFrame:
        return self._open(table)

    def __getattr__(self, table: str) -> DataFrame:
        if table not in COLUMNS:
            raise AttributeError(table)
        return self[table]
