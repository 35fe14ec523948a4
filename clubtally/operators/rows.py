"""DataFrame helpers for unions, repartitioning and row replication."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, least, lit, sequence
from pyspark.sql.types import StructType

from clubtally.session import get_shuffle_partitions

COPIES_PER_BLOCK = 10_000


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer recognizes as empty."""
    return spark.range(0).to(StructType.fromDDL(schema)).limit(0)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the DataFrame's estimated size is within the session's broadcast threshold."""
    threshold = df.sparkSession._jconf.autoBroadcastJoinThreshold()
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold


def repartition_for_compute(
    df: DataFrame, *columns: str, min_tasks: int = 1
) -> DataFrame:
    """Hash-partition by `columns` (all columns by default) before expensive per-row work.

    Spark sizes tasks by input bytes and would process a small input in a single task. This uses
    one partition per core for small inputs and the shuffle partition count otherwise, with
    `min_tasks` as a lower bound.
    """
    n_partitions = get_shuffle_partitions(df.sparkSession)
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    if n_partitions > n_cores and fits_broadcast(df):
        n_partitions = n_cores
    return df.repartition(max(n_partitions, min_tasks), *(columns or df.columns))


def repeat_rows(df: DataFrame, count_col: str, copy_number_col: str) -> DataFrame:
    """Repeat each row `count_col` times, numbering the copies from 1 in `copy_number_col`.

    Copies are generated in blocks spread across tasks, so one row can expand to billions.
    """
    block_starts = sequence(
        lit(1).cast("bigint"), col(count_col), lit(COPIES_PER_BLOCK)
    )
    blocks = df.where(col(count_col) > 0).withColumn("_from", explode(block_starts))
    block_end = least(col("_from") + (COPIES_PER_BLOCK - 1), col(count_col))
    return (
        repartition_for_compute(blocks)
        .withColumn(copy_number_col, explode(sequence("_from", block_end)))
        .drop("_from", count_col)
    )
