"""The enrollment archive: a Parquet table of all raw rows, partitioned by month received."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from clubtally.functions.utc import utc_month
from clubtally.sources.schemas import get_schema_ddl
from clubtally.sources.tables import WriteMode, write_table


def write_archive(
    enrollments: DataFrame, path: str, mode: WriteMode = "create"
) -> None:
    """Create the archive, append to it, or overwrite the month partitions in `enrollments`.

    The input is not repartitioned. It is already roughly ordered by `received_at`, so this writes
    few files without a shuffle and avoids sending a high-volume month to a single task.
    """
    with_month = enrollments.withColumn("month_start", utc_month("received_at"))
    write_table(with_month, path, mode, partition_by=["month_start"])


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read the archive using the declared schema plus the `month_start` partition column."""
    return spark.read.schema(
        f"{get_schema_ddl('enrollments')}, month_start date"
    ).parquet(path)


def monthly_totals(archive: DataFrame) -> DataFrame:
    """Compute control totals for each archived month."""
    return archive.groupBy("month_start").agg(
        count("*").alias("n_rows"),
        count_distinct("member_id").alias("n_members"),
        count_distinct("activity_id").alias("n_activities"),
        F.min("enrolled_at").alias("first_enrolled_at"),
        F.max("enrolled_at").alias("last_enrolled_at"),
    )
