"""Feed latency metrics, used to decide how long to wait for late data before closing a period."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from clubtally.functions.utc import is_late, micros_between, utc_day
from clubtally.operators.ordered import max_before, running
from clubtally.operators.rows import union_all
from clubtally.sources.tables import GymTables

EVENT_TIME_COLUMNS = {
    "enrollments": "enrolled_at",
    "member_changes": "changed_at",
    "enrollment_changes": "changed_at",
    "price_changes": "changed_at",
}


def feed_lateness(tables: GymTables) -> DataFrame:
    """Count distinct, duplicate, late and out-of-order rows per feed and arrival day.

    A row is out of order if a row received strictly earlier has a later event time. Rows with the
    same `received_at` are sorted by event time, so they never count as out of order to each other.
    """
    arrivals = union_all(
        tables[table_name]
        .dropna(subset=event_time_col)
        .groupBy(*tables[table_name].columns)
        .agg((count("*") - 1).alias("n_repeats"))
        .select(
            lit(table_name).alias("table_name"),
            "received_at",
            col(event_time_col).alias("event_at"),
            F.hash(*tables[table_name].columns).alias("tiebreak"),
            "n_repeats",
        )
        for table_name, event_time_col in EVENT_TIME_COLUMNS.items()
    )
    order_by = ["received_at", "event_at", "tiebreak"]
    with_running_max = running(
        arrivals, ["table_name"], order_by, newest=max_before(col("event_at"))
    )
    return with_running_max.groupBy(
        "table_name", utc_day("received_at").alias("received_day")
    ).agg(
        count("*").alias("n_rows"),
        F.sum("n_repeats").alias("n_repeats"),
        count_if(is_late("event_at")).alias("n_late"),
        count_if(col("event_at") < col("newest")).alias("n_out_of_order"),
        F.max(micros_between("event_at", "received_at")).alias("max_delay_micros"),
    )
