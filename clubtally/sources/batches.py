"""Split a stored log into batches by arrival time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros

DEFAULT_BATCHES = 3


def split_by_receipt_time(
    log_df: DataFrame, n_batches: int = DEFAULT_BATCHES, after_micros: int | None = None
) -> list[DataFrame]:
    """Split rows into equal-length `received_at` intervals, in chronological order.

    Logs are stored roughly in arrival order, so each batch scans little more than its own files.
    If `after_micros` is set, only later rows are included, and an empty list is returned when
    there are none.
    """
    if after_micros is not None:
        log_df = log_df.where(col("received_at") > timestamp_micros(lit(after_micros)))
    received_micros = unix_micros("received_at")
    min_micros, max_micros = log_df.agg(
        F.min(received_micros), F.max(received_micros)
    ).first()
    if min_micros is None:
        return [log_df] if after_micros is None else []
    interval_micros = (max_micros - min_micros) // n_batches + 1
    return [
        log_df.where(
            (col("received_at") >= timestamp_micros(lit(start)))
            & (col("received_at") < timestamp_micros(lit(start + interval_micros)))
        )
        for start in range(min_micros, max_micros + 1, interval_micros)
    ]
