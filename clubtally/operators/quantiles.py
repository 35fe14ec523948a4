"""Exact quantiles for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from clubtally.operators.ordered import running, sum_before


def exact_percentiles(
    histogram: DataFrame,
    keys: Sequence[str],
    value_col: str,
    count_col: str,
    **percentiles: int
) -> DataFrame:
    """Return nearest-rank percentiles per group: the value at ascending rank ceil(p * n / 100).

    `histogram` has one row per group and distinct `value_col`, with its frequency in `count_col`.
    It is read twice. Each group's size enters the running sum as a null-valued row that sorts first.
    """
    group_sizes = histogram.groupBy(*keys).agg(F.sum(count_col).alias("_size"))
    with_sizes = histogram.select(*keys, value_col, count_col).unionByName(
        group_sizes, allowMissingColumns=True
    )
    cumulative = running(
        with_sizes,
        keys,
        [value_col],
        _below=sum_before(col(count_col)),
        _size=sum_before(col("_size")),
    )
    cumulative_count = coalesce("_below", lit(0)) + col(count_col)
    return cumulative.groupBy(*keys).agg(
        *(
            F.min(
                when(
                    cumulative_count * 100 >= col("_size") * percentile, col(value_col)
                )
            ).alias(name)
            for name, percentile in percentiles.items()
        )
    )
