"""Frequent activities and approximate bill quantiles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    count,
    inline,
    lit,
    percentile_approx,
    struct,
    when,
)

from clubtally.functions.money import from_cents, to_cents
from clubtally.plans.billing.pricing import bills
from clubtally.sources.tables import GymTables

PERCENTILES = (1, 10, 25, 50, 75, 90, 99)
# A quantile's rank error is at most the number of bills divided by this value.
QUANTILE_ACCURACY = 10_000


def estimate_bill_quantiles(tables: GymTables) -> DataFrame:
    """Estimate bill percentiles per member type. Each estimate is an actual bill amount."""
    probabilities = [percent / 100 for percent in PERCENTILES]
    quantile_cents = percentile_approx(
        to_cents("total_due"), probabilities, QUANTILE_ACCURACY
    )
    return (
        bills(tables)
        .groupBy("type_id")
        .agg(count("*").alias("n_bills"), quantile_cents.alias("cents"))
        .withColumn("pct", lit(list(PERCENTILES)))
        .select("type_id", "n_bills", inline(arrays_zip("pct", "cents")))
        .select("type_id", "pct", "n_bills", from_cents("cents").alias("approx_due"))
    )


def find_popular_activities(tables: GymTables, min_share: float = 0.005) -> DataFrame:
    """Return the activities with at least `min_share` of all sign-up rows, including duplicates.

    The first pass finds candidate frequent items using a few hundred counters per task
    (Karp, Shenker and Papadimitriou, 2003). The second counts only those candidates, so the long
    tail of small activities is never shuffled and the counts are exact.
    """
    activity_id = col("activity_id")
    signups = tables.enrollments.select(activity_id).dropna()
    candidate_ids = signups.stat.freqItems(["activity_id"], min_share / 2).first()[0]
    group_key = when(activity_id.isin(candidate_ids), activity_id).alias("activity_id")
    return (
        signups.groupBy(group_key)
        .agg(count("*").alias("approx_rows"))
        .agg(
            collect_list(struct(activity_id, "approx_rows")).alias("counted"),
            F.sum("approx_rows").alias("n_total"),
        )
        .select(inline("counted"), "n_total")
        .where(f"activity_id IS NOT NULL AND approx_rows >= n_total * {min_share}BD")
    )
