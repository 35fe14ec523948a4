"""Bill-level reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, expr, lit, struct

from clubtally.functions.money import to_money, sum_money
from clubtally.operators.joins import join_dimension
from clubtally.operators.quantiles import exact_percentiles
from clubtally.operators.rows import union_all
from clubtally.plans.billing.pricing import bills
from clubtally.sources.tables import GymTables
from clubtally.sources.workspace import materialize

# A bill is an outlier if it is more than this many interquartile ranges above its type's Q3.
IQR_MULTIPLIER = 3


def bill_summary_by_type(tables: GymTables) -> DataFrame:
    """Return bill counts, sums, median and p95 per member type, and overall under a null type."""
    histogram = materialize(
        bills(tables)
        .groupingSets(
            [("type_id", "total_due"), ("total_due",)], "type_id", "total_due"
        )
        .agg(
            count("*").alias("n_bills"),
            count_if(col("n_activities") == 0).alias("n_without_activities"),
            F.sum("base_fee").alias("base_total"),
            F.sum("extras_due").alias("extras_total"),
        )
    )
    percentiles = exact_percentiles(
        histogram, ["type_id"], "total_due", "n_bills", median_due=50, p95_due=95
    )
    member_types = tables.member_types.select("type_id", "type_name")
    grand_total_row = member_types.sparkSession.range(1).selectExpr(
        "bigint(null) AS type_id"
    )
    count_columns = ("n_bills", "n_without_activities")
    return (
        union_all([member_types, grand_total_row, histogram, percentiles])
        .groupBy("type_id")
        .agg(
            F.max("type_name").alias("type_name"),
            *(
                coalesce(F.sum(column), lit(0)).alias(column)
                for column in count_columns
            ),
            sum_money("base_total").alias("base_total"),
            sum_money("extras_total").alias("extras_total"),
            sum_money(col("base_total") + col("extras_total")).alias("total_due"),
            F.max("median_due").alias("median_due"),
            F.max("p95_due").alias("p95_due"),
        )
    )


def find_outlier_bills(tables: GymTables) -> DataFrame:
    """Return the bills above their member type's outer Tukey fence, using exact quartiles."""
    totals = materialize(
        bills(tables).select("member_id", "type_id", "n_activities", "total_due")
    )
    histogram = totals.groupBy("type_id", "total_due").count()
    quartiles = exact_percentiles(
        histogram, ["type_id"], "total_due", "count", q1=25, q3=75
    )
    upper_fence = to_money(col("q3") + IQR_MULTIPLIER * (col("q3") - col("q1")))
    fences = materialize(quartiles.select("type_id", upper_fence.alias("upper_fence")))
    return (
        join_dimension(totals, fences, "type_id")
        .where("total_due > upper_fence")
        .select(*totals.columns, "upper_fence")
    )


def compute_gold_upgrade_savings(tables: GymTables) -> DataFrame:
    """Return members who would pay less for the same activities under the cheapest gold type."""
    cheapest_gold = tables.member_types.where("is_gold").agg(
        F.min(struct("base_fee", "type_id"))
    )
    return (
        bills(tables)
        .where("NOT is_gold")
        .withColumn("gold", cheapest_gold.scalar())
        .select(
            "member_id",
            "type_id",
            col("gold.type_id").alias("gold_type_id"),
            col("total_due").alias("current_total"),
            to_money(expr("gold.base_fee + extras_gross - gold_rebate_total")).alias(
                "gold_total"
            ),
        )
        .withColumn("saving", to_money(col("current_total") - col("gold_total")))
        .where("gold_type_id IS NOT NULL AND saving > 0")
    )
