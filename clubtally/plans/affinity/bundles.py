"""Frequent itemset mining for activities that many members take together."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    col,
    collect_list,
    explode,
    posexplode,
    sort_array,
)

from clubtally.functions.money import sum_money
from clubtally.operators.joins import join_many_to_many, join_dimension
from clubtally.operators.overlap import COMMON_ABOVE
from clubtally.operators.rows import union_all
from clubtally.plans.affinity.pairs import taken_together
from clubtally.plans.membership.register import (
    ENROLLMENT_KEY,
    materialize_enrolled_pairs,
)
from clubtally.sources.tables import GymTables
from clubtally.sources.workspace import materialize, materialize_with_count


def find_activity_bundles(
    tables: GymTables, min_support: int = 10, max_size: int = 5
) -> DataFrame:
    """Find all sets of three to `max_size` activities shared by at least `min_support` members.

    Itemsets grow one activity at a time, Apriori-style, by combining two of a member's frequent
    itemsets that differ only in their last activity. This avoids enumerating each member's
    subsets: a member with hundreds of activities only adds candidates built from frequent
    itemsets. (MLlib's FP-growth has no maximum itemset size, and collects all frequent items in
    one process.)

    A member's itemsets with the same prefix share one row, with their last items in `endings`.
    """
    fees = tables.activities.where("extra_fee >= 0").select("activity_id", "extra_fee")
    enrollments = materialize_enrolled_pairs(tables.enrollments, among=fees)
    member_itemsets = _frequent_pairs_per_member(enrollments, min_support)
    levels = []
    for size in range(3, max_size + 1):
        item_cols = [f"item_{position}" for position in range(1, size + 1)]
        *prefix_cols, last_col, new_col = item_cols
        candidates = (
            materialize(member_itemsets.where("size(endings) > 1"))
            .select("*", posexplode("endings").alias("place", last_col))
            .selectExpr(
                *prefix_cols,
                last_col,
                "slice(endings, place + 2, size(endings)) AS endings",
            )
        )
        counts = (
            candidates.withColumn(new_col, explode("endings"))
            .groupBy(*item_cols)
            .count()
        )
        frequent, n_frequent = materialize_with_count(
            counts.where(col("count") >= min_support)
        )
        levels.append(
            frequent.select(
                sort_array(array(*item_cols)).alias("activity_ids"), "count"
            )
        )
        if size == max_size or not n_frequent:
            break
        member_itemsets = _filter_frequent_suffixes(
            candidates.where("size(endings) > 1"), frequent.select(*item_cols)
        )

    bundle_items = union_all(levels).withColumn("activity_id", explode("activity_ids"))
    return (
        join_dimension(bundle_items, fees, "activity_id")
        .groupBy("activity_ids")
        .agg(
            F.size("activity_ids").alias("bundle_size"),
            F.max("count").alias("n_members"),
            sum_money("extra_fee").alias("list_price"),
        )
    )


def _frequent_pairs_per_member(enrollments: DataFrame, min_support: int) -> DataFrame:
    """Return each member's frequent activity pairs, with the less popular activity as `item_1`.

    Few activities are both more popular than a given one and frequently taken with it, so there
    are few candidates to check, and none for the most popular activity. Baskets too large for a
    single row are checked one enrollment at a time.
    """
    frequent_pairs = taken_together(enrollments, min_support)
    ordered_pairs = materialize(
        frequent_pairs.selectExpr(
            "if(n_a <= n_b, a, b) AS item_1", "if(n_a <= n_b, b, a) AS activity_id"
        )
    )
    suffixes = sort_array(collect_list("activity_id")).alias("endings")
    hot_members = materialize(
        enrollments.groupBy("member_id").count().where(col("count") > COMMON_ABOVE)
    )
    baskets = (
        join_dimension(enrollments, hot_members, "member_id", "left_anti")
        .groupBy("member_id")
        .agg(suffixes)
    )
    candidates = baskets.where("size(endings) > 2").selectExpr(
        "explode(endings) AS item_1", "endings"
    )
    regular_itemsets = _filter_frequent_suffixes(
        candidates,
        ordered_pairs,
        enrollments.withColumnRenamed("activity_id", "item_1"),
    )

    hot_enrollments = materialize(
        join_dimension(enrollments, hot_members, "member_id", "left_semi")
    )
    hot_candidates = join_many_to_many(
        hot_enrollments.withColumnRenamed("activity_id", "item_1"),
        ordered_pairs,
        "item_1",
    )
    hot_itemsets = (
        hot_candidates.join(hot_enrollments, ENROLLMENT_KEY, "left_semi")
        .groupBy("member_id", "item_1")
        .agg(suffixes)
    )
    return regular_itemsets.union(hot_itemsets.drop("member_id"))


def _filter_frequent_suffixes(
    candidates: DataFrame, frequent: DataFrame, skewed_like: DataFrame | None = None
) -> DataFrame:
    """Filter `endings` to the sorted items that extend a row's prefix to a `frequent` itemset."""
    *prefix_cols, last_col = frequent.columns
    allowed_suffixes = frequent.groupBy(*prefix_cols).agg(
        collect_list(last_col).alias("allowed")
    )
    return join_dimension(
        candidates, allowed_suffixes, prefix_cols, skewed_like=skewed_like, hashed=True
    ).select(
        *prefix_cols, sort_array(array_intersect("allowed", "endings")).alias("endings")
    )
