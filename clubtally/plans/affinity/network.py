"""Graph analysis of activities, with edges weighted by the number of shared members."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    expr,
    lit,
    sort_array,
    struct,
)

from clubtally.operators.communities import find_communities
from clubtally.operators.joins import join_many_to_many, join_dimension
from clubtally.operators.linear import solve_symmetric
from clubtally.operators.overlap import COMMON_ABOVE
from clubtally.operators.skew import with_group_totals
from clubtally.plans.affinity.pairs import activity_links, with_basket_sizes
from clubtally.plans.membership.register import class_sizes, materialize_enrolled_pairs
from clubtally.session import together
from clubtally.sources.tables import GymTables
from clubtally.sources.workspace import materialize

DAMPING = 0.85
# Maximum relative error of any score.
SCORE_TOLERANCE = 1e-7
# Node types. A hub is a member with too many activities to expand into pairwise edges.
ACTIVITY, HUB = 0, 1


def activity_centrality(tables: GymTables, hub_above: int = COMMON_ABOVE) -> DataFrame:
    """Compute the degree, total edge weight and weighted PageRank of each non-isolated activity.

    For x = score / total_weight the PageRank equations are symmetric, so the conjugate gradient
    method solves them in far fewer steps than power iteration.

    A member with more than `hub_above` activities is not expanded into pairwise edges. Instead,
    they add one unknown to the system, the mean of x over their activities, which gives identical
    scores.
    """
    enrollments = with_basket_sizes(materialize_enrolled_pairs(tables.enrollments))
    enrollments = enrollments.withColumn("is_hub", col("n_taken") > hub_above)
    direct = activity_links(enrollments.where("NOT is_hub"))
    spokes = enrollments.where("is_hub")
    activities = enrollments.groupBy("activity_id").agg(
        F.sum(col("n_taken") - 1).alias("total_weight"),
        count_if("is_hub").alias("n_hubs"),
    )
    with together(enrollments.sparkSession) as submit:
        page_rank_future = submit(_solve_page_rank, direct, spokes, activities)
        degree_future = submit(_count_neighbours, direct, spokes)
    return (
        activities.join(page_rank_future.result(), "activity_id")
        .join(degree_future.result(), "activity_id")
        .selectExpr(
            "activity_id",
            "n_neighbours",
            "total_weight",
            "solution * total_weight AS score",
        )
    )


def find_activity_communities(
    tables: GymTables, hub_above: int = COMMON_ABOVE
) -> DataFrame:
    """Assign every known activity to a community, identified by its lowest activity id.

    One shared member is enough to connect two activities. A member with more than `hub_above`
    activities becomes a hub node with one edge to each, connecting them without pairwise edges.

    `inside_share` is the fraction of the activity's edge weight that stays within its community,
    computed over all members. It is low for a chain-wide class, and null for an isolated activity,
    which forms a singleton community.
    """
    enrollments = materialize_enrolled_pairs(
        tables.enrollments, among=tables.activities
    )
    basket_items = with_basket_sizes(enrollments)
    is_hub = col("n_taken") > hub_above

    def make_node(kind: int, id_col: str) -> Column:
        return struct(lit(kind).alias("kind"), col(id_col).alias("id"))

    activity = make_node(ACTIVITY, "activity_id")
    hub = make_node(HUB, "member_id")
    edges = (
        activity_links(basket_items.where(~is_hub))
        .select(activity, make_node(ACTIVITY, "other"), "n_shared")
        .union(basket_items.where(is_hub).select(activity, hub, lit(1)))
        .union(basket_items.where(is_hub).select(hub, activity, lit(1)))
    )
    labels = (
        find_communities(materialize(edges.toDF("node", "other", "weight")))
        .where(col("node.kind") == ACTIVITY)
        .selectExpr("node.id AS activity_id", "community")
    )
    labelled_activities = materialize(
        tables.activities.join(labels, "activity_id", "left")
        .join(class_sizes(enrollments), "activity_id", "left")
        .select(
            "activity_id",
            "activity_name",
            coalesce("n_members", lit(0)).alias("n_members"),
            coalesce("community", activity).alias("community"),
        )
    )
    communities = labelled_activities.groupBy("community").agg(
        F.min("activity_id").alias("community_id"), count("*").alias("community_size")
    )
    labelled_items = materialize(join_dimension(basket_items, labels, "activity_id"))
    inside_shares = (
        with_group_totals(
            labelled_items, ["member_id", "community"], n_inside=count("*")
        )
        .groupBy("activity_id")
        .agg(expr("sum(n_inside - 1) / sum(n_taken - 1)").alias("inside_share"))
    )
    assignments = join_dimension(labelled_activities, communities, "community").drop(
        "community"
    )
    return assignments.join(inside_shares, "activity_id", "left")


def _count_neighbours(direct: DataFrame, spokes: DataFrame) -> DataFrame:
    """Count each activity's distinct neighbours, via a shared hub or a direct edge.

    Activities with the same set of hubs are grouped under one `circle` id, so their hub neighbours
    are counted once per group.
    """
    hub_ids = sort_array(collect_list("member_id")).alias("hubs")
    hubs = materialize(spokes.groupBy("activity_id").agg(hub_ids))
    groups = with_group_totals(
        hubs, ["hubs"], circle=F.min("activity_id"), size=count("*")
    )
    groups = materialize(groups)
    group_hubs = groups.where("activity_id = circle").selectExpr(
        "explode(hubs) hub", "circle", "size"
    )
    hub_neighbour_counts = (
        join_many_to_many(
            group_hubs.drop("size"),
            group_hubs.withColumnRenamed("circle", "other"),
            "hub",
        )
        .drop("hub")
        .distinct()
        .groupBy("circle")
        .agg((F.sum("size") - 1).alias("n"))
    )
    edges = join_dimension(direct, hubs, "activity_id", "left")
    edges = join_dimension(
        edges, hubs.toDF("other", "other_hubs"), "other", "left", skewed_like=direct
    )
    return materialize(
        edges.where("arrays_overlap(hubs, other_hubs) IS NOT TRUE")
        .selectExpr("activity_id", "1L AS n")
        .union(
            join_dimension(groups, materialize(hub_neighbour_counts), "circle").select(
                "activity_id", "n"
            )
        )
        .groupBy("activity_id")
        .agg(F.sum("n").alias("n_neighbours"))
    )


def _solve_page_rank(
    direct: DataFrame, spokes: DataFrame, activities: DataFrame
) -> DataFrame:
    """Solve the PageRank system for x = score / total_weight.

    Every equation is divided by the damping factor, so the matrix holds plain counts.
    """
    activity = (lit(ACTIVITY), "activity_id")
    hub = (lit(HUB), "member_id")
    matrix_entries = (
        direct.select(*activity, lit(ACTIVITY), "other", -col("n_shared"))
        .union(spokes.select(*activity, *hub, -col("n_taken")))
        .union(spokes.select(*hub, *activity, -col("n_taken")))
        .toDF("kind", "node", "other_kind", "other", "value")
    )
    rhs = (1 - DAMPING) / DAMPING
    diagonal = col("total_weight") / DAMPING + col("n_hubs")
    nodes = (
        activities.select(*activity, diagonal, lit(rhs))
        .union(spokes.select(*hub, col("n_taken") ** 2, lit(0.0)).distinct())
        .toDF("kind", "node", "diagonal", "target")
    )
    solution = solve_symmetric(matrix_entries, nodes, SCORE_TOLERANCE * rhs)
    return solution.where(col("kind") == ACTIVITY).selectExpr(
        "node AS activity_id", "solution"
    )
