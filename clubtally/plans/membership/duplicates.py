"""Detect and merge likely duplicate member registrations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_list, count, expr, sort_array

from clubtally.functions.text import name_key
from clubtally.operators.components import connected_components
from clubtally.operators.joins import join_many_to_many, join_dimension
from clubtally.operators.overlap import shared_counts
from clubtally.operators.rows import union_all
from clubtally.operators.skew import with_group_totals
from clubtally.plans.membership.register import (
    ENROLLMENT_KEY,
    get_enrolled_pairs,
    pair_profile,
    get_non_conflicting_members,
)
from clubtally.sources.journal import Entry, Journal
from clubtally.sources.tables import GymTables
from clubtally.sources.workspace import materialize

# Members sharing more activities than this with same-name members are compared to them directly.
MAX_ACTIVITIES_TO_PAIR = 50


def find_duplicate_members(tables: GymTables, min_shared: int = 2) -> DataFrame:
    """Find member pairs with the same normalized name and at least `min_shared` shared activities.

    Candidate pairs are blocked on both name and activity. Name alone is not selective enough,
    since a large share of members may have the same placeholder name.
    """
    signups = _get_same_name_enrollments(tables)
    duplicate_pairs = shared_counts(
        signups, "member_id", "activity_id", min_shared, within=["name_key"]
    )
    return duplicate_pairs.selectExpr(
        "a AS member_a", "b AS member_b", "name_key", "n_shared"
    )


def resolve_survivor_ids(
    tables: GymTables, max_activities_to_pair: int = MAX_ACTIVITIES_TO_PAIR
) -> DataFrame:
    """Map each duplicate `member_id` to the lowest id in its connected component.

    Members with the same name and the same two activities are linked to the lowest id among them.
    This gives the same components as pairwise matching, with one edge per member in each group.
    """
    blocking_keys = ["name_key", "activity_id"]
    signups = with_group_totals(
        _get_same_name_enrollments(tables), blocking_keys, n_namesakes=count("*")
    )
    signups = materialize(
        signups.where("n_namesakes > 1").select("member_id", *blocking_keys)
    )
    signups = materialize(with_group_totals(signups, ["member_id"], n_taken=count("*")))
    has_many_activities = col("n_taken") > max_activities_to_pair

    pairable = signups.where(~has_many_activities)
    activity_pairs = join_many_to_many(
        pairable, pairable.selectExpr("member_id", "activity_id AS second"), "member_id"
    )
    activity_pairs = materialize(activity_pairs.where("activity_id < second"))
    star_edges = with_group_totals(
        activity_pairs, [*blocking_keys, "second"], other=F.min("member_id")
    )
    candidates = signups.selectExpr(*blocking_keys, "member_id AS other")
    overlap_counts = (
        join_many_to_many(signups.where(has_many_activities), candidates, blocking_keys)
        .groupBy("member_id", "other")
        .count()
    )
    edges = union_all([star_edges, overlap_counts.where("count > 1")]).selectExpr(
        "member_id a", "other b"
    )
    components = with_group_totals(
        connected_components(edges), ["component"], survivor=F.min("node")
    )
    return materialize(components.selectExpr("node AS member_id", "survivor"))


def merge_duplicates(tables: GymTables, journal: Journal) -> Entry:
    """Atomically publish `members` and `enrollments` with duplicates merged into their lowest id.

    `id_map` maps each removed id to its `survivor`, and `mergers` summarizes each merge.
    """
    with journal.publish() as entry:
        survivor_map = resolve_survivor_ids(tables)
        profile = tables.profile("enrollments")
        removed = survivor_map.where("member_id != survivor")
        enrollments = join_dimension(
            tables.enrollments, survivor_map, "member_id", "left", profile
        )
        remapped = enrollments.withColumn(
            "member_id", coalesce("survivor", "member_id")
        )
        entry.write_all(
            members=join_dimension(tables.members, removed, "member_id", "left_anti"),
            enrollments=remapped.drop("survivor"),
            id_map=removed,
            mergers=_summarize_merges(enrollments.dropna(subset="survivor"), removed),
        )
        for table in ("members", "enrollments"):
            member_ids = entry.read(table).select("member_id").distinct()
            if not member_ids.join(removed, "member_id", "left_semi").isEmpty():
                raise RuntimeError(
                    f"the merged {table} still refer to a removed member"
                )
    return entry


def _get_same_name_enrollments(tables: GymTables) -> DataFrame:
    """Return the enrolled pairs of non-conflicting members whose `name_key` is not unique."""
    names = materialize(
        get_non_conflicting_members(tables.members).select(
            "member_id", name_key("member_name").alias("name_key")
        )
    ).dropna()
    shared_names = names.groupBy("name_key").count().where("count > 1")
    same_name_members = join_dimension(names, shared_names, "name_key", "left_semi")
    pairs = get_enrolled_pairs(tables.enrollments)
    return materialize(
        join_dimension(
            pairs, same_name_members, "member_id", skewed_like=pair_profile(tables)
        )
    )


def _summarize_merges(enrollments: DataFrame, removed: DataFrame) -> DataFrame:
    merged_ids = removed.groupBy("survivor").agg(
        sort_array(collect_list("member_id")).alias("ids")
    )
    totals = (
        enrollments.groupBy("survivor", *ENROLLMENT_KEY)
        .count()
        .groupBy("survivor", "activity_id")
        .agg(
            expr("sum(if(member_id = survivor, 0, count)) n_moved"),
            expr("count(*) n_ids"),
        )
        .groupBy("survivor")
        .agg(
            F.sum("n_moved").alias("n_rows_moved"),
            count("activity_id").alias("n_activities"),
            expr("count_if(activity_id IS NOT NULL AND n_ids > 1) AS n_doubled"),
        )
    )
    summary = merged_ids.join(totals, "survivor")
    return summary.withColumnsRenamed({"survivor": "member_id", "ids": "merged_ids"})
