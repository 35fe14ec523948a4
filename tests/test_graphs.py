import random
from collections import Counter
from functools import partial
from itertools import permutations

import pytest

from clubtally import GymTables
from clubtally.operators.communities import find_communities
from clubtally.operators.components import connected_components
from clubtally.plans.affinity import network
from tests import brute_force, golden
from tests.support import ask, create_df, tuples


def group_by_label(node_labels: list[tuple]) -> set[frozenset]:
    return set(
        map(
            frozenset,
            brute_force.group_by_key(row[::-1] for row in node_labels).values(),
        )
    )


def test_connected_components_merge_long_chains_across_batches(spark):
    nodes = random.Random(1).sample(range(-1000, 1000), 700)
    chain = nodes[:400]
    other_chain = nodes[400:600]
    star = nodes[600:]
    edges = [*zip(chain, chain[1:]), *zip(other_chain, other_chain[1:])]
    edges += [(star[0], node) for node in star]
    components = tuples(
        connected_components(create_df(spark, "a b", edges), edges_per_task=25)
    )
    assert group_by_label(components) == {
        frozenset(chain),
        frozenset(other_chain),
        frozenset(star),
    }


def test_detects_cliques_connected_by_hub_node(spark):
    cliques = [frozenset(range(start, start + 8)) for start in range(0, 40, 8)]
    edges = [(a, b, 5) for clique in cliques for a, b in permutations(clique, 2)]
    edges += [(a, b, 8) for node in range(40) for a, b in permutations((node, 99))]
    communities = tuples(find_communities(create_df(spark, "node other weight", edges)))
    assert group_by_label([row for row in communities if row[0] != 99]) == set(cliques)


def test_activity_communities_have_high_modularity(spark, medium_dir):
    rows = tuples(network.find_activity_communities(GymTables.read(spark, medium_dir)))
    community_by_activity = {row[0]: row[3] for row in rows}
    internal_weight, volumes = 0, Counter()
    for a, b, weight in brute_force.query_activity_links(partial(ask, medium_dir)):
        internal_weight += weight * (
            community_by_activity[a] == community_by_activity[b]
        )
        volumes[community_by_activity[a]] += weight
    total_weight = volumes.total()
    assert (
        internal_weight / total_weight
        - sum((volume / total_weight) ** 2 for volume in volumes.values())
        > 0.6
    )


def test_hub_handling_preserves_centrality_scores(spark, awkward_dir):
    scores_df = network.activity_centrality(
        GymTables.read(spark, awkward_dir), hub_above=5
    )
    brute_force.activity_centrality(tuples(scores_df), partial(ask, awkward_dir))


def test_one_shared_member_links_two_activities(gym):
    rows = tuples(network.find_activity_communities(gym(**golden.ROWS)))
    assert [(row[0], row[3], row[5]) for row in rows] == [
        (10, 10, 0.5),
        (11, 10, 1.0),
        (12, 12, None),
        (13, 13, 0.5),
        (14, 13, 1.0),
        (15, 15, None),
    ]


def test_high_degree_members_are_not_expanded_into_pairs(spark):
    enrollments_df = spark.range(200_000).selectExpr(
        "id % 2 member_id", "id div 2 + id % 2 activity_id"
    )
    activities_df = spark.range(100_001).selectExpr(
        "id AS activity_id", "'' AS activity_name"
    )
    tables = GymTables.of(enrollments=enrollments_df, activities=activities_df)

    scores = network.activity_centrality(tables).toPandas()
    assert Counter(scores.n_neighbours) == {100_000: 99_999, 99_999: 2}
    assert scores.score.mean() == pytest.approx(1)
    single_member_tables = tables.replace(
        enrollments=enrollments_df.where("member_id = 0")
    )
    sizes_df = (
        network.find_activity_communities(single_member_tables)
        .select("community_size")
        .distinct()
    )
    assert tuples(sizes_df) == [(1,), (100_000,)]
