from itertools import permutations

from clubtally.operators.communities import find_communities
from clubtally.sources.workspace import materialize
from tests.support import create_df, track_rows_read, tuples


def test_edges_are_not_reprofiled_on_every_iteration(spark, no_broadcast):
    edges = [
        (a, b, 1)
        for start in (0, 80)
        for a, b in permutations(range(start, start + 80), 2)
    ]
    edges_df = materialize(create_df(spark, "node other weight", edges))
    with track_rows_read(spark) as read_counts:
        assignments = tuples(find_communities(edges_df))
    assert len({(node // 80, community) for node, community in assignments}) == 2
    assert round(sum(read_counts) / len(edges)) <= 9
