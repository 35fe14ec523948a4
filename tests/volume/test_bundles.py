from collections import Counter
from itertools import combinations

import pytest

from clubtally.plans.affinity import bundles
from tests import brute_force
from tests.support import track_rows_shuffled, tuples


@pytest.fixture
def frequent_sets(busy_gym) -> dict[tuple, int]:
    baskets = brute_force.group_by_key(
        row[:2] for row in tuples(busy_gym.enrollments)
    ).values()
    counts = Counter(
        itemset
        for basket in baskets
        for n in (3, 4, 5)
        for itemset in combinations(sorted(basket), n)
    )
    return {itemset: count for itemset, count in counts.items() if count >= 10}


def collect_bundle_counts(tables) -> dict[tuple, int]:
    return {
        tuple(row[0]): row[2] for row in tuples(bundles.find_activity_bundles(tables))
    }


def test_member_itemsets_are_not_shuffled_individually(spark, busy_gym, frequent_sets):
    with track_rows_shuffled(spark) as shuffle_counts:
        assert collect_bundle_counts(busy_gym) == frequent_sets
    assert max(shuffle_counts) <= 2 * busy_gym.enrollments.count()


def test_oversized_baskets_are_fully_counted(busy_gym, frequent_sets, monkeypatch):
    monkeypatch.setattr(bundles, "COMMON_ABOVE", 7)
    assert collect_bundle_counts(busy_gym) == frequent_sets
