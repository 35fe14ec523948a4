import pytest

from clubtally import GymTables
from clubtally.plans.membership import duplicates
from tests.golden import SIGNUP_TIME
from tests.support import tuples

# Member 1 matches 2 and 2 matches 3, but 4 shares only one activity and 5 has a different name.
NAMES = {
    1: "Ana Díaz",
    2: " ANA\xa0DI\u0301AZ",
    3: "ana  díaz",
    4: "Ana Díaz",
    5: "Ana Diaz",
}
ACTIVITIES_BY_MEMBER = {
    1: [10, 11],
    2: [10, 11, 11, 12, None],
    3: [11, 12],
    4: [10, 13],
    5: [10, 11],
}
ROWS = {
    "members": [(member, name, None) for member, name in NAMES.items()],
    "enrollments": [
        (member, a, None, SIGNUP_TIME)
        for member, activities in ACTIVITIES_BY_MEMBER.items()
        for a in activities
    ],
}


@pytest.mark.parametrize("paired_up_to", [2, 50])
def test_transitive_matches_resolve_to_one_survivor(gym, paired_up_to):
    assert tuples(duplicates.resolve_survivor_ids(gym(**ROWS), paired_up_to)) == [
        (1, 1),
        (2, 1),
        (3, 1),
    ]


def test_merge_remaps_duplicate_member_rows_to_survivor(gym, journal):
    entry = duplicates.merge_duplicates(gym(**ROWS), journal)
    assert [row[0] for row in tuples(entry.read("members"))] == [1, 4, 5]
    assert [row[0] for row in tuples(entry.read("enrollments"))] == [1] * 9 + [
        4,
        4,
        5,
        5,
    ]
    assert tuples(entry.read("id_map")) == [(2, 1), (3, 1)]
    assert tuples(entry.read("mergers")) == [(1, [2, 3], 7, 3, 3)]


def test_large_duplicate_group_avoids_pairwise_comparison(spark):
    tables = GymTables.of(
        members=spark.range(100_000).selectExpr(
            "id member_id", "'Guest' member_name", "1 type_id"
        ),
        enrollments=spark.range(200_000).selectExpr(
            "id div 2 member_id", "id % 2 activity_id"
        ),
    )
    assert tuples(
        duplicates.resolve_survivor_ids(tables).groupBy("survivor").count()
    ) == [(0, 100_000)]
