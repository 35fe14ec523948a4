import pytest

from clubtally.operators.skew import KeyProfile
from clubtally.plans.planning.claims import ActivityRelations, add_clashing_member_count
from tests.support import create_df, track_rows_shuffled, tuples, create_typed_df

SLOTS_SCHEMA = """slot_id bigint, activity_id bigint, n_members bigint,
    iso_weekday int, start_minute int, end_minute int"""


def get_conflicting_member_ids(
    spark, slots: list[tuple], enrollments_df, profile: KeyProfile
) -> list[int]:
    relations = ActivityRelations(None, enrollments_df, None, profile, profile)
    result_df = add_clashing_member_count(
        create_typed_df(spark, SLOTS_SCHEMA, slots), relations
    )
    return [row[-1] for row in tuples(result_df)]


def test_enrollment_is_shuffled_as_one_row_for_all_time_slots(spark, no_broadcast):
    enrollments_df = spark.range(3_000).selectExpr(
        "id % 2000 AS member_id", "id div 2000 AS activity_id"
    )
    slots = [(day, 0, 2_000, day, 600, 780) for day in range(1, 8)]
    slots += [
        (8, 1, 1_000, 1, 779, 900),
        (9, 1, 1_000, 2, 780, 1440),
        (10, None, None, 1, 0, 700),
    ]
    with track_rows_shuffled(spark) as shuffle_counts:
        assert get_conflicting_member_ids(
            spark, slots, enrollments_df, KeyProfile.of(enrollments_df)
        ) == [0] * 7 + [1_000, 0, 0]
    assert max(shuffle_counts) <= 3_000


@pytest.mark.parametrize("heavy_member", [1, 2, 99])
def test_hot_member_key_does_not_change_conflict_counts(spark, heavy_member):
    enrollments_df = create_df(
        spark, "member_id activity_id", [(1, 1), (2, 1), (3, 1), (1, 2), (2, 2), (1, 3)]
    )
    slots = [(1, 1, 3, 1, 600, 660), (2, 2, 2, 1, 600, 660), (3, 3, 1, 1, 659, 720)]
    sample_df = create_df(spark, "member_id activity_id", [(heavy_member, 1)] * 10)
    assert get_conflicting_member_ids(
        spark,
        slots,
        enrollments_df,
        KeyProfile(enrollments_df.columns, lambda: sample_df),
    ) == [0, 2, 1]
