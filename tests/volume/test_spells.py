import pytest

from clubtally.operators import ordered
from clubtally.operators.skew import KeyProfile
from clubtally.plans.changes import history
from tests import golden
from tests.support import rows_per_task, settings, tuples, parse_utc


def test_spells_plan_has_one_shuffle_one_sort_and_no_aggregate(busy_gym, capsys):
    history.enrollment_spells(busy_gym).explain()
    plan = capsys.readouterr().out
    assert (plan.count("Exchange "), plan.count("Sort ["), plan.count("Aggregate")) == (
        1,
        1,
        0,
    )


@pytest.mark.parametrize("n_copies", [2, 1_000])
def test_duplicate_rows_do_not_create_extra_spells(gym, n_copies):
    first_signup_at, second_signup_at, left_at, rejoined_at = (
        f"2026-01-0{day}" for day in range(1, 5)
    )
    signups = [
        (1, 1, time, golden.SIGNUP_TIME)
        for time in (None, second_signup_at, first_signup_at)
    ]
    changes = [
        (1, 1, 1, "leave", left_at, left_at),
        (2, 1, 1, "join", rejoined_at, rejoined_at),
    ]
    tables = gym(enrollments=signups * n_copies, enrollment_changes=changes * n_copies)
    assert tuples(history.enrollment_spells(tables)) == [
        (1, 1, 1, parse_utc(first_signup_at), parse_utc(left_at)),
        (1, 1, 2, parse_utc(rejoined_at), None),
    ]


def test_task_size_stays_bounded_as_enrollments_grow(spark, gym):
    signups_df = spark.range(2_500_000).selectExpr(
        "id DIV 5 AS member_id",
        "id % 5 AS activity_id",
        "timestamp_seconds(id) AS enrolled_at",
    )
    leaves = [(1, 7, 3, "leave", "2026-01-03", "2026-01-03")]
    tables = gym(enrollment_changes=leaves).replace(enrollments=signups_df)
    with settings(spark, {"spark.sql.shuffle.partitions": "1"}), rows_per_task(
        spark
    ) as task_sizes:
        spells_df = history.enrollment_spells(tables)
        totals = tuples(
            spells_df.selectExpr("count(*)", "max(spell_no)", "count(ended_at)")
        )
    assert totals == [(2_500_000, 1, 1)]
    assert max(task_sizes) <= 1_000_000


def test_type_history_partition_count_scales_with_member_count(spark, gym, capsys):
    members_df = spark.range(4_500_000).selectExpr(
        "id AS member_id", "'M' AS member_name", "id % 3 AS type_id"
    )
    history.member_type_history(gym().replace(members=members_df)).explain()
    assert ", 5), REPARTITION_BY_NUM" in capsys.readouterr().out


def test_key_profile_scales_sort_partitions_to_table_size(spark):
    df = spark.range(4_500_000).selectExpr(
        "id DIV 2 AS key", "id AS time", "id % 3 AS state"
    )
    runs_df = ordered.collapse_state_runs(
        df, ["key"], ["time"], "state", "time", KeyProfile.of(df.select("key"))
    )
    assert runs_df.rdd.getNumPartitions() == 5
