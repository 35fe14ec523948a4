"""Tests for the table scans, predicate pushdown and shuffle counts of the core queries."""

import re

import pytest

from clubtally import GymTables
from clubtally.catalog import discover_queries
from clubtally.plans.billing import pricing, run
from clubtally.plans.timetable import occupancy
from clubtally.sources.keyed import KeyedTable
from tests import golden
from tests.support import track_rows_read, settings, tuples, write_tables

N_COPIES = 5_000


@pytest.fixture
def plan_of(spark, medium_dir, capsys):
    def explain(transformation) -> str:
        transformation(GymTables.read(spark, medium_dir)).explain("formatted")
        return capsys.readouterr().out

    return explain


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


def test_bills_shuffle_members_and_enrollments_once_each(plan_of):
    plan = plan_of(pricing.member_bill)
    assert count_shuffles(plan) == 2
    assert "ReadSchema: struct<member_id:bigint,activity_id:bigint>" in plan


def test_charges_reuse_member_partitioning_when_only_member_types_are_broadcast(
    spark, plan_of
):
    """Members and activities are shuffled once each; enrollments by activity and by member."""
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "2k"}):
        plan = plan_of(pricing.activity_charges)
    assert count_shuffles(plan) == 4
    assert "_left_salt" in plan


def test_price_filters_are_pushed_down(plan_of):
    assert "GreaterThanOrEqual(extra_fee,0.00)" in plan_of(pricing.activity_catalog)


def test_time_filters_are_pushed_down(plan_of):
    assert "LessThanOrEqual(end_minute,1440)" in plan_of(occupancy.room_utilization)


@pytest.fixture(scope="module")
def repetitive_dir(tmp_path_factory) -> str:
    """Write a dataset whose two largest tables deduplicate to a few rows, so only their scans count."""
    enrollments = golden.ROWS["enrollments"]
    join_events = [(n, *row[:2], "join", *row[2:]) for n, row in enumerate(enrollments)]
    duplicated_rows = {
        "enrollments": enrollments * N_COPIES,
        "enrollment_changes": join_events * N_COPIES,
    }
    return write_tables(
        tmp_path_factory.mktemp("repetitive"), golden.ROWS | duplicated_rows
    )


def count_scans(read_counts: list[int]) -> int:
    return round(sum(read_counts) / (len(golden.ROWS["enrollments"]) * N_COPIES))


@pytest.mark.parametrize(
    "name",
    [
        "member_bill",
        "activity_charges",
        "member_activities",
        "publish_class_rosters",
        "charges_at_join_time",
    ],
)
def test_largest_table_is_scanned_at_most_twice(
    spark, repetitive_dir, no_broadcast, name
):
    with track_rows_read(spark) as read_counts:
        discover_queries()[name](spark, repetitive_dir).collect()
    assert 1 <= count_scans(read_counts) <= 2


def test_billing_run_scan_count_is_independent_of_batch_count(
    spark, repetitive_dir, journal
):
    """One scan stages the enrollments, then each batch profiles and reads only its own partition."""
    with track_rows_read(spark) as read_counts:
        run.bill_in_batches(GymTables.read(spark, repetitive_dir), journal, n_batches=6)
    assert count_scans(read_counts) == 3


def test_point_lookup_skips_most_rows_of_keyed_table(spark, journal):
    table = KeyedTable(journal, "squares", ["id"])
    with journal.publish() as entry:
        table.create(
            entry, spark.range(0, 300_000, 1, 4).selectExpr("id", "id * id AS square")
        )
    with track_rows_read(spark) as read_counts:
        assert tuples(table.read(among=spark.range(12, 13))) == [(12, 144)]
    assert sum(read_counts) < 0.05 * 300_000
