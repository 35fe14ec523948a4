from datetime import date
from decimal import Decimal

import pytest

from clubtally import GymTables
from clubtally.plans.changes import (
    erasure,
    merges,
    movement,
    prorating,
    queries,
    rebilling,
    turnover,
)
from tests import golden
from tests.support import (
    assert_matches_reference,
    make_failing_df,
    tuples,
    parse_utc,
    write_tables,
)

JANUARY = "2026-01-15"
FEBRUARY = "2026-02-01"
MARCH = "2026-03-15"

ROWS_WITH_CHANGES = golden.with_extra_rows(
    member_changes=[
        (1, 3, "delete", None, None, JANUARY, JANUARY),
        (2, 9, "insert", "M9", 1, FEBRUARY, FEBRUARY),
        (3, 4, "update", "Renamed", 1, FEBRUARY, FEBRUARY),
    ],
    price_changes=[(1, 14, "13.00", None, MARCH, MARCH)],
)


@pytest.fixture
def tables(spark, awkward_dir):
    return GymTables.read(spark, awkward_dir)


def make_out_of_order_batches(changes_df):
    """Return three batches: later changes, earlier changes, then a replay of the later ones."""
    later_df = changes_df.where("changed_at >= timestamp '2026-02-01 00:00:00Z'")
    return [later_df, changes_df.exceptAll(later_df), later_df]


def test_member_merge_is_order_independent_and_idempotent(tables, awkward_dir, journal):
    merged_df = merges.merge_members(
        tables.members, make_out_of_order_batches(tables.member_changes), journal
    )
    assert_matches_reference("merge_member_changes", merged_df, awkward_dir)


def test_enrollment_merge_is_order_independent_and_recovers_from_failure(
    tables, awkward_dir, journal
):
    first_batch, *remaining_batches = make_out_of_order_batches(
        tables.enrollment_changes
    )
    rows_before_failure = tuples(
        merges.merge_enrollments(tables.enrollments, [first_batch], journal)
    )
    with pytest.raises(Exception, match="injected fault"):
        merges.merge_enrollments(
            tables.enrollments, [make_failing_df(remaining_batches[0])], journal
        )
    assert (
        tuples(merges.merge_enrollments(tables.enrollments, [], journal))
        == rows_before_failure
    )
    merged_df = merges.merge_enrollments(tables.enrollments, remaining_batches, journal)
    assert_matches_reference("merge_enrollment_changes", merged_df, awkward_dir)


def test_quarantines_unknown_change_kinds_and_unresolved_conflicts(gym, journal):
    tables = gym(
        members=[(1, "A", 0), (1, "B", 0), (2, "C", 0), (2, "C", 1)],
        member_changes=[
            (1, 1, "update", "A", 0, JANUARY, JANUARY),
            (2, 2, "note", None, None, JANUARY, JANUARY),
        ],
    )
    merged_df = merges.merge_members(
        tables.members, [tables.member_changes] * 2, journal
    )
    assert tuples(merged_df) == [(1, "A", 0, 1)]
    assert tuples(journal.read("conflicts")) == [(2, "C", 0), (2, "C", 1)]
    assert tuples(merges.unknown_kinds(journal).read().select("change_id", "kind")) == [
        (2, "note")
    ]


def test_price_merge_fully_rejects_invalid_changes_and_is_idempotent(
    spark, gym, journal
):
    changes = [
        (10, "11.00", None),
        (10, "12.00", "1.5"),
        (11, "-1.00", "0.5"),
        (99, "1.00", None),
    ]
    change_log = [
        (change_id, *change, JANUARY, JANUARY)
        for change_id, change in enumerate(changes)
    ]
    tables = gym(**golden.with_extra_rows(price_changes=change_log * 2))
    first_entry = merges.merge_prices(tables, journal)
    assert tuples(first_entry.read("activities"))[:2] == [
        (10, "Yoga", *golden.parse_amounts("11.00 0.10 1")),
        (11, "Spinning", *golden.parse_amounts("20.10 0.25 0")),
    ]
    assert [row[-1] for row in tuples(first_entry.read("rejected_changes"))] == [
        "discount_out_of_range",
        "negative_fee",
        "unknown_activity",
    ]
    updated_tables = tables.replace(
        activities=GymTables.read(spark, first_entry.path).activities
    )
    second_entry = merges.merge_prices(updated_tables, journal)
    assert tuples(second_entry.read("activities")) == tuples(
        first_entry.read("activities")
    )


def test_erasure_removes_exactly_the_deleted_members_rows(tables, journal):
    entry = erasure.erase_deleted_members(tables, journal)
    deleted_ids = {row[0] for row in tuples(entry.read("receipt"))}
    for table_name in erasure.RECEIPT_COLUMNS:
        id_index = tables[table_name].columns.index("member_id")
        expected = [
            row
            for row in tuples(tables[table_name])
            if row[id_index] not in deleted_ids
        ]
        assert tuples(entry.read(table_name)) == expected


def test_bill_refresh_applies_changes_idempotently(gym, journal):
    tables = gym(**ROWS_WITH_CHANGES)
    for _ in range(2):
        assert tuples(rebilling.refresh_bills(tables, journal)) == [
            (3, Decimal("45.00"), None, Decimal("-45.00")),
            (5, *golden.parse_amounts("57.00 58.00 1.00")),
            (9, None, *golden.parse_amounts("22.50 22.50")),
        ]
    assert journal.next_number() == 2
    stored_bills = tuples(rebilling.get_bills_table(journal).read())
    assert stored_bills == tuples(rebilling.compute_current_bills(tables))
    assert [bill[1] for bill in stored_bills] == ["M1", "M2", "Renamed", "M1", "M9"]


def test_backfill_resumes_and_reprocesses_selected_months(gym, journal, monkeypatch):
    january, february, march = (date(2026, month, 1) for month in (1, 2, 3))
    original_month_end_bills = rebilling.month_end_bills

    def fail_in_march(tables, months):
        bills_df = original_month_end_bills(tables, months)
        return make_failing_df(bills_df) if march in months else bills_df

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="injected fault"
    ):
        patch.setattr(rebilling, "month_end_bills", fail_in_march)
        rebilling.backfill_months(gym(**ROWS_WITH_CHANGES), journal, months_per_pass=2)
    assert rebilling.backfill_months(gym(**ROWS_WITH_CHANGES), journal) == [march]

    corrected_tables = gym(**ROWS_WITH_CHANGES | {"enrollments": []})
    assert rebilling.backfill_months(corrected_tables, journal, redo=[february]) == [
        february
    ]
    assert tuples(rebilling.monthly_totals(journal)) == [
        (january, 4, Decimal("203.66")),
        (february, 5, Decimal("165.00")),
        (march, 5, Decimal("227.16")),
    ]


def test_adjustments_are_netted_per_member_across_runs(gym, journal):
    def refresh_with_fees(*fees: str) -> list[tuple]:
        change_log = [
            (change_id, 14, fee, None, MARCH, MARCH)
            for change_id, fee in enumerate(fees)
        ]
        return tuples(
            rebilling.refresh_bills(
                gym(**golden.with_extra_rows(price_changes=change_log)), journal
            )
        )

    assert refresh_with_fees("13.00") == [
        (5, *golden.parse_amounts("57.00 58.00 1.00"))
    ]
    assert refresh_with_fees("13.00", "20.00") == [
        (5, *golden.parse_amounts("57.00 65.00 8.00"))
    ]
    assert refresh_with_fees("13.00", "20.00", "12.00") == []


def test_prorated_bills_match_manual_calculation(gym):
    """Member 2's monthly rate is 55.05 for 9 days, 54.04 (gold) for 10, 54.90 for 5 and 45.00 for 4."""
    tables = gym(
        **golden.with_extra_rows(
            member_changes=[
                (1, 2, "update", "M2", 2, "2026-02-10 23:59:59", MARCH),
                (2, 4, "delete", None, None, "2026-02-08", MARCH),
            ],
            price_changes=[(1, 10, "11.00", None, "2026-02-20", MARCH)],
            enrollment_changes=[(1, 2, 10, "leave", "2026-02-25", MARCH)],
        )
    )
    bills = tuples(
        prorating.prorated_bills(tables, [date(2026, 2, 1)]).drop("month_start")
    )
    assert bills == [
        (1, 28, Decimal("69.39")),
        (2, 28, Decimal("53.23")),
        (3, 28, Decimal("45.00")),
        (4, 7, Decimal("5.63")),
        (5, 28, Decimal("57.00")),
    ]


def test_prorated_bills_equal_month_end_bills_without_changes(tables):
    prorated, month_end = (
        tuples(
            compute_bills(tables, [date(2026, 6, 1)]).select("member_id", "total_due")
        )
        for compute_bills in (prorating.prorated_bills, rebilling.month_end_bills)
    )
    assert prorated == month_end != []


def test_proration_rerun_overwrites_only_selected_month(spark, tmp_path, journal):
    queries.prorated_bills(
        spark, write_tables(tmp_path / "old", ROWS_WITH_CHANGES), journal.path
    )
    corrected_dir = write_tables(
        tmp_path / "new", ROWS_WITH_CHANGES | {"enrollments": []}
    )
    bills_df = queries.prorated_bills(
        spark, corrected_dir, journal.path, redo=[date(2026, 2, 1)]
    )
    totals = tuple(row[-1] for row in tuples(bills_df.where("member_id = 2")))
    assert totals == golden.parse_amounts("55.05 30.00 55.05")


def test_revenue_bridge_matches_manual_calculation(gym):
    changes = {
        "member_changes": [
            *ROWS_WITH_CHANGES["member_changes"],
            (4, 2, "update", "M2", 2, MARCH, MARCH),
        ],
        "enrollment_changes": [
            (1, 1, 11, "leave", MARCH, MARCH),
            (2, 4, 15, "join", MARCH, MARCH),
        ],
    }
    steps = tuples(movement.revenue_bridge(gym(**ROWS_WITH_CHANGES | changes)))
    amounts = tuple(row[-1] for row in steps)
    assert amounts == golden.parse_amounts(
        "248.66 -45.00 -15.07 -1.01 1.00 18.00 22.50 229.08"
    )
    assert sum(amounts[:-1]) == amounts[-1]


def test_monthly_cohort_retention_matches_manual_calculation(gym):
    events = [
        (3, 10, "join", JANUARY),
        (4, 10, "join", JANUARY),
        (1, 10, "join", JANUARY),
    ]
    events += [
        (3, 10, "leave", FEBRUARY),
        (3, 10, "join", MARCH),
        (2, 10, "leave", MARCH),
    ]
    change_log = [(change_id, *event, MARCH) for change_id, event in enumerate(events)]
    assert tuples(
        movement.enrollment_retention(
            gym(**golden.with_extra_rows(enrollment_changes=change_log))
        )
    ) == [
        (date(2026, 1, 1), 0, 2, 2, 1.0),
        (date(2026, 1, 1), 1, 2, 1, 0.5),
        (date(2026, 1, 1), 2, 2, 1, 0.5),
        (date(2026, 3, 1), 0, 1, 1, 1.0),
    ]


def test_fee_change_windows_include_start_and_exclude_end(gym):
    events = [
        (3, "join", "2026-01-18"),
        (1, "join", "2026-01-20"),
        (1, "leave", FEBRUARY),
    ]
    events += [(4, "leave", FEBRUARY), (2, "leave", "2026-02-15")]
    enrollment_changes = [
        (change_id, member_id, 10, kind, ts, MARCH)
        for change_id, (member_id, kind, ts) in enumerate(events)
    ]
    fees = [("10.05", JANUARY), ("50.00", FEBRUARY), ("12.00", FEBRUARY)]
    price_changes = [
        (change_id, 10, fee, None, ts, MARCH)
        for change_id, (fee, ts) in enumerate(fees)
    ]
    tables = gym(
        **golden.with_extra_rows(
            enrollment_changes=enrollment_changes, price_changes=price_changes
        )
    )
    assert tuples(turnover.fee_change_response(tables)) == [
        (
            2,
            10,
            parse_utc(FEBRUARY),
            *golden.parse_amounts("10.05 12.00"),
            3,
            1,
            0,
            0,
            1,
        )
    ]
