import json
from decimal import Decimal
from pathlib import Path

import pytest

from clubtally import GymTables
from clubtally.plans.billing import pricing, run, statements
from clubtally.plans.loading.audit import IntegrityError
from tests import golden
from tests.golden import SIGNUP_TIME
from tests.support import make_failing_df, tuples

FAULTY_ROWS = golden.with_extra_rows(
    members=[(6, "M6", 0), (6, "M6 ", 0), (7, "M7", 9)],
    activities=[(16, "Mispriced", "5.00", "1.50")],
    enrollments=[
        (*pair, None, SIGNUP_TIME)
        for pair in [
            (None, 10),
            (None, 10),
            (8, 10),
            (6, 10),
            (7, 99),
            (1, 99),
            (1, 16),
        ]
    ],
)


def test_bills_match_golden_values(gym):
    assert tuples(pricing.member_bill(gym(**golden.ROWS))) == golden.EXPECTED_BILLS


def test_duplicate_rows_do_not_affect_bills(gym):
    duplicates = [(*row[:2], None, "2025-09-09") for row in golden.ROWS["enrollments"]]
    tables = gym(
        **golden.with_extra_rows(
            members=golden.ROWS["members"], enrollments=duplicates * 500
        )
    )
    assert tuples(pricing.member_bill(tables)) == golden.EXPECTED_BILLS


def test_members_without_enrollments_owe_base_fee(gym):
    bills = tuples(pricing.member_bill(gym(**golden.ROWS | {"enrollments": []})))
    assert [bill[-1] for bill in bills] == [bill[3] for bill in golden.EXPECTED_BILLS]


def test_run_quarantines_invalid_rows_with_reason(gym, journal):
    entry = run.run_billing(gym(**FAULTY_ROWS), journal)
    assert tuples(entry.read("bills")) == golden.EXPECTED_BILLS
    assert sum(row[-1] for row in tuples(entry.read("charges"))) == Decimal("61.16")
    assert tuples(entry.read("unbilled_members")) == [
        (6, "conflicting_member"),
        (7, "unknown_type"),
    ]
    assert tuples(entry.read("uncharged_enrollments")) == [
        (None, 10, 2, "null_id"),
        (1, 16, 1, "bad_price"),
        (1, 99, 1, "unknown_activity"),
        (6, 10, 1, "conflicting_member"),
        (7, 99, 1, "unknown_type"),
        (8, 10, 1, "unknown_member"),
    ]


def test_strict_run_publishes_only_when_input_is_valid(gym, journal):
    with pytest.raises(IntegrityError, match=r"members.member_id: duplicate_key \(2\)"):
        run.run_billing(gym(**FAULTY_ROWS), journal, strict=True)
    assert not Path(journal.path).exists()
    entry = run.run_billing(gym(**golden.ROWS), journal, strict=True)
    assert tuples(entry.read("bills")) == golden.EXPECTED_BILLS


def test_failed_run_preserves_previous_output(gym, journal, monkeypatch):
    first_entry = run.run_billing(gym(**golden.ROWS), journal)
    original_total_up = pricing.total_up
    monkeypatch.setattr(
        pricing, "total_up", lambda *args: make_failing_df(original_total_up(*args))
    )
    with pytest.raises(Exception, match="injected fault"):
        run.run_billing(gym(**FAULTY_ROWS), journal)
    assert journal.latest().path == first_entry.path
    assert journal.read("uncharged_enrollments").isEmpty()


def test_restart_writes_only_missing_batches(spark, awkward_dir, journal):
    tables = GymTables.read(spark, awkward_dir)
    expected = tuples(pricing.member_bill(tables))

    def read_published_bills():
        return tuples(journal.read_appended("bills").drop("type_id"))

    with pytest.raises(run.RunStopped):
        run.bill_in_batches(
            tables, journal, 3, should_stop=lambda batch_no: batch_no == 1
        )
    assert len(list(Path(journal.path).glob("*/bills.parquet"))) == 2
    assert (
        len(read_published_bills())
        == journal.latest().read("bills").count()
        < len(expected)
    )

    with pytest.raises(ValueError, match="4 batches"):
        run.bill_in_batches(tables, journal, 4)
    assert run.bill_in_batches(tables, journal, 3) == [1, 2]
    files = sorted(Path(journal.path).rglob("*"))
    assert run.bill_in_batches(tables, journal, 3) == []
    assert sorted(Path(journal.path).rglob("*")) == files
    assert read_published_bills() == expected


def test_exports_statements_as_json_lines(gym, journal):
    entry = statements.export_statements(gym(**golden.ROWS), journal)
    part_files = Path(entry.path, statements.STATEMENTS_FOLDER).glob("part-*")
    lines = [
        line for part_file in part_files for line in part_file.read_text().splitlines()
    ]
    parsed = (json.loads(line, parse_float=str) for line in lines)
    documents = {document["statement_no"]: document for document in parsed}
    assert sorted(documents) == [1, 2, 3, 4, 5]
    assert documents[3]["charge_lines"] == []
    assert documents[1]["total_due"] == "69.11"
    assert [line["amount_due"] for line in documents[1]["charge_lines"]] == [
        "9.04",
        "15.07",
    ]
