from collections import Counter
from pathlib import Path

import pytest

from clubtally import GymTables
from clubtally.plans.loading import audit, dumps, load, signups
from clubtally.sources.schemas import SNAPSHOT_TABLES
from tests import golden
from tests.support import tuples, parse_utc


def test_clean_tables_pass_audit(gym, journal):
    report = audit.run_audit(gym(**golden.ROWS), journal)
    assert report.passed and journal.latest().notes == {"passed": True}


def test_audit_reports_each_injected_violation(gym, journal):
    dirty_rows = golden.with_extra_rows(
        members=[(2, "dup", 0), (-1, "bad", 9)],
        enrollments=[(-2, 10, golden.SIGNUP_TIME, golden.SIGNUP_TIME)],
        activities=[(-1, "bad", "5.00", "1.50")],
        timetable=[(-1, 10, None, 2, 540, 600)],
    )
    assert not audit.run_audit(gym(**dirty_rows), journal).passed
    assert tuples(journal.read("findings")) == [
        ("activities", "gold_discount", "out_of_range", 1),
        ("enrollments", "member_id", "orphan", 1),
        ("members", "member_id", "duplicate_key", 2),
        ("members", "type_id", "orphan", 1),
        ("timetable", "room_id", "null_value", 1),
    ]


def test_validated_load_quarantines_all_invalid_rows_without_data_loss(
    spark, awkward_dir, journal
):
    raw_tables = GymTables.read(spark, awkward_dir)
    entry = load.load_validated(raw_tables, journal)
    accepted_tables = GymTables.read(spark, entry.path, verify=True)
    for name in SNAPSHOT_TABLES:
        quarantined_df = entry.read(f"{name}_quarantine").drop("outcome")
        assert tuples(accepted_tables[name].union(quarantined_df)) == tuples(
            raw_tables[name]
        )
    outcomes = tuples(
        load.count_load_outcomes(load.load_validated(accepted_tables, journal))
    )
    assert [row[:2] for row in outcomes] == [
        (name, "accepted") for name in sorted(SNAPSHOT_TABLES)
    ]


def test_parse_lines_unquotes_and_casts_fields(gym):
    # Synthetic CSV lines.
    lines = [
        '" 007 ", 2 ,2024-02-29 23:59:59," a, ""b"" \\"',
        "7,2,2026-02-29 10:00:00,late",
    ]
    tables = gym(signup_lines=[(n, "desk.csv", line) for n, line in enumerate(lines)])
    assert [row[3:] for row in tuples(signups.parse_lines(tables.signup_lines))] == [
        ("accepted", 7, 2, parse_utc("2024-02-29 23:59:59"), ' a, "b" \\'),
        ("bad_value", None, None, None, None),
    ]


def test_reimport_appends_only_new_lines(spark, awkward_dir, journal):
    lines_df = GymTables.read(spark, awkward_dir).signup_lines
    first_file_df = lines_df.where("file_name = 'desk-0.csv'")
    assert signups.import_lines(first_file_df, journal) == first_file_df.count()
    assert (
        signups.import_lines(lines_df, journal)
        == lines_df.count() - first_file_df.count()
    )
    assert signups.import_lines(lines_df, journal) == 0
    assert journal.next_number() == 2

    status_counts = Counter(
        row[1] for row in tuples(signups.import_report(journal).drop("enrolled_at"))
    )
    assert status_counts == {
        "blank": 2,
        "header": 1,
        "accepted": 8,
        "bad_value": 13,
        "bad_shape": 8,
    }
    quarantined_rows = tuples(
        journal.read_appended("quarantine").select(*lines_df.columns)
    )
    assert len(quarantined_rows) == 21 and set(quarantined_rows) <= set(
        tuples(lines_df)
    )


def test_dump_escapes_and_round_trips_special_characters(gym, journal):
    names = [None, "", r"\N", "\\\\t\\", "a\tb\r\n\0", " é "]
    entry = dumps.dump_and_restore(gym(rooms=list(enumerate(names))), journal)
    (part_file,) = Path(entry.path, "rooms.tsv").glob("part-*")
    escaped_names = [r"\N", "", r"\\N", r"\\\\t\\", r"a\tb\r\n\0", " é "]
    assert part_file.read_bytes().decode() == "".join(
        f"{n}\t{name}\n" for n, name in enumerate(escaped_names)
    )
    assert tuples(entry.read("rooms")) == list(enumerate(names))


# Deliberately malformed lines.
@pytest.mark.parametrize("line", ["1", "1\tHall\t2", "one\tHall", "1\tHall\\x"])
def test_restore_fails_on_malformed_line(tmp_path, journal, line):
    (tmp_path / "rooms.tsv").write_text(f"2\tPool\n{line}\n")
    with pytest.raises(
        dumps.CorruptDumpError, match="rooms has a line"
    ), journal.publish() as entry:
        dumps.restore_table(str(tmp_path), "rooms", entry)
    assert journal.latest() is None
