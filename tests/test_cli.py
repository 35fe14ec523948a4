from pathlib import Path

import pytest

from clubtally.catalog import discover_queries
from clubtally.cli import main


def test_help_lists_every_query(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(discover_queries()) <= set(capsys.readouterr().out.split())


def test_report_is_printed_or_published(spark, small_dir, journal, capsys):
    assert main(["gold_activity_prices", small_dir]) == 0
    assert "gold_price" in capsys.readouterr().out
    assert main(["gold_activity_prices", small_dir, journal.path]) == 0
    assert not journal.read("gold_activity_prices").isEmpty()


def test_strict_run_fails_on_invalid_input(spark, small_dir, journal, caplog):
    assert main(["member_bill", small_dir, journal.path, "--strict"]) == 1
    assert "members.member_id: duplicate_key" in caplog.text
    assert not Path(journal.path).exists()
