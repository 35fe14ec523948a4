from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from clubtally import GymTables, Journal
from clubtally.session import run_concurrently
from clubtally.sources.batches import split_by_receipt_time
from clubtally.sources.files import Folder
from clubtally.sources.keyed import N_KEYS_PROBED, KeyedTable
from clubtally.sources.tables import (
    SchemaMismatchError,
    TableExistsError,
    read_table,
    write_table,
)
from clubtally.sources.workspace import (
    LoopScratch,
    materialize,
    scratch_scope,
    get_shared_folder,
)
from tests.support import make_failing_df, create_df, tuples


@pytest.mark.parametrize(
    ("columns", "complaint"),
    [
        ({"room_id": [1]}, "rooms.room_name is missing"),
        (
            {"room_id": ["1"], "room_name": ["Hall"]},
            "rooms.room_id is string, expected bigint",
        ),
    ],
)
def test_schema_mismatch_error_identifies_column(spark, tmp_path, columns, complaint):
    pq.write_table(pa.table(columns), tmp_path / "rooms.parquet")
    with pytest.raises(SchemaMismatchError, match=complaint):
        read_table(spark, str(tmp_path), "rooms", verify=True)


def test_columns_are_read_by_name(spark, tmp_path):
    arrow_table = pa.table({"floor": [2], "room_name": ["Hall"], "room_id": [1]})
    pq.write_table(arrow_table, tmp_path / "rooms.parquet")
    assert tuples(read_table(spark, str(tmp_path), "rooms", verify=True)) == [
        (1, "Hall")
    ]


def test_write_modes(spark, tmp_path):
    path = str(tmp_path / "table")

    def write_rows(rows, **options):
        write_table(
            create_df(spark, "value part", rows), path, partition_by=["part"], **options
        )

    write_rows([("a", 1), ("b", 2)])
    original_files = sorted(Path(path, "part=1").iterdir())
    write_rows([("c", 2), ("d", 3)], mode="append")
    write_rows([("e", 2)], mode="replace_partitions")
    with pytest.raises(TableExistsError):
        write_rows([("f", 1)])
    with pytest.raises(ValueError, match="partition columns"):
        write_table(spark.range(1), path, "replace_partitions")
    assert tuples(spark.read.parquet(path)) == [("a", 1), ("d", 3), ("e", 2)]
    assert sorted(Path(path, "part=1").iterdir()) == original_files


def test_journal_entry_is_published_atomically(spark, journal):
    with journal.publish() as entry:
        entry.write("numbers", spark.range(1))
        entry.notes["run"] = "first"
        assert journal.latest() is None
    with pytest.raises(Exception, match="injected fault"), journal.publish() as entry:
        entry.write_all(
            numbers=spark.range(5, 6), other=make_failing_df(spark.range(1))
        )

    reopened = Journal(spark, journal.path)
    assert reopened.latest().notes == {"run": "first"}
    with reopened.publish() as entry:
        entry.write("numbers", spark.range(7, 8))
    assert entry.number == 1
    assert tuples(reopened.read("numbers")) == [(7,)]
    assert tuples(reopened.read_appended("numbers")) == [(0,), (7,)]
    with pytest.raises(LookupError):
        reopened.read("other")


def test_concurrent_write_conflict_rejects_later_commit(journal):
    with pytest.raises(RuntimeError, match="another writer"), journal.publish():
        with journal.publish():
            pass
    assert journal.next_number() == 1


def test_compaction_preserves_upserts_and_deletes(spark, journal):
    table = KeyedTable(journal, "things", ["key"], compact_after=2)
    with journal.publish() as entry:
        entry.write_empty("things", "key bigint, value string")
    expected = {}
    for batch in (
        [(1, "a", False), (2, "b", False), (9, "never there", True)],
        [(1, "c", False), (3, "d", False)],
        [(2, "gone", True)],
        [(3, "gone", True), (4, "e", False)],
        [(2, "back", False)],
    ):
        with journal.publish() as entry:
            table.upsert(
                entry, create_df(spark, "key value gone", batch), deleted_if="gone"
            )
        expected |= {
            key: None if is_deleted else value for key, value, is_deleted in batch
        }
        assert tuples(table.read()) == sorted(
            item for item in expected.items() if item[1]
        )
    assert [
        entry.number for entry in journal.newest_first() if "things" in entry.schemas
    ] == [3, 0]
    assert tuples(table.read(among=create_df(spark, "key", [(2,), (3,)]))) == [
        (2, "back")
    ]


def test_keyed_read_finds_key_after_duplicates_fill_probe_limit(spark, journal):
    table = KeyedTable(journal, "squares", ["id"])
    with journal.publish() as entry:
        table.create(entry, spark.range(5).selectExpr("id", "id * id AS square"))
    keys_df = spark.range(0, N_KEYS_PROBED + 1, 1, 1).selectExpr(
        f"2 + id div {N_KEYS_PROBED} AS id"
    )
    assert tuples(table.read(among=keys_df.distinct(), keyed_like=keys_df)) == [
        (2, 4),
        (3, 9),
    ]


def test_change_log_is_split_into_batches_by_receipt_time(spark, awkward_dir):
    changes_df = GymTables.read(spark, awkward_dir).member_changes.select(
        "received_at", "change_id"
    )
    batches = [tuples(batch_df) for batch_df in split_by_receipt_time(changes_df, 4)]
    assert len(batches) == 4
    assert sum(batches, []) == tuples(changes_df)


def test_each_manifest_is_read_only_once(journal, monkeypatch):
    read_calls, read_text = [], Folder.read_text
    monkeypatch.setattr(
        Folder, "read_text", lambda *args: read_calls.append(args) or read_text(*args)
    )
    for n_entries in range(1, 8):
        with journal.publish():
            pass
        assert [entry.notes for entry in journal.newest_first()] == [{}] * n_entries
        assert len(read_calls) == n_entries


def get_first_input_file(df) -> Path:
    return Path(urlparse(df.inputFiles()[0]).path)


def test_loop_scratch_retains_only_latest_passes(spark):
    scratch, files = LoopScratch(spark, keep=2), []
    for _ in range(4):
        with scratch.next_pass():
            files.append(get_first_input_file(materialize(spark.range(3))))
    assert [file.exists() for file in files] == [False, False, True, True]


def test_scratch_scope_deletes_only_its_own_intermediate_files(spark):
    outer_file = get_first_input_file(materialize(spark.range(3)))
    with scratch_scope(spark):
        scoped_file = get_first_input_file(
            *run_concurrently(spark, materialize, [spark.range(3)])
        )
        assert scoped_file.exists() and scoped_file.is_relative_to(
            urlparse(get_shared_folder(spark)).path
        )
    assert outer_file.exists() and not scoped_file.exists()


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)
