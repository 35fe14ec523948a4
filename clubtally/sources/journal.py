"""Atomic publishing of Parquet tables.

An output folder is a journal of numbered entries. Each entry is a subfolder of tables and is
committed by writing its manifest, which is always the last step:

    000000000-3fa9c2d1/bills.parquet/
    000000000-3fa9c2d1/charges.parquet/
    000000000-3fa9c2d1/_published.json
    000000001-77b0e4aa/bills.parquet/        <- incomplete write, not visible to readers

Tables are never renamed, overwritten or deleted, so this is also safe on object stores.
Concurrent writers to the same journal are not supported.
"""

import json
import logging
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import cached_property
from typing import Self
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from clubtally.session import run_concurrently
from clubtally.sources.files import Folder
from clubtally.sources.tables import table_path
from clubtally.sources.workspace import resolve_output_folder, scratch_scope

MANIFEST = "_published.json"

log = logging.getLogger(__name__)


class Entry:
    """A set of tables published in one atomic commit."""

    def __init__(self, journal_folder: Folder, name: str):
        self.spark = journal_folder.spark
        self.number = int(name.partition("-")[0])
        self.path = f"{journal_folder.path}/{name}"
        self._journal_folder = journal_folder
        self._manifest_name = f"{name}/{MANIFEST}"

    @classmethod
    def draft(cls, journal_folder: Folder, number: int) -> Self:
        """Create an empty entry whose unique path isolates it from earlier attempts at `number`."""
        entry = cls(journal_folder, f"{number:09d}-{uuid4().hex[:8]}")
        entry._manifest = {"schemas": {}, "notes": {}}
        return entry

    def is_published(self) -> bool:
        return self._journal_folder.has(self._manifest_name)

    @property
    def schemas(self) -> dict[str, dict]:
        """The entry's schemas by table name, in Spark's JSON format."""
        return self._manifest["schemas"]

    @property
    def notes(self) -> dict:
        """JSON-serializable run metadata recorded by the job, such as a model's accuracy."""
        return self._manifest["notes"]

    def started_empty(self, table: str) -> bool:
        """Return whether the manifest marks the table as created by `write_empty`."""
        return table in self._manifest.get("empty", ())

    def read(self, table: str) -> DataFrame:
        return read_entries([self], table)

    def write(
        self,
        table: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        **options: str,
    ) -> None:
        writer = df.write.options(**options).partitionBy(*partition_by)
        writer.parquet(table_path(self.path, table))
        self.schemas[table] = df.schema.jsonValue()

    def write_empty(self, table: str, schema: str) -> None:
        """Create an empty table for later entries to append to."""
        self.write(table, self.spark.range(0).to(StructType.fromDDL(schema)))
        self._manifest.setdefault("empty", []).append(table)

    def write_all(self, **tables: DataFrame) -> None:
        """Write multiple tables concurrently."""
        run_concurrently(
            self.spark, lambda table: self.write(table, tables[table]), tables
        )

    def seal(self) -> None:
        """Commit the entry by writing its manifest, making it visible to readers."""
        self._journal_folder.write_text(self._manifest_name, json.dumps(self._manifest))

    @cached_property
    def _manifest(self) -> dict:
        return json.loads(self._journal_folder.read_text(self._manifest_name))


class Journal:
    """The commit log of an output folder, which defaults to a new one under the shared folder."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.path = resolve_output_folder(spark, folder)
        self._folder = Folder(spark, self.path)
        # Published entries are immutable, so cache them to check and read each manifest only once.
        self._known: dict[str, Entry] = {}

    def newest_first(self) -> Iterator[Entry]:
        """Iterate over published entries in descending order of entry number."""
        return self._published(reversed(self._folder.names()))

    def first(self) -> Entry | None:
        return next(self._published(self._folder.names()), None)

    def latest(self) -> Entry | None:
        return next(self.newest_first(), None)

    def next_number(self) -> int:
        """Return the next entry number, which equals the count of published entries."""
        latest = self.latest()
        return latest.number + 1 if latest else 0

    @contextmanager
    def publish(self) -> Iterator[Entry]:
        """Yield the next entry and publish it if the block exits without an error.

        Data materialized inside the block is deleted on exit.
        """
        entry = Entry.draft(self._folder, self.next_number())
        with scratch_scope(self.spark):
            yield entry
        if self.next_number() != entry.number:
            raise RuntimeError(
                f"another writer has published to {self.path} in the meantime"
            )
        entry.seal()
        log.info("Published %s %s", entry.path, entry.notes or "")

    def read(self, table: str) -> DataFrame:
        """Read the latest version of a table that is published as full snapshots."""
        for entry in self.newest_first():
            if table in entry.schemas:
                return entry.read(table)
        raise LookupError(f"{self.path} has no published table {table!r}")

    def read_appended(self, table: str) -> DataFrame:
        """Read an append-only table across all published entries."""
        entries = [entry for entry in self.newest_first() if table in entry.schemas]
        if not entries:
            raise LookupError(f"{self.path} has no published table {table!r}")
        return read_entries(entries, table)

    def _published(self, names: Iterable[str]) -> Iterator[Entry]:
        for name in names:
            if name in self._known:
                yield self._known[name]
            elif name.partition("-")[0].isdigit():
                entry = Entry(self._folder, name)
                if entry.is_published():
                    yield self._known.setdefault(name, entry)


def read_entries(entries: Sequence[Entry], table: str) -> DataFrame:
    """Read a table from the given entries in a single scan."""
    paths = [table_path(entry.path, table) for entry in entries]
    schema = StructType.fromJson(entries[0].schemas[table])
    return entries[0].spark.read.schema(schema).parquet(*paths).select(*schema.names)
