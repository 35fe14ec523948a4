"""Merge-on-read upserts and deletes that avoid rewriting a published table for every batch.

Rows are sorted by a hash bucket of the first key column and written in small Parquet pages. Key
lookups filter on the bucket, so Parquet's page index can skip all other pages.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, desc, expr, lit, pmod, row_number, xxhash64

from clubtally.operators.rows import union_all
from clubtally.sources.journal import Entry, Journal, read_entries
from clubtally.sources.workspace import materialize

N_BUCKETS = 1 << 16
# Above this many buckets, a filter skips too few pages to be worthwhile.
MAX_BUCKETS_IN_FILTER = 1_000
# Sampling this many rows almost always shows that a large batch exceeds the bucket limit,
# which avoids a full scan.
N_KEYS_PROBED = 10 * MAX_BUCKETS_IN_FILTER
SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "1000"}


@dataclass(frozen=True)
class KeyedTable:
    """A table with one row per key, stored as a full snapshot plus subsequent deltas.

    An upsert writes only its own rows as a delta. After `compact_after` deltas, the next upsert
    compacts the table into a new snapshot, which bounds the versions per key a reader must merge.
    """

    journal: Journal
    name: str
    keys: Sequence[str]
    compact_after: int = 20

    def create(self, entry: Entry, df: DataFrame) -> None:
        """Write a full snapshot."""
        self._write(entry, self.name, df)

    def upsert(
        self, entry: Entry, df: DataFrame, deleted_if: str | None = None
    ) -> None:
        """Upsert `df` by key, deleting keys for which the `deleted_if` column is true."""
        changes = df.withColumn("_entry", lit(entry.number))
        if deleted_if:
            changes = changes.withColumnRenamed(deleted_if, "_deleted")
        else:
            changes = changes.withColumn("_deleted", lit(False))
        if len(self._entries()[1]) < self.compact_after:
            self._write(entry, self._upserts_name, changes)
        else:
            self.create(entry, self._overlaid(self.read(), changes))

    def add(
        self, entry: Entry, increments: DataFrame, existing_df: DataFrame | None = None
    ) -> None:
        """Add the non-key columns of `increments` (one row per key) to the stored values.

        Looking up the existing rows requires materializing and rescanning `increments`. Callers
        can avoid this by passing them as `existing_df`, which may also contain other keys.
        """
        has_increment = lit(True) if existing_df is None else bool_or("_is_amount")
        if existing_df is None:
            increments = materialize(increments)
            existing_df = self.read(among=increments.select(*self.keys))
        sum_exprs = (
            F.sum(column).cast(dtype).alias(column)
            for column, dtype in existing_df.dtypes
            if column not in self.keys
        )
        combined_df = union_all(
            [existing_df, increments.withColumn("_is_amount", lit(True))]
        )
        totals = combined_df.groupBy(*self.keys).agg(
            *sum_exprs, has_increment.alias("_has_amount")
        )
        self.upsert(entry, totals.where("_has_amount").drop("_has_amount"))

    def read(
        self, among: DataFrame | None = None, keyed_like: DataFrame | None = None
    ) -> DataFrame:
        """Read the published rows, optionally filtered to the keys in `among`.

        The columns of `among` must be a prefix of the key columns. If computing `among` requires a
        shuffle, pass as `keyed_like` a stored table that contains all of its values for the first
        key column. Duplicates are allowed.
        """
        snapshot_entry, upsert_entries = self._entries()
        dfs = [snapshot_entry.read(self.name)]
        if snapshot_entry.started_empty(self.name):
            # Without limit(0), Spark cannot tell the file is empty and shuffles data joined to it.
            dfs = [dfs[0].limit(0)]
            if not upsert_entries:
                return dfs[0]
        if upsert_entries:
            dfs.append(read_entries(upsert_entries, self._upserts_name))
        if among is not None:
            bucket_ids = self._buckets_of(among if keyed_like is None else keyed_like)
            if len(bucket_ids) <= MAX_BUCKETS_IN_FILTER:
                bucket_filter = expr(
                    f"_bucket IN ({', '.join(map(str, bucket_ids)) or -1})"
                )
                dfs = [
                    df.where(bucket_filter) if "_bucket" in df.columns else df
                    for df in dfs
                ]
            dfs = [df.join(among, among.columns, "left_semi") for df in dfs]
        return reduce(self._overlaid, (df.drop("_bucket") for df in dfs))

    @property
    def _upserts_name(self) -> str:
        return f"{self.name}_upserts"

    def _entries(self) -> tuple[Entry, list[Entry]]:
        """Return the latest snapshot entry and the upsert entries published after it."""
        upsert_entries = []
        for entry in self.journal.newest_first():
            if self.name in entry.schemas:
                return entry, upsert_entries
            if self._upserts_name in entry.schemas:
                upsert_entries.append(entry)
        raise LookupError(f"{self.journal.path} has no published table {self.name!r}")

    def _bucket(self) -> Column:
        return pmod(xxhash64(self.keys[0]), lit(N_BUCKETS)).cast("int").alias("_bucket")

    def _buckets_of(self, keys_df: DataFrame) -> set[int]:
        """Return the keys' bucket IDs. The set may be partial if it exceeds the filter limit."""
        buckets_df = keys_df.select(self._bucket())
        bucket_rows = buckets_df.take(N_KEYS_PROBED)
        if (
            len(bucket_rows) == N_KEYS_PROBED
            and len(set(bucket_rows)) <= MAX_BUCKETS_IN_FILTER
        ):
            bucket_rows = buckets_df.distinct().take(MAX_BUCKETS_IN_FILTER + 1)
        return {row[0] for row in bucket_rows}

    def _write(self, entry: Entry, name: str, df: DataFrame) -> None:
        sorted_df = df.select("*", self._bucket()).sortWithinPartitions("_bucket")
        entry.write(name, sorted_df, **SMALL_PAGE_OPTIONS)

    def _overlaid(self, base_df: DataFrame, changes: DataFrame) -> DataFrame:
        """Merge `changes` into `base_df`. Only changes are sorted; base rows use an anti join."""
        latest_first = Window.partitionBy(*self.keys).orderBy(desc("_entry"))
        ranked_df = changes.withColumn("_age", row_number().over(latest_first))
        unchanged_df = base_df.join(changes, list(self.keys), "left_anti").select(
            *base_df.columns
        )
        return unchanged_df.union(
            ranked_df.where("_age = 1 AND NOT _deleted").select(*base_df.columns)
        )


class FixedTable(KeyedTable):
    """An immutable keyed table created by the journal's first entry."""

    def _entries(self) -> tuple[Entry, list[Entry]]:
        return self.journal.first(), []
