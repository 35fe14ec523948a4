"""Shared infrastructure for streaming jobs: feeds, checkpoints and exactly-once commits.

Rows can arrive weeks late and duplicates months apart, and none may be lost or double-counted.
Jobs therefore use no watermark and store their state in RocksDB, where it can exceed memory.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import zip_longest
from typing import ClassVar

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, unix_micros
from pyspark.sql.streaming import StreamingQuery

from clubtally.session import get_shuffle_partitions, together
from clubtally.sources.batches import DEFAULT_BATCHES, split_by_receipt_time
from clubtally.sources.files import Folder
from clubtally.sources.journal import Entry, Journal
from clubtally.sources.schemas import get_schema_ddl
from clubtally.sources.tables import GymTables, table_path, write_table
from clubtally.sources.workspace import materialize, scratch_scope

# Maximum micro-batch input per shuffle partition, which limits batch size during a backlog.
BYTES_PER_TASK = 64 * 2**20

# State store defaults, applied only to keys the session has not set.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first arrives.

    `dropDuplicates` would send all duplicates of a row to one task. An aggregation combines them
    before the shuffle; a row is new if its earliest and latest batch timestamps are equal.
    """
    return (
        stream.withColumn("_batch", current_timestamp())
        .groupBy(*stream.columns)
        .agg((F.min("_batch") == F.max("_batch")).alias("_is_new"))
        .where("_is_new")
        .drop("_is_new")
    )


class StreamingJob(ABC):
    """Base class for jobs that stream each table in `feeds` from `<feed_dir>/<table>.parquet/`.

    Journal entry 0 holds the initial tables, and micro-batch n is committed as entry n + 1, with
    all the tables it changes. Commits are idempotent: a batch that Spark retries after a failure
    changes nothing if its entry already exists.
    """

    feeds: ClassVar[tuple[str, ...]]
    # Schemas of the tables that are initialized empty, keyed by table name.
    starts_empty: ClassVar[dict[str, str]] = {}

    def __init__(
        self, tables: GymTables, journal: Journal, feed_dir: str | None = None
    ):
        self.tables = tables
        self.journal = journal
        self.spark = journal.spark
        self.feed_dir = feed_dir or f"{journal.path}/feeds"

    def set_up(self, entry: Entry) -> None:
        """Write any tables that need initial data before the first micro-batch."""

    @abstractmethod
    def stream(self, *feeds: DataFrame) -> DataFrame:
        """Build the job's streaming DataFrame from one input stream per feed."""

    @abstractmethod
    def apply(self, batch: DataFrame, entry: Entry) -> None:
        """Write the changes for one micro-batch of `stream`."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output table as of the last committed batch."""

    def start(self, **trigger) -> StreamingQuery:
        """Start or resume the job with a Spark trigger, such as `processingTime="1 minute"`."""
        if not self.journal.latest():
            self._publish_starting_tables()
        feeds = [self._follow(feed) for feed in self.feeds]
        with _use_default_settings(self.spark, STATE_SETTINGS):
            return (
                self.stream(*feeds)
                .writeStream.outputMode("update")
                .foreachBatch(self._publish)
                .option("checkpointLocation", f"{self.journal.path}/checkpoint")
                .trigger(**trigger)
                .start()
            )

    def catch_up(self) -> None:
        """Process all available input, then stop."""
        self.start(availableNow=True).awaitTermination()

    def deliver(self, feed: str, df: DataFrame) -> None:
        """Append rows to a feed, simulating its producer."""
        write_table(df, table_path(self.feed_dir, feed), "append")

    def replay(self, n_batches: int = DEFAULT_BATCHES) -> None:
        """Replay the stored tables in `received_at` order, restarting the job for every batch.

        Each batch is committed to an outbox before its files are moved to the feed, so a resumed
        or repeated replay sends only rows past each feed's `received_at` high-water mark.
        """
        outbox = Journal(self.spark, f"{self.journal.path}/outbox")
        high_water_marks = {}
        if last_entry := outbox.latest():
            high_water_marks |= last_entry.notes
            self._hand_over(last_entry)
        batches_per_feed = [
            split_by_receipt_time(
                self.tables[feed], n_batches, high_water_marks.get(feed)
            )
            for feed in self.feeds
        ]
        for batches in zip_longest(*batches_per_feed):
            pending = {
                feed: df for feed, df in zip(self.feeds, batches) if df is not None
            }
            observations = {feed: Observation() for feed in pending}
            max_received_at = F.max(unix_micros("received_at")).alias("until")
            with outbox.publish() as entry:
                entry.write_all(
                    **{
                        feed: pending[feed].observe(observations[feed], max_received_at)
                        for feed in pending
                    }
                )
                batch_max_micros = {
                    feed: observations[feed].get["until"] for feed in pending
                }
                high_water_marks |= {
                    feed: micros
                    for feed, micros in batch_max_micros.items()
                    if micros is not None
                }
                entry.notes.update(high_water_marks)
            self._hand_over(entry)

    def _hand_over(self, outbox_entry: Entry) -> None:
        """Move an outbox entry's remaining files to the feed directories and process them."""
        for feed in outbox_entry.schemas:
            staging_dir = Folder(self.spark, table_path(outbox_entry.path, feed))
            for name in staging_dir.names():
                if name.startswith("part-"):
                    staging_dir.move_to(name, self._inbox(feed))
        self.catch_up()

    def _inbox(self, feed: str) -> Folder:
        input_dir = Folder(self.spark, table_path(self.feed_dir, feed))
        input_dir.create()
        return input_dir

    def _publish_starting_tables(self) -> None:
        with self.journal.publish() as entry, together(self.spark) as submit:
            for table, schema in self.starts_empty.items():
                submit(entry.write_empty, table, schema)
            self.set_up(entry)

    def _follow(self, feed: str) -> DataFrame:
        max_bytes = BYTES_PER_TASK * get_shuffle_partitions(self.spark)
        reader = self.spark.readStream.schema(get_schema_ddl(feed)).option(
            "maxBytesPerTrigger", max_bytes
        )
        return reader.parquet(self._inbox(feed).path)

    def _publish(self, batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.spark):
            # Even a retried batch must be computed, or Spark would not commit its state.
            batch = materialize(batch, self.spark)
            n_applied = self.journal.next_number() - 1
            if batch_id == n_applied:
                with self.journal.publish() as entry:
                    self.apply(batch, entry)
            elif batch_id != n_applied - 1:
                raise RuntimeError(
                    f"the checkpoint in {self.journal.path} is not this journal's"
                )


@contextmanager
def _use_default_settings(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily set unset config keys; a stream started in the block keeps its own copy."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
