"""Spark session setup and concurrent job submission."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Results do not depend on these settings, so jobs can also run in an externally created session.
SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

MAX_CONCURRENT_JOBS = 8


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's settings.

    If `master` is omitted, the value from spark-submit is used.
    """
    builder = SparkSession.builder.appName("clubtally").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def together(spark: SparkSession) -> Iterator[Callable[..., Future]]:
    """Run Spark actions concurrently so that small jobs don't leave the cluster idle.

    Yields a `submit(action, *args)` function. On exit, waits for all actions to finish and
    re-raises the first failure in submission order.
    """
    futures = []
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:

        def submit(action: Callable, *args) -> Future:
            thread_target = inheritable_thread_target(spark)(action)
            futures.append(pool.submit(copy_context().run, thread_target, *args))
            return futures[-1]

        yield submit
    for future in futures:
        future.result()


def run_concurrently(spark: SparkSession, action: Callable, items: Iterable) -> list:
    """Apply `action` to each item concurrently and return the results in input order."""
    with together(spark) as submit:
        futures = [submit(action, item) for item in items]
    return [future.result() for future in futures]
