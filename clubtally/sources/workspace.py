"""Intermediate results, kept in the shared folder that `spark.checkpoint.dir` names."""

import io
import tempfile
import zipfile
from collections import deque
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from pathlib import Path
from threading import Lock
from uuid import uuid4
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from clubtally.sources.files import TemporaryFolder

_scoped_scratch: ContextVar[TemporaryFolder | None] = ContextVar(
    "scratch", default=None
)
_shipped_contexts: WeakSet[SparkContext] = WeakSet()
_shipping_lock = Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="clubtally-"))
    return sc.getCheckpointDir()


def resolve_output_folder(spark: SparkSession, folder: str | None) -> str:
    """Return `folder` if given, otherwise a unique output path under the shared folder."""
    return (
        str(folder).rstrip("/")
        if folder
        else f"{get_shared_folder(spark)}/output-{uuid4().hex}"
    )


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back in `spark` (default: its own session).

    Unlike caching, this survives executor loss, truncates lineage in iterative jobs and gives
    Spark accurate size statistics.
    """
    spark = spark or rows.sparkSession
    path = f"{_get_current_scratch(spark).path}/{uuid4().hex}"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Materialize a DataFrame and compute aggregate metrics during the write."""
    observed_df, observation = _attach_observation(rows, aggregates)
    return materialize(observed_df), observation.get


def checkpoint_with_metrics(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Checkpoint a DataFrame and compute aggregate metrics.

    Faster than `materialize_with_metrics` in a loop, but gives Spark no accurate size statistics.
    """
    sc = rows.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(get_shared_folder(rows.sparkSession))
    observed_df, observation = _attach_observation(rows, aggregates)
    return observed_df.checkpoint(), observation.get


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize a DataFrame and count its rows during the write."""
    materialized_df, metrics = materialize_with_metrics(rows, n_rows=count("*"))
    return materialized_df, metrics["n_rows"]


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete data materialized inside the block when it exits, rather than at application exit."""
    scratch = TemporaryFolder(spark, get_shared_folder(spark))
    try:
        with _use_scratch(scratch):
            yield
    finally:
        scratch.release()


class LoopScratch:
    """Scratch storage that deletes an iteration's data once `keep` later iterations complete."""

    def __init__(self, spark: SparkSession, keep: int = 1):
        self._parent = _get_current_scratch(spark)
        self._keep = keep
        self._passes: deque[TemporaryFolder] = deque()

    @contextmanager
    def next_pass(self) -> Iterator[None]:
        self._passes.append(TemporaryFolder(self._parent.spark, self._parent.path))
        with _use_scratch(self._passes[-1]):
            yield
        if len(self._passes) > self._keep:
            self._passes.popleft().release()


def ship_library(spark: SparkSession) -> None:
    """Distribute this package so that executors can import it without having it installed."""
    package_dir = Path(__file__).parents[1]
    # If the package is not a directory, it came from an archive spark-submit already distributed.
    with _shipping_lock:
        if spark.sparkContext in _shipped_contexts or not package_dir.is_dir():
            return
        archive = io.BytesIO()
        with zipfile.ZipFile(archive, "w") as zip_file:
            for module in package_dir.rglob("*.py"):
                zip_file.writestr(
                    str(module.relative_to(package_dir.parent)), module.read_bytes()
                )
        folder = _get_session_scratch(spark, get_shared_folder(spark))
        archive_name = f"{package_dir.name}-{uuid4().hex}.zip"
        folder.write_bytes(archive_name, archive.getvalue())
        spark.sparkContext.addPyFile(f"{folder.path}/{archive_name}")
        _shipped_contexts.add(spark.sparkContext)


@contextmanager
def _use_scratch(scratch: TemporaryFolder) -> Iterator[None]:
    token = _scoped_scratch.set(scratch)
    try:
        yield
    finally:
        _scoped_scratch.reset(token)


def _get_current_scratch(spark: SparkSession) -> TemporaryFolder:
    return _scoped_scratch.get() or _get_session_scratch(
        spark, get_shared_folder(spark)
    )


def _attach_observation(
    rows: DataFrame, aggregates: dict[str, Column]
) -> tuple[DataFrame, Observation]:
    observation = Observation()
    metric_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return rows.observe(observation, *metric_exprs), observation


@cache
def _get_session_scratch(spark: SparkSession, parent: str) -> TemporaryFolder:
    return TemporaryFolder(spark, parent)
