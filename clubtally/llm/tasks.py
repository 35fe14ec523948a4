"""Helpers for running NumPy and Arrow code in Spark tasks on chunks of bounded size."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clubtally.llm.corpus import text_or_empty
from clubtally.sources.workspace import ship_library

# Small enough that the arrays derived from one chunk of text fit in the CPU cache.
CHUNK_BYTES = 1 << 20
# Applied only if the session has no limit configured. Spark's default is eight times larger, and
# both the executor and its Python worker hold one or two batches off-heap.
ARROW_BATCH_LIMIT_CONF = ("spark.sql.execution.arrow.maxBytesPerBatch", "8m")

Columns = Mapping[str, np.ndarray | pa.Array]


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply `func` to each partition's Arrow batches, matching its output to `schema` by name."""
    spark = df.sparkSession
    ship_library(spark)
    if spark.conf.get(ARROW_BATCH_LIMIT_CONF[0], None) is None:
        spark.conf.set(*ARROW_BATCH_LIMIT_CONF)
    output_schema = StructType.fromDDL(schema).toNullable()
    arrow_schema = to_arrow_schema(output_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.RecordBatch.from_pydict(columns, schema=arrow_schema)
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, output_schema)


def map_texts(
    docs: DataFrame,
    func: Callable[[pa.Array], Columns],
    schema: str,
    carry: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Compute columns by applying `func` to arrays of texts, and pass the `carry` columns through.

    A computed column replaces a passthrough column with the same name, ignoring case. Column
    names are treated literally, so they may contain dots.
    """
    computed_schema = StructType.fromDDL(schema)
    carry = [name for name in carry if name.lower() not in computed_schema.names]
    # Use positional aliases because Python tasks do not support arbitrary column names.
    aliases = [name if name == "text" else f"_{i}" for i, name in enumerate(carry)]
    passthrough_cols = [
        docs[f"`{name.replace('`', '``')}`"].alias(alias)
        for name, alias in zip(carry, aliases)
    ]
    output_schema = StructType(
        docs.select(*passthrough_cols).schema.fields + computed_schema.fields
    )

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in pieces(batches):
            yield {name: chunk[name] for name in aliases} | func(
                chunk["text"].fill_null("")
            )

    input_cols = (
        passthrough_cols if "text" in carry else [*passthrough_cols, text_or_empty()]
    )
    return map_batches(
        docs.select(*input_cols), process_partition, output_schema.toDDL()
    ).toDF(*carry, *computed_schema.names)


def pieces(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks with at most `chunk_bytes` of `text`, not counting the last row."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        chunk_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // chunk_bytes
        starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1))
        for start, end in pairwise([*starts, len(batch)]):
            yield batch.slice(start, end - start)
