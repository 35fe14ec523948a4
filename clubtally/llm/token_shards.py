"""Token ids stored as one wavelet matrix per shard, for full decoding or in-place queries.

Each shard is a zstd-compressed Parquet file with a single row holding the document ids, document
sizes and token bit planes. Spark writes and commits the files, so any storage backend works and a
failed task leaves no partial shard. Rank and select indexes are rebuilt on read.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id, xxhash64

from clubtally.llm.corpus import text_or_empty
from clubtally.llm.tasks import Columns, map_batches, pieces
from clubtally.llm.tokenizing import TokenizerConfig
from clubtally.llm.wavelet import WaveletMatrix
from clubtally.llm.words import sizes_to_offsets

SHARD_TOKENS = 1 << 22
DOCUMENTS_PER_BATCH = 256
# `part` is the shard's partition id, and `offset` is its token offset within that partition.
SHARD_SCHEMA = """part int, offset bigint, n_tokens bigint,
                  doc_ids array<bigint>, doc_sizes array<bigint>, planes array<binary>"""
FILE_OPTIONS = {
    "maxRecordsPerFile": 1,
    "compression": "zstd",
    "parquet.enable.dictionary": False,
}


@dataclass(frozen=True)
class Shard:
    """A loaded shard. `start` is its global token offset, `bounds` its local document offsets."""

    start: int
    doc_ids: pa.Array
    bounds: np.ndarray
    tokens: WaveletMatrix

    def locate(self, local_positions: np.ndarray) -> Columns:
        """Map positions within this shard to their global `position` and `doc_id`."""
        doc_indices = np.searchsorted(self.bounds, local_positions, "right") - 1
        return {
            "position": self.start + local_positions,
            "doc_id": self.doc_ids.take(doc_indices),
        }


class TokenShards:
    """A directory of shards that together form a single token sequence."""

    def __init__(self, spark: SparkSession, shard_dir: str):
        self._files = spark.read.schema(SHARD_SCHEMA).parquet(shard_dir)

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        shard_dir: str,
        tokenizer: TokenizerConfig,
        shard_tokens: int = SHARD_TOKENS,
    ) -> Self:
        """Tokenize all rows in `doc_id` order into a new directory, about `shard_tokens` per file.

        A null or empty text produces only the EOS token. Documents are never split, so a very
        long one produces an oversized shard. Null ids sort first, rows with the same id are
        ordered by text hash, and duplicate rows are preserved. An empty input produces no shards.
        """
        spark = docs.sparkSession
        broadcast_tokenizer = spark.sparkContext.broadcast(tokenizer)

        def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            encoded = (
                (chunk["doc_id"], *broadcast_tokenizer.value.encode(chunk["text"]))
                for chunk in pieces(batches, shard_tokens // 2 + 1)
            )
            offset = 0
            for doc_ids, token_ids, doc_sizes in _filled(encoded, shard_tokens):
                yield {
                    "part": [TaskContext.get().partitionId()],
                    "offset": [offset],
                    "n_tokens": [len(token_ids)],
                    "doc_ids": [doc_ids],
                    "doc_sizes": [doc_sizes],
                    "planes": [WaveletMatrix.of(token_ids).to_bytes()],
                }
                offset += len(token_ids)

        # Include the input partition id so that even identical rows can be split across ranges.
        sort_keys = ["doc_id", xxhash64("text"), "read_by"]
        sorted_docs = (
            docs.select(
                "doc_id", text_or_empty(), spark_partition_id().alias("read_by")
            )
            .repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys)
        )
        map_batches(sorted_docs, build_shards, SHARD_SCHEMA).write.options(
            **FILE_OPTIONS
        ).parquet(shard_dir)
        return cls(spark, shard_dir)

    def documents(self) -> DataFrame:
        """Return each document's global `start`, `n_tokens` and little-endian uint32 `ids`."""

        def decode_shard(shard: Shard) -> Iterator[Columns]:
            token_ids = shard.tokens.values()
            for batch_start in range(0, len(shard.doc_ids), DOCUMENTS_PER_BATCH):
                bounds = shard.bounds[
                    batch_start : batch_start + DOCUMENTS_PER_BATCH + 1
                ]
                yield {
                    "doc_id": shard.doc_ids[
                        batch_start : batch_start + DOCUMENTS_PER_BATCH
                    ],
                    "start": shard.start + bounds[:-1],
                    "n_tokens": np.diff(bounds),
                    "ids": [
                        token_ids[start:end].astype("<u4").tobytes()
                        for start, end in pairwise(bounds)
                    ],
                }

        return self._ask(
            decode_shard, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
        )

    def tokens_at(self, positions: Sequence[int]) -> DataFrame:
        """Return the `token` and `doc_id` at each distinct, in-range `position`."""
        unique_positions = np.unique(np.array(positions, np.int64))

        def lookup_tokens(shard: Shard) -> Iterator[Columns]:
            start, end = np.searchsorted(
                unique_positions, [shard.start, shard.start + len(shard.tokens)]
            )
            local_positions = unique_positions[start:end] - shard.start
            yield shard.locate(local_positions) | {
                "token": shard.tokens.access(local_positions)
            }

        return self._ask(lookup_tokens, "position bigint, doc_id bigint, token bigint")

    def counts(self, tokens: Sequence[int]) -> DataFrame:
        """Return `n_occurrences` for each distinct `token`, without decoding any shard."""
        unique_tokens = np.unique(np.array(tokens, np.int64))

        def count_tokens(shard: Shard) -> Iterator[Columns]:
            yield {"token": unique_tokens, "n": shard.tokens.count(unique_tokens)}

        shard_counts = self._ask(count_tokens, "token bigint, n bigint")
        return shard_counts.groupBy("token").agg(F.sum("n").alias("n_occurrences"))

    def occurrences(self, token: int) -> DataFrame:
        """Return the `position` and `doc_id` of every occurrence of `token`."""

        def find_occurrences(shard: Shard) -> Iterator[Columns]:
            yield shard.locate(shard.tokens.occurrences(token))

        return self._ask(find_occurrences, "position bigint, doc_id bigint")

    def _ask(
        self, query: Callable[[Shard], Iterable[Columns]], schema: str
    ) -> DataFrame:
        """Run `query` on every shard. The driver collects only one total per written partition."""
        totals = sorted(self._files.groupBy("part").sum("n_tokens").collect())
        starts = sizes_to_offsets(np.array([total for _, total in totals], np.int64))
        partition_offsets = {
            part: int(start) for (part, _), start in zip(totals, starts)
        }

        def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for batch in batches:
                for row in batch.to_struct_array():
                    start = (
                        partition_offsets[row["part"].as_py()] + row["offset"].as_py()
                    )
                    bounds = sizes_to_offsets(row["doc_sizes"].values.to_numpy())
                    tokens = WaveletMatrix.from_bytes(
                        row["planes"].as_py(), int(bounds[-1])
                    )
                    yield from query(
                        Shard(start, row["doc_ids"].values, bounds, tokens)
                    )

        return map_batches(self._files, process_partition, schema)


EncodedBatch = tuple[pa.Array, np.ndarray, np.ndarray]


def _filled(
    encoded: Iterable[EncodedBatch], target_tokens: int
) -> Iterator[EncodedBatch]:
    """Merge consecutive (doc ids, token ids, sizes) batches until they reach `target_tokens`."""

    def flush(batches: list[EncodedBatch]) -> EncodedBatch:
        doc_ids, token_ids, doc_sizes = zip(*batches)
        batches.clear()
        return (
            pa.concat_arrays(doc_ids),
            np.concatenate(token_ids),
            np.concatenate(doc_sizes),
        )

    buffer = []
    for batch in encoded:
        buffer.append(batch)
        if sum(len(token_ids) for _, token_ids, _ in buffer) >= target_tokens:
            yield flush(buffer)
    if buffer:
        yield flush(buffer)
