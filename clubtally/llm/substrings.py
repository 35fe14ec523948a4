"""Exact substring deduplication across the whole corpus.

Searching every shard's index for every document would take quadratic time, so the corpus is
sharded by content. Each window of words has an anchor (minimizer): its n-gram with the smallest
hash. Identical windows have the same anchor, and adjacent windows usually do too. A run of
consecutive windows with the same anchor is called a passage.

Passages with a unique anchor are skipped, and the rest are partitioned by anchor. Each shard builds
an FM-index of its passages and uses backward search to find the intervals that match an earlier
passage. Hashes are only used for partitioning: words are compared exactly.

Skewed anchors with too many passages for one shard, such as those in licence boilerplate, are
handled by aggregation instead, which combines their duplicates map-side before the shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_except,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    flatten,
    get,
    inline,
    isnotnull,
    lit,
    pmod,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from clubtally.llm.corpus import SPACE, WORD, doc_key, text_or_empty, split_words
from clubtally.llm.fm_index import FmIndex
from clubtally.llm.tasks import Columns, map_texts
from clubtally.llm.words import (
    GOLDEN_RATIO_64,
    TokenizedTexts,
    as_lists,
    combine_hashes,
    window_hashes,
)
from clubtally.operators.joins import join_dimension
from clubtally.operators.rows import union_all
from clubtally.operators.sieve import split_by_bloom_filter
from clubtally.operators.skew import with_group_totals
from clubtally.sources.workspace import materialize, materialize_with_metrics

# Anchor length as a fraction of the window width. Longer anchors repeat by chance less often,
# while shorter ones produce fewer passages.
ANCHOR_SHARE = 0.4
SHARDS_PER_TASK = 4


@dataclass(frozen=True)
class ShardingConfig:
    """Target shard size and the skew threshold for a single anchor, both in passages.

    These settings affect performance only, never the result.
    """

    passages_per_shard: int = 20_000
    crowded_above: int = 1_000


def remove_repeated_substrings(
    docs: DataFrame, width: int = 20, sharding: ShardingConfig = ShardingConfig()
) -> DataFrame:
    """Return each row's `doc_id`, deduplicated `text`, `removed` spans and `n_removed` word count.

    A word is removed if it is in a window of `width` words that also occurs earlier, either in a
    document with a smaller id or at an earlier position in the same one. Windows are compared on
    the original input. Each span has a `start` and an exclusive `end` word offset, and its
    trailing whitespace is removed with it.

    Null texts become empty, texts shorter than a window are unchanged, and long texts are split
    into passages as usual. Null ids sort first. Rows with the same id are ordered by text hash,
    and identical rows are not deduplicated against each other. Other columns are ignored, and an
    empty input returns no rows.
    """
    texts = docs.select(doc_key(), text_or_empty())
    schema = "passages array<struct<anchor: bigint, first: int, n_windows: int>>"
    anchored = materialize(
        map_texts(
            texts,
            lambda batch: _find_anchored_passages(batch, width),
            schema,
            ["doc_key"],
        )
    )
    candidates, metrics = materialize_with_metrics(
        _with_shared_anchors(anchored, sharding.crowded_above),
        n_ordinary=F.sum(size("ordinary")),
        n_crowded=F.sum(size("crowded")),
    )
    candidate_texts = split_by_bloom_filter(texts, candidates, "doc_key")[
        0
    ].dropDuplicates(["doc_key"])
    candidates = materialize(candidate_texts.join(candidates, "doc_key"))

    n_shards = ceil((metrics["n_ordinary"] or 0) / sharding.passages_per_shard)
    matches = _search_shards(
        _explode_passages(candidates, "ordinary", width), width, n_shards
    )
    if metrics["n_crowded"]:
        matches = matches.unionByName(_resolve_skewed_anchors(candidates, width))
    removals = materialize(_merge_repeated_spans(matches, width))
    affected, unaffected = split_by_bloom_filter(texts, removals, "doc_key")
    affected = join_dimension(
        affected, removals, "doc_key", "left", skewed_like=anchored
    )
    return _remove_spans(union_all([affected, unaffected]))


def _find_anchored_passages(texts: pa.Array, width: int) -> Columns:
    """Split each text into runs of windows anchored on the same n-gram occurrence.

    Ties within a window go to the leftmost n-gram. This ensures that two identical windows never
    share a passage, even in a text that repeats a single word.
    """
    words = TokenizedTexts.of(texts)
    anchor_width = ceil(width * ANCHOR_SHARE)
    ngram_hashes = combine_hashes(
        window_hashes(words.hashes(), anchor_width), GOLDEN_RATIO_64
    ).view(np.int64)
    position_mask = (1 << 32) - 1
    minimizers = ngram_hashes & ~position_mask | np.arange(len(ngram_hashes))
    ngrams_per_window = width - anchor_width + 1
    n_covered = 1
    while step := min(n_covered, ngrams_per_window - n_covered):
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        n_covered = n_covered + step

    starts = words.window_starts(width)
    anchor_positions = minimizers[starts] & position_mask
    run_starts = np.flatnonzero(np.diff(anchor_positions, prepend=-1))
    offsets = np.searchsorted(starts[run_starts], words.offsets)
    fields = {
        "anchor": ngram_hashes[anchor_positions[run_starts]],
        "first": (
            starts[run_starts] - np.repeat(words.offsets[:-1], np.diff(offsets))
        ).astype(np.int32),
        "n_windows": np.diff(run_starts, append=len(starts)).astype(np.int32),
    }
    return {"passages": as_lists(offsets, pa.record_batch(fields).to_struct_array())}


def _with_shared_anchors(anchored: DataFrame, skew_threshold: int) -> DataFrame:
    """Group passages with a non-unique anchor by document, as `ordinary` or `crowded` (skewed)."""
    passages = anchored.select("doc_key", inline("passages"))
    passage = struct("anchor", "first", "n_windows")
    is_skewed = col("n_sharing") > skew_threshold
    return (
        with_group_totals(passages, ["anchor"], n_sharing=count("*"))
        .where("n_sharing > 1")
        .groupBy("doc_key")
        .agg(
            collect_set(when(~is_skewed, passage)).alias("ordinary"),
            collect_set(when(is_skewed, passage)).alias("crowded"),
        )
    )


def _explode_passages(
    candidates: DataFrame, passages_col: str, width: int
) -> DataFrame:
    """Explode `passages_col` into one row per passage, with its text in `passage`."""
    passage_words = F.slice("words", col("first") + 1, col("n_windows") + (width - 1))
    return (
        candidates.where(size(passages_col) > 0)
        .select("doc_key", passages_col, split_words("text").alias("words"))
        .select("doc_key", "words", inline(passages_col))
        .withColumn("passage", array_join(passage_words, " "))
        .drop("words")
    )


def _search_shards(passages: DataFrame, width: int, n_shards: int) -> DataFrame:
    """Find duplicate windows in each shard, as runs of `n_windows` starting at `first`."""

    def search_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _find_repeats_in_shard(
            pa.Table.from_batches(batches), width
        ).to_batches()

    n_cores = passages.sparkSession.sparkContext.defaultParallelism
    n_tasks = max(ceil(n_shards / SHARDS_PER_TASK), n_cores)
    matches = (
        passages.withColumn("shard", pmod("anchor", max(n_shards, n_tasks)).cast("int"))
        .select("shard", "doc_key", "first", "passage")
        .repartitionById(n_tasks, "shard")
        .groupBy("shard")
        .applyInArrow(
            search_shard, passages.select("doc_key", "first", "n_windows").schema
        )
    )
    return matches.withColumn("is_new", lit(False))


def _find_repeats_in_shard(shard: pa.Table, width: int) -> pa.Table:
    """Index the distinct passages, then match each passage against the earlier ones."""
    key_cols = ["doc_key.doc_id", "doc_key.text_hash", "first"]
    rows = (
        shard.flatten().select(key_cols).append_column("row", [np.arange(len(shard))])
    )
    rows = rows.group_by(key_cols, use_threads=False).aggregate([("row", "min")])
    rows = rows.sort_by(
        [(name, "ascending") for name in key_cols], null_placement="at_start"
    )
    shard = shard.take(rows["row_min"])

    passages = shard["passage"].combine_chunks().dictionary_encode()
    words = TokenizedTexts.of(passages.dictionary)
    passage_ids = passages.indices.to_numpy()
    index = FmIndex.of(words.codes, words.counts)
    n_seen_before = np.insert(np.maximum.accumulate(passage_ids)[:-1] + 1, 0, 0)
    queries = words.take(passage_ids)
    matched_rows, starts, ends = index.long_matches(
        queries.codes, queries.offsets, n_seen_before, width
    )
    return pa.table(
        {
            "doc_key": shard["doc_key"].take(matched_rows),
            "first": pa.array(
                shard["first"].to_numpy()[matched_rows] + starts, pa.int32()
            ),
            "n_windows": pa.array(ends - starts - width + 1, pa.int32()),
        }
    )


def _resolve_skewed_anchors(candidates: DataFrame, width: int) -> DataFrame:
    """Return all windows with skewed anchors, plus an `is_new` row for each first occurrence."""
    window_text = array_join(F.slice("words", col("step") + 1, width), " ")
    window_origin = struct(
        "origin.doc_key", (col("origin.first") + col("step")).alias("first")
    )
    first_occurrences = (
        _explode_passages(candidates, "crowded", width)
        .groupBy("passage")
        .agg(F.min(struct("doc_key", "first")).alias("origin"))
        .select("origin", split("passage", " ").alias("words"))
        .withColumn("step", explode(sequence(lit(0), size("words") - width)))
        .groupBy(window_text)
        .agg(F.min(window_origin).alias("origin"))
        .selectExpr("origin.*", "1 AS n_windows", "true AS is_new")
    )
    skewed_passages = candidates.selectExpr(
        "doc_key", "inline(crowded)", "false AS is_new"
    )
    return union_all([first_occurrences, skewed_passages.drop("anchor")])


def _merge_repeated_spans(matches: DataFrame, width: int) -> DataFrame:
    """Merge each document's duplicate windows into sorted, non-overlapping word spans."""

    def collect_starts(is_new: bool) -> Column:
        window_run = when(col("is_new") == is_new, struct("first", "n_windows"))
        starts_per_run = transform(
            collect_set(window_run),
            lambda run: sequence(run.first, run.first + run.n_windows - 1),
        )
        return flatten(starts_per_run)

    def find_boundary_windows(direction: int) -> Column:
        def has_gap(start: Column, index: Column) -> Column:
            return coalesce(
                F.abs(get("starts", index + direction) - start) > width, lit(True)
            )

        return F.filter("starts", has_gap)

    def build_span(first: Column, last: Column) -> Column:
        return struct(first.alias("start"), (last + width).alias("end"))

    starts = sort_array(
        array_except(collect_starts(is_new=False), collect_starts(is_new=True))
    )
    return (
        matches.groupBy("doc_key")
        .agg(starts.alias("starts"))
        .where(size("starts") > 0)
        .select(
            "doc_key",
            zip_with(
                find_boundary_windows(-1), find_boundary_windows(1), build_span
            ).alias("removed"),
        )
    )


def _remove_spans(texts: DataFrame) -> DataFrame:
    """Delete the `removed` spans from each `text`. Texts with a null `removed` are unchanged."""
    has_removals = isnotnull("removed")
    words_with_spaces = regexp_extract_all("text", lit(f"{SPACE}*+{WORD}{SPACE}*+"), 0)
    retained_starts = array_prepend(col("removed.end"), 0)
    retained_ends = array_append(col("removed.start"), size("pieces"))
    retained_slices = zip_with(
        retained_starts,
        retained_ends,
        lambda start, end: F.slice("pieces", start + 1, end - start),
    )
    n_removed = aggregate(
        "removed", lit(0), lambda acc, span: acc + span.end - span.start
    )
    return texts.withColumn("pieces", when(has_removals, words_with_spaces)).select(
        "doc_key.doc_id",
        coalesce(array_join(flatten(retained_slices), ""), "text").alias("text"),
        coalesce("removed", array()).alias("removed"),
        coalesce(n_removed, lit(0)).cast("bigint").alias("n_removed"),
    )
