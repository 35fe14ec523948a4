"""Near-duplicate detection: LSH forest candidate pairs are verified against full shingle sets.

All documents with the same shingle set are collapsed into a single node of the forest.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    monotonically_increasing_id,
    struct,
)

from clubtally.llm.corpus import doc_key, text_or_empty
from clubtally.llm.forest import ForestConfig
from clubtally.llm.links import SimilarityConfig, SimilaritySearch
from clubtally.llm.shingles import ShingleSets
from clubtally.llm.tasks import Columns, map_texts
from clubtally.operators.joins import join_dimension
from clubtally.operators.sieve import split_by_bloom_filter
from clubtally.operators.skew import with_group_totals
from clubtally.sources.workspace import materialize


def group_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    forest: ForestConfig = ForestConfig(),
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles` and `component_id`, the lowest id in its group.

    ASCII letters are lowercased. A text shorter than the shingle width yields one shingle. Null
    and empty texts yield none and never match. Long texts are compared in full. Duplicate rows
    get the same result. A row with a null id can connect other rows, but does not supply the
    `component_id`, which is null only if every id in the group is null. Other columns are
    ignored, and empty input returns no rows.
    """
    return _assign_groups(docs, similarity, forest).select(
        "doc_key.doc_id", "n_shingles", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    forest: ForestConfig = ForestConfig(),
) -> DataFrame:
    """Keep one row per `group_near_duplicates` group, preserving all columns.

    The row with the lowest id (nulls last) is kept, with ties broken by the lowest text hash. If
    several rows tie on both, an arbitrary one is kept.
    """
    duplicates = (
        _assign_groups(docs, similarity, forest).groupBy("doc_key", "first_key").count()
    )
    duplicates = materialize(duplicates.where("count > 1 OR doc_key != first_key"))
    candidates, unmatched = split_by_bloom_filter(
        docs.select(doc_key(), struct("*").alias("row")), duplicates, "doc_key"
    )
    keys_to_drop = duplicates.where("doc_key != first_key")
    deduplicated = candidates.dropDuplicates(["doc_key"]).join(
        keys_to_drop, "doc_key", "left_anti"
    )
    return unmatched.union(deduplicated).select("row.*")


def _assign_groups(
    docs: DataFrame, similarity: SimilarityConfig, forest: ForestConfig
) -> DataFrame:
    """Return each row's `doc_key` and `n_shingles`, and its group's `first_key` and `component_id`."""
    texts = docs.select(doc_key(), text_or_empty())

    def compute_signatures(batch: pa.Array) -> Columns:
        sets = ShingleSets.of(batch, similarity.width)
        return {
            "size": sets.sizes,
            "digest": sets.digests(),
            "labels": sets.labels(forest.n_trees),
        }

    signatures = map_texts(
        texts,
        compute_signatures,
        "size bigint, digest binary, labels array<bigint>",
        ["doc_key"],
    )
    signatures = materialize(signatures)
    sort_key = struct(isnull("doc_key.doc_id").alias("lacks_id"), "doc_key")
    nodes = materialize(
        signatures.where("size > 0")
        .groupBy("digest", "size", "labels")
        .agg(F.min(sort_key).alias("first"), count("*").alias("n_copies"))
        .select("*", "first.doc_key", monotonically_increasing_id().alias("node"))
    )

    components = SimilaritySearch(nodes, texts, similarity, forest).components()
    connected_nodes = nodes.select("node", "digest", "first").join(components, "node")
    isolated_duplicates = nodes.where("n_copies > 1").join(
        components, "node", "left_anti"
    )
    representatives = with_group_totals(
        connected_nodes, ["component"], components, head=F.min("first")
    )
    representatives = representatives.select("digest", "head").union(
        isolated_duplicates.select("digest", "first")
    )
    first_key = coalesce("head.doc_key", "doc_key")
    return join_dimension(signatures, representatives, "digest", "left").select(
        "doc_key",
        col("size").alias("n_shingles"),
        first_key.alias("first_key"),
        first_key["doc_id"].alias("component_id"),
    )
