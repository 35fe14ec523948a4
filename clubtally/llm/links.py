"""Connect LSH forest nodes whose full shingle sets meet a Jaccard similarity threshold.

Only connected components are needed, so pairs that are already connected are skipped. Edges are
found in three passes, each over the pairs that the previous pass left disconnected:

1. Compare every node with its nearest neighbour in the forest.
2. Compare it with its remaining neighbours.
3. Run an exact prefix filter over the nodes of any oversized root bucket that still spans several
   components. The forest's limit of one neighbour per tree there saves work without losing edges.
"""

from dataclasses import dataclass
from math import ceil, sqrt

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    inline,
    least,
    row_number,
    struct,
    when,
)

from clubtally.llm.forest import (
    ROOT_KEYS,
    ForestConfig,
    count_equal_digits,
    find_candidate_pairs,
    find_shared_roots,
)
from clubtally.llm.shingles import DIGITS_PER_LABEL, ShingleSets
from clubtally.llm.tasks import Columns, map_texts
from clubtally.operators.components import connected_components
from clubtally.operators.joins import join_many_to_many, join_dimension
from clubtally.operators.sieve import split_by_bloom_filter
from clubtally.operators.skew import find_hot_keys, salt_count
from clubtally.session import together
from clubtally.sources.workspace import materialize, materialize_with_count

# Prune a candidate pair if its signature agreement is this many standard deviations below that
# expected at the threshold. For pairs at the threshold, the false negative rate is one in millions.
SIGNATURE_SLACK = 5.5
# Only a small part of a corpus has neighbours, so tasks are sized by the forest's shared entries.
ENTRIES_PER_TASK = 25_000


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts match if their `width`-word shingles have at least `percent`% Jaccard similarity."""

    width: int = 5
    percent: int = 75

    def is_enough(self, n_shared: Column, a_size: Column, b_size: Column) -> Column:
        return (100 + self.percent) * n_shared >= self.percent * (a_size + b_size)

    def least_equal_digits(self, n_digits: int) -> float:
        threshold = self.percent / 100
        return n_digits * threshold - SIGNATURE_SLACK * sqrt(
            n_digits * threshold * (1 - threshold)
        )


class SimilaritySearch:
    """A search over materialized `nodes`, each with `labels`, `size` and a `doc_key` in `texts`."""

    def __init__(
        self,
        nodes: DataFrame,
        texts: DataFrame,
        similarity: SimilarityConfig,
        forest: ForestConfig,
    ):
        spark = nodes.sparkSession
        self._likeness, self._forest = similarity, forest
        self._entries, n_entries = materialize_with_count(
            find_shared_roots(nodes, forest)
        )
        n_cores = spark.sparkContext.defaultParallelism
        self._n_tasks = max(ceil(n_entries / ENTRIES_PER_TASK), n_cores)
        self._nodes = self._with_crowds(nodes)
        with together(spark) as submit:
            sets_future = submit(self._shingle_sets, texts)
            self._candidates = self._plausible(
                self._store(find_candidate_pairs(self._entries, forest))
            )
        self._sets = sets_future.result()

    def components(self) -> DataFrame:
        """Return the `component` of every `node` that has at least one edge."""
        edges = self._confirmed(self._candidates.where("is_closest"))
        components = connected_components(edges)
        for generate_candidates in (self._other_neighbours, self._rest_of_crowds):
            pairs = generate_candidates(components)
            if (
                not pairs.isEmpty()
                and not (new_edges := self._confirmed(pairs)).isEmpty()
            ):
                edges = edges.union(new_edges)
                components = connected_components(edges)
        return components

    def _store(self, df: DataFrame) -> DataFrame:
        return materialize(df.coalesce(self._n_tasks))

    def _with_crowds(self, nodes: DataFrame) -> DataFrame:
        """Return the nodes that share a root, listing their oversized root buckets in `crowds`."""
        oversized_root = when(
            col("n_nodes") > self._forest.crowded_above, struct(*ROOT_KEYS)
        )
        node_roots = self._entries.groupBy("node").agg(
            collect_list(oversized_root).alias("crowds")
        )
        return self._store(
            split_by_bloom_filter(nodes, self._entries, "node")[0].join(
                node_roots, "node"
            )
        )

    def _shingle_sets(self, texts: DataFrame) -> DataFrame:
        """Recompute `shingles` for candidate nodes, which is cheaper than storing every set."""
        width = self._likeness.width

        def compute_shingles(batch: pa.Array) -> Columns:
            return {"shingles": ShingleSets.of(batch, width).as_lists()}

        node_texts = split_by_bloom_filter(texts, self._nodes, "doc_key")[
            0
        ].dropDuplicates(["doc_key"])
        node_texts = node_texts.join(self._nodes, "doc_key")
        return self._store(
            map_texts(node_texts, compute_shingles, "shingles array<bigint>", ["node"])
        )

    def _plausible(self, pairs: DataFrame) -> DataFrame:
        """Filter pairs by set size and signature, flagging the nearest per `a` as `is_closest`.

        A node appears as `a` in only a few pairs per tree, but can appear as `b` in any number.
        """
        a_size, b_size = col("a_size"), col("b_size")
        size_filtered = pairs.where(
            self._likeness.is_enough(least(a_size, b_size), a_size, b_size)
        )
        labels = self._nodes.select("node", "labels")
        min_equal_digits = self._likeness.least_equal_digits(
            self._forest.n_trees * DIGITS_PER_LABEL
        )
        closest_first = Window.partitionBy("a").orderBy(desc("closeness"), "b")
        return self._store(
            join_dimension(size_filtered, labels.toDF("b", "b_labels"), "b")
            .join(labels.toDF("a", "a_labels"), "a")
            .where(count_equal_digits("a_labels", "b_labels") >= min_equal_digits)
            .select(
                "a", "b", (row_number().over(closest_first) == 1).alias("is_closest")
            )
        )

    def _confirmed(self, pairs: DataFrame) -> DataFrame:
        """Keep the materialized pairs whose exact Jaccard similarity meets the threshold."""
        with_sets = pairs
        for side in ("a", "b"):
            side_sets, _ = split_by_bloom_filter(
                self._sets.toDF(side, f"{side}_set"), pairs, side
            )
            with_sets = join_dimension(with_sets, side_sets, side, skewed_like=pairs)
        intersection = array_intersect("a_set", "b_set")
        sizes = (
            F.size(shingles).cast("bigint")
            for shingles in (intersection, "a_set", "b_set")
        )
        return self._store(
            with_sets.where(self._likeness.is_enough(*sizes)).select("a", "b")
        )

    def _other_neighbours(self, components: DataFrame) -> DataFrame:
        remaining_pairs = self._candidates.where("NOT is_closest")
        return self._store(
            join_dimension(
                remaining_pairs, components.toDF("b", "b_group"), "b", "left"
            )
            .join(components.toDF("a", "a_group"), "a", "left")
            .where("(a_group = b_group) IS NOT TRUE")
            .select("a", "b")
        )

    def _rest_of_crowds(self, components: DataFrame) -> DataFrame:
        group = coalesce("component", "node").alias("group")
        root_groups = self._nodes.join(components, "node", "left").select(
            group, inline("crowds")
        )
        root_flags = root_groups.groupBy(*ROOT_KEYS).agg(
            (F.min("group") < F.max("group")).alias("is_divided")
        )
        roots = self._store(root_flags.where("is_divided").select(*ROOT_KEYS))
        nodes = (
            join_dimension(self._entries, roots, ROOT_KEYS, "left_semi")
            .select("node")
            .distinct()
        )
        unresolved = self._store(
            nodes.join(components, "node", "left").select("node", group)
        )
        if unresolved.isEmpty():
            return unresolved.toDF("a", "b")
        sets, _ = split_by_bloom_filter(self._sets, unresolved, "node")
        return self._sharing_a_prefix(
            self._prefixes(self._store(sets.join(unresolved, "node")))
        )

    def _prefixes(self, sets: DataFrame) -> DataFrame:
        """Return each set's prefix shingles for prefix filtering (Xiao et al., 2008).

        Shingles are ordered by ascending frequency, excluding those found in only one group. The
        overlap of two sets is at most the number each has `left` from their first common shingle
        on. Boilerplate sorts last, where too few shingles remain to generate candidate pairs.
        Any ordering is exact, so hot shingles too large for one task use estimated frequencies.
        """
        size = F.size("shingles").cast("bigint").alias("size")
        postings = sets.select(
            "node", "group", size, explode("shingles").alias("shingle")
        )
        hot_keys = (
            (key.hash, key.n_pieces) for key in find_hot_keys(["shingle"], postings)
        )
        postings = postings.withColumn(
            "weight", salt_count("xxhash64(shingle)", hot_keys)
        )
        by_shingle = Window.partitionBy("shingle")
        is_shared = F.min("group").over(by_shingle) < F.max("group").over(by_shingle)
        common_first = Window.partitionBy("node").orderBy(
            desc("weight"), desc("n_sets"), "shingle"
        )
        return self._store(
            postings.where("weight = 1")
            .withColumns(
                {"n_sets": count("*").over(by_shingle), "is_shared": is_shared}
            )
            .where("is_shared")
            .unionByName(postings.where("weight > 1"), allowMissingColumns=True)
            .withColumn("left", row_number().over(common_first).cast("bigint"))
            .where(self._likeness.is_enough(col("left"), col("size"), col("left")))
            .select("shingle", "group", "size", "left", "node")
        )

    def _sharing_a_prefix(self, prefixes: DataFrame) -> DataFrame:
        """Return cross-group pairs that share a prefix shingle and pass the positional filter.

        Sets are joined to per-group bounds first, so pairs within a group are never generated.
        """

        def rename_for_side(df: DataFrame, side: str) -> DataFrame:
            return df.toDF(
                "shingle", f"{side}_group", f"{side}_size", f"{side}_left", side
            )

        meets_threshold = self._likeness.is_enough
        larger = rename_for_side(prefixes, "a")
        smaller = rename_for_side(
            prefixes.where(meets_threshold(col("left"), col("size"), col("size"))), "b"
        )
        is_candidate = (col("a_group") != col("b_group")) & meets_threshold(
            least("a_left", "b_left"), col("a_size"), col("b_size")
        )
        group_bounds = smaller.groupBy("shingle", "b_group").agg(
            F.min("b_size").alias("b_size"), F.max("b_left").alias("b_left")
        )
        candidates = join_many_to_many(
            larger, self._store(group_bounds), "shingle"
        ).where(is_candidate)
        candidates = self._store(
            candidates.where("a_size >= b_size").drop("b_size", "b_left")
        )
        return self._store(
            join_many_to_many(candidates, smaller, ["shingle", "b_group"])
            .where(is_candidate & expr("a_size > b_size OR a_size = b_size AND a > b"))
            .select("a", "b")
            .distinct()
        )
