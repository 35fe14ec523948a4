import random
from collections import defaultdict
from itertools import combinations

import pyarrow as pa

from clubtally.llm import queries
from clubtally.llm.forest import ForestConfig
from clubtally.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from clubtally.llm.shingles import ShingleSets
from tests.llm.support import documents, generate_text, split
from tests.support import tuples


def shingles(text: str | None) -> frozenset:
    words = split((text or "").encode().lower().decode())
    return frozenset(
        tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
    )


def cluster_by_brute_force(
    texts: dict[int, str], is_candidate_pair=lambda a, b: True
) -> list[tuple]:
    shingle_sets = {
        doc_id: frozenset(map(hash, shingles(text))) for doc_id, text in texts.items()
    }
    clusters = {doc_id: {doc_id} for doc_id in texts}
    for a, b in combinations(texts, 2):
        min_size, max_size = sorted((len(shingle_sets[a]), len(shingle_sets[b])))
        if min_size and 4 * min_size >= 3 * max_size and clusters[a] is not clusters[b]:
            if 7 * len(shingle_sets[a] & shingle_sets[b]) >= 3 * (
                min_size + max_size
            ) and is_candidate_pair(a, b):
                clusters |= dict.fromkeys(merged := clusters[a] | clusters[b], merged)
    return sorted(
        (doc_id, len(shingle_sets[doc_id]), min(clusters[doc_id])) for doc_id in texts
    )


def generate_variants() -> dict[int, str]:
    """Generate edited, truncated and extended copies of two texts, with similarities near 0.75."""
    rng, texts = random.Random(1), {}
    for doc_id in range(240):
        words = split(generate_text(doc_id % 2, 120))[rng.randrange(15) :]
        for _ in range(rng.randrange(4)):
            words[rng.randrange(len(words))] = f"edit{doc_id}"
        texts[doc_id] = " ".join(
            [*words, generate_text(doc_id + 10, rng.randrange(30))]
        )
    return texts


def test_clusters_match_all_pairs_comparison(spark, no_broadcast):
    texts = generate_variants() | {
        doc_id: generate_text(5, 40) for doc_id in range(300, 420)
    }
    clusters_df = group_near_duplicates(
        documents(spark, texts.items()), forest=ForestConfig(piece_size=20)
    )
    assert tuples(clusters_df) == cluster_by_brute_force(texts)


def test_finds_all_matches_within_large_root_buckets(spark):
    texts = generate_variants()
    roots = ShingleSets.of(pa.array(texts.values()), 5).labels(1).to_pylist()
    clusters_df = group_near_duplicates(
        documents(spark, texts.items()), forest=ForestConfig(n_trees=1)
    )
    components = {
        doc_id: component_id for doc_id, _, component_id in tuples(clusters_df)
    }
    same_root_clusters = cluster_by_brute_force(
        texts, lambda a, b: roots[a] == roots[b]
    )
    assert all(
        components[doc_id] == components[cluster_id]
        for doc_id, _, cluster_id in same_root_clusters
    )
    reference_ids_by_component = defaultdict(set)
    for doc_id, _, cluster_id in cluster_by_brute_force(texts):
        reference_ids_by_component[components[doc_id]].add(cluster_id)
    assert all(
        len(cluster_ids) == 1 for cluster_ids in reference_ids_by_component.values()
    )


def test_handles_edge_case_rows_and_threshold_boundary(spark):
    long_text = generate_text(9, 100_000)
    expected = {
        (None, "Two  WORDS"): (1, 4),
        (None, "no id at all"): (1, None),
        (1, None): (0, 1),
        (2, " "): (0, 2),
        (3, "two words too"): (1, 3),
        (4, "two\nwords"): (1, 4),
        (5, "É"): (1, 5),
        (6, "é"): (1, 6),
        (7, generate_text(1, 104)): (100, 7),
        (8, generate_text(1, 79)): (75, 7),
        (8, generate_text(2, 78)): (74, 8),
        (9, generate_text(2, 104)): (100, 9),
        (10, long_text): (99_996, 10),
        (11, f"{long_text} end"): (99_997, 10),
        (12, "la " * 50): (1, 12),
    }
    rows = [*expected, (4, "two\nwords")]
    docs_df = documents(spark, rows)
    assert sorted(tuples(group_near_duplicates(docs_df)), key=str) == sorted(
        ((row[0], *expected[row]) for row in rows), key=str
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert tuples(deduped_df.select("doc_id", "text")) == [
        r for r in expected if r[0] == expected[r][1]
    ]


def test_empty_input_returns_no_rows(spark):
    assert group_near_duplicates(documents(spark, [])).count() == 0


def test_corpus_clusters_match_brute_force(spark, medium_dir, corpus_texts):
    expected = cluster_by_brute_force(corpus_texts)
    assert tuples(queries.near_duplicates(spark, medium_dir)) == [
        (doc_id, size, cluster_id, doc_id == cluster_id)
        for doc_id, size, cluster_id in expected
    ]
