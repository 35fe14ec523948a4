from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import length

from clubtally.llm import queries
from clubtally.llm.mixing import MixConfig, mix_sources, solve_exponent
from tests.llm.support import documents, generate_text, split
from tests.support import tuples

SCHEMA = "doc_id bigint, text string, source string"
TOTALS = np.array([100, 1_000, 20_000])
N_SOURCES = np.array([3, 2, 1])


def compute_reference_weights(config: MixConfig) -> np.ndarray:
    raw_weights = np.repeat(TOTALS, N_SOURCES) ** solve_exponent(
        TOTALS, N_SOURCES, config
    )
    return raw_weights / raw_weights.sum()


def normalized_entropy(weights: np.ndarray) -> float:
    return -(weights * np.log(weights)).sum() / np.log(len(weights))


def test_exponent_meets_target_entropy_unless_capped_by_max_epochs():
    assert normalized_entropy(
        compute_reference_weights(MixConfig(0.9, max_epochs=100))
    ) == pytest.approx(0.9)
    capped_weights = compute_reference_weights(MixConfig(0.9, max_epochs=3))
    assert capped_weights[0] * (TOTALS @ N_SOURCES) / TOTALS[0] == pytest.approx(3)
    assert solve_exponent(TOTALS, N_SOURCES, MixConfig(0.1)) == 1
    with pytest.raises(ValueError, match="cannot be drawn"):
        solve_exponent(TOTALS, N_SOURCES, MixConfig(budget=10**6))


def test_quotas_are_filled_from_permuted_blocks(spark, no_broadcast):
    sources = ["large"] * 600 + ["small"] * 60 + [None] * 30
    rows = [
        (i, generate_text(i, 5 + i % 11), source) for i, source in enumerate(sources)
    ]
    config = MixConfig(target_entropy=0.9, max_epochs=10, budget=6_000, block_tokens=64)
    mixed_rows = mix_sources(documents(spark, rows, SCHEMA), config).collect()

    by_source = defaultdict(list)
    for row in mixed_rows:
        by_source[row.source].append(row)
    assert normalized_entropy(
        np.array([sample[0].weight for sample in by_source.values()])
    ) == pytest.approx(0.9)
    for source, sample in by_source.items():
        assert (
            abs(sum(len(split(row.text)) for row in sample) - sample[0].weight * 6_000)
            <= 8
        )
        doc_counts = Counter(row.doc_id for row in sample)
        frequencies = [
            doc_counts[doc_id] for doc_id, _, doc_source in rows if doc_source == source
        ]
        assert max(frequencies) - min(frequencies) <= 1
        blocks = {(row.epoch, row.block, row.position) for row in sample}
        assert (
            len(blocks)
            == len({block[:2] for block in blocks})
            == len({block[2] for block in blocks})
        )
    sorted_rows = sorted(by_source[None], key=lambda row: row.position)
    first_epoch, second_epoch = (
        [row.block for row in sorted_rows if row.epoch == epoch] for epoch in (0, 1)
    )
    assert first_epoch != second_epoch and sorted(first_epoch) == sorted(second_epoch)

    shuffled_df = mix_sources(
        documents(spark, rows[::-1], SCHEMA).repartition(5), config
    )
    assert Counter(shuffled_df.collect()) == Counter(mixed_rows)


def test_preserves_edge_case_rows_when_sources_are_balanced(spark):
    long_text = generate_text(1, 50_000)
    rows = [(1, long_text, "a"), (None, long_text, None), (2, None, "a"), (3, "", "a")]
    rows += [(4, "twice", "a")] * 2
    mixed_df = mix_sources(documents(spark, [*rows, (5, " ", "wordless")], SCHEMA))
    assert Counter(tuples(mixed_df.select("doc_id", "text", "source"))) == Counter(rows)
    assert tuples(mixed_df.select("draw", "row", "epoch").distinct()) == [
        ("extra", "extra", 0)
    ]


def test_accepts_custom_token_count_column(spark):
    rows = [(doc_id, None, "ab"[doc_id % 4 == 0]) for doc_id in range(40)]
    mixed_df = mix_sources(
        documents(spark, rows, SCHEMA), MixConfig(1.0), n_tokens=length("row")
    )
    assert tuples(mixed_df.groupBy("source").count()) == [("a", 20), ("b", 20)]


def test_preserves_corpus_token_count(spark, medium_dir, corpus_texts):
    token_counts = [len(split(text)) for text in corpus_texts.values()]
    totals_df = (
        queries.temperature_mix(spark, medium_dir).groupBy("source").sum("n_tokens")
    )
    totals = np.array([total for _, total in tuples(totals_df)])
    assert totals.sum() == pytest.approx(sum(token_counts), rel=0.02)
    assert normalized_entropy(totals / totals.sum()) > 0.94


def test_empty_input_returns_no_rows(spark):
    assert mix_sources(documents(spark, [], SCHEMA)).count() == 0
