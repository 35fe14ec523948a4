import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from clubtally.llm import quality, queries
from clubtally.llm.quality import (
    CURRENT,
    MINIMAL,
    RULES,
    Policy,
    apply_policy,
    evaluate_rules,
)
from clubtally.sources.workspace import materialize
from tests.llm.support import documents, generate_text, split
from tests.support import tuples

WORDS = split(generate_text(1, 60))
# Synthetic low-quality texts, keyed by the rule each one is designed to fail.
LOW_QUALITY_TEXTS = {
    "few_words": generate_text(1, 49),
    "repeated_phrases": " ".join(WORDS[:30] * 2),
    "odd_word_length": " ".join(word * 2 for word in WORDS),
    "many_symbols": " ".join(word + "#" for word in WORDS),
    "few_letters": " ".join([*WORDS, *map(str, range(1000, 1020))]),
    "repeated_lines": f"menu\n{generate_text(1, 60)}\nmenu",
    "bullet_list": "\n".join(f"- {generate_text(seed, 9)}" for seed in range(8)),
    "cut_off_lines": "\n".join(f"{generate_text(seed, 9)}..." for seed in range(8)),
    "shouting": generate_text(1, 60).upper(),
    "dominant_word": " spam ".join(WORDS),
}


def compute_reference_metrics(text: str | None) -> tuple:
    words = split(text)
    lines = [line for line in (text or "").split("\n") if split(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    covered = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(covered),
    )


def test_edge_case_metrics_match_reference(spark):
    texts = [
        None,
        "",
        " \t\n",
        "a a a a",
        "x y z\nx y z\n\n \n\n x y z",
        "é😀\xa0b\x0b<c>\x1c\0",
    ]
    rows = [
        *enumerate(texts),
        (None, "x y z"),
        (7, generate_text(1, 200_000)),
        (8, "x y"),
        (8, "x y"),
    ]
    metrics_df = evaluate_rules(documents(spark, rows)).select(
        "doc_id", *quality.MEASUREMENTS[:5]
    )
    assert Counter(tuples(metrics_df)) == Counter(
        (doc_id, *compute_reference_metrics(text)) for doc_id, text in rows
    )


def test_each_rule_sets_its_own_bit(spark):
    docs_df = documents(
        spark,
        [*LOW_QUALITY_TEXTS.items(), ("none", generate_text(1, 50))],
        "doc_id string, text string",
    )
    result_df = apply_policy(evaluate_rules(docs_df), quality.STRICT)
    assert dict(tuples(result_df.select("doc_id", "reasons"))) == {
        "none": [],
        **{rule: [rule] for rule in LOW_QUALITY_TEXTS},
    }


def test_computed_columns_override_passthrough_columns(spark):
    docs_df = documents(spark, [(1, "two words")])
    result_df = apply_policy(evaluate_rules(docs_df, carry=docs_df.columns))
    assert tuples(result_df.select("text", "row", "n_words", "kept")) == [
        ("two words", "extra", 2, False)
    ]


def test_ablation_predicts_effect_of_toggling_each_rule(spark, medium_dir):
    metrics_df = materialize(
        evaluate_rules(spark.read.parquet(f"{medium_dir}/documents.parquet"))
    )
    failure_masks = [bits for (bits,) in tuples(metrics_df.select("failed_bits"))]

    def count_passing(policy: Policy) -> int:
        return sum(not bits & policy.mask for bits in failure_masks)

    report = quality.summarize_rule_ablation(metrics_df).collect()
    assert {row.rule for row in report} == set(RULES)
    for row in report:
        assert row.n_failing == sum(bits >> row.bit & 1 for bits in failure_masks)
        assert row.n_decided == abs(
            count_passing(Policy(0, CURRENT.rules ^ {row.rule}))
            - count_passing(CURRENT)
        )
    comparison_df = quality.compare_policies(metrics_df, MINIMAL, CURRENT)
    transition_counts = {row[:2]: row.n_docs for row in comparison_df.collect()}
    assert (
        transition_counts[True, False]
        == count_passing(MINIMAL) - count_passing(CURRENT)
        > 0
    )


def test_corpus_quality_matches_reference_metrics_and_labels(
    spark, medium_dir, corpus_texts
):
    rows_by_id = {
        row.doc_id: row for row in queries.quality_ledger(spark, medium_dir).collect()
    }
    assert {doc_id: row[1:6] for doc_id, row in rows_by_id.items()} == {
        doc_id: compute_reference_metrics(text) for doc_id, text in corpus_texts.items()
    }
    for row in rows_by_id.values():
        assert row.base_failed == (
            row.n_words < 50 or 2 * row.n_repeat_words > row.n_words
        )
        assert not (row.base_failed and row.kept)
    labels = pq.read_table(f"{medium_dir}/labels.parquet").to_pylist()
    labelled_rows = [
        (rows_by_id[label["doc_id"]], label["quality"]) for label in labels
    ]
    matches_label = [
        row.kept == is_good for row, is_good in labelled_rows if row.n_words >= 50
    ]
    assert sum(matches_label) >= 0.98 * len(matches_label)


def test_empty_input_returns_no_rows(spark):
    metrics_df = evaluate_rules(documents(spark, []))
    assert (
        apply_policy(metrics_df).count()
        == quality.summarize_rule_ablation(metrics_df).count()
        == 0
    )


def test_policy_rejects_unknown_rules():
    with pytest.raises(ValueError, match="unknown rules"):
        Policy(9, frozenset({"too_dull"}))
