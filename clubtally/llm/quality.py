"""Heuristic quality rules, with failures recorded as a bitmask in a ledger table.

Texts are scanned once. The ledger stores each document's metrics and one bit per failed rule. A
policy is a mask over those bits, so changing policies, comparing them or running a rule ablation
never rescans the texts. Most thresholds follow Rae et al. (2021).
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bit_and,
    bit_get,
    bitwise_not,
    col,
    count,
    expr,
    lit,
    posexplode,
    shiftleft,
    when,
)

from clubtally.llm.tasks import Columns, map_texts
from clubtally.llm.words import TokenizedTexts, factorize

SYMBOL = "[#*$%&|<>]"
REPEAT_WINDOW = 3
MEASUREMENTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "dup_line_chars",
    "n_bullet_lines",
    "n_ellipsis_lines",
    "n_letter_words",
    "n_capital_words",
    "top_word_count",
)

# Failure condition per rule. Append only: a rule's index is its bit position in persisted ledgers.
RULES = {
    "few_words": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "odd_word_length": "word_chars < 3 * n_words OR word_chars > 10 * n_words",
    "many_symbols": "100 * n_symbols > 10 * n_words",
    "few_letters": "100 * n_letter_words < 80 * n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "bullet_list": "100 * n_bullet_lines > 90 * n_lines",
    "cut_off_lines": "100 * n_ellipsis_lines > 30 * n_lines",
    "shouting": "100 * n_capital_words > 50 * n_words",
    "dominant_word": "100 * top_word_count > 30 * n_words",
    "repeated_line_text": "100 * dup_line_chars > 30 * (word_chars + n_words)",
}


@dataclass(frozen=True)
class Policy:
    """A versioned set of rules that a document must pass."""

    version: int
    rules: frozenset[str]

    def __post_init__(self):
        if unknown := self.rules - RULES.keys():
            raise ValueError(f"unknown rules: {sorted(unknown)}")

    @property
    def mask(self) -> int:
        return sum(1 << bit for bit, rule in enumerate(RULES) if rule in self.rules)

    def violations(self) -> Column:
        """Return `failed_bits` masked to this policy's rules."""
        return col("failed_bits").bitwiseAND(self.mask)


MINIMAL = Policy(1, frozenset({"few_words", "repeated_phrases"}))
STRICT = Policy(2, frozenset(RULES))
# `repeated_lines` would reject a three-paragraph page that repeats its header as a footer.
CURRENT = Policy(3, STRICT.rules - {"repeated_lines"})


def evaluate_rules(docs: DataFrame, carry: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Return each row's `carry` columns, `MEASUREMENTS` and `failed_bits` for all `RULES`.

    A null or empty text has all-zero metrics and fails only 'few_words'. There is no length
    limit. Rows are evaluated independently, so null ids and duplicates pass through, and empty
    input returns an empty ledger. Ledger columns replace `carry` columns of the same name.
    """
    schema = ", ".join(f"{name} bigint" for name in MEASUREMENTS)
    bits = (
        shiftleft(expr(condition).cast("bigint"), bit)
        for bit, condition in enumerate(RULES.values())
    )
    metrics = map_texts(docs, _measure_texts, schema, carry)
    return metrics.withColumn(
        "failed_bits", reduce(lambda acc, flag: acc.bitwiseOR(flag), bits)
    )


def apply_policy(ledger: DataFrame, policy: Policy = CURRENT) -> DataFrame:
    """Add the `kept` flag, rejection `reasons` and `policy_version` to each ledger row."""
    reasons = (
        when(bit_get(policy.violations(), lit(bit)) == 1, rule)
        for bit, rule in enumerate(RULES)
    )
    return ledger.withColumns(
        {
            "kept": policy.violations() == 0,
            "reasons": array_compact(array(*reasons)),
            "policy_version": lit(policy.version),
        }
    )


def summarize_rule_ablation(ledger: DataFrame, policy: Policy = CURRENT) -> DataFrame:
    """Count the documents that fail each rule, and those whose outcome depends on it alone.

    `n_decided` counts the documents that would be accepted by removing the rule from the policy,
    or rejected by adding it. `implied_bits` marks the rules that fail whenever this one does. An
    empty ledger returns no rows.
    """
    bitmask_totals = ledger.groupBy("failed_bits").agg(
        count("*").alias("n_docs"), F.sum("n_words").alias("n_words")
    )
    rule_mask = expr("shiftleft(1L, bit)")
    fails_rule = col("failed_bits").bitwiseAND(rule_mask) != 0
    is_sole_failure = fails_rule & (
        policy.violations().bitwiseAND(bitwise_not(rule_mask)) == 0
    )
    return (
        bitmask_totals.select("*", posexplode(lit(list(RULES))).alias("bit", "rule"))
        .groupBy(
            "bit", "rule", (rule_mask.bitwiseAND(policy.mask) != 0).alias("in_policy")
        )
        .agg(
            F.sum(when(fails_rule, col("n_docs")).otherwise(0)).alias("n_failing"),
            F.sum(when(is_sole_failure, col("n_docs")).otherwise(0)).alias("n_decided"),
            F.sum(when(is_sole_failure, col("n_words")).otherwise(0)).alias(
                "words_decided"
            ),
            bit_and(when(fails_rule, col("failed_bits"))).alias("implied_bits"),
        )
    )


def compare_policies(ledger: DataFrame, old: Policy, new: Policy) -> DataFrame:
    """Count documents and words for each combination of `kept_before` and `kept_after`."""
    return ledger.groupBy(
        (old.violations() == 0).alias("kept_before"),
        (new.violations() == 0).alias("kept_after"),
    ).agg(count("*").alias("n_docs"), F.sum("n_words").alias("n_words"))


def _measure_texts(texts: pa.Array) -> Columns:
    symbol_metrics = {"n_symbols": pc.count_substring_regex(texts, SYMBOL)}
    lines = TokenizedTexts.of_lists(pc.split_pattern(texts, "\n"))
    return (
        symbol_metrics
        | _measure_words(TokenizedTexts.of(texts))
        | _measure_lines(lines)
    )


def _measure_words(words: TokenizedTexts) -> Columns:
    vocabulary = words.vocabulary
    per_text_codes = words.codes_within_texts()
    top_word_count = np.zeros(len(words.counts), np.int64)
    np.maximum.at(
        top_word_count, words.owners, np.bincount(per_text_codes)[per_text_codes]
    )

    starts = words.window_starts(REPEAT_WINDOW)
    ngram_codes = per_text_codes[starts]
    for step in range(1, REPEAT_WINDOW):
        ngram_codes = factorize(
            ngram_codes * len(vocabulary) + words.codes[starts + step]
        )
    repeat_starts = starts[np.bincount(ngram_codes)[ngram_codes] > 1]
    is_repeat = np.zeros(len(words.codes), bool)
    is_repeat[repeat_starts[:, None] + np.arange(REPEAT_WINDOW)] = True

    return {
        "n_words": words.counts,
        "word_chars": words.total_by_spelling(pc.utf8_length(vocabulary)),
        "n_letter_words": words.total_by_spelling(
            pc.match_substring_regex(vocabulary, r"\pL")
        ),
        "n_capital_words": words.total_by_spelling(pc.utf8_is_upper(vocabulary)),
        "n_repeat_words": words.total(is_repeat),
        "top_word_count": top_word_count,
    }


def _measure_lines(lines: TokenizedTexts) -> Columns:
    is_dup = ~lines.is_first_in_text()
    lengths = pc.utf8_length(lines.vocabulary).to_numpy()[lines.codes]

    def count_matching_lines(pattern: str) -> np.ndarray:
        return lines.total_by_spelling(
            pc.match_substring_regex(lines.vocabulary, pattern)
        )

    return {
        "n_lines": lines.counts,
        "n_dup_lines": lines.total(is_dup),
        "dup_line_chars": lines.total(lengths * is_dup),
        "n_bullet_lines": count_matching_lines(r"^\s*[-*•‣◦]\s"),
        "n_ellipsis_lines": count_matching_lines(r"(\.\.\.|…)\s*$"),
    }
