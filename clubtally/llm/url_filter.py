"""URL allowlist and blocklist filtering by host and path, without joining pages to rules.

Each URL is truncated to every (host label count, path length) combination found in the rules. The
resulting candidate keys form the universe for a Bloom filter cascade that identifies exactly which
keys are rules. A second cascade identifies the block rules. Both use a few bytes per rule, so rule
lists far too large for a broadcast join can still be applied without shuffling the pages.
"""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    call_function,
    coalesce,
    col,
    concat,
    explode,
    from_json,
    get,
    isnotnull,
    isnull,
    left,
    length,
    lit,
    regexp_extract,
    replace,
    sort_array,
    struct,
    transform,
    translate,
    when,
)

from clubtally.llm.bloom import MAX_BYTES, BloomCascade
from clubtally.llm.words import as_lists, sizes_to_offsets
from clubtally.sources.workspace import ship_library

URL_PATTERN = "://([^/?#]*)([^?#]*)"
UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
VERDICTS = ("allow", "block")
# The maximum hostname length, and the maximum path length that browsers commonly accept.
# These bound the number of distinct rule lengths.
MAX_HOST_CHARS = 253
MAX_PATH_CHARS = 2048


def filter_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    max_bytes: int = MAX_BYTES,
) -> DataFrame:
    """Add the `host` and `path` of each page's `url`, the matching `rule`, and the `verdict`.

    Each rule must have a `host`, a `path` that is empty or starts with a slash, and a `verdict` of
    'allow' or 'block'. An invalid rule raises ValueError. A rule matches URLs on its host or any
    subdomain whose path starts with the rule's path. The longest rule takes precedence, with ties
    going to the longer host. A rule listed with both verdicts is treated as 'block'. If no rule
    matches, `rule` is null and the verdict is `default`.

    A URL that is null or has no '://' gets an empty host and path. Long URLs and duplicate rows
    get no special handling, and existing columns with the four output names are overwritten. Either
    input may be empty. `pages` is evaluated more than once, so it must be deterministic.
    """
    spark = pages.sparkSession
    ship_library(spark)
    rule_lengths = _collect_rule_lengths(rules)
    rule_keys = rules.select(
        concat(_ascii_lower(col("host")), "path").alias("key"), "verdict"
    )
    host, path = (
        coalesce(regexp_extract("url", URL_PATTERN, group), lit("")) for group in (1, 2)
    )
    parsed = pages.withColumns({"host": _ascii_lower(host), "path": path})

    universe = parsed.select(explode(_candidate_keys(rule_lengths)["key"]).alias("key"))
    cascades = spark.sparkContext.broadcast(
        (
            BloomCascade.build(rule_keys, universe, max_bytes),
            BloomCascade.build(
                rule_keys.where("verdict = 'block'"), rule_keys, max_bytes
            ),
        )
    )

    @arrow_udf("array<struct<rule: string, blocks: boolean>>")
    def match_rules(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        all_rules, blocking_rules = cascades.value
        for candidates in batches:
            is_rule = all_rules.contains(candidates.flatten())
            matches = candidates.flatten().filter(is_rule)
            fields = {"rule": matches, "blocks": blocking_rules.contains(matches)}
            offsets = sizes_to_offsets(is_rule)[
                sizes_to_offsets(candidates.value_lengths().to_numpy())
            ]
            yield as_lists(offsets, pa.record_batch(fields).to_struct_array())

    best_match = get(
        match_rules(sort_array(_candidate_keys(rule_lengths), asc=False)["key"]), 0
    )
    verdict = when(col("rule.blocks"), "block").when(isnotnull("rule"), "allow")
    return parsed.withColumn("rule", best_match).withColumns(
        {"rule": col("rule.rule"), "verdict": verdict.otherwise(default)}
    )


def _collect_rule_lengths(rules: DataFrame) -> list[list[int]]:
    """Validate the rules and return their distinct [host label count, path length] pairs."""
    is_valid = (
        col("host").rlike(rf"\A[^/?#]{{1,{MAX_HOST_CHARS}}}\z")
        & col("path").rlike(r"\A(/|\z)")
        & (length("path") <= MAX_PATH_CHARS)
        & col("verdict").isin(*VERDICTS)
    )
    lengths_col = when(is_valid, array(_count_host_labels(), length("path")))
    rule_lengths = [
        lengths for (lengths,) in rules.select(lengths_col).distinct().collect()
    ]
    if None in rule_lengths:
        raise ValueError(
            f"invalid URL rule: {rules.where(isnull(lengths_col)).first()}"
        )
    return sorted(rule_lengths)


def _candidate_keys(rule_lengths: Sequence[Sequence[int]]) -> Column:
    """Build the candidate rule keys for `host` and `path`, as structs that sort by precedence."""

    def is_applicable(lengths: Column) -> Column:
        return (lengths[0] <= _count_host_labels()) & (lengths[1] <= length("path"))

    def build_candidate(lengths: Column) -> Column:
        suffix = call_function("substring_index", col("host"), lit("."), -lengths[0])
        key = concat(suffix, left("path", lengths[1]))
        return struct(
            length(key).alias("size"), lengths[0].alias("n_labels"), key.alias("key")
        )

    return transform(
        F.filter(from_json(lit(str(rule_lengths)), "array<array<int>>"), is_applicable),
        build_candidate,
    )


def _count_host_labels() -> Column:
    return length("host") - length(replace("host", lit("."))) + 1


def _ascii_lower(text: Column) -> Column:
    return translate(text, UPPER_CASE, UPPER_CASE.lower())
