"""Benchmark contamination detection, including copies with substituted numbers, names or units.

Texts are normalized to templates: punctuation and case are dropped, and every number, name and
unit becomes a typed placeholder (a slot). Sliding windows over the document templates are
hash-joined to those of the benchmark items. Matches at the same relative offset form an alignment,
which is accepted if its substitutions are consistent: two occurrences of Ann in the item may both
become Bob in the document, but not Bob and Eve. Only Spark SQL functions are used.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_set,
    count_if,
    every,
    explode,
    flatten,
    forall,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from clubtally.llm.corpus import doc_key, text_or_empty
from clubtally.operators.joins import join_many_to_many, join_dimension
from clubtally.operators.sieve import split_by_bloom_filter
from clubtally.sources.workspace import materialize, materialize_with_count

TOKEN = r"[\p{L}\p{M}]+|[0-9]++(?:[.,][0-9]++)*+|[$€£¥%]"
CAPITALISED = r"^\p{Lu}\p{M}*\p{Ll}"
UNIT_SIGNS = ("$", "€", "£", "¥", "%")
# Words treated as units after a number: length, mass, volume, time, speed, currency and ratio.
UNIT_ABBREVIATIONS = (
    "mm cm m km ft mi mg g kg oz lb lbs ml l s sec min h hr mph kph usd eur gbp"
)
UNIT_NOUNS = """millimeter centimeter meter kilometer metre kilometre yard mile gram kilogram ounce
    pound ton liter litre gallon cup second minute hour day week month year cent dollar euro
    degree"""
OTHER_UNITS = "inch inches foot feet yen percent"
UNITS = (
    *UNIT_ABBREVIATIONS.split(),
    *(noun + suffix for noun in UNIT_NOUNS.split() for suffix in ("", "s")),
    *OTHER_UNITS.split(),
)

# Template codes for slots. Every other word is encoded as a non-negative hash.
NUMBER, NAME, UNIT = -1, -2, -3
MAX_BROADCAST_WINDOWS = 1_000_000


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for deciding that a document contains a benchmark item.

    Matching windows of `window` tokens must cover `min_tokens` of the item, or all of a shorter
    item. Items shorter than one window are insufficient evidence and never match. A window that
    is more than half slots must match verbatim. `min_consistency` is the minimum fraction of an
    alignment's substitutions that must be consistent with each other.
    """

    window: int = 8
    min_tokens: int = 13
    min_consistency: float = 0.75


def flag_contamination(
    docs_df: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return each row's `doc_id`, `contaminated` flag and matched `item_ids` in ascending order.

    `n_reparameterised` counts the items that matched with different slot values.
    `benchmark` has `item_id` and `text` columns; items with duplicate text are all reported.

    Null and empty texts on either side never match, and long texts are not truncated.
    Null ids and duplicate rows are preserved, and other columns are ignored. An empty benchmark
    flags no documents, and an empty `docs_df` returns no rows.
    """
    leaks_df = (
        _find_leaks(docs_df, benchmark, config)
        .groupBy("doc_key")
        .agg(
            sort_array(collect_set(struct("item_id")))["item_id"].alias("item_ids"),
            count_if(~col("is_verbatim")).alias("n_reparameterised"),
        )
    )
    keys_df = materialize(docs_df.select(doc_key()))
    return join_dimension(keys_df, materialize(leaks_df), "doc_key", "left").select(
        "doc_key.doc_id",
        isnotnull("item_ids").alias("contaminated"),
        coalesce("item_ids", array()).alias("item_ids"),
        coalesce("n_reparameterised", lit(0)).alias("n_reparameterised"),
    )


def drop_contaminated(
    docs_df: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the rows that `flag_contamination` would flag, preserving all columns."""
    leak_keys_df = materialize(
        _find_leaks(docs_df, benchmark, config).select("doc_key").distinct()
    )
    candidates_df, clean_df = split_by_bloom_filter(
        docs_df.select(doc_key(), struct("*").alias("row")), leak_keys_df, "doc_key"
    )
    false_positives_df = join_dimension(
        materialize(candidates_df), leak_keys_df, "doc_key", "left_anti"
    )
    return clean_df.union(false_positives_df).select("row.*")


def _find_leaks(
    docs_df: DataFrame, benchmark: DataFrame, config: MatchConfig
) -> DataFrame:
    """Return `doc_key`, `item_id` and `is_verbatim` for each matching document-item pair."""
    item_windows_df, n_windows = materialize_with_count(
        _item_windows(benchmark, config.window)
    )
    doc_windows_df = _explode_windows(
        docs_df.select(doc_key(), text_or_empty()), config.window
    )
    doc_windows_df = doc_windows_df.select("doc_key", "window_hash", "at", "words")
    if n_windows <= MAX_BROADCAST_WINDOWS:
        matches_df = doc_windows_df.join(broadcast(item_windows_df), "window_hash")
    else:
        matches_df = join_many_to_many(doc_windows_df, item_windows_df, "window_hash")

    starts = array_distinct(flatten(collect_set("accepted")))
    covered_positions = transform(
        starts, lambda at: sequence(at, at + config.window - 1)
    )
    return (
        _score_alignments(matches_df, config)
        .groupBy("doc_key", "item")
        .agg(
            size(array_distinct(flatten(covered_positions))).alias("n_covered"),
            every(size("accepted") == size("verbatim")).alias("is_verbatim"),
        )
        .where(col("n_covered") >= least(lit(config.min_tokens), "item.n_tokens"))
        .select("doc_key", "item.item_id", "is_verbatim")
    )


def _item_windows(benchmark: DataFrame, window_size: int) -> DataFrame:
    """Build windows from each item's original and lowercased text, so lowercased copies match."""
    variants_df = benchmark.select(
        "item_id",
        xxhash64("text").alias("text_hash"),
        explode(array("text", lower("text"))).alias("text"),
    )
    return (
        _explode_windows(variants_df, window_size)
        .select(
            "window_hash",
            struct("item_id", "text_hash", "n_tokens").alias("item"),
            col("at").alias("item_at"),
            col("words").alias("item_words"),
            "codes",
        )
        .distinct()
    )


def _explode_windows(df: DataFrame, window_size: int) -> DataFrame:
    """Explode `text` into sliding windows with their offset (`at`), `words`, `codes` and hash."""
    other_cols = [name for name in df.columns if name != "text"]
    n_tokens = size("tokens")
    starts = when(n_tokens >= window_size, sequence(lit(0), n_tokens - window_size))
    words, codes = (
        F.slice(name, col("at") + 1, window_size) for name in ("tokens", "template")
    )
    code_cols = [col("template")[col("at") + offset] for offset in range(window_size)]
    n_slots = sum((code < 0).cast("int") for code in code_cols)
    window_hash = when(2 * n_slots <= window_size, xxhash64(*code_cols)).otherwise(
        xxhash64(lower(array_join(words, " ")))
    )
    return (
        df.select(
            *other_cols, regexp_extract_all("text", lit(TOKEN), 0).alias("tokens")
        )
        .withColumn("template", transform("tokens", _template_code))
        .withColumn("at", explode(starts))
        .select(
            *other_cols,
            "at",
            n_tokens.alias("n_tokens"),
            window_hash.alias("window_hash"),
            words.alias("words"),
            codes.alias("codes"),
        )
    )


def _template_code(token: Column, at: Column) -> Column:
    """Encode the token at index `at` of `tokens` as a slot type or a non-negative hash."""

    def is_number(word: Column) -> Column:
        return (word < ":") & (word >= "0")

    follows_number = is_number(get("tokens", at - 1))
    is_lower_ascii = (token >= "a") & (token < "{")
    return (
        when(is_number(token), NUMBER)
        .when(
            token.isin(*UNIT_SIGNS) | (follows_number & lower(token).isin(*UNITS)), UNIT
        )
        .when(~is_lower_ascii & token.rlike(CAPITALISED), NAME)
        .otherwise(shiftrightunsigned(xxhash64(lower(token)), 1))
    )


def _score_alignments(matches_df: DataFrame, config: MatchConfig) -> DataFrame:
    """Collect the offsets of `verbatim` and `accepted` item windows per document, item and shift.

    If an alignment is consistent, all its windows are accepted; otherwise only the verbatim ones
    are. The size of an alignment is bounded by the number of windows in its item.
    """

    def to_substitution(slot: Column) -> Column:
        old, new = (lower(slot[field]) for field in ("item_words", "words"))
        return struct(slot["codes"].alias("type"), old.alias("old"), new.alias("new"))

    slots = F.filter(
        arrays_zip("codes", "item_words", "words"), lambda x: x["codes"] < 0
    )
    is_verbatim = forall("fillings", lambda slot: slot["old"] == slot["new"])
    is_consistent = _consistency_score(col("fillings")) >= config.min_consistency
    accepted = when(is_consistent, col("matched")).otherwise(col("verbatim"))
    return (
        matches_df.withColumn("fillings", transform(slots, to_substitution))
        .groupBy("doc_key", "item", (col("at") - col("item_at")).alias("shift"))
        .agg(
            collect_set("item_at").alias("matched"),
            collect_set(when(is_verbatim, col("item_at"))).alias("verbatim"),
            array_distinct(flatten(collect_set("fillings"))).alias("fillings"),
        )
        .withColumn("accepted", accepted)
    )


def _consistency_score(substitutions: Column) -> Column:
    """Return 1 minus the conflict rate of the distinct substitutions.

    A conflict is one value mapped to several values, or several names mapped to one name.
    """

    def count_duplicates(entries: Column, field: str) -> Column:
        return size(entries) - size(array_distinct(entries[field]))

    names = F.filter(substitutions, lambda slot: slot["type"] == NAME)
    n_conflicts = count_duplicates(substitutions, "old") + count_duplicates(
        names, "new"
    )
    return 1 - n_conflicts / greatest(size(substitutions), lit(1))
