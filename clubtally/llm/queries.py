"""Queries that run each operator with production settings on the tables in a corpus directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from clubtally.llm.corpus import read_corpus_table, read_documents, split_words
from clubtally.llm.credentials import DETECTORS, find_credentials
from clubtally.llm.decontamination import flag_contamination
from clubtally.llm.language import fit_languages, identify_languages
from clubtally.llm.mixing import mix_sources
from clubtally.llm.near_duplicates import group_near_duplicates
from clubtally.llm.quality import MINIMAL, apply_policy, evaluate_rules
from clubtally.llm.substrings import remove_repeated_substrings
from clubtally.llm.token_export import export_token_shards
from clubtally.llm.toxicity import fit_toxicity, score_toxicity
from clubtally.llm.url_filter import filter_urls
from clubtally.sources.tables import table_path, write_table
from clubtally.sources.workspace import resolve_output_folder

URL_RULES = """
    VALUES ('org', '/', 'allow'),
           ('example.org', '/es/', 'block'),
           ('example.org', '/en/1', 'block'),
           ('com', '/fr/', 'allow'),
           ('com', '/de/', 'block')
"""
TOXICITY_THRESHOLD = 0.3


def temperature_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebalance the sources and return each sampled document copy with its position in the mix."""
    mix = mix_sources(read_documents(spark, data_dir))
    return mix.select(
        "doc_id", "source", "n_tokens", "weight", "epoch", "block", "position"
    )


def linked_credentials(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets and linked spans, with counts and a hash of the strong matches.

    Strong matches are reported in full, so an assignment's span covers both its name and value.
    """
    all_kinds = lit([detector.kind for detector in DETECTORS])
    strong_kinds = [detector.kind for detector in DETECTORS if detector.is_strong]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def to_sortable_span(span: Column) -> Column:
        start = when(span.kind.isin(strong_kinds), span.match_start).otherwise(
            span.start
        )
        rank = array_position(all_kinds, span.kind)
        return struct(
            start.alias("start"), rank, span.kind.alias("kind"), span.end.alias("end")
        )

    def format_spans(spans: Column) -> Column:
        spans = sort_array(transform(spans, to_sortable_span))
        formatted = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(formatted, ",")

    return find_credentials(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in strong_kinds
        ),
        sha2(format_spans(filter_spans(*strong_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        size(F.filter("spans", lambda span: span.is_linked))
        .cast("bigint")
        .alias("n_linked"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by its longest matching URL rule, defaulting to allow."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    verdicts = filter_urls(pages, spark.sql(URL_RULES).toDF("host", "path", "verdict"))
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out a quarter of the labels from training."""
    docs = read_documents(spark, data_dir)
    held_out = _assign_fold(4) == 2
    model = fit_toxicity(
        docs, read_corpus_table(spark, data_dir, "labels").where(~held_out)
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int")
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def token_output(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the documents' token ids to shards, then read them back to verify each document."""
    return export_token_shards(
        read_corpus_table(spark, data_dir, "documents"), output_dir
    )


def quality_ledger(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each document's quality metrics and failed rules, then apply the current policy."""
    ledger = evaluate_rules(read_documents(spark, data_dir))
    path = table_path(resolve_output_folder(spark, output_dir), "quality_ledger")
    write_table(ledger, path)
    return apply_policy(spark.read.schema(ledger.schema).parquet(path)).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        (MINIMAL.violations() != 0).alias("base_failed"),
        *("kept", "failed_bits", "policy_version"),
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen 20-word spans, returning word counts and a hash of the cleaned text."""
    cleaned = remove_repeated_substrings(read_documents(spark, data_dir))
    return cleaned.withColumn("kept", split_words("text")).select(
        "doc_id",
        (size("kept") + col("n_removed")).alias("n_words"),
        "n_removed",
        sha2(array_join("kept", " "), 256).alias("kept_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents at a 75% Jaccard threshold and flag the lowest id in each group as `kept`."""
    groups = group_near_duplicates(read_documents(spark, data_dir))
    return groups.withColumn("kept", col("doc_id").eqNullSafe(col("component_id")))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, either verbatim or with substituted values."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return flag_contamination(read_documents(spark, data_dir), benchmark)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify every document's language, holding out a fifth of the labels from training."""
    docs = read_documents(spark, data_dir)
    held_out = _assign_fold(5) == 0
    return identify_languages(docs, fit_languages(docs.where(~held_out))).select(
        "doc_id",
        held_out.alias("held_out"),
        col("best_lang").alias("lang_pred"),
        *("score", "margin", "accepted_lang"),
    )


def _assign_fold(n_folds: int) -> Column:
    """Hash `doc_id` to a zero-based fold that is reproducible outside Spark; null ids get -1."""
    return coalesce(crc32(col("doc_id").cast("string")) % n_folds, lit(-1))
