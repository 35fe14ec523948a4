"""Corpus table schemas and readers, plus shared document key and text expressions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, regexp_extract_all, struct, xxhash64

from clubtally.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}
DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a corpus table with its declared schema."""
    return spark.read.schema(SCHEMAS[table]).parquet(table_path(data_dir, table))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents, repartitioning a single small file to avoid running on one core."""
    docs_df = read_corpus_table(spark, data_dir, "documents")
    n_bytes = docs_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    if (
        n_bytes <= spark._jconf.filesMaxPartitionBytes()
        and len(docs_df.inputFiles()) == 1
    ):
        return docs_df.repartition(spark.sparkContext.defaultParallelism, "doc_id")
    return docs_df


def text_or_empty() -> Column:
    """Return `text` with nulls replaced by the empty string."""
    return coalesce("text", lit("")).alias("text")


def doc_key() -> Column:
    """Build the `doc_key` join key, which sorts by id and handles null and duplicate ids."""
    return struct("doc_id", xxhash64(text_or_empty()).alias("text_hash")).alias(
        "doc_key"
    )


def split_words(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD), 0)
