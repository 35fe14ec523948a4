"""Convert raw documents to training tokens: `python corpus_pipeline.py <data_dir> <output_dir>`.

Each stage's output is written to Parquet and read back by the next, which avoids recomputation
and allows inspection. All stages except the last return the document columns.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from clubtally import build_session
from clubtally.llm.corpus import DOCUMENT_COLUMNS, read_corpus_table, read_documents
from clubtally.llm.decontamination import drop_contaminated
from clubtally.llm.mixing import mix_sources
from clubtally.llm.near_duplicates import drop_near_duplicates
from clubtally.llm.quality import apply_policy, evaluate_rules
from clubtally.llm.token_export import export_token_shards
from clubtally.sources.tables import table_path, write_table
from clubtally.sources.workspace import resolve_output_folder, scratch_scope


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that fail the current quality policy, including null and empty texts.

    Long texts are never rejected for length alone. Nulls in other columns and duplicate rows pass
    through, extra columns are dropped, and empty input produces empty output.
    """
    evaluated = apply_policy(evaluate_rules(docs, carry=DOCUMENT_COLUMNS))
    return evaluated.where("kept").select(*DOCUMENT_COLUMNS)


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest ID in each near-duplicate cluster, regardless of text length.

    Null IDs sort last, and duplicate rows are reduced to one. Null and empty texts are never
    treated as duplicates. Other nulls pass through, extra columns are dropped, and empty input
    produces empty output.
    """
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text contains any item from the benchmark table in `sf_dir`.

    Nulls and empty texts pass through, and duplicate rows are kept or dropped together. Extra
    columns are dropped, and empty input produces empty output.
    """
    benchmark = read_corpus_table(spark, sf_dir, "benchmark")
    return drop_contaminated(docs.select(*DOCUMENT_COLUMNS), benchmark)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones, preserving the total word count.

    A null source is treated as its own source, and sources with no words are dropped. Long texts
    are never truncated, and duplicate rows are sampled together. Extra columns are dropped, and
    empty input produces empty output.
    """
    return mix_sources(docs.select(*DOCUMENT_COLUMNS)).select(*DOCUMENT_COLUMNS)


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write token shards, then read them back to return each row's position, size and checksum.

    Null and empty texts become a single end token, long texts are not truncated, and duplicate
    rows are all written. Null IDs sort first. Other columns are ignored, and empty input produces
    empty output.
    """
    return export_token_shards(docs, output_dir)


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_near_copies),
    ("decontamination", keep_uncontaminated),
    ("mixing", mix),
    ("tokens", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the final stage's output.

    Writes `<stage>.parquet` for each stage, plus `token_shards`, to the output directory.
    Existing output is never overwritten.
    """
    folder = resolve_output_folder(spark, output_dir)
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        options = {"output_dir": folder} if stage is write_tokens else {}
        with scratch_scope(spark):
            result = stage(spark, docs, sf_dir, **options)
            write_table(result, table_path(folder, name))
        docs = spark.read.schema(result.schema).parquet(table_path(folder, name))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training tokens."
    )
    parser.add_argument(
        "data_dir", help="the folder with the documents and the benchmark"
    )
    parser.add_argument(
        "output_dir", help="a new folder for the stages and the token shards"
    )
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir, arguments.output_dir)
