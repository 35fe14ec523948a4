"""Helpers for building synthetic test documents."""

import random
import re
from collections.abc import Iterable

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from clubtally.llm.corpus import SCHEMAS
from tests.support import tuples, create_typed_df

# Column names that the operators also use for their own columns.
COLLIDING_COLUMN_NAMES = """doc_key row node a b size digest labels words tokens at first key rule host
    verdict score margin kept n_words failed_bits weight epoch draw _source spans start part"""


def generate_text(seed: int, n_words: int) -> str:
    """Generate random lowercase words; texts with different seeds almost never share a word."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("ghijklmnopqrstuvwxyz", k=6)) for _ in range(n_words)
    )


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def documents(
    spark: SparkSession,
    rows: Iterable[tuple],
    schema: str = "doc_id bigint, text string",
) -> DataFrame:
    """Create a DataFrame with an extra dummy column for each name in `COLLIDING_COLUMN_NAMES`."""
    df = create_typed_df(spark, schema, list(rows))
    return df.withColumns(
        {name: lit("extra") for name in COLLIDING_COLUMN_NAMES.split()}
    )


def run_reference_sql(data_dir: str, sql: str) -> list[tuple]:
    with duckdb.connect() as db:
        for table in SCHEMAS:
            db.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return tuples(db.sql(sql).to_arrow_table())
