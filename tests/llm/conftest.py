import os

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def corpus(medium_dir) -> list[dict]:
    return pq.read_table(f"{medium_dir}/documents.parquet").to_pylist()


@pytest.fixture(scope="session")
def corpus_texts(corpus) -> dict[int, str]:
    return {row["doc_id"]: row["text"] for row in corpus}


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    return os.environ["TOKENIZER_DIR"]
