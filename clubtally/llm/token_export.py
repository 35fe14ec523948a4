"""Standard token export, with the default tokenizer, output location and checksums."""

import os

from pyspark.sql import DataFrame
from pyspark.sql.functions import crc32

from clubtally.llm.token_shards import TokenShards
from clubtally.llm.tokenizing import TokenizerConfig
from clubtally.sources.workspace import resolve_output_folder

TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 2


def export_token_shards(
    docs: DataFrame, output_dir: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write shards to `token_shards` under the output directory and return a document manifest.

    `tokenizer_dir` defaults to the TOKENIZER_DIR environment variable.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    shard_dir = f"{resolve_output_folder(docs.sparkSession, output_dir)}/token_shards"
    shards = TokenShards.write(
        docs,
        shard_dir,
        TokenizerConfig.load(tokenizer_path, EOS_TOKEN_ID, drops_spaces=True),
    )
    checksum = crc32("ids").alias("ids_crc32")
    return shards.documents().select("doc_id", "start", "n_tokens", checksum)
