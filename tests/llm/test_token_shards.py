import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from clubtally.llm import queries, tokenizing
from clubtally.llm.token_export import export_token_shards
from clubtally.llm.token_shards import TokenShards
from clubtally.llm.tokenizing import TokenizerConfig
from tests.llm.support import documents, generate_text
from tests.support import tuples

EDGE_CASE_TEXTS = [
    None,
    "",
    " \r\n",
    "It's 12,50 €\xa0or\u2003so…\nΟΔΟΣ İ e\u0301 \u0301x 😀\0\x1c",
    "one<|endoftext|>two <|startoftext|>",
    generate_text(1, 30_000),
]


def encode_with_reference(path: str, texts: list[str | None]) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(path)
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for text in texts
    ]


@pytest.mark.parametrize(
    "name, drops_spaces", [("word_bpe_49k", True), ("byte_bpe_50k", False)]
)
def test_edge_case_rows_round_trip_in_order(
    spark, tmp_path, tokenizer_dir, name, drops_spaces
):
    path = f"{tokenizer_dir}/{name}.json"
    rows = [(None, "no id"), (-5, "twice"), (-5, "twice"), *enumerate(EDGE_CASE_TEXTS)]
    config = TokenizerConfig.load(path, 2, drops_spaces)
    shards = TokenShards.write(
        documents(spark, rows[::-1]), f"{tmp_path}/out", config, 16
    )
    encoded_docs = encode_with_reference(path, [text for _, text in rows])
    assert tuples(shards.documents()) == [
        (doc_id, start, len(tokens), np.array(tokens, "<u4").tobytes())
        for (doc_id, _), tokens, start in zip(
            rows, encoded_docs, accumulate(map(len, encoded_docs), initial=0)
        )
    ]


def test_token_lookups_across_shard_files(spark, tmp_path, tokenizer_dir):
    path = f"{tokenizer_dir}/word_bpe_49k.json"
    texts = [f"the {generate_text(seed, 20)} and the end" for seed in range(30)]
    docs_df = documents(spark, enumerate(texts))
    config = TokenizerConfig.load(path, 2, True)
    TokenShards.write(docs_df, f"{tmp_path}/out", config, shard_tokens=300)
    assert len(list(tmp_path.glob("out/*.parquet"))) > 5

    shards = TokenShards(spark, f"{tmp_path}/out")
    stream = [
        (doc_id, token)
        for doc_id, tokens in enumerate(encode_with_reference(path, texts))
        for token in tokens
    ]
    target_token = stream[0][1]
    occurrences = [
        (pos, doc_id)
        for pos, (doc_id, token) in enumerate(stream)
        if token == target_token
    ]
    assert tuples(shards.occurrences(target_token)) == occurrences
    assert tuples(shards.counts([target_token, 2, 99_999])) == [
        (2, 30),
        (target_token, len(occurrences)),
        (99_999, 0),
    ]
    positions = range(-7, len(stream) + 20, 7)
    assert tuples(shards.tokens_at(positions)) == [
        (pos, *stream[pos]) for pos in range(0, len(stream), 7)
    ]


def test_word_cache_eviction_preserves_token_ids(tokenizer_dir, monkeypatch):
    path = f"{tokenizer_dir}/word_bpe_49k.json"
    monkeypatch.setattr(tokenizing, "CACHED_WORDS", 5)
    config = TokenizerConfig.load(path, 2, drops_spaces=True)
    for n_words in (20, 30):
        token_ids, _ = config.encode(pa.array([generate_text(1, n_words)]))
        assert [token_ids.tolist()] == encode_with_reference(
            path, [generate_text(1, n_words)]
        )


def test_corpus_round_trip_matches_reference_tokenizer(
    spark, medium_dir, corpus_texts, tokenizer_dir
):
    doc_ids, texts = zip(*sorted(corpus_texts.items()))
    encoded_docs = encode_with_reference(f"{tokenizer_dir}/word_bpe_49k.json", texts)
    assert tuples(queries.token_output(spark, medium_dir)) == [
        (doc_id, start, len(tokens), zlib.crc32(np.array(tokens, "<u4")))
        for doc_id, tokens, start in zip(
            doc_ids, encoded_docs, accumulate(map(len, encoded_docs), initial=0)
        )
    ]


def test_empty_input_produces_no_shards(spark):
    assert export_token_shards(documents(spark, [])).count() == 0
