"""Edge-case column names and texts for column resolution, regular expressions and tokenizers."""

import os
import zlib

import numpy as np
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from clubtally.llm.credentials import find_credentials
from clubtally.llm.decontamination import flag_contamination
from clubtally.llm.language import LanguageModel, identify_languages
from clubtally.llm.quality import apply_policy, evaluate_rules
from clubtally.llm.token_export import EOS_TOKEN_ID, TOKENIZER_FILE, export_token_shards
from tests.llm.support import documents, generate_text, split
from tests.support import tuples

# Synthetic inputs: long unbroken sequences, control characters and Unicode whitespace.
PATHOLOGICAL_TEXTS = [
    "a" * 50_000,
    "\U0001d41a\U0001f600" * 10_000,
    "1." * 25_000,
    "x://" * 10_000,
    "token" + " " * 50_000,
    "\n" * 50_000,
    "nul\x00byte \x1c\x85 no\xa0break line\u2028break wide\u3000space",
    "e \u0301 ΟΔΟΣ İ it 's <|endoftext|>next <|startoftext|>",
]


def test_passthrough_columns_support_arbitrary_names(spark):
    extra_columns = {
        name: lit("extra") for name in ("Score", "N_Words", "meta.url", "a`b c")
    }
    docs_df = (
        documents(spark, [(1, generate_text(1, 60))])
        .select("doc_id", "text")
        .withColumns(extra_columns)
    )
    quality_row = apply_policy(evaluate_rules(docs_df, carry=docs_df.columns)).first()
    assert (quality_row.kept, quality_row.n_words, quality_row["meta.url"]) == (
        True,
        60,
        "extra",
    )
    model = LanguageModel({"xx": generate_text(2, 60).encode()})
    prediction = identify_languages(docs_df, model, carry=docs_df.columns).first()
    assert (prediction.accepted_lang, prediction.score, prediction["a`b c"]) == (
        "xx",
        1,
        "extra",
    )


def test_pathological_texts_are_fully_scanned(spark):
    item_text = generate_text(1, 15)
    texts = [f"{text} {item_text} secret=made-up" for text in PATHOLOGICAL_TEXTS]
    docs_df = documents(spark, enumerate(texts))
    benchmark_df = documents(spark, [(1, item_text)], "item_id bigint, text string")
    assert [row[1] for row in tuples(flag_contamination(docs_df, benchmark_df))] == [
        True
    ] * len(texts)
    last_spans_df = find_credentials(docs_df).selectExpr(
        "doc_id", "element_at(spans, -1).end"
    )
    assert tuples(last_spans_df) == list(enumerate(map(len, texts)))
    word_counts_df = evaluate_rules(docs_df).select("doc_id", "n_words")
    assert tuples(word_counts_df) == [
        (doc_id, len(split(text))) for doc_id, text in enumerate(texts)
    ]


def test_pathological_text_token_ids_match_reference_tokenizer(spark, tmp_path):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    exported = tuples(
        export_token_shards(
            documents(spark, enumerate(PATHOLOGICAL_TEXTS)), str(tmp_path)
        )
    )
    for text, (_, _, n_tokens, checksum) in zip(
        PATHOLOGICAL_TEXTS, exported, strict=True
    ):
        token_ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, EOS_TOKEN_ID], "<u4"
        )
        assert (n_tokens, checksum) == (len(token_ids), zlib.crc32(token_ids.tobytes()))
