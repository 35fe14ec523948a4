import zlib

import pytest

from clubtally.llm import queries
from clubtally.llm.language import (
    LanguageModel,
    SamplingConfig,
    fit_languages,
    identify_languages,
)
from tests.llm.support import documents, generate_text
from tests.support import tuples

SCHEMA = "doc_id bigint, text string, lang string"
ONE = generate_text(1, 70)
TWO = generate_text(2, 70)


def get_predictions(
    spark, model: LanguageModel, texts: list[str | None]
) -> list[tuple]:
    docs_df = documents(spark, enumerate(texts))
    predictions_df = identify_languages(
        docs_df, model, carry=["doc_id", "score", "margin"]
    )
    rows = tuples(
        predictions_df.select("doc_id", "best_lang", "accepted_lang", "score")
    )
    return [row[1:] for row in rows]


def test_fit_skips_invalid_rows_and_prediction_handles_edge_cases(spark):
    rows = [(1, ONE, "one"), (1, ONE, "one"), (None, TWO, "two")]
    rows += [(2, None, "three"), (3, "12 -", "three"), (4, generate_text(3, 70), None)]
    model = fit_languages(documents(spark, rows, SCHEMA))
    assert model.dictionaries == {"one": ONE.encode(), "two": TWO.encode()}

    texts = [None, "", "42 😀 \u0301", ONE.upper(), "1 " * 200_000 + TWO, "ж", "ж"]
    assert get_predictions(spark, model, texts) == [
        *[("und", "und", 0)] * 3,
        ("one", "one", 1),
        ("two", "two", 1),
        *[("one", "und", 0.5)] * 2,
    ]


def test_rejects_mixed_language_text_with_low_margin(spark):
    model = LanguageModel({"one": ONE.encode(), "two": TWO.encode()})
    [(best_lang, accepted_lang, _)] = get_predictions(spark, model, [f"{ONE} {TWO}"])
    assert best_lang in model.languages and accepted_lang == "und"


def test_enforces_sampling_limits(spark):
    docs_df = documents(
        spark, [(i, generate_text(i, 50), "ab"[i % 2]) for i in range(40)], SCHEMA
    )
    model = fit_languages(
        docs_df, SamplingConfig(docs_per_language=3, excerpt_chars=20)
    )
    assert [len(content) for content in model.dictionaries.values()] == [62, 62]
    with pytest.raises(ValueError, match="2 languages exceed 1"):
        fit_languages(docs_df, SamplingConfig(max_languages=1))


def test_handles_empty_inputs(spark):
    model = fit_languages(documents(spark, [], SCHEMA))
    assert get_predictions(spark, model, [ONE]) == [("und", "und", 0)]
    assert get_predictions(spark, model, []) == []


def test_held_out_accuracy_meets_threshold(spark, medium_dir, corpus):
    rows = {
        row.doc_id: row
        for row in queries.document_languages(spark, medium_dir).collect()
    }
    assert all(
        row.held_out == (zlib.crc32(b"%d" % doc_id) % 5 == 0)
        for doc_id, row in rows.items()
    )
    correct = [
        rows[x["doc_id"]].lang_pred == x["lang"]
        for x in corpus
        if rows[x["doc_id"]].held_out
    ]
    assert len(rows) == len(corpus) and sum(correct) >= 0.97 * len(correct)
