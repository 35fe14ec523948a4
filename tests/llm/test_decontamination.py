import pyarrow.parquet as pq
import pytest

from clubtally.llm import decontamination, queries
from clubtally.llm.decontamination import drop_contaminated, flag_contamination
from tests.llm.support import documents, generate_text
from tests.support import tuples

# A synthetic benchmark question.
QUESTION_TEMPLATE = (
    "{} walks {} {} to meet {} and then they rest for a while. Later {} walks {} {} more than {}"
    " did before, so how far did they go in all?"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    "Ann", 3, "miles", "Bob", "Ann", 5, "miles", "Bob"
)
INCONSISTENT_QUESTION = QUESTION_TEMPLATE.format(
    "Eve", 1, "km", "Li", "Max", 7, "hours", "Jo"
)
NUMERIC_TEXT = "1 2 3 4 5 6 7 8 9 10 11 12 13 14"
BENCHMARK_ITEMS = [
    (1, ORIGINAL_QUESTION),
    (2, generate_text(1, 9)),
    (3, generate_text(1, 9)),
    (4, NUMERIC_TEXT),
    (5, "too short to count"),
]
BENCHMARK_ITEMS += [
    (6, None),
    (7, ""),
    (None, generate_text(2, 30)),
    (1, ORIGINAL_QUESTION),
]
UNCONTAMINATED_RESULT = (False, [], 0)


def benchmark(spark, items=BENCHMARK_ITEMS):
    return documents(spark, items, "item_id bigint, text string")


@pytest.mark.parametrize("broadcast_limit", [10_000, 0])
def test_detects_benchmark_items_with_consistent_substitutions(
    spark, no_broadcast, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_WINDOWS", broadcast_limit)
    cases = {
        ORIGINAL_QUESTION: (True, [1], 0),
        ORIGINAL_QUESTION.lower().replace(" ", ",\n"): (True, [1], 0),
        ORIGINAL_QUESTION.upper(): (True, [1], 0),
        ORIGINAL_QUESTION.replace("they rest", "they both rest"): (True, [1], 0),
        QUESTION_TEMPLATE.format("Éva", "1,200.5", "km", "Li", "Éva", 7, "km", "Li"): (
            True,
            [1],
            1,
        ),
        INCONSISTENT_QUESTION.partition(" so how")[0]: UNCONTAMINATED_RESULT,
        INCONSISTENT_QUESTION: (
            True,
            [1],
            0,
        ),  # The placeholder-free spans alone cover 18 tokens.
        generate_text(1, 9): (True, [2, 3], 0),
        generate_text(2, 13): (True, [None], 0),
        generate_text(2, 12): UNCONTAMINATED_RESULT,
        NUMERIC_TEXT: (True, [4], 0),
        NUMERIC_TEXT.replace("1", "7"): UNCONTAMINATED_RESULT,
        "too short to count": UNCONTAMINATED_RESULT,
    }
    texts = [f"{generate_text(10, 5)} {text} {generate_text(11, 5)}" for text in cases]
    actual = tuples(
        flag_contamination(documents(spark, enumerate(texts)), benchmark(spark))
    )
    assert [row[1:] for row in actual] == list(cases.values())


def test_handles_edge_case_rows(spark, no_broadcast):
    clean = [(None, "harmless"), (1, None), (2, ""), (3, "same id"), (3, "same id")]
    contaminated = [
        (None, ORIGINAL_QUESTION),
        (3, ORIGINAL_QUESTION),
        (3, ORIGINAL_QUESTION),
    ]
    contaminated.append((4, f"{generate_text(5, 100_000)} {ORIGINAL_QUESTION}"))
    docs_df = documents(spark, clean + contaminated)
    flags_df = flag_contamination(docs_df, benchmark(spark)).select(
        "contaminated", "doc_id"
    )
    assert tuples(flags_df) == [
        (row in contaminated, row[0]) for row in clean + contaminated
    ]
    clean_df = drop_contaminated(docs_df, benchmark(spark))
    assert (
        clean_df.columns == docs_df.columns
        and tuples(clean_df.select("doc_id", "text")) == clean
    )


def test_handles_empty_documents_or_benchmark(spark):
    assert flag_contamination(documents(spark, []), benchmark(spark)).count() == 0
    flags_df = flag_contamination(
        documents(spark, [(1, ORIGINAL_QUESTION)]), benchmark(spark, [])
    )
    assert tuples(flags_df) == [(1, *UNCONTAMINATED_RESULT)]


def test_corpus_contamination_is_consistent_with_substring_search(
    spark, medium_dir, corpus_texts
):
    items = tuples(pq.read_table(f"{medium_dir}/benchmark.parquet"))
    actual = {
        row.doc_id: row for row in queries.benchmark_leaks(spark, medium_dir).collect()
    }
    assert any(row.contaminated for row in actual.values())
    for doc_id, text in corpus_texts.items():
        assert {item_id for item_id, item_text in items if item_text in text} <= set(
            actual[doc_id].item_ids
        )
        for words in (
            dict(items)[item_id].split() for item_id in actual[doc_id].item_ids
        ):
            ngrams = (" ".join(words[i : i + 6]) for i in range(len(words) - 5))
            assert any(ngram in " ".join(text.split()) for ngram in ngrams)
