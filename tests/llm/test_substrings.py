import random

import pytest

from clubtally.llm import plain_sql, queries
from clubtally.llm.substrings import ShardingConfig, remove_repeated_substrings
from tests.llm.support import run_reference_sql, documents, generate_text, split
from tests.support import tuples


def deduplicate_by_brute_force(texts: list[str], width: int) -> list[list[str]]:
    seen, deduplicated = set(), []
    for words in map(split, texts):
        duplicate_positions = set()
        for start in range(len(words) - width + 1):
            if (window := tuple(words[start : start + width])) in seen:
                duplicate_positions.update(range(start, start + width))
            seen.add(window)
        deduplicated.append(
            [word for i, word in enumerate(words) if i not in duplicate_positions]
        )
    return deduplicated


@pytest.mark.parametrize(
    "width, sharding",
    [(20, ShardingConfig()), (20, ShardingConfig(50, 6)), (6, ShardingConfig(200, 1))],
)
def test_deduplication_matches_brute_force(spark, no_broadcast, width, sharding):
    rng = random.Random(width)
    source_words = split(generate_text(0, 300))

    def generate_segment() -> list[str]:
        start = rng.randrange(300)
        size = rng.randrange(45)
        periodic = rng.choice([["x"], ["x", "y"], ["x", "y", "Y"]]) * (size // 2)
        unique = split(generate_text(rng.random(), size))
        copied = source_words[start : start + size]
        return rng.choice([copied, periodic, rng.choices("xy", k=size), unique])

    texts = [
        " ".join(generate_segment() + generate_segment() + generate_segment())
        for _ in range(120)
    ]
    result = tuples(
        remove_repeated_substrings(
            documents(spark, list(enumerate(texts))[::-1]), width, sharding
        )
    )
    expected = deduplicate_by_brute_force(texts, width)
    assert [split(text) for _, text, _, _ in result] == expected
    assert [row[3] for row in result] == [
        len(split(text)) - len(words) for text, words in zip(texts, expected)
    ]


def test_handles_edge_case_rows(spark):
    shared_text = generate_text(1, 20)
    other_text = generate_text(2, 25)
    long_text = generate_text(3, 100_000)
    rows = [
        (None, shared_text),
        (1, None),
        (2, " \n"),
        (3, generate_text(1, 19)),
        (4, other_text),
        (4, other_text),
    ]
    rows += [(5, f"\ta\n{shared_text}  b\r\n"), (6, f"{long_text} {shared_text}")]
    assert tuples(remove_repeated_substrings(documents(spark, rows))) == [
        *((doc_id, text or "", [], 0) for doc_id, text in rows[:6]),
        (5, "\ta\nb\r\n", [{"start": 1, "end": 21}], 20),
        (6, f"{long_text} ", [{"start": 100_000, "end": 100_020}], 20),
    ]


def test_keeps_one_occurrence_when_texts_share_a_doc_id(spark):
    docs_df = documents(
        spark, [(1, generate_text(1, 20) + " a"), (1, generate_text(1, 20) + " b")]
    )
    assert tuples(remove_repeated_substrings(docs_df).select("n_removed")) == [
        (0,),
        (20,),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_substrings(documents(spark, [])).count() == 0


def test_corpus_deduplication_matches_reference_sql(spark, medium_dir):
    deduplicated = tuples(queries.repeated_substrings(spark, medium_dir))
    assert deduplicated == run_reference_sql(
        medium_dir, plain_sql.WORDS_LEFT_WITHOUT_REPEATS
    )
