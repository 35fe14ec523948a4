from collections import Counter

import pytest

import corpus_pipeline
from clubtally.llm.corpus import DOCUMENT_COLUMNS, SCHEMAS
from tests.llm.support import documents, generate_text
from tests.support import tuples, create_typed_df

BENCHMARK_ITEM = generate_text(-1, 20)


@pytest.fixture
def data_dir(spark, tmp_path) -> str:
    benchmark_df = create_typed_df(spark, SCHEMAS["benchmark"], [(1, BENCHMARK_ITEM)])
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_each_stage_consumes_previous_stage_output(spark, data_dir):
    texts = {doc_id: generate_text(doc_id, 80) for doc_id in range(10, 50)}
    texts |= {
        50: "too short",
        51: f"{texts[10]} again",
        52: f"{generate_text(52, 80)} {BENCHMARK_ITEM}",
    }
    rows = [
        (doc_id, text, "xx", "ab"[doc_id < 16], len(text))
        for doc_id, text in texts.items()
    ]
    create_typed_df(spark, SCHEMAS["documents"], rows).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    exported = tuples(corpus_pipeline.run(spark, data_dir, f"{data_dir}/out"))

    def read_output_ids(stage: str) -> list[int]:
        output_df = spark.read.parquet(f"{data_dir}/out/{stage}.parquet")
        assert tuple(output_df.columns) == DOCUMENT_COLUMNS and set(
            tuples(output_df)
        ) <= set(rows)
        return [row[0] for row in tuples(output_df)]

    assert read_output_ids("quality") == [*range(10, 50), 51, 52]
    assert read_output_ids("near_duplicates") == [*range(10, 50), 52]
    assert read_output_ids("decontamination") == [*range(10, 50)]
    mixed_ids = read_output_ids("mixing")
    assert len(mixed_ids) == 40 and all(
        Counter(mixed_ids)[doc_id] == 2 for doc_id in range(10, 16)
    )
    assert [row[0] for row in exported] == mixed_ids
    assert all(
        row[1] + row[2] == next_row[1] for row, next_row in zip(exported, exported[1:])
    )


@pytest.mark.parametrize(
    "name, staying",
    [
        ("quality", [None, 3, 3, 4]),
        ("near_duplicates", [None, 1, 2, 3, 4]),
        ("decontamination", [None, 1, 2, 3, 3, 4]),
        ("mixing", [None, 1, 2, 3, 3, 4]),
        ("tokens", [None, 1, 2, 3, 3, 4]),
    ],
)
def test_each_stage_handles_edge_case_rows_and_empty_input(
    spark, data_dir, name, staying
):
    stage = dict(corpus_pipeline.STAGES)[name]
    texts = [
        (None, generate_text(5, 60)),
        (1, None),
        (2, ""),
        *[(3, generate_text(3, 60))] * 2,
    ]
    texts.append((4, generate_text(4, 50_000)))
    docs_df = documents(
        spark, [(*row, None, None, None) for row in texts], SCHEMAS["documents"]
    )
    assert [row[0] for row in tuples(stage(spark, docs_df, data_dir))] == staying
    assert (
        stage(spark, documents(spark, [], SCHEMAS["documents"]), data_dir).count() == 0
    )
