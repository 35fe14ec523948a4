import zlib
from math import copysign, exp, sqrt

import numpy as np
import pyarrow.parquet as pq
import pytest

from clubtally.llm import queries
from clubtally.llm.toxicity import (
    FtrlLearner,
    TrainingConfig,
    fit_toxicity,
    score_toxicity,
)
from tests.llm.support import documents, generate_text
from tests.support import tuples, create_typed_df

LABELS_SCHEMA = "doc_id bigint, toxic int"


def generate_comment(doc_id: int) -> str:
    """Generate a synthetic comment. Odd IDs are toxic, detectable only by a 1-skip bigram."""
    first, last = ("you", "toad") if doc_id % 2 else ("toad", "you")
    return f"{generate_text(doc_id, 8)} {first} {generate_text(-doc_id - 10**6, 1)} {last} {generate_text(doc_id + 10**7, 8)}"


def test_ftrl_learner_matches_published_update_rule():
    config = TrainingConfig(alpha=0.5, beta=1, l1=0.4, l2=0.2)
    rng = np.random.default_rng(1)
    learner = FtrlLearner(6, config)
    z = [0.0] * 6
    n = [0.0] * 6

    def compute_weight(i: int) -> float:
        return (
            0
            if abs(z[i]) <= 0.4
            else (copysign(0.4, z[i]) - z[i]) / (2 + 2 * sqrt(n[i]) + 0.2)
        )

    for _ in range(200):
        features, values = rng.choice(6, 3, replace=False), rng.random(3, np.float32)
        label = int(0 in features)
        learner.update(features, values, label)
        probability = 1 / (
            1 + exp(-sum(compute_weight(i) * x for i, x in zip(features, values)))
        )
        for i, x in zip(features, values.tolist()):
            gradient = (probability - label) * x
            z[i] += gradient - 2 * (
                sqrt(n[i] + gradient**2) - sqrt(n[i])
            ) * compute_weight(i)
            n[i] += gradient**2
    assert learner.weights(np.arange(6)) == pytest.approx(
        [compute_weight(i) for i in range(6)], abs=1e-4
    )


def test_learns_skip_grams_with_multiple_learners_and_edge_case_rows(spark):
    train_rows = [(doc_id, generate_comment(doc_id)) for doc_id in range(600)]
    train_rows += [
        (0, generate_comment(0)),
        (None, generate_comment(1)),
        (600, None),
        (602, ""),
    ]
    labels = [(doc_id, doc_id % 2) for doc_id in range(603)] + [
        (None, 1),
        (2, None),
        (1, 0),
    ]
    config = TrainingConfig(max_labelled=500, docs_per_learner=200)
    model = fit_toxicity(
        documents(spark, train_rows),
        create_typed_df(spark, LABELS_SCHEMA, labels),
        config,
    )
    assert 0 < len(model.weights) < 10

    test_rows = [(doc_id, generate_comment(doc_id)) for doc_id in range(1_000, 1_020)]
    edge_case_rows = [(None, None), (1, ""), (1, ""), (2, generate_text(1, 100_000))]
    docs_df = documents(spark, test_rows + edge_case_rows)
    scores = tuples(score_toxicity(docs_df, model, carry=["doc_id", "score"]))
    assert len(scores) == 24 and all(0 <= score <= 1 for _, score in scores)
    assert scores[0][1] == scores[1][1] == scores[2][1]
    assert [score > 0.5 for _, score in scores[4:]] == [False, True] * 10


def test_empty_training_set_gives_neutral_scores(spark):
    model = fit_toxicity(
        documents(spark, []), create_typed_df(spark, LABELS_SCHEMA, [])
    )
    assert tuples(score_toxicity(documents(spark, [(1, "word")]), model)) == [(1, 0.5)]
    assert score_toxicity(documents(spark, []), model).count() == 0


def test_held_out_precision_and_recall_meet_thresholds(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    rows_by_id = {
        row.doc_id: row for row in queries.toxicity_scores(spark, data_dir).collect()
    }
    assert all(
        row.held_out == (zlib.crc32(b"%d" % doc_id) % 4 == 2)
        for doc_id, row in rows_by_id.items()
    )
    labels = pq.read_table(f"{data_dir}/labels.parquet").to_pylist()
    held_out_labels = {
        label["doc_id"]: label["toxic"]
        for label in labels
        if rows_by_id[label["doc_id"]].held_out
    }
    flagged_ids = [doc_id for doc_id in held_out_labels if rows_by_id[doc_id].predicted]
    true_positives = sum(held_out_labels[doc_id] for doc_id in flagged_ids)
    assert true_positives >= 0.9 * len(flagged_ids) and true_positives >= 0.75 * sum(
        held_out_labels.values()
    )
