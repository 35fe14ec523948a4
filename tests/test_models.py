"""Tests for model accuracy on held-out rows and for label leakage."""

from collections import Counter
from functools import partial

import pandas as pd
import pytest
from pyspark.sql.functions import col, expr, when, xxhash64

from clubtally import GymTables
from clubtally.plans.membership.register import ENROLLMENT_KEY
from clubtally.plans.models import propensity, queries, segments
from clubtally.plans.models.crossfit import add_cross_fitted_probability
from tests import brute_force, golden
from tests.support import ask, assert_matches_reference, tuples


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    n_pos, n_neg = labels.sum(), (~labels).sum()
    return (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


@pytest.mark.parametrize(
    ("name", "least"), [("gold_propensity", 0.70), ("dropout_risk", 0.65)]
)
def test_scores_meet_minimum_auc_and_are_calibrated(
    spark, medium_dir, journal, name, least
):
    result_df = getattr(queries, name)(spark, medium_dir, journal.path)
    scored_pdf = assert_matches_reference(name, result_df, medium_dir).to_pandas()
    labels = scored_pdf.iloc[:, -2]
    scores = scored_pdf.iloc[:, -1]
    auc = area_under_roc(labels, scores)
    assert auc >= least
    assert journal.latest().notes["area_under_roc"] == pytest.approx(auc, abs=1e-9)
    assert scores.mean() == pytest.approx(labels.mean(), abs=0.01)


def test_dropout_risk_stays_calibrated_under_member_skew(spark, medium_dir):
    tables = GymTables.read(spark, medium_dir)
    # Reassign a quarter of the members to one member ID, using new activity IDs at the same prices.
    is_reassigned = expr("pmod(hash(member_id), 4) = 0")
    remapped_ids = {
        "member_id": when(is_reassigned, -1).otherwise(col("member_id")),
        "activity_id": when(is_reassigned, xxhash64(*ENROLLMENT_KEY)).otherwise(
            col("activity_id")
        ),
    }
    new_activities_df = tables.enrollments.where(is_reassigned).join(
        tables.activities, "activity_id"
    )
    new_activities_df = (
        new_activities_df.withColumns(remapped_ids)
        .select(*tables.activities.columns)
        .distinct()
    )
    skewed_tables = tables.replace(
        enrollments=tables.enrollments.withColumns(remapped_ids),
        enrollment_changes=tables.enrollment_changes.withColumns(remapped_ids),
        activities=tables.activities.union(new_activities_df),
    )
    scored_pdf = propensity.dropout_risk(skewed_tables).toPandas()
    assert (scored_pdf.member_id == -1).mean() == pytest.approx(0.25, abs=0.03)
    assert scored_pdf.risk.mean() == pytest.approx(scored_pdf.dropped.mean(), abs=0.02)


def test_model_trained_on_capped_sample_scores_every_row(spark):
    examples_df = spark.range(20_000).selectExpr(
        "id member_id", "id / 2e4 x", "id % 100 < 100 * x y"
    )
    scored_pdf = add_cross_fitted_probability(
        examples_df, "y", ["x"], "score", max_examples=2_000
    ).toPandas()
    assert scored_pdf.score.nunique() == 20_000
    assert area_under_roc(scored_pdf.y, scored_pdf.score) > 0.8


def test_member_labels_do_not_leak_into_own_scores(spark):
    examples_df = spark.range(600).selectExpr(
        "id div 2 AS member_id", "id % 7 / 7 AS x", "id"
    )
    label = expr("id % 7 + id % 5 > 5")

    def compute_scores(flipped_member_id: int) -> list[float]:
        labelled_df = examples_df.withColumn(
            "y", label != (col("member_id") == flipped_member_id)
        )
        return [
            row[-1]
            for row in tuples(
                add_cross_fitted_probability(labelled_df, "y", ["x"], "score")
            )
        ]

    original_scores = compute_scores(flipped_member_id=-1)
    flipped_scores = compute_scores(flipped_member_id=0)
    assert flipped_scores[:2] == pytest.approx(original_scores[:2], abs=1e-9)
    assert flipped_scores != pytest.approx(original_scores, abs=1e-9)


def test_forecast_outperforms_last_week_baseline(spark, medium_dir, journal):
    result_df = queries.signup_forecast(spark, medium_dir, journal.path)
    rows = tuples(assert_matches_reference("signup_forecast", result_df, medium_dir))
    pairs = brute_force.query_dated_pairs(partial(ask, medium_dir))
    last_week_counts = Counter(
        activity for _, activity, days_ago in pairs if days_ago in range(28, 35)
    )
    forecast_error = sum(abs(actual - predicted) for _, _, actual, predicted in rows)
    baseline_error = sum(
        abs(actual - last_week_counts[activity]) for activity, _, actual, _ in rows
    )
    assert forecast_error <= 0.85 * baseline_error
    assert journal.latest().notes == {
        "absolute_error": forecast_error,
        "last_week_error": baseline_error,
    }


def test_segments_are_published_with_size_and_centroid(spark, medium_dir, journal):
    result_df = queries.member_segments(spark, medium_dir, journal.path)
    members_pdf = assert_matches_reference(
        "member_segments", result_df, medium_dir
    ).to_pandas()
    by_segment = members_pdf.astype(float).groupby("segment")
    segment_rows = tuples(journal.read("segments"))
    assert [row[:2] for row in segment_rows] == list(enumerate(by_segment.size()))
    assert [row[-1] for row in segment_rows] == pytest.approx(
        list(by_segment.extras_due.mean())
    )


@pytest.mark.parametrize("type_ids", [(0, 0), (1, 0, 0, 2)])
def test_segment_count_is_capped_by_distinct_feature_vectors(gym, type_ids):
    members = [(member_id, None, type_id) for member_id, type_id in enumerate(type_ids)]
    tables = gym(member_types=golden.ROWS["member_types"], members=members)
    segment_ids = {row[-1] for row in tuples(segments.member_segments(tables))}
    assert segment_ids == set(range(len(set(type_ids))))
