"""Propensity models for gold membership and enrollment dropout."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from clubtally.functions.utc import MICROS_PER_DAY, micros_between
from clubtally.operators.joins import join_dimension
from clubtally.plans.billing.pricing import get_valid_prices, get_priced_enrollments
from clubtally.plans.membership.register import (
    ENROLLMENT_KEY,
    get_first_enrollments,
    typed_members,
)
from clubtally.plans.models.crossfit import area_under_roc, add_cross_fitted_probability
from clubtally.sources.journal import Entry, Journal
from clubtally.sources.tables import GymTables
from clubtally.sources.workspace import materialize

# Features aggregated over a member's activities. To avoid label leakage, they use list prices
# and the rebate any gold member would get, regardless of the actual membership type.
CHOICE_FEATURES = {
    "takes_any": "1",
    "log_activities": "log1p(count(*))",
    # Cast to decimal for deterministic results: summing doubles is order-dependent.
    "mean_log_fee": "avg(CAST(log1p(extra_fee) AS DECIMAL(18, 15)))",
    "log_top_fee": "log1p(max(extra_fee))",
    "log_fees": "log1p(sum(extra_fee))",
    "log_rebates": "log1p(sum(gold_rebate))",
}

ENROLLMENT_FEATURES = {
    "log_fee": "log1p(extra_fee)",
    "is_unpriced": "extra_fee IS NULL",
    "years_enrolled": "age_in_days / 365",
    "is_undated": "age_in_days IS NULL",
    # Impute unknown membership types with the mean; they are too rare to model separately.
    "has_gold": "coalesce(int(is_gold), gold_share)",
}


def gold_propensity(tables: GymTables) -> DataFrame:
    """Predict each billable member's probability of being gold (`score`) from their activities."""
    activity_features = (
        get_priced_enrollments(tables)
        .groupBy("member_id")
        .agg(
            *(expr(sql_expr).alias(name) for name, sql_expr in CHOICE_FEATURES.items())
        )
    )
    members = typed_members(tables).select("member_id", "is_gold")
    examples = members.join(activity_features, "member_id", "left")
    return add_cross_fitted_probability(
        examples, "is_gold", list(CHOICE_FEATURES), "score"
    )


def dropout_risk(tables: GymTables) -> DataFrame:
    """Predict each enrollment's `risk` of eventual dropout, using only snapshot features."""
    enrollments = materialize(get_first_enrollments(tables.enrollments))
    members = materialize(typed_members(tables).select("member_id", "is_gold"))
    dropouts = (
        tables.enrollment_changes.where("kind = 'leave'")
        .select(*ENROLLMENT_KEY, "kind")
        .distinct()
    )
    age_micros = micros_between(
        "first_enrolled_at", tables.enrollments.agg(F.max("received_at")).scalar()
    )
    priced = join_dimension(
        enrollments, get_valid_prices(tables.activities), "activity_id", "left"
    )
    examples = (
        join_dimension(priced, members, "member_id", "left", skewed_like=enrollments)
        .join(dropouts, ENROLLMENT_KEY, "left")
        .withColumn("age_in_days", age_micros / MICROS_PER_DAY)
        .withColumn("gold_share", members.selectExpr("avg(int(is_gold))").scalar())
        .selectExpr(
            *ENROLLMENT_KEY,
            "kind IS NOT NULL AS dropped",
            *(
                f"{sql_expr} AS {name}"
                for name, sql_expr in ENROLLMENT_FEATURES.items()
            ),
        )
    )
    return add_cross_fitted_probability(
        examples, "dropped", list(ENROLLMENT_FEATURES), "risk"
    )


def publish_scores(
    predictions: DataFrame, label_col: str, score_col: str, journal: Journal
) -> Entry:
    """Publish the `scores` table and record its `area_under_roc` in the journal entry's notes."""
    with journal.publish() as entry:
        entry.write("scores", predictions)
        entry.notes["area_under_roc"] = area_under_roc(
            entry.read("scores"), label_col, score_col
        )
    return entry
