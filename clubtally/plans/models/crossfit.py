"""Cross-fitted logistic regression that scores members out of fold to avoid label leakage."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, lit, pmod, xxhash64

from clubtally.operators.ordered import running, sum_before
from clubtally.session import run_concurrently
from clubtally.sources.workspace import materialize, materialize_with_count

N_FOLDS = 3
MAX_EXAMPLES = 2_000_000
# Gradients are summed in task completion order, so the last digits of a fitted weight are
# nondeterministic. This precision is stable across runs and still far exceeds the fit's accuracy.
WEIGHT_DECIMALS = 7


def add_cross_fitted_probability(
    examples: DataFrame,
    label_col: str,
    feature_cols: Sequence[str],
    output_col: str,
    max_examples: int = MAX_EXAMPLES,
) -> DataFrame:
    """Add the out-of-fold probability that the boolean `label_col` is true as `output_col`.

    Folds are assigned by a hash of `member_id`, keeping each member's rows together. Each fold is
    scored by a model trained on the other folds. Null features are imputed with 0.

    The models are fitted on a uniform sample of about `max_examples` rows, or on all rows if there
    are fewer. Every row is scored.
    """
    imputed_features = {x: F.expr(f"coalesce(double({x}), 0)") for x in feature_cols}
    examples, n_examples = materialize_with_count(
        examples.withColumns(
            {"fold": pmod(xxhash64("member_id"), lit(N_FOLDS)), **imputed_features}
        )
    )
    sample = examples
    if n_examples > max_examples:
        sample = materialize(
            examples.sample(max_examples / n_examples, seed=0).hint("rebalance")
        )
    label_counts = (
        sample.groupBy("fold", label_col).agg(count("*").alias("n")).collect()
    )

    def fit_fold(fold: int) -> str:
        train_counts = [row for row in label_counts if row.fold != fold]
        if len({row[label_col] for row in train_counts}) == 2:
            return _fit_probability_expr(
                sample.where(col("fold") != fold), label_col, feature_cols
            )
        # With fewer than two classes there is nothing to fit, so use a Laplace-smoothed base rate.
        n_positive = sum(row.n for row in train_counts if row[label_col])
        return f"{(n_positive + 1) / (sum(row.n for row in train_counts) + 2)!r}D"

    probability_exprs = run_concurrently(
        examples.sparkSession, fit_fold, range(N_FOLDS)
    )
    cases = " ".join(
        f"WHEN {fold} THEN {expr}" for fold, expr in enumerate(probability_exprs)
    )
    return examples.withColumn(output_col, F.expr(f"CASE fold {cases} END")).drop(
        "fold", *feature_cols
    )


def area_under_roc(
    predictions: DataFrame, label_col: str, score_col: str
) -> float | None:
    """Compute ROC AUC, the probability that a positive row scores higher than a negative one.

    Ties count as half. Return None unless both classes are present.
    """
    counts_by_score = predictions.groupBy(score_col).agg(
        count_if(label_col).alias("n_true"), count_if(~col(label_col)).alias("n_false")
    )
    ranked = running(
        counts_by_score, [], [score_col], n_beaten=sum_before(col("n_false"))
    )
    u_statistic = "sum(n_true * (coalesce(n_beaten, 0) + n_false / 2))"
    return ranked.selectExpr(
        f"try_divide({u_statistic}, double(sum(n_true)) * sum(n_false))"
    ).first()[0]


def _fit_probability_expr(
    examples: DataFrame, label_col: str, feature_cols: Sequence[str]
) -> str:
    """Fit a model and return it as a SQL expression, so all folds can be scored in one scan."""
    training = examples.select(
        col(label_col).cast("double").alias("label"),
        array_to_vector(array(*feature_cols)).alias("features"),
    )
    model = LogisticRegression(regParam=1e-4, maxIter=25, tol=1e-4).fit(training)
    weighted_features = zip(
        [model.intercept, *model.coefficients], ["1", *feature_cols]
    )
    terms = (
        f"{weight:.{WEIGHT_DECIMALS}f}D * {name}" for weight, name in weighted_features
    )
    return f"1 / (1 + exp(-({' + '.join(terms)})))"
