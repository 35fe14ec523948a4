"""Entry points for prediction and segmentation."""

from pyspark.sql import DataFrame, SparkSession

from clubtally.plans.models import forecast, propensity, segments
from clubtally.sources.journal import Journal
from clubtally.sources.tables import GymTables


def gold_propensity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score each member's gold propensity from their activities, for targeting upgrade offers."""
    predictions = propensity.gold_propensity(
        GymTables.read(spark, data_dir, verify=True)
    )
    entry = propensity.publish_scores(
        predictions, "is_gold", "score", Journal(spark, output_dir)
    )
    return entry.read("scores")


def dropout_risk(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate the dropout probability of each enrollment."""
    predictions = propensity.dropout_risk(GymTables.read(spark, data_dir, verify=True))
    entry = propensity.publish_scores(
        predictions, "dropped", "risk", Journal(spark, output_dir)
    )
    return entry.read("scores")


def member_segments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster members into six segments by base fee, activity count and extra spending."""
    tables = GymTables.read(spark, data_dir, verify=True)
    return segments.publish_segments(tables, Journal(spark, output_dir)).read(
        "member_segments"
    )


def signup_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backtest a four-week sign-up forecast per activity, returning forecasts and actuals."""
    tables = GymTables.read(spark, data_dir, verify=True)
    return forecast.backtest_forecast(tables, Journal(spark, output_dir)).read(
        "forecast"
    )
