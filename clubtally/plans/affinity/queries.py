"""Entry points for activity affinity analysis."""

from pyspark.sql import DataFrame, SparkSession

from clubtally.plans.affinity import bundles, network
from clubtally.sources.tables import GymTables


def activity_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sets of three to five activities that ten or more members take, and price them."""
    return bundles.find_activity_bundles(GymTables.read(spark, data_dir))


def activity_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each activity's centrality using PageRank weighted by shared members."""
    return network.activity_centrality(GymTables.read(spark, data_dir))


def activity_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group activities into communities based on shared members."""
    return network.find_activity_communities(GymTables.read(spark, data_dir))
