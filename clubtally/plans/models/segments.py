"""K-means segmentation of members by fees and activity count."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count,
    lit,
    stddev_pop,
    struct,
)

from clubtally.plans.billing.pricing import bills
from clubtally.session import run_concurrently
from clubtally.sources.journal import Entry, Journal
from clubtally.sources.tables import GymTables
from clubtally.sources.workspace import materialize_with_count, materialize_with_metrics

SEGMENT_FEATURES = ("base_fee", "n_activities", "extras_due")
N_KMEANS_RUNS = 3


def member_segments(tables: GymTables, n_segments: int = 6) -> DataFrame:
    """Return each billed member's features and `segment`, numbered by ascending extra spending.

    Features are standardized and clustered with k-means. Members with identical features are
    collapsed into one weighted point, so training runs on far fewer rows than there are members.
    """
    members, stats = materialize_with_metrics(
        bills(tables).select("member_id", *SEGMENT_FEATURES),
        **{
            f"mean_{feature}": avg(col(feature).cast("double"))
            for feature in SEGMENT_FEATURES
        },
        **{f"spread_{feature}": stddev_pop(feature) for feature in SEGMENT_FEATURES},
    )
    points, n_points = materialize_with_count(
        members.groupBy(*SEGMENT_FEATURES).count()
    )
    if n_points < 2:
        return members.withColumn("segment", lit(0))

    scaled_features = [
        (col(feature) - stats[f"mean_{feature}"]) / (stats[f"spread_{feature}"] or 1.0)
        for feature in SEGMENT_FEATURES
    ]
    points = points.withColumn("features", array_to_vector(array(*scaled_features)))
    centroids = sorted(
        _fit_centroids(points, min(n_segments, n_points)),
        key=lambda centroid: centroid[::-1],
    )
    return members.withColumn("segment", _nearest_centroid(scaled_features, centroids))


def publish_segments(tables: GymTables, journal: Journal) -> Entry:
    """Publish `member_segments` and a `segments` summary of sizes and feature means."""
    with journal.publish() as entry:
        entry.write("member_segments", member_segments(tables))
        feature_means = (
            avg(feature).cast("double").alias(f"mean_{feature}")
            for feature in SEGMENT_FEATURES
        )
        by_segment = entry.read("member_segments").groupBy("segment")
        entry.write(
            "segments", by_segment.agg(count("*").alias("n_members"), *feature_means)
        )
    return entry


def _fit_centroids(points: DataFrame, k: int) -> list[list[float]]:
    """Fit k-means with several seeds and return the centroids of the lowest-cost model.

    A single initialization can waste centroids on outliers.
    """

    def fit(seed: int) -> KMeansModel:
        kmeans = KMeans(
            k=k, weightCol="count", solver="row", maxIter=50, tol=0.01, seed=seed
        )
        return kmeans.fit(points)

    models = run_concurrently(points.sparkSession, fit, range(N_KMEANS_RUNS))
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return [centroid.tolist() for centroid in best_model.clusterCenters()]


def _nearest_centroid(features: list[Column], centroids: list[list[float]]) -> Column:
    """Return the index of the nearest centroid by Euclidean distance."""
    distances = (
        sum((x - c) ** 2 for x, c in zip(features, centroid)) for centroid in centroids
    )
    candidates = (
        struct(distance, lit(i).alias("n")) for i, distance in enumerate(distances)
    )
    return array_min(array(*candidates))["n"]
