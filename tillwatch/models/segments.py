"""User segmentation by view, search, add-to-cart and purchase counts."""

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_position, col, lit, log1p

from tillwatch.events import STEP_LABELS
from tillwatch.functions.shop import step_counts
from tillwatch.sources.scratch import materialize

_COUNT_COLUMNS = [f"{label}_count" for label in STEP_LABELS.values()]


def segment_users(
    events: DataFrame, num_segments: int = 5, num_restarts: int = 4
) -> DataFrame:
    """Count each user's distinct events per type across all runs and assign a `segment_id` that increases with activity.

    Users are clustered with k-means on their log1p-transformed counts. Many users have identical counts, so the
    model is fitted to the distinct points, weighted by user count. k-means can converge to a local optimum, so
    the best of `num_restarts` seeded fits is used.
    """
    distinct_events = events.select("user_id", "event_type", "event_id").distinct()
    users = materialize(distinct_events.groupBy("user_id").agg(*step_counts()))
    feature_vector = array_to_vector(array(*map(log1p, _COUNT_COLUMNS)))
    points = materialize(
        users.groupBy(_COUNT_COLUMNS).count().sortWithinPartitions(_COUNT_COLUMNS)
    ).withColumn("features", feature_vector)
    if points.count() < 2:
        return users.withColumn("segment_id", lit(0))

    model = _fit_best_kmeans(points, num_segments, num_restarts)
    activity = [centre.sum() for centre in model.clusterCenters()]
    clusters_by_activity = sorted(range(len(activity)), key=activity.__getitem__)
    segment_id = array_position(lit(clusters_by_activity), col("prediction")) - 1
    predictions = model.transform(users.withColumn("features", feature_vector))
    return predictions.select(
        "user_id", *_COUNT_COLUMNS, segment_id.cast("int").alias("segment_id")
    )


def _fit_best_kmeans(
    points: DataFrame, num_segments: int, num_restarts: int
) -> KMeansModel:
    def fit(seed: int) -> KMeansModel:
        # Random initialisation always yields k centres, which k-means|| does not guarantee.
        init_mode = "k-means||" if seed else "random"
        return KMeans(
            k=num_segments,
            weightCol="count",
            initMode=init_mode,
            seed=seed,
            maxIter=40,
            tol=5e-3,
        ).fit(points)

    def score_model(model: KMeansModel) -> tuple[int, float]:
        return (
            sum(size > 0 for size in model.summary.clusterSizes),
            -model.summary.trainingCost,
        )

    with ThreadPoolExecutor(num_restarts) as pool:
        return max(pool.map(fit, range(num_restarts)), key=score_model)
