"""K-means clustering of buyers and order lines."""

import math
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, lit, log1p, nanvl, transform

from tillroll.functions.numbers import is_finite
from tillroll.models.encoding import Moments, moments_of
from tillroll.operators.ranking import count_rows
from tillroll.session import shuffle_partitions
from tillroll.workspace import materialize

_RFM_MEASURES = ("recency_days", "frequency", "monetary")
_MIN_POINTS_PER_TASK = 20_000
_MAX_ITERATIONS = 30
# Features are standardised, so a run converges once no centroid moves by more than 0.01 standard deviations.
_TOLERANCE = 0.01


def add_clusters(
    df: DataFrame, features: Column, k: int, n_init: int = 3, seed: int = 42
) -> DataFrame:
    """Add ``cluster``, from 0 to ``k - 1``, using the best of ``n_init`` k-means runs on the ``features`` array.

    Points are deduplicated and weighted by their count for training. ``df`` is read twice and should be materialized.
    """
    spark = df.sparkSession
    counts = materialize(count_rows(df, features.alias("point")))
    n_points = counts.count()
    if n_points < 2:
        return df.withColumn("cluster", lit(0))
    # Initial centroids are sampled by row position, so partition and sort by value for reproducible clusters.
    points = (
        counts.repartition(
            min(shuffle_partitions(spark), math.ceil(n_points / _MIN_POINTS_PER_TASK)),
            "point",
        )
        .sortWithinPartitions("point")
        .select(array_to_vector("point").alias("_vector"), "n_rows")
        .transform(materialize)
    )

    def fit_kmeans(run_index: int) -> KMeansModel:
        column_params = {
            "featuresCol": "_vector",
            "weightCol": "n_rows",
            "predictionCol": "cluster",
        }
        return KMeans(
            k=k,
            seed=seed + run_index,
            maxIter=_MAX_ITERATIONS,
            tol=_TOLERANCE,
            **column_params,
        ).fit(points)

    with ThreadPoolExecutor(n_init) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(fit_kmeans), run_index)
            for run_index in range(n_init)
        ]
    best_model = min(
        (future.result() for future in futures),
        key=lambda model: model.summary.trainingCost,
    )
    # Number clusters in centroid sort order, so runs that find the same clusters assign the same ids.
    centroids = [tuple(centroid.round(6)) for centroid in best_model.clusterCenters()]
    cluster_ids = lit([sorted(centroids).index(centroid) for centroid in centroids])
    predictions = best_model.transform(
        df.withColumn("_vector", array_to_vector(features))
    )
    return predictions.select(*df.columns, cluster_ids[col("cluster")].alias("cluster"))


def rfm_clusters(metrics: DataFrame, k: int = 5) -> DataFrame:
    """Cluster buyers with finite spending by their log-transformed, standardised RFM measures."""
    buyers = metrics.filter(is_finite(col("monetary"))).select(
        "user_id", *_RFM_MEASURES
    )
    log_measures = [log1p(name) for name in _RFM_MEASURES]
    stats = buyers.agg(*map(moments_of, log_measures)).first()
    features = [
        Moments(*moments).standardize(measure)
        for measure, moments in zip(log_measures, stats, strict=True)
    ]
    return add_clusters(buyers, _round_features(array(*features)), k)


def line_clusters(encoded: DataFrame, k: int = 8) -> DataFrame:
    """Cluster encoded lines by their feature vectors, treating NaN as 0."""
    features = transform("features_scaled", lambda value: nanvl(value, lit(0.0)))
    return add_clusters(encoded, _round_features(features), k)


def _round_features(features: Column) -> Column:
    """Round scaled values to single precision, as their last digits depend on the summation order of the mean."""
    return features.cast("array<float>")
