"""Cluster stations into types, such as residential and office, by daily occupancy profile."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    avg,
    col,
    count,
    lit,
    sqrt,
    when,
    zip_with,
)

from dockpulse.catalog import query
from dockpulse.functions.clock import utc_hour
from dockpulse.operators.rows import filter_not_null
from dockpulse.session import run_concurrently
from dockpulse.sources import parquet, tables
from dockpulse.sources.scratch import materialize, new_scratch_path

NUM_CLUSTERS = 4

_HOURS = range(24)
_SEEDS = (1, 2)


def daily_profiles(history: DataFrame) -> DataFrame:
    """Return mean occupancy by hour of day as ``profile``, for stations with data for all 24 hours."""
    hourly_df = (
        filter_not_null(history, "station_id", "occupancy_rate")
        .groupBy("station_id", utc_hour("event_time").alias("hour"))
        .agg(avg("occupancy_rate").alias("mean"))
    )
    profile = array(*[F.max(when(col("hour") == hour, col("mean"))) for hour in _HOURS])
    return (
        hourly_df.groupBy("station_id")
        .agg(
            profile.alias("profile"),
            avg("mean").alias("profile_mean"),
            count("*").alias("n"),
        )
        .filter(col("n") == len(_HOURS))
        .drop("n")
    )


def learn_types(
    history: DataFrame, output: str, types: int = NUM_CLUSTERS
) -> DataFrame:
    """Cluster stations with k-means and write the centroids and sizes to the ``types`` table.

    Returns:
        Each station's ``profile_mean``, ``cluster_no`` and ``distance`` from its cluster centroid.
    """
    profiles_df = materialize(daily_profiles(history), "profiles")
    assignments_df = _assign_clusters(profiles_df, types)
    centroid = array(*[avg(col("profile")[hour]) for hour in _HOURS])
    centroids_df = assignments_df.groupBy("cluster_no").agg(
        centroid.alias("mean_profile"), count("*").alias("stations")
    )
    centroids_df = parquet.write_table(centroids_df, output, "types")
    distance = _euclidean_distance("profile", "mean_profile")
    return assignments_df.join(centroids_df, "cluster_no").select(
        "station_id", "profile_mean", "cluster_no", distance.alias("distance")
    )


def _assign_clusters(profiles_df: DataFrame, types: int) -> DataFrame:
    """Add ``cluster_no``, avoiding empty clusters when there are enough distinct profiles."""
    distinct_profiles = [
        row.profile
        for row in profiles_df.select("profile").distinct().limit(types + 1).collect()
    ]
    if len(distinct_profiles) <= types:
        sorted_profiles = lit(sorted(distinct_profiles)).cast("array<array<double>>")
        cluster_no = array_position(sorted_profiles, col("profile")) - 1
        return profiles_df.withColumn("cluster_no", cluster_no.cast("int"))

    features_df = profiles_df.withColumn("features", array_to_vector(col("profile")))
    estimators = [
        KMeans(k=types, seed=seed, maxIter=100, tol=0.01, predictionCol="cluster_no")
        for seed in _SEEDS
    ]
    models = run_concurrently(
        profiles_df.sparkSession,
        [partial(estimator.fit, features_df) for estimator in estimators],
    )

    def get_ranking_key(model: KMeansModel) -> tuple[int, float]:
        return model.summary.clusterSizes.count(0), model.summary.trainingCost

    return min(models, key=get_ranking_key).transform(features_df).drop("features")


def _euclidean_distance(left_col: str, right_col: str) -> Column:
    squared_diffs = zip_with(left_col, right_col, lambda x, y: (x - y) ** 2)
    return sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))


@query
def cluster_station_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each station to one of four clusters based on its daily occupancy profile."""
    return learn_types(
        tables.history(spark, data_dir), new_scratch_path(spark, "types")
    )
