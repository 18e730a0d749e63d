"""Cluster locations with similar weather, so that they can share models and check thresholds."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoseries.session import materialize

PROFILE_FEATURES = {
    "mean_temp": "avg_temp_2m",
    "mean_wind": "avg_wind_10m",
    "mean_rain": "total_precipitation",
}

# Means of a constant vary by floating-point error; treat a stddev this small relative to the mean as zero.
_STDDEV_EPSILON = 1e-12


def climate_profiles(daily_df: DataFrame) -> DataFrame:
    """Compute mean temperature, wind and daily rainfall for each location that has all three."""
    mean_aggs = (
        F.avg(measure).alias(name) for name, measure in PROFILE_FEATURES.items()
    )
    return daily_df.groupBy("location_id").agg(*mean_aggs).dropna()


def climate_clusters(
    daily_df: DataFrame, num_clusters: int = 8, max_steps: int = 200, seed: int = 1
) -> DataFrame:
    """Assign each climate profile a `cluster_id` using k-means on standardized features.

    Raises `RuntimeError` if k-means does not converge within `max_steps` iterations.
    """
    profiles_df = materialize(climate_profiles(daily_df))
    feature_stats = profiles_df.agg(
        *(F.array(F.avg(name), F.stddev_pop(name)) for name in PROFILE_FEATURES)
    ).first()
    scaled_features = [
        (F.col(name) - mean) / stddev
        for name, (mean, stddev) in zip(PROFILE_FEATURES, feature_stats)
        if stddev and stddev > _STDDEV_EPSILON * abs(mean)
    ]
    if not scaled_features:
        return profiles_df.withColumn("cluster_id", F.lit(0))
    features_df = profiles_df.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )
    k_means = KMeans(
        k=num_clusters,
        maxIter=max_steps + 1,
        tol=1e-4,
        seed=seed,
        predictionCol="cluster_id",
    )
    model = k_means.fit(features_df)
    if model.summary.numIter > max_steps:
        raise RuntimeError(f"The clusters haven't settled after {max_steps} steps")
    return model.transform(features_df).drop("features")
