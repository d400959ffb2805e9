"""Cluster detectors by their daily traffic profile."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewise.operators.forecasting import hourly_series
from lanewise.schema import DEFAULT_SEED, DEFAULT_YEAR
from lanewise.sources.workspace import checkpoint

_MAX_STARTS = 5


def build_daily_profiles(readings: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Return each detector's mean volume for the 24 hours of the day, normalized to sum to 1.

    Detectors with no readings for some hour of the day, or with no traffic, are excluded.
    """
    means = ", ".join(
        f"avg(actual) filter (where hour_of_day = {hour})" for hour in range(24)
    )
    return (
        hourly_series(readings, year)
        .groupBy("detector_id")
        .agg(F.expr(f"array({means}) as means"))
        .withColumn(
            "whole_day", F.expr("aggregate(means, 0d, (total, mean) -> total + mean)")
        )
        .filter("whole_day > 0")
        .selectExpr(
            "detector_id", "transform(means, mean -> mean / whole_day) as profile"
        )
    )


def _k_means(vectors: DataFrame, k: int, seed: int) -> tuple[DataFrame, list[int]]:
    """Return the rows with a cluster ``prediction``, and cluster IDs sorted by min detector ID."""
    # Unlike the default solver, the row solver handles fewer than k distinct profiles.
    kmeans = KMeans(k=k, seed=seed, maxIter=200, tol=1e-6, solver="row")
    clustered = kmeans.fit(vectors).transform(vectors)
    min_ids = (
        clustered.groupBy("prediction")
        .agg(F.min("detector_id").alias("first"))
        .collect()
    )
    return clustered, [
        row.prediction for row in sorted(min_ids, key=lambda row: row.first)
    ]


def traffic_pattern_clusters(
    readings: DataFrame, year: int = DEFAULT_YEAR, k: int = 4, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return the output of ``build_daily_profiles`` with a k-means ``cluster`` column.

    Clusters are numbered from 0 in order of their minimum detector ID.
    """
    # K-means makes many passes, so size the partitions for the profiles rather than the readings.
    rebalanced = build_daily_profiles(readings, year).hint("rebalance", "detector_id")
    profiles = checkpoint(rebalanced.sortWithinPartitions("detector_id"))
    expected_clusters = profiles.select("profile").distinct().limit(k).count()
    if expected_clusters < 2:
        return profiles.withColumn("cluster", F.lit(0))
    vectors = profiles.withColumn("features", array_to_vector(F.col("profile")))
    # A poor initialization can leave a cluster empty, so retry with a different seed.
    for attempt in range(_MAX_STARTS):
        clustered, cluster_ids = _k_means(vectors, k, seed + attempt)
        if len(cluster_ids) == expected_clusters:
            break
    else:
        raise RuntimeError(
            f"None of {_MAX_STARTS} starts of k-means gave {expected_clusters} groups."
        )
    cluster = F.array_position(F.lit(cluster_ids), F.col("prediction")) - 1
    return clustered.select(
        "detector_id", "profile", cluster.cast("int").alias("cluster")
    )
