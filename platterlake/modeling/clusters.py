"""Find common degradation patterns by running k-means on drive error profiles.

Most drives have no errors, so clustering runs on distinct profiles weighted by drive count. K-means needs
restarts to avoid a poor local optimum. Spark ML runs them concurrently over all profiles, and the best result is
then refined until no cluster is empty and the assignments converge.
"""

from concurrent.futures import ThreadPoolExecutor

import numpy as np
from pyspark import inheritable_thread_target
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platterlake.functions.sensors import SECTOR_COUNTERS, log_count
from platterlake.operators.reports import SERIAL, get_valid_reports
from platterlake.sources import storage

_NUM_RESTARTS = 10
# Restarts only need approximate centroids, since the best result is refined afterwards.
_RESTART_PASSES, _RESTART_TOLERANCE = 20, 0.01
_MAX_ITERATIONS = 300
# Refinement stops once at most this fraction of drives would still change cluster.
_CONVERGENCE_TOLERANCE = 0.002


def cluster_drives_by_health(
    raw: DataFrame, num_clusters: int = 5, seed: int = 0
) -> DataFrame:
    """Return each drive's ``severity``, ``cluster`` (0 is the healthiest) and ``distance`` from the cluster mean.

    A profile is ``ln(1 + x)`` of the drive's maximum for each sector counter; severity is the sum of those values.
    """
    drives = storage.materialize(
        get_valid_reports(raw)
        .groupBy(SERIAL)
        .agg(*(log_count(F.max(name)).alias(name) for name in SECTOR_COUNTERS))
    )
    with storage.scratch_folder(raw.sparkSession, "profiles") as scratch:
        profiles = drives.groupBy(*SECTOR_COUNTERS).agg(F.count("*").alias("weight"))
        profiles = storage.materialize(profiles, f"{scratch}/profiles")
        num_profiles = profiles.count()
        if num_profiles > num_clusters:
            initial_centroids = _fit_initial_centroids(profiles, num_clusters, seed)
        else:
            initial_centroids = np.array(
                profiles.select(*SECTOR_COUNTERS).orderBy(*SECTOR_COUNTERS).collect()
            )
        centroids, means = (
            _refine_centroids(profiles, initial_centroids, num_clusters)
            if num_profiles
            else [np.zeros((1, len(SECTOR_COUNTERS)))] * 2
        )

    severity_order = np.argsort(means.sum(axis=1), kind="stable")
    severity_rank = F.lit(np.argsort(severity_order).tolist())[
        _nearest_centroid(centroids)["index"]
    ]
    squared_distances = F.array(*map(_squared_distance, means[severity_order]))
    assigned = drives.withColumn("cluster", severity_rank)
    severity = sum(map(F.col, SECTOR_COUNTERS)).alias("severity")
    return assigned.select(
        SERIAL,
        severity,
        "cluster",
        F.sqrt(squared_distances[F.col("cluster")]).alias("distance"),
    )


def _squared_distance(centre: np.ndarray) -> Column:
    return sum(
        (F.col(name) - coord) * (F.col(name) - coord)
        for name, coord in zip(SECTOR_COUNTERS, centre.tolist())
    )


def _nearest_centroid(centroids: np.ndarray) -> Column:
    candidates = (
        F.struct(_squared_distance(c).alias("gap"), F.lit(i).alias("index"))
        for i, c in enumerate(centroids)
    )
    return F.array_min(F.array(*candidates))


def _weighted_mean_aggs() -> list[Column]:
    means = (
        F.sum(F.col(name) * F.col("weight")) / F.sum("weight")
        for name in SECTOR_COUNTERS
    )
    return [F.sum("weight").alias("weight"), F.array(*means).alias("mean")]


def _fit_initial_centroids(
    profiles: DataFrame, num_clusters: int, seed: int
) -> np.ndarray:
    points = profiles.select(
        array_to_vector(F.array(*SECTOR_COUNTERS)).alias("features"), "weight"
    )

    @inheritable_thread_target(profiles.sparkSession)
    def fit(restart: int) -> KMeansModel:
        params = {
            "maxIter": _RESTART_PASSES,
            "tol": _RESTART_TOLERANCE,
            "seed": seed * _NUM_RESTARTS + restart,
        }
        # The default initialization can find fewer than k centroids when distances are skewed, which fails the fit.
        return KMeans(
            k=num_clusters, weightCol="weight", initMode="random", **params
        ).fit(points)

    with ThreadPoolExecutor(_NUM_RESTARTS) as pool:
        best_model = min(
            pool.map(fit, range(_NUM_RESTARTS)),
            key=lambda model: model.summary.trainingCost,
        )
    return np.array(best_model.clusterCenters())


def _refine_centroids(
    profiles: DataFrame, centroids: np.ndarray, num_clusters: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run Lloyd's algorithm on all profiles. Return the centroids used for assignment and the resulting means."""
    previous_centroids = None
    for _ in range(_MAX_ITERATIONS):
        is_reassigned = (
            F.lit(True)
            if previous_centroids is None
            else F.col("nearest.index")
            != _nearest_centroid(previous_centroids)["index"]
        )
        stats = (
            profiles.withColumn("nearest", _nearest_centroid(centroids))
            .groupBy("nearest.index")
            .agg(
                *_weighted_mean_aggs(),
                F.sum(F.when(is_reassigned, F.col("weight")).otherwise(0)).alias(
                    "moved"
                ),
                F.max(
                    F.struct("nearest.gap", F.array(*SECTOR_COUNTERS).alias("profile"))
                ).alias("farthest"),
                F.count("*").alias("profiles"),
            )
            .collect()
        )
        stats.sort(key=lambda cluster: cluster["index"])
        means = np.array([cluster.mean for cluster in stats])
        split_candidates = [
            cluster.farthest for cluster in stats if cluster.profiles > 1
        ]
        if len(stats) < num_clusters and split_candidates:
            previous_centroids = None
            centroids = np.vstack([means, max(split_candidates).profile])
        elif len(stats) < len(centroids):
            previous_centroids, centroids = None, means
        elif sum(cluster.moved for cluster in stats) <= _CONVERGENCE_TOLERANCE * sum(
            cluster.weight for cluster in stats
        ):
            return previous_centroids, centroids
        elif np.allclose(means, centroids, rtol=0, atol=1e-12):
            return centroids, means
        else:
            previous_centroids, centroids = centroids, means
    raise RuntimeError(f"The clusters did not settle in {_MAX_ITERATIONS} passes")
