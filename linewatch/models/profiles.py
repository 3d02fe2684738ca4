"""K-means clustering of subscribers by their time-of-day download profile."""

import logging

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    avg,
    col,
    collect_list,
    count,
    expr,
    lit,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from linewatch.functions.columns import to_wide_decimal
from linewatch.functions.times import DAY
from linewatch.network import SUBSCRIBER_KEYS

log = logging.getLogger(__name__)

SLOTS_PER_DAY = 8
CENTRES_SCHEMA = "cluster int, centre array<double>, subscribers bigint"
INIT_SAMPLE_SIZE = 1_024
MAX_ITERATIONS = 100
CONVERGENCE_TOLERANCE = 1e-6


def daily_profiles(downloads: DataFrame) -> DataFrame:
    """Compute each subscriber's mean rate per time-of-day slot, normalized to sum to 1.

    Only subscribers with readings in every slot and a positive total are included.
    """
    slot_means = (
        downloads.groupBy(
            *SUBSCRIBER_KEYS,
            expr(f"clock % {DAY} div {DAY // SLOTS_PER_DAY}").alias("slot"),
        )
        .agg(
            count("*").alias("readings"),
            (F.sum(to_wide_decimal("download_bps")).cast("double") / count("*")).alias(
                "mean"
            ),
        )
        .groupBy(*SUBSCRIBER_KEYS)
        .agg(
            F.sum("readings").alias("readings"),
            sort_array(collect_list(struct("slot", "mean")))["mean"].alias("means"),
        )
        .withColumn("total", _array_sum(col("means")))
    )
    profile = transform("means", lambda mean: mean / col("total")).alias("profile")
    return slot_means.where(
        (size("means") == SLOTS_PER_DAY) & (col("total") > 0)
    ).select(*SUBSCRIBER_KEYS, "readings", profile)


def fit_centres(profiles: DataFrame, num_clusters: int, num_restarts: int) -> DataFrame:
    """Run k-means over all profiles and return the cluster centres.

    Fewer than `num_clusters` are returned if there are too few distinct profiles. Initialization samples by key
    hash and the means are exact, so the result does not depend on partitioning or row order.
    """
    centres = _init_centres(profiles, num_clusters, num_restarts)
    for _ in range(MAX_ITERATIONS):
        cluster_means = _mean_profiles(
            _with_nearest_cluster(profiles, dict(enumerate(centres)))
        )
        updated_centres = dict(cluster_means.select("cluster", "centre").collect())
        previous_centres, centres = centres, [
            updated_centres.get(cluster, centre)
            for cluster, centre in enumerate(centres)
        ]
        if np.allclose(previous_centres, centres, rtol=0, atol=CONVERGENCE_TOLERANCE):
            return cluster_means
    log.warning(
        "The cluster centres were still moving after %d passes.", MAX_ITERATIONS
    )
    return cluster_means


def assign_clusters(profiles: DataFrame, centres: DataFrame) -> DataFrame:
    """Add each profile's nearest `cluster` in a fitted model and the Euclidean `distance` to its centre."""
    return _with_nearest_cluster(
        profiles, dict(centres.select("cluster", "centre").collect())
    )


def _init_centres(
    profiles: DataFrame, num_clusters: int, num_restarts: int
) -> list[list[float]]:
    """Return the best centres from several k-means++ runs on the subscribers with the lowest key hashes.

    The sample is supplemented with distinct profiles, in case the sampled profiles are all identical.
    """
    sampled_rows = (
        profiles.orderBy(xxhash64(*SUBSCRIBER_KEYS), *SUBSCRIBER_KEYS)
        .select("profile")
        .take(INIT_SAMPLE_SIZE)
    )
    distinct_rows = (
        profiles.select("profile")
        .distinct()
        .orderBy(xxhash64("profile"))
        .take(num_clusters + 1)
    )
    if len(distinct_rows) <= num_clusters:
        return sorted(row.profile for row in distinct_rows)
    points = np.array([row.profile for row in sampled_rows + distinct_rows])
    rng = np.random.default_rng(0)

    def squared_distances(centres: np.ndarray) -> np.ndarray:
        return ((points[:, None] - centres) ** 2).sum(axis=2)

    def run_kmeans() -> np.ndarray:
        centres = rng.choice(points, 1)
        while len(centres) < num_clusters:
            min_sq_distances = squared_distances(centres).min(axis=1)
            centres = np.vstack(
                [
                    centres,
                    rng.choice(points, p=min_sq_distances / min_sq_distances.sum()),
                ]
            )
        for _ in range(MAX_ITERATIONS):
            assignments = squared_distances(centres).argmin(axis=1)
            for cluster in np.unique(assignments):
                centres[cluster] = points[assignments == cluster].mean(axis=0)
        return centres

    candidates = [run_kmeans() for _ in range(num_restarts)]
    return sorted(
        min(
            candidates, key=lambda centres: squared_distances(centres).min(axis=1).sum()
        ).tolist()
    )


def _with_nearest_cluster(
    profiles: DataFrame, centres: dict[int, list[float]]
) -> DataFrame:
    def distance_to(centre: list[float]) -> Column:
        return sqrt(
            _array_sum(zip_with("profile", lit(centre), lambda a, b: (a - b) * (a - b)))
        )

    candidates = [
        struct(distance_to(centre), lit(cluster)) for cluster, centre in centres.items()
    ]
    nearest = array_min(
        array(*candidates).cast("array<struct<distance: double, cluster: int>>")
    )
    return profiles.withColumn("nearest", nearest).select(
        *profiles.columns, "nearest.cluster", "nearest.distance"
    )


def _mean_profiles(clustered: DataFrame) -> DataFrame:
    """Average the profiles in each cluster. Decimal sums are order-independent, so the centres are reproducible."""
    means = [
        avg(col("profile")[slot].cast("decimal(20,18)")).cast("double")
        for slot in range(SLOTS_PER_DAY)
    ]
    return clustered.groupBy("cluster").agg(
        array(*means).alias("centre"), count("*").alias("subscribers")
    )


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)
