"""Store segmentation by day-of-week demand profile, for planning weekday promotions."""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, get, lit

from chubasco.functions.dates import WEEKDAYS
from chubasco.runtime import materialize

NUM_SEGMENTS = 4
SEED = 42

# Maximum centroid shift at convergence. A store can be at most twice this much closer to another centroid than its own.
CONVERGENCE_TOLERANCE = 0.002

Centroid = list[float]


def weekday_profiles(selling_days: DataFrame) -> DataFrame:
    """Compute the share of each store's sale lines on each day of the week, from Sunday to Saturday."""
    shares = ", ".join(
        f"sum(if(dayofweek(fecha_dia) = {day}, lines, 0)) / sum(lines)"
        for day in WEEKDAYS
    )
    return selling_days.groupBy("tienda_id").agg(expr(f"array({shares}) AS profile"))


def _centroid_distances(centroids: list[Centroid]) -> Column:
    squared_distances = (
        " + ".join(f"pow(profile[{i}] - {x!r}d, 2)" for i, x in enumerate(c))
        for c in centroids
    )
    return expr(
        f"array({', '.join(f'sqrt({squared})' for squared in squared_distances)})"
    )


def _assign_clusters(profiles: DataFrame, centroids: list[Centroid]) -> DataFrame:
    return profiles.withColumn("distances", _centroid_distances(centroids)).selectExpr(
        *profiles.columns,
        "array_min(distances) AS gap",
        "int(array_position(distances, gap)) - 1 AS cluster",
    )


def _starting_centres(profiles: DataFrame, num_clusters: int) -> list[Centroid]:
    if num_clusters < 2:
        return [[0.0] * len(WEEKDAYS)]
    vectors = profiles.select(array_to_vector(col("profile")).alias("features"))
    model = KMeans(
        k=num_clusters, seed=SEED, tol=CONVERGENCE_TOLERANCE / 2, maxIter=100
    ).fit(vectors)
    return [centroid.tolist() for centroid in model.clusterCenters()]


def cluster_demand_profiles(
    profiles: DataFrame, num_segments: int = NUM_SEGMENTS, most_steps: int = 200
) -> DataFrame:
    """Cluster the profiles with k-means. Segments are numbered from 1 in order of their lowest store id.

    MLlib does the initial fit, but may leave a cluster empty or stop early. Additional Lloyd iterations
    reinitialize each empty cluster at the store farthest from its centroid and run until convergence.
    """
    profiles = materialize(profiles)
    num_clusters = len(profiles.select("profile").distinct().take(num_segments))
    centroids = _starting_centres(profiles, num_clusters)
    mean_profile = expr(
        f"array({', '.join(f'avg(profile[{day - 1}])' for day in WEEKDAYS)}) AS mean"
    )
    for _ in range(most_steps):
        assigned = _assign_clusters(profiles, centroids)
        clusters = sorted(
            assigned.groupBy("cluster")
            .agg(F.min("tienda_id").alias("lowest"), mean_profile)
            .collect()
        )
        means = [cluster.mean for cluster in clusters]
        if len(means) < num_clusters:
            centroids = [
                *means,
                _assign_clusters(profiles, means)
                .orderBy(desc("gap"), "tienda_id")
                .first()
                .profile,
            ]
        elif all(
            math.dist(old, new) <= CONVERGENCE_TOLERANCE
            for old, new in zip(centroids, means)
        ):
            break
        else:
            centroids = means
    else:
        raise ArithmeticError(f"The segments did not settle in {most_steps} steps.")

    min_store_ids = sorted(cluster.lowest for cluster in clusters)
    segment_ids = lit(
        [min_store_ids.index(cluster.lowest) + 1 for cluster in clusters]
    ).cast("array<int>")
    return assigned.select(
        *profiles.columns,
        get(segment_ids, "cluster").alias("segment"),
        get(_centroid_distances(means or centroids), "cluster").alias(
            "centre_distance"
        ),
    )
