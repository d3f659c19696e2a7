"""Rainfall calculations that use multiple sensors. `stores` and `sensors` must have parsed coordinates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from chubasco.functions.statistics import weighted_mean
from chubasco.operators.spatial import nearest_join, radius_join
from chubasco.plans.locations import (
    identified_sensor_points,
    assign_nearest_sensor,
    store_points,
)
from chubasco.plans.readings import SENSOR_DAY
from chubasco.runtime import materialize, materialize_counted, estimate_task_count

# Locations within this radius are assumed to have the same weather.
NEIGHBOURHOOD_KM = 5.0

# Clamp distances to this minimum so that a sensor located at the store does not get infinite weight.
MIN_DISTANCE_KM = 0.1

# Enough sites that at least one nearly always reports on a given day. Affects performance only, not results.
DEFAULT_NEAREST_SITES = 6

_TYPICAL_DAYS = 100
_STORE_DAY = ["tienda_id", "fecha_dia"]


def _min_pair_distances(pairs: DataFrame, *id_cols: str) -> DataFrame:
    """Materialize each pair's minimum distance and repartition, since a later join fans out to one row per day."""
    distances, count = materialize_counted(
        pairs.groupBy(*id_cols).agg(F.min("distance_km").alias("distancia_km"))
    )
    return distances.repartition(
        estimate_task_count(pairs.sparkSession, count * _TYPICAL_DAYS), id_cols[0]
    )


def store_neighbours(
    stores: DataFrame, sensors: DataFrame, km: float = NEIGHBOURHOOD_KM
) -> DataFrame:
    """Return (`tienda_id`, `sensor_id`) pairs within `km`, deduplicated by keeping the minimum distance."""
    pairs = radius_join(store_points(stores), identified_sensor_points(sensors), km)
    return _min_pair_distances(pairs, "tienda_id", "sensor_id")


def sensor_neighbours(sensors: DataFrame, km: float = NEIGHBOURHOOD_KM) -> DataFrame:
    """Return sensor pairs within `km`, with the lower ID as `sensor_a` and the higher as `sensor_b`."""
    left, right = (
        identified_sensor_points(sensors).withColumnRenamed(
            "sensor_id", f"sensor_{side}"
        )
        for side in "ab"
    )
    return _min_pair_distances(
        radius_join(left, right, km).filter("sensor_a < sensor_b"),
        "sensor_a",
        "sensor_b",
    )


def interpolate_rainfall(neighbours: DataFrame, daily_rainfall: DataFrame) -> DataFrame:
    """Interpolate daily rainfall per store from reporting `store_neighbours`, weighted by inverse squared distance."""
    weighted = neighbours.selectExpr(
        "*", f"1 / pow(greatest(distancia_km, {MIN_DISTANCE_KM}d), 2) AS weight"
    )
    return (
        weighted.join(daily_rainfall, "sensor_id")
        .groupBy(*_STORE_DAY)
        .agg(
            expr("int(count(*)) AS sensors"),
            weighted_mean("precip_promedio", "weight").alias("rainfall"),
        )
    )


def compute_neighbour_agreement(
    neighbours: DataFrame, daily_rainfall: DataFrame
) -> DataFrame:
    """Compute agreement metrics for each `sensor_neighbours` pair over the days on which both sensors reported."""
    left, right = (
        daily_rainfall.selectExpr(
            f"sensor_id AS sensor_{side}",
            "fecha_dia",
            f"precip_promedio AS mean_{side}",
            f"precip_max > 0 AS wet_{side}",
        )
        for side in "ab"
    )
    pair_keys = ["sensor_a", "sensor_b"]
    metrics = (
        neighbours.join(left, "sensor_a")
        .join(right, ["sensor_b", "fecha_dia"])
        .groupBy(*pair_keys)
        .agg(
            expr("count(*) AS shared_days"),
            expr("avg(abs(mean_a - mean_b)) AS mean_abs_difference"),
            expr("avg(int(wet_a = wet_b)) AS wet_agreement"),
        )
    )
    return neighbours.join(metrics, pair_keys, "left").fillna({"shared_days": 0})


def find_nearest_sites(
    stores: DataFrame, sensors: DataFrame, k: int = DEFAULT_NEAREST_SITES
) -> DataFrame:
    """Return each store's `k` nearest sensor sites as `mast_lat` and `mast_lon`, with distance and rank."""
    sites = sensors.selectExpr(
        "lat", "lon", "lat AS mast_lat", "lon AS mast_lon"
    ).distinct()
    return nearest_join(store_points(stores), sites, k).drop("lat", "lon")


def with_reporting_sensor(
    selling_days: DataFrame,
    stores: DataFrame,
    sensors: DataFrame,
    nearest_sites: DataFrame,
    daily_rainfall: DataFrame,
) -> DataFrame:
    """Add the nearest reporting sensor, at any distance, to each selling day of stores with coordinates.

    `is_fallback` is true unless the sensor is among the store's nearest overall. Most days are resolved by a lookup
    in the output of `find_nearest_sites`. Unmatched days use a spatial search over that day's reporting sensors.
    """
    reporting = identified_sensor_points(sensors).join(
        daily_rainfall.select(*SENSOR_DAY), "sensor_id"
    )
    by_site_day = reporting.groupBy(
        "fecha_dia", col("lat").alias("mast_lat"), col("lon").alias("mast_lon")
    )
    nearest_sql = "min(struct(distance_km AS distancia_km, sensor_id, distance_rank > 1 AS is_fallback)) AS choice"
    lookup_matches = (
        nearest_sites.join(
            by_site_day.agg(F.min("sensor_id").alias("sensor_id")),
            ["mast_lat", "mast_lon"],
        )
        .groupBy(*_STORE_DAY)
        .agg(expr(nearest_sql))
        .select(*_STORE_DAY, "choice.*")
    )
    located_days = selling_days.select(*_STORE_DAY).join(
        store_points(stores), "tienda_id"
    )
    store_days = materialize(located_days.join(lookup_matches, _STORE_DAY, "left"))

    unmatched = store_days.filter("sensor_id IS NULL").select(*_STORE_DAY, "lat", "lon")
    candidates = materialize(
        reporting.join(unmatched.select("fecha_dia").distinct(), "fecha_dia")
    )
    fallbacks = assign_nearest_sensor(
        unmatched, candidates, by=["fecha_dia"]
    ).withColumn("is_fallback", lit(True))
    return (
        store_days.filter("sensor_id IS NOT NULL")
        .unionByName(unmatched.join(fallbacks, _STORE_DAY, "left"))
        .join(daily_rainfall, list(SENSOR_DAY), "left")
        .select(
            *_STORE_DAY, "sensor_id", "distancia_km", "precip_promedio", "is_fallback"
        )
    )
