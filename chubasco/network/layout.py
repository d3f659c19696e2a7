"""Spatial relationships between stores and sensors. Both inputs must have parsed coordinates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from chubasco.network.rainfall import NEIGHBOURHOOD_KM
from chubasco.operators.proximity import (
    cluster_by_distance,
    assign_nearest_centre,
    select_independent_set,
)
from chubasco.operators.spatial import nearest_join, radius_join
from chubasco.plans.locations import assign_nearest_sensor, store_points
from chubasco.runtime import materialize

BACKUP_SENSORS = 3

# Stores within this distance of each other belong to the same zone.
ZONE_LINK_KM = 3.0

# Every store should have a sensor within this radius.
COVERAGE_KM = 2.0


def _select_sensor_points(sensors: DataFrame) -> DataFrame:
    return sensors.selectExpr("_id AS sensor_doc_id", "id AS sensor_id", "lat", "lon")


def _drop_coordinates(pairs: DataFrame) -> DataFrame:
    return pairs.drop("lat", "lon").withColumnRenamed("distance_km", "distancia_km")


def find_sensors_within_radius(
    stores: DataFrame, sensors: DataFrame, radius_km: float = NEIGHBOURHOOD_KM
) -> DataFrame:
    """Return all (store, sensor document) pairs at most `radius_km` apart."""
    return _drop_coordinates(
        radius_join(store_points(stores), _select_sensor_points(sensors), radius_km)
    )


def rank_nearest_sensors(
    stores: DataFrame, sensors: DataFrame, k: int = BACKUP_SENSORS
) -> DataFrame:
    """Return each store's `k` nearest sensor documents, with no distance limit. Ties can yield more than `k` rows."""
    return _drop_coordinates(
        nearest_join(store_points(stores), _select_sensor_points(sensors), k)
    )


def assign_store_zones(stores: DataFrame, radius_km: float = ZONE_LINK_KM) -> DataFrame:
    """Assign zones as connected components of stores linked within `radius_km`. The zone id is its lowest store id."""
    clustered = materialize(cluster_by_distance(store_points(stores), radius_km))
    zone_aggs = F.min("tienda_id").alias("zone_id"), count("*").alias("zone_stores")
    zones = materialize(clustered.groupBy("cluster").agg(*zone_aggs))
    return clustered.join(zones, "cluster").select(
        "tienda_id", "zone_id", "zone_stores", "neighbours"
    )


def plan_sensor_sites(
    stores: DataFrame, sensors: DataFrame, radius_km: float = COVERAGE_KM
) -> DataFrame:
    """Select well-spaced sites among stores with no sensor within `radius_km`, and assign each such store its nearest."""
    points = store_points(stores)
    current_distances = assign_nearest_sensor(
        points, _select_sensor_points(sensors)
    ).selectExpr("tienda_id", "distancia_km AS current_km")
    uncovered = materialize(
        points.join(current_distances, "tienda_id", "left").filter(
            f"current_km IS NULL OR current_km > {radius_km}"
        )
    )
    sites = select_independent_set(uncovered, "tienda_id", radius_km).withColumnRenamed(
        "tienda_id", "site_id"
    )
    return assign_nearest_centre(uncovered, sites, "site_id", radius_km).selectExpr(
        "tienda_id", "current_km", "site_id", "distance_km AS site_km"
    )
