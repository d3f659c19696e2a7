"""Match stores to their nearest sensors. `stores` and `sensors` must have parsed `lat` and `lon` columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chubasco.functions.geo import bearing_degrees
from chubasco.operators.columns import parse_coordinates
from chubasco.operators.spatial import nearest_join


def filter_valid_locations(df: DataFrame) -> DataFrame:
    """Keep the stores or sensors with a valid `ubicacion`, adding `lat` and `lon`."""
    return parse_coordinates(df, "ubicacion")


def store_points(stores: DataFrame) -> DataFrame:
    """Select each store's `tienda_id` and coordinates."""
    return stores.selectExpr("id AS tienda_id", "lat", "lon")


def identified_sensor_points(sensors: DataFrame) -> DataFrame:
    """Return distinct `sensor_id` and coordinate rows, excluding null ids, which readings cannot reference."""
    return (
        sensors.filter("id IS NOT NULL")
        .selectExpr("id AS sensor_id", "lat", "lon")
        .distinct()
    )


def nearest_sensors(stores: DataFrame, sensors: DataFrame) -> DataFrame:
    """Return one row per store and nearest sensor, keeping all ties."""
    pairs = nearest_join(
        stores.selectExpr(
            "id AS tienda_id", "ubicacion AS tienda_ubicacion", "lat", "lon"
        ),
        sensors.selectExpr("id AS sensor_id", "name AS sensor_nombre", "lat", "lon"),
    )
    renames = {"lat": "tienda_lat", "lon": "tienda_lon", "distance_km": "distancia_km"}
    return pairs.drop("distance_rank").withColumnsRenamed(renames)


def sensor_bearings(stores: DataFrame, sensors: DataFrame) -> DataFrame:
    """Return the distance and `bearing` from each store to its nearest sensors."""
    sensor_points = sensors.selectExpr(
        "id AS sensor_id", "lat", "lon", "lat AS sensor_lat", "lon AS sensor_lon"
    )
    pairs = nearest_join(store_points(stores), sensor_points).withColumnRenamed(
        "distance_km", "distancia_km"
    )
    bearing = bearing_degrees("lat", "lon", "sensor_lat", "sensor_lon")
    return pairs.select(
        "tienda_id", "sensor_id", "distancia_km", bearing.alias("bearing")
    )


def assign_nearest_sensor(
    points: DataFrame, sensor_points: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return the nearest `sensor_id` and its `distancia_km` for each store point, breaking ties by lowest id.

    With `by`, a store point only matches sensor points with the same values in those columns.
    """
    min_sensor_id = F.min("sensor_id").alias("sensor_id")
    deduplicated_sensors = sensor_points.groupBy(*by, "lat", "lon").agg(min_sensor_id)
    pairs = nearest_join(points, deduplicated_sensors, by=by)
    return pairs.groupBy("tienda_id", *by).agg(
        min_sensor_id, F.min("distance_km").alias("distancia_km")
    )


def store_sensors(stores: DataFrame, sensors: DataFrame) -> DataFrame:
    """Assign each store the lowest `sensor_id` among its nearest sensors, or null if none of them has an id."""
    sensor_points = sensors.selectExpr("id AS sensor_id", "lat", "lon")
    return assign_nearest_sensor(store_points(stores), sensor_points).select(
        "tienda_id", "sensor_id"
    )
