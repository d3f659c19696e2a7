"""Sensor network queries over the datasets in a source directory."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import min_by, rank

from chubasco.functions.geo import haversine_km
from chubasco.network import layout, rainfall
from chubasco.plans import locations
from chubasco.plans.views import Views
from chubasco.runtime import materialize_all, run_with_lookups


def nearest_sensor(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each store's nearest rain sensors by great-circle distance, including ties."""
    return Views.of(spark, source_dir).nearest_sensors()


def single_nearest_sensor(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return exactly one nearest sensor with a non-null ID per store, so joins do not duplicate sales rows."""
    views = Views.of(spark, source_dir)
    stores = locations.store_points(views.stores())
    sensors = locations.identified_sensor_points(views.sensors())
    return locations.assign_nearest_sensor(stores, sensors)


def store_sensor_distances(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return all store-sensor pairs within 5 km of each other."""
    views = Views.of(spark, source_dir)
    return layout.find_sensors_within_radius(views.stores(), views.sensors())


def nearby_sensor_ranks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank the sensors within 5 km of each store by distance. Ties share a rank."""
    distance_window = Window.partitionBy("tienda_id").orderBy("distancia_km")
    return store_sensor_distances(spark, source_dir).withColumn(
        "distance_rank", rank().over(distance_window)
    )


def ranked_sensors_per_store(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each store's three nearest sensors: the primary sensor and its fallbacks."""
    views = Views.of(spark, source_dir)
    return layout.rank_nearest_sensors(views.stores(), views.sensors())


def sensor_displacements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the distance from each sensor registration to that sensor's first registered location."""
    sensors = (
        Views.of(spark, source_dir)
        .sensors()
        .selectExpr("_id AS sensor_doc_id", "id AS sensor_id", "lat", "lon")
    )
    first_coords = (
        min_by(coord, "sensor_doc_id").alias(f"first_{coord}")
        for coord in ("lat", "lon")
    )
    first_locations = sensors.groupBy("sensor_id").agg(*first_coords)
    moved_km = haversine_km("first_lat", "first_lon", "lat", "lon").alias("moved_km")
    return sensors.join(first_locations, "sensor_id").select(
        "sensor_doc_id", "sensor_id", moved_km
    )


def store_rainfall_interpolated(spark: SparkSession, source_dir: str) -> DataFrame:
    """Interpolate each store's daily rainfall from all sensors within 5 km using inverse distance weighting."""
    views = Views.of(spark, source_dir)
    build_neighbours = partial(
        rainfall.store_neighbours, views.stores(), views.sensors()
    )
    inputs = run_with_lookups(spark, build_neighbours, views.daily_rainfall)
    return rainfall.interpolate_rainfall(*inputs)


def sensor_neighbour_agreement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute rainfall agreement metrics for each pair of sensors within 5 km of each other."""
    views = Views.of(spark, source_dir)
    inputs = run_with_lookups(
        spark, lambda: rainfall.sensor_neighbours(views.sensors()), views.daily_rainfall
    )
    return rainfall.compute_neighbour_agreement(*inputs)


def rainfall_fallback_sensor(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each store's selling days with the nearest sensor that reported on each day."""
    views = Views.of(spark, source_dir)
    stores, sensors = views.stores(), views.sensors()
    selling_days, nearest_sites, daily_rainfall = materialize_all(
        spark,
        views.selling_days,
        lambda: rainfall.find_nearest_sites(stores, sensors),
        views.daily_rainfall,
    )
    return rainfall.with_reporting_sensor(
        selling_days, stores, sensors, nearest_sites, daily_rainfall
    )


def store_zones(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster nearby stores into weather zones."""
    return layout.assign_store_zones(Views.of(spark, source_dir).stores())


def sensor_site_planning(spark: SparkSession, source_dir: str) -> DataFrame:
    """Select stores as new sensor sites so that every store has a sensor within 2 km."""
    views = Views.of(spark, source_dir)
    return layout.plan_sensor_sites(views.stores(), views.sensors())
