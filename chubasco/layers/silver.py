"""Silver layer: stores and sensors with valid coordinates, and sale lines enriched with weather. Built from Bronze."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from chubasco.plans import clean_sales, locations, readings, sales
from chubasco.runtime import run_concurrently, materialize, scratch_scope
from chubasco.sources.lake import BRONZE, SILVER, Lake

STORES = "tiendas_clean"
SENSORS = "sensores_clean"
SALES = "ventas_sensores_cruzado"
TABLES = (STORES, SENSORS, SALES)
CLEAN_SALES = "ventas_clean"
QUARANTINED_SALES = "ventas_cuarentena"
SOURCES = ("ventas", "ticket", "tiendas", "ubicacion_sensores", "sensor_eventos")


def build_stores(lake: Lake) -> DataFrame:
    """Write the stores that have valid coordinates."""
    return lake.build(
        SILVER,
        STORES,
        lambda: locations.filter_valid_locations(lake.read(BRONZE, "tiendas")),
    )


def build_sensors(lake: Lake) -> DataFrame:
    """Write the sensors that have valid coordinates."""
    return lake.build(
        SILVER,
        SENSORS,
        lambda: locations.filter_valid_locations(
            lake.read(BRONZE, "ubicacion_sensores")
        ),
    )


def daily_rainfall(lake: Lake) -> DataFrame:
    """Aggregate the Bronze readings into rainfall per sensor and day."""
    return readings.daily_rainfall(
        readings.clean_readings(lake.read(BRONZE, "sensor_eventos"))
    )


def _enriched_sales(lake: Lake) -> DataFrame:
    def find_nearest_sensors() -> DataFrame:
        stores_df, sensors_df = run_concurrently(
            lake.spark, [partial(build_stores, lake), partial(build_sensors, lake)]
        )
        return sales.select_sensor_attributes(
            locations.nearest_sensors(stores_df, sensors_df)
        )

    headers_df = lake.read(BRONZE, "ventas")
    lines_df = lake.read(BRONZE, "ticket")
    return sales.enrich_lines(
        headers_df, lines_df, find_nearest_sensors, partial(daily_rainfall, lake)
    )


def build_silver(lake: Lake) -> DataFrame:
    """Write the three Silver tables and return the stored enriched sales table."""
    return lake.build(SILVER, SALES, partial(_enriched_sales, lake))


def build_clean_sales(lake: Lake) -> list[DataFrame]:
    """Write one clean sale per invoice, quarantine the remaining sales, and return both stored tables."""
    with scratch_scope():
        source_dfs = (
            lake.read(BRONZE, name) for name in ("ventas", "ticket", "tiendas")
        )
        classified_df = materialize(clean_sales.classify_sales(*source_dfs))
        is_clean = col("status") == clean_sales.CLEAN
        builders = {
            CLEAN_SALES: partial(classified_df.where, is_clean),
            QUARANTINED_SALES: partial(classified_df.where, ~is_clean),
        }
        return run_concurrently(
            lake.spark,
            (
                partial(lake.build, SILVER, *table_spec)
                for table_spec in builders.items()
            ),
        )
