"""Maintain the store-to-sensor mapping table and reassign stores whose sensor has stopped reporting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import datediff, isnull, lit, to_date

from chubasco.incremental.merge import DELETED_COLUMN, MergeTable, id_range_partition
from chubasco.plans.locations import (
    identified_sensor_points,
    assign_nearest_sensor,
    store_points,
)
from chubasco.runtime import materialize
from chubasco.sources.lake import SILVER, Lake

# A sensor is active if it reported within this lookback window, which ends on the latest date of any reading.
ACTIVE_DAYS = 7

_MERGE_KEY = ["tienda_id"]


def sensor_map_table(lake: Lake) -> MergeTable:
    """Return the mapping table, with one row per store that has coordinates."""
    schema = "tienda_id bigint, sensor_id bigint, distancia_km double"
    return MergeTable(
        lake.table(SILVER, "tienda_sensor"), schema, id_range_partition("tienda_id")
    )


def active_sensors(readings: DataFrame, days: int = ACTIVE_DAYS) -> DataFrame:
    """Return the `sensor_id`s that reported in the last `days` days of the data."""
    last_seen = materialize(
        readings.groupBy("sensor_id").agg(to_date(F.max("fecha")).alias("last_day"))
    )
    return last_seen.filter(
        datediff(last_seen.agg(F.max("last_day")).scalar(), "last_day") < days
    ).select("sensor_id")


def assign_nearest(
    table: MergeTable, batch_id: str, stores: DataFrame, sensors: DataFrame
) -> None:
    """Map every store to the nearest sensor that has an id, whether active or not."""
    assignments = assign_nearest_sensor(
        store_points(stores), identified_sensor_points(sensors)
    )
    table.upsert(
        batch_id, assignments.withColumn(DELETED_COLUMN, lit(False)), _MERGE_KEY
    )


def reassign_inactive(
    table: MergeTable,
    batch_id: str,
    stores: DataFrame,
    sensors: DataFrame,
    active_sensor_ids: DataFrame,
) -> None:
    """Reassign stores from inactive sensors to the nearest active one, or delete their mapping if there is none."""
    stores_to_reassign = (
        table.read()
        .join(active_sensor_ids, "sensor_id", "left_anti")
        .select(*_MERGE_KEY)
    )
    candidates = identified_sensor_points(sensors).join(
        active_sensor_ids, "sensor_id", "left_semi"
    )
    reassignments = assign_nearest_sensor(
        store_points(stores).join(stores_to_reassign, _MERGE_KEY, "left_semi"),
        candidates,
    )
    table.upsert(
        batch_id,
        stores_to_reassign.join(reassignments, _MERGE_KEY, "left").withColumn(
            DELETED_COLUMN, isnull("sensor_id")
        ),
        _MERGE_KEY,
    )
