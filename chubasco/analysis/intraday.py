"""Intraday analysis of rainfall at the time of sale, which daily averages do not capture."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, hour

from chubasco.functions.dates import HOUR_SECONDS
from chubasco.operators.asof import Timeline
from chubasco.operators.totals import share_of_group

# Readings older than this are considered stale.
READING_TTL_SECONDS = 6 * HOUR_SECONDS


def build_reading_timeline(readings: DataFrame) -> Timeline:
    """Build a per-sensor timeline of readings, breaking timestamp ties by highest id, then highest value."""
    observations = readings.withColumnsRenamed(
        {"fecha": "reading_time", "id": "reading_id", "valor": "reading_value"}
    )
    return Timeline(
        observations,
        "sensor_id",
        "reading_time",
        ["reading_id", "reading_value"],
        READING_TTL_SECONDS,
    )


def with_latest_reading(
    lines: DataFrame, store_sensors: DataFrame, timeline: Timeline
) -> DataFrame:
    """As-of join sale lines to their store's readings, adding `sensor_id`, `reading_time` and `reading_value`."""
    return timeline.join(lines, "fecha_venta", store_sensors).drop("reading_id")


def hourly_sales_by_weather(lines_with_reading: DataFrame) -> DataFrame:
    """Count sale lines by hour of day, weather and channel, with each channel's share per hour and weather."""
    weather = "CASE WHEN reading_value > 0 THEN 'wet' WHEN reading_value <= 0 THEN 'dry' ELSE 'unknown' END AS weather"
    return (
        lines_with_reading.filter("fecha_venta IS NOT NULL")
        .groupBy(
            hour("fecha_venta").alias("hour_of_day"), expr(weather), "tipo_compra_id"
        )
        .agg(count("*").alias("sales"))
        .withColumn("channel_share", share_of_group("sales", "hour_of_day", "weather"))
    )
