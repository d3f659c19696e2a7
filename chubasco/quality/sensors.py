"""Sensor data-quality checks: outages, outliers and rainfall coverage of sales."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, isnull, lead, to_date

from chubasco.functions.dates import DAY_SECONDS, seconds_between
from chubasco.operators.ranking import values_at_ranks
from chubasco.operators.totals import share_of_group
from chubasco.plans.readings import READING_COLUMNS
from chubasco.runtime import materialize_lookup, materialize

# A reading is a spike if it exceeds this multiple of the upper quartile of its sensor's positive readings.
SPIKE_FACTOR = 8


def reporting_days(readings: DataFrame, *aggregates: Column) -> DataFrame:
    """Return the `first` and `last` reading timestamps per sensor and day, plus any extra `aggregates`.

    A gap of more than a day always crosses a day boundary, so this grain captures every outage at any sampling rate.
    """
    grouped = readings.groupBy("sensor_id", to_date("fecha").alias("fecha_dia"))
    return grouped.agg(
        F.min("fecha").alias("first"), F.max("fecha").alias("last"), *aggregates
    ).drop("fecha_dia")


def find_reporting_gaps(sensor_days: DataFrame) -> DataFrame:
    """Return the gap after each `reporting_days` row, from `silent_from` to `heard_again` (null if still open)."""
    next_time = lead("first").over(Window.partitionBy("sensor_id").orderBy("first"))
    return (
        sensor_days.withColumn("heard_again", next_time)
        .withColumnRenamed("last", "silent_from")
        .drop("first")
    )


def detect_outages(readings: DataFrame) -> DataFrame:
    """Find gaps of more than a day. Ongoing gaps are flagged `is_open` and end at the latest reading of any sensor."""
    days = materialize(reporting_days(readings))
    gaps = find_reporting_gaps(days).withColumn(
        "silent_to", coalesce("heard_again", days.agg(F.max("last")).scalar())
    )
    return gaps.select(
        "sensor_id",
        "silent_from",
        "silent_to",
        seconds_between(col("silent_from"), col("silent_to")).alias("silent_seconds"),
        isnull("heard_again").alias("is_open"),
    ).filter(col("silent_seconds") > DAY_SECONDS)


def detect_outliers(
    readings: DataFrame, spike_factor: float = SPIKE_FACTOR
) -> DataFrame:
    """Find readings below zero or above `spike_factor` times the sensor's exact upper quartile of positive values."""
    nonzero = materialize(readings.filter("valor != 0").select(*READING_COLUMNS))
    ranks = {"upper_quartile": expr("(3 * total + 3) div 4")}
    quartiles = materialize_lookup(
        values_at_ranks(nonzero.filter("valor > 0"), ["sensor_id"], "valor", ranks)
    )
    reason = f"CASE WHEN valor < 0 THEN 'negative' WHEN valor > {spike_factor} * upper_quartile THEN 'spike' END"
    flagged = nonzero.join(quartiles, "sensor_id", "left").selectExpr(
        *READING_COLUMNS, *ranks, f"{reason} AS reason"
    )
    return flagged.filter("reason IS NOT NULL")


def rainfall_coverage(fact_counts: DataFrame, stores: DataFrame) -> DataFrame:
    """Count fact rows by store and outcome, which is either `modelled` or the first matching exclusion reason."""
    outcome = """CASE
        WHEN listed IS NULL THEN 'unknown_store'
        WHEN fecha_dia IS NULL THEN 'no_date'
        WHEN distancia_km IS NULL THEN 'no_location'
        WHEN precip_promedio IS NULL THEN 'no_rainfall'
        WHEN region_id IS NULL OR tamano_id IS NULL OR tipo_compra_id IS NULL THEN 'missing_attribute'
        ELSE 'modelled'
    END AS outcome"""
    return (
        fact_counts.join(
            stores.selectExpr("tienda_id", "true AS listed"), "tienda_id", "left"
        )
        .groupBy("tienda_id", expr(outcome))
        .agg(F.sum("fact_rows").alias("fact_rows"))
        .withColumn("share", share_of_group("fact_rows", "tienda_id"))
    )
