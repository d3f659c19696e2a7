"""Hourly sales model: store baseline * hour-of-week factor * rain factor.

This is a Poisson regression, fitted by iterative scaling. Store baselines stay on the executors. Only aggregates per
hour of the week and rain category are collected to the driver.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, get, hour, lit, weekday, when

from chubasco.model.evaluation import split_by_time
from chubasco.operators.asof import Timeline
from chubasco.runtime import materialize

HOLDOUT_DAYS = 7

_HOURS_PER_WEEK = 7 * 24
_DRY, _UNKNOWN, _LIGHT, _HEAVY = _RAIN_KINDS = range(4)
_HEAVY_RAIN_THRESHOLD_MM = 2.5

# Pseudo-count, in sales lines, that shrinks every factor towards one.
_PRIOR_LINES = 1

# Stores have nearly the same opening hours, so baselines and factors are weakly coupled and converge in a few passes.
_PASSES = 4
_STEPS_PER_PASS = 20


def build_store_hours(
    panel: DataFrame, hourly_lines: DataFrame, timeline: Timeline
) -> DataFrame:
    """Expand each store-day of the panel into 24 rows with hourly `sales` and `rain` as of the start of the hour."""
    hours = panel.selectExpr(
        "tienda_id", "fecha_dia", "sensor_id", "explode(sequence(0, 23)) AS hour"
    )
    hours = hours.withColumn(
        "hour_start",
        expr("cast(fecha_dia AS timestamp_ntz) + make_dt_interval(0, hour)"),
    )
    with_sales = timeline.join(hours, "hour_start").join(
        hourly_lines, ["tienda_id", "hour_start"], "left"
    )
    measures = "coalesce(lines, 0) AS sales", "reading_value AS rain"
    return with_sales.selectExpr("tienda_id", "fecha_dia", "hour_start", *measures)


def _condition_index(rain: Column) -> Column:
    """Encode a row's hour of the week and rain category as an index into the flattened factor matrix."""
    category = (
        when(rain == 0, _DRY)
        .when(rain >= _HEAVY_RAIN_THRESHOLD_MM, _HEAVY)
        .when(rain > 0, _LIGHT)
        .otherwise(_UNKNOWN)
    )
    return (weekday("fecha_dia") * 24 + hour("hour_start")) * len(
        _RAIN_KINDS
    ) + category


def _lookup_factor(factors: np.ndarray, condition: Column) -> Column:
    return get(
        expr(
            f"array({', '.join(f'{factor!r}d' for factor in factors.ravel().tolist())})"
        ),
        condition,
    )


def _fit_factors(cells: DataFrame) -> np.ndarray:
    """Fit a factor for each condition from the `sales` and `hours` totals per store and condition."""
    hour_factors = np.ones(_HOURS_PER_WEEK)
    rain_factors = np.ones(len(_RAIN_KINDS))
    store_window = Window.partitionBy("tienda_id")
    for _ in range(_PASSES):
        exposure = col("hours") * _lookup_factor(
            np.outer(hour_factors, rain_factors), col("condition")
        )
        with_baseline = cells.withColumn(
            "level",
            F.sum("sales").over(store_window) / F.sum(exposure).over(store_window),
        )
        observed, expected = np.zeros((2, _HOURS_PER_WEEK, len(_RAIN_KINDS)))
        totals = with_baseline.groupBy("condition").agg(
            F.sum("sales"), expr("sum(level * hours)")
        )
        for condition, *sums in totals.collect():
            observed.flat[condition], expected.flat[condition] = sums
        for _ in range(_STEPS_PER_PASS):
            hour_factors = (observed.sum(axis=1) + _PRIOR_LINES) / (
                expected @ rain_factors + _PRIOR_LINES
            )
            rain_factors = (observed.sum(axis=0) + _PRIOR_LINES) / (
                hour_factors @ expected + _PRIOR_LINES
            )
    return np.outer(hour_factors, rain_factors)


def predict_last_week(hours: DataFrame) -> DataFrame:
    """Predict sales for the last week of the `build_store_hours` output, training on the earlier hours.

    `predicted` uses the observed rain, while `predicted_dry` assumes no rain.
    """
    train, holdout = split_by_time(hours, HOLDOUT_DAYS)
    grouped = train.groupBy(
        "tienda_id", _condition_index(col("rain")).alias("condition")
    )
    cells = materialize(
        grouped.agg(F.sum("sales").alias("sales"), count("*").alias("hours"))
    )
    factors = _fit_factors(cells)
    baselines = cells.groupBy("tienda_id").agg(
        expr("sum(sales) / sum(hours) AS history_mean"),
        (
            F.sum("sales")
            / F.sum(col("hours") * _lookup_factor(factors, col("condition")))
        ).alias("level"),
    )
    scenarios = {"predicted": col("rain"), "predicted_dry": lit(0.0)}
    predictions = (
        (col("level") * _lookup_factor(factors, _condition_index(rain))).alias(name)
        for name, rain in scenarios.items()
    )
    return holdout.join(baselines, "tienda_id").select(
        "tienda_id", "hour_start", "sales", "rain", "history_mean", *predictions
    )
