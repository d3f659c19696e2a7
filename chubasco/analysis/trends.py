"""Time series analyses of the store-day panel. Each store has one row per day, which bounds window partition size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, try_divide, unix_date

from chubasco.functions.statistics import pearson

MAX_LAG_DAYS = 7


def _days(start: int, end: int) -> WindowSpec:
    """Return a per-store window over day offsets `start` to `end`, using a range frame as dates can have gaps."""
    return (
        Window.partitionBy("tienda_id").orderBy("day_number").rangeBetween(start, end)
    )


def _lag_by_days(col_name: str, days: int) -> Column:
    return F.max(col_name).over(_days(-days, -days))


def _with_day_number(panel: DataFrame) -> DataFrame:
    return panel.withColumn("day_number", unix_date("fecha_dia"))


def rolling_week(panel: DataFrame) -> DataFrame:
    """Compute each store's rolling 7-day sales and rainfall, and the week-over-week change in daily sales."""
    week_window = _days(-6, 0)
    return _with_day_number(panel).select(
        "tienda_id",
        "fecha_dia",
        "sales",
        count("*").over(week_window).cast("int").alias("week_days"),
        F.sum("sales").over(week_window).alias("week_sales"),
        avg("precip_promedio").over(week_window).alias("week_rainfall"),
        (col("sales") - _lag_by_days("sales", 7)).alias("change_on_week"),
    )


def lag_correlation(panel: DataFrame, max_lag_days: int = MAX_LAG_DAYS) -> DataFrame:
    """For each lag in days, correlate lagged rainfall with sales normalized by the store's mean."""
    lags = range(max_lag_days + 1)
    lagged = _with_day_number(panel).select(
        try_divide("sales", avg("sales").over(Window.partitionBy("tienda_id"))).alias(
            "relative_sales"
        ),
        array(*(_lag_by_days("precip_promedio", lag) for lag in lags)).alias("earlier"),
    )
    pairs = lagged.selectExpr(
        "relative_sales", "posexplode(earlier) AS (lag_days, rain)"
    ).filter("rain IS NOT NULL")
    lag_stats = pairs.groupBy("lag_days").agg(
        count("*").alias("pairs"), pearson("rain", "relative_sales").alias("r")
    )
    all_lags = panel.sparkSession.range(len(lags), numPartitions=1).selectExpr(
        "int(id) AS lag_days"
    )
    return all_lags.join(lag_stats, "lag_days", "left").fillna({"pairs": 0})
