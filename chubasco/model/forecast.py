"""Week-ahead sales forecast per store, computed as a smoothed level times a weekday factor.

This is seasonal exponential smoothing in closed form. Both components are weighted sums, so all stores are fitted
in one aggregation, without iterating over days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    datediff,
    dayofweek,
    expr,
    least,
    lit,
    nullifzero,
    percentile,
)

from chubasco.functions.statistics import safe_ratio
from chubasco.model.evaluation import split_by_time
from chubasco.runtime import materialize

HORIZON_DAYS = 7

# Half-life of the exponential decay weights used to estimate the level.
HALF_LIFE_DAYS = 21

# Prior strength, in weeks of observations, for shrinking a store's weekday factor towards the chain-wide factor.
PRIOR_WEEKS = 4

# One-off catering orders do not predict future sales, so cap daily sales at this multiple of the store's busy-day quantile.
SPIKE_FACTOR = 2
_BUSY_DAY_QUANTILE = 0.9


def _weekday_sums(history: DataFrame, spike_factor: float | None) -> DataFrame:
    store_window = Window.partitionBy("tienda_id")
    age_days = datediff(F.max("fecha_dia").over(store_window), "fecha_dia")
    sales_quantile = percentile(nullifzero("sales"), _BUSY_DAY_QUANTILE).over(
        store_window
    )
    weighted = history.withColumns(
        {
            "weight": F.pow(0.5, age_days / HALF_LIFE_DAYS),
            "usual": least("sales", lit(spike_factor).cast("double") * sales_quantile),
            "history_days": count("*").over(store_window),
            "history_mean": avg("sales").over(store_window),
        }
    ).withColumn("usual_mean", avg("usual").over(store_window))
    keys = (
        "tienda_id",
        "history_days",
        "history_mean",
        "usual_mean",
        dayofweek("fecha_dia").alias("weekday"),
    )
    return weighted.groupBy(*keys).agg(
        expr("count(*) AS days"),
        expr("sum(usual) AS sold"),
        expr("sum(weight) AS recent_days"),
        expr("sum(weight * usual) AS recent_sold"),
    )


def forecast_sales(
    history: DataFrame, horizon: DataFrame, spike_factor: float | None = SPIKE_FACTOR
) -> DataFrame:
    """Add `history_days`, `history_mean` and `forecast` to the store-days in `horizon`, dropping stores without history.

    For fitting, daily sales are capped at `spike_factor` times the store's 90th percentile. None disables the cap.
    """
    sums = materialize(_weekday_sums(history, spike_factor))
    expected = F.sum(col("days") * col("usual_mean"))
    # Small enough to broadcast: one row per weekday.
    chain_factors = broadcast(
        sums.groupBy("weekday").agg(
            safe_ratio(F.sum("sold"), expected, 1.0).alias("chain_factor")
        )
    )
    normalised_sales = safe_ratio("sold", "usual_mean", 0.0)
    factors = sums.join(chain_factors, "weekday").withColumn(
        "factor",
        (normalised_sales + PRIOR_WEEKS * col("chain_factor"))
        / (col("days") + PRIOR_WEEKS),
    )
    levels = factors.groupBy("tienda_id", "history_days", "history_mean").agg(
        expr("try_divide(sum(recent_sold), sum(recent_days * factor)) AS level")
    )
    return (
        horizon.withColumn("weekday", dayofweek("fecha_dia"))
        .join(levels, "tienda_id")
        .join(
            factors.select("tienda_id", "weekday", "factor"),
            ["tienda_id", "weekday"],
            "left",
        )
        .join(chain_factors, "weekday", "left")
        .selectExpr(
            *horizon.columns,
            "history_days",
            "history_mean",
            "coalesce(level, history_mean) * coalesce(factor, chain_factor, 1) AS forecast",
        )
    )


def forecast_last_week(
    panel: DataFrame, spike_factor: float | None = SPIKE_FACTOR
) -> DataFrame:
    """Forecast the panel's last week from the preceding days and return the forecast alongside actual sales."""
    return forecast_sales(*split_by_time(panel, HORIZON_DAYS), spike_factor).selectExpr(
        "tienda_id",
        "fecha_dia",
        "history_days",
        "sales AS actual",
        "history_mean",
        "forecast",
    )
