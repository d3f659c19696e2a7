"""Query entry points that run the statistical analyses against a source directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chubasco.analysis import (
    baskets,
    fixed_effects,
    intraday,
    poisson,
    rain_response,
    segments,
    sketches,
    trends,
)
from chubasco.plans.views import Views
from chubasco.runtime import run_concurrently, materialize_lookup
from chubasco.sources.lake import GOLD, create_temp_lake


def store_day_panel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return sales and rainfall per store and day, including days without sales."""
    return Views.of(spark, source_dir).panel()


def store_rolling_week(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute rolling 7-day sales and rainfall for each store."""
    return trends.rolling_week(store_day_panel(spark, source_dir))


def rain_sales_lag_correlation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Correlate rainfall with sales on the same day and on the following days."""
    return trends.lag_correlation(store_day_panel(spark, source_dir))


def wet_dry_sales_test(spark: SparkSession, source_dir: str) -> DataFrame:
    """Test whether each store's mean sales differ between wet and dry days."""
    return rain_response.wet_dry_test(store_day_panel(spark, source_dir))


def store_rain_sensitivity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measure each store's rain sensitivity by regression slope and Pearson and Spearman correlations."""
    return rain_response.rain_sensitivity(store_day_panel(spark, source_dir))


def sales_by_rain_decile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarize sales for dry days and for each rainfall decile of wet days."""
    return rain_response.sales_by_rain_decile(store_day_panel(spark, source_dir))


def rain_uplift_bootstrap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate each region's wet-day sales uplift with a 95% bootstrap confidence interval."""
    stores = Views.of(spark, source_dir).dim_store()
    return rain_response.uplift_bootstrap(wet_dry_sales_test(spark, source_dir), stores)


def rain_effect_adjusted(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the effect of rain on sales, controlling for store and day fixed effects."""
    return fixed_effects.adjusted_rain_effect(store_day_panel(spark, source_dir))


def rain_count_regression(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the multiplicative effect of rain on each channel's daily sales, controlling for weekends."""
    return poisson.fit_poisson_regression(Views.of(spark, source_dir).training_table())


def _lines_with_reading(views: Views) -> DataFrame:
    tasks = [
        views.sale_lines,
        lambda: materialize_lookup(views.store_sensors()),
        lambda: intraday.build_reading_timeline(views.readings()),
    ]
    return intraday.with_latest_reading(*run_concurrently(views.spark, tasks))


def sales_latest_reading(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return every sale line with the latest rain reading as of the time of sale."""
    return _lines_with_reading(Views.of(spark, source_dir)).select(
        "venta_id",
        "tienda_id",
        "fecha_venta",
        "product_id",
        "sensor_id",
        "reading_time",
        "reading_value",
    )


def hourly_sales_by_weather(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute sales and channel mix by hour of day and weather."""
    return intraday.hourly_sales_by_weather(
        _lines_with_reading(Views.of(spark, source_dir))
    )


def store_demand_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster stores by their day-of-week demand profile."""
    return segments.cluster_demand_profiles(
        segments.weekday_profiles(Views.of(spark, source_dir).selling_days())
    )


def frequent_product_sets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find the sets of products that are frequently bought together."""
    return baskets.frequent_product_sets(Views.of(spark, source_dir)["ticket"])


def approx_distinct_invoices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write one HyperLogLog sketch per region and day, and estimate distinct invoices from the stored sketches."""
    views = Views.of(spark, source_dir)
    sketch_df = sketches.build_invoice_sketches(
        views["ventas"], views["ticket"], views.dim_store()
    )
    return sketches.estimate_distinct_invoices(
        create_temp_lake(spark).build(GOLD, "facturas_diarias", lambda: sketch_df)
    )


def approx_rainfall_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of rain intensity, per sensor and across all sensors."""
    return sketches.rainfall_quantiles(Views.of(spark, source_dir).readings())


def approx_heavy_store_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find the store-product pairs that are heavy hitters by sale line count."""
    return sketches.heavy_store_products(
        Views.of(spark, source_dir).line_counts("product_id")
    )
