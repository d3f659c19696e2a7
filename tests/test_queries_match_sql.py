"""Check each query that has a single correct result against its reference SQL on sample, edge-case and empty inputs."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from chubasco.analysis import queries as analysis
from chubasco.analysis import sql as analysis_sql
from chubasco.dashboard import queries as dashboard
from chubasco.dashboard import sql as dashboard_sql
from chubasco.incremental import queries as incremental
from chubasco.incremental import sql as incremental_sql
from chubasco.layers import queries as layers
from chubasco.layers import sql as layers_sql
from chubasco.model import queries as model
from chubasco.model import sql as model_sql
from chubasco.network import queries as network
from chubasco.network import sql as network_sql
from chubasco.plans import queries as plans
from chubasco.plans import sql as plans_sql
from chubasco.quality import queries as quality
from chubasco.quality import sql as quality_sql
from tests.compare import assert_matches_sql

STATEMENTS = {
    layers.silver_clean_sales: plans_sql.CLASSIFIED_SALES,
    plans.clean_readings: plans_sql.CLEAN_READINGS,
    plans.daily_rainfall: plans_sql.DAILY_RAINFALL,
    plans.lines_in_fact_columns: plans_sql.LINES_IN_FACT_COLUMNS,
    plans.sensor_registry: plans_sql.SENSOR_REGISTRY,
    plans.safely_named_fields: plans_sql.SANITIZED_FIELDS,
    plans.unpacked_readings: plans_sql.UNPACKED_READINGS,
    plans.matching_fields: plans_sql.MATCHING_FIELDS,
    plans.store_coordinates: plans_sql.STORE_COORDINATES,
    plans.complete_lines: plans_sql.COMPLETE_LINES,
    plans.online_lines: plans_sql.ONLINE_LINES,
    plans.sales_with_lines: plans_sql.SALES_WITH_LINES,
    plans.sales_with_sensors: plans_sql.SALES_WITH_SENSORS,
    plans.selling_day_weather: plans_sql.SELLING_DAY_WEATHER,
    plans.stores_with_regions: plans_sql.STORES_WITH_REGIONS,
    plans.sales_with_stores: plans_sql.SALES_WITH_STORES,
    plans.daily_reading_statistics: plans_sql.DAILY_TOTALS,
    plans.sales_per_model_key: plans_sql.SALES_PER_MODEL_KEY,
    plans.invoiced_days: plans_sql.INVOICED_DAYS,
    plans.split_fields: plans_sql.SPLIT_FIELDS,
    plans.store_location_parts: plans_sql.STORE_LOCATION_PARTS,
    plans.typed_readings: plans_sql.TYPED_READINGS,
    plans.reading_times: plans_sql.READING_TIMES,
    plans.dated_lines: plans_sql.DATED_LINES,
    plans.invoiced_calendar: plans_sql.INVOICED_CALENDAR,
    plans.sensor_bearings: plans_sql.SENSOR_BEARINGS,
    plans.record_values: plans_sql.RECORD_VALUES,
    plans.sales_per_employee: plans_sql.SALES_PER_EMPLOYEE,
    plans.enriched_sales: plans_sql.ENRICHED_SALES,
    plans.fact_sales: plans_sql.FACT_SALES,
    layers.bronze_document_ingest: plans_sql.UNPACKED_READINGS,
    layers.silver_enriched_sales: plans_sql.ENRICHED_SALES,
    layers.gold_star_schema: plans_sql.FACT_SALES,
    layers.lake_guarded_overwrite: layers_sql.GUARDED_OVERWRITE_STEPS,
    layers.clean_stores: plans_sql.CLEAN_STORES,
    layers.clean_sensors: plans_sql.CLEAN_SENSORS,
    layers.dim_store: plans_sql.DIM_STORE,
    layers.dim_date: plans_sql.DIM_DATE,
    layers.manifest_ingest: layers_sql.LANDINGS,
    layers.landed_invoice_lines: plans_sql.INVOICE_LINES,
    layers.relanded_sales: plans_sql.SALES,
    layers.migrated_stores: plans_sql.CLEAN_STORES,
    layers.silver_audit: layers_sql.SILVER_AUDIT,
    layers.dim_product: plans_sql.DIM_PRODUCT,
    layers.dim_channel: plans_sql.DIM_CHANNEL,
    layers.stored_training_table: plans_sql.TRAINING_TABLE,
    dashboard.rain_sales_by_region: dashboard_sql.RAIN_SALES_BY_REGION,
    dashboard.dashboard_kpis: dashboard_sql.HEADLINE_MEASURES,
    dashboard.dashboard_cube: dashboard_sql.CUBE,
    dashboard.dashboard_filtered_slice: dashboard_sql.FILTERED_SLICE,
    dashboard.dashboard_adhoc_measures: dashboard_sql.QUARTERLY_MENU_REVIEW,
    dashboard.sales_by_axis: dashboard_sql.SALES_BY_AXIS,
    dashboard.channel_mix_by_region: dashboard_sql.CHANNEL_MIX_BY_REGION,
    dashboard.top_products: dashboard_sql.TOP_PRODUCTS,
    dashboard.weekday_pattern: dashboard_sql.WEEKDAY_PATTERN,
    dashboard.store_scorecard: dashboard_sql.STORE_SCORECARD,
    dashboard.rain_sales_correlation: dashboard_sql.RAIN_SALES_CORRELATION,
    dashboard.channel_shift_by_rain: dashboard_sql.CHANNEL_SHIFT_BY_RAIN,
    dashboard.top_products_by_weather: dashboard_sql.TOP_PRODUCTS_BY_WEATHER,
    dashboard.best_product_per_store: dashboard_sql.BEST_PRODUCT_PER_STORE,
    dashboard.product_ranking: dashboard_sql.PRODUCT_RANKING,
    dashboard.sales_by_store: dashboard_sql.SALES_BY_STORE,
    dashboard.modelled_sales_by_size: dashboard_sql.MODELLED_SALES_BY_SIZE,
    dashboard.rainfall_by_month: dashboard_sql.RAINFALL_BY_MONTH,
    dashboard.sensor_distance_by_region: dashboard_sql.SENSOR_DISTANCE_BY_REGION,
    dashboard.in_store_sales_by_weekday: dashboard_sql.IN_STORE_SALES_BY_WEEKDAY,
    dashboard.online_sales_by_product: dashboard_sql.ONLINE_SALES_BY_PRODUCT,
    dashboard.weekend_sales_by_size_and_channel: dashboard_sql.WEEKEND_SALES_BY_SIZE_AND_CHANNEL,
    model.model_training_table: plans_sql.TRAINING_TABLE,
    model.baseline_backtest: model_sql.BASELINE_BACKTEST,
    analysis.store_day_panel: plans_sql.STORE_DAY_PANEL,
    analysis.store_rolling_week: analysis_sql.ROLLING_WEEK,
    analysis.wet_dry_sales_test: analysis_sql.WET_DRY_TEST,
    analysis.store_rain_sensitivity: analysis_sql.RAIN_SENSITIVITY,
    analysis.rain_sales_lag_correlation: analysis_sql.LAG_CORRELATION,
    analysis.sales_by_rain_decile: analysis_sql.SALES_BY_RAIN_DECILE,
    analysis.sales_latest_reading: analysis_sql.SALES_LATEST_READING,
    analysis.hourly_sales_by_weather: analysis_sql.HOURLY_SALES_BY_WEATHER,
    analysis.approx_heavy_store_products: analysis_sql.HEAVY_STORE_PRODUCTS,
    network.nearest_sensor: plans_sql.NEAREST_SENSOR,
    network.store_sensor_distances: network_sql.STORE_SENSOR_DISTANCES,
    network.ranked_sensors_per_store: network_sql.RANKED_SENSORS,
    network.store_rainfall_interpolated: network_sql.INTERPOLATED_RAINFALL,
    network.rainfall_fallback_sensor: network_sql.FALLBACK_SENSORS,
    network.sensor_neighbour_agreement: network_sql.NEIGHBOUR_AGREEMENT,
    network.store_zones: network_sql.STORE_ZONES,
    network.single_nearest_sensor: network_sql.SINGLE_NEAREST_SENSOR,
    network.nearby_sensor_ranks: network_sql.NEARBY_SENSOR_RANKS,
    network.sensor_displacements: network_sql.SENSOR_DISPLACEMENTS,
    quality.document_field_catalog: quality_sql.FIELD_CATALOG,
    quality.reading_quarantine: quality_sql.QUARANTINED_FIELDS,
    quality.location_validation: quality_sql.LOCATION_PROBLEMS,
    quality.source_integrity_report: quality_sql.INTEGRITY_REPORT,
    quality.rainfall_coverage_report: quality_sql.RAINFALL_COVERAGE,
    quality.sensor_outages: quality_sql.OUTAGES,
    quality.sensor_outlier_readings: quality_sql.OUTLIER_READINGS,
    quality.source_row_counts: quality_sql.SOURCE_ROW_COUNTS,
    incremental.readings_upsert_latest: incremental_sql.CURRENT_READINGS,
    incremental.late_readings_merge: incremental_sql.MERGED_DAILY_RAINFALL,
    incremental.fact_rainfall_backfill: incremental_sql.BACKFILLED_RAINFALL,
    incremental.fact_incremental_load: incremental_sql.LOADED_DAYS,
    incremental.sensor_reassignment_merge: incremental_sql.REASSIGNED_SENSORS,
}

# These queries write to fixed catalog names, so they cannot run concurrently.
PUBLISHING_STATEMENTS = {
    layers.gold_catalog_publish: layers_sql.PUBLISHED_TABLES,
    layers.lake_full_refresh: layers_sql.FULL_AUDIT,
    layers.published_sales_by_size: layers_sql.SALES_BY_SIZE,
    layers.refresh_by_day: layers_sql.FULL_AUDIT,
}


def _check(spark, query, sql: str, source_dir: str) -> None:
    assert_matches_sql(query(spark, source_dir), source_dir, sql)


@pytest.fixture(scope="module")
def comparisons(request, spark, small_dir, odd_dir, empty_dir):
    """Submit the selected tests' comparisons to a thread pool up front, since one small query leaves most cores idle."""
    selected_tests = [
        item
        for item in request.session.items
        if item.function is test_query_matches_sql
    ]
    source_dirs = small_dir, odd_dir, empty_dir
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        query: [
            pool.submit(_check, spark, query, STATEMENTS[query], source_dir)
            for source_dir in source_dirs
        ]
        for query in (item.callspec.params["query"] for item in selected_tests)
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", STATEMENTS, ids=lambda query: query.__name__)
def test_query_matches_sql(comparisons, query):
    for future in comparisons[query]:
        future.result()


@pytest.mark.parametrize(
    "query", PUBLISHING_STATEMENTS, ids=lambda query: query.__name__
)
def test_publishing_query_matches_sql(spark, odd_dir, query):
    _check(spark, query, PUBLISHING_STATEMENTS[query], odd_dir)


def test_refresh_of_empty_sources_produces_empty_tables(spark, empty_dir):
    _check(spark, layers.refresh_by_day, layers_sql.FULL_AUDIT, empty_dir)
