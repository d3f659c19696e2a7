"""Exact DuckDB SQL versions of the statistical analyses, without sketches, used as the reference in tests."""

from chubasco.plans.sql import (
    CLEAN_READINGS,
    DIM_STORE,
    SOLD_LINES,
    STORE_DAY_PANEL,
    STORE_SENSORS,
    correlation,
)

_PANEL_CTE = f"WITH panel AS MATERIALIZED ({STORE_DAY_PANEL})"

ROLLING_WEEK = f"""{_PANEL_CTE}
SELECT today.tienda_id, today.fecha_dia, today.sales, count(*)::INT AS week_days, sum(week.sales)::BIGINT AS week_sales,
    avg(week.precip_promedio) AS week_rainfall, today.sales - earlier.sales AS change_on_week
FROM panel today
JOIN panel week ON week.tienda_id = today.tienda_id AND today.fecha_dia - week.fecha_dia BETWEEN 0 AND 6
LEFT JOIN panel earlier ON earlier.tienda_id = today.tienda_id AND earlier.fecha_dia = today.fecha_dia - 7
GROUP BY ALL"""

LAG_CORRELATION = f"""{_PANEL_CTE},
relative AS (SELECT *, sales / avg(sales) OVER (PARTITION BY tienda_id) AS relative_sales FROM panel),
paired AS (
    SELECT today.fecha_dia - earlier.fecha_dia AS lag_days, relative_sales, earlier.precip_promedio AS rain
    FROM relative today JOIN panel earlier USING (tienda_id) WHERE earlier.precip_promedio IS NOT NULL
)
SELECT lag_days::INT AS lag_days, count(rain) AS pairs, {correlation("rain", "relative_sales")} AS r
FROM range(8) lags(lag_days) LEFT JOIN paired USING (lag_days) GROUP BY ALL"""

WET_DRY_TEST = f"""{_PANEL_CTE},
sides AS (
    SELECT tienda_id, count(wet) AS wet_days, count(dry) AS dry_days, avg(wet) AS wet_mean, avg(dry) AS dry_mean,
        var_samp(wet) / count(wet) AS a, var_samp(dry) / count(dry) AS b
    FROM (SELECT *, if(precip_max > 0, sales, NULL) AS wet, if(precip_max <= 0, sales, NULL) AS dry FROM panel)
    WHERE precip_max IS NOT NULL GROUP BY ALL
)
SELECT * EXCLUDE (a, b), if(a + b > 0, (wet_mean - dry_mean) / sqrt(a + b), NULL) AS t_value,
    if(a + b > 0, pow(a + b, 2) / (a * a / (wet_days - 1) + b * b / (dry_days - 1)), NULL) AS degrees_of_freedom
FROM sides"""


def _mean_rank(col_name: str) -> str:
    tie_count = f"count(*) OVER (PARTITION BY tienda_id, {col_name})"
    return f"rank() OVER (PARTITION BY tienda_id ORDER BY {col_name}) + ({tie_count} - 1) / 2"


RAIN_SENSITIVITY = f"""{_PANEL_CTE},
ranked AS (
    SELECT *, precip_promedio AS rain, {_mean_rank("sales")} AS sales_rank, {_mean_rank("precip_max")} AS rain_rank
    FROM panel WHERE precip_max IS NOT NULL
)
SELECT tienda_id, count(*) AS day_count, if(min(rain) < max(rain), regr_slope(sales, rain), NULL) AS slope,
    if(min(rain) < max(rain), regr_intercept(sales, rain), NULL) AS intercept,
    {correlation("rain", "sales")} AS pearson, {correlation("rain_rank", "sales_rank")} AS spearman
FROM ranked GROUP BY ALL"""

SALES_BY_RAIN_DECILE = f"""{_PANEL_CTE},
banded AS (
    SELECT 0 AS band, precip_max, sales FROM panel WHERE precip_max <= 0
    UNION ALL
    SELECT 1 + 10 * (rank() OVER (ORDER BY precip_max) - 1) // count(*) OVER (), precip_max, sales
    FROM panel WHERE precip_max > 0
)
SELECT band::INT AS band, count(*) AS store_days, min(precip_max) AS rain_from, max(precip_max) AS rain_to,
    avg(sales) AS mean_sales, median(sales::DOUBLE) AS median_sales
FROM banded GROUP BY ALL"""

REGIONAL_UPLIFTS = f"""
SELECT region_id, count(*) AS stores, avg(wet_mean / dry_mean) AS mean_uplift, list(wet_mean / dry_mean) AS uplifts
FROM ({WET_DRY_TEST}) JOIN ({DIM_STORE}) USING (tienda_id) WHERE wet_mean IS NOT NULL AND dry_mean > 0 GROUP BY ALL"""

_LINES_WITH_READING = f"""
WITH lines AS MATERIALIZED (SELECT * FROM ({SOLD_LINES}) LEFT JOIN ({STORE_SENSORS}) USING (tienda_id)),
winners AS MATERIALIZED (
    SELECT * FROM ({CLEAN_READINGS})
    QUALIFY row_number() OVER (PARTITION BY sensor_id, fecha ORDER BY id DESC, valor DESC) = 1
)
SELECT lines.*, if(fecha >= fecha_venta - INTERVAL 6 HOURS, fecha, NULL) AS reading_time,
    if(reading_time IS NULL, NULL, valor) AS reading_value
FROM lines ASOF LEFT JOIN winners ON winners.sensor_id = lines.sensor_id AND fecha_venta >= fecha"""

SALES_LATEST_READING = f"""
SELECT venta_id, tienda_id, fecha_venta, product_id, sensor_id, reading_time, reading_value
FROM ({_LINES_WITH_READING})"""

HOURLY_SALES_BY_WEATHER = f"""
SELECT *, sales / sum(sales) OVER (PARTITION BY hour_of_day, weather) AS channel_share
FROM (
    SELECT hour(fecha_venta)::INT AS hour_of_day,
        CASE WHEN reading_value > 0 THEN 'wet' WHEN reading_value <= 0 THEN 'dry' ELSE 'unknown' END AS weather,
        tipo_compra_id, count(*) AS sales
    FROM ({_LINES_WITH_READING}) WHERE fecha_venta IS NOT NULL GROUP BY ALL
)"""

EXACT_DISTINCT_INVOICES = f"""
SELECT region_id, date_trunc('month', fecha_dia)::DATE AS month_start, count(*) AS sales,
    count(DISTINCT factura_id) AS invoices
FROM ({SOLD_LINES}) JOIN ({DIM_STORE}) USING (tienda_id) WHERE fecha_dia IS NOT NULL AND region_id IS NOT NULL
GROUP BY ROLLUP (region_id, month_start)"""

HEAVY_STORE_PRODUCTS = f"""
SELECT tienda_id, product_id, count(*) AS estimated_sales, sum(count(*)) OVER ()::BIGINT AS total_sales
FROM ({SOLD_LINES}) WHERE tienda_id IS NOT NULL AND product_id IS NOT NULL GROUP BY tienda_id, product_id
QUALIFY 1000 * estimated_sales >= total_sales"""
