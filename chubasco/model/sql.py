"""DuckDB reference queries for the deterministic parts of the model jobs, used to compute expected results in tests."""

from chubasco.plans.sql import (
    CLEAN_READINGS,
    SOLD_LINES,
    STORE_DAY_PANEL,
    TRAINING_TABLE,
)

BASELINE_BACKTEST = f"""
WITH training AS MATERIALIZED (SELECT *, fecha_dia > max(fecha_dia) OVER () - 14 AS recent FROM ({TRAINING_TABLE})),
scored AS (
    SELECT *, coalesce(store_mean, (SELECT avg(num_ventas) FROM training WHERE NOT recent)) AS prediction
    FROM training
    LEFT JOIN (
        SELECT tienda_id, avg(num_ventas) AS store_mean FROM training WHERE NOT recent GROUP BY ALL
    ) USING (tienda_id)
    WHERE recent
)
SELECT region_id, count(*) AS test_rows, avg(abs(num_ventas - prediction)) AS mae,
    if(min(num_ventas) < max(num_ventas), 1 - avg(pow(num_ventas - prediction, 2)) / var_pop(num_ventas), NULL) AS r2,
    sum(num_ventas)::BIGINT AS actual_total, sum(prediction) AS predicted_total
FROM scored WHERE prediction IS NOT NULL GROUP BY region_id"""

FORECAST_HORIZON = f"""
WITH panel AS MATERIALIZED (SELECT *, fecha_dia > max(fecha_dia) OVER () - 7 AS recent FROM ({STORE_DAY_PANEL}))
SELECT tienda_id, fecha_dia, history_days, sales AS actual, history_mean
FROM panel JOIN (
    SELECT tienda_id, count(*) AS history_days, avg(sales) AS history_mean FROM panel WHERE NOT recent GROUP BY ALL
) USING (tienda_id)
WHERE recent"""

NEW_STORE_HOURS = f"""
WITH hours AS (
    SELECT tienda_id, sensor_id, fecha_dia::TIMESTAMP + to_hours(unnest(range(24))) AS hour_start, is_new
    FROM (SELECT *, fecha_dia > max(fecha_dia) OVER () - 7 AS is_new FROM ({STORE_DAY_PANEL}))),
sold AS (SELECT tienda_id, date_trunc('hour', fecha_venta) AS hour_start, count(*) n FROM ({SOLD_LINES}) GROUP BY ALL),
latest AS (SELECT sensor_id, fecha, max((id, valor))[2] AS valor FROM ({CLEAN_READINGS}) GROUP BY ALL)
SELECT tienda_id, hour_start, coalesce(n, 0) AS sales, if(fecha >= hour_start - INTERVAL 6 HOUR, valor, NULL) AS rain,
    avg(coalesce(n, 0)) FILTER (NOT is_new) OVER (PARTITION BY tienda_id) AS history_mean
FROM (FROM hours LEFT JOIN sold USING (tienda_id, hour_start)) h
    ASOF LEFT JOIN latest r ON h.sensor_id = r.sensor_id AND hour_start >= fecha
QUALIFY is_new AND history_mean IS NOT NULL"""
