"""Reference DuckDB SQL for the dashboard reports over the full fact table, used to verify results in tests."""

from chubasco.plans.sql import DIM_STORE, FACT_SALES, TRAINING_TABLE, correlation

_FACT_CTE = f"""
WITH fact AS MATERIALIZED (
    SELECT f.*, c.tipo AS channel, p.nombre AS producto_nombre,
        dayofweek(fecha_dia)::INT + 1 AS dia_semana, date_trunc('month', fecha_dia)::DATE AS month_start
    FROM ({FACT_SALES}) f
    LEFT JOIN tipos_compra c ON c.id = f.tipo_compra_id
    LEFT JOIN productos p ON p.id = f.producto_id
)"""

_MEASURES = "count(*) AS sales, avg(precip_promedio) AS mean_rainfall, avg(distancia_km) AS mean_sensor_km"
_IN_STORE = "count(*) FILTER (channel = 'Presencial')"
_ONLINE = "count(*) FILTER (channel = 'En línea')"

RAIN_SALES_BY_REGION = f"""{_FACT_CTE}
SELECT region_id, region_nombre, count(*) AS sales, avg(precip_promedio) AS mean_rainfall FROM fact GROUP BY ALL"""

HEADLINE_MEASURES = f"""{_FACT_CTE}
SELECT {_MEASURES}, {_IN_STORE} AS in_store_sales, {_ONLINE} AS online_sales,
    (SELECT coalesce(sum(num_ventas), 0) FROM ({TRAINING_TABLE}))::BIGINT AS modelled_sales
FROM fact"""

SALES_BY_STORE = (
    f"{_FACT_CTE} SELECT tienda_id, count(*) AS sales FROM fact GROUP BY ALL"
)

RAINFALL_BY_MONTH = f"{_FACT_CTE} SELECT month_start, avg(precip_promedio) AS mean_rainfall FROM fact GROUP BY ALL"

SENSOR_DISTANCE_BY_REGION = f"""{_FACT_CTE}
SELECT region_id, region_nombre, avg(distancia_km) AS mean_sensor_km FROM fact GROUP BY ALL"""

IN_STORE_SALES_BY_WEEKDAY = f"{_FACT_CTE} SELECT dia_semana, {_IN_STORE} AS in_store_sales FROM fact GROUP BY ALL"

ONLINE_SALES_BY_PRODUCT = f"""{_FACT_CTE}
SELECT producto_id, producto_nombre, {_ONLINE} AS online_sales FROM fact GROUP BY ALL"""

WEEKEND_SALES_BY_SIZE_AND_CHANNEL = f"""{_FACT_CTE}
SELECT tamano_id, channel AS tipo_compra_nombre, count(*) AS sales, avg(precip_promedio) AS mean_rainfall
FROM fact WHERE dia_semana IN (1, 7) GROUP BY ALL"""

MODELLED_SALES_BY_SIZE = f"""
SELECT tamano_id, sum(num_ventas)::BIGINT AS modelled_sales FROM ({TRAINING_TABLE}) GROUP BY ALL"""

CUBE = f"""{_FACT_CTE}
SELECT grouping(region_id) = 0 AS by_region, grouping(month_start) = 0 AS by_month, grouping(channel) = 0 AS by_channel,
    region_id, month_start, channel, {_MEASURES},
    sum({_IN_STORE}) OVER any_channel::BIGINT AS in_store_sales, sum({_ONLINE}) OVER any_channel::BIGINT AS online_sales
FROM fact GROUP BY CUBE (region_id, month_start, channel)
WINDOW any_channel AS (PARTITION BY grouping(region_id, month_start, channel), region_id, month_start)"""

FILTERED_SLICE = f"""{_FACT_CTE},
per_store AS (
    SELECT tienda_id, {_ONLINE} AS online, {_IN_STORE} AS in_store,
        sum(precip_promedio) FILTER (channel = 'En línea') AS rain,
        count(precip_promedio) FILTER (channel = 'En línea') AS rained
    FROM fact WHERE dia_semana IN (1, 7) GROUP BY ALL
)
SELECT region_id, tamano_id, coalesce(sum(online), 0)::BIGINT AS sales, sum(rain) / sum(rained) AS mean_rainfall,
    coalesce(sum(in_store), 0)::BIGINT AS in_store_sales, coalesce(sum(modelled), 0)::BIGINT AS modelled_sales
FROM ({DIM_STORE}) LEFT JOIN per_store USING (tienda_id)
LEFT JOIN (SELECT tienda_id, sum(num_ventas) AS modelled FROM ({TRAINING_TABLE}) GROUP BY ALL) USING (tienda_id)
WHERE empleados >= 10 GROUP BY ALL"""

QUARTERLY_MENU_REVIEW = f"""{_FACT_CTE},
cells AS (
    SELECT year(fecha_dia)::INT AS anio, quarter(fecha_dia)::INT AS trimestre, region_nombre, producto_nombre,
        channel AS tipo_compra_nombre, {_MEASURES}, {_IN_STORE} AS in_store, {_ONLINE} AS online
    FROM fact GROUP BY ALL
),
modelled AS (
    SELECT region_nombre AS name, sum(num_ventas) AS total
    FROM ({TRAINING_TABLE}) JOIN ({DIM_STORE}) USING (tienda_id) GROUP BY ALL
)
SELECT cells.* EXCLUDE (in_store, online), sum(in_store) OVER any_channel::BIGINT AS in_store_sales,
    sum(online) OVER any_channel::BIGINT AS online_sales, coalesce(total, 0)::BIGINT AS modelled_sales
FROM cells LEFT JOIN modelled ON name IS NOT DISTINCT FROM region_nombre
WINDOW any_channel AS (PARTITION BY anio, trimestre, region_nombre, producto_nombre)"""

SALES_BY_AXIS = f"""{_FACT_CTE}
SELECT 'weekday' AS axis, dia_semana::VARCHAR AS bucket, count(*) AS sales FROM fact GROUP BY ALL
UNION ALL SELECT 'day', strftime(fecha_dia, '%Y-%m-%d'), count(*) FROM fact GROUP BY ALL
UNION ALL SELECT 'month', strftime(fecha_dia, '%Y-%m'), count(*) FROM fact GROUP BY ALL"""

CHANNEL_MIX_BY_REGION = f"""{_FACT_CTE}
SELECT region_id, region_nombre, {_IN_STORE} AS in_store_sales, {_ONLINE} AS online_sales,
    count(*) - in_store_sales - online_sales AS other_sales,
    online_sales / nullif(in_store_sales + online_sales, 0) AS online_share
FROM fact GROUP BY region_id, region_nombre"""

PRODUCT_SHARES = f"""{_FACT_CTE}
SELECT row_number() OVER downwards::INT AS position, producto_id, producto_nombre, count(*) AS sales,
    count(*) / (SELECT count(*) FROM fact) AS share,
    sum(count(*)) OVER downwards / (SELECT count(*) FROM fact) AS cumulative_share
FROM fact WHERE producto_id IS NOT NULL GROUP BY producto_id, producto_nombre
WINDOW downwards AS (ORDER BY count(*) DESC, producto_id)"""

TOP_PRODUCTS = f"SELECT * FROM ({PRODUCT_SHARES}) WHERE position <= 2"

PRODUCT_RANKING = (
    f"SELECT position, producto_id, producto_nombre, sales FROM ({PRODUCT_SHARES})"
)

BEST_PRODUCT_PER_STORE = f"""{_FACT_CTE}
SELECT tienda_id, producto_id, count(*) AS sales,
    rank() OVER (PARTITION BY tienda_id ORDER BY sales DESC)::INT AS sales_rank
FROM fact WHERE tienda_id IS NOT NULL AND producto_id IS NOT NULL GROUP BY tienda_id, producto_id
QUALIFY sales_rank = 1"""

WEEKDAY_PATTERN = f"""{_FACT_CTE}
SELECT region_id, region_nombre, dia_semana, count(*) AS sales, count(*) / sum(count(*)) OVER region AS share,
    count(*) = min(count(*)) OVER region AS is_weakest
FROM fact WHERE fecha_dia IS NOT NULL GROUP BY region_id, region_nombre, dia_semana
WINDOW region AS (PARTITION BY region_id)"""

STORE_SCORECARD = f"""{_FACT_CTE}
SELECT s.tienda_id, s.region_id, z.nombre AS size_name, count(venta_id) AS sales,
    count(DISTINCT factura_id) AS invoices,
    if(s.empleados > 0, sales / s.empleados, NULL) AS sales_per_employee,
    avg(precip_promedio) AS mean_rainfall, avg(distancia_km) AS mean_sensor_km,
    rank() OVER (PARTITION BY s.region_id ORDER BY sales DESC)::INT AS region_rank
FROM ({DIM_STORE}) s LEFT JOIN tamanos z ON z.id = s.tamano_id LEFT JOIN fact USING (tienda_id)
GROUP BY s.tienda_id, s.region_id, z.nombre, s.empleados"""

CHANNEL_SHIFT_BY_RAIN = f"""{_FACT_CTE}
SELECT region_id, count(*) FILTER (precip_max > 0) AS wet_sales, count(*) FILTER (precip_max <= 0) AS dry_sales,
    count(*) FILTER (precip_max > 0 AND channel = 'En línea') AS wet_online,
    count(*) FILTER (precip_max <= 0 AND channel = 'En línea') AS dry_online,
    wet_online / nullif(wet_sales, 0) AS wet_share, dry_online / nullif(dry_sales, 0) AS dry_share,
    wet_share - dry_share AS shift
FROM fact WHERE precip_max IS NOT NULL AND channel IN ('Presencial', 'En línea') GROUP BY region_id"""

TOP_PRODUCTS_BY_WEATHER = f"""{_FACT_CTE},
sold AS (
    SELECT region_id, if(precip_max > 0, 'wet', 'dry') AS weather, producto_id, producto_nombre,
        count(*) FILTER (producto_id IS NOT NULL AND precip_max IS NOT NULL) AS sales
    FROM fact GROUP BY ALL HAVING sales > 0
)
SELECT *, rank() OVER (PARTITION BY region_id, weather ORDER BY sales DESC)::INT AS sales_rank,
    sales / sum(sales) OVER (PARTITION BY region_id, weather) AS share,
    share * sum(sales) OVER (PARTITION BY region_id) / sum(sales) OVER (PARTITION BY region_id, producto_id) AS lift
FROM sold QUALIFY sales_rank <= 5"""

_DAILY_R = f"count(*) AS pairs, {correlation('precip_promedio', 'num_ventas')} AS r"

RAIN_SALES_CORRELATION = f"""
WITH training AS MATERIALIZED ({TRAINING_TABLE})
SELECT 'region' AS scope, region_id, {_DAILY_R} FROM training GROUP BY region_id
UNION ALL SELECT 'all', NULL, {_DAILY_R} FROM training
UNION ALL SELECT 'region_totals', NULL, count(*), {correlation("mean_rainfall", "sales")}
FROM ({RAIN_SALES_BY_REGION}) WHERE region_id IS NOT NULL AND mean_rainfall IS NOT NULL"""
