"""DuckDB reference queries for tests. Each computes an incremental job's expected final result from scratch."""

from chubasco.network.sql import SINGLE_NEAREST_SENSOR, single_nearest_sql
from chubasco.plans.sql import CLEAN_READINGS, FACT_SALES, READINGS_WITH_LINEAGE

CURRENT_READINGS = f"""
SELECT id, sensor_id, valor, fecha, doc_id FROM ({READINGS_WITH_LINEAGE})
QUALIFY row_number() OVER (PARTITION BY id ORDER BY doc_id DESC, position DESC) = 1"""

RAIN_EPISODES = f"""
WITH wet AS (
    SELECT *, fecha > lag(fecha) OVER (PARTITION BY sensor_id ORDER BY fecha) + INTERVAL 6 HOURS AS after_break
    FROM ({CLEAN_READINGS}) WHERE valor > 0
)
SELECT sensor_id, min(fecha) AS started, max(fecha) AS ended, count(*) AS readings, max(valor) AS peak
FROM (SELECT *, count(*) FILTER (after_break) OVER (PARTITION BY sensor_id ORDER BY fecha) AS episode FROM wet)
GROUP BY sensor_id, episode"""

_STORED_ON = (
    "DATE '1970-01-01' + (try_cast('0x' || left(doc_id, 8) AS BIGINT) // 86400)::INT"
)

_DAYS = f"""
SELECT sensor_id, fecha::DATE AS fecha_dia, count(*) AS readings,
    avg(valor) AS precip_promedio, max(valor) AS precip_max,
    min(valor) AS precip_min, avg(valor) FILTER (NOT late) AS on_time_mean,
    CASE WHEN bool_and(late) THEN 'inserted' WHEN bool_or(late) THEN 'updated' ELSE 'untouched' END AS action
FROM (
    SELECT *, regexp_matches(doc_id, '^[0-9a-fA-F]{{8}}') AND {_STORED_ON} > fecha::DATE AS late
    FROM ({READINGS_WITH_LINEAGE})
)
GROUP BY ALL"""

MERGED_DAILY_RAINFALL = f"SELECT * EXCLUDE (on_time_mean) FROM ({_DAYS})"

BACKFILLED_RAINFALL = f"""
SELECT tienda_id, sensor_id, fecha_dia, count(*) AS fact_rows,
    on_time_mean AS old_rainfall, f.precip_promedio AS new_rainfall
FROM ({FACT_SALES}) f JOIN ({_DAYS}) USING (sensor_id, fecha_dia) WHERE action != 'untouched' GROUP BY ALL"""

LOADED_DAYS = f"""
SELECT fecha_dia, if(fecha_dia > max(fecha_dia) OVER () - 7, 2, 1) AS load_number, count(*) AS sales,
    count(DISTINCT tienda_id) AS stores, avg(precip_promedio) AS mean_rainfall
FROM ({FACT_SALES}) GROUP BY fecha_dia"""

_ACTIVE = f"SELECT sensor_id FROM ({CLEAN_READINGS}) QUALIFY fecha::DATE > max(fecha::DATE) OVER () - 7"

REASSIGNED_SENSORS = f"""
SELECT tienda_id, a.sensor_id AS old_sensor_id, a.distancia_km AS old_km, b.sensor_id AS new_sensor_id,
    b.distancia_km AS new_km,
    CASE WHEN b.sensor_id IS NULL THEN 'removed' WHEN a.sensor_id = b.sensor_id THEN 'kept' ELSE 'moved' END AS action
FROM ({SINGLE_NEAREST_SENSOR}) a LEFT JOIN ({single_nearest_sql(f"sensor_id IN ({_ACTIVE})")}) b USING (tienda_id)"""
