"""Brute-force (all-pairs) DuckDB SQL versions of the sensor network queries, used as a reference in tests."""

from chubasco.plans.sql import (
    CLEAN_STORES,
    DAILY_RAINFALL,
    LOCATED_SENSORS,
    SELLING_DAYS,
    STORE_SENSOR_PAIRS,
    distance,
)

_PAIR_COLUMNS = "tienda_id, sensor_doc_id, sensor_id, distancia_km"

STORE_SENSOR_DISTANCES = (
    f"SELECT {_PAIR_COLUMNS} FROM ({STORE_SENSOR_PAIRS}) WHERE distancia_km <= 5"
)

NEARBY_SENSOR_RANKS = f"SELECT {_PAIR_COLUMNS}, distance_rank FROM ({STORE_SENSOR_PAIRS}) WHERE distancia_km <= 5"

RANKED_SENSORS = f"SELECT {_PAIR_COLUMNS}, distance_rank FROM ({STORE_SENSOR_PAIRS}) WHERE distance_rank <= 3"


def single_nearest_sql(condition: str) -> str:
    """Build SQL that selects each store's nearest sensor matching `condition`, breaking ties by lowest ID."""
    return f"""
    SELECT tienda_id, sensor_id, distancia_km FROM ({STORE_SENSOR_PAIRS}) WHERE {condition}
    QUALIFY row_number() OVER (PARTITION BY tienda_id ORDER BY distancia_km, sensor_id) = 1"""


SINGLE_NEAREST_SENSOR = single_nearest_sql("sensor_id IS NOT NULL")

SENSOR_DISPLACEMENTS = f"""
SELECT s._id AS sensor_doc_id, id AS sensor_id, {distance("origin", "s")} AS moved_km
FROM ({LOCATED_SENSORS}) s
JOIN (
    SELECT * FROM ({LOCATED_SENSORS}) QUALIFY row_number() OVER (PARTITION BY id ORDER BY _id) = 1
) origin USING (id)"""

INTERPOLATED_RAINFALL = f"""
SELECT tienda_id, fecha_dia, count(*)::INT AS sensors, sum(weight * precip_promedio) / sum(weight) AS rainfall
FROM (
    SELECT tienda_id, sensor_id, 1 / pow(greatest(min(distancia_km), 0.1), 2) AS weight
    FROM ({STORE_SENSOR_DISTANCES}) GROUP BY ALL
) JOIN ({DAILY_RAINFALL}) USING (sensor_id)
GROUP BY ALL"""

NEIGHBOUR_AGREEMENT = f"""
WITH daily AS MATERIALIZED ({DAILY_RAINFALL}),
pairs AS (
    SELECT a.id AS sensor_a, b.id AS sensor_b, min({distance("a", "b")}) AS distancia_km
    FROM ({LOCATED_SENSORS}) a JOIN ({LOCATED_SENSORS}) b ON a.id < b.id GROUP BY ALL HAVING distancia_km <= 5
)
SELECT pairs.*, count(b.fecha_dia) AS shared_days,
    avg(abs(a.precip_promedio - b.precip_promedio)) AS mean_abs_difference,
    avg(((a.precip_max > 0) = (b.precip_max > 0))::INT) AS wet_agreement
FROM pairs LEFT JOIN daily a ON a.sensor_id = sensor_a
LEFT JOIN daily b ON b.sensor_id = sensor_b AND b.fecha_dia = a.fecha_dia
GROUP BY ALL"""

FALLBACK_SENSORS = f"""
WITH days AS MATERIALIZED (
    SELECT tienda_id, fecha_dia FROM ({SELLING_DAYS}) WHERE tienda_id IN (SELECT id FROM ({CLEAN_STORES}))
),
chosen AS (
    SELECT tienda_id, fecha_dia, sensor_id, distancia_km, precip_promedio, distance_rank > 1 AS is_fallback
    FROM ({STORE_SENSOR_PAIRS}) JOIN ({DAILY_RAINFALL}) USING (sensor_id)
    QUALIFY row_number() OVER (PARTITION BY tienda_id, fecha_dia ORDER BY distancia_km, sensor_id) = 1
)
SELECT * FROM days LEFT JOIN chosen USING (tienda_id, fecha_dia)"""

STORE_ZONES = f"""
WITH RECURSIVE links AS MATERIALIZED (
    SELECT a.id AS tienda_id, b.id AS other FROM ({CLEAN_STORES}) a JOIN ({CLEAN_STORES}) b ON {distance("a", "b")} <= 3
),
reached AS (
    SELECT * FROM links
    UNION SELECT reached.tienda_id, links.other FROM reached JOIN links ON links.tienda_id = reached.other
)
SELECT * FROM (SELECT tienda_id, min(other) AS zone_id, count(*) AS zone_stores FROM reached GROUP BY ALL)
JOIN (SELECT tienda_id, count(*) - 1 AS neighbours FROM links GROUP BY ALL) USING (tienda_id)"""

UNCOVERED_STORES = f"""
SELECT id AS tienda_id, min(distancia_km) AS current_km, lat, lon
FROM ({CLEAN_STORES}) LEFT JOIN ({STORE_SENSOR_PAIRS}) pairs ON pairs.tienda_id = id
GROUP BY ALL HAVING current_km IS NULL OR current_km > 2"""
