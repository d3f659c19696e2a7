"""DuckDB SQL reference implementations of the data-quality checks, run over the source tables in tests."""

from chubasco.plans.sql import (
    CLEAN_READINGS,
    FACT_SALES,
    SANITIZED_FIELDS,
    TYPED_FIELDS,
    with_coordinates,
)
from chubasco.quality.sources import FOREIGN_KEYS
from chubasco.sources.tables import SCHEMAS

SOURCE_ROW_COUNTS = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM {name}"
    for name in SCHEMAS
)

FIELD_CATALOG = f"""
SELECT field_name, column_name,
    count(DISTINCT doc_id) AS documents, count(DISTINCT doc_id) FILTER (field_value IS NOT NULL) AS filled_documents,
    count(*) OVER (PARTITION BY column_name) > 1 AS collides
FROM ({SANITIZED_FIELDS}) WHERE field_name != '_id' GROUP BY field_name, column_name"""

QUARANTINED_FIELDS = f"""
SELECT doc_id, position, field_name, field_value, CASE
    WHEN field_name IS NULL OR field_value IS NULL THEN 'null_field'
    WHEN NOT named THEN 'not_a_reading'
    WHEN NOT matched THEN 'part_count'
    WHEN id IS NULL THEN 'bad_id'
    WHEN sensor_id IS NULL THEN 'bad_sensor'
    WHEN valor IS NULL THEN 'bad_value'
    WHEN fecha IS NULL THEN 'bad_time'
END AS reason
FROM ({TYPED_FIELDS}) WHERE reason IS NOT NULL
UNION ALL SELECT _id, 0, NULL, NULL, 'no_fields' FROM sensor_eventos WHERE coalesce(len(campos), 0) = 0"""

LOCATION_PROBLEMS = " UNION ALL ".join(
    rf"""
    SELECT '{table}' AS table_name, {id_column}::VARCHAR AS row_id, ubicacion, CASE
        WHEN ubicacion IS NULL OR regexp_full_match(ubicacion, '[ \t\r\n]*') THEN 'missing'
        WHEN lat IS NULL OR lon IS NULL THEN 'unparsable'
        WHEN abs(lat) > 90 OR abs(lon) > 180 THEN 'out_of_range'
        WHEN ubicacion LIKE '%,%,%' THEN 'extra_parts'
        WHEN lat = 0 AND lon = 0 THEN 'zero'
    END AS problem, problem IN ('missing', 'unparsable') AS is_dropped
    FROM ({with_coordinates(table)}) WHERE problem IS NOT NULL"""
    for table, id_column in (("tiendas", "id"), ("ubicacion_sensores", "_id"))
)


def _foreign_key_check_sql(child: str, parent: str) -> str:
    return f"""
    SELECT '{child}' AS child_column, count(*) AS child_rows, count(*) FILTER (key IS NULL) AS null_rows,
        count(key) FILTER (matches = 0) AS unmatched_rows, count(*) FILTER (matches > 1) AS multi_match_rows,
        count(DISTINCT key) FILTER (matches = 0) AS unmatched_keys
    FROM (
        SELECT {child} AS key, (SELECT count(*) FROM {parent.split(".")[0]} WHERE {parent} = {child}) AS matches
        FROM {child.split(".")[0]}
    )"""


INTEGRITY_REPORT = f"WITH clean_readings AS ({CLEAN_READINGS})" + " UNION ALL ".join(
    _foreign_key_check_sql(child, parent) for child, parent in FOREIGN_KEYS.items()
)

RAINFALL_COVERAGE = f"""
SELECT tienda_id, CASE
    WHEN listed.id IS NULL THEN 'unknown_store'
    WHEN fecha_dia IS NULL THEN 'no_date'
    WHEN distancia_km IS NULL THEN 'no_location'
    WHEN precip_promedio IS NULL THEN 'no_rainfall'
    WHEN region_id IS NULL OR tamano_id IS NULL OR tipo_compra_id IS NULL THEN 'missing_attribute'
    ELSE 'modelled'
END AS outcome, count(*) AS fact_rows, count(*) / sum(count(*)) OVER (PARTITION BY tienda_id) AS share
FROM ({FACT_SALES}) LEFT JOIN (SELECT id FROM tiendas) listed ON listed.id = tienda_id GROUP BY tienda_id, outcome"""

OUTAGES = f"""
SELECT sensor_id, fecha AS silent_from, coalesce(following, latest) AS silent_to,
    date_diff('second', silent_from, silent_to) AS silent_seconds, following IS NULL AS is_open
FROM (
    SELECT *, lead(fecha) OVER (PARTITION BY sensor_id ORDER BY fecha) AS following, max(fecha) OVER () AS latest
    FROM (SELECT DISTINCT sensor_id, fecha FROM ({CLEAN_READINGS}))
)
WHERE silent_seconds > 86400"""

OUTLIER_READINGS = f"""
WITH readings AS MATERIALIZED ({CLEAN_READINGS})
SELECT readings.*, upper_quartile, if(valor < 0, 'negative', 'spike') AS reason
FROM readings LEFT JOIN (
    SELECT sensor_id, list(valor ORDER BY valor)[ceil(0.75 * count(*))::BIGINT] AS upper_quartile
    FROM readings WHERE valor > 0 GROUP BY sensor_id
) USING (sensor_id)
WHERE valor < 0 OR valor > 8 * upper_quartile"""
