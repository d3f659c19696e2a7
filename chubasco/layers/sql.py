"""DuckDB reference queries over the source tables. Tests use them as the expected output of the lake jobs."""

from chubasco.plans import sql as plans
from chubasco.sources.tables import RELATIONAL_SCHEMAS

_TABLES = {
    "bronze": {name: f"SELECT * FROM {name}" for name in RELATIONAL_SCHEMAS}
    | {
        "ubicacion_sensores": plans.SENSOR_REGISTRY,
        "sensor_eventos": plans.UNPACKED_READINGS,
    },
    "silver": {
        "tiendas_clean": plans.CLEAN_STORES,
        "sensores_clean": plans.CLEAN_SENSORS,
        "ventas_sensores_cruzado": plans.ENRICHED_SALES,
    },
    "gold": {
        "fact_ventas": plans.FACT_SALES,
        "dim_tiendas": plans.DIM_STORE,
        "dim_fecha": plans.DIM_DATE,
        "dim_producto": plans.DIM_PRODUCT,
        "dim_sector": plans.DIM_CHANNEL,
        "predicciones": f"""
            SELECT tienda_id, fecha_dia, precip_promedio, precip_max, dia_semana, mes,
                num_ventas AS ventas_reales, NULL AS ventas_predichas
            FROM ({plans.TRAINING_TABLE})""",
    },
}


def _row_count_sql(query: str) -> str:
    return f"(SELECT count(*) FROM ({query}))"


def _column_names_sql(query: str) -> str:
    return f"(SELECT string_agg(column_name, ',' ORDER BY column_name) FROM (DESCRIBE {query}))"


def _audit_sql(*built_layers: str) -> str:
    return " UNION ALL ".join(
        f"SELECT '{layer}' AS layer, '{name}' AS table_name, "
        + (
            f"'OK' AS status, {_row_count_sql(query)} AS row_count"
            if layer in built_layers
            else "'ERROR', NULL"
        )
        for layer, tables in _TABLES.items()
        for name, query in tables.items()
    )


LANDINGS = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS table_name, 'OK' AS status, {_row_count_sql(query)} AS source_rows, {_row_count_sql(query)} AS landed_rows,
        {_row_count_sql(f"DESCRIBE {query}")}::INT AS column_count, NULL::VARCHAR AS error"""
    for name, query in _TABLES["bronze"].items()
)

GUARDED_OVERWRITE_STEPS = f"""
SELECT step::INT AS step, step != 3 AS accepted, {_row_count_sql("FROM sensor_eventos")} AS row_count, 'campos' AS column_names
FROM range(1, 4) steps(step)
UNION ALL SELECT 4, true, {_row_count_sql(plans.UNPACKED_READINGS)}, {_column_names_sql(plans.UNPACKED_READINGS)}"""

PUBLISHED_TABLES = " UNION ALL ".join(
    f"SELECT 'gold_{name}' AS table_name, {_row_count_sql(query)} AS row_count, {_column_names_sql(query)} AS column_names"
    for name, query in _TABLES["gold"].items()
)

SALES_BY_SIZE = f"""
SELECT t.tamano_id, count(DISTINCT t.id) AS stores, count(venta_id) AS sales
FROM tiendas t LEFT JOIN ({plans.FACT_SALES}) f ON f.tienda_id = t.id GROUP BY ALL"""

SILVER_AUDIT = _audit_sql("bronze", "silver")

FULL_AUDIT = _audit_sql("bronze", "silver", "gold")
