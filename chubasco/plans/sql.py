"""A deliberately simple DuckDB SQL implementation of the data model, used as the reference in tests."""

_WHITESPACE_PATTERN = r"[ \t\r\n]*"


def integer(expr: str) -> str:
    """Return SQL that parses `expr` as a 64-bit integer, or null if invalid."""
    digits = f"regexp_extract({expr}, '^{_WHITESPACE_PATTERN}([+-]?[0-9]+){_WHITESPACE_PATTERN}$', 1)"
    return f"try_cast({digits} AS BIGINT)"


def decimal(expr: str) -> str:
    """Return SQL that parses `expr` as a finite double, or null if invalid."""
    pattern = rf"^{_WHITESPACE_PATTERN}([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?){_WHITESPACE_PATTERN}$"
    number = f"try_cast(regexp_extract({expr}, '{pattern}', 1) AS DOUBLE)"
    return f"if(isfinite({number}), {number}, NULL)"


def timestamp(expr: str) -> str:
    """Return SQL that parses `expr` as a timestamp, or null if invalid."""
    pattern = "[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
    return f"if(regexp_full_match({expr}, '{pattern}') AND {expr} >= '0001', try_cast({expr} AS TIMESTAMP), NULL)"


def distance(a: str, b: str) -> str:
    """Return SQL for the great-circle distance in km between the rows aliased `a` and `b`."""
    haversine = (
        f"pow(sin(radians({b}.lat - {a}.lat) / 2), 2)"
        f" + cos(radians({a}.lat)) * cos(radians({b}.lat)) * pow(sin(radians({b}.lon - {a}.lon) / 2), 2)"
    )
    return f"2 * 6371 * asin(sqrt(least(greatest({haversine}, 0), 1)))"


def correlation(x: str, y: str) -> str:
    """Return SQL for the Pearson correlation, which is null if either input is constant."""
    return f"if(min({x}) < max({x}) AND min({y}) < max({y}), corr({x}, {y}), NULL)"


def with_coordinates(table: str) -> str:
    """Return SQL that adds parsed `lat` and `lon` columns to `table`, each null if invalid."""
    lat, lon = (decimal(f"string_split(ubicacion, ',')[{index}]") for index in (1, 2))
    return f"SELECT *, {lat} AS lat, {lon} AS lon FROM {table}"


def _with_calendar(dates_query: str) -> str:
    return f"""
    SELECT fecha_dia, year(fecha_dia)::INT AS anio, month(fecha_dia)::INT AS mes, day(fecha_dia)::INT AS dia,
        dayofweek(fecha_dia)::INT + 1 AS dia_semana, quarter(fecha_dia)::INT AS trimestre
    FROM ({dates_query})"""


def _last_value(name: str) -> str:
    return f"""list_reverse("values")[list_position(list_reverse(names), '{name}')]"""


FIELDS = """
SELECT doc_id, position::INT AS position, field.nombre AS field_name, field.valor AS field_value,
    string_split(field.nombre, ';') AS names, string_split(field.valor, ';') AS "values"
FROM (SELECT _id AS doc_id, generate_subscripts(campos, 1) AS position, unnest(campos) AS field FROM sensor_eventos)"""

_UNSAFE_CHAR_PATTERN = r"[;,=(){}\n\t]"
_TRIM_PATTERN = r"^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$"

SANITIZED_FIELDS = f"""
SELECT doc_id, position, field_name, field_value,
    regexp_replace(regexp_replace(field_name, '{_UNSAFE_CHAR_PATTERN}', '_', 'g'), '{_TRIM_PATTERN}', '', 'g') AS column_name
FROM ({FIELDS})"""

SPLIT_FIELDS = f"""SELECT doc_id, position, names, "values" FROM ({FIELDS})"""

MATCHING_FIELDS = f"""{SPLIT_FIELDS} WHERE len(names) = len("values")"""

RECORD_VALUES = f"""
SELECT doc_id, position, name, arg_max(value, part) AS value
FROM (
    SELECT doc_id, position, unnest(names) AS name, unnest("values") AS value, generate_subscripts(names, 1) AS part
    FROM ({MATCHING_FIELDS})
)
GROUP BY ALL"""

VALIDATED_FIELDS = f"""
SELECT *, list_has_any(names, ['id', 'Sensor_id', 'valor', 'fecha']) AS named, len(names) = len("values") AS matched,
    {_last_value("id")} AS id, {_last_value("Sensor_id")} AS sensor_id,
    {_last_value("valor")} AS valor, {_last_value("fecha")} AS fecha
FROM ({FIELDS})"""

UNPACKED_READINGS = f"SELECT id, sensor_id, valor, fecha FROM ({VALIDATED_FIELDS}) WHERE named AND matched"

TYPED_FIELDS = f"""
SELECT * REPLACE (
    {integer("id")} AS id, {integer("sensor_id")} AS sensor_id,
    {decimal("valor")} AS valor, {timestamp("fecha")} AS fecha
)
FROM ({VALIDATED_FIELDS})"""

TYPED_READINGS = (
    f"SELECT id, sensor_id, valor, fecha FROM ({TYPED_FIELDS}) WHERE named AND matched"
)

READING_TIMES = f"SELECT fecha AS fecha_text, {timestamp('fecha')} AS fecha FROM ({UNPACKED_READINGS})"

READINGS_WITH_LINEAGE = f"""
SELECT doc_id, position, id, sensor_id, valor, fecha FROM ({TYPED_FIELDS})
WHERE matched AND id IS NOT NULL AND sensor_id IS NOT NULL AND valor IS NOT NULL AND fecha IS NOT NULL"""

CLEAN_READINGS = f"SELECT id, sensor_id, valor, fecha FROM ({READINGS_WITH_LINEAGE})"

# Round means to 12 decimal places so that equal means compare equal regardless of summation order.
DAILY_TOTALS = f"""
SELECT sensor_id, fecha::DATE AS fecha_dia, count(*) AS readings,
    round(favg(valor), 12) AS precip_promedio, max(valor) AS precip_max, min(valor) AS precip_min
FROM ({CLEAN_READINGS}) GROUP BY ALL"""

DAILY_RAINFALL = f"SELECT * EXCLUDE (readings) FROM ({DAILY_TOTALS})"

SENSOR_REGISTRY = "SELECT * EXCLUDE (_id) FROM ubicacion_sensores"

STORE_LOCATION_PARTS = """
SELECT id, string_split(ubicacion, ',')[1] AS lat_text, string_split(ubicacion, ',')[2] AS lon_text FROM tiendas"""

CLEAN_STORES = f"SELECT * FROM ({with_coordinates('tiendas')}) WHERE lat IS NOT NULL AND lon IS NOT NULL"

LOCATED_SENSORS = f"SELECT * FROM ({with_coordinates('ubicacion_sensores')}) WHERE lat IS NOT NULL AND lon IS NOT NULL"

CLEAN_SENSORS = f"SELECT * EXCLUDE (_id) FROM ({LOCATED_SENSORS})"

STORE_COORDINATES = f"SELECT id AS tienda_id, lat, lon FROM ({CLEAN_STORES})"

# Intentionally a brute-force cross join: the grid search is tested against it.
STORE_SENSOR_PAIRS = f"""
SELECT t.id AS tienda_id, t.ubicacion AS tienda_ubicacion, t.lat AS tienda_lat, t.lon AS tienda_lon,
    s._id AS sensor_doc_id, s.id AS sensor_id, s.name AS sensor_nombre, {distance("t", "s")} AS distancia_km,
    rank() OVER (PARTITION BY t.id ORDER BY distancia_km)::INT AS distance_rank
FROM ({CLEAN_STORES}) t, ({LOCATED_SENSORS}) s"""

NEAREST_SENSOR = f"SELECT * EXCLUDE (sensor_doc_id, distance_rank) FROM ({STORE_SENSOR_PAIRS}) WHERE distance_rank = 1"

SENSOR_BEARINGS = f"""
SELECT tienda_id, sensor_id, distancia_km, degrees(atan2(
    sin(radians(lon - tienda_lon)) * cos(radians(lat)) + 0,
    cos(radians(tienda_lat)) * sin(radians(lat))
        - sin(radians(tienda_lat)) * cos(radians(lat)) * cos(radians(lon - tienda_lon)) + 0)) AS bearing
FROM ({STORE_SENSOR_PAIRS}) JOIN ({LOCATED_SENSORS}) ON sensor_doc_id = _id WHERE distance_rank = 1"""

STORE_SENSORS = f"SELECT tienda_id, min(sensor_id) AS sensor_id FROM ({NEAREST_SENSOR}) GROUP BY ALL"

STORES_WITH_REGIONS = """
SELECT t.*, r.id AS known_region_id, r.nombre AS region_nombre
FROM tiendas t LEFT JOIN regiones r ON t.region_id = r.id"""

DIM_STORE = f"""
SELECT id AS tienda_id, known_region_id AS region_id, region_nombre, tamano_id, empleados, ubicacion
FROM ({STORES_WITH_REGIONS})"""

DIM_PRODUCT = "SELECT id AS producto_id, nombre AS producto_nombre FROM productos"

DIM_CHANNEL = (
    "SELECT id AS tipo_compra_id, tipo AS tipo_compra_nombre FROM tipos_compra"
)

SALES = "SELECT * FROM ventas"

INVOICE_LINES = "SELECT * FROM ticket"

DATED_LINES = "SELECT *, fecha_venta::DATE AS fecha_dia FROM ticket"

LINES_IN_FACT_COLUMNS = f"SELECT factura_id, fecha_dia, product_id AS producto_id, tipo_compra_id FROM ({DATED_LINES})"

COMPLETE_LINES = "SELECT * FROM ticket WHERE COLUMNS(*) IS NOT NULL"

ONLINE_LINES = "SELECT * FROM ticket WHERE tipo_compra_id IN (SELECT id FROM tipos_compra WHERE tipo = 'En línea')"

INVOICED_DAYS = f"SELECT DISTINCT fecha_dia FROM ({DATED_LINES})"

INVOICED_CALENDAR = _with_calendar(INVOICED_DAYS)

_LINE_COLUMNS = "v.id AS venta_id, tienda_id, factura_id, fecha_venta, fecha_dia, product_id, tipo_compra_id"

SALES_WITH_LINES = (
    f"SELECT {_LINE_COLUMNS} FROM ventas v LEFT JOIN ({DATED_LINES}) USING (factura_id)"
)

SOLD_LINES = (
    f"SELECT {_LINE_COLUMNS} FROM ventas v JOIN ({DATED_LINES}) USING (factura_id)"
)

DIM_DATE = _with_calendar(f"SELECT DISTINCT fecha_dia FROM ({SALES_WITH_LINES})")

SALES_WITH_SENSORS = f"""
SELECT v.*, sensor_id, sensor_nombre, distancia_km FROM ventas v LEFT JOIN ({NEAREST_SENSOR}) USING (tienda_id)"""

SALES_WITH_STORES = f"""
SELECT v.*, region_id, region_nombre, tamano_id, empleados FROM ventas v LEFT JOIN ({DIM_STORE}) USING (tienda_id)"""


def with_weather(query: str) -> str:
    """Return SQL that joins `query` to each store's nearest sensors and their same-day rainfall."""
    return f"""
    SELECT r.*, sensor_id, sensor_nombre, distancia_km, precip_promedio, precip_max, precip_min
    FROM ({query}) r
    LEFT JOIN ({NEAREST_SENSOR}) USING (tienda_id)
    LEFT JOIN ({DAILY_RAINFALL}) USING (sensor_id, fecha_dia)"""


SELLING_DAYS = f"""
SELECT tienda_id, fecha_dia, count(*) AS lines FROM ({SOLD_LINES})
WHERE fecha_dia IS NOT NULL AND tienda_id IN (SELECT id FROM tiendas) GROUP BY ALL"""

SELLING_DAY_WEATHER = with_weather(SELLING_DAYS)

ENRICHED_SALES = with_weather(SALES_WITH_LINES)

FACT_SALES = f"""
SELECT venta_id, tienda_id, factura_id, fecha_dia, product_id AS producto_id, tipo_compra_id, sensor_id, sensor_nombre,
    distancia_km, precip_promedio, precip_max, precip_min, region_id, region_nombre, tamano_id, empleados
FROM ({ENRICHED_SALES}) LEFT JOIN ({DIM_STORE}) USING (tienda_id)"""

SALES_PER_EMPLOYEE = f"""
SELECT t.id AS tienda_id, if(t.empleados != 0, count(venta_id) / t.empleados, 0) AS sales_per_employee
FROM tiendas t LEFT JOIN ({FACT_SALES}) f ON f.tienda_id = t.id GROUP BY t.id, t.empleados"""

SALES_PER_MODEL_KEY = f"""
SELECT tienda_id, fecha_dia, region_id, tamano_id, tipo_compra_id, precip_promedio, precip_max, count(*) AS num_ventas
FROM ({FACT_SALES}) GROUP BY ALL"""

TRAINING_TABLE = f"""
SELECT *, dayofweek(fecha_dia)::INT + 1 AS dia_semana, month(fecha_dia)::INT AS mes
FROM ({SALES_PER_MODEL_KEY}) WHERE COLUMNS(*) IS NOT NULL"""

STORE_DAY_PANEL = f"""
WITH sold AS MATERIALIZED ({SELLING_DAYS}),
spans AS (SELECT tienda_id, min(fecha_dia) AS opened, max(fecha_dia) AS closed FROM sold GROUP BY ALL)
SELECT tienda_id, fecha_dia, coalesce(lines, 0) AS sales, sensor_id, precip_promedio, precip_max
FROM spans JOIN (SELECT DISTINCT fecha_dia FROM sold) ON fecha_dia BETWEEN opened AND closed
LEFT JOIN sold USING (tienda_id, fecha_dia)
LEFT JOIN ({STORE_SENSORS}) USING (tienda_id)
LEFT JOIN ({DAILY_RAINFALL}) USING (sensor_id, fecha_dia)"""

CLASSIFIED_SALES = """
SELECT v.id AS venta_id, tienda_id, v.factura_id, count(t.factura_id) AS lines, count(DISTINCT product_id) AS products,
    min(fecha_venta) AS first_sold, max(fecha_venta) AS last_sold, CASE
        WHEN v.factura_id IS NULL THEN 'no_invoice'
        WHEN NOT EXISTS (FROM tiendas s WHERE s.id = v.tienda_id) THEN 'unknown_store'
        WHEN lines = 0 THEN 'no_lines'
        WHEN EXISTS (
            FROM ventas e JOIN tiendas s ON s.id = e.tienda_id WHERE e.factura_id = v.factura_id AND e.id < v.id)
            THEN 'repeated'
        ELSE 'clean' END AS status
FROM ventas v LEFT JOIN ticket t ON t.factura_id = v.factura_id GROUP BY v.id, v.tienda_id, v.factura_id"""
