"""Batch equivalents of the streaming sales jobs in DuckDB SQL, used as reference queries in tests."""

from chubasco.plans.sql import SOLD_LINES, with_weather

ENRICHED_LINES = with_weather(SOLD_LINES)

STORE_HOURLY_SALES = f"""
SELECT tienda_id, date_trunc('hour', fecha_venta) AS hour_start, count(*) AS sales,
    count(DISTINCT factura_id) AS invoices
FROM ({SOLD_LINES}) WHERE tienda_id IS NOT NULL AND fecha_venta IS NOT NULL GROUP BY ALL"""
