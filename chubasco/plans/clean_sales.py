"""Validate sales and flag duplicates so that each invoice has at most one clean sale."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from chubasco.runtime import materialize_lookup, materialize

CLEAN = "clean"

_STATUS = f"""CASE
    WHEN factura_id IS NULL THEN 'no_invoice'
    WHEN is_listed IS NULL THEN 'unknown_store'
    WHEN lines IS NULL THEN 'no_lines'
    WHEN venta_id > first_sale THEN 'repeated'
    ELSE '{CLEAN}' END"""


def classify_sales(
    sales: DataFrame, tickets: DataFrame, stores: DataFrame
) -> DataFrame:
    """Add line aggregates and a `status` to each sale. Only an invoice's first sale at a known store can be clean."""
    known_stores = materialize_lookup(
        stores.selectExpr("id AS tienda_id", "true AS is_listed")
    )
    sales = sales.selectExpr("id AS venta_id", "tienda_id", "factura_id").join(
        known_stores, "tienda_id", "left"
    )
    first_sales = (
        sales.filter("is_listed")
        .groupBy("factura_id")
        .agg(F.min("venta_id").alias("first_sale"))
    )
    line_stats = tickets.groupBy("factura_id").agg(
        count("*").alias("lines"),
        count_distinct("product_id").alias("products"),
        F.min("fecha_venta").alias("first_sold"),
        F.max("fecha_venta").alias("last_sold"),
    )
    # Materialize at one row per invoice so Spark can split join partitions skewed by duplicate or null invoice ids.
    invoices = materialize(line_stats.join(first_sales, "factura_id", "left"))
    return sales.join(invoices, "factura_id", "left").selectExpr(
        "venta_id",
        "tienda_id",
        "factura_id",
        "coalesce(lines, 0) AS lines",
        "coalesce(products, 0) AS products",
        "first_sold",
        "last_sold",
        f"{_STATUS} AS status",
    )
