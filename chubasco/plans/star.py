"""Star schema: the sales fact table and its four dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from chubasco.functions.dates import calendar_parts

STORE_ATTRIBUTES = ("region_id", "region_nombre", "tamano_id", "empleados")

# The names of the two sales channels.
IN_STORE = "Presencial"
ONLINE = "En línea"


def dim_product(products: DataFrame) -> DataFrame:
    """Build the product dimension, one row per product. Products are not deduplicated by name."""
    return products.selectExpr("id AS producto_id", "nombre AS producto_nombre")


def dim_channel(channels: DataFrame) -> DataFrame:
    """Build the channel dimension, one row per sales channel."""
    return channels.selectExpr("id AS tipo_compra_id", "tipo AS tipo_compra_nombre")


def with_region(stores: DataFrame, regions: DataFrame) -> DataFrame:
    """Add `known_region_id` and `region_nombre`, both null if the store has no matching region."""
    region_lookup = regions.selectExpr(
        "id AS known_region_id", "nombre AS region_nombre"
    )
    return stores.join(region_lookup, expr("region_id = known_region_id"), "left")


def dim_store(stores: DataFrame, regions: DataFrame) -> DataFrame:
    """Build the store dimension, including stores without a valid location. Unmatched region IDs become null."""
    return with_region(stores, regions).selectExpr(
        "id AS tienda_id",
        "known_region_id AS region_id",
        "region_nombre",
        "tamano_id",
        "empleados",
        "ubicacion",
    )


def dim_date(rows: DataFrame) -> DataFrame:
    """Build the date dimension, one row per distinct `fecha_dia` including null. Date gaps are not filled."""
    return rows.select("fecha_dia").distinct().withColumns(calendar_parts("fecha_dia"))


def with_store_attributes(rows: DataFrame, stores: DataFrame) -> DataFrame:
    """Add region, size and employee count from the store dimension. Unmatched stores get nulls."""
    return rows.join(stores, "tienda_id", "left").select(
        *rows.columns, *STORE_ATTRIBUTES
    )


def to_fact_grain(lines: DataFrame) -> DataFrame:
    """Conform sale lines to the fact table by dropping the sale timestamp and renaming the product key."""
    return lines.drop("fecha_venta").withColumnRenamed("product_id", "producto_id")


def fact_sales(enriched_sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Build the sales fact table, one row per enriched sale line with its store attributes."""
    return with_store_attributes(to_fact_grain(enriched_sales), stores)


def to_fact_counts(fact: DataFrame) -> DataFrame:
    """Add a `fact_rows` count of 1 to each fact row to match the pre-aggregated format that reports expect."""
    return fact.withColumn("fact_rows", expr("1L"))
