"""The nine source tables, their required schemas, and the manifest that maps each table to its reader."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

RELATIONAL_SCHEMAS = {
    "ventas": "id bigint, tienda_id bigint, factura_id bigint",
    "ticket": "factura_id bigint, fecha_venta timestamp_ntz, product_id bigint, tipo_compra_id bigint",
    "productos": "id bigint, nombre string",
    "tiendas": "id bigint, region_id bigint, tamano_id bigint, empleados bigint, ubicacion string",
    "tipos_compra": "id bigint, tipo string",
    "regiones": "id bigint, nombre string",
    "tamanos": "id bigint, nombre string",
}
DOCUMENT_SCHEMAS = {
    "ubicacion_sensores": "_id string, id bigint, name string, ubicacion string, region_id bigint",
    "sensor_eventos": "_id string, campos array<struct<nombre: string, valor: string>>",
}
SCHEMAS = RELATIONAL_SCHEMAS | DOCUMENT_SCHEMAS

# Sources are opened lazily, when their reader is called, so an unavailable source does not affect the others.
Manifest = Mapping[str, Callable[[], DataFrame]]


def required_columns(name: str) -> list[str]:
    """Return the columns a source must have. Extra columns are allowed."""
    return StructType.fromDDL(SCHEMAS[name]).names if name in SCHEMAS else []


def read_source(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the required columns from `<folder>/<name>.parquet`."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")


def read_whole(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read all columns from `<folder>/<name>.parquet`, merging the schemas of its files."""
    return spark.read.parquet(f"{folder}/{name}.parquet", mergeSchema=True)


def parquet_manifest(spark: SparkSession, folder: str, *names: str) -> Manifest:
    """Build a manifest that reads all columns of the named Parquet tables in `folder` (default: all nine sources)."""
    return {name: partial(read_whole, spark, folder, name) for name in names or SCHEMAS}
