"""Read document collections from JSON Lines exports or through a Spark connector."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, from_json, lit, map_entries, struct
from pyspark.sql.types import StructType

from chubasco.operators.columns import with_columns_no_pushdown
from chubasco.sources.tables import DOCUMENT_SCHEMAS, Manifest

_CORRUPT_RECORD_COLUMN = "_broken_line"
_PACKED_COLLECTION = "sensor_eventos"


class Collection(NamedTuple):
    """An export's parsed documents and its corrupt records, which are kept as raw text in a `line` column."""

    documents: DataFrame
    broken_lines: DataFrame


def _read_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path).toDF("line").filter("trim(line) != ''")


def scan_documents(
    spark: SparkSession, path: str, schema: str | None = None
) -> Collection:
    """Read documents into one column per field, with nulls for missing fields.

    Fields in `schema` come first, with their declared types. The rest are inferred in an extra pass over all documents.
    """
    options = {"columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN}
    declared = StructType.fromDDL(schema) if schema else StructType()
    inferred = (
        spark.read.options(**options)
        .json(path)
        .drop(_CORRUPT_RECORD_COLUMN, *declared.names)
        .schema
    )
    document = from_json(
        "line",
        StructType([*declared, *inferred]).add(_CORRUPT_RECORD_COLUMN, "string"),
        options,
    )
    parsed = with_columns_no_pushdown(_read_lines(spark, path), {"document": document})
    is_valid = expr(
        f"document IS NOT NULL AND document.{_CORRUPT_RECORD_COLUMN} IS NULL"
    )
    return Collection(
        parsed.filter(is_valid).select("document.*").drop(_CORRUPT_RECORD_COLUMN),
        parsed.filter(~is_valid).select("line"),
    )


def scan_packed_documents(spark: SparkSession, path: str) -> Collection:
    """Read documents with dynamic field names as `_id` plus `campos`, a name-value array of the remaining fields.

    An `_id` exported as `{"$oid": ...}` is unwrapped.
    """
    entries = map_entries(from_json("line", "map<string, string>"))
    fields = entries.cast("array<struct<nombre: string, valor: string>>")
    parsed = with_columns_no_pushdown(_read_lines(spark, path), {"fields": fields})
    documents = (
        parsed.filter("fields IS NOT NULL")
        .selectExpr(
            "get(filter(fields, field -> field.nombre = '_id'), 0).valor AS _id",
            "filter(fields, field -> field.nombre != '_id') AS campos",
        )
        .withColumn(
            "_id",
            expr(
                """if(startswith(_id, '{'), get_json_object(_id, "$['$oid']"), _id)"""
            ),
        )
    )
    return Collection(documents, parsed.filter("fields IS NULL").select("line"))


def scan_export(spark: SparkSession, path: str, collection_name: str) -> Collection:
    """Read an export of one of the two sensor collections, with all its fields."""
    if collection_name == _PACKED_COLLECTION:
        return scan_packed_documents(spark, path)
    return scan_documents(spark, path, DOCUMENT_SCHEMAS[collection_name])


def pack_fields(documents: DataFrame) -> DataFrame:
    """Pack all columns except `_id` into the name-value array `campos`. Null values are treated as absent fields."""
    names = [name for name in documents.columns if name != "_id"]
    values = (col(f"`{name.replace('`', '``')}`").cast("string") for name in names)
    fields = (
        struct(lit(name).alias("nombre"), value.alias("valor"))
        for name, value in zip(names, values)
    )
    non_null_fields = F.filter(array(*fields), lambda field: field.valor.isNotNull())
    return documents.select(col("_id").cast("string"), non_null_fields.alias("campos"))


def connector_manifest(
    spark: SparkSession, connector: str, options: Mapping[str, Mapping[str, str]]
) -> Manifest:
    """Build a manifest of collections read by the Spark data source `connector`, each with its own reader options.

    The connector infers the schema. If it uses sampling, configure a sample size large enough to cover every field.
    """

    def read_collection(name: str) -> DataFrame:
        documents = spark.read.load(format=connector, **options[name])
        return pack_fields(documents) if name == _PACKED_COLLECTION else documents

    return {name: partial(read_collection, name) for name in options}
