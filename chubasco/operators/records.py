"""Parse packed records: document fields whose name is a delimited header and whose value is the delimited row."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    array_size,
    arrays_overlap,
    coalesce,
    col,
    expr,
    get,
    lit,
    reverse,
    when,
)

from chubasco.functions.parsing import split_parts
from chubasco.operators.columns import with_columns_no_pushdown

SEPARATOR = ";"


def explode_document_fields(documents: DataFrame) -> DataFrame:
    """Explode documents to one row per field: `doc_id`, 1-based `position`, `field_name` and `field_value`.

    A document with no fields produces one row at position 0, so it can still be accounted for.
    """
    return documents.selectExpr(
        "_id", "posexplode_outer(campos) AS (place, field)"
    ).selectExpr(
        "_id AS doc_id",
        "coalesce(place + 1, 0) AS position",
        "field.nombre AS field_name",
        "field.valor AS field_value",
    )


def split_records(fields: DataFrame, separator: str = SEPARATOR) -> DataFrame:
    """Split each field's name and value on `separator`, adding the array columns `names` and `values`."""
    return fields.withColumns(
        {
            "names": split_parts("field_name", separator),
            "values": split_parts("field_value", separator),
        }
    )


def part_counts_match() -> Column:
    """Return a predicate that is true when `names` and `values` have the same length."""
    return array_size("names") == array_size("values")


def record_map() -> Column:
    """Build a map from the equal-length `names` and `values` arrays. Duplicate names keep their last value."""
    return expr(
        "map_from_entries(transform(array_distinct(names),"
        " name -> (name, element_at(`values`, -int(array_position(reverse(names), name))))))"
    )


def validate_records(
    fields: DataFrame, column_mapping: Mapping[str, str], separator: str = SEPARATOR
) -> DataFrame:
    """Add one string column per `column_mapping` entry, and a `defect` column with any validation error.

    `column_mapping` maps header names to column names, in standard header order. Other headers may reorder names,
    repeat them (the last value is kept), omit some (set to null) or include extra ones (ignored).
    `defect` is `null_field`, `not_a_reading` (no expected name in the header), `part_count`, or null if valid.
    """
    # Fast path: nearly every field has the standard header, whose positions are known without splitting or searching.
    custom_header = when(
        col("field_name") != separator.join(column_mapping), col("field_name")
    )
    split_fields = fields.withColumns(
        {
            "_backwards": reverse(split_parts(custom_header, separator)),
            "_values": split_parts("field_value", separator),
        }
    )
    header_size = array_size("_backwards")
    columns = {
        column: get(
            "_values",
            coalesce(
                (header_size - array_position("_backwards", name)).cast("int"),
                lit(index),
            ),
        )
        for index, (name, column) in enumerate(column_mapping.items())
    }
    columns["defect"] = (
        when(expr("field_name IS NULL OR field_value IS NULL"), "null_field")
        .when(~arrays_overlap("_backwards", lit(list(column_mapping))), "not_a_reading")
        .when(
            coalesce(header_size, lit(len(column_mapping))) != array_size("_values"),
            "part_count",
        )
    )
    return with_columns_no_pushdown(split_fields, columns).drop("_backwards", "_values")


def unpack_records(
    fields: DataFrame, column_mapping: Mapping[str, str], separator: str = SEPARATOR
) -> DataFrame:
    """Parse fields into the string columns in `column_mapping`, dropping malformed records."""
    return (
        validate_records(fields, column_mapping, separator)
        .filter("defect IS NULL")
        .select(*column_mapping.values())
    )
