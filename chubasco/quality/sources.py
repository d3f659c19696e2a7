"""Data-quality checks on the raw sources: document fields, locations and referential integrity."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_size, col, count, count_if, expr, lit, when

from chubasco.functions.parsing import is_blank, split_parts
from chubasco.operators.columns import sanitize_name_expr, with_coordinates

# Foreign keys that the star schema relies on, mapping child column to parent column.
FOREIGN_KEYS = {
    "ticket.factura_id": "ventas.factura_id",
    "ventas.factura_id": "ticket.factura_id",
    "ventas.tienda_id": "tiendas.id",
    "ticket.product_id": "productos.id",
    "ticket.tipo_compra_id": "tipos_compra.id",
    "tiendas.region_id": "regiones.id",
    "tiendas.tamano_id": "tamanos.id",
    "ubicacion_sensores.region_id": "regiones.id",
    "clean_readings.sensor_id": "ubicacion_sensores.id",
}


def field_catalog(documents: DataFrame) -> DataFrame:
    """List each field in a collection with its document counts, sanitized column name and whether it `collides`."""
    # Deduplicate field names within each document's array to avoid a shuffle by document.
    field_names = documents.selectExpr(
        "array_distinct(filter(campos, field -> field.valor IS NOT NULL).nombre) AS filled",
        "array_except(campos.nombre, filled) AS unfilled",
    )
    field_names = field_names.selectExpr(
        "stack(2, true, filled, false, unfilled) AS (is_filled, names)"
    )
    field_counts = (
        field_names.selectExpr("is_filled", "explode(names) AS field_name")
        .filter("field_name != '_id'")
        .groupBy("field_name")
        .agg(
            count("*").alias("documents"),
            count_if("is_filled").alias("filled_documents"),
        )
        .select(
            "field_name",
            sanitize_name_expr("field_name").alias("column_name"),
            "documents",
            "filled_documents",
        )
    )
    return field_counts.selectExpr(
        "*", "count(*) OVER (PARTITION BY column_name) > 1 AS collides"
    )


def find_location_problems(df: DataFrame, table_name: str, id_column: str) -> DataFrame:
    """Return rows with a missing, unparsable or suspicious `ubicacion`. `is_dropped` flags those cleaning removes."""
    has_null_coordinate = expr("lat IS NULL OR lon IS NULL")
    problem = (
        when(is_blank(col("ubicacion")), "missing")
        .when(has_null_coordinate, "unparsable")
        .when(expr("abs(lat) > 90 OR abs(lon) > 180"), "out_of_range")
        .when(array_size(split_parts("ubicacion", ",")) > 2, "extra_parts")
        .when(expr("lat = 0 AND lon = 0"), "zero")
    )
    findings = with_coordinates(df, "ubicacion").select(
        lit(table_name).alias("table_name"),
        col(id_column).cast("string").alias("row_id"),
        "ubicacion",
        problem.alias("problem"),
        has_null_coordinate.alias("is_dropped"),
    )
    return findings.filter("problem IS NOT NULL")


def _key_counts(tables: Mapping[str, DataFrame], columns: list[str]) -> DataFrame:
    """Count each `key` in two columns as `rows_0` and `rows_1`, aggregating a union to avoid a join."""
    key_dfs = []
    for side, qualified_name in enumerate(columns):
        table, column = qualified_name.split(".")
        key_dfs.append(tables[table].selectExpr(f"{column} AS key", f"{side} AS side"))
    counts = (
        expr(f"count_if(side = {side}) AS rows_{side}") for side in range(len(key_dfs))
    )
    return reduce(DataFrame.union, key_dfs).groupBy("key").agg(*counts)


def integrity_report(
    tables: Mapping[str, DataFrame], foreign_keys: Mapping[str, str] = FOREIGN_KEYS
) -> DataFrame:
    """For each foreign key, count the child rows with a null key, no matching parent or multiple matching parents."""

    def check_foreign_key(child: str, parent: str) -> DataFrame:
        # Sort the columns so that both directions of a relationship reuse the same shuffle.
        columns = sorted([child, parent])
        n_children = f"rows_{columns.index(child)}"
        n_parents = f"if(key IS NULL, NULL, rows_{columns.index(parent)})"
        filters = {
            "child": "true",
            "null": "key IS NULL",
            "unmatched": f"{n_parents} = 0",
            "multi_match": f"{n_parents} > 1",
        }
        return _key_counts(tables, columns).selectExpr(
            f"'{child}' AS child_column",
            *(
                f"coalesce(sum(if({condition}, {n_children}, 0)), 0) AS {name}_rows"
                for name, condition in filters.items()
            ),
            f"count_if({filters['unmatched']}) AS unmatched_keys",
        )

    return reduce(
        DataFrame.unionByName,
        (check_foreign_key(child, parent) for child, parent in foreign_keys.items()),
    )
