"""Helpers that compare Spark results with DuckDB SQL or literal rows by name, type and value, ignoring row order."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from chubasco.sources.tables import SCHEMAS


def run_sql(source_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the source tables in `source_dir`."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{source_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(sql))


def table_to_rows(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _flatten_row(row: Sequence) -> list:
    return [
        item
        for value in row
        for item in ([len(value), *value] if isinstance(value, list) else [value])
    ]


def _sort_key(row: Sequence) -> tuple:
    # Sort by non-float columns first so that floating-point error cannot misalign the rows.
    exact_key = repr([value for value in row if not isinstance(value, float)])
    doubles = [value for value in row if isinstance(value, float)]
    return (
        exact_key,
        [value is None for value in row],
        [float(f"{value:.7g}") for value in doubles],
        doubles,
    )


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_rows(actual: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that `actual` contains exactly the expected rows, including duplicates."""
    _assert_same_rows(table_to_rows(actual.toArrow()), expected)


def _assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    actual, expected = (
        sorted(map(_flatten_row, rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    def format_type(data_type: pa.DataType) -> str:
        return (
            f"list<{format_type(data_type.value_type)}>"
            if pa.types.is_list(data_type)
            else str(data_type)
        )

    return [(field.name, format_type(field.type)) for field in table.schema]


def assert_matches_sql(actual: DataFrame, source_dir: str, sql: str) -> None:
    """Assert that `actual` has the same columns, types and rows as the query result."""
    assert_matches_table(actual, run_sql(source_dir, sql))


def assert_matches_table(actual: DataFrame, expected: pa.Table) -> None:
    """Assert that `actual` has the same columns, types and rows as the expected Arrow table."""
    actual_table = actual.toArrow()
    assert _column_types(actual_table) == _column_types(
        expected
    ), f"got {_column_types(actual_table)}, expected {_column_types(expected)}"
    _assert_same_rows(table_to_rows(actual_table), table_to_rows(expected))


def data_files(directory: str) -> set[Path]:
    """List the data files under a directory. File names are unique to the write that created them."""
    return set(Path(directory).rglob("part-*"))
