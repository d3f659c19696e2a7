"""Subtotal and share-of-total aggregations."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit


def with_grand_total(
    df: DataFrame, grouping: Callable[[DataFrame], GroupedData], *aggregates: Column
) -> DataFrame:
    """Aggregate over a rollup or cube, including the grand total row that Spark omits for empty input.

    A placeholder row of nulls is appended to the input, so the aggregates must ignore nulls.
    """
    placeholder = df.sparkSession.sql("SELECT false AS _real")
    padded = df.withColumn("_real", lit(True)).unionByName(
        placeholder, allowMissingColumns=True
    )
    aggregated = grouping(padded).agg(
        *aggregates, expr("max(_real) AS _real"), expr("grouping_id() AS _rolled_up")
    )
    key_count = len(aggregated.columns) - len(aggregates) - 2
    return aggregated.filter(f"_real OR _rolled_up = {2**key_count - 1}").drop(
        "_real", "_rolled_up"
    )


def share_of_group(value_col: str, *group_cols: str) -> Column:
    """Return `value_col` as a fraction of its group total. Intended for aggregated data with few rows per group."""
    return col(value_col) / F.sum(value_col).over(Window.partitionBy(*group_cols))
