"""Exact ranks and quantiles for groups of any size, and top-k rows per group."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, spark_partition_id, when

from chubasco.operators.joins import null_safe_join
from chubasco.runtime import materialize


def with_running_total(
    df: DataFrame, by: Sequence[str], order_by: Sequence[Column | str], weight: Column
) -> DataFrame:
    """Add `before`, the cumulative weight of preceding rows in the group, and `total`, the group's total weight.

    `order_by` must be unique within a group. A plain window would sort each group in a single task. Instead, rows are
    range-partitioned, each partition is summed independently, and only the partition totals are combined.
    """
    partitioned = df.repartitionByRange(*by, *order_by).withColumns(
        {"_weight": weight, "_range": spark_partition_id(), "_all": lit(0)}
    )
    partitioned = materialize(partitioned)
    group_cols = list(by) or ["_all"]
    group_window = Window.partitionBy(*group_cols)
    offsets = (
        partitioned.groupBy(*group_cols, "_range")
        .agg(F.sum("_weight").alias("_weight"))
        .select(
            *group_cols,
            "_range",
            (
                F.sum("_weight").over(group_window.orderBy("_range")) - col("_weight")
            ).alias("_offset"),
            F.sum("_weight").over(group_window).alias("total"),
        )
    )
    window = (
        Window.partitionBy(*group_cols, "_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    partial_sums = partitioned.withColumn(
        "_within", F.sum("_weight").over(window) - col("_weight")
    )
    return null_safe_join(partial_sums, offsets, [*group_cols, "_range"]).select(
        *df.columns, expr("_offset + _within AS before"), "total"
    )


def value_ranks(
    df: DataFrame, by: Sequence[str], value_col: str, weight: str | None = None
) -> DataFrame:
    """Return the row count (`copies`), preceding rows (`before`) and group size (`total`) per group and value.

    If a `weight` column is given, it is used as each row's frequency.
    """
    counts = df.groupBy(*by, value_col).agg(
        (F.sum(weight) if weight else count("*")).alias("copies")
    )
    return with_running_total(counts, by, [value_col], col("copies"))


def values_at_ranks(
    df: DataFrame,
    by: Sequence[str],
    value_col: str,
    ranks: Mapping[str, Column],
    weight: str | None = None,
) -> DataFrame:
    """Return the exact values at the given ascending ranks in each group.

    Each rank is a 1-based expression in terms of `total`, the group size.
    """
    first = col("before") + 1
    last = col("before") + col("copies")
    aggs = (
        F.max(when(rank.between(first, last), col(value_col))).alias(name)
        for name, rank in ranks.items()
    )
    return value_ranks(df, by, value_col, weight).groupBy(*by).agg(*aggs)


def with_rank_descending(
    df: DataFrame, by: Sequence[str], value_col: str, rank_col: str
) -> DataFrame:
    """Add the descending rank as `rank_col`: one plus the number of rows in the group with a greater value."""
    ranks = value_ranks(df, by, value_col).select(
        *by, value_col, expr("int(total - before - copies + 1)").alias(rank_col)
    )
    return null_safe_join(df, ranks, [*by, value_col])


def top_k_per_group(
    df: DataFrame, by: Sequence[str], order_by: Column, k: int, rank_col: str
) -> DataFrame:
    """Return the top `k` rows per group, including ties, with the rank added as `rank_col`.

    Spark prunes each partition to its local top rows before the shuffle, so very large groups are safe.
    """
    return df.withColumn(
        rank_col, F.rank().over(Window.partitionBy(*by).orderBy(order_by))
    ).filter(col(rank_col) <= k)
