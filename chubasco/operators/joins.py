"""Equi-join helpers for cases Spark's defaults do not cover: data skew, key-range pruning and null-safe keys."""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterable, Sequence
from functools import partial
from itertools import chain, pairwise
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    desc,
    expr,
    isnotnull,
    lit,
    monotonically_increasing_id,
    xxhash64,
)

from chubasco.runtime import run_concurrently, create_small_dataframe

# Smaller buckets do not justify the overhead of a separate task.
ROWS_PER_SALT_BUCKET = 20_000

# Sampling only affects how rows are partitioned, never the join result.
_SAMPLE_FRACTION = 0.002
_SALT_BUCKETS_PER_PARTITION = 8

_KEYS_PER_RANGE = 1_000_000
_MAX_RANGES = 250

# A filter with dozens of ranges runs many times slower than the scan it is meant to prune.
_MAX_GAPS = 11
_MIN_GAP = 10_000


def _dealt(rows: DataFrame, name: str) -> DataFrame:
    """Add a hashed row ID as column `name`, so that even duplicate rows can get different salts.

    Rows are sorted within partitions before IDs are assigned, so the values are deterministic across task retries.
    """
    sorted_rows = rows.sortWithinPartitions(xxhash64(*rows.columns))
    return sorted_rows.withColumn(name, F.hash(monotonically_increasing_id()))


def hot_keys(
    rows: DataFrame, key: str, rows_per_piece: int = ROWS_PER_SALT_BUCKET
) -> dict[Any, int]:
    """Detect skewed values of `key`, including null, by sampling, and map each to its number of salt buckets."""
    total_buckets = (
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        * _SALT_BUCKETS_PER_PARTITION
    )
    sample = rows.select(key).sample(_SAMPLE_FRACTION, seed=0)
    counts = sample.rollup(key).agg(
        expr("grouping_id() AS is_total"), expr("count(*) AS seen")
    )
    # Fewer than `total_buckets` keys can exceed the bucket size, so this limit misses none of them.
    top_counts = counts.orderBy(desc("is_total"), desc("seen")).take(1 + total_buckets)
    if not top_counts:
        return {}
    bucket_size = max(
        rows_per_piece * _SAMPLE_FRACTION, top_counts[0].seen / total_buckets
    )
    return {
        row[key]: math.ceil(row.seen / bucket_size)
        for row in top_counts[1:]
        if row.seen > bucket_size
    }


def salted_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    how: str,
    right_is_even: bool = False,
    rows_per_piece: int = ROWS_PER_SALT_BUCKET,
) -> DataFrame:
    """Inner- or left-join two growing tables, salting hot keys on either side to spread them across tasks.

    Adaptive query execution cannot split the right side of a left join, so one huge invoice would end up in one task.
    Here a hot key's rows are split into salt buckets, and the other side's matching rows are replicated to each bucket.
    Set `right_is_even` to skip skew detection on an already aggregated right side. Neither side is ever broadcast,
    however small its compressed files look.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"how must be 'inner' or 'left', not {how!r}")
    spark = left.sparkSession
    right = right.filter(isnotnull(key))
    detect_left_skew, detect_right_skew = (
        partial(hot_keys, side, key, rows_per_piece) for side in (left, right)
    )
    left_hot_keys, right_hot_keys = run_concurrently(
        spark, [detect_left_skew, dict if right_is_even else detect_right_skew]
    )
    if not left_hot_keys and not right_hot_keys:
        return left.hint("merge").join(right, key, how)

    bucket_counts = [
        (value, left_hot_keys.get(value, 1), right_hot_keys.get(value, 1))
        for value in left_hot_keys | right_hot_keys
    ]
    bucket_lookup = broadcast(
        create_small_dataframe(
            spark,
            bucket_counts,
            f"{key} {dict(left.dtypes)[key]}, _lefts int, _rights int",
        )
    )

    def add_salt_columns(
        rows: DataFrame, salt_col: str, other_salt_col: str, is_skewed: bool
    ) -> DataFrame:
        rows = null_safe_join(rows, bucket_lookup, [key], "left")
        is_hot_key = expr(f"coalesce({salt_col}s, 1) > 1")
        salted = rows.withColumn(salt_col, lit(0))
        if is_skewed:
            # Sort only hot-key rows. The rest keep their original order, which also compresses better.
            hot_rows = _dealt(rows.filter(is_hot_key), salt_col).withColumn(
                salt_col, expr(f"pmod({salt_col}, {salt_col}s)")
            )
            salted = salted.filter(~is_hot_key).unionByName(hot_rows)
        return salted.withColumn(
            other_salt_col,
            expr(f"explode(sequence(0, coalesce({other_salt_col}s, 1) - 1))"),
        )

    left, right = add_salt_columns(
        left, "_left", "_right", bool(left_hot_keys)
    ), add_salt_columns(right, "_right", "_left", bool(right_hot_keys))
    flagged_right = right.drop("_lefts", "_rights").withColumn("_matched", lit(True))
    joined = left.hint("merge").join(flagged_right, [key, "_left", "_right"], how)
    # A key that is hot on the right always has a match, so drop any unmatched replicas of its left rows.
    return joined.filter("_matched OR coalesce(_rights, 1) = 1").drop(
        "_left", "_right", "_lefts", "_rights", "_matched"
    )


def _merge_ranges(ranges: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge disjoint ranges into a few covering ranges, preserving only the widest gaps."""
    if not (ranges := sorted(ranges)):
        return []
    gaps = [
        (end, start)
        for (_, end), (start, _) in pairwise(ranges)
        if start - end >= _MIN_GAP
    ]
    widest_gaps = heapq.nlargest(_MAX_GAPS, gaps, key=lambda gap: gap[1] - gap[0])
    bounds = [ranges[0][0], *chain.from_iterable(sorted(widest_gaps)), ranges[-1][1]]
    return list(zip(bounds[::2], bounds[1::2], strict=True))


def key_range_filter(batch: DataFrame, key: str) -> Column:
    """Build a filter matching every integer `key` in `batch`, with few false positives if keys are roughly sequential.

    The filter is a short list of range predicates that can be pushed down to Parquet statistics. A small batch can
    then be joined to a large history table without scanning or shuffling most of it.
    """
    keyed_rows = batch.filter(isnotnull(key))
    range_width = _KEYS_PER_RANGE
    while True:
        ranges = (
            keyed_rows.groupBy(expr(f"{key} div {range_width}"))
            .agg(F.min(key), F.max(key))
            .take(_MAX_RANGES + 1)
        )
        if len(ranges) <= _MAX_RANGES:
            ranges = _merge_ranges((low, high) for _, low, high in ranges)
            return expr(
                " OR ".join(
                    f"{key} >= {low} AND {key} <= {high}" for low, high in ranges
                )
                or "false"
            )
        range_width *= 16


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `keys` using null-safe equality, keeping one copy of each join key column."""
    aliases = {key: f"_right_{key}" for key in keys}
    join_condition = expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in aliases.items())
    )
    joined = left.join(right.withColumnsRenamed(aliases), join_condition, how)
    if how in ("right", "full"):
        joined = joined.withColumns(
            {key: coalesce(key, alias) for key, alias in aliases.items()}
        )
    return joined.drop(*aliases.values())
