"""Size-balanced sharding by histogram sort (Kalé and Krishnan, ICPP 1993), using only DataFrame functions.

Each pass computes exact byte totals between candidate key boundaries, and the next refines the bins where a splitter
is still too far from its target. Passes read only keys and sizes. The full rows are shuffled once.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    aggregate,
    array_remove,
    coalesce,
    col,
    expr,
    get,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    shiftleft,
    shiftright,
    split,
    when,
    xxhash64,
)

from chubasco.llm.frames import unique_column_name
from chubasco.runtime import materialize, scratch_scope

_PROBES_PER_PASS = 4096
_MIN_PROBES_PER_BIN = 8
_RANGES_PER_TASK = 4
_MEMBER_BITS = 24
_TAG_BITS = 30


class Splitter(NamedTuple):
    """A range boundary: the range's minimum key (None if past the last key) and the number of rows below it.

    `is_tied` is set if the splitter exceeds the tolerance because its target falls among rows with the same key.
    """

    key: int | None
    rows_below: int
    is_tied: bool = False


class _HistogramBin(NamedTuple):
    low: int
    high: int
    rows: int
    bytes: int


def grouped_key(group: Column, member: Column) -> Column:
    """Build a sort key that randomises group order but keeps members adjacent, so groups split only for balance."""
    group_prefix = shiftleft(shiftright(xxhash64(group), _MEMBER_BITS), _MEMBER_BITS)
    return group_prefix + pmod(xxhash64(member), lit(2**_MEMBER_BITS))


def _array_literal(values: Sequence[int]) -> Column:
    element_type = (
        "bigint"
        if all(-(2**63) <= value < 2**63 for value in values)
        else "decimal(38, 0)"
    )
    # A single literal that the optimizer constant-folds into an array is much cheaper to build than one per value.
    return array_remove(split(lit(",".join(map(str, values))), ","), "").cast(
        f"array<{element_type}>"
    )


def _bucket_index(key: Column, boundaries: Sequence[int]) -> Column:
    """Count the sorted `boundaries` that are less than or equal to `key`, using binary search."""
    sorted_keys = _array_literal(boundaries)
    steps = lit([2**bit for bit in range(len(boundaries).bit_length(), -1, -1)])

    def advance(index: Column, step: Column) -> Column:
        return when(get(sorted_keys, index + step - 1) <= key, index + step).otherwise(
            index
        )

    return aggregate(steps, lit(0), advance)


def _compute_histogram(sizes: DataFrame, probes: set[int]) -> list[_HistogramBin]:
    """Return the non-empty bins between the probes in key order, with min and max key, row count and total bytes."""
    bins = sizes.groupBy(_bucket_index(col("key"), sorted(probes)).alias("cell"))
    agg_exprs = (
        "min(key) AS low",
        "max(key) AS high",
        "count(*) AS rows",
        "sum(size) AS bytes",
    )
    return sorted(
        _HistogramBin(*map(int, row))
        for row in bins.agg(*map(expr, agg_exprs)).drop("cell").collect()
    )


def _probes_within(low: int, high: int, count: int) -> set[int]:
    return {high - (high - low) * step // count for step in range(count)}


def find_splitters(
    sizes: DataFrame, num_ranges: int, tolerance: float, key_bits: int = 64
) -> list[Splitter]:
    """Find splitters that partition (`key`, `size`) rows into `num_ranges` key ranges of equal byte size.

    `key` is a signed integer of `key_bits` bits. Each splitter is within `tolerance` (a fraction of total bytes) of
    its target, or as close as possible without splitting a key.
    """
    probes = _probes_within(
        -(2 ** (key_bits - 1)), 2 ** (key_bits - 1) - 1, _PROBES_PER_PASS
    )
    while bins := _compute_histogram(sizes, probes):
        edges = list(
            map(
                Splitter,
                [*(b.low for b in bins), None],
                accumulate((b.rows for b in bins), initial=0),
            )
        )
        bytes_below = list(accumulate((b.bytes for b in bins), initial=0))
        splitters, coarse_bins, probes = [], set(), set()
        for range_idx in range(1, num_ranges):
            target = bytes_below[-1] * range_idx / num_ranges
            bin_ = min(bisect_right(bytes_below, target), len(bins)) - 1
            error, edge = min(
                (abs(bytes_below[edge] - target), edge) for edge in (bin_, bin_ + 1)
            )
            exceeds_tolerance = error > tolerance * bytes_below[-1]
            has_one_key = bins[bin_].low == bins[bin_].high
            splitters.append(
                edges[edge]._replace(
                    is_tied=exceeds_tolerance and has_one_key and bins[bin_].rows > 1
                )
            )
            probes |= {edges[bin_].key, edges[bin_ + 1].key} - {None}
            if exceeds_tolerance and not has_one_key:
                coarse_bins.add(bins[bin_])
        if not coarse_bins:
            return splitters
        for bin_ in coarse_bins:
            probes |= _probes_within(
                bin_.low,
                bin_.high,
                max(_MIN_PROBES_PER_BIN, _PROBES_PER_PASS // len(coarse_bins)),
            )
    return [Splitter(None, 0)] * (num_ranges - 1)


def _salt_keys(df: DataFrame, key_col: str) -> DataFrame:
    """Append low-order salt bits to `key_col` to break ties. Materialized so that retries see the same salts."""
    salt = pmod(xxhash64(monotonically_increasing_id()), lit(2**_TAG_BITS))
    return materialize(
        df.withColumn(
            key_col, col(key_col).cast("decimal(19, 0)") * 2**_TAG_BITS + salt
        )
    )


def assign_shards(
    df: DataFrame,
    key: Column,
    size: Column,
    num_shards: int,
    tolerance: float = 0.002,
    divide_ties: bool = False,
) -> DataFrame:
    """Assign each row a `shard` and a `slot` within it, both zero-based and ordered by the bigint `key`.

    Each shard's total `size` is within `tolerance` of the mean, or as close as possible without splitting a key.
    Shards may be empty if rows are too few or too large. Rows with equal keys stay together unless `divide_ties` is
    set, in which case ties that prevent balancing are split in arbitrary order, at the cost of materializing the
    rows once.

    Null keys sort first, and null or negative sizes count as zero. Existing `shard` and `slot` columns are overwritten.
    Each shard is split into several ranges, so there may be far more tasks than shards.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    key_col, size_col, range_col = (
        unique_column_name(df, name) for name in ("key", "size", "range")
    )
    key = coalesce(key.cast("bigint"), lit(-(2**63)))
    size = greatest(size.cast("bigint"), lit(0))
    num_tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranges_per_shard = math.ceil(_RANGES_PER_TASK * num_tasks / num_shards)

    def compute_splitters(keyed_df: DataFrame, key_bits: int) -> list[Splitter]:
        with scratch_scope():
            sizes = materialize(keyed_df.select(key_col, size_col).toDF("key", "size"))
            return find_splitters(
                sizes,
                num_shards * ranges_per_shard,
                tolerance / (2 * num_shards),
                key_bits,
            )

    keyed_df = df.withColumns({key_col: key, size_col: size})
    splitters = compute_splitters(keyed_df, 64)
    if divide_ties and any(splitter.is_tied for splitter in splitters):
        keyed_df = _salt_keys(keyed_df, key_col)
        splitters = compute_splitters(keyed_df, 64 + _TAG_BITS)

    rows_below = [0, *(splitter.rows_below for splitter in splitters)]
    first_slots = _array_literal(
        [
            count - rows_below[i - i % ranges_per_shard]
            for i, count in enumerate(rows_below)
        ]
    )
    range_idx = _bucket_index(
        col(key_col),
        [splitter.key for splitter in splitters if splitter.key is not None],
    )
    offset = row_number().over(Window.partitionBy(range_col).orderBy(key_col)) - 1
    columns = {
        "shard": expr(f"int({range_col} div {ranges_per_shard})"),
        "slot": get(first_slots, range_col) + offset,
    }
    return (
        keyed_df.withColumn(range_col, range_idx)
        .withColumns(columns)
        .drop(key_col, size_col, range_col)
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the output of `assign_shards` as Parquet partitioned by shard, without another shuffle."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
