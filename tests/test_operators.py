"""Tests for salted joins, as-of joins and exact ranking on skewed data, checked against reference implementations."""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, desc, lit, spark_partition_id

from chubasco.operators import joins
from chubasco.operators.asof import Timeline
from chubasco.operators.joins import (
    hot_keys,
    key_range_filter,
    null_safe_join,
    salted_join,
)
from chubasco.operators.ranking import (
    top_k_per_group,
    values_at_ranks,
    with_rank_descending,
)
from chubasco.operators.totals import with_grand_total
from chubasco.runtime import create_small_dataframe
from tests.compare import assert_rows


@pytest.fixture
def uncoalesced(spark):
    """Disable AQE partition coalescing so small shuffles span multiple partitions, as large ones would."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


# Join keys that are hot on the left only, on the right only and on both sides, plus a hot key with no match.
HOT_LEFT = -1
HOT_RIGHT = -2
HOT_BOTH = -3
HOT_ALONE = -4


def _make_skewed_join_inputs(spark):
    def make_side(value_column: str, hot_key_counts: dict, num_other_keys: int):
        # A hot key's rows are all identical, so the salt cannot be derived from any of their columns.
        rows = [
            (key, 0) for key, count in hot_key_counts.items() for _ in range(count)
        ] + [(n % num_other_keys, n) for n in range(3000)]
        random.Random(1).shuffle(rows)
        return create_small_dataframe(
            spark, rows, f"key bigint, {value_column} bigint"
        ).repartition(32)

    return (
        make_side(
            "a",
            {HOT_LEFT: 5000, HOT_RIGHT: 2, HOT_BOTH: 1500, HOT_ALONE: 5000, None: 5000},
            3000,
        ),
        make_side("b", {HOT_LEFT: 2, HOT_RIGHT: 5000, HOT_BOTH: 1500, None: 5000}, 700),
    )


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_join_matches_plain_join(spark, how):
    left_df, right_df = _make_skewed_join_inputs(spark)
    salted_df = salted_join(left_df, right_df, "key", how, rows_per_piece=100)
    plain_df = left_df.join(right_df, "key", how)
    assert salted_df.columns == plain_df.columns
    assert_rows(
        salted_df.groupBy(*salted_df.columns).count(),
        plain_df.groupBy(*plain_df.columns).count().collect(),
    )


def test_salted_join_distributes_hot_keys_across_partitions(spark, uncoalesced):
    joined_df = salted_join(
        *_make_skewed_join_inputs(spark), "key", "left", rows_per_piece=100
    )
    partition_counts = (
        joined_df.withColumn("task", spark_partition_id())
        .groupBy("key", "task")
        .count()
        .collect()
    )
    for key in (HOT_LEFT, HOT_RIGHT, HOT_BOTH, HOT_ALONE, None):
        counts = [row["count"] for row in partition_counts if row.key == key]
        assert max(counts) < sum(counts) / 2


def test_salted_join_distributes_identical_rows_from_one_partition(spark, uncoalesced):
    duplicates_df = spark.range(100_000, numPartitions=1).selectExpr(
        "id div 1000000 AS key"
    )
    joined_df = salted_join(
        spark.range(1).toDF("key"), duplicates_df, "key", "left", rows_per_piece=100
    )
    partition_counts = [
        row["count"]
        for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_counts) == 100_000 and max(partition_counts) < 30_000


def test_only_hot_key_rows_are_salted(spark, monkeypatch):
    salted_counts, add_salt = [], joins._dealt
    monkeypatch.setattr(
        joins,
        "_dealt",
        lambda df, name: salted_counts.append(df.count()) or add_salt(df, name),
    )
    lines_df = spark.range(100_000).selectExpr("if(id % 2 = 0, 0, id) AS key")
    assert (
        salted_join(
            spark.range(4).toDF("key"), lines_df, "key", "inner", rows_per_piece=5000
        ).count()
        == 50_002
    )
    assert salted_counts == [50_000]


def test_hot_key_detection_is_not_capped(spark, configure):
    configure("spark.sql.shuffle.partitions", 1000)
    assert (
        len(
            hot_keys(
                spark.range(24_000_000).selectExpr("id % 1200 AS key"),
                "key",
                rows_per_piece=100,
            )
        )
        == 1200
    )


@pytest.mark.parametrize(
    "keys",
    [
        [],
        [None],
        [7, 5_020_000_007],
        range(10**10, 10**11, 10**8),
        [-(2**63), 5, 900_000, 7 * 10**9, 2**63 - 1, None],
    ],
)
def test_range_filter_keeps_batch_keys_and_drops_out_of_range_keys(spark, keys):
    history_df = create_small_dataframe(
        spark, zip([*keys, 3_000_000_000, -4_000_000]), "key bigint"
    )
    predicate = key_range_filter(
        create_small_dataframe(spark, zip(keys), "key bigint"), "key"
    )
    assert_rows(
        history_df.filter(predicate), [(key,) for key in keys if key is not None]
    )


@pytest.mark.parametrize("step", [5000, 700_000])
def test_range_filter_limits_range_count_for_scattered_keys(spark, step):
    batch_df = (
        spark.range(0, 200_000_000, step)
        .union(spark.range(10**12, 10**12 + 1))
        .toDF("key")
    )
    predicate = key_range_filter(batch_df, "key")
    assert 2 <= str(predicate).count(">=") <= 12
    assert (
        batch_df.union(spark.range(10**9, 10**9 + 1)).filter(predicate).count()
        == batch_df.count()
    )


def test_null_safe_join_matches_null_keys(spark):
    left_df = create_small_dataframe(spark, [(None, 1), (1, 2)], "key int, a int")
    right_df = create_small_dataframe(spark, [(None, 3), (2, 4)], "key int, b int")
    assert_rows(
        null_safe_join(left_df, right_df, ["key"], "full"),
        [(None, 1, 3), (1, 2, None), (2, None, 4)],
    )


def test_as_of_join_matches_brute_force(spark):
    rng = random.Random(3)
    start = datetime(1969, 12, 30)
    tolerance = timedelta(hours=6)

    def sample_timestamp(step: int) -> datetime:
        return start + timedelta(seconds=step * rng.randrange(4 * 86400 // step))

    burst = [
        (1, start + timedelta(hours=23, minutes=59, seconds=rng.randrange(120)))
        for _ in range(200)
    ]
    times = [
        *burst,
        *((1, sample_timestamp(60)) for _ in range(400)),
        *((key, sample_timestamp(3600)) for key in (2, 3) for _ in range(9)),
    ]
    observations = [(key, time, rng.randrange(3), rng.random()) for key, time in times]
    events = [
        (rng.choice([1, 2, 3, 4, None]), sample_timestamp(rng.choice([1, 3600])))
        for _ in range(500)
    ] + [(1, None)]
    epsilon = timedelta(microseconds=1)
    events += [
        (key, time + offset)
        for key, time in times[::7]
        for offset in (-epsilon, 0 * epsilon, tolerance, tolerance + epsilon)
    ]

    def find_latest_observation(key, time) -> tuple:
        candidates = (
            obs[1:]
            for obs in observations
            if time and obs[0] == key and time - tolerance <= obs[1] <= time
        )
        return max(candidates, default=(None, None, None))

    observations_df = create_small_dataframe(
        spark, observations, "key int, seen timestamp_ntz, rank int, value double"
    )
    timeline = Timeline(
        observations_df, "key", "seen", ["rank", "value"], tolerance.seconds
    )
    joined_df = timeline.join(
        create_small_dataframe(spark, events, "key int, time timestamp_ntz"), "time"
    )
    assert_rows(
        joined_df, [(*event, *find_latest_observation(*event)) for event in events]
    )


@pytest.fixture
def scores() -> list[tuple]:
    rng = random.Random(4)
    return [
        (rng.choice([1, 1, 1, 2, 3, None]), rng.randrange(-50, 300))
        for _ in range(2000)
    ] + [(4, 7)]


def test_quantiles_are_exact_across_range_partitions(spark, uncoalesced, scores):
    groups = {
        group: sorted(value for key, value in scores if key == group)
        for group, _ in scores
    }
    ranks = {"least": lit(1), "upper": ceil(col("total") * 0.75)}
    quantiles_df = values_at_ranks(
        create_small_dataframe(spark, scores, "team int, value int"),
        ["team"],
        "value",
        ranks,
    )
    expected = [
        (group, values[0], values[math.ceil(0.75 * len(values)) - 1])
        for group, values in groups.items()
    ]
    assert_rows(quantiles_df, expected)


def test_ties_share_rank_across_range_partitions(spark, uncoalesced, scores):
    expected = [
        (*row, 1 + sum(group == row[0] and value > row[1] for group, value in scores))
        for row in scores
    ]
    df = create_small_dataframe(spark, scores, "team int, value int")
    assert_rows(with_rank_descending(df, ["team"], "value", "rank"), expected)
    assert_rows(
        top_k_per_group(df, ["team"], desc("value"), 3, "rank"),
        [row for row in expected if row[2] <= 3],
    )


@pytest.mark.parametrize(
    "rows, expected", [([], [(None, 0)]), ([(1, 5)], [(1, 1), (None, 1)])]
)
def test_grand_total_is_always_present_without_extra_groups(spark, rows, expected):
    df = create_small_dataframe(spark, rows, "key int, value int")
    assert_rows(
        with_grand_total(
            df, lambda padded_df: padded_df.rollup("key"), F.count("value")
        ),
        expected,
    )
