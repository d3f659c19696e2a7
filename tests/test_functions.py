"""Tests for column expressions on hand-picked values. The malformed strings are synthetic."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from chubasco.functions import dates, parsing, statistics
from chubasco.functions.geo import bearing_degrees, haversine_km
from chubasco.runtime import create_small_dataframe
from tests.compare import assert_rows

POINTS_SCHEMA = "lat1 double, lon1 double, lat2 double, lon2 double"


def _check_parser(spark, parse, expected: dict) -> None:
    df = create_small_dataframe(spark, [(text,) for text in expected], "text string")
    assert_rows(df.withColumn("value", parse(col("text"))), expected.items())


def test_parse_integer_accepts_only_ascii_integers_in_bigint_range(spark):
    valid = {"007": 7, "+5": 5, " -3\t\r\n": -3, "9223372036854775807": 2**63 - 1}
    invalid = [
        None,
        "",
        "5.7",
        "5.",
        "1e3",
        "9223372036854775808",
        "\x0b5",
        "5\x00",
        "1 2",
        "\N{FULLWIDTH DIGIT ONE}",
    ]
    _check_parser(spark, parsing.parse_integer, valid | dict.fromkeys(invalid))


def test_parse_decimal_accepts_only_finite_decimal_numbers(spark):
    valid = {"1.5": 1.5, ".5": 0.5, "5.": 5.0, " -1E+2\n": -100.0, "1e-999": 0.0}
    invalid = [
        None,
        "",
        ".",
        "1,5",
        "NaN",
        "Infinity",
        "inf",
        "1e999",
        "1d",
        "1f",
        "0x1p3",
        "1 mm",
        "e5",
    ]
    invalid.append("1" * 5000 + "x")
    _check_parser(spark, parsing.parse_decimal, valid | dict.fromkeys(invalid))


def test_parse_timestamp_is_strict_and_ignores_session_timezone(spark):
    valid = {
        str(ts): ts
        for ts in (datetime(2024, 2, 29, 23, 59, 59), datetime(2024, 3, 10, 2, 30))
    }
    invalid = [
        None,
        "2023-02-29 00:00:00",
        "2024-01-01 24:00:00",
        "2024-01-01 00:00:60",
        "0000-01-01 00:00:00",
        "2024-1-01 00:00:00",
        "2024-01-01T00:00:00",
        "2024-01-01 00:00:00.5",
        " 2024-01-01 00:00:00",
        "2024-01-01 00:00:00\n",
    ]
    _check_parser(spark, parsing.parse_timestamp, valid | dict.fromkeys(invalid))


def test_split_parts_uses_literal_delimiter_and_keeps_empty_parts(spark):
    _check_parser(
        spark,
        lambda text: parsing.split_parts(text, "|"),
        {"a||b|": ["a", "", "b", ""], None: None},
    )


def test_haversine_matches_known_distances(spark):
    cases = {
        (0, 0, 0, 0): 0,
        (0, 0, 0, 1): 111.194927,
        (0, 0, 0, 180): 20015.086796,
        (0, 179.5, 0, -179.5): 111.194927,
    }
    cases |= {(100, 0, 80, 179): 19.308559, (None, 0, 0, 0): None}
    df = create_small_dataframe(spark, cases, POINTS_SCHEMA)
    assert [
        row[0] for row in df.select(haversine_km(*df.columns)).collect()
    ] == pytest.approx(list(cases.values()))


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.tuples(*[st.floats(-720, 720)] * 4), min_size=20, max_size=50))
def test_distance_is_symmetric_and_bounded(spark, points):
    distance_cols = haversine_km("lat1", "lon1", "lat2", "lon2"), haversine_km(
        "lat2", "lon2", "lat1", "lon1"
    )
    for forward_km, reverse_km in (
        create_small_dataframe(spark, points, POINTS_SCHEMA)
        .select(*distance_cols)
        .collect()
    ):
        assert forward_km == reverse_km
        assert 0 <= forward_km <= 20015.087


def test_timestamp_arithmetic_ignores_session_timezone_dst_gap(spark):
    dst_timestamps = datetime(2024, 3, 10, 1), datetime(2024, 3, 10, 2, 30)
    df = create_small_dataframe(
        spark, [dst_timestamps], "a timestamp_ntz, b timestamp_ntz"
    )
    result_df = df.select(
        dates.seconds_between(df.a, df.b).alias("between"),
        dates.hour_start("b").alias("hour"),
        dates.week_start("b").alias("week"),
        dates.from_epoch_seconds(dates.epoch_seconds(df.b)).alias("again"),
    )
    assert_rows(
        result_df,
        [
            (
                5400,
                datetime(2024, 3, 10, 2),
                date(2024, 3, 4),
                datetime(2024, 3, 10, 2, 30),
            )
        ],
    )


def test_day_of_week_starts_on_sunday(spark):
    df = create_small_dataframe(
        spark, [(date(2024, 1, 3),), (date(2024, 4, 7),)], "day date"
    )
    assert_rows(
        df.withColumns(dates.calendar_parts("day")).drop("day"),
        [(2024, 1, 3, 4, 1), (2024, 4, 7, 1, 2)],
    )


def test_row_level_metrics_capture_offsetting_errors(spark):
    df = create_small_dataframe(
        spark, [(10, 20.0), (20, 10.0)], "actual bigint, predicted double"
    )
    metrics_df = df.agg(
        statistics.mean_absolute_error(df.actual, df.predicted),
        statistics.r_squared(df.actual, df.predicted),
        statistics.absolute_percentage_error(F.sum("actual"), F.sum("predicted")),
        statistics.pearson("actual", "predicted"),
    )
    assert_rows(metrics_df, [(10.0, -3.0, 0.0, -1.0)])


def test_statistics_of_a_constant_column_are_null_or_zero(spark):
    df = spark.range(1000, numPartitions=7).selectExpr(
        "id", "0.1d AS same", "0 AS nothing"
    )
    metrics_df = df.agg(
        statistics.pearson("same", "id"),
        statistics.r_squared(df.same, df.id),
        statistics.absolute_percentage_error(F.sum("nothing"), F.sum("id")),
    )
    assert_rows(metrics_df, [(None, None, 0.0)])


@pytest.mark.parametrize("angle", [None, float("nan"), float("-inf")])
def test_distance_and_bearing_are_null_for_null_or_non_finite_coordinates(spark, angle):
    df = create_small_dataframe(
        spark, [(0.0, 0.0, angle, 1.0)], "a double, b double, c double, d double"
    )
    assert tuple(
        df.select(haversine_km(*"abcd"), bearing_degrees(*"abcd")).first()
    ) == (None, None)


def test_bearings_match_cardinal_directions_across_antimeridian(spark):
    targets = [(1.0, 179.5), (0.0, -179.5), (-1.0, 179.5), (0.0, 178.0)]
    df = create_small_dataframe(
        spark,
        [(0.0, 179.5, *target) for target in targets],
        "a double, b double, c double, d double",
    )
    assert [
        row[0] for row in df.select(bearing_degrees(*"abcd")).collect()
    ] == pytest.approx([0, 90, 180, -90])
