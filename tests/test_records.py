"""Tests for parsing documents and aggregating readings by day. The malformed records are synthetic."""

from __future__ import annotations

import random
from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chubasco.operators.columns import (
    sanitize_name,
    sanitize_name_expr,
    sanitize_columns,
)
from chubasco.plans import readings
from chubasco.runtime import create_small_dataframe
from chubasco.sources.tables import SCHEMAS
from tests.compare import assert_rows
from tests.sample_sources import HEADER

READINGS_SCHEMA = "sensor_id bigint, valor double, fecha timestamp_ntz"


def _make_documents_df(spark, *documents):
    return create_small_dataframe(
        spark,
        [(str(i), fields) for i, fields in enumerate(documents)],
        SCHEMAS["sensor_eventos"],
    )


def test_valid_record_parses_to_typed_reading(spark):
    documents_df = _make_documents_df(
        spark, [(HEADER, "812;37;2.45;2024-02-11 15:00:00")]
    )
    assert_rows(
        readings.readings_with_lineage(documents_df),
        [("0", 1, 812, 37, 2.45, datetime(2024, 2, 11, 15))],
    )


def test_unpack_handles_duplicate_missing_and_extra_header_columns(spark):
    documents_df = _make_documents_df(
        spark,
        [("id;id;x", "1;2;3"), ("fecha", "")],
        [("ID;nota", "1;2"), (HEADER, "1;2;3")],
    )
    assert_rows(
        readings.unpack_readings(documents_df),
        [("2", None, None, None), (None, None, None, "")],
    )


_PART = st.text(st.characters(exclude_characters=";", codec="utf-8"), max_size=5)


@settings(max_examples=8, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.tuples(*[_PART] * 4), st.permutations(range(4))),
        min_size=5,
        max_size=20,
    )
)
def test_records_round_trip_in_any_column_order(spark, cases):
    names = list(readings.LAYOUT)
    documents = [
        [(";".join(names[i] for i in order), ";".join(record[i] for i in order))]
        for record, order in cases
    ]
    assert_rows(
        readings.unpack_readings(_make_documents_df(spark, *documents)),
        [record for record, _ in cases],
    )


def test_rejected_field_reports_first_matching_reason(spark):
    field_by_reason = {
        "null_field": (HEADER, None),
        "not_a_reading": ("nota", "a;b"),
        "part_count": (HEADER, "x"),
        "bad_id": (HEADER, "x;x;x;x"),
        "bad_sensor": (HEADER, "1;x;x;x"),
        "bad_value": (HEADER, "1;1;x;x"),
        "bad_time": ("id;Sensor_id;valor", "1;1;1"),
    }
    rejected_df = readings.rejected_fields(
        readings.classify_fields(
            _make_documents_df(spark, list(field_by_reason.values()), [], None)
        )
    )
    assert_rows(
        rejected_df.select("position", "reason"),
        [*enumerate(field_by_reason, start=1), *[(0, "no_fields")] * 2],
    )


def test_daily_rainfall_splits_days_at_midnight(spark):
    rows = [
        (1, 1.0, datetime(2024, 1, 1)),
        (1, 3.0, datetime(2024, 1, 1, 23, 59, 59)),
        (1, 5.0, datetime(2024, 1, 2)),
    ]
    expected = [
        (1, date(2024, 1, 1), 2.0, 3.0, 1.0),
        (1, date(2024, 1, 2), 5.0, 5.0, 5.0),
    ]
    assert_rows(
        readings.daily_rainfall(create_small_dataframe(spark, rows, READINGS_SCHEMA)),
        expected,
    )


def test_daily_mean_is_bitwise_identical_in_any_row_order(spark):
    rng = random.Random(1)
    values = [round(rng.uniform(0, 30), 2) for _ in range(200)]
    rows = [
        (sensor, value, datetime(2024, 1, 1))
        for sensor in range(20)
        for value in rng.sample(values, 200)
    ]
    assert (
        readings.daily_rainfall(create_small_dataframe(spark, rows, READINGS_SCHEMA))
        .select("precip_promedio")
        .distinct()
        .count()
        == 1
    )


def test_daily_mean_is_accurate_for_extreme_values(spark):
    values = {1: [1e-12, 3e-12], 2: [1e300, 3e300], 3: [1.7e308, 1.5e308, 0.1e308]}
    rows = [
        (sensor, value, datetime(2024, 1, 1))
        for sensor in values
        for value in values[sensor]
    ]
    daily_df = readings.daily_rainfall(
        create_small_dataframe(spark, rows, READINGS_SCHEMA)
    )
    means = dict(daily_df.select("sensor_id", "precip_promedio").collect())
    assert means == pytest.approx({1: 2e-12, 2: 2e300, 3: 1.1e308}, rel=1e-12, abs=0)


def test_name_sanitization_matches_in_python_and_spark(spark):
    expected = {
        "a;b": "a_b",
        " x y\N{NO-BREAK SPACE}": "x y",
        "f(x)={1,2}": "f_x___1_2_",
        "\tz\n\r": "_z_",
    }
    assert {name: sanitize_name(name) for name in expected} == expected
    names_df = create_small_dataframe(
        spark, [(name,) for name in expected], "name string"
    )
    assert_rows(
        names_df.withColumn("safe", sanitize_name_expr("name")), expected.items()
    )


def test_sanitize_columns_raises_on_name_collision(spark):
    with pytest.raises(ValueError, match="a_b"):
        sanitize_columns(spark.sql("SELECT 1 AS `a;b`, 2 AS `a,b`"))
