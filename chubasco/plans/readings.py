"""Parse sensor documents into typed readings and aggregate them into daily rainfall."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit

from chubasco.functions.dates import DAY_SECONDS, from_epoch_seconds
from chubasco.functions.parsing import parse_decimal, parse_integer, parse_timestamp
from chubasco.functions.statistics import clamp
from chubasco.operators.columns import with_columns_no_pushdown
from chubasco.operators.records import (
    explode_document_fields,
    validate_records,
    unpack_records,
)
from chubasco.runtime import repartition_if_small

# Maps reading header names, in their usual order, to output column names.
LAYOUT = {"id": "id", "Sensor_id": "sensor_id", "valor": "valor", "fecha": "fecha"}
READING_COLUMNS = tuple(LAYOUT.values())

# Output tables for accepted and rejected fields, used by jobs that persist readings.
CLEAN_TABLE = "lecturas_clean"
QUARANTINE_TABLE = "lecturas_cuarentena"

SENSOR_DAY = ("sensor_id", "fecha_dia")
RAINFALL_COLUMNS = ("precip_promedio", "precip_max", "precip_min")

_PARSERS = {
    "id": parse_integer,
    "sensor_id": parse_integer,
    "valor": parse_decimal,
    "fecha": parse_timestamp,
}
_REJECTION_REASONS = {
    "id": "bad_id",
    "sensor_id": "bad_sensor",
    "valor": "bad_value",
    "fecha": "bad_time",
}

# Scaling by a power of two is lossless and prevents overflow when summing very large doubles.
_REMAINDER_UNIT = 2**32


def _extract_fields(documents: DataFrame) -> DataFrame:
    return repartition_if_small(explode_document_fields(documents), "field_value")


def unpack_readings(documents: DataFrame) -> DataFrame:
    """Unpack the documents' delimited records into four string columns, without casting or deduplicating."""
    return unpack_records(_extract_fields(documents), LAYOUT)


def cast_readings(records: DataFrame) -> DataFrame:
    """Cast the four string columns to their target types. Invalid values become null."""
    return with_columns_no_pushdown(
        records, {name: parse(col(name)) for name, parse in _PARSERS.items()}
    )


def clean_readings(records: DataFrame) -> DataFrame:
    """Cast unpacked records and keep those with four valid values, without range checks or deduplication."""
    return cast_readings(records).dropna(subset=list(READING_COLUMNS))


def classify_fields(documents: DataFrame) -> DataFrame:
    """Return each document field with its typed values and a rejection `reason`, which is null for valid readings."""
    typed = cast_readings(validate_records(_extract_fields(documents), LAYOUT))
    null_checks = (
        f"if({name} IS NULL, '{reason}', NULL)"
        for name, reason in _REJECTION_REASONS.items()
    )
    reason = expr(
        f"coalesce(if(position = 0, 'no_fields', defect), {', '.join(null_checks)})"
    )
    return typed.withColumn("reason", reason).drop("defect")


def accepted_fields(classified: DataFrame) -> DataFrame:
    """Return the valid readings with their source `doc_id` and `position`."""
    return classified.filter("reason IS NULL").select(
        "doc_id", "position", *READING_COLUMNS
    )


def rejected_fields(classified: DataFrame) -> DataFrame:
    """Return the raw fields that failed validation, with their rejection reason."""
    return classified.filter("reason IS NOT NULL").select(
        "doc_id", "position", "field_name", "field_value", "reason"
    )


def readings_with_lineage(documents: DataFrame) -> DataFrame:
    """Extract the valid readings from documents, with their source `doc_id` and `position`."""
    return accepted_fields(classify_fields(documents))


def _stored_epoch_seconds(id_col: str) -> Column:
    return expr(
        f"if({id_col} RLIKE '^[0-9a-fA-F]{{8}}', bigint(conv(left({id_col}, 8), 16, 10)), NULL)"
    )


def stored_at(id_col: str = "doc_id") -> Column:
    """Decode a document's storage time from the first eight hex digits of its id (epoch seconds); null if invalid."""
    return from_epoch_seconds(_stored_epoch_seconds(id_col))


def is_late() -> Column:
    """Flag late-arriving readings, whose storage date is after their event date. Requires `doc_id`."""
    next_midnight = expr(f"(unix_date(date(fecha)) + 1L) * {DAY_SECONDS}")
    return coalesce(_stored_epoch_seconds("doc_id") >= next_midnight, lit(False))


def combine_totals(totals: DataFrame, *group_cols: str) -> DataFrame:
    """Merge partial `daily_totals` by sensor, day and `group_cols`, summing any additional counter columns."""
    keys = (*SENSOR_DAY, *group_cols)
    sums = (
        F.sum(name).alias(name)
        for name in totals.columns
        if name not in (*keys, *RAINFALL_COLUMNS)
    )
    extrema = F.max("precip_max").alias("precip_max"), F.min("precip_min").alias(
        "precip_min"
    )
    mean = expr(
        f"millionths / (readings * 1e6) + remainder / readings * {_REMAINDER_UNIT}"
    )
    combined = totals.groupBy(*keys).agg(*sums, *extrema)
    return combined.withColumn(
        "precip_promedio", clamp(mean, "precip_min", "precip_max")
    )


def daily_totals(readings: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate rainfall by sensor, day and `group_cols`, keeping the count and sums needed for incremental merges.

    Floating-point sums are order-dependent, and the model groups and splits rows by this mean.
    Values with up to six decimal places, the most that sensors send, are therefore summed as whole millionths,
    which is exact in any order. Other values are accumulated in `remainder`.
    """
    is_exact = "abs(valor) < 1e9 AND rint(valor * 1e6) / 1e6 = valor"
    partial_totals = readings.selectExpr(
        "sensor_id",
        "date(fecha) AS fecha_dia",
        *group_cols,
        "1L AS readings",
        f"if({is_exact}, rint(valor * 1e6), 0) AS millionths",
        f"if({is_exact}, 0, valor / {_REMAINDER_UNIT}) AS remainder",
        "valor AS precip_max",
        "valor AS precip_min",
    )
    return combine_totals(partial_totals, *group_cols)


def totals_by_lateness(readings: DataFrame) -> DataFrame:
    """Compute separate `daily_totals` for on-time and late readings. `late_readings` is zero for on-time groups."""
    totals = daily_totals(readings.withColumn("late", is_late()), "late")
    return totals.withColumn("late_readings", expr("if(late, readings, 0)")).drop(
        "late"
    )


def to_daily_rainfall(totals: DataFrame) -> DataFrame:
    """Drop the intermediate counts and sums from daily totals."""
    return totals.select(*SENSOR_DAY, *RAINFALL_COLUMNS)


def daily_rainfall(readings: DataFrame) -> DataFrame:
    """Return the mean, maximum and minimum reading per sensor and day. Days without readings are omitted."""
    return to_daily_rainfall(daily_totals(readings))
