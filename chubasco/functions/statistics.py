"""Aggregates that handle empty and constant groups by returning null or zero, never NaN or an error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    covar_pop,
    expr,
    greatest,
    isnan,
    least,
    lit,
    stddev_pop,
    try_divide,
    var_pop,
    when,
)


def safe_ratio(
    numerator: Column | str, denominator: Column | str, fallback: float
) -> Column:
    """Return the quotient, or `fallback` if the denominator is zero or either operand is null."""
    return coalesce(try_divide(numerator, denominator), lit(fallback))


def clamp(value: Column, low: Column | str, high: Column | str) -> Column:
    """Clamp a non-null `value` to [`low`, `high`] to correct for floating-point error."""
    return least(greatest(value, low), high)


def total(value: Column | str, condition: Column | None = None) -> Column:
    """Sum `value` over the rows matching `condition`, returning zero if there are none."""
    value = col(value) if isinstance(value, str) else value
    return coalesce(
        F.sum(value if condition is None else when(condition, value)), lit(0)
    )


def deterministic_sum(value: str, weight: str = "1") -> Column:
    """Sum non-negative doubles with an identical result regardless of task completion order.

    Values are summed in fixed point, as three integers covering 48 fractional bits. The sum must stay below 1e14.
    Each value is multiplied by `weight`, which must be an integer.
    """
    base = 2**16
    digits = (
        f"{value} * {base}",
        f"{value} * {base} % 1 * {base}",
        f"{value} * {base**2} % 1 * {base}",
    )
    sums = (
        f"sum(floor({digit}) * {weight}) / {base**place}d"
        for place, digit in enumerate(digits, start=1)
    )
    return expr(" + ".join(sums))


def weighted_mean(value: str, weight: str) -> Column:
    """Return the weighted mean of the non-null values, or null if there are none."""
    mean = expr(
        f"try_divide(sum({value} * {weight}), sum(if({value} IS NULL, NULL, {weight})))"
    )
    return clamp(mean, F.min(value), F.max(value))


def has_multiple_values(value: Column | str) -> Column:
    """Return true if the group has at least two distinct values. Unlike testing variance > 0, this is exact."""
    return F.min(value) < F.max(value)


def pearson(x: Column | str, y: Column | str) -> Column:
    """Return the Pearson correlation, or null if either column is constant. Nulls must be on the same rows in both."""
    r = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    return when(
        has_multiple_values(x) & has_multiple_values(y) & r.isNotNull() & ~isnan(r),
        clamp(r, lit(-1.0), lit(1.0)),
    )


def mean_absolute_error(actual: Column, predicted: Column) -> Column:
    """Return the mean absolute error (MAE)."""
    return avg(F.abs(actual - predicted))


def mean_squared_error(actual: Column, predicted: Column) -> Column:
    """Return the mean squared error (MSE)."""
    return avg(F.pow(actual - predicted, 2))


def r_squared(actual: Column, predicted: Column) -> Column:
    """Return the coefficient of determination. Negative if the mean predicts better; null if `actual` is constant."""
    return when(
        has_multiple_values(actual),
        1 - try_divide(mean_squared_error(actual, predicted), var_pop(actual)),
    )


def absolute_percentage_error(actual: Column, predicted: Column) -> Column:
    """Return the absolute error between two totals as a percentage of `actual`, or zero if `actual` is zero."""
    return 100 * safe_ratio(F.abs(actual - predicted), actual, 0.0)
