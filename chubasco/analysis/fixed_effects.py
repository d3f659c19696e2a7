"""Two-way fixed effects regression of sales on rain, controlling for store and day.

By the Frisch-Waugh-Lovell theorem, it is enough to partial both effects out of sales and the wet-day indicator
and regress the residuals. Store effects are removed by demeaning. Day effects are the solution of one linear
system, solved by conjugate gradient: each iteration is one aggregation over stores, and only per-day aggregates
are collected to the driver. Stores that cover the same days are grouped into one row to keep iterations cheap.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, expr

from chubasco.runtime import materialize, create_small_dataframe

_SCHEMA = "row_count bigint, store_count bigint, day_count bigint, wet_effect double, rmse double"
_VARIABLES = ("y", "wet")

# Convergence tolerance for the day effects, as squared error per row.
_TOLERANCE = 1e-17


def _demean_by_store(panel: DataFrame) -> DataFrame:
    by_store = Window.partitionBy("tienda_id")
    observations = panel.filter("precip_max IS NOT NULL").selectExpr(
        "tienda_id",
        "unix_date(fecha_dia) AS day",
        "log1p(sales) AS y",
        "double(precip_max > 0) AS wet",
    )
    demeaned_cols = {
        name: F.col(name) - avg(name).over(by_store) for name in _VARIABLES
    }
    store_cols = {
        "store_days": count("*").over(by_store),
        "is_first": F.col("day") == F.min("day").over(by_store),
    }
    return observations.withColumns(demeaned_cols | store_cols)


def _build_store_mean_operator(
    df: DataFrame, days: list[int]
) -> Callable[[np.ndarray], np.ndarray]:
    """Build an operator that averages day effects per store, then sums those means over each day's stores."""
    day_index = create_small_dataframe(
        df.sparkSession, enumerate(days), "number int, day int"
    )
    coverage = (
        df.join(day_index, "day")
        .groupBy("tienda_id")
        .agg(expr("sort_array(collect_list(number)) AS days"))
    )
    patterns = materialize(coverage.groupBy("days").agg(count("*").alias("stores")))

    def apply(day_effects: np.ndarray) -> np.ndarray:
        array_literals = (
            f"array({', '.join(f'{effect!r}d' for effect in col)})"
            for col in day_effects.T.tolist()
        )
        mean_exprs = (
            f"stores * aggregate(days, 0d, (total, number) -> total + {array}[number]) / size(days) AS {name}"
            for name, array in zip(_VARIABLES, array_literals)
        )
        exploded = patterns.selectExpr("days", *mean_exprs).selectExpr(
            "explode(days) AS number", *_VARIABLES
        )
        return np.array(sorted(exploded.groupBy("number").sum(*_VARIABLES).collect()))[
            :, 1:
        ]

    return apply


def _solve_conjugate_gradient(
    matmul: Callable[[np.ndarray], np.ndarray],
    rhs: np.ndarray,
    diagonal: np.ndarray,
    tolerance: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Solve a positive semi-definite system for every column of `rhs`; return solutions and residuals."""

    def safe_divide(
        numerator: np.ndarray | float, denominator: np.ndarray, mask: np.ndarray
    ) -> np.ndarray:
        return np.divide(
            numerator, denominator, out=np.zeros_like(denominator), where=mask
        )

    preconditioner = safe_divide(1.0, diagonal, diagonal > 0)[:, None]
    solution, residual = np.zeros_like(rhs), rhs
    direction = preconditioner * residual
    error = (residual * direction).sum(axis=0)
    for _ in range(10 * len(rhs) + 10):
        unconverged = error > tolerance
        if not unconverged.any():
            return solution, residual
        matrix_product = matmul(direction)
        step_size = safe_divide(
            error, (direction * matrix_product).sum(axis=0), unconverged
        )
        solution = solution + step_size * direction
        residual = residual - step_size * matrix_product
        previous_error = error
        error = (preconditioner * residual**2).sum(axis=0)
        direction = (
            preconditioner * residual
            + safe_divide(error, previous_error, unconverged) * direction
        )
    raise ArithmeticError("The day levels did not converge.")


def adjusted_rain_effect(panel: DataFrame) -> DataFrame:
    """Fit `log(1 + sales)` on a wet-day indicator by least squares, with store and day fixed effects.

    Returns one row. `wet_effect` and `rmse` are null if the indicator is collinear with the fixed effects.
    """
    spark = panel.sparkSession
    demeaned = materialize(_demean_by_store(panel))
    agg_exprs = [
        "count(*)",
        "count_if(is_first)",
        "sum(1 - 1 / store_days)",
        "sum(y)",
        "sum(wet)",
    ]
    agg_exprs += [
        f"sum({left} * {right})" for left in _VARIABLES for right in _VARIABLES
    ]
    daily_stats = np.array(
        sorted(demeaned.groupBy("day").agg(*map(expr, agg_exprs)).collect())
    )
    if not len(daily_stats):
        return create_small_dataframe(spark, [(0, 0, 0, None, None)], _SCHEMA)

    days, rows_per_day, new_stores, diagonal = daily_stats[:, :4].T
    rhs = daily_stats[:, 4:6]
    cross_products = daily_stats[:, 6:].sum(axis=0).reshape(2, 2)
    row_count = int(rows_per_day.sum())
    sum_store_means = _build_store_mean_operator(demeaned, days.astype(int).tolist())
    day_effects, residual = _solve_conjugate_gradient(
        lambda x: rows_per_day[:, None] * x - sum_store_means(x),
        rhs,
        diagonal,
        _TOLERANCE * row_count,
    )
    (y_y, y_wet), (_, wet_wet) = (
        cross_products - day_effects.T @ rhs - residual.T @ day_effects
    ).tolist()

    wet_effect = rmse = None
    # The indicator is binary, so unless it is collinear its residual sum of squares is at least 1 / (2 * days).
    if wet_wet > 1 / (4 * len(days)):
        wet_effect = y_wet / wet_wet
        rmse = math.sqrt(max(y_y - wet_effect * y_wet, 0.0) / row_count)
    return create_small_dataframe(
        spark,
        [(row_count, int(new_stores.sum()), len(days), wet_effect, rmse)],
        _SCHEMA,
    )
