"""Poisson regression of daily sales on rain and weekends, fitted for all channels in the same Spark jobs.

Given the rain coefficient, the optimal weekday and weekend intercepts have a closed form. This leaves one concave
profile log-likelihood per channel, maximized by Newton's method with a bisection fallback. Each iteration is one
aggregation regardless of the number of channels, and the coefficients are never collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr

from chubasco.runtime import materialize, materialize_observed

_DAY_TYPE_PREDICATES = {"weekday": "NOT weekend", "weekend": "weekend"}
_STATE_COLUMNS = (
    "tipo_compra_id",
    "slope",
    "above",
    "below",
    "reach",
    "weekday_pivot",
    "weekend_pivot",
)
_MAX_ITERATIONS = 200

# A fit has converged when the next step would change no expected count by more than this fraction.
_TOLERANCE = 1e-9


def _aggregate_observations(training_df: DataFrame) -> DataFrame:
    rain_expr = "log1p(greatest(precip_promedio, 0)) AS rain"
    weekend_expr = "dia_semana IN (1, 7) AS weekend"
    return training_df.groupBy(
        "tipo_compra_id", expr(rain_expr), expr(weekend_expr)
    ).agg(count("*").alias("days"), F.sum("num_ventas").alias("sold"))


def _compute_newton_step(observations_with_state: DataFrame) -> DataFrame:
    """Compute each channel's Newton `step` at its current `slope`, and the sums that give the optimal intercepts.

    To prevent exponential overflow, rain is shifted by a pivot: its maximum if the slope is positive, else its minimum.
    """
    weighted = observations_with_state.selectExpr(
        "*",
        "rain - if(weekend, weekend_pivot, weekday_pivot) AS x",
        "days * exp(slope * x) AS weight",
    )
    agg_exprs = {
        "sold": "sum(sold)",
        "sold_x": "sum(sold * x)",
        "weight": "sum(weight)",
        "weight_x": "sum(weight * x)",
        "weight_xx": "sum(weight * x * x)",
        "driest": "min(rain)",
        "wettest": "max(rain)",
    }
    channel_stats = weighted.groupBy(*_STATE_COLUMNS).agg(
        F.sum("days").alias("row_count"),
        *(
            expr(f"{sql} FILTER (WHERE {predicate}) AS {day_type}_{name}")
            for day_type, predicate in _DAY_TYPE_PREDICATES.items()
            for name, sql in agg_exprs.items()
        ),
    )

    def sum_day_types(template: str) -> str:
        return " + ".join(
            f"({template.format(day_type)})" for day_type in _DAY_TYPE_PREDICATES
        )

    return channel_stats.selectExpr(
        "*",
        # Null or zero exactly when the intercept, rain and weekend terms are linearly dependent.
        f"nullif({sum_day_types('{0}_wettest - {0}_driest')}, 0) AS spread",
        f"{sum_day_types('{0}_sold_x - {0}_sold * {0}_weight_x / {0}_weight')} AS score",
        f"{sum_day_types('{0}_sold * ({0}_weight_xx / {0}_weight - pow({0}_weight_x / {0}_weight, 2))')} AS curvature",
        "score / greatest(curvature, 1e-300) AS step",
        f"coalesce(least(abs(step), below - above) * spread > {_TOLERANCE}, false) AS unfinished",
    )


def _update_solver_state(fits: DataFrame) -> DataFrame:
    """Return the next state, bisecting if the step leaves the bracket (`above`, `below`) around the optimum."""
    bracketed = fits.withColumns(
        {
            "above": expr("if(unfinished AND score > 0, slope, above)"),
            "below": expr("if(unfinished AND score < 0, slope, below)"),
            "trial": expr(
                "slope + least(greatest(step, -reach / spread), reach / spread)"
            ),
        }
    )
    next_slope = """CASE
        WHEN NOT unfinished THEN slope
        WHEN trial <= above OR trial >= below THEN (above + below) / 2
        ELSE trial
    END"""
    pivots = {
        f"{kind}_pivot": expr(f"if(slope > 0, {kind}_wettest, {kind}_driest)")
        for kind in _DAY_TYPE_PREDICATES
    }
    updated = bracketed.withColumns(
        {"slope": expr(next_slope), "reach": expr("2 * reach")}
    )
    return updated.withColumns(pivots).select(*_STATE_COLUMNS)


def fit_poisson_regression(training_df: DataFrame) -> DataFrame:
    """Estimate each channel's baseline sales and its rain and weekend multipliers by maximum likelihood.

    The rain feature is `log(1 + precip_promedio)`, with negative means clipped to zero. Estimates are null for
    channels where the three terms are collinear.
    """
    observations = materialize(_aggregate_observations(training_df))
    initial_state = (
        "0d AS slope",
        "double(NULL) AS above",
        "double(NULL) AS below",
        "4d AS reach",
    )
    current = observations.selectExpr(
        "*", *initial_state, *(f"0d AS {kind}_pivot" for kind in _DAY_TYPE_PREDICATES)
    )
    for _ in range(_MAX_ITERATIONS):
        fits, metrics = materialize_observed(
            _compute_newton_step(current), unfinished=count_if("unfinished")
        )
        if not metrics["unfinished"]:
            weekday, weekend = (
                f"ln({kind}_sold / {kind}_weight) - slope * {kind}_pivot"
                for kind in _DAY_TYPE_PREDICATES
            )
            coefficients = {
                "base_sales": weekday,
                "rain_factor": "slope",
                "weekend_factor": f"{weekend} - ({weekday})",
            }
            factors = (
                f"if(spread > 0, exp({coef}), NULL) AS {name}"
                for name, coef in coefficients.items()
            )
            return fits.selectExpr("tipo_compra_id", "row_count", *factors)
        current = observations.join(_update_solver_state(fits), "tipo_compra_id")
    raise ArithmeticError("The Poisson regression did not converge.")
