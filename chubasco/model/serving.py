"""Batch inference with a fitted forest: score new days, run rainfall scenarios and compare with actual totals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit

from chubasco.functions.statistics import (
    absolute_percentage_error,
    deterministic_sum,
    total,
)
from chubasco.model.forest import FEATURES, LABEL, Forest
from chubasco.operators.totals import with_grand_total
from chubasco.runtime import materialize

RAIN_PERCENTAGES = (0, 50, 100, 200)


def save_and_reload(model: Forest, path: str) -> Forest:
    """Save the forest to `path` and reload it as a downstream job would. A forest without trees is returned as is."""
    if model.trees is None:
        return model
    model.save(path)
    return Forest.load(model.spark, path)


def score_new_days(model: Forest, new_rows: DataFrame) -> DataFrame:
    """Return actual and predicted sales per store, day and channel, or no rows if the forest has no trees."""
    scored = model.score(new_rows if model.trees else new_rows.filter(lit(False)))
    return scored.selectExpr(
        "tienda_id",
        "fecha_dia",
        "tipo_compra_id",
        "precip_promedio",
        "precip_max",
        f"{LABEL} AS ventas_reales",
        "prediction AS ventas_predichas",
    )


def predict_rain_scenarios(
    model: Forest, training: DataFrame, percentages: Sequence[int] = RAIN_PERCENTAGES
) -> DataFrame:
    """Predict sales per region and channel with daily rainfall scaled to each of the given `percentages`.

    A store's dry days with the same weekday and month have identical features in every scenario, so rows are
    deduplicated by features, scored once and weighted by their count.
    """
    scaled = {
        name: expr(f"{name} * (rain_pct / 100)")
        for name in ("precip_promedio", "precip_max")
    }
    scenarios = training.withColumn(
        "rain_pct", explode(lit(list(percentages)))
    ).withColumns(scaled)
    scenario_aggs = ", ".join(
        f"({pct} AS rain_pct, count_if(rain_pct = {pct}) AS copies, sum(if(rain_pct = {pct}, {LABEL}, NULL)) AS actual)"
        for pct in sorted(set(percentages)) or ["int(NULL)"]
    )
    deduplicated = materialize(
        scenarios.groupBy(*FEATURES).agg(expr(f"array({scenario_aggs}) AS tallies"))
    )
    return (
        model.score(deduplicated)
        .selectExpr("region_id", "tipo_compra_id", "prediction", "inline(tallies)")
        .groupBy("rain_pct", "region_id", "tipo_compra_id")
        .agg(
            total("copies").alias("scored_rows"),
            F.sum("actual").alias("actual_total"),
            deterministic_sum("prediction", "copies").alias("predicted_total"),
        )
    )


def compare_totals(predictions: DataFrame, stores: DataFrame) -> DataFrame:
    """Return actual and predicted totals and their absolute percentage error per store, per region and overall.

    The error is computed on totals, so over- and under-predictions cancel out.
    """
    sums = total("actual_total").alias("actual_total"), total("predicted_total").alias(
        "predicted_total"
    )
    renames = {"ventas_reales": "actual_total", "ventas_predichas": "predicted_total"}
    per_store = predictions.withColumnsRenamed(renames).groupBy("tienda_id").agg(*sums)
    scope = expr(
        "CASE grouping_id() WHEN 0 THEN 'store' WHEN 1 THEN 'region' ELSE 'all' END AS scope"
    )
    with_region = per_store.join(stores, "tienda_id", "left")
    totals = with_grand_total(
        with_region, lambda df: df.rollup("region_id", "tienda_id"), scope, *sums
    )
    error = absolute_percentage_error(
        col("actual_total"), col("predicted_total")
    ).alias("error_pct")
    return totals.select("scope", "region_id", "tienda_id", *renames.values(), error)
