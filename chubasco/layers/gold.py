"""Gold layer: the star schema and model predictions, built from the Silver and Bronze tables."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, count

from chubasco.layers import silver
from chubasco.model import evaluation, forest
from chubasco.plans import star
from chubasco.plans.daily_sales import training_table
from chubasco.runtime import (
    run_concurrently,
    materialize_lookup,
    materialize,
    create_small_dataframe,
)
from chubasco.sources.lake import BRONZE, GOLD, SILVER, Lake

log = logging.getLogger(__name__)

FACT, PREDICTIONS = "fact_ventas", "predicciones"
STORES = "dim_tiendas"
DATES = "dim_fecha"
PRODUCTS = "dim_producto"
CHANNELS = "dim_sector"
STAR_TABLES = (FACT, STORES, DATES, PRODUCTS, CHANNELS)
TABLES = (*STAR_TABLES, PREDICTIONS)
FACT_SOURCES = (*silver.SOURCES, "regiones")
SOURCES = (*FACT_SOURCES, "productos", "tipos_compra")

# Lake layer for model reports, stored alongside the data layers.
MODEL_REPORTS = "model"


def build_stores(lake: Lake) -> DataFrame:
    """Write the store dimension. It is built from Bronze, so it includes stores without coordinates."""
    return lake.build(
        GOLD,
        STORES,
        lambda: star.dim_store(
            lake.read(BRONZE, "tiendas"), lake.read(BRONZE, "regiones")
        ),
    )


def build_fact(lake: Lake, by_day: bool = False) -> DataFrame:
    """Write the store dimension and the fact table.

    `by_day` partitions the fact table by day, which costs a shuffle but enables incremental daily loads.
    """
    stores = build_stores(lake)

    def compute_fact_sales() -> DataFrame:
        return star.fact_sales(
            lake.read(SILVER, silver.SALES),
            materialize_lookup(stores.drop("ubicacion")),
        )

    return lake.build(GOLD, FACT, compute_fact_sales, "fecha_dia" if by_day else None)


def build_star(lake: Lake, by_day: bool = False) -> DataFrame:
    """Write the fact table and its four dimensions, and return the stored fact table."""
    dimension_builders = {
        DATES: lambda: star.dim_date(lake.read(SILVER, silver.SALES)),
        PRODUCTS: lambda: star.dim_product(lake.read(BRONZE, "productos")),
        CHANNELS: lambda: star.dim_channel(lake.read(BRONZE, "tipos_compra")),
    }
    write_tasks = [
        partial(lake.build, GOLD, name, builder)
        for name, builder in dimension_builders.items()
    ]
    fact, *_ = run_concurrently(
        lake.spark, [partial(build_fact, lake, by_day), *write_tasks]
    )
    return fact


def store_day_totals(fact: DataFrame) -> DataFrame:
    """Compute control totals per store and day, used to reconcile two builds of the fact table."""
    return fact.groupBy("tienda_id", "fecha_dia").agg(
        count("*").alias("sales"),
        count("precip_promedio").alias("sales_with_rainfall"),
        avg("precip_promedio").alias("mean_rainfall"),
    )


def stored_training_table(lake: Lake) -> DataFrame:
    """Build the training dataset from the stored fact table."""
    return training_table(star.to_fact_counts(lake.read(GOLD, FACT)))


def model_depth(lake: Lake) -> int:
    """Return the maximum tree depth of the random forest that produced the stored predictions."""
    return lake.read(MODEL_REPORTS, "settings").first().max_depth


def write_model_report(
    lake: Lake, model: forest.Forest, scored: DataFrame, depth: int
) -> None:
    """Write the random forest's holdout metrics, feature importances and maximum depth."""
    reports = {
        "holdout_metrics": evaluation.holdout_metrics(scored),
        "feature_importance": model.importance(),
        "settings": create_small_dataframe(lake.spark, [(depth,)], "max_depth int"),
    }
    tables = {name: lake.table(MODEL_REPORTS, name) for name in reports}
    run_concurrently(
        lake.spark,
        (
            partial(tables[name].overwrite, reports[name], replace_schema=True)
            for name in reports
        ),
    )
    log.info(
        "Forest on held-out rows: %s", tables["holdout_metrics"].read().first().asDict()
    )


def train_and_predict(
    lake: Lake, training_data: DataFrame, depth: int = forest.MAX_DEPTH
) -> DataFrame:
    """Fit the random forest, write its holdout metrics and feature importances, and return predictions for all rows."""
    model, scored = forest.fit_and_score(training_data, depth)
    scored = materialize(scored)
    write_model_report(lake, model, scored, depth)
    return forest.to_predictions_table(scored)


def build_predictions(lake: Lake, depth: int = forest.MAX_DEPTH) -> DataFrame:
    """Write actual and predicted sales, using a random forest trained on the stored fact table."""
    return lake.build(
        GOLD,
        PREDICTIONS,
        lambda: train_and_predict(lake, stored_training_table(lake), depth),
    )
