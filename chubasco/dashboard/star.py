"""Star schema for reporting, loaded from Gold tables or derived from source data."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import trunc

from chubasco.functions.dates import calendar_parts
from chubasco.layers import gold
from chubasco.plans import star
from chubasco.plans.views import Views
from chubasco.sources.lake import GOLD, Lake

CHANNEL_NAME = "tipo_compra_nombre"

DATE_ATTRIBUTES = (
    "fecha_dia",
    "anio",
    "mes",
    "dia",
    "dia_semana",
    "trimestre",
    "month_start",
)
STORE_ATTRIBUTES = ("tienda_id", *star.STORE_ATTRIBUTES, "ubicacion")
PRODUCT_ATTRIBUTES = ("producto_id", "producto_nombre")
CHANNEL_ATTRIBUTES = ("tipo_compra_id", CHANNEL_NAME)
ATTRIBUTES = (
    *DATE_ATTRIBUTES,
    *STORE_ATTRIBUTES,
    *PRODUCT_ATTRIBUTES,
    *CHANNEL_ATTRIBUTES,
)


@dataclass(frozen=True)
class Star:
    """A fact table and its dimensions. Each fact row represents `fact_rows` sales.

    The fact table has date, store, product and channel dimensions. Predictions join only to the store dimension.
    """

    fact: DataFrame
    stores: DataFrame
    products: DataFrame
    channels: DataFrame
    predictions: DataFrame | None = None

    @classmethod
    def stored_in(cls, lake: Lake) -> Star:
        """Load the star schema from a lake's Gold tables."""
        fact_df, *dimensions = (
            lake.read(GOLD, name)
            for name in (gold.FACT, gold.STORES, gold.PRODUCTS, gold.CHANNELS)
        )
        predictions = lake.table(GOLD, gold.PREDICTIONS)
        return cls(
            star.to_fact_counts(fact_df),
            *dimensions,
            predictions.read() if predictions.is_complete() else None,
        )

    @classmethod
    def around(
        cls, views: Views, fact: DataFrame, predictions: DataFrame | None = None
    ) -> Star:
        """Build a star schema from fact counts, deriving the dimensions from the same sources."""
        products = star.dim_product(views["productos"])
        channels = star.dim_channel(views["tipos_compra"])
        return cls(fact, views.dim_store(), products, channels, predictions)

    def fact_with(self, attributes: Iterable[str]) -> DataFrame:
        """Enrich the fact table with the given attributes, joining only the dimensions that supply missing columns."""
        fact_df = self.fact
        missing_cols = set(attributes) - set(fact_df.columns)
        if missing_cols & set(DATE_ATTRIBUTES):
            fact_df = fact_df.withColumns(
                calendar_parts("fecha_dia")
                | {"month_start": trunc("fecha_dia", "month")}
            )
        dimensions_by_key = {
            "tienda_id": self.stores,
            "producto_id": self.products,
            "tipo_compra_id": self.channels,
        }
        for join_key, dimension in dimensions_by_key.items():
            if dimension_cols := sorted(missing_cols & set(dimension.columns)):
                fact_df = fact_df.join(
                    dimension.select(join_key, *dimension_cols), join_key, "left"
                )
        return fact_df
