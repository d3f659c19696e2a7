"""Dashboard measures, evaluated with arbitrary grouping attributes and filters.

Two rules differ from a plain `GROUP BY`. Channel measures have a built-in channel filter, so they ignore
filters and grouping on the channel name. Predictions join only to the store dimension, so prediction measures
ignore filters and grouping on date, product and channel: the same value is repeated across those groups.
"""

from __future__ import annotations

import operator
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from chubasco.dashboard.star import ATTRIBUTES, CHANNEL_NAME, STORE_ATTRIBUTES, Star
from chubasco.functions.statistics import (
    absolute_percentage_error,
    total,
    weighted_mean,
)
from chubasco.operators.joins import null_safe_join
from chubasco.plans.star import IN_STORE, ONLINE

# Means are weighted by fact row count, so stores and days with more sales contribute more.
FACT_MEASURES = {
    "sales": lambda: total("fact_rows"),
    "mean_rainfall": lambda: weighted_mean("precip_promedio", "fact_rows"),
    "mean_sensor_km": lambda: weighted_mean("distancia_km", "fact_rows"),
}
CHANNEL_MEASURES = {
    "in_store_sales": lambda: total("fact_rows", col(CHANNEL_NAME) == IN_STORE),
    "online_sales": lambda: total("fact_rows", col(CHANNEL_NAME) == ONLINE),
}
PREDICTION_MEASURES = {
    "modelled_sales": lambda: total("ventas_reales"),
    "predicted_sales": lambda: total("ventas_predichas"),
    "prediction_error_pct": lambda: absolute_percentage_error(
        total("ventas_reales"), total("ventas_predichas")
    ),
}
MEASURES = FACT_MEASURES | CHANNEL_MEASURES | PREDICTION_MEASURES
_NULL_WHEN_EMPTY = ("mean_rainfall", "mean_sensor_km")

COMPARISON_OPERATORS = {
    "=": operator.eq,
    "!=": operator.ne,
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
    "in": lambda column, values: column.isin(*values),
}


class Filter(NamedTuple):
    """A predicate on one attribute, such as `Filter("empleados", ">=", 10)`. Null values never match."""

    attribute: str
    comparison: str
    value: Any


@dataclass(frozen=True)
class Request:
    """A report's measures, grouping and filters. `idle_stores` adds groups with no sales (store groupings only)."""

    measures: Sequence[str]
    by: Sequence[str] = ()
    filters: Sequence[Filter] = ()
    idle_stores: bool = False

    def __post_init__(self) -> None:
        comparisons = [condition.comparison for condition in self.filters]
        for requested, supported in (
            (self.measures, MEASURES),
            (self.attributes, ATTRIBUTES),
            (comparisons, COMPARISON_OPERATORS),
        ):
            if unknown := sorted(set(requested) - set(supported)):
                raise ValueError(f"Unknown {unknown}; choose from {list(supported)}.")
        if not self.measures:
            raise ValueError("A request needs at least one measure.")
        if self.idle_stores and not set(self.by) <= set(STORE_ATTRIBUTES):
            raise ValueError(
                "Stores without sales can only be listed when grouping by store attributes."
            )

    @property
    def attributes(self) -> set[str]:
        """All attributes used for grouping or filtering."""
        return {*self.by, *(condition.attribute for condition in self.filters)}


def build_aggregates(measures: Iterable[str]) -> list[Column]:
    """Build an aliased aggregate expression for each measure."""
    return [MEASURES[name]().alias(name) for name in measures]


def aggregate_across_channels(
    df: DataFrame, measures: Iterable[str], partition_cols: Sequence[str]
) -> DataFrame:
    """Replace each channel measure with its sum across all channels within `partition_cols`."""
    return df.withColumns(
        {
            name: F.sum(name).over(Window.partitionBy(*partition_cols))
            for name in measures
        }
    )


def _combine_filters(filters: Iterable[Filter]) -> Column:
    conditions = (
        COMPARISON_OPERATORS[comparison](col(attribute), value)
        for attribute, comparison, value in filters
    )
    return reduce(operator.and_, conditions, lit(True))


def _join_aggregates(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str], how: str
) -> DataFrame:
    if join_keys:
        return null_safe_join(left, right, join_keys, how)
    return left.withColumn(
        "_row", right.select(struct(*right.columns)).scalar()
    ).select(*left.columns, "_row.*")


def _aggregate_fact_measures(
    star: Star, request: Request, fact_measures: list[str], channel_measures: list[str]
) -> list[DataFrame]:
    channel_filters = [
        condition
        for condition in request.filters
        if condition.attribute == CHANNEL_NAME
    ]
    other_filters = [
        condition
        for condition in request.filters
        if condition.attribute != CHANNEL_NAME
    ]
    fact_df = star.fact_with(
        request.attributes | ({CHANNEL_NAME} if channel_measures else set())
    ).filter(_combine_filters(other_filters))

    def aggregate(df: DataFrame, measures: list[str]) -> DataFrame:
        return df.groupBy(*request.by).agg(*build_aggregates(measures))

    if CHANNEL_NAME in request.by:
        non_channel_cols = [name for name in request.by if name != CHANNEL_NAME]
        return [
            aggregate_across_channels(
                aggregate(fact_df, fact_measures + channel_measures),
                channel_measures,
                non_channel_cols,
            ).filter(_combine_filters(channel_filters))
        ]
    if not channel_filters:
        return [aggregate(fact_df, fact_measures + channel_measures)]
    return [
        aggregate(df, measures)
        for df, measures in (
            (fact_df.filter(_combine_filters(channel_filters)), fact_measures),
            (fact_df, channel_measures),
        )
        if measures
    ]


def evaluate(star: Star, request: Request) -> DataFrame:
    """Compute the measures, returning one row per `request.by` group with data. Empty counts and sums are zero."""
    fact_measures, channel_measures, prediction_measures = (
        [name for name in request.measures if name in category]
        for category in (FACT_MEASURES, CHANNEL_MEASURES, PREDICTION_MEASURES)
    )
    store_group_cols = [name for name in request.by if name in STORE_ATTRIBUTES]
    groups_by_store_only = len(store_group_cols) == len(request.by)
    stores = star.stores.filter(
        _combine_filters(
            condition
            for condition in request.filters
            if condition.attribute in STORE_ATTRIBUTES
        )
    )

    partial_results = (
        [stores.select(*store_group_cols).distinct()]
        if request.idle_stores and store_group_cols
        else []
    )
    if fact_measures or channel_measures:
        partial_results += _aggregate_fact_measures(
            star, request, fact_measures, channel_measures
        )
    elif not groups_by_store_only:
        partial_results += _aggregate_fact_measures(star, request, ["sales"], [])
    result = (
        reduce(
            lambda left, right: _join_aggregates(left, right, request.by, "full"),
            partial_results,
        )
        if partial_results
        else None
    )

    if prediction_measures:
        if star.predictions is None:
            raise ValueError(
                f"{prediction_measures} need the predictions table, which this star does not have."
            )
        prediction_totals = (
            star.predictions.join(stores, "tienda_id")
            .groupBy(*store_group_cols)
            .agg(*build_aggregates(prediction_measures))
        )
        how = "full" if groups_by_store_only else "left"
        result = (
            prediction_totals
            if result is None
            else _join_aggregates(result, prediction_totals, store_group_cols, how)
        )
    fill_values = {name: 0 for name in request.measures if name not in _NULL_WHEN_EMPTY}
    return (result.fillna(fill_values) if fill_values else result).select(
        *request.by, *request.measures
    )
