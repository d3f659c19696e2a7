"""Closed-form ridge regression of log sales on standardised rainfall and one-hot encoded features.

There is one indicator per store, too many for a single dense system. Store indicators are mutually exclusive, so each
store's weight can be derived from its own sums once the other weights are known. This lets Spark eliminate the stores
from the normal equations, and only the small system for the remaining features is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    create_map,
    exp,
    expr,
    lit,
    log,
    map_from_arrays,
    map_values,
    stddev_pop,
    struct,
    transform_values,
    when,
)

from chubasco.model.forest import LABEL
from chubasco.runtime import materialize

PENALTY = 0.01
MAX_FEATURES = 500

_NUMERIC_FEATURES = ("precip_promedio", "precip_max")
_CATEGORICAL_FEATURES = (
    "region_id",
    "tamano_id",
    "tipo_compra_id",
    "dia_semana",
    "mes",
)
_INTERCEPT, _TARGET = "intercept", "target"


def _z_score_columns(history: DataFrame) -> dict[str, Column]:
    """Return a z-score column per numeric feature, first scaling to [-1, 1] so outliers cannot overflow the variance."""
    bounds = history.agg(
        *(struct(F.min(name), F.max(name)) for name in _NUMERIC_FEATURES)
    ).first()
    scaled = {
        name: col(name) / max(-low, high)
        for name, (low, high) in zip(_NUMERIC_FEATURES, bounds)
        if low != high
    }
    moments = history.agg(
        count("*"),
        *(struct(avg(column), stddev_pop(column)) for column in scaled.values()),
    )
    z_scores = {
        name: (scaled[name] - mean) / stddev
        for name, (mean, stddev) in zip(scaled, moments.first()[1:])
    }
    return dict.fromkeys(_NUMERIC_FEATURES, lit(0.0)) | z_scores


def _term_map(z_scores: Mapping[str, Column]) -> Column:
    """Build a name-to-value map of a row's target and features, excluding the store."""
    values = {_TARGET: log(LABEL), _INTERCEPT: lit(1.0), **z_scores}
    entries = [(lit(name), value) for name, value in values.items()]
    entries += [
        (concat_ws("=", lit(name), name), lit(1.0)) for name in _CATEGORICAL_FEATURES
    ]
    return create_map(*(part for entry in entries for part in entry))


def _compute_gram_matrix(
    df: DataFrame, weight_expr: str
) -> dict[tuple[str, str], float]:
    """Compute the weighted sum of products for each pair of `terms`."""
    pairs = df.selectExpr(
        f"{weight_expr} AS weight", "terms", "explode(terms) AS (a, x)"
    )
    pairs = pairs.selectExpr("weight", "a", "x", "explode(terms) AS (b, y)")
    return {
        (a, b): total
        for a, b, total in pairs.groupBy("a", "b")
        .agg(expr("sum(weight * x * y)"))
        .collect()
    }


def _solve_weights(
    history: DataFrame, stores: DataFrame, penalty: float
) -> dict[str, float]:
    """Solve for the non-store feature weights. Indicators stay binary, with penalties scaled by their variance."""
    names = sorted(
        row[0]
        for row in stores.selectExpr("explode(map_keys(terms))")
        .distinct()
        .take(MAX_FEATURES + 1)
    )
    if len(names) > MAX_FEATURES:
        raise ValueError(
            f"Regions, sizes and channels have more than {MAX_FEATURES} values between them."
        )
    if not (names := [name for name in names if name != _TARGET]):
        return {}
    gram = _compute_gram_matrix(history, "1d")
    store_gram = _compute_gram_matrix(stores, "inverse")
    system = np.array(
        [
            [gram.get((a, b), 0) - store_gram.get((a, b), 0) for b in [*names, _TARGET]]
            for a in names
        ]
    )
    row_count = gram[_INTERCEPT, _INTERCEPT]
    sums_of_squares = [
        (
            row_count
            if name in _NUMERIC_FEATURES
            else gram[name, name] * (1 - gram[name, name] / row_count)
        )
        for name in names
    ]
    # An indicator that is always 1 is collinear with the intercept, so any positive penalty keeps its weight at zero.
    penalties = [
        0 if name == _INTERCEPT else penalty * (sum_sq or row_count)
        for name, sum_sq in zip(names, sums_of_squares)
    ]
    return dict(
        zip(
            names,
            np.linalg.solve(
                system[:, :-1] + np.diag(penalties), system[:, -1]
            ).tolist(),
        )
    )


def fit_predict_ridge(
    history: DataFrame, new_rows: DataFrame, penalty: float = PENALTY
) -> DataFrame:
    """Fit on the materialized `history` and predict `new_rows`, encoding unseen categories as all zeros.

    The fit minimises the mean squared error plus `penalty` times the squared weights of the standardised features.
    Returns no rows if `history` is empty.
    """
    z_scores = _z_score_columns(history)
    row_count = history.count()
    history = history.select("tienda_id", _term_map(z_scores).alias("terms"))
    sums = (
        history.selectExpr("tienda_id", "explode(terms)")
        .groupBy("tienda_id", "key")
        .agg(expr("sum(value) value"))
    )
    stores = sums.groupBy("tienda_id").agg(
        expr("map_from_entries(collect_list((key, value))) AS terms")
    )
    store_rows = col("terms")[_INTERCEPT]
    inverse = when(
        store_rows < row_count,
        1 / (store_rows + penalty * store_rows * (1 - store_rows / row_count)),
    ).otherwise(0.0)
    stores = materialize(stores.withColumn("inverse", inverse))

    weights = _solve_weights(history, stores, penalty)
    weight_map = map_from_arrays(
        lit([_TARGET, *weights]), lit([0.0, *weights.values()])
    )
    products = transform_values(
        "terms", lambda name, value: coalesce(value * weight_map[name], lit(0.0))
    )
    dot_product = aggregate(
        map_values(products), lit(0.0), lambda acc, product: acc + product
    )
    store_effects = stores.select(
        "tienda_id",
        ((col("terms")[_TARGET] - dot_product) * col("inverse")).alias("effect"),
    )
    scored = (
        new_rows.filter(lit(row_count > 0))
        .join(store_effects, "tienda_id", "left")
        .withColumn("terms", _term_map(z_scores))
    )
    return scored.select(
        "tienda_id",
        "fecha_dia",
        "tipo_compra_id",
        z_scores["precip_promedio"].alias("rain_z"),
        col(LABEL).alias("ventas_reales"),
        exp(dot_product + coalesce("effect", lit(0.0))).alias("ventas_predichas"),
    )
