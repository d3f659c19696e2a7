"""Validate iterative, randomized and approximate analyses against single-node reference implementations."""

from __future__ import annotations

import itertools
import random
from collections import Counter
from datetime import date, timedelta
from fractions import Fraction

import numpy as np
import pandas as pd
import pytest

from chubasco.analysis import (
    baskets,
    fixed_effects,
    poisson,
    queries,
    rain_response,
    segments,
)
from chubasco.analysis.sql import EXACT_DISTINCT_INVOICES, REGIONAL_UPLIFTS
from chubasco.plans.sql import (
    CLEAN_READINGS,
    SELLING_DAYS,
    STORE_DAY_PANEL,
    TRAINING_TABLE,
)
from chubasco.runtime import create_small_dataframe
from tests.compare import assert_rows, table_to_rows, run_sql

PANEL_SCHEMA = "tienda_id bigint, fecha_dia date, sales bigint, precip_max double"
TRAINING_SCHEMA = (
    "tipo_compra_id bigint, precip_promedio double, dia_semana int, num_ventas bigint"
)


@pytest.fixture(params=["odd_dir", "medium_dir"])
def source_dir(request) -> str:
    return request.getfixturevalue(request.param)


def _day(offset: int) -> date:
    return date(2024, 1, 1) + timedelta(days=offset)


def _least_squares(panel_pdf: pd.DataFrame) -> tuple:
    pdf = panel_pdf.dropna(subset="precip_max")
    dummies = np.column_stack(
        [pd.get_dummies(pdf.tienda_id), pd.get_dummies(pdf.fecha_dia)]
    ).astype(float)
    design = np.column_stack([pdf.precip_max > 0, dummies])
    y = np.log1p(pdf.sales.to_numpy())
    counts = len(pdf), pdf.tienda_id.nunique(), pdf.fecha_dia.nunique()
    if np.linalg.matrix_rank(design) == np.linalg.matrix_rank(dummies):
        return *counts, None, None
    coefficients = np.linalg.lstsq(design, y)[0]
    return *counts, coefficients[0], np.sqrt(np.mean((y - design @ coefficients) ** 2))


def test_adjusted_rain_effect_matches_least_squares(spark, source_dir):
    expected = _least_squares(run_sql(source_dir, STORE_DAY_PANEL).to_pandas())
    assert_rows(queries.rain_effect_adjusted(spark, source_dir), [expected])


@pytest.mark.parametrize(
    "days_of, is_wet",
    [
        pytest.param(
            lambda store: range(2 * store, 2 * store + 4),
            lambda store, day: (store + day) % 3,
            id="chain",
        ),
        pytest.param(
            lambda store: range(store % 2, 8, 2),
            lambda store, day: day * store % 3,
            id="apart",
        ),
        pytest.param(
            lambda store: range(store, 8), lambda store, day: day % 2, id="wet-by-day"
        ),
        pytest.param(
            lambda store: range(store, 8),
            lambda store, day: store % 2,
            id="wet-by-store",
        ),
        pytest.param(
            lambda store: [store], lambda store, day: store % 2, id="one-day-each"
        ),
    ],
)
def test_adjusted_rain_effect_handles_sparse_and_collinear_panels(
    spark, days_of, is_wet
):
    rng = random.Random(1)
    rows = [
        (store, _day(day), rng.randrange(40), float(is_wet(store, day)))
        for store in range(6)
        for day in days_of(store)
    ]
    panel_df = create_small_dataframe(spark, rows, PANEL_SCHEMA)
    assert_rows(
        fixed_effects.adjusted_rain_effect(panel_df),
        [_least_squares(panel_df.toPandas())],
    )


def _assert_poisson_optimum(training_pdf: pd.DataFrame, fits: list) -> None:
    assert sorted(fit.tipo_compra_id for fit in fits) == sorted(
        set(training_pdf.tipo_compra_id)
    )
    for channel, count, *factors in fits:
        pdf = training_pdf[training_pdf.tipo_compra_id == channel]
        log_rainfall = np.log1p(pdf.precip_promedio.clip(0))
        design = np.column_stack(
            [np.ones(len(pdf)), log_rainfall, pdf.dia_semana.isin([1, 7])]
        )
        assert count == len(pdf)
        if np.linalg.matrix_rank(design) < 3:
            assert factors == [None] * 3
        else:
            # The score equations hold at the optimum: fitted and observed sales have equal feature-weighted sums.
            assert design.T @ np.exp(design @ np.log(factors)) == pytest.approx(
                design.T @ pdf.num_ventas, rel=1e-7
            )


def test_poisson_regression_maximizes_likelihood(spark, source_dir):
    training_pdf = run_sql(source_dir, TRAINING_TABLE).to_pandas()
    _assert_poisson_optimum(
        training_pdf, queries.rain_count_regression(spark, source_dir).collect()
    )


def test_poisson_regression_handles_extreme_and_rank_deficient_inputs(spark):
    channel_rows = {
        1: [(0.0, 2, 1)] * 200 + [(40.0, 2, 10**6), (0.0, 7, 3)],
        2: [(0.0, 2, 10**5), (0.5, 2, 1), (1e200, 1, 1), (-3.0, 1, 7)],
        3: [(1.0, 2, 5), (2.0, 3, 6)],
        4: [(1.0, 2, 5), (1.0, 3, 9), (2.0, 7, 6)],
        5: [(-1.0, 2, 5), (0.0, 2, 6), (-2.0, 7, 6)],
    }
    training_df = create_small_dataframe(
        spark,
        [(channel, *row) for channel in channel_rows for row in channel_rows[channel]],
        TRAINING_SCHEMA,
    )
    _assert_poisson_optimum(
        training_df.toPandas(), poisson.fit_poisson_regression(training_df).collect()
    )


def test_bootstrap_intervals_approximate_reference_percentiles(spark, source_dir):
    expected_by_region = {
        region: stats
        for region, *stats in table_to_rows(run_sql(source_dir, REGIONAL_UPLIFTS))
    }
    intervals = queries.rain_uplift_bootstrap(spark, source_dir).collect()
    assert {row.region_id for row in intervals} == set(expected_by_region)
    for region, store_count, mean, low, high in intervals:
        expected_store_count, expected_mean, uplifts = expected_by_region[region]
        assert (store_count, mean) == (
            expected_store_count,
            pytest.approx(expected_mean, abs=1e-12),
        )
        means = (
            np.random.default_rng(0)
            .choice(uplifts, (100_000, store_count))
            .mean(axis=1)
        )
        bounds = np.percentile(means, [0.5, 6, 94, 99.5])
        assert (
            bounds[0] - 1e-9 <= low <= bounds[1] + 1e-9
            and bounds[2] - 1e-9 <= high <= bounds[3] + 1e-9
        )


def test_bootstrap_is_deterministic_and_single_store_interval_has_zero_width(spark):
    stats_df = spark.range(41).selectExpr(
        "id AS tienda_id", "sqrt(id + 2) AS wet_mean", "3d AS dry_mean"
    )
    stores_df = spark.range(41).selectExpr(
        "id AS tienda_id", "if(id = 0, NULL, 1) AS region_id"
    )
    first = set(rain_response.uplift_bootstrap(stats_df, stores_df).collect())
    second = set(
        rain_response.uplift_bootstrap(stats_df.repartition(3), stores_df).collect()
    )
    assert first == second
    [single_store_row] = (row for row in first if row.region_id is None)
    assert single_store_row.low == single_store_row.mean_uplift == single_store_row.high


def _assert_segments_converged(pdf: pd.DataFrame) -> None:
    profiles = np.stack(pdf.profile)
    num_clusters = min(4, len(np.unique(profiles, axis=0)))
    assert pdf.sort_values("tienda_id").segment.unique().tolist() == list(
        range(1, num_clusters + 1)
    )
    centroids = np.array(
        [
            profiles[pdf.segment == segment + 1].mean(axis=0)
            for segment in range(num_clusters)
        ]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert pdf.centre_distance.to_numpy() == pytest.approx(
        distances[pdf.index, pdf.segment - 1], abs=1e-12
    )
    assert (
        pdf.centre_distance
        <= distances.min(axis=1) + 2 * segments.CONVERGENCE_TOLERANCE
    ).all()
    assert (pdf.groupby(pdf.profile.map(tuple)).segment.nunique() == 1).all()


def test_segments_are_converged_clusters_of_weekday_shares(spark, source_dir):
    segments_pdf = queries.store_demand_segments(spark, source_dir).toPandas()
    daily_pdf = run_sql(
        source_dir, f"SELECT *, dayofweek(fecha_dia) AS weekday FROM ({SELLING_DAYS})"
    ).to_pandas()
    line_counts = daily_pdf.pivot_table(
        "lines", "tienda_id", "weekday", "sum", fill_value=0
    )
    shares = line_counts.div(line_counts.sum(axis=1), axis=0).to_numpy()
    assert np.stack(segments_pdf.sort_values("tienda_id").profile) == pytest.approx(
        shares
    )
    _assert_segments_converged(segments_pdf)


def _profiles(spark, num_distinct: int):
    shares = np.random.default_rng(2).dirichlet(np.ones(7), num_distinct).tolist()
    return create_small_dataframe(
        spark,
        enumerate([shares[0]] * 50 + shares),
        "tienda_id bigint, profile array<double>",
    )


@pytest.mark.parametrize("distinct", [1, 2, 4])
def test_segment_count_is_capped_by_distinct_profiles(spark, distinct):
    _assert_segments_converged(
        segments.cluster_demand_profiles(_profiles(spark, distinct)).toPandas()
    )


def test_clustering_recovers_from_empty_initial_clusters(spark, monkeypatch):
    monkeypatch.setattr(
        segments,
        "_starting_centres",
        lambda profiles_df, k: [[9.0] * 7, [0.1] * 7, [0.1] * 7],
    )
    _assert_segments_converged(
        segments.cluster_demand_profiles(_profiles(spark, 12)).toPandas()
    )


@pytest.mark.parametrize(
    "support, needed", [(Fraction(1, 1000), 10), (Fraction(7, 100), 21)]
)
def test_frequent_itemsets_match_brute_force(spark, support, needed):
    rng = random.Random(5)
    transactions = [
        rng.choices(range(-2, 8), range(10, 0, -1), k=rng.choice([1, 2, 4, 9, 40]))
        for _ in range(300)
    ]
    counts = Counter(
        itemset
        for basket in transactions
        for size in range(2, 11)
        for itemset in itertools.combinations(sorted(set(basket)), size)
    )
    lines = [
        (invoice, product)
        for invoice, basket in enumerate(transactions)
        for product in basket
    ]
    lines += [(None, 1), (999, None), *((0, 1000 + offset) for offset in range(500))]
    result_df = baskets.frequent_product_sets(
        create_small_dataframe(spark, lines, "factura_id bigint, product_id bigint"),
        support,
    )
    assert_rows(
        result_df,
        [
            (list(itemset), len(itemset), n, n / 300)
            for itemset, n in counts.items()
            if n >= needed
        ],
    )


def test_invoice_estimates_are_within_tolerance_and_line_counts_are_exact(
    spark, source_dir
):
    exact_counts = {
        row[:2]: row[2:]
        for row in table_to_rows(run_sql(source_dir, EXACT_DISTINCT_INVOICES))
    }
    estimates = queries.approx_distinct_invoices(spark, source_dir).collect()
    assert len(estimates) == len(exact_counts)
    for row in estimates:
        sales, invoices = exact_counts[row[:2]]
        assert (row.sales, row.invoices) == (
            sales,
            pytest.approx(invoices, rel=0.03, abs=2),
        )


def test_rainfall_quantiles_are_observed_values_within_rank_tolerance(
    spark, source_dir
):
    wet_pdf = run_sql(
        source_dir, f"SELECT * FROM ({CLEAN_READINGS}) WHERE valor > 0"
    ).to_pandas()
    estimates = queries.approx_rainfall_quantiles(spark, source_dir).collect()
    assert Counter(row.sensor_id for row in estimates) == Counter(
        {None, *wet_pdf.sensor_id}
    )
    for row in estimates:
        values = (
            wet_pdf.valor
            if row.sensor_id is None
            else wet_pdf.valor[wet_pdf.sensor_id == row.sensor_id]
        )
        assert (row.readings, row.max_value) == (len(values), values.max())
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert (values == estimate).any()
            assert (values <= estimate).mean() >= quantile - 0.002 and (
                values < estimate
            ).mean() <= quantile + 0.002


EXPECTED_WITHOUT_SALES = {
    queries.rain_effect_adjusted: [(0, 0, 0, None, None)],
    queries.rain_count_regression: [],
    queries.rain_uplift_bootstrap: [],
    queries.store_demand_segments: [],
    queries.frequent_product_sets: [],
    queries.approx_distinct_invoices: [(None, None, 0, 0)],
    queries.approx_rainfall_quantiles: [],
}


@pytest.mark.parametrize(
    "query", EXPECTED_WITHOUT_SALES, ids=lambda query: query.__name__
)
def test_analyses_handle_empty_input(spark, empty_dir, query):
    assert_rows(query(spark, empty_dir), EXPECTED_WITHOUT_SALES[query])


def test_frequent_pairs_match_sql_on_sample_invoices(spark, small_dir):
    pairs_sql = """
        WITH items AS (SELECT DISTINCT factura_id, product_id FROM ticket WHERE factura_id + product_id IS NOT NULL)
        SELECT [a.product_id, b.product_id] AS products, count(*) AS baskets
        FROM items a JOIN items b ON a.factura_id = b.factura_id AND a.product_id < b.product_id GROUP BY ALL
        HAVING baskets >= greatest(10, (SELECT count(DISTINCT factura_id) / 1000 FROM items))"""
    result_df = (
        queries.frequent_product_sets(spark, small_dir)
        .where("set_size = 2")
        .select("products", "baskets")
    )
    assert not result_df.isEmpty()
    assert_rows(result_df, table_to_rows(run_sql(small_dir, pairs_sql)))


def test_clustering_raises_on_non_convergence(spark):
    profiles_df = spark.range(9).selectExpr(
        "id AS tienda_id", "array_repeat(double(id), 7) AS profile"
    )
    with pytest.raises(ArithmeticError):
        segments.cluster_demand_profiles(profiles_df, most_steps=0)
