"""End-to-end tests of the model queries on real data, checked against SQL and NumPy references."""

from __future__ import annotations

from datetime import timedelta

import numpy as np
import pandas as pd
import pytest

from chubasco.layers import gold
from chubasco.layers import queries as layers
from chubasco.layers.retrain import COMPARISON, retrain
from chubasco.model import evaluation, forest, queries, serving
from chubasco.model.sql import NEW_STORE_HOURS
from chubasco.plans.sql import STORE_DAY_PANEL, TRAINING_TABLE
from chubasco.runtime import run_concurrently, materialize
from chubasco.sources.catalog import publish
from chubasco.sources.lake import GOLD
from tests.compare import assert_matches_sql, assert_rows, data_files, run_sql

KEY = ["tienda_id", "fecha_dia", "tipo_compra_id"]


def _squared_error(actual: pd.Series, predicted: pd.Series | float) -> float:
    return ((actual - predicted) ** 2).sum()


def test_stored_predictions_cover_training_table_and_beat_mean_baseline(
    spark, medium_dir
):
    predictions_df = layers.gold_sales_predictions(spark, medium_dir)
    passthrough_columns = "tienda_id, fecha_dia, precip_promedio, precip_max, dia_semana, mes, num_ventas AS ventas_reales"
    assert_matches_sql(
        predictions_df.drop("ventas_predichas"),
        medium_dir,
        f"SELECT {passthrough_columns} FROM ({TRAINING_TABLE})",
    )
    assert predictions_df.dtypes[-1] == ("ventas_predichas", "double")
    pdf = predictions_df.toPandas()
    actual = pdf.ventas_reales
    predicted = pdf.ventas_predichas
    assert predicted.between(actual.min(), actual.max()).all()
    assert _squared_error(actual, predicted) < 0.5 * _squared_error(
        actual, actual.mean()
    )
    assert predicted.sum() == pytest.approx(actual.sum(), rel=0.05)


def test_forest_queries_return_consistent_results(spark, small_dir):
    jobs = (
        queries.scored_training_table,
        queries.forest_shapes,
        queries.model_holdout_metrics,
        queries.model_feature_importance,
        queries.held_out_feature_importance,
        queries.model_rain_scenarios,
    )
    results = run_concurrently(
        spark, (lambda job=job: job(spark, small_dir).toPandas() for job in jobs)
    )
    scored, shapes, metrics, importance, holdout_importance, scenarios = results
    assert (scored.groupby(list(forest.FEATURES)).prediction.nunique() == 1).all()
    assert len(shapes) == forest.NUM_TREES and shapes.depth.max() == forest.MAX_DEPTH

    test = scored[scored.split == "test"]
    assert (metrics.total_rows[0], metrics.test_rows[0]) == (len(scored), len(test))
    assert metrics.mae[0] == pytest.approx(
        (test.num_ventas - test.prediction).abs().mean()
    )

    assert (
        importance.importance.sum() == pytest.approx(1)
        and holdout_importance.mae_increase.max() > 0
    )
    assert len(importance.merge(holdout_importance)) == len(forest.FEATURES)
    totals = scenarios.groupby("rain_pct").predicted_total.sum()
    assert tuple(totals.index) == serving.RAIN_PERCENTAGES and totals.nunique() == len(
        totals
    )
    assert totals[100] == pytest.approx(scored.prediction.sum())


def test_feature_vector_follows_declared_order(spark, small_dir):
    expected_sql = f"SELECT [{', '.join(forest.FEATURES)}]::DOUBLE[] AS features, num_ventas FROM ({TRAINING_TABLE})"
    assert_matches_sql(
        queries.labelled_features(spark, small_dir), small_dir, expected_sql
    )


def test_depth_search_scores_all_rows_at_every_depth(spark, small_dir):
    results = (
        queries.model_depth_search(spark, small_dir)
        .toPandas()
        .sort_values(["mae", "max_depth"])
    )
    assert sorted(results.max_depth) == list(evaluation.CANDIDATE_DEPTHS)
    assert (results.scored_rows == run_sql(small_dir, TRAINING_TABLE).num_rows).all()
    assert list(results.is_best) == [True, False, False]


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
def test_ridge_regression_matches_dense_solution(spark, request, folder):
    source_dir = request.getfixturevalue(folder)
    pdf = run_sql(source_dir, TRAINING_TABLE).to_pandas()
    is_new = (pdf.fecha_dia > pdf.fecha_dia.max() - timedelta(days=14)).to_numpy()
    one_hot = pd.get_dummies(
        pdf[[name for name in forest.FEATURES if "precip" not in name]].astype(str)
    )
    features = pd.concat(
        [pdf[["precip_promedio", "precip_max"]], one_hot], axis=1
    ).to_numpy(float)
    features = features / np.abs(features).max(axis=0)
    std = features[~is_new].std(axis=0)
    scaled = (features - features[~is_new].mean(axis=0)) / np.where(
        std > 0, std, np.inf
    )

    x = scaled[~is_new]
    y = np.log(pdf.num_ventas[~is_new].to_numpy())
    weights = np.linalg.solve(
        x.T @ x / len(x) + 0.01 * np.eye(x.shape[1]), x.T @ (y - y.mean()) / len(x)
    )
    pdf = pdf.assign(
        rain_z=scaled[:, 0], predicted=np.exp(y.mean() + scaled @ weights)
    )[is_new]
    expected = pdf[[*KEY, "rain_z", "num_ventas", "predicted"]].itertuples(index=False)
    assert_rows(queries.model_standardized_ridge(spark, source_dir), expected)


def test_hourly_model_beats_store_mean_and_captures_rain_effect(spark, medium_dir):
    predictions_df = materialize(queries.model_hourly_sales(spark, medium_dir))
    assert_matches_sql(
        predictions_df.drop("predicted", "predicted_dry"), medium_dir, NEW_STORE_HOURS
    )
    pdf = predictions_df.toPandas()
    estimates = pdf[["predicted", "predicted_dry"]].to_numpy()
    rainy_hours = pdf[pdf.rain > 0]
    assert np.isfinite(estimates).all() and (estimates >= 0).all()
    assert _squared_error(pdf.sales, pdf.predicted) < _squared_error(
        pdf.sales, pdf.history_mean
    )
    assert rainy_hours.predicted.sum() > rainy_hours.predicted_dry.sum()


def test_anomaly_detection_flags_zero_sales_days_and_outlier_residuals(
    spark, medium_dir
):
    classified_df = queries.store_sales_anomalies(spark, medium_dir)
    expected_sql = f"""
        WITH sold AS (SELECT tienda_id, fecha_dia, sum(num_ventas)::BIGINT actual FROM ({TRAINING_TABLE}) GROUP BY ALL)
        FROM sold UNION ALL SELECT tienda_id, fecha_dia, 0 FROM ({STORE_DAY_PANEL})
        WHERE sales = 0 AND precip_promedio IS NOT NULL AND tienda_id IN (SELECT tienda_id FROM sold)"""
    assert_matches_sql(
        classified_df.select("tienda_id", "fecha_dia", "actual"),
        medium_dir,
        expected_sql,
    )
    pdf = classified_df.toPandas()
    residuals = (pdf.actual - pdf.predicted).groupby(pdf.tienda_id)
    z_scores = residuals.transform(lambda group: (group - group.mean()) / group.std())
    assert list(pdf.score) == pytest.approx(list(z_scores), nan_ok=True, abs=1e-9)
    verdicts = np.select(
        [pdf.actual == 0, z_scores > 3, z_scores < -3],
        ["outage", "spike", "drop"],
        "normal",
    )
    assert (
        (pdf.verdict == verdicts).all()
        and {"outage", "spike"} <= set(verdicts)
        and (pdf.predicted > 0).all()
    )
    assert _squared_error(pdf.actual, pdf.predicted) < _squared_error(
        pdf.actual, pdf.actual.mean()
    )


def test_published_predictions_use_best_depth(spark, small_dir):
    pdf = layers.model_retrain_promote(spark, small_dir).toPandas()
    train = pdf[pdf.split == "train"]
    test = pdf[pdf.split == "test"]
    column_by_depth = {7: "current_prediction", 10: "deeper_prediction"}
    best_depth = min(
        column_by_depth,
        key=lambda depth: (test.ventas_reales - test[column_by_depth[depth]])
        .abs()
        .mean(),
    )
    assert (pdf.published_depth == best_depth).all() and (
        pdf.ventas_predichas == pdf[column_by_depth[best_depth]]
    ).all()
    assert_rows(
        spark.table("gold_predicciones").select("ventas_predichas"),
        zip(pdf.ventas_predichas),
    )
    assert (
        min(
            column_by_depth,
            key=lambda depth: _squared_error(
                train.ventas_reales, train[column_by_depth[depth]]
            ),
        )
        == 10
    )


def test_retrain_promotes_only_better_model_and_leaves_fact_table_unchanged(
    spark, lake
):
    fact_df = spark.range(400).selectExpr(
        "id % 4 AS tienda_id",
        "date_add(DATE '2024-01-01', int(id div 4)) AS fecha_dia",
        *(f"1L AS {name}" for name in ("region_id", "tamano_id", "tipo_compra_id")),
        *(f"0d AS {name}" for name in ("precip_promedio", "precip_max")),
        "explode(sequence(0, 5 * (id % 4))) AS line",
    )
    lake.build(GOLD, gold.FACT, lambda: fact_df)
    gold.build_predictions(lake, depth=1)
    publish(lake, GOLD, [gold.PREDICTIONS])
    files_before = data_files(lake.table(GOLD, gold.FACT).path)
    for depth, expected_depth in [(0, 1), (2, 2), (3, 2)]:
        assert (
            retrain(lake, depth).first().published_depth
            == expected_depth
            == gold.model_depth(lake)
        )
        assert spark.table("gold_predicciones").where(
            "ventas_predichas != ventas_reales"
        ).isEmpty() == (expected_depth == 2)
    assert lake.read(gold.MODEL_REPORTS, COMPARISON).count() == 2
    assert data_files(lake.table(GOLD, gold.FACT).path) == files_before
