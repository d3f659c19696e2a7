"""Tests for the random forest and forecast: synthetic signal recovery, holdout accuracy and data leakage."""

from __future__ import annotations

import math
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit

from chubasco.dashboard import queries as dashboard
from chubasco.layers import gold
from chubasco.layers import queries as layers
from chubasco.layers.retrain import retrain
from chubasco.model import evaluation, forecast, forest, queries, serving
from chubasco.model.sql import FORECAST_HORIZON
from chubasco.plans.sql import TRAINING_TABLE
from chubasco.runtime import run_concurrently, materialize, create_small_dataframe
from tests.compare import assert_matches_sql, assert_rows, run_sql


@pytest.fixture(scope="module")
def planted(spark):
    """Synthetic data where sales jump once mean rainfall exceeds 5. Store size is constant; other features are noise."""
    return materialize(
        spark.range(900).selectExpr(
            "id % 9 AS tienda_id",
            "date_add(DATE '2024-01-01', int(id div 9)) AS fecha_dia",
            "id % 3 AS region_id",
            "1L AS tamano_id",
            "id % 2 AS tipo_compra_id",
            "if(region_id = 0, 0d, pmod(hash(id), 10)) AS precip_promedio",
            "if(region_id = 0, 0d, pmod(hash(-id), 4)) AS precip_max",
            "if(precip_promedio > 5, 50L, 10L) + pmod(hash(id, 1), 2) AS num_ventas",
            "dayofweek(fecha_dia) AS dia_semana",
            "month(fecha_dia) AS mes",
        )
    )


@pytest.fixture(scope="module")
def fitted(planted):
    model, scored_df = forest.fit_and_score(planted)
    return model, materialize(scored_df)


def test_forest_recovers_synthetic_signal(fitted):
    model, scored_df = fitted
    importance = model.importance().toPandas().set_index("feature")
    assert importance.position["precip_promedio"] == 1 and sorted(
        importance.position
    ) == list(range(1, 9))
    assert (
        importance.importance.sum() == pytest.approx(1)
        and importance.importance["tamano_id"] == 0
    )
    assert scored_df.where(
        "prediction IS NULL OR prediction NOT BETWEEN 10 AND 51"
    ).isEmpty()
    assert (
        model.shapes().where(f"depth BETWEEN 1 AND {forest.MAX_DEPTH}").count()
        == forest.NUM_TREES
    )


def test_holdout_metrics_match_definitions(fitted):
    pdf = fitted[1].toPandas()
    train = pdf[pdf.split == "train"]
    test = pdf[pdf.split == "test"]
    error = test.num_ventas - test.prediction
    r2 = 1 - (error**2).sum() / ((test.num_ventas - test.num_ventas.mean()) ** 2).sum()
    baseline_mae = (test.num_ventas - train.num_ventas.mean()).abs().mean()
    assert r2 > 0.95
    assert_rows(
        evaluation.holdout_metrics(fitted[1]),
        [(900, len(train), len(test), error.abs().mean(), r2, baseline_mae)],
    )


def test_fit_is_independent_of_test_labels_and_row_order(planted, fitted):
    corrupted_df = forest.with_train_test_split(planted).withColumn(
        forest.LABEL, expr("if(split = 'test', 9999, num_ventas)")
    )
    _, scored_df = forest.fit_and_score(corrupted_df.drop("split").repartition(5))
    columns = "tienda_id", "fecha_dia", "split", "prediction"
    assert_rows(scored_df.select(*columns), fitted[1].select(*columns).collect())


def test_fit_guarantees_one_training_row_and_excludes_test_rows(planted):
    test_only_df = (
        forest.with_train_test_split(planted.where("tienda_id = 1"))
        .where("split = 'test'")
        .drop("split")
    )
    pdf = forest.fit_and_score(test_only_df)[1].toPandas()
    [label] = pdf.num_ventas[pdf.split == "train"]
    assert pdf.num_ventas.nunique() > 1 and list(pdf.prediction) == pytest.approx(
        [label] * len(pdf)
    )


def test_forest_is_deterministic_across_core_counts(
    spark, planted, monkeypatch, configure
):
    df = materialize(
        planted.withColumn("tienda_id", expr("explode(sequence(tienda_id, 35, 9))"))
    )
    predictions = []
    for cores in (2, 5):
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", cores)
        configure("spark.sql.shuffle.partitions", cores)
        predictions.append(
            sorted(forest.fit_and_score(df.repartition(cores), depth=4)[1].collect())
        )
    assert (
        sum(row.split == "train" for row in predictions[0]) > 2000
        and predictions[0] == predictions[1]
    )


def test_large_input_lowers_memory_limit_without_changing_trees(planted, monkeypatch):
    """High-cardinality features make the split statistics of the deeper levels too large for one low-memory pass."""
    noisy_columns = ("tienda_id", "precip_promedio", "precip_max")
    noise = {
        name: expr(f"pmod(xxhash64(tienda_id, fecha_dia, '{name}'), 1000)")
        for name in noisy_columns
    }
    df = materialize(
        planted.withColumns(noise).withColumn(
            forest.LABEL, expr(" + ".join(noisy_columns))
        )
    )
    default_model = forest.Forest.fit(df)
    monkeypatch.setattr(forest, "_ROWS_FOR_SMALL_STATISTICS", df.count())
    low_memory_model = forest.Forest.fit(df)
    assert (
        low_memory_model.trees.getMaxMemoryInMB()
        < default_model.trees.getMaxMemoryInMB()
    )
    assert low_memory_model.shapes().collect() == default_model.shapes().collect()
    assert sorted(low_memory_model.score(df).collect()) == sorted(
        default_model.score(df).collect()
    )


def test_permutation_importance_isolates_signal_feature(fitted):
    model, scored_df = fitted
    test_df = scored_df.where("split = 'test'").drop("prediction")
    increases = dict(evaluation.permutation_importance(model, test_df).collect())
    assert (
        increases.pop("precip_promedio") > 10
        and len(increases) == 7
        and max(map(abs, increases.values())) < 0.1
    )


def test_reloaded_forest_matches_original_at_baseline_rainfall(
    planted, fitted, tmp_path
):
    model, scored_df = fitted
    scenarios_df = materialize(
        serving.predict_rain_scenarios(
            serving.save_and_reload(model, str(tmp_path / "forest")), planted
        )
    )
    expected_df = scored_df.groupBy("region_id", "tipo_compra_id").agg(
        count("*"), F.sum(forest.LABEL), F.sum("prediction")
    )
    assert_rows(
        scenarios_df.where("rain_pct = 100").drop("rain_pct"), expected_df.collect()
    )
    totals = scenarios_df.toPandas().pivot_table(
        "predicted_total", "region_id", "rain_pct", "sum"
    )
    assert np.ptp(totals.loc[0].to_numpy()) < 1e-6
    assert totals.loc[1, 0] < totals.loc[1, 100] < totals.loc[1, 200]


def test_rain_scenarios_deduplicate_features_before_scoring(
    planted, fitted, monkeypatch
):
    model, _ = fitted
    dry_df = model.score(
        planted.withColumns({"precip_promedio": lit(0.0), "precip_max": lit(0.0)})
    )
    expected_df = dry_df.groupBy("region_id", "tipo_compra_id").agg(
        count("*"), F.sum(forest.LABEL), F.sum("prediction")
    )
    score_inputs = []
    original_score = forest.Forest.score
    monkeypatch.setattr(
        forest.Forest,
        "score",
        lambda self, df: score_inputs.append(df) or original_score(self, df),
    )
    assert_rows(
        serving.predict_rain_scenarios(model, planted)
        .where("rain_pct = 0")
        .drop("rain_pct"),
        expected_df.collect(),
    )
    [features] = (df.select(*forest.FEATURES).collect() for df in score_inputs)
    assert len(features) == len(set(features))


def test_totals_roll_up_by_store_region_and_overall(spark):
    predictions_df = create_small_dataframe(
        spark,
        [(1, 10, 20.0), (1, 20, 10.0), (2, 10, 5.0), (3, 10, 20.0)],
        "tienda_id int, ventas_reales bigint, ventas_predichas double",
    )
    stores_df = create_small_dataframe(
        spark, [(1, 7), (2, 7), (3, 8), (4, 9)], "tienda_id int, region_id int"
    )
    expected = [
        ("store", 7, 1, 30, 30.0, 0.0),
        ("store", 7, 2, 10, 5.0, 50.0),
        ("store", 8, 3, 10, 20.0, 100.0),
        ("region", 7, None, 40, 35.0, 12.5),
        ("region", 8, None, 10, 20.0, 100.0),
        ("all", None, None, 50, 55.0, 10.0),
    ]
    assert_rows(serving.compare_totals(predictions_df, stores_df), expected)


def test_cross_validation_scores_every_row_once_and_selects_best_depth(planted):
    results = (
        evaluation.cross_validate_depths(planted, depths=(0, 2))
        .toPandas()
        .set_index("max_depth")
    )
    assert results.is_best.to_dict() == {0: False, 2: True}
    assert (results.scored_rows == 900).all() and (results.mae <= results.rmse).all()
    assert evaluation.cross_validate_depths(
        planted.where("fecha_dia < '2024-01-12'")
    ).isEmpty()


@pytest.fixture
def grown_depths(monkeypatch) -> list[int]:
    """Record the depth passed to each subsequent call to Forest.fit."""
    depths, original_fit = [], forest.Forest.fit

    def spy_fit(training, depth):
        depths.append(depth)
        return original_fit(training, depth)

    monkeypatch.setattr(forest.Forest, "fit", spy_fit)
    return depths


def test_cross_validation_fits_one_forest_per_fold(planted, grown_depths):
    assert (
        evaluation.cross_validate_depths(planted, depths=(2, 1), folds=2).count() == 2
    )
    assert grown_depths == [2, 2]


def test_retrain_fits_one_forest_for_both_depths(
    planted, lake, grown_depths, monkeypatch
):
    monkeypatch.setattr(gold, "stored_training_table", lambda _: planted)
    monkeypatch.setattr(gold, "model_depth", lambda _: 2)
    pdf = retrain(lake, 0).toPandas()
    assert grown_depths == [2] and set(pdf.published_depth) == {2}
    assert pdf.retrained_prediction.nunique() == 1 < pdf.current_prediction.nunique()


def test_truncated_deep_forest_matches_shallow_forest(planted):
    truncated = forest.Forest.fit_depths(planted, [3, 5])[3]
    shallow = forest.Forest.fit(planted, 3)
    assert sorted(truncated.score(planted).collect()) == sorted(
        shallow.score(planted).collect()
    )
    assert_rows(truncated.importance(), shallow.importance().collect())


def test_cross_validation_does_not_leak_validation_folds(planted):
    """Random labels can only be predicted by memorization, so with deep trees a low error would indicate leakage."""
    noise_df = planted.withColumn(
        forest.LABEL, expr("100 * pmod(xxhash64(tienda_id, fecha_dia, 'noise'), 2)")
    )
    assert (
        evaluation.cross_validate_depths(noise_df, depths=[10], folds=2).first().mae
        > 45
    )


def test_holdout_is_about_20_percent_overall_per_store_and_per_day(spark, medium_dir):
    split_df = queries.model_holdout_split(spark, medium_dir)
    expected_sql = f"""
        SELECT tienda_id, fecha_dia, tipo_compra_id, num_ventas, [{", ".join(forest.FEATURES)}]::DOUBLE[] AS features
        FROM ({TRAINING_TABLE})"""
    features_df = split_df.select(
        "tienda_id", "fecha_dia", "tipo_compra_id", "num_ventas", "features"
    )
    assert_matches_sql(features_df, medium_dir, expected_sql)
    pdf = split_df.withColumn("everything", lit(0)).toPandas()
    for key in ("everything", "tienda_id", "fecha_dia"):
        for _, group in pdf.groupby(key):
            assert abs(
                (group.split == "test").sum() - len(group) / 5
            ) <= 2 + 2.5 * math.sqrt(len(group))


def test_stored_forest_beats_mean_baseline_on_sample_data(spark, lake, medium_dir):
    predictions = gold.train_and_predict(
        lake, queries.model_training_table(spark, medium_dir)
    ).toPandas()
    metrics = lake.read(gold.MODEL_REPORTS, "holdout_metrics").first()
    assert (
        metrics.total_rows
        == len(predictions)
        == run_sql(medium_dir, TRAINING_TABLE).num_rows
    )
    assert metrics.mae < 0.75 * metrics.baseline_mae
    assert predictions.ventas_predichas.sum() == pytest.approx(
        predictions.ventas_reales.sum(), rel=0.05
    )


def test_new_day_predictions_beat_historical_mean(spark, medium_dir):
    training = run_sql(medium_dir, TRAINING_TABLE).to_pandas()
    is_new = training.fecha_dia > training.fecha_dia.max() - timedelta(days=14)
    scored = queries.model_score_new_days(spark, medium_dir).toPandas()
    assert sorted(scored.ventas_reales) == sorted(training.num_ventas[is_new])
    baseline_mae = (
        (scored.ventas_reales - training.num_ventas[~is_new].mean()).abs().mean()
    )
    assert (scored.ventas_reales - scored.ventas_predichas).abs().mean() < baseline_mae


def test_store_mean_baseline_is_evaluated_on_test_rows_only(spark, odd_dir):
    pdf = queries.split_training_table(spark, odd_dir).toPandas()
    train = pdf[pdf.split == "train"]
    test = pdf[pdf.split == "test"]
    predicted = test.tienda_id.map(train.groupby("tienda_id").num_ventas.mean()).fillna(
        train.num_ventas.mean()
    )
    errors = (test.num_ventas - predicted).abs()
    assert queries.store_mean_errors(spark, odd_dir).first().mae == pytest.approx(
        errors.mean()
    )

    def compute_region_metrics(region: int, region_errors) -> tuple:
        variance = test.num_ventas[region_errors.index].var(ddof=0)
        return (
            region,
            region_errors.mean(),
            1 - (region_errors**2).mean() / variance if variance else None,
        )

    expected = [
        compute_region_metrics(*group) for group in errors.groupby(test.region_id)
    ]
    assert any(r2 is not None for *_, r2 in expected)
    assert_rows(queries.store_mean_errors_by_region(spark, odd_dir), expected)


def test_dashboard_matches_error_report(spark, odd_dir):
    jobs = (
        dashboard.model_measures_by_region,
        dashboard.predicted_sales_by_size,
        queries.prediction_error_measures,
    )
    by_region_df, by_size_df, report_df = run_concurrently(
        spark, (lambda job=job: materialize(job(spark, odd_dir)) for job in jobs)
    )
    assert_rows(
        by_region_df.drop("region_nombre"),
        report_df.where("scope = 'region'").drop("scope", "tienda_id").collect(),
    )
    overall_df = report_df.where("scope = 'all'").select("predicted_total")
    assert_rows(by_size_df.agg(F.sum("predicted_sales")), overall_df.collect())


def test_forecast_beats_mean_baseline_on_sample_data(spark, medium_dir):
    forecasts_df = materialize(queries.store_sales_forecast(spark, medium_dir))
    assert_matches_sql(forecasts_df.drop("forecast"), medium_dir, FORECAST_HORIZON)
    pdf = forecasts_df.toPandas()
    assert (pdf.actual - pdf.forecast).abs().sum() < 0.95 * (
        pdf.actual - pdf.history_mean
    ).abs().sum()


def test_forecast_ignores_horizon_actuals_and_handles_irregular_history(spark):
    days = [date(2024, 1, 1) + timedelta(days=day) for day in range(42)]
    full_history = [(1, day, 40 if day.weekday() == 5 else 10) for day in days]
    full_history += [(6, day, 1500 if day == days[33] else 5) for day in days]
    sparse_history = (
        [(2, day, 3) for day in days[34:]]
        + [(3, day, 0) for day in days]
        + [(4, day, 5) for day in days[36:]]
    )
    stale_history = [(5, date(1, 1, 1), 2), (5, days[-1], 1)]
    panel_df = create_small_dataframe(
        spark,
        full_history + sparse_history + stale_history,
        "tienda_id int, fecha_dia date, sales bigint",
    )
    corrupted_df = panel_df.withColumn(
        "sales", expr(f"if(fecha_dia >= '{days[35]}', 777, sales)")
    )
    forecast_df, corrupted_forecast_df = (
        forecast.forecast_last_week(df).select("tienda_id", "fecha_dia", "forecast")
        for df in (panel_df, corrupted_df)
    )
    rows = forecast_df.collect()
    assert_rows(corrupted_forecast_df, rows)
    assert {row.tienda_id for row in rows} == {1, 2, 3, 5, 6}
    assert all(0 <= row.forecast < 50 for row in rows)
    assert max(rows, key=lambda row: row.forecast)[:2] == (1, days[40])
    assert (
        not forecast.forecast_last_week(panel_df, spike_factor=None)
        .where("tienda_id = 6 AND forecast > 50")
        .isEmpty()
    )


EXPECTED_WITHOUT_SALES = {
    queries.labelled_features: [],
    queries.forest_shapes: [],
    queries.model_holdout_metrics: [(0, 0, 0, None, None, None)],
    queries.model_feature_importance: [
        (name, position, 0.0, position)
        for position, name in enumerate(forest.FEATURES, start=1)
    ],
    queries.prediction_error_measures: [("all", None, None, 0, 0.0, 0.0)],
    queries.model_depth_search: [],
    queries.model_rain_scenarios: [],
    queries.model_score_new_days: [],
    queries.store_sales_forecast: [],
    queries.model_hourly_sales: [],
    queries.model_standardized_ridge: [],
    queries.store_sales_anomalies: [],
    layers.model_retrain_promote: [],
}


@pytest.mark.parametrize(
    "query", EXPECTED_WITHOUT_SALES, ids=lambda query: query.__name__
)
def test_model_queries_handle_empty_sales(spark, empty_dir, query):
    assert_rows(query(spark, empty_dir), EXPECTED_WITHOUT_SALES[query])
