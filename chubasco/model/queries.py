"""Model jobs exposed as queries over a source directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chubasco.analysis.intraday import build_reading_timeline
from chubasco.model import (
    anomalies,
    evaluation,
    forecast,
    forest,
    hourly,
    ridge,
    serving,
)
from chubasco.plans.views import Views
from chubasco.runtime import run_concurrently, materialize, new_scratch_path
from chubasco.sources.lake import GOLD, create_temp_lake


def model_training_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return sales per store, day and channel, with rainfall and calendar features."""
    return Views.of(spark, source_dir).training_table()


def labelled_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the feature vector and label for each row of the training table."""
    return model_training_table(spark, source_dir).select(
        forest.feature_array().alias("features"), forest.LABEL
    )


def split_training_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the training table with a deterministic 80/20 train/test `split` column."""
    return forest.with_train_test_split(model_training_table(spark, source_dir))


def model_holdout_split(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the key, feature vector, label and train/test assignment for each row of the training table."""
    return split_training_table(spark, source_dir).select(
        "tienda_id",
        "fecha_dia",
        "tipo_compra_id",
        forest.feature_array().alias("features"),
        forest.LABEL,
        "split",
    )


def forest_shapes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fit the forest and return the depth and node count of each tree."""
    model, _ = forest.fit_on_split(model_training_table(spark, source_dir))
    return model.shapes()


def scored_training_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the training table with each row's split and the forest's prediction."""
    _, scored = forest.fit_and_score(model_training_table(spark, source_dir))
    return scored


def model_holdout_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare the forest's holdout errors with a baseline that predicts the training mean."""
    return evaluation.holdout_metrics(scored_training_table(spark, source_dir))


def model_feature_importance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank the forest's features by importance to show how much rainfall contributes."""
    model, _ = forest.fit_on_split(model_training_table(spark, source_dir))
    return model.importance()


def held_out_feature_importance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the forest's ranked feature importances alongside permutation importance on the test set."""
    model, split_df = forest.fit_on_split(model_training_table(spark, source_dir))
    holdout_importance = evaluation.permutation_importance(
        model, split_df.filter("split = 'test'")
    )
    return model.importance().join(holdout_importance, "feature", "left")


def _store_mean_predictions(spark: SparkSession, source_dir: str) -> DataFrame:
    split_df = split_training_table(spark, source_dir)
    return evaluation.predict_store_mean(
        split_df.filter("split = 'train'"), split_df.filter("split = 'test'")
    )


def store_mean_errors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute MAE and R squared for the store-mean baseline on the forest's test set."""
    return _store_mean_predictions(spark, source_dir).agg(*evaluation.error_metrics())


def store_mean_errors_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the store-mean baseline's errors per region to show where it fits poorly."""
    return (
        _store_mean_predictions(spark, source_dir)
        .groupBy("region_id")
        .agg(*evaluation.error_metrics())
    )


def prediction_error_measures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return actual and predicted totals and their percentage error per store, per region and overall."""
    predictions = forest.to_predictions_table(scored_training_table(spark, source_dir))
    return serving.compare_totals(predictions, Views.of(spark, source_dir).dim_store())


def model_depth_search(spark: SparkSession, source_dir: str) -> DataFrame:
    """Choose the forest's tree depth by cross-validation."""
    return evaluation.cross_validate_depths(model_training_table(spark, source_dir))


def model_rain_scenarios(spark: SparkSession, source_dir: str) -> DataFrame:
    """Save and reload the forest, then predict each region's sales under different rainfall scenarios."""
    model, split_df = forest.fit_on_split(model_training_table(spark, source_dir))
    return serving.predict_rain_scenarios(
        serving.save_and_reload(model, new_scratch_path(spark, "forest")), split_df
    )


def baseline_backtest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Backtest each store's historical mean on the last two weeks, as a baseline for other models."""
    return evaluation.baseline_backtest(model_training_table(spark, source_dir))


def model_score_new_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train on historical data, save and reload the forest, and write its predictions for the last two weeks."""
    history, new_rows = evaluation.split_by_time(
        model_training_table(spark, source_dir)
    )
    model = serving.save_and_reload(
        forest.Forest.fit(history), new_scratch_path(spark, "forest")
    )
    return create_temp_lake(spark).build(
        GOLD, "predicciones_nuevas", lambda: serving.score_new_days(model, new_rows)
    )


def store_sales_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Forecast each store's last week from the preceding weeks."""
    return forecast.forecast_last_week(Views.of(spark, source_dir).open_days())


def model_hourly_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict each store's hourly sales for the last week, with observed rainfall and with no rain."""
    views = Views.of(spark, source_dir)
    inputs = run_concurrently(
        spark,
        [
            views.panel,
            views.hourly_line_counts,
            lambda: build_reading_timeline(views.readings()),
        ],
    )
    return hourly.predict_last_week(hourly.build_store_hours(*inputs))


def model_standardized_ridge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict the last two weeks using ridge regression on encoded and standardised features."""
    return ridge.fit_predict_ridge(
        *evaluation.split_by_time(model_training_table(spark, source_dir))
    )


def store_sales_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Classify each store-day against the forest's predictions, and write outages, spikes and drops to Gold."""
    views = Views.of(spark, source_dir)
    jobs = [
        lambda: forest.fit_on_split(views.training_table()),
        lambda: materialize(views.panel()),
    ]
    (model, split_df), panel = run_concurrently(spark, jobs)
    classified = materialize(
        anomalies.detect_store_day_anomalies(
            model, split_df.drop("split"), panel, views["tipos_compra"]
        )
    )
    create_temp_lake(spark).build(
        GOLD,
        "anomalias",
        lambda: classified.filter(classified.verdict != anomalies.NORMAL),
    )
    return classified
