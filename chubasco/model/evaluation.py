"""Random forest evaluation: holdout metrics, cross-validation and baseline comparisons."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode,
    expr,
    first,
    lead,
    lit,
    pmod,
    struct,
    unix_date,
    xxhash64,
)

from chubasco.functions.statistics import mean_absolute_error, r_squared
from chubasco.model.forest import FEATURES, LABEL, SEED, Forest
from chubasco.plans.daily_sales import MODEL_KEY
from chubasco.runtime import (
    materialize,
    materialize_all,
    materialize_counted,
    materialize_observed,
    create_small_dataframe,
)

HOLDOUT_DAYS = 14
CANDIDATE_DEPTHS = (4, 7, 10)
NUM_FOLDS = 3
MIN_VALIDATION_ROWS = 100

_ROWS_PER_SHUFFLE = 10_000


def split_by_time(
    rows: DataFrame, holdout_days: int = HOLDOUT_DAYS
) -> tuple[DataFrame, DataFrame]:
    """Materialize `rows` and split them into history and the last `holdout_days`, ending on the latest `fecha_dia`."""
    materialized, metrics = materialize_observed(
        rows, latest=F.max(unix_date("fecha_dia"))
    )
    is_recent = (
        unix_date("fecha_dia") > lit(metrics["latest"]).cast("int") - holdout_days
    )
    return materialized.filter(~is_recent), materialized.filter(is_recent)


def error_metrics() -> tuple[Column, Column]:
    """Return the `mae` and `r2` aggregate expressions for scored rows."""
    actual = col(LABEL)
    predicted = col("prediction")
    return mean_absolute_error(actual, predicted).alias("mae"), r_squared(
        actual, predicted
    ).alias("r2")


def holdout_metrics(scored: DataFrame) -> DataFrame:
    """Return one row of test set metrics, including the `baseline_mae` of always predicting the training mean."""
    train_df = scored.filter("split = 'train'")
    test_df = scored.filter("split = 'test'").withColumn(
        "train_mean", train_df.agg(avg(LABEL)).scalar()
    )
    metrics = test_df.agg(
        count("*").alias("test_rows"),
        *error_metrics(),
        mean_absolute_error(col(LABEL), col("train_mean")).alias("baseline_mae"),
    )
    return metrics.withColumn(
        "train_rows", train_df.agg(count("*")).scalar()
    ).selectExpr("train_rows + test_rows AS total_rows", "train_rows", *metrics.columns)


def permutation_importance(model: Forest, rows: DataFrame) -> DataFrame:
    """Compute the `mae_increase` from permuting each feature across `rows`, which should be materialized.

    Unlike impurity-based importance, this does not favour high-cardinality features. Values are permuted within random
    groups of bounded size.
    """
    row_hash = xxhash64(lit(SEED), lit("shuffle"), *MODEL_KEY)
    window = Window.partitionBy(
        pmod(row_hash, lit(1 + rows.count() // _ROWS_PER_SHUFFLE))
    ).orderBy(row_hash)
    next_features = coalesce(
        lead(struct(*FEATURES)).over(window), first(struct(*FEATURES)).over(window)
    )
    trials = (
        model.score(rows)
        .withColumnRenamed("prediction", "intact")
        .withColumn("other", next_features)
    )
    trials = trials.withColumn("feature", explode(lit(list(FEATURES))))
    permuted = {
        name: expr(f"if(feature = '{name}', other.{name}, {name})") for name in FEATURES
    }
    mae_increase = expr(
        f"avg(abs({LABEL} - prediction) - abs({LABEL} - intact)) AS mae_increase"
    )
    return (
        model.score(materialize(trials.withColumns(permuted).drop("other")))
        .groupBy("feature")
        .agg(mae_increase)
    )


def predict_store_mean(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    """Add a `prediction` to `test_df`: the store's mean label in `train_df`, or the global mean for unseen stores."""
    store_means = train_df.groupBy("tienda_id").agg(avg(LABEL).alias("prediction"))
    global_mean = train_df.agg(avg(LABEL)).scalar()
    return test_df.join(store_means, "tienda_id", "left").withColumn(
        "prediction", coalesce("prediction", global_mean)
    )


def baseline_backtest(training: DataFrame) -> DataFrame:
    """Backtest each store's historical mean on the last two weeks and return error metrics per region."""
    scored = predict_store_mean(*split_by_time(training)).filter(
        "prediction IS NOT NULL"
    )
    return scored.groupBy("region_id").agg(
        count("*").alias("test_rows"),
        *error_metrics(),
        F.sum(LABEL).alias("actual_total"),
        F.sum("prediction").alias("predicted_total"),
    )


def _fold_errors(rows: DataFrame, depths: Sequence[int], fold: int) -> DataFrame:
    models = Forest.fit_depths(rows.filter(f"fold != {fold}"), depths)
    validation_df = rows.filter(f"fold = {fold}")

    def sum_errors(depth: int) -> DataFrame:
        scored = models[depth].score(validation_df)
        return scored.selectExpr(
            f"{depth} AS max_depth",
            "count(*) AS scored_rows",
            f"sum(abs({LABEL} - prediction)) AS absolute",
            f"sum(pow({LABEL} - prediction, 2)) AS squared",
        )

    return reduce(DataFrame.unionByName, map(sum_errors, depths))


def cross_validate_depths(
    training: DataFrame,
    depths: Sequence[int] = CANDIDATE_DEPTHS,
    folds: int = NUM_FOLDS,
) -> DataFrame:
    """Return cross-validation errors per tree depth, pooled across folds, with the best depth flagged by `is_best`.

    All depths use the same folds, and each fold is fitted once. MLlib's `CrossValidator` averages a single metric
    across folds, so it cannot produce pooled absolute and squared errors from the same fits.
    """
    spark = training.sparkSession
    fold = pmod(xxhash64(lit(SEED), lit("fold"), *MODEL_KEY), lit(folds))
    rows, row_count = materialize_counted(training.withColumn("fold", fold))
    if row_count < MIN_VALIDATION_ROWS:
        return create_small_dataframe(
            spark,
            [],
            "max_depth int, scored_rows bigint, mae double, rmse double, is_best boolean",
        )

    fold_jobs = (partial(_fold_errors, rows, depths, fold) for fold in range(folds))
    pooled = (
        reduce(DataFrame.unionByName, materialize_all(spark, *fold_jobs))
        .groupBy("max_depth")
        .agg(
            expr("sum(scored_rows) AS scored_rows"),
            expr("sum(absolute) / sum(scored_rows) AS mae"),
            expr("sqrt(sum(squared) / sum(scored_rows)) AS rmse"),
        )
    )
    best_depth = pooled.agg(expr("min_by(max_depth, (mae, max_depth))")).scalar()
    return pooled.withColumn("is_best", col("max_depth") == best_depth)
