"""Retrain the model on an existing lake with a different tree depth, and promote it only if it performs better."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from chubasco.layers import gold
from chubasco.model import evaluation, forest
from chubasco.runtime import materialize
from chubasco.sources.catalog import publish
from chubasco.sources.lake import GOLD, Lake

log = logging.getLogger(__name__)

COMPARISON = "depth_comparison"


def retrain(lake: Lake, depth: int, database: str | None = None) -> DataFrame:
    """Fit a random forest of the given `depth` on the stored fact table, and promote it if its holdout MAE is lower.

    The same fit also produces a baseline at the current model depth. This reproduces the published model, or gives a
    fair comparison if more days have been loaded since. Metrics for both models are written to
    `model/depth_comparison`. Returns every row of the training table with `current_prediction`,
    `retrained_prediction`, and the selected model's `published_depth` and `prediction`.
    """
    df = forest.with_train_test_split(gold.stored_training_table(lake))
    depths = {
        "current_prediction": gold.model_depth(lake),
        "retrained_prediction": depth,
    }
    models = forest.Forest.fit_depths(
        df.filter("split = 'train'"), list(depths.values())
    )
    for column, model_depth in depths.items():
        df = materialize(
            models[model_depth].score(df).withColumnRenamed("prediction", column)
        )

    scored_dfs = {column: df.withColumn("prediction", col(column)) for column in depths}
    metric_dfs = [
        evaluation.holdout_metrics(scored_dfs[column]).withColumn(
            "max_depth", lit(depths[column])
        )
        for column in depths
    ]
    comparison_table = lake.table(gold.MODEL_REPORTS, COMPARISON)
    comparison_table.overwrite(DataFrame.union(*metric_dfs), replace_schema=True)
    metrics_by_depth = {row.max_depth: row for row in comparison_table.read().collect()}
    log.info("Held-out errors by depth: %s", metrics_by_depth)

    current, retrained = (
        metrics_by_depth[model_depth] for model_depth in depths.values()
    )
    best_col = (
        "retrained_prediction"
        if retrained.test_rows and retrained.mae < current.mae
        else "current_prediction"
    )
    if best_col == "retrained_prediction":
        lake.table(GOLD, gold.PREDICTIONS).overwrite(
            forest.to_predictions_table(scored_dfs[best_col]), replace_schema=True
        )
        publish(lake, GOLD, [gold.PREDICTIONS], database)
        gold.write_model_report(lake, models[depth], scored_dfs[best_col], depth)
    return scored_dfs[best_col].withColumn("published_depth", lit(depths[best_col]))
