"""Detect store-days whose sales deviate strongly from the forest's predictions, such as POS outages and catering spikes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_set,
    explode,
    lit,
    stddev_samp,
    try_divide,
    when,
)

from chubasco.functions.dates import calendar_parts
from chubasco.model.forest import LABEL, Forest

NORMAL = "normal"
Z_SCORE_THRESHOLD = 3


def _zero_sales_days(training: DataFrame, panel: DataFrame) -> DataFrame:
    """Return the modelled stores' zero-sales days that have rainfall data, with all features except the channel."""
    stores = training.select("tienda_id", "region_id", "tamano_id").distinct()
    zero_sales = panel.filter("sales = 0 AND precip_promedio IS NOT NULL").join(
        stores, "tienda_id"
    )
    return zero_sales.withColumns(calendar_parts("fecha_dia")).withColumnRenamed(
        "sales", LABEL
    )


def detect_store_day_anomalies(
    model: Forest, training: DataFrame, panel: DataFrame, channels: DataFrame
) -> DataFrame:
    """Return `actual` and `predicted` sales, the residual z-score (`score`) and a `verdict` per modelled store and day.

    The training table omits zero-sales days, so these are taken from `panel` and scored for every channel.
    """
    zero_sales = _zero_sales_days(training, panel)
    channel_ids = channels.agg(collect_set("id")).scalar()
    per_channel = zero_sales.withColumn("channels", channel_ids).withColumn(
        "tipo_compra_id", explode("channels")
    )
    columns = "tienda_id", "fecha_dia", LABEL
    scored = model.score(
        training.unionByName(per_channel.select(training.columns))
    ).select(*columns, "prediction")
    # Add zero-valued rows to retain zero-sales days even when `channels` is empty.
    daily = scored.union(zero_sales.select(*columns, lit(0.0))).groupBy(
        "tienda_id", "fecha_dia"
    )
    daily = daily.agg(
        F.sum(LABEL).alias("actual"), F.sum("prediction").alias("predicted")
    )

    residual = col("actual") - col("predicted")
    store_window = Window.partitionBy("tienda_id")
    z_score = try_divide(
        residual - avg(residual).over(store_window),
        stddev_samp(residual).over(store_window),
    )
    has_variance = F.min(residual).over(store_window) < F.max(residual).over(
        store_window
    )
    verdict = (
        when(col("actual") == 0, "outage")
        .when(col("score") > Z_SCORE_THRESHOLD, "spike")
        .when(col("score") < -Z_SCORE_THRESHOLD, "drop")
        .otherwise(NORMAL)
    )
    return daily.withColumn("score", when(has_variance, z_score)).withColumn(
        "verdict", verdict
    )
