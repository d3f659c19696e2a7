"""Streaming alerts for stores whose sensor has stopped reporting.

All timing is based on document ingestion time. Each fresh reading is a heartbeat for its sensor, and the reference
time is the latest heartbeat from any sensor. An alert is `raised` once a monitored sensor is more than a day behind
the reference time, and `cleared` on its next heartbeat. A sensor that has never reported is treated as silent since
the first reading the job saw.

Late readings are ignored because they do not show that the sensor is currently alive, as are documents without a
plausible ingestion time. If documents arrive in ingestion order, batch boundaries do not affect the alerts.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, localtimestamp
from pyspark.sql.streaming import DataStreamWriter

from chubasco.functions.dates import DAY_SECONDS, HOUR_SECONDS, seconds
from chubasco.plans.readings import stored_at, readings_with_lineage
from chubasco.quality.sensors import find_reporting_gaps, reporting_days
from chubasco.runtime import run_concurrently, materialize, create_small_dataframe
from chubasco.sources.lake import GOLD, SILVER, Lake, Table
from chubasco.streaming.batches import append_batch, for_each_batch

ALERTS_TABLE = "alertas_silencio"

# A reading is fresh if it is ingested within this delay, which is the reporting interval of the slowest sensors.
FRESHNESS_THRESHOLD_SECONDS = 6 * HOUR_SECONDS

_SENSOR_STATE_SCHEMA = "sensor_id bigint, known timestamp_ntz, alerted boolean"


def _sensor_state_table(lake: Lake, batch_id: int) -> Table:
    # Alternate between two tables so that a replayed batch can still read its original input state.
    return lake.table(SILVER, f"sensores_vigilados_{batch_id % 2}")


def _extract_heartbeats(documents: DataFrame) -> DataFrame:
    """Return the `sensor_id` of each fresh reading, with its ingestion time as `fecha`."""
    ingested_at = col("stored")
    is_fresh = ingested_at - seconds(FRESHNESS_THRESHOLD_SECONDS) <= col("fecha")
    # Document timestamps have no time zone, so they may be up to a day ahead of the session's local time.
    is_plausible = ingested_at <= localtimestamp() + seconds(DAY_SECONDS)
    readings = readings_with_lineage(documents).withColumn("stored", stored_at())
    return readings.filter(is_fresh & is_plausible).select(
        "sensor_id", ingested_at.alias("fecha")
    )


def _classify_gaps(
    state: DataFrame, daily_activity: DataFrame, monitored_sensors: DataFrame
) -> DataFrame:
    """Return the gaps since each sensor's last known reading, flagged as `is_silence` and as already `alerted`."""

    def scalar_aggregate(df: DataFrame, agg_expr: str) -> Column:
        return df.selectExpr(agg_expr).scalar()

    new_sensors = monitored_sensors.join(state, "sensor_id", "left_anti").withColumn(
        "known", scalar_aggregate(daily_activity, "min(first)")
    )
    state = state.unionByName(
        new_sensors.filter("known IS NOT NULL"), allowMissingColumns=True
    )
    new_activity = (
        daily_activity.join(state, "sensor_id", "left")
        .filter("known IS NULL OR last > known")
        .selectExpr(
            "sensor_id",
            "if(first <= known, last, first) AS first",
            "last",
            "false AS alerted",
        )
    )
    last_seen = state.selectExpr(
        "sensor_id",
        "known AS first",
        "known AS last",
        "coalesce(alerted, false) AS alerted",
    )
    timeline = materialize(new_activity.unionByName(last_seen))
    gaps = find_reporting_gaps(timeline).withColumn(
        "overdue_at", col("silent_from") + seconds(DAY_SECONDS)
    )
    is_overdue = coalesce("heard_again", scalar_aggregate(timeline, "max(last)")) > col(
        "overdue_at"
    )
    return gaps.withColumn("is_silence", col("alerted") | is_overdue)


def _build_alert_events(gaps: DataFrame, store_sensors: DataFrame) -> DataFrame:
    events = gaps.filter("is_silence").selectExpr(
        "sensor_id",
        "silent_from",
        "stack(2, 'raised', if(alerted, NULL, overdue_at), 'cleared', heard_again) AS (event, event_time)",
    )
    return store_sensors.join(
        events.filter("event_time IS NOT NULL"), "sensor_id"
    ).select("tienda_id", *events.columns)


def silence_alerts(
    documents: DataFrame, lake: Lake, store_sensors: DataFrame
) -> DataStreamWriter:
    """Append `raised` and `cleared` events per store, sensor and outage. `store_sensors` should be materialized."""
    monitored_sensors = materialize(
        store_sensors.select("sensor_id").dropna().distinct()
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        daily_activity = materialize(reporting_days(_extract_heartbeats(batch_df)))
        state = (
            _sensor_state_table(lake, batch_id - 1).read()
            if batch_id
            else create_small_dataframe(lake.spark, [], _SENSOR_STATE_SCHEMA)
        )
        gaps = _classify_gaps(state, daily_activity, monitored_sensors)
        next_state = gaps.filter("heard_again IS NULL").selectExpr(
            "sensor_id", "silent_from AS known", "is_silence AS alerted"
        )
        run_concurrently(
            lake.spark,
            [
                partial(
                    append_batch,
                    lake.table(GOLD, ALERTS_TABLE),
                    _build_alert_events(gaps, store_sensors),
                    batch_id,
                ),
                partial(_sensor_state_table(lake, batch_id).overwrite, next_state),
            ],
        )

    return for_each_batch(documents, lake, "silence_alerts", process_batch)
