"""Query wrappers for the incremental jobs. Each loads a source directory in stages and reports on the result."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    count,
    count_distinct,
    expr,
    lit,
    pmod,
    unix_date,
    xxhash64,
)

from chubasco.incremental import fact, readings, sensor_map
from chubasco.layers import gold
from chubasco.plans.readings import (
    to_daily_rainfall,
    totals_by_lateness,
    readings_with_lineage,
)
from chubasco.plans.views import Views
from chubasco.runtime import run_concurrently, materialize, materialize_observed
from chubasco.sources.lake import GOLD, create_temp_lake

# An incremental load covers LOAD_DAYS days. The last NEW_DAYS are new; the rest overlap existing data.
LOAD_DAYS = 7
NEW_DAYS = 3


def readings_upsert_latest(
    spark: SparkSession, source_dir: str, batches: int = 3
) -> DataFrame:
    """Upsert the documents in batches, keeping only the latest version of each reading."""
    table = readings.current_readings_table(create_temp_lake(spark))
    documents = Views.of(spark, source_dir)["sensor_eventos"]
    for batch in range(batches):
        batch_documents = documents.filter(pmod(xxhash64("_id"), lit(batches)) == batch)
        readings.merge_versions(
            table, f"batch-{batch}", readings_with_lineage(batch_documents)
        )
    return table.read().drop("position")


def late_readings_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load daily rainfall from on-time readings, merge late-arriving ones, and report each row's merge action."""
    table = readings.daily_rainfall_table(create_temp_lake(spark))
    totals = materialize(totals_by_lateness(Views.of(spark, source_dir).readings()))
    readings.merge_daily_totals(table, "on-time", totals.filter("late_readings = 0"))
    readings.merge_daily_totals(table, "late", totals.filter("late_readings > 0"))
    action = "CASE late_readings WHEN 0 THEN 'untouched' WHEN readings THEN 'inserted' ELSE 'updated' END AS action"
    return table.read().selectExpr(
        "* EXCEPT (late_readings, millionths, remainder)", action
    )


def fact_rainfall_backfill(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the fact table from on-time readings, then backfill the rows affected by late-arriving ones."""
    views = Views.of(spark, source_dir)
    table = create_temp_lake(spark).table(GOLD, gold.FACT)
    totals = materialize(totals_by_lateness(views.readings()))
    fact.overwrite_day_partitions(
        table,
        views.fact_sales(lambda: to_daily_rainfall(totals.filter("late_readings = 0"))),
    )
    return fact.backfill_rainfall(table, fact.rainfall_corrections(totals))


def fact_incremental_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the fact table's history, incrementally load the latest week, and return a daily summary."""
    views = Views.of(spark, source_dir)
    table = create_temp_lake(spark).table(GOLD, gold.FACT)
    sales, metrics = materialize_observed(
        views.fact_sales(), latest=F.max(unix_date(fact.DAY_COLUMN))
    )
    age_days = lit(metrics["latest"]).cast("int") - unix_date(fact.DAY_COLUMN)
    for load_number, load_filter in enumerate(
        [age_days.isNull() | (age_days >= NEW_DAYS), age_days < LOAD_DAYS], start=1
    ):
        fact.overwrite_day_partitions(
            table, sales.filter(load_filter).withColumn("load_number", lit(load_number))
        )
    return (
        table.read()
        .groupBy(fact.DAY_COLUMN)
        .agg(
            F.max("load_number").alias("load_number"),
            count("*").alias("sales"),
            count_distinct("tienda_id").alias("stores"),
            avg("precip_promedio").alias("mean_rainfall"),
        )
    )


def sensor_reassignment_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Map stores to their nearest sensor, reassign those on inactive sensors, and return the old and new mappings."""
    views = Views.of(spark, source_dir)
    table = sensor_map.sensor_map_table(create_temp_lake(spark))
    stores, sensors = views.stores(), views.sensors()

    def build_initial_mapping() -> DataFrame:
        sensor_map.assign_nearest(table, "nearest", stores, sensors)
        return materialize(table.read().toDF("tienda_id", "old_sensor_id", "old_km"))

    old_mapping, active_sensor_ids = run_concurrently(
        spark,
        [build_initial_mapping, partial(sensor_map.active_sensors, views.readings())],
    )
    sensor_map.reassign_inactive(table, "active", stores, sensors, active_sensor_ids)
    action = "CASE old_sensor_id = new_sensor_id WHEN true THEN 'kept' WHEN false THEN 'moved' ELSE 'removed' END"
    new_mapping = table.read().toDF("tienda_id", "new_sensor_id", "new_km")
    return old_mapping.join(new_mapping, "tienda_id", "left").withColumn(
        "action", expr(action)
    )
