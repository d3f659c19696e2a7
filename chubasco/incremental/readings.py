"""Incrementally maintained tables derived from readings: latest versions, daily rainfall and rain episodes.

Batches of readings with lineage may arrive in any order. There is no watermark, so late data is never dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, expr, floor, lit, row_number

from chubasco.functions.dates import HOUR_SECONDS, epoch_seconds, seconds, week_start
from chubasco.incremental.merge import DELETED_COLUMN, MergeTable, id_range_partition
from chubasco.plans.readings import combine_totals, totals_by_lateness
from chubasco.runtime import materialize
from chubasco.sources.lake import SILVER, Lake

# Maximum gap between consecutive rainy readings in the same episode.
EPISODE_GAP_SECONDS = 6 * HOUR_SECONDS


def current_readings_table(lake: Lake) -> MergeTable:
    """Return the table with one row per reading id, holding its latest version and lineage."""
    schema = "id bigint, sensor_id bigint, valor double, fecha timestamp_ntz, doc_id string, position int"
    return MergeTable(
        lake.table(SILVER, "lecturas_vigentes"), schema, id_range_partition("id")
    )


def merge_versions(table: MergeTable, batch: str, readings: DataFrame) -> None:
    """Merge readings, keeping the latest version per id: highest document id, then last field in that document."""

    def deduplicate(existing: DataFrame, changes: DataFrame) -> DataFrame:
        # Spark keeps only each partition's top row per id before the shuffle, so heavily duplicated ids cause no skew.
        latest_first = Window.partitionBy("id").orderBy(
            desc("doc_id"), desc("position")
        )
        return (
            existing.unionByName(changes)
            .withColumn("age", row_number().over(latest_first))
            .filter("age = 1")
        )

    table.merge(batch, readings, deduplicate)


def daily_rainfall_table(lake: Lake) -> MergeTable:
    """Return the table of rainfall per sensor and day, with running counts and sums for incremental aggregation."""
    schema = (
        "sensor_id bigint, fecha_dia date, readings bigint, late_readings bigint, precip_promedio double,"
        " precip_max double, precip_min double, millionths double, remainder double"
    )
    return MergeTable(
        lake.table(SILVER, "lluvia_diaria"), schema, week_start("fecha_dia")
    )


def merge_daily_totals(table: MergeTable, batch: str, totals: DataFrame) -> None:
    """Add `totals_by_lateness` output to the existing daily aggregates."""
    table.merge(
        batch,
        totals,
        lambda existing, changes: combine_totals(existing.unionByName(changes)),
    )


def merge_daily_rainfall(table: MergeTable, batch: str, readings: DataFrame) -> None:
    """Aggregate readings by event date and merge them into the daily totals."""
    merge_daily_totals(table, batch, totals_by_lateness(readings))


def episodes_table(lake: Lake) -> MergeTable:
    """Return the table with one row per sensor and rain episode, including ongoing episodes."""
    schema = "sensor_id bigint, started timestamp_ntz, ended timestamp_ntz, readings bigint, peak double"
    return MergeTable(
        lake.table(SILVER, "episodios_lluvia"), schema, week_start("ended")
    )


def _merge_episode_fragments(fragments: DataFrame, group_column: str) -> DataFrame:
    agg_exprs = (
        "min(started) AS started",
        "max(ended) AS ended",
        "sum(readings) AS readings",
        "max(peak) AS peak",
    )
    return (
        fragments.groupBy("sensor_id", group_column)
        .agg(*map(expr, agg_exprs))
        .drop(group_column)
    )


def merge_episodes(
    table: MergeTable, batch: str, readings: DataFrame, gap: int = EPISODE_GAP_SECONDS
) -> None:
    """Sessionize readings with positive rainfall, creating, extending and merging episodes.

    Readings in the same `gap`-second bucket always belong to one episode. They are pre-aggregated, so only a few
    rows per sensor and day are sorted, regardless of the sampling rate.
    """
    rainy_readings = readings.filter("valor > 0").selectExpr(
        "sensor_id",
        "fecha AS started",
        "fecha AS ended",
        "1L AS readings",
        "valor AS peak",
    )
    new_fragments = materialize(
        _merge_episode_fragments(
            rainy_readings.withColumn(
                "slot", floor(epoch_seconds(col("started")) / gap)
            ),
            "slot",
        )
    )

    earliest = F.min("started") - seconds(gap)
    latest = F.max("ended") + seconds(gap)
    first_week = new_fragments.agg(week_start(earliest).cast("string")).first()[0]
    time_bounds = new_fragments.groupBy("sensor_id").agg(
        earliest.alias("earliest"), latest.alias("latest")
    )
    existing = table.read(
        lambda week: first_week is not None and week >= first_week
    ).join(time_bounds, "sensor_id")
    existing = existing.filter("ended >= earliest AND started <= latest").select(
        *new_fragments.columns
    )

    sensor_window = Window.partitionBy("sensor_id").orderBy("started", "is_new")
    max_previous_end = F.max("ended").over(
        sensor_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    fragments = (
        existing.withColumn("is_new", lit(False))
        .unionByName(new_fragments.withColumn("is_new", lit(True)))
        .withColumn("after_break", col("started") > max_previous_end + seconds(gap))
        .withColumn("episode", count_if("after_break").over(sensor_window))
        .withColumn(
            "changed", F.max("is_new").over(Window.partitionBy("sensor_id", "episode"))
        )
        .filter("changed")
    )
    tombstones = fragments.filter("NOT is_new").select(
        *new_fragments.columns, lit(True).alias(DELETED_COLUMN)
    )
    merged_episodes = _merge_episode_fragments(fragments, "episode").withColumn(
        DELETED_COLUMN, lit(False)
    )
    table.upsert(
        batch, merged_episodes.unionByName(tombstones), ["sensor_id", "started"]
    )
