"""Incremental updates to a fact table partitioned by day.

Both jobs are idempotent and atomic: they update either all affected partitions or, on failure, none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count

from chubasco.plans.readings import (
    RAINFALL_COLUMNS,
    SENSOR_DAY,
    to_daily_rainfall,
    combine_totals,
)
from chubasco.plans.sales import days_of, day_filter
from chubasco.runtime import materialize_lookup, materialize
from chubasco.sources.lake import Table, repartition_for_write

DAY_COLUMN = "fecha_dia"


def overwrite_day_partitions(fact: Table, df: DataFrame) -> None:
    """Overwrite only the day partitions present in `df`, so overlapping or repeated loads create no duplicates."""
    fact.replace_partitions(repartition_for_write(df, DAY_COLUMN), DAY_COLUMN)


def rainfall_corrections(totals: DataFrame) -> DataFrame:
    """Recompute full-day rainfall from `totals_by_lateness` output for each sensor and day with late readings."""
    return to_daily_rainfall(combine_totals(totals).filter("late_readings > 0"))


def backfill_rainfall(fact: Table, corrections: DataFrame) -> DataFrame:
    """Backfill corrected daily rainfall into the fact table, rewriting only partitions with affected rows.

    Returns the affected row count (`fact_rows`) per store, sensor and day, with stored mean rainfall before and after.
    """
    corrections = materialize_lookup(
        corrections.withColumnsRenamed(
            {name: f"new_{name}" for name in RAINFALL_COLUMNS}
        )
    )
    corrected_days_filter = day_filter(days_of(corrections))

    def summarize_affected_rows(rainfall_alias: str) -> DataFrame:
        affected = (
            fact.read()
            .filter(corrected_days_filter)
            .join(corrections, list(SENSOR_DAY), "left_semi")
        )
        grouped = affected.groupBy("tienda_id", *SENSOR_DAY)
        return grouped.agg(
            count("*").alias("fact_rows"),
            F.max("precip_promedio").alias(rainfall_alias),
        )

    old_summary = materialize(summarize_affected_rows("old_rainfall"))
    existing = fact.read().filter(day_filter(days_of(old_summary)))
    corrected_columns = {
        name: coalesce(f"new_{name}", name) for name in RAINFALL_COLUMNS
    }
    updated = (
        existing.join(corrections, list(SENSOR_DAY), "left")
        .withColumns(corrected_columns)
        .select(*existing.columns)
    )
    overwrite_day_partitions(fact, updated)
    return old_summary.join(
        summarize_affected_rows("new_rainfall").drop("fact_rows"),
        ["tienda_id", *SENSOR_DAY],
    )
