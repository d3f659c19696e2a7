"""Streaming jobs for sensor documents."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from chubasco.incremental.merge import MergeTable
from chubasco.incremental.readings import (
    current_readings_table,
    daily_rainfall_table,
    episodes_table,
    merge_daily_rainfall,
    merge_episodes,
    merge_versions,
)
from chubasco.plans import readings
from chubasco.runtime import run_concurrently
from chubasco.sources.lake import SILVER, Lake
from chubasco.streaming.batches import append_batch, for_each_batch


def clean_readings(documents: DataFrame, lake: Lake) -> DataStreamWriter:
    """Append valid readings to the clean table and rejected fields, with the reason, to the quarantine table."""
    sinks = [
        (lake.table(SILVER, readings.CLEAN_TABLE), readings.accepted_fields),
        (lake.table(SILVER, readings.QUARANTINE_TABLE), readings.rejected_fields),
    ]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        fields = readings.classify_fields(batch_df)
        append_tasks = (
            partial(append_batch, table, select_rows(fields), batch_id)
            for table, select_rows in sinks
        )
        run_concurrently(lake.spark, append_tasks)

    return for_each_batch(documents, lake, "clean_readings", process_batch)


def _build_merge_writer(
    documents: DataFrame,
    lake: Lake,
    job_name: str,
    table: MergeTable,
    merge: Callable[[MergeTable, str, DataFrame], None],
) -> DataStreamWriter:
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        merge(table, f"{job_name}-{batch_id}", readings.readings_with_lineage(batch_df))

    return for_each_batch(documents, lake, job_name, process_batch)


def daily_rainfall(documents: DataFrame, lake: Lake) -> DataStreamWriter:
    """Incrementally update daily rainfall. Readings are aggregated by event date, however late they arrive."""
    return _build_merge_writer(
        documents,
        lake,
        "daily_rainfall",
        daily_rainfall_table(lake),
        merge_daily_rainfall,
    )


def rain_episodes(documents: DataFrame, lake: Lake) -> DataStreamWriter:
    """Incrementally update rain episodes. A late reading can merge two episodes."""
    return _build_merge_writer(
        documents, lake, "rain_episodes", episodes_table(lake), merge_episodes
    )


def current_readings(documents: DataFrame, lake: Lake) -> DataStreamWriter:
    """Upsert the latest version of each reading as duplicates and corrections arrive."""
    return _build_merge_writer(
        documents,
        lake,
        "current_readings",
        current_readings_table(lake),
        merge_versions,
    )
