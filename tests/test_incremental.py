"""Tests for merges and daily partition loads: idempotency, crash recovery and partition isolation."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from chubasco.files import HadoopDirectory
from chubasco.incremental import fact, readings, sensor_map
from chubasco.incremental.merge import MergeTable, id_range_partition
from chubasco.runtime import create_small_dataframe
from chubasco.sources.lake import GOLD, SILVER
from tests.compare import assert_rows, data_files

COUNTS_SCHEMA = "key int, count bigint"
READINGS_WITH_LINEAGE_SCHEMA = "doc_id string, position int, id bigint, sensor_id bigint, valor double, fecha timestamp_ntz"
SUNDAY_NOON = datetime(2024, 1, 7, 12)


class SimulatedCrash(Exception):
    """Raised to simulate the job being killed."""


@pytest.fixture
def counts(lake) -> MergeTable:
    table = MergeTable(lake.table(SILVER, "counts"), COUNTS_SCHEMA, expr("key div 10"))
    _merge_counts(table, "first", [(1, 1), (11, 1), (21, 1)])
    return table


def _sum_counts(stored, changes):
    return stored.unionByName(changes).groupBy("key").agg(F.sum("count").alias("count"))


def _merge_counts(
    table: MergeTable, batch_id: str, rows: list[tuple], merge_fn=_sum_counts
) -> None:
    table.merge(
        batch_id,
        create_small_dataframe(table.table.spark, rows, COUNTS_SCHEMA),
        merge_fn,
    )


def test_merge_is_idempotent_and_preserves_unaffected_partitions(counts):
    unaffected_files = data_files(f"{counts.table.location()}/part=2")
    for batch_id in ("second", "first", "third", "second"):
        _merge_counts(counts, batch_id, [(1, 10), (31, 10)])
    _merge_counts(counts, "nothing", [])
    assert_rows(counts.read(), [(1, 21), (11, 1), (21, 1), (31, 20)])
    assert (
        unaffected_files
        and data_files(f"{counts.table.location()}/part=2") == unaffected_files
    )


def test_failed_merge_leaves_table_unchanged(spark, counts):
    def merge_with_error(stored, changes):
        return _sum_counts(stored, changes).withColumn(
            "count", expr("if(key = 11, raise_error('disk full'), count)")
        )

    with pytest.raises(Exception, match="disk full"):
        _merge_counts(counts, "second", [(1, 10), (11, 10)], merge_with_error)
    assert_rows(counts.read(), [(1, 1), (11, 1), (21, 1)])
    _merge_counts(counts, "second", [(1, 10), (11, 10)])
    assert_rows(counts.read(), [(1, 11), (11, 11), (21, 1)])


def _crash_at_commit(patch: pytest.MonkeyPatch, moment: str) -> None:
    """Simulate a crash before, during or after the commit marker write, once all data files are in place."""
    write_marker = HadoopDirectory.write_marker

    def write_marker_and_crash(directory, name, content):
        if not content:
            return write_marker(directory, name, content)
        if moment != "before":
            write_marker(directory, name, content if moment == "after" else {})
        raise SimulatedCrash

    patch.setattr(HadoopDirectory, "write_marker", write_marker_and_crash)


@pytest.mark.parametrize("moment", ["before", "during", "after"])
def test_merge_is_atomic_on_commit_crash(counts, monkeypatch, moment):
    old_rows = [(1, 1), (11, 1), (21, 1)]
    new_rows = [(1, 11), (11, 11), (21, 1)]
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        _crash_at_commit(patch, moment)
        _merge_counts(counts, "second", [(1, 10), (11, 10)])
    assert_rows(counts.read(), new_rows if moment == "after" else old_rows)
    _merge_counts(counts, "second", [(1, 10), (11, 10)])
    assert_rows(counts.read(), new_rows)


def test_merge_does_not_read_or_rewrite_unaffected_id_ranges(spark, lake):
    table = readings.current_readings_table(lake)

    def merge(batch_id: str, ids: list[int]) -> None:
        rows = [(batch_id, 1, reading_id, 7, 0.0, SUNDAY_NOON) for reading_id in ids]
        readings.merge_versions(
            table,
            batch_id,
            create_small_dataframe(spark, rows, READINGS_WITH_LINEAGE_SCHEMA),
        )

    merge(
        "first", [5, *(n * 25_600_000 for n in range(1, 400, 20)), -(2**63), 2**63 - 1]
    )
    affected_path = f"{table.table.location()}/part=0"
    unaffected_files = data_files(table.table.path) - data_files(affected_path)
    for file in unaffected_files:
        file.write_text("damaged on purpose, so that reading it would fail")
    merge("second", [5, 6])
    assert (
        len(unaffected_files) == 22
        and data_files(table.table.path) - data_files(affected_path) == unaffected_files
    )
    assert_rows(
        table.read("0".__eq__).select("id", "doc_id"), [(5, "second"), (6, "second")]
    )


def test_range_partition_count_is_bounded_for_sparse_ids(spark):
    assert (
        spark.range(500_000)
        .selectExpr("xxhash64(id) AS id")
        .select(id_range_partition("id"))
        .distinct()
        .count()
        < 50_000
    )


def test_upsert_can_delete_all_rows_in_partition(spark, counts):
    changes = create_small_dataframe(
        spark,
        [(1, 5, False), (2, 6, False), (11, None, True)],
        f"{COUNTS_SCHEMA}, deleted boolean",
    )
    counts.upsert("second", changes, ["key"])
    assert_rows(counts.read(), [(1, 5), (2, 6), (21, 1)])


def test_older_version_never_overwrites_newer_version(spark, lake):
    table = readings.current_readings_table(lake)
    batches = [
        [("b", 1, 1, 1.0), ("b", 2, 1, 2.0), ("b", 3, 2, 1.0)],
        [("a", 9, 1, 3.0), ("c", 1, 2, 4.0)],
    ]
    for index, batch in enumerate(batches + batches[:1]):
        rows = [
            (doc_id, position, reading_id, 7, value, SUNDAY_NOON)
            for doc_id, position, reading_id, value in batch
        ]
        readings.merge_versions(
            table,
            f"batch-{index}",
            create_small_dataframe(spark, rows, READINGS_WITH_LINEAGE_SCHEMA),
        )
    assert_rows(
        table.read().select("id", "valor", "doc_id"), [(1, 2.0, "b"), (2, 4.0, "c")]
    )


def test_late_reading_merges_episodes_across_partitions(spark, lake):
    table = readings.episodes_table(lake)

    def merge(batch_id: str, values: dict[float, float]) -> None:
        rows = [
            ("doc", 1, 1, 7, value, SUNDAY_NOON + timedelta(hours=hours))
            for hours, value in values.items()
        ]
        readings.merge_episodes(
            table,
            batch_id,
            create_small_dataframe(spark, rows, READINGS_WITH_LINEAGE_SCHEMA),
        )

    def make_episode(
        start_hour: float, end_hour: float, count: int, peak: float
    ) -> tuple:
        return (
            7,
            SUNDAY_NOON + timedelta(hours=start_hour),
            SUNDAY_NOON + timedelta(hours=end_hour),
            count,
            peak,
        )

    merge("first", {0: 1.0, 3: 2.0, 6: 0.0, 15: 3.0, 21.01: 1.0})
    assert_rows(
        table.read(),
        [
            make_episode(0, 3, 2, 2.0),
            make_episode(15, 15, 1, 3.0),
            make_episode(21.01, 21.01, 1, 1.0),
        ],
    )
    for _ in range(2):
        merge("late", {9: 0.5, -6: 0.5, 1: 0.5})
        assert_rows(
            table.read(),
            [make_episode(-6, 15, 6, 3.0), make_episode(21.01, 21.01, 1, 1.0)],
        )


FACT_SCHEMA = "tienda_id int, sensor_id int, fecha_dia date, precip_promedio double, precip_max double, precip_min double"
FIRST, SECOND, THIRD = (date(2024, 1, day) for day in (1, 2, 3))


def test_load_overwrites_day_partitions_and_keeps_source_duplicates(spark, lake):
    table = lake.table(GOLD, "fact")

    def make_rows(store_id: int, days: list) -> list[tuple]:
        return [(store_id, 1, day, 0.0, 0.0, 0.0) for day in days]

    fact.overwrite_day_partitions(
        table,
        create_small_dataframe(spark, make_rows(1, [None, FIRST, SECOND]), FACT_SCHEMA),
    )
    unaffected_files = data_files(table.path) - data_files(
        f"{table.location()}/fecha_dia={SECOND}"
    )
    for _ in range(2):
        fact.overwrite_day_partitions(
            table,
            create_small_dataframe(
                spark, make_rows(2, [SECOND, THIRD, THIRD]), FACT_SCHEMA
            ),
        )
        assert_rows(
            table.read(),
            make_rows(1, [None, FIRST]) + make_rows(2, [SECOND, THIRD, THIRD]),
        )
    assert unaffected_files < data_files(table.path)


@pytest.mark.parametrize("moment", ["before", "during", "after"])
def test_partition_overwrite_is_atomic_on_commit_crash(
    spark, lake, monkeypatch, moment
):
    table = lake.table(GOLD, "fact")
    old_rows, new_rows = (
        [(store_id, 1, day, 0.0, 0.0, 0.0) for day in (FIRST, SECOND)]
        for store_id in (1, 2)
    )
    fact.overwrite_day_partitions(
        table, create_small_dataframe(spark, old_rows, FACT_SCHEMA)
    )
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        _crash_at_commit(patch, moment)
        fact.overwrite_day_partitions(
            table, create_small_dataframe(spark, new_rows, FACT_SCHEMA)
        )
    assert_rows(table.read(), new_rows if moment == "after" else old_rows)


def test_backfill_writes_one_file_per_small_partition_regardless_of_parallelism(
    spark, lake, large_cluster
):
    table = lake.table(GOLD, "fact")
    rows = [
        (n, n, day, 0.0, 0.0, 0.0) for n in range(100) for day in (FIRST, SECOND, THIRD)
    ]
    fact.overwrite_day_partitions(
        table, create_small_dataframe(spark, rows, FACT_SCHEMA)
    )
    fact.backfill_rainfall(
        table, create_small_dataframe(spark, rows, FACT_SCHEMA).drop("tienda_id")
    )
    assert len(table.read().inputFiles()) == 3


def test_backfill_updates_only_matching_sensor_days(spark, lake):
    table = lake.table(GOLD, "fact")
    unaffected_rows = [
        (1, 1, FIRST, 1.0, 1.0, 1.0),
        (2, 2, SECOND, 2.0, 2.0, 2.0),
        (3, None, SECOND, None, None, None),
    ]
    fact.overwrite_day_partitions(
        table,
        create_small_dataframe(
            spark, unaffected_rows + [(1, 1, SECOND, None, None, None)] * 2, FACT_SCHEMA
        ),
    )
    first_day_files = data_files(f"{table.location()}/fecha_dia={FIRST}")
    corrected_rows = [(0, 1, SECOND, 5.0, 6.0, 4.0), (0, 9, FIRST, 0.0, 0.0, 0.0)]
    corrections_df = create_small_dataframe(spark, corrected_rows, FACT_SCHEMA).drop(
        "tienda_id"
    )
    for old_rainfall in (None, 5.0):
        assert_rows(
            fact.backfill_rainfall(table, corrections_df),
            [(1, 1, SECOND, 2, old_rainfall, 5.0)],
        )
        assert_rows(table.read(), unaffected_rows + [(1, 1, SECOND, 5.0, 6.0, 4.0)] * 2)
    assert first_day_files < data_files(table.path)


def test_sensor_reassignment_is_idempotent_and_removes_stores_without_active_sensors(
    spark, lake
):
    table = sensor_map.sensor_map_table(lake)
    stores_df = create_small_dataframe(
        spark, [(1, 0.0, 0.0), (2, 0.0, 5.0)], "id bigint, lat double, lon double"
    )
    sensors_df = create_small_dataframe(
        spark,
        [(10, 0.0, 0.0), (20, 0.0, 5.0), (30, 0.0, -5.0)],
        "id bigint, lat double, lon double",
    )

    def reassign(batch_id: str, active_ids: list[int]) -> None:
        active_df = create_small_dataframe(
            spark, [(sensor_id,) for sensor_id in active_ids], "sensor_id bigint"
        )
        sensor_map.reassign_inactive(table, batch_id, stores_df, sensors_df, active_df)

    sensor_map.assign_nearest(table, "first", stores_df, sensors_df)
    reassign("second", [20, 30])
    assert_rows(table.read().drop("distancia_km"), [(1, 20), (2, 20)])
    files = data_files(table.table.path)
    reassign("third", [20, 30])
    assert data_files(table.table.path) == files
    reassign("fourth", [])
    assert_rows(table.read(), [])
