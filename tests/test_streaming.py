"""Test streaming jobs on out-of-order input, stopping the job and replaying its last micro-batch after each delivery."""

from __future__ import annotations

import random
from collections.abc import Callable
from datetime import datetime, timedelta
from pathlib import Path

import pytest

from chubasco.cli import main
from chubasco.incremental.readings import (
    current_readings_table,
    daily_rainfall_table,
    episodes_table,
)
from chubasco.incremental.sql import CURRENT_READINGS, RAIN_EPISODES
from chubasco.plans.readings import (
    CLEAN_TABLE,
    QUARANTINE_TABLE,
    RAINFALL_COLUMNS,
    SENSOR_DAY,
)
from chubasco.plans.sql import DAILY_TOTALS, READINGS_WITH_LINEAGE
from chubasco.plans.views import Views
from chubasco.quality.sql import QUARANTINED_FIELDS
from chubasco.runtime import materialize_all, create_small_dataframe
from chubasco.sources.lake import GOLD, SILVER, Lake, SchemaMismatch
from chubasco.streaming import alerts, readings, sales
from chubasco.streaming.batches import (
    BATCH,
    append_batch,
    read_appended_rows,
    run_available_now,
    compact,
    read_inbox,
)
from chubasco.streaming.sql import ENRICHED_LINES, STORE_HOURLY_SALES
from tests.compare import assert_matches_sql, assert_rows, data_files
from tests.sample_sources import build_edge_case_tables, reading_document, write_rows


class Inbox:
    def __init__(self, lake: Lake, folder: Path):
        self._lake = lake
        self._folder = folder
        self._deliveries = 0

    def stream(self, table_name: str):
        return read_inbox(self._lake.spark, str(self._folder), table_name)

    def deliver(self, build_job: Callable, **tables: list[tuple]) -> None:
        self._deliveries += 1
        for name, rows in tables.items():
            write_rows(self._folder / name / f"{self._deliveries}.parquet", name, rows)
        run_available_now(build_job())

    def redeliver(self, build_job: Callable) -> None:
        """Replay the last micro-batch, simulating a crash after its write but before the checkpoint commit."""
        commits = list(
            Path(self._lake.root).glob(
                f"checkpoints/*/commits/*{self._deliveries - 1}*"
            )
        )
        assert commits
        for commit in commits:
            commit.unlink()
        run_available_now(build_job())

    def play(self, build_job: Callable, *table_names: str) -> None:
        rng = random.Random(2)
        tables = build_edge_case_tables()
        shuffled = {
            name: rng.sample(tables[name], len(tables[name])) for name in table_names
        }
        for batch_index in range(2):
            self.deliver(
                build_job,
                **{name: rows[batch_index::2] for name, rows in shuffled.items()},
            )
            self.redeliver(build_job)


@pytest.fixture
def inbox(lake, tmp_path) -> Inbox:
    return Inbox(lake, tmp_path / "inbox")


def test_clean_and_quarantined_records_are_written_exactly_once(lake, inbox, odd_dir):
    inbox.play(
        lambda: readings.clean_readings(inbox.stream("sensor_eventos"), lake),
        "sensor_eventos",
    )
    assert_matches_sql(
        read_appended_rows(lake.table(SILVER, CLEAN_TABLE)),
        odd_dir,
        READINGS_WITH_LINEAGE,
    )
    assert_matches_sql(
        read_appended_rows(lake.table(SILVER, QUARANTINE_TABLE)),
        odd_dir,
        QUARANTINED_FIELDS,
    )


def test_daily_rainfall_matches_batch_result(lake, inbox, odd_dir):
    inbox.play(
        lambda: readings.daily_rainfall(inbox.stream("sensor_eventos"), lake),
        "sensor_eventos",
    )
    rainfall_df = (
        daily_rainfall_table(lake)
        .read()
        .select(*SENSOR_DAY, "readings", *RAINFALL_COLUMNS)
    )
    assert_matches_sql(rainfall_df, odd_dir, DAILY_TOTALS)


def test_current_readings_match_batch_result(lake, inbox, odd_dir):
    inbox.play(
        lambda: readings.current_readings(inbox.stream("sensor_eventos"), lake),
        "sensor_eventos",
    )
    assert_matches_sql(
        current_readings_table(lake).read().drop("position"), odd_dir, CURRENT_READINGS
    )


def test_rain_episodes_match_batch_result(lake, inbox, odd_dir):
    inbox.play(
        lambda: readings.rain_episodes(inbox.stream("sensor_eventos"), lake),
        "sensor_eventos",
    )
    assert_matches_sql(episodes_table(lake).read(), odd_dir, RAIN_EPISODES)


def test_enriched_lines_match_batch_result(spark, lake, inbox, odd_dir):
    views = Views.of(spark, odd_dir)
    lookups = materialize_all(spark, views.nearest_sensors, views.daily_rainfall)
    inbox.play(
        lambda: sales.enriched_sales(
            inbox.stream("ticket"), lake, views["ventas"], *lookups
        ),
        "ticket",
    )
    assert_matches_sql(
        read_appended_rows(lake.table(SILVER, sales.ENRICHED_TABLE)),
        odd_dir,
        ENRICHED_LINES,
    )


def test_hourly_sales_match_batch_result(lake, inbox, odd_dir):
    def build_job():
        return sales.store_hourly_sales(
            inbox.stream("ventas"), inbox.stream("ticket"), lake
        )

    inbox.play(build_job, "ventas", "ticket")
    assert_matches_sql(
        sales.hourly_sales_table(lake).read(), odd_dir, STORE_HOURLY_SALES
    )


def test_lines_join_late_arriving_sales_and_invoice_is_counted_once(lake, inbox):
    def build_job():
        return sales.store_hourly_sales(
            inbox.stream("ventas"), inbox.stream("ticket"), lake
        )

    noon = datetime(2024, 1, 1, 12)
    line_item = (5, noon + timedelta(minutes=59), 1, 1)
    inbox.deliver(build_job, ventas=[], ticket=[line_item, line_item])
    assert_rows(sales.hourly_sales_table(lake).read(), [])
    inbox.deliver(build_job, ventas=[(1, 7, 5)])
    assert_rows(sales.hourly_sales_table(lake).read(), [(7, noon, 2, 1)])
    inbox.deliver(build_job, ventas=[(2, 7, 5)], ticket=[line_item])
    assert_rows(sales.hourly_sales_table(lake).read(), [(7, noon, 6, 1)])


def test_micro_batch_shuffles_arrivals_table_once(lake, inbox, monkeypatch):
    def build_job():
        return sales.store_hourly_sales(
            inbox.stream("ventas"), inbox.stream("ticket"), lake
        )

    noon = datetime(2024, 1, 1, 12)
    inbox.deliver(build_job, ventas=[(1, 7, 5), (2, 8, 6)], ticket=[(6, noon, 1, 1)])
    dataframe_cls = type(lake.spark.range(0))
    shuffle_counts = []
    original_write = dataframe_cls.write.fget

    def spy_on_write(df):
        if any(sales.ARRIVALS_TABLE in file for file in df.inputFiles()):
            shuffle_counts.append(
                df._jdf.queryExecution().executedPlan().toString().count("Exchange")
            )
        return original_write(df)

    monkeypatch.setattr(dataframe_cls, "write", property(spy_on_write))
    inbox.deliver(build_job, ticket=[(5, noon, 1, 1)])
    assert shuffle_counts == [1]
    assert_rows(
        sales.hourly_sales_table(lake).read(), [(7, noon, 1, 1), (8, noon, 1, 1)]
    )


def test_alerts_are_raised_once_and_cleared_by_the_next_reading(spark, lake, inbox):
    store_sensor_pairs = [(10, 1), (20, 2), (21, 2), (30, 3), (40, None)]
    store_sensors_df = create_small_dataframe(
        spark, store_sensor_pairs, "tienda_id bigint, sensor_id bigint"
    )

    def build_job():
        return alerts.silence_alerts(
            inbox.stream("sensor_eventos"), lake, store_sensors_df
        )

    def at_hour(hours: int) -> datetime:
        return datetime(2024, 1, 1) + timedelta(hours=hours)

    def make_readings(sensor_id: int, *hours: int) -> list[tuple]:
        return [reading_document(1, sensor_id, 0.0, at_hour(hour)) for hour in hours]

    def read_alerts(batch_id: int):
        return (
            lake.read(GOLD, alerts.ALERTS_TABLE)
            .filter(f"batch = {batch_id}")
            .drop("batch")
        )

    future_dated_reading = reading_document(
        2, 1, 0.0, at_hour(9000), stored=at_hour(20)
    )
    inbox.deliver(
        build_job,
        sensor_eventos=[
            *make_readings(1, 0, 12, 24),
            *make_readings(2, 0, 2),
            future_dated_reading,
        ],
    )
    assert_rows(read_alerts(0), [])

    inbox.deliver(build_job, sensor_eventos=make_readings(1, 30) + make_readings(2, 1))
    inbox.redeliver(build_job)
    raised = [(store_id, 2, at_hour(2), "raised", at_hour(26)) for store_id in (20, 21)]
    assert_rows(read_alerts(1), [*raised, (30, 3, at_hour(0), "raised", at_hour(24))])

    inbox.deliver(
        build_job, sensor_eventos=make_readings(1, 54, 80) + make_readings(2, 70)
    )
    cleared = [
        (store_id, 2, at_hour(2), "cleared", at_hour(70)) for store_id in (20, 21)
    ]
    assert_rows(
        read_alerts(2),
        [
            *cleared,
            (10, 1, at_hour(54), "raised", at_hour(78)),
            (10, 1, at_hour(54), "cleared", at_hour(80)),
        ],
    )


def _timestamp_at_hour(hours: float) -> datetime:
    return datetime(2024, 1, 1) + timedelta(hours=hours)


@pytest.mark.parametrize("hours_per_batch", [24, 1000])
def test_outage_raises_one_alert_despite_late_data_and_invalid_timestamps(
    spark, lake, inbox, hours_per_batch
):
    store_sensors_df = create_small_dataframe(
        spark, [(10, 1), (20, 2)], "tienda_id bigint, sensor_id bigint"
    )
    arrivals = [
        (hour, reading_document(hour, 1, 0.0, _timestamp_at_hour(hour)))
        for hour in range(96)
    ]
    arrivals += [
        (hour, reading_document(hour, 2, 0.0, _timestamp_at_hour(hour)))
        for hour in (0, 80)
    ]
    arrivals.append(
        (
            50,
            reading_document(
                1, 2, 0.0, _timestamp_at_hour(1), stored=_timestamp_at_hour(50)
            ),
        )
    )
    # Synthetic malformed documents from an unmonitored sensor, with far-future timestamps.
    arrivals.append(
        (
            5,
            (
                "not hexadecimal",
                reading_document(1, 9, 0.0, _timestamp_at_hour(9000))[1],
            ),
        )
    )
    arrivals.append((5, reading_document(1, 9, 0.0, datetime(2105, 1, 1))))

    def build_job():
        return alerts.silence_alerts(
            inbox.stream("sensor_eventos"), lake, store_sensors_df
        )

    for start_hour in range(0, 96, hours_per_batch):
        batch = [
            document
            for hour, document in arrivals
            if start_hour <= hour < start_hour + hours_per_batch
        ]
        inbox.deliver(build_job, sensor_eventos=batch)
    expected_alerts = [
        (20, 2, _timestamp_at_hour(0), "raised", _timestamp_at_hour(24)),
        (20, 2, _timestamp_at_hour(0), "cleared", _timestamp_at_hour(80)),
    ]
    assert_rows(
        read_appended_rows(lake.table(GOLD, alerts.ALERTS_TABLE)), expected_alerts
    )


def test_sales_micro_batch_prunes_unaffected_invoice_partitions(lake, inbox):
    def build_job():
        return sales.store_hourly_sales(
            inbox.stream("ventas"), inbox.stream("ticket"), lake
        )

    invoices = [7, 1_000_000_000, 2_510_000_007]
    inbox.deliver(
        build_job, ventas=[(invoice, 1, invoice) for invoice in invoices], ticket=[]
    )
    arrival_files = data_files(sales.arrivals_table(lake).table.path)
    [unaffected_file] = (
        file
        for file in arrival_files
        if f"part={invoices[1] >> 20 << 20}" in file.parts
    )
    unaffected_file.write_text("damaged on purpose, so that reading it would fail")
    inbox.deliver(
        build_job,
        ticket=[(invoice, _timestamp_at_hour(0), 1, 1) for invoice in invoices[::2]],
    )
    assert_rows(
        sales.hourly_sales_table(lake).read(), [(1, _timestamp_at_hour(0), 2, 2)]
    )


def test_compaction_keeps_each_row_once_and_skips_compacted_ranges(spark, lake):
    table = lake.table(SILVER, "numbers")
    df = spark.range(7).selectExpr("id", f"id AS {BATCH}")
    table.replace_partitions(df.filter("id > 0"), BATCH)
    assert (
        main(["compact", SILVER, "numbers", "--lake", lake.root, "--batches", "4"]) == 0
    )
    assert sorted(table.partitions(BATCH)) == ["0", "4", "6"]
    compacted_files = table.read("0".__eq__).inputFiles()

    for batch_id in (6, 7):
        append_batch(table, spark.range(batch_id, batch_id + 1), batch_id)
    assert (compact(table, 4), compact(table, 4)) == (2, 0)
    assert sorted(table.partitions(BATCH)) == ["0", "4", "7"]
    assert (
        table.read("0".__eq__).inputFiles() == compacted_files
        and len(compacted_files) == 1
    )
    assert_rows(read_appended_rows(table), [(number,) for number in range(1, 8)])


def test_compaction_rejects_table_without_batch_partitions(spark, lake):
    table = lake.table(SILVER, "numbers")
    table.overwrite(spark.range(3))
    with pytest.raises(SchemaMismatch):
        compact(table)
