"""Streaming jobs for sales and their invoice lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, count, explode, expr, inline, struct
from pyspark.sql.streaming import DataStreamWriter

from chubasco.functions.dates import hour_start, week_start
from chubasco.incremental.merge import MergeTable, id_range_partition
from chubasco.operators.joins import key_range_filter
from chubasco.plans.sales import (
    days_of,
    day_filter,
    sale_lines,
    with_sale_day,
    with_weather,
)
from chubasco.runtime import materialize
from chubasco.sources.lake import GOLD, SILVER, Lake
from chubasco.streaming.batches import append_batch, for_each_batch

ENRICHED_TABLE = "ventas_sensores_continuo"
ARRIVALS_TABLE = "facturas_recibidas"

_ARRIVAL_KEY = ("factura_id", "tienda_id", "hour_start")


def enriched_sales(
    tickets: DataFrame,
    lake: Lake,
    sales: DataFrame,
    nearest_sensors: DataFrame,
    daily_rainfall: DataFrame,
) -> DataStreamWriter:
    """Append each incoming invoice line, enriched with its sale, its store's nearest sensors and their rainfall.

    Each batch reads sales by invoice ID range and rainfall by date, so both should be materialized tables.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        lines = sale_lines(
            sales.filter(key_range_filter(batch_df, "factura_id")), batch_df, "inner"
        )
        rainfall = daily_rainfall.filter(day_filter(days_of(with_sale_day(batch_df))))
        append_batch(
            lake.table(SILVER, ENRICHED_TABLE),
            with_weather(lines, nearest_sensors, rainfall),
            batch_id,
        )

    return for_each_batch(tickets, lake, "enriched_sales", process_batch)


def hourly_sales_table(lake: Lake) -> MergeTable:
    """Return the table of line counts and distinct invoice counts per store and clock hour."""
    schema = "tienda_id bigint, hour_start timestamp_ntz, sales bigint, invoices bigint"
    return MergeTable(
        lake.table(GOLD, "ventas_por_hora"), schema, week_start("hour_start")
    )


def _sum_by_store_hour(df: DataFrame) -> DataFrame:
    return df.groupBy("tienda_id", "hour_start").agg(
        *(F.sum(name).alias(name) for name in ("sales", "invoices"))
    )


def arrivals_table(lake: Lake) -> MergeTable:
    """Return the state table that counts, for each invoice, the sales received per store and the lines per hour."""
    schema = (
        "factura_id bigint, tienda_id bigint, hour_start timestamp_ntz, arrived bigint"
    )
    return MergeTable(
        lake.table(SILVER, ARRIVALS_TABLE), schema, id_range_partition("factura_id")
    )


def _group_arrivals_by_invoice(
    existing_counts: DataFrame, batch_counts: DataFrame
) -> DataFrame:
    """Return one row per invoice, where `counts` holds the arrivals `now` and `before` for each store and hour.

    Invoices are range-partitioned, so the same shuffle also clusters them for the arrivals table's partitions.
    """
    combined = existing_counts.selectExpr("*", "arrived AS earlier").unionByName(
        batch_counts.selectExpr("*", "0L AS earlier")
    )
    return (
        combined.repartitionByRange("factura_id")
        .groupBy(*_ARRIVAL_KEY)
        .agg(expr("sum(arrived) AS now"), expr("sum(earlier) AS before"))
        .groupBy("factura_id")
        .agg(
            collect_list(struct("tienda_id", "hour_start", "now", "before")).alias(
                "counts"
            )
        )
    )


def _explode_arrival_counts(invoices: DataFrame) -> DataFrame:
    return invoices.select("factura_id", inline("counts")).withColumnRenamed(
        "now", "arrived"
    )


def _compute_hourly_deltas(invoices: DataFrame) -> DataFrame:
    """Compute the change in the hourly counts caused by a batch of arrivals.

    For an invoice, store and hour, the line count is (the invoice's sales at the store) times (the invoice's lines
    in the hour). The delta is the current product minus the previous one; the invoice is new if the latter was zero.
    """
    join_sides = invoices.selectExpr(
        "filter(counts, each -> each.tienda_id IS NOT NULL) AS stores",
        "filter(counts, each -> each.hour_start IS NOT NULL) AS hours",
    )
    pairs = join_sides.select("hours", explode("stores").alias("store")).select(
        "store", explode("hours").alias("hour")
    )
    deltas = pairs.selectExpr(
        "store.tienda_id",
        "hour.hour_start",
        "store.now * hour.now - store.before * hour.before AS sales",
        "bigint(store.before * hour.before = 0) AS invoices",
    )
    return _sum_by_store_hour(deltas.filter("sales > 0"))


def store_hourly_sales(
    sales: DataFrame, tickets: DataFrame, lake: Lake
) -> DataStreamWriter:
    """Count lines and invoices per store and hour from separate sales and line streams that arrive in any order.

    Both streams are pre-aggregated by invoice before being stored, so even a huge invoice takes one row per hour.
    Each batch reads and rewrites only the invoice ID ranges it affects.
    """
    invoice_stores = sales.select("factura_id", "tienda_id").dropna()
    invoice_hours = tickets.select(
        "factura_id", hour_start("fecha_venta").alias("hour_start")
    ).dropna()
    arrivals = arrivals_table(lake)
    hourly_sales = hourly_sales_table(lake)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_name = f"hourly-{batch_id}"
        # Arrivals are merged last, so the replay of an incomplete batch sees the same state as its first attempt.
        if arrivals.has_merged(batch_name):
            return
        batch_counts, affected_partitions = arrivals.locate(
            batch_df.groupBy(*_ARRIVAL_KEY).agg(count("*").alias("arrived"))
        )
        invoices = materialize(
            _group_arrivals_by_invoice(
                arrivals.read(affected_partitions.__contains__), batch_counts
            )
        )
        deltas = _compute_hourly_deltas(invoices)
        hourly_sales.merge(
            batch_name,
            deltas,
            lambda existing, updates: _sum_by_store_hour(existing.unionByName(updates)),
        )
        arrivals.rewrite(
            batch_name, _explode_arrival_counts(invoices), affected_partitions
        )

    return for_each_batch(
        invoice_stores.unionByName(invoice_hours, allowMissingColumns=True),
        lake,
        "store_hourly_sales",
        process_batch,
    )
