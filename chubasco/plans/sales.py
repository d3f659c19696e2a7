"""Join sales to their invoice lines and enrich them with weather data.

Each line is one unit sold and has no id, so identical lines are common and all count. They are never deduplicated.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, count, expr, to_date, unix_date

from chubasco.operators.joins import salted_join
from chubasco.plans.readings import RAINFALL_COLUMNS, SENSOR_DAY
from chubasco.runtime import (
    Plan,
    run_concurrently,
    materialize_lookup,
    materialize_observed,
)

LINE_COLUMNS = (
    "venta_id",
    "tienda_id",
    "factura_id",
    "fecha_venta",
    "fecha_dia",
    "product_id",
    "tipo_compra_id",
)
SENSOR_COLUMNS = ("sensor_id", "sensor_nombre", "distancia_km")

# Sentinel join key for null dates and dates on which no store has rainfall data.
_OTHER_DAYS_SENTINEL = -(2**31)


def with_sale_day(lines: DataFrame) -> DataFrame:
    """Add `fecha_dia`, the calendar day of `fecha_venta`."""
    return lines.withColumn("fecha_dia", to_date("fecha_venta"))


def days_of(rows: DataFrame) -> set[int]:
    """Collect the distinct non-null `fecha_dia` values as days since the Unix epoch."""
    return {
        day for (day,) in rows.select(unix_date("fecha_dia")).distinct().collect()
    } - {None}


def day_filter(days: Collection[int]) -> Column:
    """Build a `fecha_dia` predicate from literals to enable partition pruning and row group skipping."""
    dates = ", ".join(f"date_from_unix_date({day})" for day in sorted(days))
    return expr(f"fecha_dia IN ({dates})" if days else "false")


def sale_lines(sales: DataFrame, tickets: DataFrame, how: str) -> DataFrame:
    """Return one row per sale and invoice line. With `how="left"`, a sale without lines is kept as one row."""
    headers = sales.selectExpr("id AS venta_id", "tienda_id", "factura_id")
    lines = tickets.select("factura_id", "fecha_venta", "product_id", "tipo_compra_id")
    joined = salted_join(headers, lines, "factura_id", how)
    return with_sale_day(joined).select(*LINE_COLUMNS)


def counted_sale_lines(
    sales: DataFrame, tickets: DataFrame, grain: Sequence[str], how: str
) -> DataFrame:
    """Count `sale_lines` rows as `lines` per sale and combination of the tickets' `grain` columns.

    Pre-aggregating before the join avoids skew: even an invoice with a third of all lines reduces to a few rows.
    """
    counts = tickets.groupBy("factura_id", *grain).agg(count("*").alias("lines"))
    joined = salted_join(
        sales.select("factura_id", "tienda_id"),
        counts,
        "factura_id",
        how,
        right_is_even=True,
    )
    return joined.fillna({"lines": 1})


def store_line_counts(
    sales: DataFrame, tickets: DataFrame, grain: Sequence[str], how: str
) -> DataFrame:
    """Count `sale_lines` rows as `lines` per store and combination of the `grain` columns."""
    line_counts = counted_sale_lines(sales, tickets, grain, how)
    return line_counts.groupBy("tienda_id", *grain).agg(F.sum("lines").alias("lines"))


def select_sensor_attributes(nearest_sensors: DataFrame) -> DataFrame:
    """Select the store key and the nearest-sensor columns that are added to sales."""
    return nearest_sensors.select("tienda_id", *SENSOR_COLUMNS)


def with_nearest_sensors(rows: DataFrame, nearest_sensors: DataFrame) -> DataFrame:
    """Left join each row to its store's nearest sensors, giving one row per sensor, or nulls if there are none."""
    return rows.join(
        select_sensor_attributes(nearest_sensors), "tienda_id", "left"
    ).select(*rows.columns, *SENSOR_COLUMNS)


def with_rainfall(rows: DataFrame, daily_rainfall: DataFrame) -> DataFrame:
    """Left join rainfall on sensor and date. Missing values are not imputed from other dates or sensors."""
    return rows.join(daily_rainfall, list(SENSOR_DAY), "left").select(
        *rows.columns, *RAINFALL_COLUMNS
    )


def with_weather(
    rows: DataFrame, nearest_sensors: DataFrame, daily_rainfall: DataFrame
) -> DataFrame:
    """Add the nearest sensors of `tienda_id` and their rainfall on `fecha_dia`."""
    return with_rainfall(with_nearest_sensors(rows, nearest_sensors), daily_rainfall)


def with_store_and_rainfall(
    lines: DataFrame,
    stores: DataFrame,
    daily_rainfall: DataFrame,
    days: Collection[int],
) -> DataFrame:
    """Enrich each line with its matching rows in `stores` and the same-day rainfall for their `sensor_id`.

    Stores and rainfall are joined at store-day grain first. The lines then need a single join while still narrow,
    on a composite key that also reduces store skew. `days` must include every day with both lines and rainfall.
    """
    day_literals = ", ".join(map(str, [*sorted(days), _OTHER_DAYS_SENTINEL]))
    rainfall = daily_rainfall.selectExpr(
        "sensor_id", "unix_date(fecha_dia) AS day", *RAINFALL_COLUMNS
    )
    store_days = stores.selectExpr("*", f"explode(array({day_literals})) AS day").join(
        rainfall, ["sensor_id", "day"], "left"
    )
    day_key = expr(
        f"if(unix_date(fecha_dia) IN ({day_literals}), unix_date(fecha_dia), {_OTHER_DAYS_SENTINEL})"
    )
    joined = lines.withColumn("day", day_key).join(
        materialize_lookup(store_days), ["tienda_id", "day"], "left"
    )
    return joined.select(
        *dict.fromkeys(
            [*lines.columns, *SENSOR_COLUMNS, *RAINFALL_COLUMNS, *stores.columns]
        )
    )


def enrich_lines(
    sales: DataFrame, tickets: DataFrame, stores_plan: Plan, rainfall_plan: Plan
) -> DataFrame:
    """Return one row per sale, invoice line and matching `stores_plan` row, with its sensor's same-day rainfall."""

    def materialize_rainfall() -> tuple[DataFrame, dict]:
        return materialize_observed(
            rainfall_plan(), days=collect_set(unix_date("fecha_dia"))
        )

    tasks = [
        partial(sale_lines, sales, tickets, "left"),
        partial(days_of, with_sale_day(tickets)),
    ]
    lines, sale_days, stores, (daily_rainfall, metrics) = run_concurrently(
        sales.sparkSession, [*tasks, stores_plan, materialize_rainfall]
    )
    return with_store_and_rainfall(
        lines, stores, daily_rainfall, sale_days & set(metrics["days"])
    )
