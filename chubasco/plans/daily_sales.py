"""Sales by store and day, used as model input and as panel data for the statistical analyses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, collect_set, unix_date

from chubasco.functions.dates import calendar_parts
from chubasco.plans.sales import with_rainfall
from chubasco.runtime import materialize_observed, create_small_dataframe

MODEL_KEY = (
    "tienda_id",
    "fecha_dia",
    "region_id",
    "tamano_id",
    "tipo_compra_id",
    "precip_promedio",
    "precip_max",
)


def sales_per_model_key(fact_counts: DataFrame) -> DataFrame:
    """Count fact rows as `num_ventas` per store, day, channel and rainfall. Groups with null keys are kept."""
    return fact_counts.groupBy(*MODEL_KEY).agg(F.sum("fact_rows").alias("num_ventas"))


def training_table(fact_counts: DataFrame) -> DataFrame:
    """Return the `sales_per_model_key` groups with no null keys, adding weekday and month."""
    non_null_counts = fact_counts.filter(
        " AND ".join(f"{name} IS NOT NULL" for name in MODEL_KEY)
    )
    date_parts = calendar_parts("fecha_dia")
    return sales_per_model_key(non_null_counts).withColumns(
        {name: date_parts[name] for name in ("dia_semana", "mes")}
    )


def fill_zero_sales_days(selling_days: DataFrame) -> DataFrame:
    """Return zero-filled daily `sales` from each store's first sale to its last, on dates when any store had sales."""
    selling_days, metrics = materialize_observed(
        selling_days, days=collect_set(unix_date("fecha_dia"))
    )
    calendar = broadcast(
        create_small_dataframe(
            selling_days.sparkSession, zip(metrics["days"]), "day int"
        )
    ).selectExpr("date_from_unix_date(day) AS fecha_dia", "year(fecha_dia) AS anio")
    date_ranges = selling_days.groupBy("tienda_id").agg(
        F.min("fecha_dia").alias("opened"), F.max("fecha_dia").alias("closed")
    )
    # Join on year so that one sale dated decades ago does not explode into a row for every day since.
    date_spine = (
        date_ranges.selectExpr(
            "*", "explode(sequence(year(opened), year(closed))) AS anio"
        )
        .join(calendar, "anio")
        .filter("fecha_dia BETWEEN opened AND closed")
    )
    return date_spine.join(selling_days, ["tienda_id", "fecha_dia"], "left").selectExpr(
        "tienda_id", "fecha_dia", "coalesce(lines, 0) AS sales"
    )


def store_day_panel(
    store_days: DataFrame, store_sensors: DataFrame, daily_rainfall: DataFrame
) -> DataFrame:
    """Add each store's assigned sensor and its rainfall to `fill_zero_sales_days` rows. Ties do not duplicate rows."""
    return with_rainfall(
        store_days.join(store_sensors, "tienda_id", "left"), daily_rainfall
    ).drop("precip_min")
