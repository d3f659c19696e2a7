"""Each pipeline step from the sources to the fact table, exposed as a query over a source directory.

Use these to trace an unexpected value in a report back to the step that produced it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, get

from chubasco.functions.dates import calendar_parts
from chubasco.functions.parsing import parse_timestamp, split_parts
from chubasco.functions.statistics import safe_ratio
from chubasco.operators import records
from chubasco.operators.columns import flatten_documents, sanitize_name_expr
from chubasco.plans import daily_sales, locations, readings, sales, star
from chubasco.plans.views import Views
from chubasco.runtime import materialize_lookup, run_with_lookups
from chubasco.sources.tables import read_source


def _read_fields(spark: SparkSession, source_dir: str) -> DataFrame:
    return records.explode_document_fields(
        read_source(spark, source_dir, "sensor_eventos")
    ).filter("position > 0")


def safely_named_fields(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each sensor document field with a sanitized column name that is valid in the lake."""
    return _read_fields(spark, source_dir).withColumn(
        "column_name", sanitize_name_expr("field_name")
    )


def split_fields(spark: SparkSession, source_dir: str) -> DataFrame:
    """Split each document field's name and value into arrays."""
    return records.split_records(_read_fields(spark, source_dir)).select(
        "doc_id", "position", "names", "values"
    )


def matching_fields(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the split fields with equal numbers of names and values."""
    return split_fields(spark, source_dir).filter(records.part_counts_match())


def record_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Explode `matching_fields` into name-value pairs, including those that readings do not use."""
    pairs = explode(records.record_map()).alias("name", "value")
    return matching_fields(spark, source_dir).select("doc_id", "position", pairs)


def unpacked_readings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unpack the delimited records into four string columns."""
    return readings.unpack_readings(read_source(spark, source_dir, "sensor_eventos"))


def typed_readings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cast the unpacked records to numeric and timestamp types. Invalid values become null."""
    return readings.cast_readings(unpacked_readings(spark, source_dir))


def reading_times(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each record's raw timestamp string and its parsed value, which is null if parsing fails."""
    raw_timestamps = unpacked_readings(spark, source_dir).selectExpr(
        "fecha AS fecha_text"
    )
    return raw_timestamps.withColumn("fecha", parse_timestamp(col("fecha_text")))


def clean_readings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the typed readings whose four values are all valid."""
    return readings.clean_readings(unpacked_readings(spark, source_dir))


def daily_rainfall(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the mean, maximum and minimum reading per sensor and day."""
    return Views.of(spark, source_dir).daily_rainfall()


def daily_reading_statistics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return daily rainfall with the reading count per sensor and day."""
    totals = readings.daily_totals(Views.of(spark, source_dir).readings())
    return totals.select(*readings.SENSOR_DAY, "readings", *readings.RAINFALL_COLUMNS)


def sensor_registry(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flatten the sensor documents into rows, dropping their document ids."""
    return flatten_documents(read_source(spark, source_dir, "ubicacion_sensores"))


def store_location_parts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each store's raw latitude and longitude strings, with null for a missing part."""
    parts = split_parts("ubicacion", ",")
    stores = read_source(spark, source_dir, "tiendas")
    return stores.select(
        "id", get(parts, 0).alias("lat_text"), get(parts, 1).alias("lon_text")
    )


def store_coordinates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the latitude and longitude of stores with valid coordinates."""
    return locations.store_points(Views.of(spark, source_dir).stores())


def sensor_bearings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the distance and bearing from each store to its nearest sensors."""
    views = Views.of(spark, source_dir)
    return locations.sensor_bearings(views.stores(), views.sensors())


def stores_with_regions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each store with its region foreign key and the id and name of the matching region, if any."""
    views = Views.of(spark, source_dir)
    return star.with_region(views["tiendas"], views["regiones"])


def dated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the invoice lines with their sale date."""
    return sales.with_sale_day(read_source(spark, source_dir, "ticket"))


def lines_in_fact_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the invoice lines with the fact table's column names and time grain."""
    lines = dated_lines(spark, source_dir)
    return lines.selectExpr(
        "factura_id", "fecha_dia", "product_id AS producto_id", "tipo_compra_id"
    )


def complete_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the invoice lines with no null values."""
    return read_source(spark, source_dir, "ticket").dropna()


def online_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the invoice lines for the online channel."""
    views = Views.of(spark, source_dir)
    online_channel = star.dim_channel(views["tipos_compra"]).filter(
        col("tipo_compra_nombre") == star.ONLINE
    )
    lines = views["ticket"]
    return lines.join(online_channel, "tipo_compra_id", "left_semi").select(
        *lines.columns
    )


def invoiced_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the distinct invoice line dates, including null, whether or not a line has a matching sale."""
    return dated_lines(spark, source_dir).select("fecha_dia").distinct()


def invoiced_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the invoice dates with year, month, day, weekday and quarter."""
    return invoiced_days(spark, source_dir).withColumns(calendar_parts("fecha_dia"))


def sales_with_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Left join sales to their invoice lines, keeping one row for a sale without lines."""
    return Views.of(spark, source_dir).sale_lines("left")


def sales_with_sensors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return one row per sale and nearest sensor of its store."""
    views = Views.of(spark, source_dir)
    return sales.with_nearest_sensors(
        views["ventas"], materialize_lookup(views.nearest_sensors())
    )


def sales_with_stores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each sale with its store's region, size and employee count."""
    views = Views.of(spark, source_dir)
    return star.with_store_attributes(
        views["ventas"], materialize_lookup(views.dim_store())
    )


def sales_per_employee(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each store's fact row count per employee, or zero if it has no sales or no known employees."""
    views = Views.of(spark, source_dir)
    counts = (
        views.fact_counts()
        .groupBy(col("tienda_id").alias("id"))
        .agg(F.sum("fact_rows").alias("sales"))
    )
    return (
        views["tiendas"]
        .join(counts, "id", "left")
        .select(
            col("id").alias("tienda_id"),
            safe_ratio("sales", "empleados", 0.0).alias("sales_per_employee"),
        )
    )


def selling_day_weather(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each store's sale dates with its nearest sensors and their same-day rainfall."""
    views = Views.of(spark, source_dir)
    return sales.with_weather(
        *run_with_lookups(
            spark, views.selling_days, views.nearest_sensors, views.daily_rainfall
        )
    )


def enriched_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the Silver sales table without writing to the lake."""
    return Views.of(spark, source_dir).enriched_sales()


def fact_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the fact table without writing to the lake."""
    return Views.of(spark, source_dir).fact_sales()


def sales_per_model_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count fact rows per store, day, channel and rainfall, before groups with null keys are dropped for training."""
    return daily_sales.sales_per_model_key(
        Views.of(spark, source_dir).daily_fact_counts("tipo_compra_id")
    )
