"""Data-quality queries over a source directory."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from chubasco.plans import readings
from chubasco.plans.views import Views
from chubasco.quality import sensors, sources
from chubasco.runtime import run_concurrently
from chubasco.sources.lake import SILVER, create_temp_lake
from chubasco.sources.tables import SCHEMAS


def source_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the rows in each source table."""
    views = Views.of(spark, source_dir)
    counts = (
        views[name].selectExpr(f"'{name}' AS table_name", "count(*) AS row_count")
        for name in SCHEMAS
    )
    return reduce(DataFrame.unionByName, counts)


def document_field_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    """List every field in the reading documents with its sanitized column name and a name collision flag."""
    return sources.field_catalog(Views.of(spark, source_dir)["sensor_eventos"])


def reading_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the clean readings and quarantine tables, and return the quarantined fields with rejection reasons."""
    lake = create_temp_lake(spark)
    fields = readings.classify_fields(Views.of(spark, source_dir)["sensor_eventos"])
    transforms = {
        readings.QUARANTINE_TABLE: readings.rejected_fields,
        readings.CLEAN_TABLE: readings.accepted_fields,
    }
    writes = (
        partial(lake.build, SILVER, name, partial(transform, fields))
        for name, transform in transforms.items()
    )
    quarantine, _ = run_concurrently(spark, writes)
    return quarantine


def location_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report stores and sensors with missing, unparsable or suspicious locations."""
    views = Views.of(spark, source_dir)
    id_columns = {"tiendas": "id", "ubicacion_sensores": "_id"}
    findings = (
        sources.find_location_problems(views[name], name, id_column)
        for name, id_column in id_columns.items()
    )
    return reduce(DataFrame.unionByName, findings)


def source_integrity_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count null, unmatched and ambiguous values for every foreign key that the star schema relies on."""
    views = Views.of(spark, source_dir)
    return sources.integrity_report(
        {name: views[name] for name in SCHEMAS} | {"clean_readings": views.readings()}
    )


def rainfall_coverage_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report, per store, how many fact rows the model uses and why the others are excluded."""
    views = Views.of(spark, source_dir)
    return sensors.rainfall_coverage(
        views.daily_fact_counts("tipo_compra_id"), views.dim_store()
    )


def sensor_outages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report gaps of more than a day in each sensor's readings."""
    return sensors.detect_outages(Views.of(spark, source_dir).readings())


def sensor_outlier_readings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report negative readings and spikes, which pass cleaning and distort daily rainfall."""
    return sensors.detect_outliers(Views.of(spark, source_dir).readings())
