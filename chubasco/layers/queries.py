"""Lake jobs exposed as queries. Each loads a source directory into its own temporary lake and returns the result."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from chubasco.layers import bronze, gold, silver
from chubasco.layers.refresh import audit, refresh, refresh_fact, refresh_silver
from chubasco.layers.retrain import retrain
from chubasco.operators.columns import flatten_documents
from chubasco.plans import star
from chubasco.plans.readings import unpack_readings
from chubasco.plans.views import Views
from chubasco.runtime import create_small_dataframe
from chubasco.sources.catalog import publish
from chubasco.sources.lake import BRONZE, GOLD, SILVER, SchemaMismatch, create_temp_lake
from chubasco.sources.tables import DOCUMENT_SCHEMAS, parquet_manifest, read_source


def manifest_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ingest all nine sources into Bronze and return the ingestion report."""
    return bronze.build_ingestion_report(
        spark,
        bronze.ingest(create_temp_lake(spark), parquet_manifest(spark, source_dir)),
    )


def bronze_document_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ingest both sensor collections into Bronze and return the unpacked readings table."""
    lake = create_temp_lake(spark)
    bronze.ingest(lake, parquet_manifest(spark, source_dir, *DOCUMENT_SCHEMAS))
    return lake.read(BRONZE, "sensor_eventos")


def landed_invoice_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ingest the invoice lines into Bronze and read them back."""
    lake = create_temp_lake(spark)
    bronze.ingest_or_raise(lake, parquet_manifest(spark, source_dir, "ticket"))
    return lake.read(BRONZE, "ticket")


def relanded_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the sales table twice with the same schema. The rows are overwritten, not appended."""
    table = create_temp_lake(spark).table(BRONZE, "ventas")
    for _ in range(2):
        table.overwrite(read_source(spark, source_dir, "ventas"))
    return table.read()


def migrated_stores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Migrate a raw stores table to one with parsed coordinates, overwriting both data and schema."""
    views = Views.of(spark, source_dir)
    table = create_temp_lake(spark).table(SILVER, silver.STORES)
    table.overwrite(views["tiendas"])
    table.overwrite(views.stores(), replace_schema=True)
    return table.read()


def lake_guarded_overwrite(spark: SparkSession, source_dir: str) -> DataFrame:
    """Migrate the readings table to the unpacked schema and report its state after each write attempt."""
    documents_df = read_source(spark, source_dir, "sensor_eventos")
    packed_df = documents_df.select("campos")
    unpacked_df = unpack_readings(documents_df)
    table = create_temp_lake(spark).table(BRONZE, "sensor_eventos")
    writes = [
        (packed_df, False),
        (packed_df, False),
        (unpacked_df, False),
        (unpacked_df, True),
    ]
    results = []
    for step, (df, replace_schema) in enumerate(writes, start=1):
        try:
            table.overwrite(df, replace_schema)
            accepted = True
        except SchemaMismatch:
            accepted = False
        stored_df = table.read()
        results.append(
            (step, accepted, stored_df.count(), ",".join(sorted(stored_df.columns)))
        )
    return create_small_dataframe(
        spark,
        results,
        "step int, accepted boolean, row_count bigint, column_names string",
    )


def clean_stores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the stores with valid coordinates to Silver."""
    return create_temp_lake(spark).build(
        SILVER, silver.STORES, Views.of(spark, source_dir).stores
    )


def clean_sensors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the sensors with valid coordinates to Silver."""
    sensors_df = Views.of(spark, source_dir).sensors()
    return create_temp_lake(spark).build(
        SILVER, silver.SENSORS, lambda: flatten_documents(sensors_df)
    )


def silver_enriched_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build Bronze and Silver, and return each sale line with its store's nearest sensors and that day's rainfall."""
    return refresh_silver(
        create_temp_lake(spark), parquet_manifest(spark, source_dir, *silver.SOURCES)
    )


def silver_clean_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write one clean sale per invoice, quarantine duplicate and invalid sales, and return both with their status."""
    lake = create_temp_lake(spark)
    bronze.ingest_or_raise(
        lake, parquet_manifest(spark, source_dir, "ventas", "ticket", "tiendas")
    )
    return DataFrame.union(*silver.build_clean_sales(lake))


def dim_store(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the store dimension."""
    return create_temp_lake(spark).build(
        GOLD, gold.STORES, Views.of(spark, source_dir).dim_store
    )


def dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the date dimension, which covers the dates that have sales."""
    dates_df = Views.of(spark, source_dir).line_counts("fecha_dia", how="left")
    return create_temp_lake(spark).build(
        GOLD, gold.DATES, lambda: star.dim_date(dates_df)
    )


def dim_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the product dimension."""
    products_df = read_source(spark, source_dir, "productos")
    return create_temp_lake(spark).build(
        GOLD, gold.PRODUCTS, lambda: star.dim_product(products_df)
    )


def dim_channel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the channel dimension."""
    channels_df = read_source(spark, source_dir, "tipos_compra")
    return create_temp_lake(spark).build(
        GOLD, gold.CHANNELS, lambda: star.dim_channel(channels_df)
    )


def gold_star_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build Bronze, Silver and the star schema, and return the fact table."""
    lake = create_temp_lake(spark)
    refresh_silver(lake, parquet_manifest(spark, source_dir, *gold.SOURCES))
    return gold.build_star(lake)


def stored_training_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the fact table and its dependencies, then derive the training data from the stored table."""
    lake = create_temp_lake(spark)
    refresh_fact(lake, parquet_manifest(spark, source_dir, *gold.FACT_SOURCES))
    return gold.stored_training_table(lake)


def gold_sales_predictions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train the random forest and write actual and predicted sales to Gold."""
    lake = create_temp_lake(spark)
    training_df = Views.of(spark, source_dir).training_table()
    return lake.build(
        GOLD, gold.PREDICTIONS, lambda: gold.train_and_predict(lake, training_df)
    )


def model_retrain_promote(
    spark: SparkSession, source_dir: str, depth: int = 10
) -> DataFrame:
    """Publish the baseline model's predictions, then promote a deeper model if it has a lower test error."""
    lake = create_temp_lake(spark)
    refresh_fact(lake, parquet_manifest(spark, source_dir, *gold.FACT_SOURCES))
    gold.build_predictions(lake)
    publish(lake, GOLD, [gold.PREDICTIONS])
    return retrain(lake, depth).selectExpr(
        "tienda_id",
        "fecha_dia",
        "tipo_compra_id",
        "split",
        "num_ventas AS ventas_reales",
        "current_prediction",
        "retrained_prediction AS deeper_prediction",
        "published_depth",
        "prediction AS ventas_predichas",
    )


def gold_catalog_publish(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and publish the six Gold tables, then read each one's row count and columns through the catalog."""
    table_names = refresh(
        create_temp_lake(spark), parquet_manifest(spark, source_dir, *gold.SOURCES)
    )

    def describe_table(table_name: str) -> DataFrame:
        df = spark.table(table_name)
        return df.select(
            lit(table_name).alias("table_name"),
            count("*").alias("row_count"),
            lit(",".join(sorted(df.columns))).alias("column_names"),
        )

    return reduce(DataFrame.unionByName, map(describe_table, table_names))


def published_sales_by_size(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the fact table and store dimension, then count stores and sales by store size with Spark SQL."""
    lake = create_temp_lake(spark)
    refresh_fact(lake, parquet_manifest(spark, source_dir, *gold.FACT_SOURCES))
    fact_table, stores_table = publish(lake, GOLD, [gold.FACT, gold.STORES])
    return spark.sql(f"""
        SELECT tamano_id, count(*) AS stores, coalesce(sum(sales), 0) AS sales
        FROM {stores_table} LEFT JOIN (SELECT tienda_id, count(*) AS sales FROM {fact_table} GROUP BY tienda_id) USING (tienda_id)
        GROUP BY tamano_id
        """)


def silver_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build Bronze and Silver, then audit the lake. The missing Gold tables are reported as errors."""
    lake = create_temp_lake(spark)
    refresh_silver(lake, parquet_manifest(spark, source_dir))
    return audit(lake)


def lake_full_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild all three layers, publish Gold and audit every table."""
    lake = create_temp_lake(spark)
    refresh(lake, parquet_manifest(spark, source_dir))
    return audit(lake)


def refresh_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run a full refresh and audit, with the fact table partitioned by day to support incremental loads."""
    lake = create_temp_lake(spark)
    refresh(lake, parquet_manifest(spark, source_dir), by_day=True)
    return audit(lake)
