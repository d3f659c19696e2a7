"""Tests for lake tables and refreshes: overwrite safeguards, source failures, crash recovery and reruns."""

from __future__ import annotations

from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import explode, expr, lit

from chubasco.files import HadoopDirectory
from chubasco.layers import bronze, gold, silver
from chubasco.layers.refresh import audit, refresh_fact, refresh_silver
from chubasco.plans import star
from chubasco.plans.sales import days_of
from chubasco.plans.sql import FACT_SALES
from chubasco.sources.catalog import publish, publish_rows
from chubasco.sources.lake import (
    BRONZE,
    GOLD,
    SILVER,
    IncompleteTable,
    Lake,
    SchemaMismatch,
)
from chubasco.sources.tables import parquet_manifest, read_source
from tests.compare import assert_matches_sql, assert_rows, data_files


@pytest.mark.parametrize("file_format", ["parquet", "orc"])
def test_overwrite_rejects_schema_change_without_replace_schema(
    spark, lake, file_format
):
    table = replace(lake, format=file_format).table(BRONZE, "numbers")
    table.overwrite(spark.range(3))
    table.overwrite(spark.range(2))
    for mismatched_df in (
        spark.range(1).toDF("renamed"),
        spark.range(1).selectExpr("string(id) AS id"),
    ):
        with pytest.raises(SchemaMismatch):
            table.overwrite(mismatched_df)
        assert_rows(table.read(), [(0,), (1,)])
    table.overwrite(mismatched_df, replace_schema=True)
    assert_rows(table.read(), [("0",)])


@pytest.mark.parametrize("file_format", ["parquet", "orc"])
def test_tables_use_zstd_compression(spark, lake, file_format):
    table = replace(lake, format=file_format).table(BRONZE, "numbers")
    table.overwrite(spark.range(3))
    files = table.read().inputFiles()
    assert files and all(file.endswith(f".zstd.{file_format}") for file in files)


def test_only_low_cardinality_columns_keep_dictionary_encoding(spark, lake):
    table = lake.table(BRONZE, "lines")
    lines_df = spark.range(60_000, numPartitions=1).selectExpr(
        "id div 3 AS invoice", "id % 24 AS product"
    )
    table.overwrite(lines_df)
    [file] = data_files(table.path)
    invoice_metadata, product_metadata = map(
        pq.read_metadata(file).row_group(0).column, range(2)
    )
    assert (
        "PLAIN" in invoice_metadata.encodings
        and "PLAIN" not in product_metadata.encodings
    )
    assert_rows(table.read(), lines_df.collect())


def test_days_of_stored_lines_excludes_null_dates(spark, lake):
    lines_df = spark.range(40).selectExpr(
        "date_from_unix_date(nullif(int(id % 4) - 1, 1)) AS fecha_dia"
    )
    stored_df = lake.build(SILVER, "lines", lambda: lines_df)
    assert (
        days_of(stored_df) == {-1, 0, 2}
        and days_of(stored_df.filter("fecha_dia IS NULL")) == set()
    )


def test_overwrite_discovers_day_partitions_without_observe(spark, lake, monkeypatch):
    table = lake.table(GOLD, "days")
    monkeypatch.setattr(
        type(spark.range(0)),
        "observe",
        lambda *_: pytest.fail("Every row was watched."),
    )
    for days in (
        ["2024-01-01", "2024-01-02", None],
        ["+10000-01-01"],
        ["2024-01-02"],
        [],
    ):
        df = spark.range(2).select(
            "id", explode(lit(days).cast("array<date>")).alias("day")
        )
        table.overwrite(df, partition_by="day")
        assert sorted(table.partitions("day")) == [
            day or "__HIVE_DEFAULT_PARTITION__" for day in days
        ]
        assert_rows(table.read().selectExpr("string(day)"), zip(2 * days))


def test_replace_partitions_rejects_unpartitioned_table(spark, lake):
    table = lake.table(GOLD, "numbers")
    df = spark.range(4).selectExpr("id", "id % 2 AS part")
    table.overwrite(df)
    with pytest.raises(SchemaMismatch):
        table.replace_partitions(df, "part")


def test_overwrite_rejects_non_table_directory(spark, lake):
    table = lake.table(BRONZE, "notes")
    unrelated_file = Path(table.path, "letter.txt")
    unrelated_file.parent.mkdir(parents=True)
    unrelated_file.write_text("keep")
    with pytest.raises(FileExistsError):
        table.overwrite(spark.range(1), replace_schema=True)
    assert unrelated_file.read_text() == "keep"


def test_failed_source_blocks_silver_but_not_other_sources(spark, lake, odd_dir):
    sources = parquet_manifest(spark, odd_dir, "missing", *silver.SOURCES)
    failed, *succeeded = bronze.ingest(lake, sources)
    assert failed[:5] == ("missing", bronze.ERROR, None, None, None) and failed.error
    assert all(
        result.status == bronze.OK and result.source_rows == result.landed_rows > 0
        for result in succeeded
    )
    with pytest.raises(bronze.IngestionError, match="missing"):
        refresh_silver(lake, sources)
    assert not Path(lake.root, SILVER).exists()


def test_interrupted_refresh_resumes_without_rebuilding_completed_tables(
    spark, lake, odd_dir, monkeypatch
):
    sources = parquet_manifest(spark, odd_dir, *gold.FACT_SOURCES)
    with monkeypatch.context() as patch, pytest.raises(Exception, match="power cut"):
        failing_expr = expr("if(venta_id > 1000, raise_error('power cut'), venta_id)")
        patch.setattr(
            star,
            "fact_sales",
            lambda enriched, stores: enriched.withColumn("venta_id", failing_expr),
        )
        refresh_fact(lake, sources)
    with pytest.raises(IncompleteTable):
        lake.read(GOLD, gold.FACT)

    completed_files = data_files(f"{lake.root}/{BRONZE}") | data_files(
        f"{lake.root}/{SILVER}"
    )
    assert_matches_sql(refresh_fact(lake, sources), odd_dir, FACT_SALES)
    files_after_resume = data_files(lake.root)
    assert completed_files < files_after_resume
    refresh_fact(lake, sources)
    assert data_files(lake.root) == files_after_resume

    assert_matches_sql(
        refresh_fact(Lake(spark, lake.root), sources, by_day=True), odd_dir, FACT_SALES
    )
    assert not data_files(lake.table(GOLD, gold.FACT).location()) & files_after_resume
    assert not data_files(lake.table(BRONZE, "ticket").location()) & files_after_resume


def test_audit_continues_after_corrupt_table(spark, lake, odd_dir):
    bronze.ingest(lake, parquet_manifest(spark, odd_dir, "regiones", "tamanos"))
    for file in data_files(lake.table(BRONZE, "regiones").path):
        file.write_text("damaged on purpose")
    audit_df = audit(lake).filter("table_name IN ('regiones', 'tamanos')")
    assert_rows(
        audit_df,
        [(BRONZE, "regiones", bronze.ERROR, None), (BRONZE, "tamanos", bronze.OK, 3)],
    )


def test_publish_replaces_existing_table_with_different_schema(spark, lake):
    spark.range(5).toDF("older").write.saveAsTable("gold_example", mode="overwrite")
    lake.table(GOLD, "example").overwrite(spark.range(2))
    for _ in range(2):
        assert publish(lake, GOLD, ["example"]) == ["gold_example"]
        assert_rows(spark.sql("SELECT id FROM gold_example"), [(0,), (1,)])


def _make_failing_df(spark):
    return spark.range(10, 50, numPartitions=4).selectExpr(
        "if(id = 49, raise_error('disk full'), id) AS id"
    )


@pytest.mark.parametrize("column", ["id", "renamed"])
def test_failed_publish_preserves_existing_table(spark, lake, column):
    spark.sql("CREATE DATABASE IF NOT EXISTS reports")
    publish_rows(lake, "reports.numbers", spark.range(2))
    with pytest.raises(Exception, match="disk full"):
        publish_rows(lake, "reports.numbers", _make_failing_df(spark).toDF(column))
    spark.catalog.refreshTable("reports.numbers")
    assert_rows(spark.sql("SELECT id FROM reports.numbers"), [(0,), (1,)])
    publish_rows(lake, "reports.numbers", spark.range(7, 8).toDF(column))
    assert_rows(spark.sql(f"SELECT {column} FROM reports.numbers"), [(7,)])


def test_failed_ingestion_preserves_last_committed_version(spark, lake):
    for expected in ([(0,), (1,)], [(0,)]):
        bronze.ingest_or_raise(
            Lake(spark, lake.root), {"numbers": lambda: spark.range(len(expected))}
        )
        [result] = bronze.ingest(
            Lake(spark, lake.root), {"numbers": lambda: _make_failing_df(spark)}
        )
        assert result.status == bronze.ERROR
        assert_rows(lake.read(BRONZE, "numbers"), expected)


def test_truncated_commit_marker_falls_back_to_previous_version(
    spark, lake, monkeypatch
):
    table = lake.table(GOLD, "numbers")
    write_marker = HadoopDirectory.write_marker
    for row_count in (3, 1):
        table.overwrite(spark.range(row_count))
    with monkeypatch.context() as patch:
        patch.setattr(
            HadoopDirectory,
            "write_marker",
            lambda directory, name, content: write_marker(directory, name, {}),
        )
        table.overwrite(spark.range(5))
    snapshot_df = table.read()
    table.overwrite(snapshot_df.selectExpr("id + 9 AS id"))
    assert_rows(snapshot_df, [(0,)])
    assert_rows(table.read(), [(9,)])


def test_ingestion_preserves_source_columns_and_rejects_schema_drift(
    spark, lake, odd_dir, tmp_path
):
    sales_df = read_source(spark, odd_dir, "ventas").withColumn("precio", lit(5))

    def ingest_sales(
        subdir: str, df, replace_schema: bool = False
    ) -> bronze.IngestionResult:
        df.write.parquet(f"{tmp_path}/{subdir}/ventas.parquet")
        sources = parquet_manifest(spark, f"{tmp_path}/{subdir}", "ventas")
        return bronze.ingest(Lake(spark, lake.root), sources, replace_schema)[0]

    assert (
        "tienda_id"
        in ingest_sales(
            "renamed", sales_df.withColumnRenamed("tienda_id", "local_id")
        ).error
    )
    assert ingest_sales("priced", sales_df).column_count == 4
    assert (
        ingest_sales("wider", sales_df.withColumn("caja", lit(1))).status
        == bronze.ERROR
    )
    assert (
        "precio"
        in ingest_sales("narrower", sales_df.drop("precio"), replace_schema=True).error
    )
    assert_rows(lake.read(BRONZE, "ventas"), sales_df.collect())
    assert (
        ingest_sales(
            "allowed", sales_df.withColumn("caja", lit(1)), replace_schema=True
        ).column_count
        == 5
    )
