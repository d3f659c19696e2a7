"""Publish tables to the SQL catalog for dashboards and analysts."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame

from chubasco.runtime import run_concurrently
from chubasco.sources.lake import Lake, Table

PUBLISHED = "published"


def _differs_only_in_location(table_name: str, target: Table) -> bool:
    spark = target.spark
    if not spark.catalog.tableExists(table_name):
        return False
    metadata = json.loads(
        spark.sql(f"DESCRIBE TABLE EXTENDED {table_name} AS JSON").first()[0]
    )
    same_type_and_format = (metadata["type"], metadata.get("provider")) == (
        "EXTERNAL",
        target.format,
    )
    return (
        same_type_and_format and spark.table(table_name).dtypes == target.read().dtypes
    )


def publish_rows(lake: Lake, table_name: str, df: DataFrame) -> None:
    """Publish `df` as a catalog table. The previous data and schema stay visible until the write completes."""
    spark = lake.spark
    target = lake.table(PUBLISHED, table_name)
    target.overwrite(df, replace_schema=True)
    if _differs_only_in_location(table_name, target):
        spark.sql(
            f"ALTER TABLE {table_name} SET LOCATION {{folder}}",
            folder=target.location(),
        )
    else:
        # The catalog cannot replace a table's schema in one step, so create a staging table and rename it.
        staging_name = f"{table_name}_{uuid.uuid4().hex}"
        spark.catalog.createTable(
            staging_name, target.location(), target.format, target.read().schema
        )
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
        spark.sql(f"ALTER TABLE {staging_name} RENAME TO {table_name}")
    spark.catalog.refreshTable(table_name)


def publish(
    lake: Lake, layer: str, table_names: Iterable[str], database: str | None = None
) -> list[str]:
    """Copy lake tables to catalog tables named `<layer>_<name>`, overwriting data and schema. Return those names."""

    def publish_table(name: str) -> str:
        published_name = f"{database}.{layer}_{name}" if database else f"{layer}_{name}"
        publish_rows(lake, published_name, lake.read(layer, name))
        return published_name

    return run_concurrently(
        lake.spark, (partial(publish_table, name) for name in table_names)
    )
