"""End-to-end batch pipeline from the sources to the published tables, plus the post-run audit."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame

from chubasco.layers import bronze, gold, silver
from chubasco.model.forest import MAX_DEPTH
from chubasco.runtime import run_concurrently, create_small_dataframe
from chubasco.sources.catalog import publish
from chubasco.sources.lake import BRONZE, GOLD, SILVER, Lake
from chubasco.sources.tables import SCHEMAS, Manifest

log = logging.getLogger(__name__)

LAYERS = {BRONZE: tuple(SCHEMAS), SILVER: silver.TABLES, GOLD: gold.TABLES}


def refresh_silver(
    lake: Lake, sources: Manifest, replace_schema: bool = False
) -> DataFrame:
    """Ingest the sources and, if all succeed, build Silver. Return the stored enriched sales table."""
    bronze.ingest_or_raise(lake, sources, replace_schema)
    return silver.build_silver(lake)


def refresh_fact(lake: Lake, sources: Manifest, by_day: bool = False) -> DataFrame:
    """Build only the fact table and its dependencies, and return the stored table."""
    refresh_silver(lake, sources)
    return gold.build_fact(lake, by_day)


def refresh(
    lake: Lake,
    sources: Manifest,
    database: str | None = None,
    by_day: bool = False,
    depth: int = MAX_DEPTH,
    replace_schema: bool = False,
) -> list[str]:
    """Rebuild Bronze, Silver and Gold, publish Gold to `database`, and return the published table names.

    Each layer reads the previous layer's stored tables. To resume an interrupted run, call this again with the same
    `lake.run_id`: completed tables are kept and the rest are rewritten. `depth` is the random forest's maximum tree
    depth, and `replace_schema` allows schema changes in relational sources.
    """
    refresh_silver(lake, sources, replace_schema)
    gold.build_star(lake, by_day)
    gold.build_predictions(lake, depth)
    return publish(lake, GOLD, gold.TABLES, database)


def _audit_table(lake: Lake, layer: str, name: str) -> tuple[str, str, str, int | None]:
    try:
        return layer, name, bronze.OK, lake.read(layer, name).count()
    except Exception as error:
        log.warning("Table %s/%s is unreadable: %s", layer, name, error)
        return layer, name, bronze.ERROR, None


def audit(lake: Lake) -> DataFrame:
    """Report the status and row count of every table in all three layers. Read failures do not abort the audit."""
    checks = (
        partial(_audit_table, lake, layer, name)
        for layer, names in LAYERS.items()
        for name in names
    )
    schema = "layer string, table_name string, status string, row_count bigint"
    return create_small_dataframe(
        lake.spark, run_concurrently(lake.spark, checks), schema
    )
