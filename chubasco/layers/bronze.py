"""Bronze layer: raw ingestion. Relational tables are copied in full; documents are flattened into columns."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, count_distinct

from chubasco.operators.columns import flatten_documents
from chubasco.plans.readings import unpack_readings
from chubasco.runtime import run_concurrently, create_small_dataframe
from chubasco.sources.documents import Collection, scan_export
from chubasco.sources.jdbc import Database
from chubasco.sources.lake import BRONZE, Lake, SchemaMismatch
from chubasco.sources.tables import DOCUMENT_SCHEMAS, Manifest, required_columns

log = logging.getLogger(__name__)

OK, ERROR = "OK", "ERROR"


class IngestionResult(NamedTuple):
    """The outcome of ingesting one source. `source_rows` is null on failure or if a resumed run already ingested it."""

    table_name: str
    status: str
    source_rows: int | None = None
    landed_rows: int | None = None
    column_count: int | None = None
    error: str | None = None


class IngestionError(RuntimeError):
    """A source was not fully ingested, so downstream layers must not be built from it."""


_SOURCE_TRANSFORMS = {
    "ubicacion_sensores": flatten_documents,
    "sensor_eventos": unpack_readings,
}


def _require_columns(rows: DataFrame, columns: Iterable[str]) -> None:
    if missing_columns := sorted(set(columns) - {"_id", *rows.columns}):
        raise SchemaMismatch(f"The source lacks {', '.join(missing_columns)}.")


def _transform_source(name: str, source: DataFrame) -> DataFrame:
    return _SOURCE_TRANSFORMS[name](source) if name in _SOURCE_TRANSFORMS else source


def _ingest_source(
    lake: Lake, name: str, read: Callable[[], DataFrame], replace_schema: bool
) -> IngestionResult:
    table = lake.table(BRONZE, name)
    source_rows = None
    try:
        if table.written_by() != lake.run_id:
            source = read()
            _require_columns(source, required_columns(name))
            rows = _transform_source(name, source)
            observation = Observation()
            if table.is_complete():
                _require_columns(rows, table.read().columns)
            table.overwrite(
                rows.observe(observation, count("*").alias("rows")),
                replace_schema or name in _SOURCE_TRANSFORMS,
            )
            source_rows = observation.get["rows"]
        ingested = table.read()
        return IngestionResult(
            name, OK, source_rows, ingested.count(), len(ingested.columns)
        )
    except Exception as error:
        log.warning("Source %s did not land: %s", name, error)
        return IngestionResult(
            name, ERROR, error=f"{type(error).__name__}: {error}".splitlines()[0]
        )


def ingest(
    lake: Lake, sources: Manifest, replace_schema: bool = False
) -> list[IngestionResult]:
    """Ingest every source with all its columns, overwriting its Bronze table, and read it back for counts.

    A failed source keeps its last good table and does not block the others. A source missing a required or existing
    column is rejected. So is any other schema change to a relational table, unless `replace_schema` is set.
    """
    tasks = (
        partial(_ingest_source, lake, name, read, replace_schema)
        for name, read in sources.items()
    )
    return run_concurrently(lake.spark, tasks)


def ingest_or_raise(
    lake: Lake, sources: Manifest, replace_schema: bool = False
) -> list[IngestionResult]:
    """Run `ingest` and raise if any source failed, so downstream jobs never use stale or missing data."""
    results = ingest(lake, sources, replace_schema)
    failures = [
        f"{result.table_name} ({result.error})"
        for result in results
        if result.status == ERROR
    ]
    if failures:
        raise IngestionError(f"Sources did not land: {'; '.join(failures)}")
    return results


def build_ingestion_report(
    spark: SparkSession, results: Iterable[IngestionResult]
) -> DataFrame:
    """Return the ingestion results as a DataFrame."""
    schema = "table_name string, status string, source_rows bigint, landed_rows bigint, column_count int, error string"
    return create_small_dataframe(spark, results, schema)


def _profile_column(rows: DataFrame, column: str) -> tuple[int | None, int | None]:
    if column not in rows.columns:
        return None, None
    return tuple(rows.agg(count(f"`{column}`"), count_distinct(f"`{column}`")).first())


def _ingest_with_drift_report(
    lake: Lake, name: str, read: Callable[[], DataFrame]
) -> list[tuple]:
    source = read()
    existing_columns = lake.read(BRONZE, name).columns
    incoming_columns = _transform_source(name, source).columns
    status = _ingest_source(lake, name, lambda: source, replace_schema=True).status
    changes = dict.fromkeys(existing_columns, "missing") | {
        column: "kept" if column in existing_columns else "added"
        for column in incoming_columns
    }
    stored = lake.read(BRONZE, name)
    profiles = run_concurrently(
        lake.spark, (partial(_profile_column, stored, column) for column in changes)
    )
    return [
        (name, *change, status, *profile)
        for change, profile in zip(changes.items(), profiles)
    ]


def ingest_with_schema_evolution(lake: Lake, sources: Manifest) -> DataFrame:
    """Overwrite existing Bronze tables, allowing new columns, and report drift for every column in either schema.

    A column's `change` is `kept`, `added` or `missing`. Its counts come from the stored table after ingestion.
    """
    reports = run_concurrently(
        lake.spark,
        (
            partial(_ingest_with_drift_report, lake, name, read)
            for name, read in sources.items()
        ),
    )
    base_schema = "table_name string, column_name string, change string, status string"
    rows = [row for report in reports for row in report]
    return create_small_dataframe(
        lake.spark, rows, f"{base_schema}, filled_rows bigint, distinct_values bigint"
    )


def extract_table(lake: Lake, database: Database, name: str, table: str) -> DataFrame:
    """Ingest the relational source `name` from a database `table`, and reconcile the row count with the database."""
    [result] = ingest_or_raise(lake, {name: partial(database.read_source, name, table)})
    expected_count = database.count(table)
    if result.landed_rows != expected_count:
        raise IngestionError(
            f"{table} has {expected_count} rows but {result.landed_rows} landed; was it changing?"
        )
    return lake.read(BRONZE, name)


def set_aside_broken_lines(lake: Lake, name: str, collection: Collection) -> DataFrame:
    """Quarantine an export's malformed lines in `<name>_rechazos` and return the valid documents."""
    lake.build(BRONZE, f"{name}_rechazos", lambda: collection.broken_lines)
    return collection.documents


def ingest_collection(lake: Lake, name: str, collection: Collection) -> DataFrame:
    """Ingest one exported collection, quarantining malformed lines, and return its Bronze table."""
    ingest_or_raise(
        lake, {name: partial(set_aside_broken_lines, lake, name, collection)}
    )
    return lake.read(BRONZE, name)


def build_export_manifest(lake: Lake, export_dir: str) -> Manifest:
    """Build a manifest that reads both collections from JSON Lines files in `<export_dir>/<collection>`.

    Malformed lines are quarantined on read.
    """

    def read(name: str) -> DataFrame:
        return set_aside_broken_lines(
            lake, name, scan_export(lake.spark, f"{export_dir}/{name}", name)
        )

    return {name: partial(read, name) for name in DOCUMENT_SCHEMAS}
