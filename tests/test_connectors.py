"""Tests for reading databases and document exports. The malformed lines are synthetic."""

from __future__ import annotations

import uuid

import pytest

from chubasco.layers import bronze
from chubasco.sources.documents import (
    connector_manifest,
    scan_documents,
    scan_packed_documents,
)
from chubasco.sources.lake import BRONZE
from tests.compare import assert_rows

SENSOR_LINES = [
    '{"_id": "a", "id": 9007199254740993, "name": " \\"Sur\\" "}',
    '{"id": 2, "ubicacion": ""}',
    "",
    "{}",
]
MALFORMED_LINES = ['{"id": 3, "name": "cut o', "not a document", "[1, 2]"]


def _write_export(export_dir, lines: list[str]) -> str:
    export_dir.mkdir(exist_ok=True)
    (export_dir / "export.json").write_text("\n".join(lines))
    return str(export_dir)


def test_schema_is_union_of_document_fields(spark, tmp_path):
    collection = scan_documents(
        spark, _write_export(tmp_path, SENSOR_LINES + MALFORMED_LINES)
    )
    assert collection.documents.columns == ["_id", "id", "name", "ubicacion"]
    assert_rows(
        collection.documents,
        [("a", 2**53 + 1, ' "Sur" ', None), (None, 2, None, ""), (None,) * 4],
    )
    assert_rows(collection.broken_lines, [(line,) for line in MALFORMED_LINES])


def test_packed_documents_are_read_as_key_value_pairs(spark, tmp_path):
    lines = [
        '{"_id": {"$oid": "65c8"}, "id;valor": "1;2", "nota": null, "firmware": 2.5}',
        '{"_id": "b"}',
    ]
    collection = scan_packed_documents(
        spark, _write_export(tmp_path, lines + MALFORMED_LINES)
    )
    documents = {
        row[0]: [tuple(field) for field in row[1]]
        for row in collection.documents.collect()
    }
    assert documents == {
        "65c8": [("id;valor", "1;2"), ("nota", None), ("firmware", "2.5")],
        "b": [],
    }
    assert_rows(collection.broken_lines, [(line,) for line in MALFORMED_LINES])


def test_export_ingestion_quarantines_malformed_lines(spark, lake, tmp_path):
    _write_export(tmp_path / "ubicacion_sensores", SENSOR_LINES + MALFORMED_LINES)
    _write_export(tmp_path / "sensor_eventos", ['{"_id": "a", "id;valor": "1;2"}'])
    results = bronze.ingest_or_raise(
        lake, bronze.build_export_manifest(lake, str(tmp_path))
    )
    assert [(result.landed_rows, result.column_count) for result in results] == [
        (3, 4),
        (1, 4),
    ]
    assert_rows(lake.read(BRONZE, "sensor_eventos"), [("1", None, "2", None)])
    assert_rows(
        lake.read(BRONZE, "ubicacion_sensores_rechazos"),
        [(line,) for line in MALFORMED_LINES],
    )


def test_bronze_ingests_from_column_per_field_connector(spark, lake, tmp_path):
    path = _write_export(
        tmp_path / "events",
        ['{"_id": "a", "id;valor": "1;2", "v1.0": 7}', '{"_id": "b", "fecha": "x"}'],
    )
    bronze.ingest_or_raise(
        lake, connector_manifest(spark, "json", {"sensor_eventos": {"path": path}})
    )
    assert_rows(
        lake.read(BRONZE, "sensor_eventos"),
        [("1", None, "2", None), (None, None, None, "x")],
    )
