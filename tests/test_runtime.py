"""Tests for scratch tables, broadcast size limits and concurrent Spark actions."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from chubasco import runtime


def _input_dir(rows) -> Path:
    return Path(urlparse(rows.inputFiles()[0]).path).parent


def test_scratch_tables_are_written_to_shared_folder(spark):
    assert _input_dir(runtime.materialize(spark.range(3))).is_relative_to(
        urlparse(runtime.get_shared_folder(spark)).path
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_shared_folder(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=runtime.CHECKPOINT_SETTING):
        runtime.get_shared_folder(session)


def test_scratch_scope_removes_only_its_own_tables(spark):
    outer_dir = _input_dir(runtime.materialize(spark.range(1)))
    with runtime.scratch_scope():
        [scoped_dir] = map(
            _input_dir, runtime.materialize_all(spark, lambda: spark.range(1))
        )
        assert scoped_dir.exists()
    assert outer_dir.exists() and not scoped_dir.exists()


@pytest.mark.parametrize(
    "rows, width, is_broadcast", [(10, 10, True), (11, 10, False), (10, 1000, False)]
)
def test_lookup_is_broadcast_only_within_row_and_byte_limits(
    spark, monkeypatch, capsys, rows, width, is_broadcast
):
    monkeypatch.setattr(runtime, "BROADCAST_ROWS", 10)
    monkeypatch.setattr(runtime, "BROADCAST_BYTES", 1000)
    runtime.materialize_lookup(
        spark.range(rows).selectExpr("id", f"repeat('x', {width}) AS text")
    ).explain(extended=True)
    assert ("strategy=broadcast" in capsys.readouterr().out) == is_broadcast


def test_run_concurrently_waits_for_all_jobs_before_raising(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        runtime.run_concurrently(
            spark, [lambda: 1 / 0, lambda: counts.append(spark.range(5).count())]
        )
    assert counts == [5]


def test_materialize_and_clean_up_keeps_result_and_removes_intermediates(spark):
    intermediate_dfs = []

    def build():
        intermediate_dfs.append(runtime.materialize(spark.range(4)))
        return intermediate_dfs[0].filter("id > 1")

    assert (
        runtime.materialize_and_clean_up(spark, build).count() == 2
        and not _input_dir(intermediate_dfs[0]).exists()
    )
