"""End-to-end CLI tests on the edge-case source data."""

from __future__ import annotations

import pytest

from chubasco.cli import main, discover_queries
from chubasco.dashboard.sql import CUBE, WEEKEND_SALES_BY_SIZE_AND_CHANNEL
from chubasco.quality.sql import LOCATION_PROBLEMS
from chubasco.sources.lake import SILVER
from chubasco.streaming import sales
from chubasco.streaming.batches import read_appended_rows
from chubasco.streaming.sql import ENRICHED_LINES
from tests.compare import assert_matches_sql
from tests.sample_sources import build_edge_case_tables, write_rows


def test_refresh_then_report_and_stream_on_the_same_lake(
    spark, lake, odd_dir, tmp_path
):
    assert main(["audit", "--lake", lake.root]) == 1
    assert main(["refresh", "--lake", lake.root, "--sources", odd_dir]) == 0

    output_path = str(tmp_path / "measures")
    measure_args = "sales mean_rainfall --by tamano_id tipo_compra_nombre --where dia_semana in [1,7]".split()
    assert (
        main(["measure", *measure_args, "--lake", lake.root, "--output", output_path])
        == 0
    )
    assert_matches_sql(
        spark.read.parquet(output_path), odd_dir, WEEKEND_SALES_BY_SIZE_AND_CHANNEL
    )

    output_path = str(tmp_path / "cube")
    assert main(["report", "cube", "--lake", lake.root, "--output", output_path]) == 0
    assert_matches_sql(spark.read.parquet(output_path), odd_dir, CUBE)

    write_rows(
        tmp_path / "inbox" / "ticket" / "lines.parquet",
        "ticket",
        build_edge_case_tables()["ticket"],
    )
    assert (
        main(
            [
                "stream",
                "enriched_sales",
                "--lake",
                lake.root,
                "--inbox",
                str(tmp_path / "inbox"),
            ]
        )
        == 0
    )
    assert_matches_sql(
        read_appended_rows(lake.table(SILVER, sales.ENRICHED_TABLE)),
        odd_dir,
        ENRICHED_LINES,
    )


def test_query_writes_full_result(spark, odd_dir, tmp_path):
    output_path = str(tmp_path / "problems")
    assert (
        main(
            [
                "query",
                "location_validation",
                "--sources",
                odd_dir,
                "--output",
                output_path,
            ]
        )
        == 0
    )
    assert_matches_sql(spark.read.parquet(output_path), odd_dir, LOCATION_PROBLEMS)


def test_list_prints_every_query_with_description(capsys):
    assert main(["list"]) == 0
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert (
        descriptions.keys() == discover_queries().keys()
        and "None" not in descriptions.values()
    )


def test_refresh_requires_all_sources():
    with pytest.raises(SystemExit):
        main(["refresh", "--lake", "unused", "--documents", "exports"])
