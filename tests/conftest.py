"""Shared fixtures for the Spark session and source data directories."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from chubasco import runtime
from chubasco.session import DEFAULT_SETTINGS, get_session
from chubasco.sources.lake import Lake
from tests.sample_sources import build_edge_case_tables, write_sources


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    spark_dir = tmp_path_factory.mktemp("spark")
    # Test inputs are too small to justify the overhead of the JVM's optimizing JIT compiler.
    java_options = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m "
    java_options += DEFAULT_SETTINGS["spark.driver.extraJavaOptions"]
    session = get_session(
        "chubasco tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": f"{java_options} -Dderby.stream.error.file={spark_dir / 'derby.log'}",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(spark_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
            # Fail any test whose join degenerates into a Cartesian product.
            "spark.sql.crossJoin.enabled": "false",
            # DST starts in this zone on the last day of the data, which must not shift any wall-clock timestamp.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory, spark: SparkSession) -> str:
    return write_sources(tmp_path_factory.mktemp("odd"), build_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory, spark: SparkSession) -> str:
    return write_sources(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def lake(spark: SparkSession, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Yield a function that overrides a Spark config value for the duration of the test."""
    original_conf: dict[str, str | None] = {}

    def set_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.unset(key)
        if value is not None:
            spark.conf.set(key, value)


@pytest.fixture
def large_cluster(configure, monkeypatch: pytest.MonkeyPatch) -> None:
    """Disable broadcast joins and partition coalescing so small tables get the query plans of large ones."""
    monkeypatch.setattr(runtime, "BROADCAST_ROWS", -1)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
