"""SparkSession factory with defaults tuned for these jobs. The jobs also run in any other session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

from chubasco.runtime import is_local_mode

_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"

DEFAULT_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Optimize skewed joins even if that adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A refresh has several hundred stages, which exceeds the default codegen cache size.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every column expression makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Per-session class loaders try a remote lookup first for every class that generated code references.
    "spark.sql.artifact.isolation.enabled": "false",
    # Adaptive query execution regenerates the plan description after every stage.
    "spark.sql.ui.explainMode": "simple",
    # For a local-mode JVM launched by this process, which also runs the tasks. `spark-submit` launches its own.
    "spark.driver.extraJavaOptions": "-XX:+IgnoreUnrecognizedVMOptions -XX:+UseParallelGC -XX:+UseTransparentHugePages",
    "spark.ui.enabled": "false",
}


def get_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. The master and resources come from `spark-submit` or from `settings`."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map={**DEFAULT_SETTINGS, **(settings or {})})
        .getOrCreate()
    )
    sc = spark.sparkContext
    if is_local_mode(spark) and not sc.getConf().contains(_SHUFFLE_PARTITIONS_SETTING):
        spark.conf.set(_SHUFFLE_PARTITIONS_SETTING, sc.defaultParallelism)
    return spark
