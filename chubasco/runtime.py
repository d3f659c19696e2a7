"""Spark runtime utilities: shared scratch storage, materialization of intermediate results and concurrent actions."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import broadcast, count, expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chubasco.files import HadoopDirectory

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# A lookup is broadcast only if its measured size is within both thresholds.
BROADCAST_ROWS = 1_000_000
BROADCAST_BYTES = 128 * 2**20

_ROWS_PER_TASK = 5_000_000

type Plan = Callable[[], DataFrame]

_scratch_scope: ContextVar[list[HadoopDirectory] | None] = ContextVar(
    "scratch_scope", default=None
)


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session is running in local mode."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory, which is shared by all executors and survives executor loss.

    On a cluster, set it with `spark.checkpoint.dir`. Local mode falls back to a temporary directory.
    """
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="chubasco-"))
        checkpoint_dir = spark.sparkContext.getCheckpointDir()
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{get_shared_folder(spark)}/chubasco/{label}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch tables that `materialize` created inside the block. Use in long-running jobs."""
    scratch_dirs: list[HadoopDirectory] = []
    token = _scratch_scope.set(scratch_dirs)
    try:
        yield
    finally:
        _scratch_scope.reset(token)
        for scratch_dir in scratch_dirs:
            scratch_dir.remove()


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to a scratch table and return a DataFrame that reads it.

    This truncates the lineage in a way that survives executor loss. It also gives the optimizer accurate size
    statistics and gives the result its own exchange in a later join, which adaptive query execution (AQE) needs to
    handle skew on the other side. The table is deleted when the application or the enclosing `scratch_scope` exits.
    """
    spark = rows.sparkSession
    scratch_dir = HadoopDirectory(spark, new_scratch_path(spark, "rows"))
    rows.write.mode("errorifexists").parquet(scratch_dir.path)
    if (scratch_dirs := _scratch_scope.get()) is None:
        scratch_dir.remove_at_exit()
    else:
        scratch_dirs.append(scratch_dir)
    return spark.read.schema(rows.schema).parquet(scratch_dir.path)


def materialize_and_clean_up(spark: SparkSession, build: Plan) -> DataFrame:
    """Materialize the result of `build` and delete its intermediate files.

    Intermediate scratch tables are deleted at the end. Shuffle files are deleted after each step, not on JVM GC.
    """
    outer_context = copy_context()
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        with scratch_scope():
            return outer_context.run(materialize, build())
    finally:
        if previous_setting != "true":
            spark.conf.set(_SHUFFLE_CLEANUP, previous_setting)


def materialize_observed(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `rows` and evaluate the aggregates in `metrics` in the same pass."""
    observation = Observation()
    observed = rows.observe(
        observation, *(metric.alias(name) for name, metric in metrics.items())
    )
    return materialize(observed), observation.get


def materialize_counted(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize `rows` and compute the row count in the same pass."""
    df, metrics = materialize_observed(rows, rows=count("*"))
    return df, metrics["rows"]


def materialize_lookup(rows: DataFrame) -> DataFrame:
    """Materialize a flat-schema lookup table for the right side of joins, with a broadcast hint if it is small.

    Larger lookups use a shuffle join, where AQE splits skewed partitions on the left side.
    """
    string_sizes = [
        f"coalesce(octet_length({name}), 0)"
        for name, dtype in rows.dtypes
        if dtype == "string"
    ]
    row_bytes = " + ".join([f"{8 * (len(rows.columns) + 1)}L", *string_sizes])
    df, metrics = materialize_observed(
        rows, rows=expr("count(*)"), bytes=expr(f"coalesce(sum({row_bytes}), 0)")
    )
    return (
        broadcast(df)
        if metrics["rows"] <= BROADCAST_ROWS and metrics["bytes"] <= BROADCAST_BYTES
        else df
    )


def run_concurrently[T](
    spark: SparkSession, jobs: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order.

    This lets small jobs use the cores that a large one leaves idle. All jobs finish before any exception is raised.
    """
    jobs = [inheritable_thread_target(spark)(job) for job in jobs]
    with ThreadPoolExecutor(max_workers=max(1, len(jobs))) as pool:
        futures = [pool.submit(copy_context().run, job) for job in jobs]
    return [future.result() for future in futures]


def materialize_all(spark: SparkSession, *plans: Plan) -> list[DataFrame]:
    """Build and materialize independent plans concurrently."""
    return run_concurrently(
        spark, (lambda plan=plan: materialize(plan()) for plan in plans)
    )


def run_with_lookups[T](
    spark: SparkSession, job: Callable[[], T], *plans: Plan
) -> list[T | DataFrame]:
    """Run `job` concurrently with `materialize_lookup` on each plan. Return the job's result, then the lookups."""
    return run_concurrently(
        spark, [job, *(lambda plan=plan: materialize_lookup(plan()) for plan in plans)]
    )


def repartition_if_small(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition across all cores if a scan would leave most of them idle. Larger scans and streams are unchanged."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    if rows.isStreaming or 4 * rows.rdd.getNumPartitions() > parallelism:
        return rows
    return rows.repartition(parallelism, *keys)


def estimate_task_count(spark: SparkSession, rows: int) -> int:
    """Estimate the task count for a stage that expands to `rows` rows, since Spark sizes tasks by input only."""
    return max(spark.sparkContext.defaultParallelism, rows // _ROWS_PER_TASK)


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from a few status or parameter rows, using Arrow to avoid starting Python workers."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )
