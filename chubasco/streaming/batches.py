"""Shared streaming helpers: reading an inbox directory, processing micro-batches, and appending idempotently."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter

from chubasco.runtime import scratch_scope
from chubasco.sources.lake import Lake, Table, repartition_for_write
from chubasco.sources.tables import SCHEMAS

BATCH = "batch"
BATCHES_PER_PARTITION = 1000


def read_inbox(
    spark: SparkSession, inbox: str, name: str, bytes_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files under `<inbox>/<name>`, splitting any backlog into batches of `bytes_per_batch`."""
    rate_limits = {"maxBytesPerTrigger": bytes_per_batch} if bytes_per_batch else {}
    return (
        spark.readStream.schema(SCHEMAS[name])
        .options(recursiveFileLookup=True, **rate_limits)
        .parquet(f"{inbox}/{name}")
    )


def for_each_batch(
    stream: DataFrame,
    lake: Lake,
    job_name: str,
    process_batch: Callable[[DataFrame, int], None],
) -> DataStreamWriter:
    """Build a `foreachBatch` writer that checkpoints in the lake. The caller sets a trigger and calls `start()`."""

    def process_with_cleanup(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            process_batch(batch, batch_id)

    return stream.writeStream.foreachBatch(process_with_cleanup).option(
        "checkpointLocation", f"{lake.root}/checkpoints/{job_name}"
    )


def append_batch(table: Table, rows: DataFrame, batch: int) -> None:
    """Append rows idempotently, partitioned by batch ID. A replayed batch overwrites its own partition."""
    table.replace_partitions(rows.withColumn(BATCH, lit(batch).cast("bigint")), BATCH)


def read_appended_rows(table: Table) -> DataFrame:
    """Read all appended rows, without the batch ID column."""
    return table.read().drop(BATCH)


def compact(table: Table, batches_per_partition: int = BATCHES_PER_PARTITION) -> int:
    """Atomically compact consecutive batch partitions into fewer files, and return the number of partitions merged.

    Ranges that already consist of one partition are neither read nor written. The latest batch is excluded because
    it may be replayed. The stream must not be running.
    """
    if batches_per_partition < 1:
        raise ValueError("A partition must hold at least one batch.")
    completed_batches = sorted(map(int, table.partitions(BATCH)))[:-1]
    partition_counts = Counter(
        batch // batches_per_partition for batch in completed_batches
    )
    to_compact = {
        str(batch)
        for batch in completed_batches
        if partition_counts[batch // batches_per_partition] > 1
    }
    if to_compact:
        df = table.read(to_compact.__contains__).withColumn(
            BATCH, col(BATCH) - col(BATCH) % batches_per_partition
        )
        table.replace_partitions(
            repartition_for_write(df, BATCH), BATCH, clear=to_compact
        )
    return len(to_compact)


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all available data, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()
