"""Exactly-once merging of change batches into a partitioned, file-based table."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_set, expr
from pyspark.sql.types import StructType

from chubasco.runtime import materialize_observed, create_small_dataframe
from chubasco.sources.lake import Table, repartition_for_write, partition_path_value

PARTITION_COLUMN = "part"
DELETED_COLUMN = "deleted"

_MERGED = "_merged"


def id_range_partition(
    id_column: str, min_bits: int = 20, leading_bits: int = 12
) -> Column:
    """Return a range partition expression for roughly sequential ids, so recent batches touch few partitions.

    The partition value is the first id in a range of about a million. Ranges never wrap, so old partitions stop
    growing. Far from zero, ranges widen to at most 1/2048 of their first id, to avoid one partition per outlier id.
    """
    bits = f"greatest({min_bits}, length(bin(if({id_column} < 0, ~{id_column}, {id_column}))) - {leading_bits})"
    return expr(f"shiftleft(shiftright({id_column}, {bits}), {bits})")


@dataclass(frozen=True)
class MergeTable:
    """A table with atomic merges that read and rewrite only the affected partitions.

    Merges are idempotent: every batch has an id, and a redelivered batch is skipped if already merged.
    """

    table: Table
    schema: str
    partition: Column

    def read(self, partition_filter: Callable[[str], bool] | None = None) -> DataFrame:
        """Read the current rows (empty before the first merge). `partition_filter` receives each value as a string."""
        if not self.table.is_complete():
            return create_small_dataframe(self.table.spark, [], self.schema)
        return self.table.read(partition_filter).drop(PARTITION_COLUMN)

    def has_merged(self, batch_id: str) -> bool:
        """Return whether this batch has already been merged."""
        return self.table.written_by() == batch_id or self.table.folder.exists(
            f"{_MERGED}/{batch_id}"
        )

    def locate(self, changes: DataFrame) -> tuple[DataFrame, set[str]]:
        """Materialize `changes` as a scratch table and return it with the set of affected partitions."""
        changes, metrics = materialize_observed(
            changes, parts=collect_set(partition_path_value(self.partition))
        )
        return changes, set(metrics["parts"])

    def merge(
        self,
        batch_id: str,
        changes: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Overwrite the partitions affected by `changes` with `merge_fn(their existing rows, changes)`."""
        if self.has_merged(batch_id):
            return
        affected_partitions: set[str] = set()
        if self.table.is_complete():
            self._remember_latest()
            changes, affected_partitions = self.locate(changes)
        existing = self.read(affected_partitions.__contains__)
        self._replace(
            batch_id,
            repartition_for_write(
                self._partitioned(merge_fn(existing, changes)), PARTITION_COLUMN
            ),
            affected_partitions,
        )

    def rewrite(
        self, batch_id: str, df: DataFrame, affected_partitions: Collection[str]
    ) -> None:
        """Overwrite `affected_partitions` with `df`, with the same guarantees as `merge`.

        `df` is written without a shuffle, so each task should hold rows from only a few partitions.
        """
        if not self.has_merged(batch_id):
            self._remember_latest()
            self._replace(batch_id, self._partitioned(df), affected_partitions)

    def _remember_latest(self) -> None:
        """Mark the latest batch as merged. The commit record holds only that batch and is about to be overwritten."""
        if previous_batch_id := self.table.written_by():
            self.table.folder.write_marker(f"{_MERGED}/{previous_batch_id}", {})

    def _partitioned(self, df: DataFrame) -> DataFrame:
        return df.select(
            *StructType.fromDDL(self.schema).names,
            partition_path_value(self.partition).alias(PARTITION_COLUMN),
        )

    def _replace(
        self, batch_id: str, df: DataFrame, affected_partitions: Collection[str]
    ) -> None:
        replace(self.table, run_id=batch_id).replace_partitions(
            df, PARTITION_COLUMN, clear=affected_partitions
        )

    def upsert(
        self, batch_id: str, changes: DataFrame, key_columns: Sequence[str]
    ) -> None:
        """Upsert rows by `key_columns`. A change with `deleted` set to true is a tombstone that deletes its key."""

        def apply_changes(existing: DataFrame, changes: DataFrame) -> DataFrame:
            unchanged = existing.join(changes, list(key_columns), "left_anti")
            return unchanged.unionByName(
                changes.filter(~col(DELETED_COLUMN)).drop(DELETED_COLUMN)
            )

        self.merge(batch_id, changes, apply_changes)
