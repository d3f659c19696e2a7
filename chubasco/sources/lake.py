"""Data lake storage: one directory per table, under `<root>/<layer>/<table>`.

Writes never modify the files of the current version. Each table alternates between two version slots, as does each of
its partitions. New data is written to the inactive slot, and a small commit marker then makes that slot active. If a
job fails at any point, the next reader sees either all of the old rows or all of the new ones.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Collection
from dataclasses import asdict, dataclass, field, replace
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import coalesce, col, collect_set, expr, lit
from pyspark.sql.types import StructType

from chubasco.files import HadoopDirectory
from chubasco.runtime import new_scratch_path, scratch_scope

BRONZE, SILVER, GOLD = "bronze", "silver", "gold"

# Commit markers alternate too, so a partially written marker leaves the previous commit in effect.
_COMMIT_MARKERS = ("_COMPLETE_0", "_COMPLETE_1")
_VERSION_SLOTS = ("a", "b")
_VERSION_COLUMN = "_turn"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Sale lines are stored in three layers and a published copy, each with two version slots, so good compression pays off.
_COMPRESSION = "zstd"

# A dictionary of invoice numbers overflows the CPU caches and compresses worse than plain encoding, so dictionary
# encoding is limited to low-cardinality columns. Spark never reads the size statistics.
_ENCODING = {
    "parquet.dictionary.page.size": 64 * 2**10,
    "parquet.size.statistics.enabled": False,
    "parquet.compression.codec.zstd.level": 1,
}


class SchemaMismatch(ValueError):
    """Raised when the given schema or partitioning differs from the table's."""


class IncompleteTable(FileNotFoundError):
    """Raised when a table has no committed write."""


@dataclass(frozen=True)
class _CommitMetadata:
    """Metadata of a commit. `side` is the table's active slot; `turns` maps partition value strings to active slots."""

    serial: int
    run: str
    side: str
    schema: dict[str, Any]
    partition_by: str | None
    turns: dict[str, int]


def partition_path_value(value: Column) -> Column:
    """Format a partition value as it appears in the partition's directory name."""
    return coalesce(value.cast("string"), lit(_NULL_PARTITION))


@dataclass(frozen=True)
class Table:
    """A file-based table with atomic writes. Supports one writer at a time."""

    spark: SparkSession
    path: str
    format: str
    run_id: str

    @property
    def folder(self) -> HadoopDirectory:
        """The table's root directory, used for marker files."""
        return HadoopDirectory(self.spark, self.path)

    def written_by(self) -> str | None:
        """Return the run ID of the latest commit, or None if there is no commit."""
        commit = self._last_receipt()
        return commit and commit.run

    def is_complete(self) -> bool:
        """Return whether any write has been committed."""
        return self.written_by() is not None

    def location(self) -> str:
        """Return the path of the active slot. If the table is unpartitioned, any Spark reader can load it."""
        return f"{self.path}/{self._receipt().side}"

    def partitions(self, partition_by: str) -> list[str]:
        """Return the table's partition values as strings, without listing data files."""
        commit = self._receipt()
        self._require_partitioning(commit, partition_by)
        return list(commit.turns)

    def read(self, partition_filter: Callable[[str], bool] | None = None) -> DataFrame:
        """Read the table with the schema it was written with, even if it is empty.

        `partition_filter` is a predicate on partition value strings. Files in pruned partitions are never listed.
        """
        commit = self._receipt()
        schema = StructType.fromJson(commit.schema)
        slot_path = f"{self.path}/{commit.side}"
        reader = self.spark.read.format(self.format).schema(schema)
        if commit.partition_by is None:
            return reader.load(slot_path)
        selected = filter(partition_filter, commit.turns)
        paths = [
            f"{slot_path}/{commit.partition_by}={value}/{_VERSION_COLUMN}={commit.turns[value]}"
            for value in selected
        ]
        df = reader.option("basePath", slot_path).load(paths)
        return df.select(*(f"`{name}`" for name in schema.names))

    def overwrite(
        self,
        df: DataFrame,
        replace_schema: bool = False,
        partition_by: str | None = None,
    ) -> None:
        """Overwrite the table. Changes to column names or types are rejected unless `replace_schema` is set."""
        unexpected = [
            name
            for name in self.folder.entries()
            if name not in _VERSION_SLOTS and not name.startswith(("_", "."))
        ]
        if unexpected:
            raise FileExistsError(
                f"{self.path} holds files that are not part of a table, such as {unexpected[0]}."
            )
        previous = self._last_receipt()
        if previous and not replace_schema:
            self._require_same_columns(previous, df)
        serial, slot = (
            (previous.serial + 1, _VERSION_SLOTS[previous.side == _VERSION_SLOTS[0]])
            if previous
            else (0, _VERSION_SLOTS[0])
        )
        commit = _CommitMetadata(
            serial, self.run_id, slot, df.schema.jsonValue(), partition_by, {}
        )
        self._sign(replace(commit, turns=self._save(df, commit, "static")))

    def replace_partitions(
        self, df: DataFrame, partition_by: str, clear: Collection[str] = ()
    ) -> None:
        """Overwrite the partitions present in `df` and clear those listed in `clear`, creating the table if needed.

        `df` may be derived from this table.
        """
        if not (previous := self._last_receipt()):
            self.overwrite(df, partition_by=partition_by)
            return
        self._require_partitioning(previous, partition_by)
        self._require_same_columns(previous, df)
        retained_slots = {
            value: slot for value, slot in previous.turns.items() if value not in clear
        }
        partition_slots = retained_slots | self._save(df, previous, "dynamic")
        self._sign(
            replace(
                previous,
                serial=previous.serial + 1,
                run=self.run_id,
                turns=partition_slots,
            )
        )

    def _last_receipt(self) -> _CommitMetadata | None:
        commits = (
            _CommitMetadata(**content)
            for content in map(self.folder.read_marker, _COMMIT_MARKERS)
            if content
        )
        return max(commits, key=lambda commit: commit.serial, default=None)

    def _receipt(self) -> _CommitMetadata:
        if not (commit := self._last_receipt()):
            raise IncompleteTable(f"{self.path} is absent or only partly written.")
        return commit

    def _sign(self, commit: _CommitMetadata) -> None:
        self.folder.write_marker(_COMMIT_MARKERS[commit.serial % 2], asdict(commit))

    def _require_partitioning(self, commit: _CommitMetadata, partition_by: str) -> None:
        if commit.partition_by != partition_by:
            raise SchemaMismatch(f"{self.path} is not partitioned by {partition_by}.")

    def _require_same_columns(self, commit: _CommitMetadata, df: DataFrame) -> None:
        stored_dtypes = {
            column.name: column.dataType.simpleString()
            for column in StructType.fromJson(commit.schema)
        }
        if stored_dtypes != dict(df.dtypes):
            raise SchemaMismatch(
                f"{self.path} holds {stored_dtypes}, not {dict(df.dtypes)}."
            )

    def _save(
        self, df: DataFrame, commit: _CommitMetadata, overwrite_mode: str
    ) -> dict[str, int]:
        """Write to the commit's table slot, using each partition's inactive slot. Return the partition slots written."""
        slot_path = f"{self.path}/{commit.side}"
        options = {
            "mode": "overwrite",
            "partitionOverwriteMode": overwrite_mode,
            "compression": _COMPRESSION,
            **_ENCODING,
        }
        if commit.partition_by is None:
            df.write.save(slot_path, self.format, **options)
            return {}
        partition_value = partition_path_value(col(commit.partition_by))
        observation = Observation()
        # Build one SQL expression for all partitions: `isin` would make several JVM calls per value.
        slot_zero_values = ", ".join(
            f"'{name}'" for name, slot in commit.turns.items() if slot == 0
        )
        inactive_slot = expr(
            f"int({_VERSION_COLUMN} IN ({slot_zero_values}))"
            if slot_zero_values
            else "0"
        )
        df = df.withColumn(_VERSION_COLUMN, partition_value).withColumn(
            _VERSION_COLUMN, inactive_slot
        )
        options["partitionBy"] = [commit.partition_by, _VERSION_COLUMN]
        if overwrite_mode == "static" and (commit.partition_by, "date") in df.dtypes:
            # Static overwrite clears the slot and dates appear verbatim in directory names, so skip observing every row.
            df.write.save(slot_path, self.format, **options)
            written = [
                name.partition("=")[2]
                for name in HadoopDirectory(self.spark, slot_path).entries()
                if "=" in name
            ]
        else:
            df.observe(
                observation, collect_set(partition_value).alias("values")
            ).write.save(slot_path, self.format, **options)
            written = observation.get["values"]
        if not all(re.fullmatch(r"[\w.+-]+", name) for name in written):
            raise ValueError(
                f"The values of {commit.partition_by} must be dates, numbers or plain words."
            )
        return {name: int(commit.turns.get(name) == 0) for name in written}


def repartition_for_write(df: DataFrame, partition_by: str) -> DataFrame:
    """Rebalance for a partitioned write: one file for a small partition, several tasks for a large one."""
    return df.hint("rebalance", partition_by)


@dataclass(frozen=True)
class Lake:
    """The tables under a root directory, scoped to one pipeline run.

    A new `Lake` starts a new run and rebuilds every table it is asked to build. Pass the `run_id` of an
    interrupted run to resume that run instead.
    """

    spark: SparkSession
    root: str
    format: str = "parquet"
    run_id: str = field(default_factory=lambda: uuid.uuid4().hex)

    def table(self, layer: str, name: str) -> Table:
        """Return a handle to table `name` in `layer`. The table need not exist yet."""
        return Table(
            self.spark, f"{self.root}/{layer}/{name}", self.format, self.run_id
        )

    def read(self, layer: str, name: str) -> DataFrame:
        """Read a committed table."""
        return self.table(layer, name).read()

    def build(
        self,
        layer: str,
        name: str,
        build_df: Callable[[], DataFrame],
        partition_by: str | None = None,
    ) -> DataFrame:
        """Overwrite a table's data and schema, unless this run has already written it, and read it back."""
        table = self.table(layer, name)
        if table.written_by() != self.run_id:
            with scratch_scope():
                df = (
                    repartition_for_write(build_df(), partition_by)
                    if partition_by
                    else build_df()
                )
                table.overwrite(df, replace_schema=True, partition_by=partition_by)
        return table.read()


def create_temp_lake(spark: SparkSession) -> Lake:
    """Create an empty, isolated lake in the cluster's shared scratch directory."""
    return Lake(spark, new_scratch_path(spark, "lake"))
