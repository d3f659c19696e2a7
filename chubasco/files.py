"""Directory and JSON marker file utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import json
from typing import Any

from pyspark.sql import SparkSession


class HadoopDirectory:
    """A directory on local disk, HDFS or an object store, accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._to_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._to_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _child(self, name: str):
        return self._to_path(f"{self.path}/{name}")

    def exists(self, name: str = "") -> bool:
        """Return whether the directory, or the entry `name` within it, exists."""
        return self._files.exists(self._child(name))

    def entries(self) -> list[str]:
        """Return the directory's entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return [
            status.getPath().getName()
            for status in self._files.listStatus(self._child(""))
        ]

    def read_marker(self, name: str) -> dict[str, Any]:
        """Read a marker file. Return an empty dict if it is missing or was truncated by an interrupted write."""
        if not self.exists(name):
            return {}
        stream = self._files.open(self._child(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        except json.JSONDecodeError:
            return {}
        finally:
            stream.close()

    def write_marker(self, name: str, content: dict[str, Any]) -> None:
        """Create or overwrite a marker file."""
        stream = self._files.create(self._child(name), True)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()

    def remove(self) -> None:
        """Recursively delete a temporary directory created by this run."""
        self._files.delete(self._child(""), True)

    def remove_at_exit(self) -> None:
        """Mark a temporary directory created by this run for deletion on application exit."""
        self._files.deleteOnExit(self._child(""))
