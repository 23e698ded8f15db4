"""Hadoop file system operations that Spark's readers and writers do not provide."""

from __future__ import annotations

import json
import re
import time
import uuid
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from typing import Any

from pyspark.sql import SparkSession

# By default, a file stream ignores files over a week older than the newest one, which would drop backlog data.
MAX_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}


class Files:
    """File system client that uses the Spark session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists."""
        return self._system.exists(self._path(path))

    def total_size(self, directory: str) -> int:
        """Return the total size in bytes of all files under a directory."""
        return self._system.getContentSummary(self._path(directory)).getLength()

    def names(self, directory: str, depth: int = 1) -> list[str]:
        """List relative paths ``depth`` levels below a directory, excluding hidden and metadata entries."""
        all_names = (
            status.getPath().getName()
            for status in self._system.listStatus(self._path(directory))
        )
        names = sorted(name for name in all_names if not name.startswith(("_", ".")))
        if depth == 1:
            return names
        return [
            f"{name}/{subpath}"
            for name in names
            for subpath in self.names(f"{directory}/{name}", depth - 1)
        ]

    def last_name(self, directory: str) -> str | None:
        """Return the last entry of :meth:`names` without fetching the rest, or None for an empty or missing directory."""
        escaped_dir = re.sub(r"[][*?{}\\]", r"\\\g<0>", directory)
        sorted_statuses = self._system.globStatus(self._path(f"{escaped_dir}/[!_.]*"))
        return sorted_statuses[-1].getPath().getName() if sorted_statuses else None

    def make_folder(self, directory: str) -> None:
        """Create a directory and its parents if they do not exist."""
        self._system.mkdirs(self._path(directory))

    def make_temporary_folder(
        self, parent: str, prefix: str, exit_stack: ExitStack | None = None
    ) -> str:
        """Create a unique directory that is deleted when ``exit_stack`` closes, or otherwise on application exit."""
        temp_dir = f"{parent}/{prefix}-{uuid.uuid4().hex}"
        hadoop_path = self._path(temp_dir)
        self._system.mkdirs(hadoop_path)
        self._system.deleteOnExit(hadoop_path)
        if exit_stack is not None:
            exit_stack.callback(self._system.cancelDeleteOnExit, hadoop_path)
            exit_stack.callback(self._system.delete, hadoop_path, True)
        return temp_dir

    @contextmanager
    def draft(self, directory: str) -> Iterator[str]:
        """Yield a staging path in ``directory`` that readers ignore. Data not committed by :meth:`adopt` is deleted."""
        with ExitStack() as exit_stack:
            yield f"{self.make_temporary_folder(directory, '_draft', exit_stack)}/rows"

    def adopt(self, staging_path: str, target_path: str) -> bool:
        """Commit staged data with a single rename. Return False if the target already exists."""
        if self.exists(target_path):
            return False
        if not self._system.rename(self._path(staging_path), self._path(target_path)):
            raise OSError(f"Could not move {staging_path} to {target_path}.")
        return True

    def date_in_order(self, paths: Sequence[str]) -> None:
        """Assign increasing modification times, then wait so that any file written afterwards is newer."""
        start_ms = time.time_ns() // 1_000_000
        for index, path in enumerate(paths):
            self._system.setTimes(self._path(path), start_ms + index, -1)
        time.sleep(max((start_ms + len(paths)) / 1000 - time.time(), 0))

    def read_json(self, path: str) -> Any:
        """Read and parse a small JSON file."""
        stream = self._system.open(self._path(path))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create_json(self, path: str, value: Any) -> bool:
        """Atomically create a small JSON file. Return False if the path already exists."""
        temp_path = self._path(f"{path.rpartition('/')[0]}/.draft-{uuid.uuid4().hex}")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(json.dumps(value).encode())
        finally:
            stream.close()
        is_created = not self.exists(path) and self._system.rename(
            temp_path, self._path(path)
        )
        if not is_created and not self.exists(path):
            raise OSError(f"Could not create {path}.")
        return is_created
