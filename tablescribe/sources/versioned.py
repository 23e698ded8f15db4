"""Versioned tables with atomic commits.

Spark's overwrite mode deletes the old data before the new data is complete, so a job that fails midway
leaves nothing to read. Here each write goes to a new directory and is committed by publishing a small
manifest of the active directories. Readers see a snapshot from before or after a write, never a
partial one. Superseded directories stay on disk, so in-flight reads are unaffected.
"""

from __future__ import annotations

import uuid
from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tablescribe.files import Files

_MANIFESTS_DIR = "_manifests"
_SMALL_PAGE_OPTIONS = {
    "parquet.page.row.count.limit": 200,
    "parquet.enable.dictionary": False,
}


class BatchId(NamedTuple):
    """Identifies a micro-batch of a streaming query."""

    query: str
    number: int

    def __str__(self) -> str:
        return f"{self.query}-{self.number}"


class ConcurrentRewriteError(RuntimeError):
    """Another job replaced the same rows first. Nothing was committed, so it is safe to retry."""


class _Manifest(NamedTuple):
    version: int
    folders: list[str]
    last_batches: dict[str, int]

    @property
    def name(self) -> str:
        return f"{self.version:012d}.json"

    def holds(self, batch: BatchId) -> bool:
        return batch.number <= self.last_batches.get(batch.query, -1)


_EMPTY_MANIFEST = _Manifest(0, [], {})


class VersionedTable:
    """A table of Parquet or JSON Lines files under ``location``, which need not exist yet.

    Concurrent writes are safe on file systems with atomic rename, such as HDFS. If ``lookup_key``
    is set, files are sorted by it and use small pages, so filters on that column can skip pages.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: str,
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
        file_format: str = "parquet",
        lookup_key: str | None = None,
    ) -> None:
        self._spark = spark
        self._location = location.rstrip("/")
        self._schema = StructType.fromDDL(schema)
        self._partition_by = list(partition_by)
        self._sort_by = list(sort_by)
        self._format = file_format
        self._lookup_key = lookup_key
        self._files = Files(spark, location)
        self._known = _EMPTY_MANIFEST

    def folders(self) -> list[str]:
        """List the active directories, relative to the table and oldest first. Each is one partition of one write."""
        return list(self._current().folders)

    def holds(self, batch: BatchId) -> bool:
        """Return whether the micro-batch has been committed."""
        return self._current().holds(batch)

    def sizes(self, folders: Collection[str]) -> list[int]:
        """Return the size in bytes of each given active directory."""
        return [self._files.total_size(path) for path in self.paths(folders)]

    def paths(self, folders: Collection[str] | None = None) -> list[str]:
        """Return the full paths of ``folders``, defaulting to all active directories."""
        return [
            f"{self._location}/{name}"
            for name in (self.folders() if folders is None else folders)
        ]

    def read(self, folders: Collection[str] | None = None) -> DataFrame:
        """Read a snapshot of ``folders``, defaulting to all active directories. Later writes do not affect it."""
        paths = self.paths(folders)
        reader = self._spark.read.format(self._format).schema(self._schema)
        df = (
            reader.option("basePath", self._location).load(paths)
            if paths
            else reader.load([]).limit(0)
        )
        return df.select(*self._schema.names)

    def write(
        self,
        df: DataFrame,
        *,
        replacing: Collection[str] = (),
        batch: BatchId | None = None,
    ) -> list[str]:
        """Atomically append ``df`` and remove ``replacing`` from the manifest. Return the new directories.

        Columns missing from ``df`` are filled with null. Writing an already committed ``batch`` has no effect.
        """
        added_folders = self._write_files(df.to(self._schema))
        while not self._commit(added_folders, set(replacing), batch):
            continue
        return added_folders

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``."""
        self.write(df, replacing=self.folders())

    def _write_files(self, df: DataFrame) -> list[str]:
        folder = f"write=w{uuid.uuid4().hex}"
        path = f"{self._location}/{folder}"
        if self._partition_by:
            # Rebalance to write few files per partition while still splitting skewed partitions.
            df = df.hint("rebalance", *self._partition_by).sortWithinPartitions(
                *self._partition_by, *self._sort_by
            )
        writer = df.write
        if self._lookup_key:
            writer = df.sortWithinPartitions(self._lookup_key).write.options(
                **_SMALL_PAGE_OPTIONS
            )
        writer.save(
            path, self._format, partitionBy=self._partition_by, ignoreNullFields=False
        )
        if not self._partition_by:
            return [folder]
        return [
            f"{folder}/{name}"
            for name in self._files.names(path, len(self._partition_by))
        ]

    def _commit(
        self, added_folders: list[str], removed_folders: set[str], batch: BatchId | None
    ) -> bool:
        """Publish the next manifest. Return False if another writer published that version first."""
        current_manifest = self._current()
        if batch and current_manifest.holds(batch):
            return True
        if not removed_folders.issubset(current_manifest.folders):
            raise ConcurrentRewriteError(
                f"{self._location} was rewritten while this job ran."
            )
        next_manifest = _Manifest(
            current_manifest.version + 1,
            [name for name in current_manifest.folders if name not in removed_folders]
            + added_folders,
            current_manifest.last_batches
            | ({batch.query: batch.number} if batch else {}),
        )
        if not self._files.create_json(
            self._path_of(next_manifest), next_manifest._asdict()
        ):
            return False
        self._known = next_manifest
        return True

    def _current(self) -> _Manifest:
        """Return the latest manifest. Streams write one per batch, so list them only if the cached one is stale."""
        next_manifest = self._known._replace(version=self._known.version + 1)
        if self._files.exists(self._path_of(next_manifest)) or not self._files.exists(
            self._path_of(self._known)
        ):
            self._known = _read_latest_manifest(self._files, self._location)
        return self._known

    def _path_of(self, manifest: _Manifest) -> str:
        return f"{self._location}/{_MANIFESTS_DIR}/{manifest.name}"


def find_orphaned_paths(spark: SparkSession, location: str) -> list[str]:
    """List the paths orphaned by rewrites and failed jobs. They are safe to delete once no job uses the table.

    The library never deletes them itself. The list is empty if ``location`` is not a versioned table.
    """
    files = Files(spark, location)
    manifest = _read_latest_manifest(files, location)
    if not manifest.version:
        return []
    depth = max((name.count("/") + 1 for name in manifest.folders), default=1)
    data_folders = {
        name for name in files.names(location, depth) if name.startswith("write=")
    }
    old_manifests = (
        f"{_MANIFESTS_DIR}/{name}"
        for name in files.names(f"{location}/{_MANIFESTS_DIR}")
        if name < manifest.name
    )
    return [
        f"{location}/{name}"
        for name in (*sorted(data_folders - set(manifest.folders)), *old_manifests)
    ]


def _read_latest_manifest(files: Files, location: str) -> _Manifest:
    name = files.last_name(f"{location}/{_MANIFESTS_DIR}")
    return (
        _Manifest(**files.read_json(f"{location}/{_MANIFESTS_DIR}/{name}"))
        if name
        else _EMPTY_MANIFEST
    )
