"""Event stores: named collections of events, each partitioned by UTC date."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Collection
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple
from urllib.parse import unquote, unquote_plus

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, url_decode, url_encode

from tablescribe.functions.instants import utc_date
from tablescribe.functions.text import null_to_empty
from tablescribe.schemas import STORED_EVENT_SCHEMA
from tablescribe.sources.versioned import BatchId, VersionedTable

# The directory name Spark uses for an empty partition value.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class StorePartition(NamedTuple):
    """One date partition of one store: the smallest unit in which events are updated."""

    store_name: str
    event_date: str


@dataclass(frozen=True)
class Snapshot:
    """A point-in-time view of a set of store partitions, unaffected by later writes."""

    table: VersionedTable
    folders: dict[str, StorePartition]

    def read(self) -> DataFrame:
        """Read the events, with ``store_name`` and ``event_date``. Filters on those columns prune partitions."""
        events = self.table.read(self.folders)
        return events.withColumn(
            "store_name", url_decode(null_to_empty(col("store")))
        ).drop("store")

    def only(self, partitions: Collection[StorePartition]) -> Snapshot:
        """Restrict the snapshot to the given partitions."""
        return Snapshot(
            self.table,
            {
                path: partition
                for path, partition in self.folders.items()
                if partition in partitions
            },
        )

    def days_of(self, events: DataFrame) -> Snapshot:
        """Restrict the snapshot to the partitions in ``events``, collecting at most one row per partition."""
        partitions = events.select(
            "store_name", col("event_date").cast("string")
        ).distinct()
        return self.only({StorePartition(*row) for row in partitions.collect()})

    def rewrite(self, events: DataFrame) -> None:
        """Atomically replace the snapshot's contents with ``events``, routing each by its ``store_name``."""
        self.table.write(_with_partition_columns(events), replacing=self.folders)


class EventStores:
    """All event stores under one root. Each has its own directories and is created implicitly on write."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        schema = f"{STORED_EVENT_SCHEMA}, store string, event_date date"
        self._table = VersionedTable(
            spark, root, schema, partition_by=["store", "event_date"], sort_by=["ts"]
        )

    def snapshot(self, pattern: str = "*") -> Snapshot:
        """Return a snapshot of the stores whose full name matches ``pattern``, where ``*`` is a wildcard."""
        return self._matching(".*".join(map(re.escape, pattern.split("*"))))

    def read(
        self, pattern: str = "*", since: date | None = None, until: date | None = None
    ) -> DataFrame:
        """Read events from the matching stores. If there are none, return an empty DataFrame with the same schema.

        Partitions outside the inclusive range from ``since`` to ``until`` are pruned before file listing.
        """
        snapshot = self.snapshot(pattern)
        if since or until:
            start_date = str(since or date.min)
            end_date = str(until or date.max)
            partitions = snapshot.folders.values()
            snapshot = snapshot.only(
                {
                    partition
                    for partition in partitions
                    if start_date <= partition.event_date <= end_date
                }
            )
        return snapshot.read()

    def open_view(self, view_name: str, pattern: str) -> DataFrame:
        """Register the matching stores as a temporary view. Call again to pick up later writes."""
        events = self.read(pattern)
        events.createOrReplaceTempView(view_name)
        return events.sparkSession.table(view_name)

    def append(self, events: DataFrame, batch_id: BatchId | None = None) -> Snapshot:
        """Append events to the stores given by their ``store_name``, unless ``batch_id`` is already committed.

        Return a snapshot containing only the appended events.
        """
        added_paths = self._table.write(_with_partition_columns(events), batch=batch_id)
        return Snapshot(
            self._table, {path: _parse_partition(path) for path in added_paths}
        )

    def replace(self, store_name: str, events: DataFrame) -> None:
        """Overwrite one store with ``events``, leaving the other stores unchanged."""
        self._matching(re.escape(store_name)).rewrite(
            events.withColumn("store_name", lit(store_name))
        )

    def compact(self, pattern: str = "*", small_bytes: int = 2**30) -> None:
        """Compact each partition's small appends. Skip large ones so a late event does not force a full rewrite."""
        candidates = _find_fragmented_partitions(self.snapshot(pattern).folders)
        entry_sizes = zip(candidates.items(), self._table.sizes(candidates))
        fragmented = Snapshot(
            self._table,
            _find_fragmented_partitions(
                dict(entry for entry, size in entry_sizes if size < small_bytes)
            ),
        )
        if fragmented.folders:
            fragmented.rewrite(fragmented.read())

    def _matching(self, regex: str) -> Snapshot:
        matches = re.compile(regex, re.DOTALL).fullmatch
        partitions = {path: _parse_partition(path) for path in self._table.folders()}
        return Snapshot(
            self._table,
            {
                path: partition
                for path, partition in partitions.items()
                if matches(partition.store_name)
            },
        )


def matches_store_pattern(pattern: str) -> Column:
    """Return a predicate matching ``store_name`` against ``pattern``, for events read from a plain table."""
    return col("store_name").like(
        re.sub(r"[\\%_]", r"\\\g<0>", pattern).replace("*", "%")
    )


def _with_partition_columns(events: DataFrame) -> DataFrame:
    # URL-encode the store name so that directory names are always ASCII.
    return events.withColumns(
        {"store": url_encode("store_name"), "event_date": utc_date(col("ts"))}
    )


def _find_fragmented_partitions(
    partitions_by_path: dict[str, StorePartition],
) -> dict[str, StorePartition]:
    dir_counts = Counter(partitions_by_path.values())
    return {
        path: partition
        for path, partition in partitions_by_path.items()
        if dir_counts[partition] > 1
    }


def _parse_partition(path: str) -> StorePartition:
    _, store, event_date = (
        unquote(component.partition("=")[2]) for component in path.split("/")
    )
    return StorePartition(
        "" if store == _HIVE_DEFAULT_PARTITION else unquote_plus(store), event_date
    )
