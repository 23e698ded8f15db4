"""Tables that a stream updates incrementally, one micro-batch at a time."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, desc, lit, xxhash64

from tablescribe.operators.relational import top_n_per_group
from tablescribe.sources.versioned import BatchId, VersionedTable

BATCHES_BETWEEN_FOLDS = 30

# Maximum number of groups per batch to fetch with point lookups. Above this, a scan and a join are cheaper.
_MAX_LOOKUPS = 200

# Size of the ``lot`` column, a bigint hash of the group key.
_BUCKET_BYTES = 8


class MergeOnReadTable:
    """A table where each batch appends only its changes, and ``fold`` merges them into the current rows.

    Recent changes are periodically compacted with ``fold`` to keep reads fast. Compaction is size-tiered:
    older changes are included only once the newer ones reach their size. A row is thus rewritten about
    once each time the table doubles, rather than in every compaction.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: str,
        fold: Callable[[DataFrame], DataFrame],
        lookup_key: str | None = None,
    ) -> None:
        self._table = VersionedTable(
            spark, location, f"{schema}, batch_no bigint", lookup_key=lookup_key
        )
        self._fold = fold
        self._lookup_key = lookup_key

    def changes(self) -> DataFrame:
        """Return the rows as appended or last compacted, each with its ``batch_no``."""
        return self._table.read()

    def size(self) -> int:
        """Return the size of the stored changes in bytes."""
        return sum(self._table.sizes(self._table.folders()))

    def holds(self, batch: BatchId) -> bool:
        """Return whether the batch has been committed."""
        return self._table.holds(batch)

    def append(self, changes: DataFrame, batch: BatchId) -> None:
        """Append a batch's changes idempotently, and compact the table if needed."""
        self._table.write(
            changes.withColumn("batch_no", lit(batch.number)), batch=batch
        )
        folders = self._table.folders()
        if len(folders) > BATCHES_BETWEEN_FOLDS:
            folders_to_compact = self._worth_folding(folders)
            merged = self._fold(self._table.read(folders_to_compact))
            # Range-partition by key so that a lookup reads from one file, regardless of the file count.
            repartitioned = (
                merged.repartitionByRange(self._lookup_key)
                if self._lookup_key
                else merged.hint("rebalance")
            )
            self._table.write(repartitioned, replacing=folders_to_compact)

    def _worth_folding(self, folders: list[str]) -> list[str]:
        """Select folders to compact, from the first that is no larger than all later ones combined, or else the last two."""
        sizes = self._table.sizes(folders)
        start_indices = (
            i for i, size in enumerate(sizes[:-1]) if size <= sum(sizes[i + 1 :])
        )
        return folders[next(start_indices, -2) :]


class LookbackBuffer:
    """The last ``length`` rows of each group, by offset, persisted across micro-batches.

    With these rows prepended, a batch can use the same sliced windows as a full table. Keyed
    state would instead send all of a large group's rows to one task. Buffered rows expire after
    the ``forget_after`` TTL. Files are sorted by a hash of the group key, so a small batch reads
    only a few pages regardless of the number of groups.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: str,
        keys: Sequence[str],
        length: int,
        forget_after: timedelta | None = None,
    ) -> None:
        self._table = MergeOnReadTable(
            spark,
            location,
            f"{schema}, saved_at timestamp, lot bigint",
            self._last_rows,
            "lot",
        )
        self._keys = keys
        self._length = length
        self._forget_after = forget_after

    def are_past(self, batch: BatchId) -> bool:
        """Return whether the batch is already committed, in which case the buffer no longer reflects the prior state."""
        return self._table.holds(batch)

    def of(self, rows: DataFrame, batch_rows: int = 0) -> DataFrame:
        """Return a superset of the lookback rows for the groups in a batch.

        Collecting the group keys for a lookup takes a pass over the batch. That cannot pay off while the
        buffer is no larger than ``batch_rows`` key hashes, so in that case a semi join is used directly.
        """
        buffered = self._fresh(self._table.changes())
        key_hashes = rows.select(xxhash64(*self._keys).alias("lot")).distinct()
        if (
            self._table.size() > batch_rows * _BUCKET_BYTES
            and len(hash_rows := key_hashes.take(_MAX_LOOKUPS + 1)) <= _MAX_LOOKUPS
        ):
            matched = buffered.filter(col("lot").isin([row.lot for row in hash_rows]))
        else:
            matched = buffered.join(key_hashes, "lot", "semi")
        return matched.drop("saved_at", "lot", "batch_no")

    def extend(self, rows: DataFrame, batch: BatchId) -> None:
        """Save the last rows of each group in a batch as lookback for later batches."""
        with_metadata = rows.withColumns(
            {"saved_at": current_timestamp(), "lot": xxhash64(*self._keys)}
        )
        self._table.append(self._last_rows(with_metadata), batch)

    def _last_rows(self, rows: DataFrame) -> DataFrame:
        return top_n_per_group(
            self._fresh(rows), self._keys, [desc("msg_offset")], self._length, "_back"
        ).drop("_back")

    def _fresh(self, rows: DataFrame) -> DataFrame:
        if self._forget_after is None:
            return rows
        return rows.filter(col("saved_at") > current_timestamp() - self._forget_after)


def union_with_lookback(rows: DataFrame, lookback_rows: DataFrame) -> DataFrame:
    """Union a batch's rows with their groups' lookback rows, which are flagged as ``carried``."""
    flagged_lookback = lookback_rows.withColumn("carried", lit(True))
    return rows.withColumn("carried", lit(False)).unionByName(
        flagged_lookback, allowMissingColumns=True
    )
