"""Deduplicate redelivered log messages, either per micro-batch or before a streaming aggregation."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import expr, shiftright, timestamp_micros
from pyspark.sql.streaming import DataStreamWriter

from tablescribe.files import Files
from tablescribe.sources.logs import (
    Repeats,
    filter_from_offsets,
    aggregate_by_partition,
)
from tablescribe.sources.versioned import BatchId
from tablescribe.streaming.running import for_each_batch
from tablescribe.vocabulary import MESSAGE_ID

_ANY_OFFSET = range(-(2**63), 2**63)


@dataclass(eq=False)
class NewBatch:
    """A micro-batch's deliveries, excluding those seen in earlier batches. Duplicates within the batch remain."""

    id: BatchId
    deliveries: DataFrame
    is_whole_log: bool = False
    _partitions: dict[int, Row] | None = field(default=None, init=False)

    def measure(self, messages: DataFrame) -> dict[int, Row]:
        """Return :attr:`partitions`, computed on first use from ``messages``, which must cover the whole batch."""
        if self._partitions is None:
            stats_expr = "struct(min(msg_offset) AS first, max(msg_offset) AS last, count(*) AS rows)"
            self._partitions = aggregate_by_partition(messages, expr(stats_expr))
        return self._partitions

    @property
    def partitions(self) -> dict[int, Row]:
        """Each partition's ``first`` and ``last`` offset and number of ``rows``."""
        return self.measure(self.deliveries)

    @property
    def offsets(self) -> range:
        """A range covering every offset. A whole-log batch needs no filter, so it gets the full range without a scan."""
        if self.is_whole_log:
            return _ANY_OFFSET
        partition_stats = self.partitions.values()
        return range(
            min(stats.first for stats in partition_stats),
            max(stats.last for stats in partition_stats) + 1,
        )

    @property
    def rows(self) -> int:
        """The total row count across all partitions."""
        return sum(stats.rows for stats in self.partitions.values())

    @property
    def largest_partition(self) -> int:
        """The row count of the largest partition, which is an upper bound on the rows per session."""
        return max(stats.rows for stats in self.partitions.values())


def for_each_new_batch(
    deliveries: DataFrame,
    semantics: Repeats,
    checkpoint_dir: str,
    write: Callable[[NewBatch], None],
    *,
    whole_log_first: bool = False,
) -> DataStreamWriter:
    """Call ``write`` with each micro-batch's new deliveries, skipping batches that have none.

    Each partition arrives in offset order, so the only state needed is its high-water mark.
    With ``whole_log_first``, the first batch is passed without being scanned and may be empty: ``write``
    can then call :meth:`~NewBatch.measure` on rows it has already loaded, so the log is read only once.
    """
    offsets_dir = f"{checkpoint_dir}/reached"
    track_offsets = semantics is not Repeats.NEVER

    def write_new_deliveries(batch_df: DataFrame, batch_id: BatchId) -> None:
        files = Files(batch_df.sparkSession, offsets_dir)
        batch_no = batch_id.number
        next_offsets = (
            dict(files.read_json(f"{offsets_dir}/{batch_no - 1}.json"))
            if track_offsets and batch_no
            else {}
        )
        batch = NewBatch(
            batch_id,
            filter_from_offsets(batch_df, next_offsets),
            is_whole_log=whole_log_first and batch_no == 0,
        )
        if batch.is_whole_log or batch.partitions:
            write(batch)
        if track_offsets:
            next_offsets |= {
                partition: stats.last + 1
                for partition, stats in batch.partitions.items()
            }
            files.create_json(
                f"{offsets_dir}/{batch_no}.json", list(next_offsets.items())
            )

    return for_each_batch(deliveries, write_new_deliveries)


def deduplicate_messages(messages: DataFrame, semantics: Repeats) -> DataFrame:
    """Deduplicate messages before a streaming aggregation, keeping only the state the delivery semantics require.

    When offsets increase across the whole log, the watermark is derived from them: anything behind
    it is a redelivery, so the state holds only the latest batches' offsets. Event time is not used,
    so late events are never dropped.
    """
    if semantics is Repeats.NEVER:
        return messages
    if semantics is Repeats.ANYWHERE:
        return messages.dropDuplicates(list(MESSAGE_ID))
    # Shifted so that every offset, even zero, is ahead of the initial watermark.
    offset_ts = timestamp_micros(shiftright("msg_offset", 2) + 2**62)
    watermarked = messages.withColumn("log_clock", offset_ts).withWatermark(
        "log_clock", "1 millisecond"
    )
    return watermarked.dropDuplicates([*MESSAGE_ID, "log_clock"]).drop("log_clock")
