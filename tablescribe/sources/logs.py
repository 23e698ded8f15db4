"""Message log interfaces and Parquet-backed implementations for use without Kafka.

Every log returns rows matching :data:`tablescribe.schemas.ENVELOPE_SCHEMA`, ordered by offset within
each partition, so jobs are independent of the log implementation.
"""

from __future__ import annotations

import json
import re
import uuid
from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from enum import Enum
from typing import Any, Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    from_json,
    lit,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    try_element_at,
    when,
)
from pyspark.sql.types import StructType

from tablescribe.files import MAX_FILE_AGE_OPTIONS, Files
from tablescribe.schemas import ENVELOPE_SCHEMA
from tablescribe.sources.tables import read_table, stream_table
from tablescribe.sources.versioned import BatchId

# Starting position for a new consumer: the first message, after the last message, or a timestamp.
StartPosition = Literal["earliest", "latest"] | datetime

MAX_PARTITIONS = 100_000

_LAYOUT_FILE = "_layout.json"
_LAST_OFFSET_FILE = "_last_offset.json"


class Repeats(Enum):
    """Whether a log can redeliver messages, which determines the deduplication state consumers need."""

    NEVER = "never"
    IN_ORDER = "in-order"
    ANYWHERE = "anywhere"


class Source(ABC):
    """A readable, partitioned sequence of messages."""

    repeats: Repeats

    @abstractmethod
    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages delivered so far as a batch DataFrame."""

    @abstractmethod
    def stream(
        self,
        spark: SparkSession,
        checkpoint_dir: str,
        start: StartPosition = "earliest",
        batch_rows: int | None = None,
    ) -> DataFrame:
        """Stream messages from ``start``, with at most ``batch_rows`` rows per micro-batch.

        A limit that cannot be enforced is rejected. ``start`` applies only to the first run; later runs
        resume from the consumer's ``checkpoint_dir``.
        """

    @abstractmethod
    def smallest_cap(self, spark: SparkSession) -> int | None:
        """Return the smallest enforceable ``batch_rows``, or None if batch size limits are unsupported."""


class Log(Source):
    """A source that jobs can append messages to."""

    @abstractmethod
    def publish(self, messages_df: DataFrame, order: Sequence[str]) -> None:
        """Append ``msg_key``, ``msg_value`` and ``headers``, sorting each key's messages by the ``order`` columns."""

    @abstractmethod
    def append(self, envelopes_df: DataFrame, batch_id: BatchId) -> None:
        """Append a streaming query's output for one micro-batch of another log."""


@dataclass(frozen=True)
class ArchivedLog(Source):
    """A source that reads an archive's ``raw_messages`` in place. Rows are unordered, so they arrive in one batch."""

    data_dir: str

    repeats = Repeats.IN_ORDER

    def read(self, spark: SparkSession) -> DataFrame:
        return _to_envelopes(read_table(spark, self.data_dir, "raw_messages"))

    def stream(
        self,
        spark: SparkSession,
        checkpoint_dir: str,
        start: StartPosition = "earliest",
        batch_rows: int | None = None,
    ) -> DataFrame:
        if batch_rows is not None:
            raise ValueError(
                "An archived log keeps no cap. Add it to a log with segments first."
            )
        messages_df = _to_envelopes(stream_table(spark, self.data_dir, "raw_messages"))
        return filter_from_offsets(
            messages_df, _get_or_init_start_offsets(spark, self, checkpoint_dir, start)
        )

    def smallest_cap(self, spark: SparkSession) -> None:
        return None


@dataclass(frozen=True)
class FileLog(Log):
    """A directory-backed log written by either batch jobs or a single stream, one writer at a time.

    Each write atomically commits a directory of Parquet files, so a failed writer adds no partial data.
    ``Repeats.IN_ORDER`` declares that new messages' offsets increase across the whole log, not only
    within a partition.

    Batch size limits are enforced by file count, so they require ``segment_rows``: the log then stores files of at
    most that many rows, in offset order. The first writer or rate-limited reader sets the segment size, which is
    persisted with the log and applies to all later readers and writers.
    """

    folder: str
    repeats: Repeats = Repeats.ANYWHERE
    segment_rows: int | None = None
    partitions: int = 16

    def read(self, spark: SparkSession) -> DataFrame:
        Files(spark, self.folder).make_folder(self.folder)
        return spark.read.schema(ENVELOPE_SCHEMA).parquet(
            self.folder, recursiveFileLookup=True
        )

    def stream(
        self,
        spark: SparkSession,
        checkpoint_dir: str,
        start: StartPosition = "earliest",
        batch_rows: int | None = None,
    ) -> DataFrame:
        Files(spark, self.folder).make_folder(self.folder)
        reader = spark.readStream.schema(ENVELOPE_SCHEMA).options(
            **MAX_FILE_AGE_OPTIONS
        )
        if batch_rows is not None:
            segment_rows = self._settle(spark, self.segment_rows or batch_rows)
            if segment_rows is None or segment_rows > batch_rows:
                raise ValueError(
                    f"Files of {segment_rows or 'any number of'} rows exceed the cap of {batch_rows}."
                )
            reader = reader.option("maxFilesPerTrigger", batch_rows // segment_rows)
        messages_df = reader.parquet(self.folder, recursiveFileLookup=True)
        return filter_from_offsets(
            messages_df, _get_or_init_start_offsets(spark, self, checkpoint_dir, start)
        )

    def smallest_cap(self, spark: SparkSession) -> int | None:
        return self._settle(spark, self.segment_rows)

    def publish(self, messages_df: DataFrame, order: Sequence[str]) -> None:
        spark = messages_df.sparkSession
        files = Files(spark, self.folder)
        first_offset = self._last_offset(spark) + 1
        sorted_df = messages_df.repartitionByRange(*order).sortWithinPartitions(*order)
        envelopes_df = sorted_df.withColumns(
            {
                "topic_partition": pmod(F.hash("msg_key"), self.partitions),
                "msg_offset": monotonically_increasing_id() + first_offset,
                "sent_at": current_timestamp(),
            }
        )
        with files.draft(self.folder) as staging_dir:
            self._write(envelopes_df, staging_dir)
            files.create_json(
                f"{staging_dir}/{_LAST_OFFSET_FILE}",
                _get_max_offset(spark.read.parquet(staging_dir)) or first_offset,
            )
            if not files.adopt(
                staging_dir, f"{self.folder}/published-{first_offset:019d}"
            ):
                raise RuntimeError(
                    f"Another job published to {self.folder} first. Nothing was added."
                )

    def append(self, envelopes_df: DataFrame, batch_id: BatchId | None = None) -> None:
        """Append messages, preserving their partitions and offsets. Idempotent for a given ``batch_id``."""
        spark = envelopes_df.sparkSession
        if self.smallest_cap(spark):
            # Break ties by input partition ID so that a heavily duplicated message does not cause skew.
            repartitioned_df = envelopes_df.withColumn(
                "_scan", spark_partition_id()
            ).repartitionByRange("msg_offset", "_scan")
            envelopes_df = repartitioned_df.sortWithinPartitions("msg_offset")
        files = Files(spark, self.folder)
        with files.draft(self.folder) as staging_dir:
            self._write(envelopes_df, staging_dir)
            files.adopt(staging_dir, f"{self.folder}/{batch_id or uuid.uuid4().hex}")

    def _write(self, sorted_df: DataFrame, output_dir: str) -> None:
        files = Files(sorted_df.sparkSession, output_dir)
        segment_rows = self.smallest_cap(sorted_df.sparkSession)
        _to_envelopes(sorted_df).write.option(
            "maxRecordsPerFile", segment_rows or 0
        ).parquet(output_dir)
        if segment_rows:
            # Spark's file stream source orders files only by modification time.
            files.date_in_order(
                [
                    f"{output_dir}/{name}"
                    for name in sorted(
                        files.names(output_dir), key=_parse_task_and_file_number
                    )
                ]
            )

    def _settle(self, spark: SparkSession, segment_rows: int | None) -> int | None:
        """Return the persisted segment size, initializing it to ``segment_rows`` if the log is new."""
        files = Files(spark, self.folder)
        layout_path = f"{self.folder}/{_LAYOUT_FILE}"
        if not files.exists(layout_path):
            files.create_json(
                layout_path,
                {
                    "segment_rows": (
                        None if files.last_name(self.folder) else segment_rows
                    )
                },
            )
        return files.read_json(layout_path)["segment_rows"]

    def _last_offset(self, spark: SparkSession) -> int:
        """Return the last offset recorded by ``publish``, scanning the log only if it was written another way."""
        files = Files(spark, self.folder)
        if (latest_dir := files.last_name(self.folder)) is None:
            return 0
        offset_path = f"{self.folder}/{latest_dir}/{_LAST_OFFSET_FILE}"
        return (
            files.read_json(offset_path)
            if files.exists(offset_path)
            else _get_max_offset(self.read(spark))
        )


def aggregate_by_partition(messages_df: DataFrame, agg_expr: Column) -> dict[int, Any]:
    """Return the value of ``agg_expr`` for each topic partition."""
    rows = messages_df.groupBy("topic_partition").agg(agg_expr).take(MAX_PARTITIONS + 1)
    if len(rows) > MAX_PARTITIONS:
        raise ValueError(f"A log can have at most {MAX_PARTITIONS} partitions.")
    return dict(rows)


def filter_from_offsets(
    messages_df: DataFrame, start_offsets: Mapping[int, int]
) -> DataFrame:
    """Keep messages at or after their partition's start offset. Partitions without one are not filtered."""
    if not start_offsets:
        return messages_df
    offsets_by_partition = from_json(
        lit(json.dumps(start_offsets)), "map<string, bigint>"
    )
    start_offset = try_element_at(
        offsets_by_partition, col("topic_partition").cast("string")
    )
    return messages_df.filter(coalesce(col("msg_offset") >= start_offset, lit(True)))


def _get_or_init_start_offsets(
    spark: SparkSession, source: Source, checkpoint_dir: str, start: StartPosition
) -> dict[int, int]:
    """Return a consumer's per-partition start offsets, resolving and persisting them on the first call."""
    files = Files(spark, checkpoint_dir)
    offsets_path = f"{checkpoint_dir}/start.json"
    if not files.exists(offsets_path):
        files.create_json(
            offsets_path,
            (
                []
                if start == "earliest"
                else list(_resolve_start_offsets(source.read(spark), start).items())
            ),
        )
    return dict(files.read_json(offsets_path))


def _resolve_start_offsets(
    messages_df: DataFrame, start: StartPosition
) -> dict[int, int]:
    start_offset = F.max("msg_offset") + 1
    if isinstance(start, datetime):
        start_offset = coalesce(
            F.min(when(col("sent_at") >= start, col("msg_offset"))), start_offset
        )
    elif start != "latest":
        raise ValueError(f"{start!r} is no starting position.")
    return aggregate_by_partition(messages_df, start_offset)


def _to_envelopes(df: DataFrame) -> DataFrame:
    return df.to(StructType.fromDDL(ENVELOPE_SCHEMA))


def _get_max_offset(messages_df: DataFrame) -> int:
    return messages_df.agg(F.max("msg_offset")).first()[0] or 0


def _parse_task_and_file_number(name: str) -> tuple[int, int]:
    task_number, file_number = re.match(r"part-(\d+)-.*[-.]c(\d+)\.", name).groups()
    return int(task_number), int(file_number)
