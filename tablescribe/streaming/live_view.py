"""Materialized views that are maintained by a streaming query and can be read while it runs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import max_by
from pyspark.sql.streaming import StreamingQuery

from tablescribe.operators.events import decode_enriched_events
from tablescribe.sources.logs import Repeats, Source
from tablescribe.sources.versioned import BatchId
from tablescribe.streaming.repeats import deduplicate_messages
from tablescribe.streaming.running import Pace, for_each_batch
from tablescribe.streaming.tables import MergeOnReadTable


class LiveView(ABC):
    """A materialized view with data and checkpoints under ``location``. Each batch writes only changed rows."""

    schema: ClassVar[str]
    key: ClassVar[tuple[str, ...]]
    remembers_every_message: ClassVar[bool] = False

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._spark = spark
        self._progress = f"{location}/progress"
        self._table = MergeOnReadTable(
            spark, f"{location}/rows", self.schema, self._fold
        )

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the view as of the last completed batch."""

    def _state(self) -> DataFrame:
        return self._fold(self._table.changes()).drop("batch_no")

    def _fold(self, changes: DataFrame) -> DataFrame:
        """Return the latest row for each key."""
        value_columns = [name for name in changes.columns if name not in self.key]
        return changes.groupBy(*self.key).agg(
            *(max_by(name, "batch_no").alias(name) for name in value_columns)
        )

    def _maintain(
        self, changes: DataFrame, source: Source, trigger: Pace
    ) -> StreamingQuery:
        writer = for_each_batch(changes, self._record).outputMode("update")
        has_large_state = (
            self.remembers_every_message or source.repeats is Repeats.ANYWHERE
        )
        return trigger.start(
            self._spark,
            writer,
            f"{self._progress}/changes",
            large_state=has_large_state,
        )

    def _record(self, changes: DataFrame, batch: BatchId) -> None:
        self._table.append(changes, batch)

    def _deliveries(self, source: Source, trigger: Pace) -> DataFrame:
        return source.stream(
            self._spark, self._progress, "earliest", trigger.batch_rows
        )

    def _events(self, source: Source, trigger: Pace, *fields: str) -> DataFrame:
        """Stream deduplicated events from the enriched log, with ``ts`` and the given fields."""
        events = decode_enriched_events(self._deliveries(source, trigger), fields)
        return deduplicate_messages(
            events.select("topic_partition", "msg_offset", "ts", *fields),
            source.repeats,
        )
