"""Message logs backed by Kafka topics."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    map_entries,
    map_from_arrays,
    reverse,
    transform,
    xxhash64,
)

from tablescribe.operators.ordered import Slices
from tablescribe.sources.logs import Log, Repeats, StartPosition
from tablescribe.sources.versioned import BatchId


@dataclass(frozen=True)
class KafkaLog(Log):
    """A log backed by a Kafka topic. Requires Spark's Kafka connector; ``options`` are passed through unchanged."""

    servers: str
    topic: str
    options: dict[str, str] = field(default_factory=dict, repr=False)

    # Spark tracks offsets itself, so the same offset never appears in two different batches.
    repeats = Repeats.NEVER

    def read(self, spark: SparkSession) -> DataFrame:
        return from_kafka(
            spark.read.format("kafka").options(**self.reader_options()).load()
        )

    def stream(
        self,
        spark: SparkSession,
        checkpoint_dir: str,
        start: StartPosition = "earliest",
        batch_rows: int | None = None,
    ) -> DataFrame:
        options = self.reader_options(start, batch_rows)
        return from_kafka(spark.readStream.format("kafka").options(**options).load())

    def smallest_cap(self, spark: SparkSession) -> int:
        return 1

    def publish(self, messages: DataFrame, order: Sequence[str]) -> None:
        """Publish long sessions in sequential chunks, since Kafka only preserves order within one producer."""
        keyed = messages.withColumn(
            "lane", coalesce("msg_key", xxhash64(*order).cast("string").cast("binary"))
        )
        for chunk in Slices.of(keyed, ["lane"], order).legs(keyed):
            self._send(chunk.repartition("lane").sortWithinPartitions(*order))

    def append(self, envelopes: DataFrame, batch_id: BatchId) -> None:
        """Append a micro-batch. Kafka assigns new offsets, and retrying a batch writes duplicates."""
        self._send(
            envelopes.repartition("topic_partition").sortWithinPartitions("msg_offset")
        )

    def reader_options(
        self, start: StartPosition = "earliest", batch_rows: int | None = None
    ) -> dict[str, str]:
        """Return the Kafka source options."""
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.topic,
            "includeHeaders": "true",
        }
        if isinstance(start, datetime):
            options["startingTimestamp"] = str(math.ceil(start.timestamp() * 1000))
            options["startingOffsetsByTimestampStrategy"] = "latest"
        else:
            options["startingOffsets"] = start
        if batch_rows is not None:
            options["maxOffsetsPerTrigger"] = str(batch_rows)
        return options | self.options

    def writer_options(self) -> dict[str, str]:
        """Return the Kafka sink options."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.topic,
        } | self.options

    def _send(self, sorted_messages: DataFrame) -> None:
        to_kafka(sorted_messages).write.format("kafka").options(
            **self.writer_options()
        ).save()


def from_kafka(records: DataFrame) -> DataFrame:
    """Convert Kafka records to envelopes, keeping the last value for duplicate header keys."""
    reversed_headers = reverse("headers")
    header_keys = array_distinct(col("headers.key"))
    header_values = transform(
        header_keys,
        lambda key: F.filter(reversed_headers, lambda header: header["key"] == key)[0][
            "value"
        ],
    )
    return records.select(
        col("partition").alias("topic_partition"),
        col("offset").alias("msg_offset"),
        col("key").alias("msg_key"),
        col("value").alias("msg_value"),
        col("timestamp").alias("sent_at"),
        map_from_arrays(header_keys, header_values.cast("array<string>")).alias(
            "headers"
        ),
    )


def to_kafka(messages: DataFrame) -> DataFrame:
    """Convert envelopes to the schema expected by the Kafka sink."""
    headers = map_entries("headers").cast("array<struct<key: string, value: binary>>")
    return messages.select(
        col("msg_key").alias("key"),
        col("msg_value").alias("value"),
        headers.alias("headers"),
    )
