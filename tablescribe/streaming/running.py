"""Shared utilities for streaming jobs: triggers, checkpointing and quarantine."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tablescribe.functions.instants import SECOND, to_interval_string
from tablescribe.operators.messages import rejected
from tablescribe.session import overridden
from tablescribe.sources.logs import Source
from tablescribe.sources.versioned import BatchId

WriteBatch = Callable[[DataFrame, BatchId], None]

# Keep state off-heap, and upload only each batch's changelog.
_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class Pace:
    """A streaming job's trigger interval and maximum rows per micro-batch.

    With ``refresh=None`` the job processes all available messages and stops.
    """

    refresh: timedelta | None = 5 * SECOND
    batch_rows: int | None = None

    def start(
        self,
        spark: SparkSession,
        writer: DataStreamWriter,
        checkpoint_dir: str,
        *,
        large_state: bool = False,
    ) -> StreamingQuery:
        """Start a query that checkpoints to ``checkpoint_dir``. Explicit session settings take precedence.

        ``large_state`` selects RocksDB, for queries that keep state for every message they have seen.
        """
        # The state partition count cannot change later, and Spark's 200 suit neither a laptop nor a large cluster.
        defaults = {
            "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
        }
        if large_state:
            defaults |= _ROCKSDB_STATE_STORE_CONF
        if self.refresh is None:
            # No-data batches only expire state, and would prevent a job with timeouts from terminating.
            defaults["spark.sql.streaming.noDataMicroBatches.enabled"] = "false"
        trigger = (
            {"availableNow": True}
            if self.refresh is None
            else {"processingTime": to_interval_string(self.refresh)}
        )
        missing_conf = {
            name: value
            for name, value in defaults.items()
            if spark.conf.get(name, None) is None
        }
        with overridden(spark, missing_conf):
            return writer.trigger(**trigger).start(checkpointLocation=checkpoint_dir)

    def append(
        self, df: DataFrame, output_dir: str, checkpoint_dir: str
    ) -> StreamingQuery:
        """Start a query that appends each row to a Parquet directory exactly once."""
        return self.start(
            df.sparkSession,
            df.writeStream.format("parquet").option("path", output_dir),
            checkpoint_dir,
        )


DEFAULT_TRIGGER = Pace()
CATCH_UP_TRIGGER = Pace(refresh=None)
LIVE_BATCH_ROWS = 10


def get_live_trigger(spark: SparkSession, source: Source) -> Pace:
    """Return a trigger for back-to-back batches of ``LIVE_BATCH_ROWS``, keeping latency and model load low.

    A file source that cannot enforce that limit uses the smallest batches it supports: per file, or else as data arrives.
    """
    min_batch_rows = source.smallest_cap(spark)
    return Pace(
        refresh=0 * SECOND,
        batch_rows=min_batch_rows and max(min_batch_rows, LIVE_BATCH_ROWS),
    )


def await_queries(queries: Iterable[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    running = list(queries)
    try:
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in running:
            query.stop()


def for_each_batch(df: DataFrame, write: WriteBatch) -> DataStreamWriter:
    """Call ``write`` with each micro-batch and a batch ID that it can use to detect retries."""

    def write_batch(batch_df: DataFrame, batch_no: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        if query_id is None:
            raise RuntimeError(
                "Streaming writes need PySpark's pinned thread mode, which is on by default."
            )
        write(batch_df, BatchId(query_id, batch_no))

    return df.writeStream.foreachBatch(write_batch)


def print_lines(lines: DataFrame) -> None:
    """Print every row of a single-column DataFrame, fetching one partition at a time to the driver."""
    for (line,) in lines.toLocalIterator():
        print(line)


def start_quarantine(
    deliveries: DataFrame,
    checkpoint_dir: str,
    trigger: Pace,
    output_dir: str | None = None,
) -> StreamingQuery:
    """Start a query that writes malformed deliveries to Parquet, with their raw bytes and rejection reason.

    ``output_dir`` defaults to ``rejected`` under the job's ``checkpoint_dir``.
    """
    return trigger.append(
        rejected(deliveries),
        output_dir or f"{checkpoint_dir}/rejected",
        f"{checkpoint_dir}/quarantine",
    )
