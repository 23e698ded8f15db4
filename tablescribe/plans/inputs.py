"""Input readers and setup helpers shared across plans."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, percentile_approx
from pyspark.sql.streaming import StreamingQuery

from tablescribe.models.recorded import RecordedModel
from tablescribe.operators.messages import deduplicate_messages
from tablescribe.session import new_scratch_path
from tablescribe.sources.logs import FileLog, Repeats
from tablescribe.sources.stores import EventStores
from tablescribe.sources.tables import read_table
from tablescribe.streaming.running import Pace, await_queries

BATCH_ROWS_PER_CORE = 1_000_000


def recordings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the speech recognition output for the recordings."""
    return read_table(spark, data_dir, "recordings")


def read_transcript_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the unparsed transcript lines."""
    return read_table(spark, data_dir, "transcript_lines")


def read_file_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each transcript's session, campaign and replay speed."""
    return read_table(spark, data_dir, "transcript_files")


def read_raw_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read message deliveries from the raw log."""
    return read_table(spark, data_dir, "raw_messages")


def read_enriched_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read message deliveries from the enriched log, which has a single partition."""
    return read_table(spark, data_dir, "enriched_messages").withColumn(
        "topic_partition", lit(0)
    )


def responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the recorded model calls."""
    return read_table(spark, data_dir, "model_responses")


def events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the events from all stores."""
    return read_table(spark, data_dir, "stored_events")


def read_messages(spark: SparkSession, data_dir: str, *fields: str) -> DataFrame:
    """Read deduplicated, well-formed raw messages with the given fields."""
    return deduplicate_messages(read_raw_log(spark, data_dir), fields)


def read_messages_with_verdicts(
    spark: SparkSession, data_dir: str, *fields: str
) -> DataFrame:
    """Read messages with the model's latest recorded verdict in the ``keep`` column."""
    return (
        load_recorded_model(spark, data_dir)
        .prepare(read_messages(spark, data_dir, *fields))
        .drop("answer")
    )


def load_recorded_model(spark: SparkSession, data_dir: str) -> RecordedModel:
    """Load a model that replays archived responses instead of calling the live service."""
    return RecordedModel(responses(spark, data_dir))


def create_empty_stores(spark: SparkSession) -> EventStores:
    """Create an empty event store root at a new scratch path."""
    return EventStores(spark, new_scratch_path(spark, "stores"))


def restore_stores(spark: SparkSession, data_dir: str) -> EventStores:
    """Restore archived events into live stores, one per ``store_name``."""
    stores = create_empty_stores(spark)
    stores.append(events(spark, data_dir))
    return stores


def create_empty_log(spark: SparkSession, segment_rows: int | None = None) -> FileLog:
    """Create an empty log for appending archived deliveries in offset order."""
    return FileLog(new_scratch_path(spark, "log"), Repeats.IN_ORDER, segment_rows)


def load_log_in_halves(
    deliveries: DataFrame, segment_rows: int | None = None
) -> Iterator[FileLog]:
    """Append deliveries to a new log in two halves split by offset, yielding the same log after each append."""
    log = create_empty_log(deliveries.sparkSession, segment_rows)
    offset = col("msg_offset")
    (median_offset,) = deliveries.agg(percentile_approx(offset, 0.5, 100)).first()
    for offset_filter in (offset <= median_offset, offset > median_offset):
        log.append(deliveries.filter(offset_filter))
        yield log


def run_with_restart(
    deliveries: DataFrame,
    start_job: Callable[[FileLog], Iterable[StreamingQuery]],
    segment_rows: int | None = None,
) -> None:
    """Run a streaming job on the first half of a log, then restart it from its checkpoint to process the rest."""
    for log in load_log_in_halves(deliveries, segment_rows):
        await_queries(start_job(log))


def bounded_batch_pace(spark: SparkSession) -> Pace:
    """Return a catch-up trigger with bounded micro-batches, for jobs that keep state for every message in a batch."""
    return Pace(
        refresh=None,
        batch_rows=BATCH_ROWS_PER_CORE * spark.sparkContext.defaultParallelism,
    )
