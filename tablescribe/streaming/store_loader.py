"""Load the enriched log into an event store."""

from __future__ import annotations

from contextlib import suppress
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, current_timestamp, min_by, struct
from pyspark.sql.streaming import StreamingQuery

from tablescribe.functions.text import encode_json
from tablescribe.operators.events import (
    get_sample_offset,
    to_documents,
    decode_enriched_events,
    utterance_digest,
)
from tablescribe.sources.logs import Repeats, Source
from tablescribe.sources.stores import EventStores
from tablescribe.sources.versioned import BatchId, ConcurrentRewriteError
from tablescribe.streaming.repeats import NewBatch, for_each_new_batch
from tablescribe.streaming.running import (
    DEFAULT_TRIGGER,
    Pace,
    for_each_batch,
    print_lines,
    start_quarantine,
)
from tablescribe.vocabulary import DEFAULT_STORE, EVENT_FIELDS, MESSAGE_ID

BATCHES_BETWEEN_COMPACTIONS = 20

# Target directory size. Compaction skips directories that have reached it, which bounds the data rewritten per run.
_COMPACTED_BYTES = 2**26


def start_store_loader(
    spark: SparkSession,
    source: Source,
    stores: EventStores,
    progress: str,
    *,
    store_name: str = DEFAULT_STORE,
    quarantine: str | None = None,
    each_utterance_once: bool = False,
    echo: bool = False,
    pace: Pace = DEFAULT_TRIGGER,
) -> list[StreamingQuery]:
    """Append the log's events to a store, starting from the earliest offset or resuming from the checkpoint.

    With ``each_utterance_once`` only an utterance's first event is stored, however much later a
    retry or a replay republishes it. ``echo`` prints every stored event as a line of JSON.
    Malformed messages go to ``quarantine``, by default ``rejected`` under the ``progress`` directory. The
    loader periodically compacts its own small files, so the store needs no separate maintenance job.
    """
    get_cached_sample_offset = cache(lambda: get_sample_offset(source.read(spark)))

    def write_events(events: DataFrame, batch: BatchId) -> None:
        appended = stores.append(
            to_documents(events, store_name, get_cached_sample_offset()), batch
        )
        if echo:
            print_lines(
                appended.read()
                .orderBy("doc_id")
                .select(encode_json("ts", *EVENT_FIELDS))
            )
        if (batch.number + 1) % BATCHES_BETWEEN_COMPACTIONS == 0:
            # If another job is rewriting the same dates, leave them for the next compaction.
            with suppress(ConcurrentRewriteError):
                stores.compact(store_name, _COMPACTED_BYTES)

    def write_unique_messages(batch: NewBatch) -> None:
        write_events(
            decode_enriched_events(batch.deliveries).dropDuplicates(list(MESSAGE_ID)),
            batch.id,
        )

    def write_unique_utterances(events_with_markers: DataFrame, batch: BatchId) -> None:
        write_events(_get_first_occurrences(events_with_markers), batch)

    deliveries = source.stream(spark, progress, "earliest", pace.batch_rows)
    if each_utterance_once:
        writer = for_each_batch(
            _add_first_seen_markers(decode_enriched_events(deliveries)),
            write_unique_utterances,
        ).outputMode("update")
    elif source.repeats is Repeats.NEVER:
        writer = for_each_batch(decode_enriched_events(deliveries), write_events)
    else:
        writer = for_each_new_batch(
            deliveries, source.repeats, progress, write_unique_messages
        )
    return [
        pace.start(
            spark, writer, f"{progress}/events", large_state=each_utterance_once
        ),
        start_quarantine(deliveries, progress, pace, quarantine),
    ]


def _add_first_seen_markers(events: DataFrame) -> DataFrame:
    """Union the events with a marker row for each utterance first seen in this batch.

    ``dropDuplicates`` would keep an arbitrary duplicate within a batch, not the one with the lowest offset.
    This aggregation combines duplicates before the shuffle, and keeps no text in its state.
    """
    keyed = events.withColumn("utterance", utterance_digest())
    by_utterance = keyed.withColumn("batch_time", current_timestamp()).groupBy(
        "utterance"
    )
    markers = by_utterance.agg(
        (F.min("batch_time") == F.max("batch_time")).alias("is_debut")
    ).filter("is_debut")
    return keyed.unionByName(markers, allowMissingColumns=True)


def _get_first_occurrences(batch: DataFrame) -> DataFrame:
    """Return the lowest-offset event for each utterance that has a marker. Marker rows have a null offset."""
    first_events = batch.groupBy("utterance").agg(
        min_by(struct("*"), "msg_offset").alias("event"),
        bool_or("is_debut").alias("is_debut"),
    )
    return first_events.filter("is_debut").select("event.*")
