"""Backfill an event store from historical transcripts. Readers see the old events until the rebuild completes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    floor,
    posexplode,
    timestamp_micros,
    unix_micros,
    xxhash64,
)

from tablescribe.functions.instants import SECOND, to_microseconds, parse_ingest_ts
from tablescribe.models.base import Model
from tablescribe.operators.context import ContextKind
from tablescribe.operators.enrichment import enrich, infer_in_context, to_events
from tablescribe.operators.events import get_sample_offset, to_documents
from tablescribe.operators.ordered import Slices
from tablescribe.operators.recordings import (
    assign_recording_sessions,
    clean_segments,
    explode_segments,
)
from tablescribe.sources.stores import EventStores
from tablescribe.vocabulary import DEFAULT_STORE, MESSAGE_FIELDS


def reprocess_log(
    deliveries: DataFrame,
    stores: EventStores,
    model: Model,
    store_name: str = DEFAULT_STORE,
    clock: Column | None = None,
    context: ContextKind = "accepted",
) -> None:
    """Re-enrich a raw log, starting from an empty context, and overwrite one store with the result."""
    events = enrich(deliveries, model, clock, context).withColumn(
        "ts", parse_ingest_ts(col("ingest_ts"))
    )
    stores.replace(
        store_name, to_documents(events, store_name, get_sample_offset(deliveries))
    )


def backfill_recordings(
    recordings: DataFrame,
    stores: EventStores,
    model: Model,
    store_name: str,
    context: ContextKind = "accepted",
) -> None:
    """Enrich each full recording as one session and overwrite one store with the resulting events.

    Each event is timestamped with the second in which it was spoken, so that it appears at the same
    point as it would have on a live dashboard.
    """
    spoken_at = unix_micros("recorded_at") + floor("start") * to_microseconds(SECOND)
    utterances = explode_segments(
        clean_segments(assign_recording_sessions(recordings))
    ).select(
        "recording_id", "seq", *MESSAGE_FIELDS, timestamp_micros(spoken_at).alias("ts")
    )
    # Slice boundaries depend only on the array lengths, so avoid reading the segment text.
    positions = recordings.select(
        "recording_id", posexplode("segments.start").alias("seq", "start")
    )
    inferred = infer_in_context(
        utterances, model, Slices.of(positions, ["recording_id"], ["seq"]), context
    )
    with_doc_ids = inferred.withColumn("doc_id", xxhash64("recording_id", "seq"))
    stores.replace(
        store_name, to_events(with_doc_ids, col("ts"), carry=["doc_id", "ts"])
    )
