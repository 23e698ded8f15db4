"""Plans that run the streaming jobs on archived logs and read back each job's output."""

from __future__ import annotations

import math
from dataclasses import replace
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size
from pyspark.sql.streaming import StreamingQuery

from tablescribe.jobs.reporting import get_session_events
from tablescribe.models.rules import fresh_opening_model
from tablescribe.operators.events import decode_enriched_events, with_lineage
from tablescribe.operators.lookahead import LOOKAHEAD_SLICE_ROWS
from tablescribe.operators.messages import decode_messages
from tablescribe.operators.ordered import override_slice_rows
from tablescribe.plans import inputs
from tablescribe.session import new_scratch_path
from tablescribe.sources.logs import (
    ArchivedLog,
    FileLog,
    Repeats,
    Source,
    StartPosition,
)
from tablescribe.streaming.enrichment import Enrichment, decode_published_events
from tablescribe.streaming.intake import LogIngestion
from tablescribe.streaming.outcomes import Trace
from tablescribe.streaming.running import (
    CATCH_UP_TRIGGER,
    LIVE_BATCH_ROWS,
    Pace,
    await_queries,
)
from tablescribe.streaming.stages import Stages
from tablescribe.streaming.store_loader import start_store_loader
from tablescribe.vocabulary import EVENT_FIELDS, GAME_KEY, UTTERANCE_ID

SUBSCRIBED_AT = datetime(2026, 3, 14, 20, 30, tzinfo=UTC)

# Rate-limited batches read whole segments, so keep segments to a fraction of the batch size limit.
_SEGMENTS_PER_CAP = 4


def read_raw_stream(
    spark: SparkSession, data_dir: str, since: datetime = SUBSCRIBED_AT
) -> DataFrame:
    """Stream the raw log starting at ``since``, and return the decoded utterances."""
    ingestion = LogIngestion(spark, new_scratch_path(spark, "intake"))
    await_queries([ingestion.start(ArchivedLog(data_dir), CATCH_UP_TRIGGER, since)])
    return decode_messages(ingestion.read())


def read_enriched_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the whole enriched log, resuming from the checkpoint after a restart, and return its events."""
    ingestion = LogIngestion(spark, new_scratch_path(spark, "intake"))
    inputs.run_with_restart(
        inputs.read_enriched_log(spark, data_dir),
        lambda log: [ingestion.start(log, CATCH_UP_TRIGGER)],
    )
    return decode_enriched_events(ingestion.read()).select(
        "msg_offset", *EVENT_FIELDS, "ts"
    )


def rate_limit(spark: SparkSession, data_dir: str, waves: int = 5) -> DataFrame:
    """Drain the raw backlog in rate-limited batches, and return the batch that first delivered each message."""
    messages = inputs.read_raw_log(spark, data_dir)
    max_batch_rows = max(LIVE_BATCH_ROWS, math.ceil(messages.count() / waves))
    backlog = inputs.create_empty_log(
        spark, min(max_batch_rows // _SEGMENTS_PER_CAP, inputs.BATCH_ROWS_PER_CORE)
    )
    backlog.append(messages)
    ingestion = LogIngestion(spark, new_scratch_path(spark, "intake"))
    await_queries(
        [ingestion.start(backlog, Pace(refresh=None, batch_rows=max_batch_rows))]
    )
    return ingestion.read().select("topic_partition", "msg_offset", "batch_no")


def enrich_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annotate the raw stream using recorded model responses, drop table talk, and publish the events."""
    return _run_enrichment(spark, data_dir, "earliest").select(
        "topic_partition", "msg_offset", "status", *EVENT_FIELDS
    )


def enrich_new_messages(
    spark: SparkSession, data_dir: str, since: datetime = SUBSCRIBED_AT
) -> DataFrame:
    """Enrich messages starting at ``since``, excluding the earlier backlog from model calls and context."""
    events = _run_enrichment(spark, data_dir, since)
    context_size = size("context_offsets").alias("context_size")
    return events.select(
        "topic_partition", "msg_offset", "session_id", "status", context_size
    )


def live_outcome_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each message's enrichment outcome across a restart, with per-batch counts."""
    trace = Trace(new_scratch_path(spark, "trace"))
    _run_enrichment_with_restart(
        spark,
        data_dir,
        Enrichment(inputs.load_recorded_model(spark, data_dir), trace=trace),
    )
    return trace.read(spark)


def resume_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restart the enrichment job halfway through, and return the context used for each event."""
    events = _run_enrichment_with_restart(
        spark, data_dir, Enrichment(inputs.load_recorded_model(spark, data_dir))
    )
    return events.select(
        "topic_partition", "msg_offset", "session_id", "status", "context_offsets"
    )


def stream_feedback_enrichment(
    spark: SparkSession, data_dir: str, batch_rows: int = 500_000
) -> DataFrame:
    """Enrich the stream with a model whose output depends on context preserved across a restart."""
    events = _run_enrichment_with_restart(
        spark, data_dir, Enrichment(fresh_opening_model()), batch_rows
    )
    return events.select(
        "topic_partition", "msg_offset", "session_id", "raw_text", "context_offsets"
    )


def stream_lookahead_enrichment(
    spark: SparkSession, data_dir: str, slice_rows: int = LOOKAHEAD_SLICE_ROWS
) -> DataFrame:
    """Reproduce :func:`stream_feedback_enrichment` with no batch size limit, using slices of ``slice_rows``."""
    with override_slice_rows(spark, slice_rows):
        events = _run_enrichment_with_restart(
            spark, data_dir, Enrichment(replace(fresh_opening_model(), lookahead=True))
        )
    return events.select(
        "topic_partition", "msg_offset", "session_id", "raw_text", "context_offsets"
    )


def load_event_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Timestamp the enriched log's events and load them into a date-partitioned store, restarting halfway."""
    return _run_store_load(spark, data_dir).select(
        "msg_offset", *EVENT_FIELDS, "ts", "ts_parsed", "event_date"
    )


def stream_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the enriched log into a store, deduplicating utterances republished by retries and replays."""
    events = _run_store_load(spark, data_dir, each_utterance_once=True)
    return events.select("msg_offset", *UTTERANCE_ID, "party_risk", "ingest_ts")


def raw_stream_to_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full streaming pipeline on the raw log, and return daily counts by risk based on send time."""
    return _run_all_stages(spark, data_dir).daily_risk()


def raw_stream_to_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full streaming pipeline, then read each game's high-risk events and totals from the store."""
    stages = _run_all_stages(spark, data_dir)
    high_risk_events = with_lineage(
        get_session_events(stages.stores, stages.store_name, party_risk="high")
    )
    report_cols = (
        "feed_pos",
        "event_time",
        "character",
        "action",
        "dm_hint",
        "session_events",
        "session_fallbacks",
    )
    return high_risk_events.select(
        "topic_partition", "msg_offset", *GAME_KEY, *report_cols
    )


def _run_all_stages(spark: SparkSession, data_dir: str) -> Stages:
    scratch_dir = new_scratch_path(spark, "stages")
    stages = Stages(
        spark,
        raw=ArchivedLog(data_dir),
        enrichment=Enrichment(
            inputs.load_recorded_model(spark, data_dir), clock=col("sent_at")
        ),
        enriched=FileLog(f"{scratch_dir}/enriched", Repeats.NEVER),
        stores=inputs.create_empty_stores(spark),
        progress=f"{scratch_dir}/progress",
        start_at="earliest",
    )
    stages.catch_up()
    return stages


def _run_enrichment(
    spark: SparkSession, data_dir: str, start: StartPosition
) -> DataFrame:
    sink = FileLog(new_scratch_path(spark, "enriched"))
    checkpoint_dir = new_scratch_path(spark, "progress")
    job = Enrichment(inputs.load_recorded_model(spark, data_dir))
    await_queries(
        job.start(
            spark,
            ArchivedLog(data_dir),
            sink,
            checkpoint_dir,
            start=start,
            pace=CATCH_UP_TRIGGER,
        )
    )
    return decode_published_events(sink.read(spark))


def _run_enrichment_with_restart(
    spark: SparkSession, data_dir: str, job: Enrichment, cap: int | None = None
) -> DataFrame:
    sink = FileLog(new_scratch_path(spark, "enriched"))
    checkpoint_dir = new_scratch_path(spark, "progress")

    def start_job(source: Source) -> list[StreamingQuery]:
        return job.start(
            spark, source, sink, checkpoint_dir, start="earliest", pace=Pace(None, cap)
        )

    inputs.run_with_restart(
        inputs.read_raw_log(spark, data_dir),
        start_job,
        cap and math.ceil(cap / _SEGMENTS_PER_CAP),
    )
    return decode_published_events(sink.read(spark), ["session_id", "raw_text"])


def _run_store_load(
    spark: SparkSession, data_dir: str, each_utterance_once: bool = False
) -> DataFrame:
    stores = inputs.create_empty_stores(spark)
    checkpoint_dir = new_scratch_path(spark, "progress")
    options = {
        "stores": stores,
        "progress": checkpoint_dir,
        "each_utterance_once": each_utterance_once,
        "pace": CATCH_UP_TRIGGER,
    }
    inputs.run_with_restart(
        inputs.read_enriched_log(spark, data_dir),
        partial(start_store_loader, spark, **options),
    )
    return stores.read()
