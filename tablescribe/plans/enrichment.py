"""Batch enrichment plans, covering the end-to-end pipeline and its individual steps."""

from __future__ import annotations

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tablescribe.functions.annotation import is_kept
from tablescribe.functions.instants import HOUR
from tablescribe.jobs.backfill import backfill_recordings
from tablescribe.models.base import UnavailableModel, Model
from tablescribe.models.live import LiveModel, ModelSetupError, Transport, post
from tablescribe.models.rules import PoorStreakModel, fresh_opening_model
from tablescribe.operators import context, enrichment, outcomes, transcripts
from tablescribe.operators.context import ContextKind
from tablescribe.operators.dashboard import histogram
from tablescribe.operators.lookahead import LOOKAHEAD_SLICE_ROWS
from tablescribe.operators.messages import slice_sessions
from tablescribe.operators.ordered import Slices, override_slice_rows
from tablescribe.plans import inputs
from tablescribe.session import new_scratch_path
from tablescribe.vocabulary import ANNOTATION_FIELDS, LINE_ID, MESSAGE_FIELDS


def enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the full raw log from recorded model calls, using send time as the event timestamp."""
    deliveries = inputs.read_raw_log(spark, data_dir)
    model = inputs.load_recorded_model(spark, data_dir)
    events = enrichment.enrich(
        deliveries,
        model,
        col("sent_at"),
        quarantine=new_scratch_path(spark, "rejected"),
    )
    return events.drop("error")


def enrich_with_live_model(
    spark: SparkSession,
    data_dir: str,
    transport: Transport = post,
    context: ContextKind = "accepted",
    quarantine: str | None = None,
) -> DataFrame:
    """Annotate each message in context using the model configured in the environment.

    Long sessions are parallelized with lookahead. Events are materialized immediately because each needs a paid call.
    The ``error`` column gives the reason for a fallback. If no API key is set, this logs a warning, sends no
    requests and keeps every utterance for later repair, with the error ``not_configured``.
    """
    try:
        model = replace(LiveModel.from_environment(transport), lookahead=True)
    except ModelSetupError as exc:
        logging.getLogger(__name__).warning(
            "%s Every utterance will be kept as a fallback.", exc
        )
        model = UnavailableModel()
    output_path = new_scratch_path(spark, "events")
    quarantine = quarantine or new_scratch_path(spark, "rejected")
    enrichment.enrich(
        inputs.read_raw_log(spark, data_dir), model, None, context, quarantine
    ).write.parquet(output_path)
    return spark.read.parquet(output_path)


def infer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run inference once per message and return the reply or error type."""
    return (
        _infer_with_recorded_model(spark, data_dir, "text")
        .select("topic_partition", "msg_offset", "answer.*")
        .drop("exchange")
    )


def apply_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's annotation, using fallback values where the model failed."""
    annotated = enrichment.apply_fallback(
        _infer_with_recorded_model(spark, data_dir, "text")
    )
    fields = (col("annotation")[name].alias(name) for name in ANNOTATION_FIELDS)
    return annotated.select("topic_partition", "msg_offset", "status", *fields)


def filter_relevant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the utterances that remain after filtering out off-game talk."""
    relevant = enrichment.filter_relevant(
        enrichment.apply_fallback(
            _infer_with_recorded_model(spark, data_dir, "session_id", "text")
        )
    )
    return relevant.select(
        "topic_partition", "msg_offset", "session_id", "text", "status"
    )


def project_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project all messages to the event schema, including dropped ones, to review what the filter removes."""
    annotated = enrichment.apply_fallback(
        _infer_with_recorded_model(spark, data_dir, *MESSAGE_FIELDS)
    )
    return enrichment.project_enriched(
        annotated, col("sent_at"), carry=["topic_partition", "msg_offset"]
    )


def accepted_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild each utterance's model context: the previous five accepted utterances in its session."""
    classified = inputs.read_messages_with_verdicts(
        spark, data_dir, "session_id", "t", "text"
    ).drop("sent_at")
    session_slices = slice_sessions(classified)
    with_context = context.with_accepted_context(
        session_slices.settle(classified).withColumn("kept", is_kept(col("keep"))),
        session_slices,
    )
    return with_context.select(
        "topic_partition", "msg_offset", "session_id", "kept", "context"
    )


def outcome_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each session's utterances by outcome: accepted, kept as a fallback, or dropped."""
    return outcomes.outcome_status(
        inputs.read_messages_with_verdicts(spark, data_dir, "campaign", "session_id")
    )


def trim_off_game_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find where gameplay starts and ends in each session so the intro and outro can be trimmed."""
    classified = inputs.read_messages_with_verdicts(spark, data_dir, "session_id")
    return outcomes.trim_off_game_edges(classified, slice_sessions(classified))


def top_dropped_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the 100 phrases that the model most often drops as off-game talk."""
    return outcomes.top_dropped_phrases(
        inputs.read_messages_with_verdicts(spark, data_dir, "text")
    )


def feedback_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify full transcripts with a model whose verdicts depend on previously accepted utterances."""
    return _classify_transcripts(spark, data_dir, fresh_opening_model())


def lookahead_enrichment(
    spark: SparkSession, data_dir: str, slice_rows: int = LOOKAHEAD_SLICE_ROWS
) -> DataFrame:
    """Reproduce :func:`feedback_enrichment`, parallelizing sessions in slices of ``slice_rows`` rows."""
    with override_slice_rows(spark, slice_rows):
        return _classify_transcripts(
            spark, data_dir, replace(fresh_opening_model(), lookahead=True)
        )


def recordings_to_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a store from all recordings and compute each campaign's hourly risk histogram."""
    stores = inputs.create_empty_stores(spark)
    backfill_recordings(
        inputs.recordings(spark, data_dir),
        stores,
        PoorStreakModel(),
        "enriched-recordings",
    )
    hourly_counts = histogram(stores.read(), HOUR, ["campaign", "party_risk"])
    return hourly_counts.select("campaign", "bucket", "party_risk", "events")


def _classify_transcripts(
    spark: SparkSession, data_dir: str, model: Model
) -> DataFrame:
    lines = inputs.read_transcript_lines(spark, data_dir)
    settings = inputs.read_file_settings(spark, data_dir)
    session_slices = Slices.of(
        transcripts.tag_session(lines, settings),
        ["session_id"],
        LINE_ID,
        row_id=LINE_ID,
    )
    utterances = transcripts.tag_session(
        transcripts.parse_utterances(lines), settings
    ).drop("campaign", "t_sec")
    classified = enrichment.infer_in_context(utterances, model, session_slices)
    return classified.selectExpr(
        *LINE_ID,
        "session_id",
        "text",
        "kept AS accepted",
        "context.text AS context_texts",
    )


def _infer_with_recorded_model(
    spark: SparkSession, data_dir: str, *fields: str
) -> DataFrame:
    return enrichment.infer(
        inputs.read_messages(spark, data_dir, *fields),
        inputs.load_recorded_model(spark, data_dir),
    )
