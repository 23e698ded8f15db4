"""Enrich utterances into events: run inference, apply fallbacks, filter out table talk and project the event schema."""

from __future__ import annotations

from collections.abc import Sequence
from typing import get_args

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, current_timestamp, lit, when

from tablescribe.functions.annotation import build_fallback_annotation, outcome_status
from tablescribe.functions.instants import format_ingest_ts
from tablescribe.models.base import Model, RowModel
from tablescribe.operators.context import ContextKind, with_empty_context, seen_context
from tablescribe.operators.feedback import ContextColumns, ask_in_turn
from tablescribe.operators.lookahead import ask_ahead
from tablescribe.operators.messages import (
    deduplicate_messages,
    extract_rejects,
    slice_sessions,
    decode_with_rejects,
)
from tablescribe.operators.ordered import Slices
from tablescribe.operators.parsing import parse_annotation
from tablescribe.session import staged
from tablescribe.vocabulary import ANNOTATION_FIELDS, CONTEXT_SIZE, MESSAGE_ID


def infer(utterances: DataFrame, model: Model) -> DataFrame:
    """Run inference on each utterance without context and add the response as ``answer``."""
    return model.ask(with_empty_context(model.prepare(utterances))).drop("context")


def infer_in_context(
    utterances: DataFrame,
    model: Model,
    sessions: Slices,
    context: ContextKind = "accepted",
    size: int = CONTEXT_SIZE,
) -> DataFrame:
    """Add ``context`` and ``answer`` to rows with ``t`` and ``text``, calling the model once per row.

    Calls are independent with the ``seen`` context, or when the model's keep/drop decisions are known
    up front, in which case table talk is filtered out before inference. Otherwise calls run sequentially
    within each session, unless the model enables ``lookahead`` at the cost of a few extra calls.
    """
    if requires_sequential_inference(model, context):
        return infer_with_feedback(
            utterances.withColumn("carried", lit(False)), model, sessions, size
        )
    eligible = model.prepare(utterances).filter(is_context_eligible(model, context))
    return model.ask(seen_context(sessions.settle(eligible), sessions, size))


def infer_with_feedback(
    utterances: DataFrame,
    model: RowModel,
    sessions: Slices,
    size: int = CONTEXT_SIZE,
    listed: ContextColumns | None = None,
) -> DataFrame:
    """Add ``context``, ``answer`` and ``kept``. Rows flagged as ``carried`` only seed their session's context.

    ``listed`` defines columns to collect from the context utterances instead of ``context``.
    """
    # Lookahead only helps when a session is split into multiple slices.
    infer_fn = ask_ahead if model.lookahead and sessions.cuts else ask_in_turn
    return (
        infer_fn(model.prepare(utterances), model, sessions, size, listed)
        .filter("NOT carried")
        .drop("carried")
    )


def requires_sequential_inference(model: Model, context: ContextKind) -> bool:
    """Return whether a row's context depends on the model's responses to earlier rows."""
    if context not in get_args(ContextKind):
        raise ValueError(f"{context!r} is no kind of context.")
    if context == "seen" or model.keeps() is not None:
        return False
    if not isinstance(model, RowModel):
        raise TypeError(
            "The accepted context needs a model that foresees its verdicts or answers in turn."
        )
    return True


def is_context_eligible(model: Model, context: ContextKind) -> Column:
    """Match prepared utterances used as context in non-sequential inference. Only these can become events."""
    return lit(True) if context == "seen" else model.keeps()


def apply_fallback(responses: DataFrame) -> DataFrame:
    """Add ``annotation`` and ``status``. Failed calls and unparseable replies get fallback values and an ``error``."""
    annotation = col("annotation")
    return parse_annotation(responses, "answer.reply").withColumns(
        {
            "status": outcome_status(annotation["keep"]),
            "error": when(
                annotation.isNull(), coalesce("answer.error", lit("unreadable"))
            ),
            "annotation": coalesce(annotation, build_fallback_annotation("text")),
        }
    )


def filter_relevant(annotated: DataFrame) -> DataFrame:
    """Filter out utterances the model classified as table talk."""
    return annotated.filter(col("status") != "dropped")


def project_enriched(
    annotated: DataFrame, clock: Column, carry: Sequence[str] = ()
) -> DataFrame:
    """Select the ``carry`` columns, ``status`` and the eleven event fields, setting ``ingest_ts`` from ``clock``."""
    return annotated.withColumn("ingest_ts", format_ingest_ts(clock)).selectExpr(
        *carry,
        "status",
        "t AS event_time",
        "session_id",
        "campaign",
        "text AS raw_text",
        *(f"annotation.{name}" for name in ANNOTATION_FIELDS),
        "ingest_ts",
    )


def to_events(
    responses: DataFrame, clock: Column, carry: Sequence[str] = ()
) -> DataFrame:
    """Convert batch or streaming model responses to events, one per accepted utterance."""
    return project_enriched(filter_relevant(apply_fallback(responses)), clock, carry)


def enrich(
    deliveries: DataFrame,
    model: Model,
    clock: Column | None = None,
    context: ContextKind = "accepted",
    quarantine: str | None = None,
) -> DataFrame:
    """Enrich an entire raw log, starting from an empty context. ``clock`` defaults to the current timestamp.

    ``error`` holds the failure reason for fallback events. Malformed deliveries are appended to the Parquet directory
    ``quarantine``, if given. Every action on the result calls the model again, so write it to storage before reusing it.
    """
    if quarantine is None:
        messages = deduplicate_messages(deliveries)
    else:
        decoded = staged(decode_with_rejects(deliveries), "messages")
        extract_rejects(decoded).hint("rebalance").write.mode("append").parquet(
            quarantine
        )
        messages = (
            decoded.filter("reject IS NULL")
            .drop("reject")
            .dropDuplicates(list(MESSAGE_ID))
        )
    responses = infer_in_context(
        messages,
        model,
        slice_sessions(messages, None if model.reads_context else 0),
        context,
    )
    clock = current_timestamp() if clock is None else clock
    return to_events(responses, clock, carry=["topic_partition", "msg_offset", "error"])
