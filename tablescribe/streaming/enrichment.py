"""The main streaming job, which turns raw messages into enriched events."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tablescribe.files import Files
from tablescribe.models.base import Model
from tablescribe.operators.context import ContextKind, seen_context
from tablescribe.operators.enrichment import (
    infer_with_feedback,
    is_context_eligible,
    requires_sequential_inference,
)
from tablescribe.operators.events import decode_enriched_events, with_lineage
from tablescribe.operators.messages import (
    SESSION_KEYS,
    slice_sessions,
    decode_with_rejects,
)
from tablescribe.session import cached, short_lived_tables, staged
from tablescribe.sources.logs import ArchivedLog, Log, Source, StartPosition
from tablescribe.streaming.feedback import infer_with_session_state
from tablescribe.streaming.outcomes import OutcomeSinks, Trace, union_outcomes
from tablescribe.streaming.repeats import NewBatch, for_each_new_batch
from tablescribe.streaming.running import Pace, for_each_batch, get_live_trigger
from tablescribe.streaming.tables import LookbackBuffer, union_with_lookback
from tablescribe.vocabulary import CONTEXT_SIZE, EVENT_FIELDS, MESSAGE_ID

_UTTERANCE_SCHEMA = (
    "topic_partition int, session_id string, msg_offset bigint, t string, text string"
)


@dataclass(frozen=True, eq=False)
class Enrichment:
    """Annotates each raw message once, drops table talk, and publishes the rest.

    If the context is known before inference, or the model supports a ``lookahead``, even a single
    session is processed in parallel. Otherwise each session's model calls run sequentially. The two
    modes store context differently, so switching between them requires a new checkpoint directory.

    Events are timestamped with ``clock``, which defaults to the current time. Context older than
    ``forget_after`` may be evicted to prevent unbounded state growth. If ``calls`` is set, live model
    calls are recorded in that directory for failure, latency and cost reports.
    ``trace`` stores the outcome of every message, and ``echo`` prints it.
    """

    model: Model
    context: ContextKind = "accepted"
    clock: Column | None = None
    forget_after: timedelta | None = None
    calls: str | None = None
    trace: Trace | None = None
    echo: bool = False

    def start(
        self,
        spark: SparkSession,
        source: Source,
        sink: Log,
        checkpoint_dir: str,
        *,
        start: StartPosition = "latest",
        pace: Pace | None = None,
        quarantine: str | None = None,
    ) -> list[StreamingQuery]:
        """Start the job, writing malformed messages to ``quarantine`` (by default under ``checkpoint_dir``).

        The first run begins at ``start``, which by default skips the backlog of earlier games. Later runs
        resume from ``checkpoint_dir`` and restore each session's context. ``pace`` defaults to the live
        trigger. In sequential mode, a task holds all of a session's rows for the batch in memory, so a
        large backlog needs a batch size limit or a lookahead.
        """
        pace = pace or get_live_trigger(spark, source)
        is_sequential = (
            requires_sequential_inference(self.model, self.context)
            and not self.model.lookahead
        )
        _require_same_context_mode(
            spark, checkpoint_dir, "in turn" if is_sequential else "in parallel"
        )
        sinks = OutcomeSinks(
            sink,
            quarantine or f"{checkpoint_dir}/rejected",
            self.clock,
            self.calls,
            self.trace,
            self.echo,
        )
        envelopes = source.stream(spark, checkpoint_dir, start, pace.batch_rows)
        if is_sequential:
            writer = for_each_batch(
                infer_with_session_state(
                    decode_with_rejects(envelopes), self.model, self.forget_after
                ),
                sinks.write,
            )
        else:
            context_buffer = LookbackBuffer(
                spark,
                f"{checkpoint_dir}/contexts",
                _UTTERANCE_SCHEMA,
                SESSION_KEYS,
                CONTEXT_SIZE,
                self.forget_after,
            )
            enrich = partial(self._enrich, context_buffer, sinks)
            is_full_replay = isinstance(source, ArchivedLog) and start == "earliest"
            writer = for_each_new_batch(
                envelopes,
                source.repeats,
                checkpoint_dir,
                enrich,
                whole_log_first=is_full_replay,
            )
        return [pace.start(spark, writer, f"{checkpoint_dir}/events")]

    def _enrich(
        self, context_buffer: LookbackBuffer, sinks: OutcomeSinks, batch: NewBatch
    ) -> None:
        # The context buffer is committed last, so any batch it contains is already published and can be skipped.
        if context_buffer.are_past(batch.id):
            return
        enrich = (
            self._enrich_ahead
            if requires_sequential_inference(self.model, self.context)
            else self._enrich_at_once
        )
        with short_lived_tables():
            enrich(
                context_buffer,
                sinks,
                batch,
                decode_with_rejects(batch.deliveries).dropDuplicates(list(MESSAGE_ID)),
            )

    def _enrich_ahead(
        self,
        context_buffer: LookbackBuffer,
        sinks: OutcomeSinks,
        batch: NewBatch,
        messages: DataFrame,
    ) -> None:
        with cached(messages):
            if not batch.measure(messages):
                return
            valid_messages = messages.filter("reject IS NULL")
            session_slices = slice_sessions(valid_messages, batch.largest_partition)
            lookback = context_buffer.of(valid_messages)
            offset_columns = {"context_offsets": col("msg_offset")}
            responses = infer_with_feedback(
                union_with_lookback(valid_messages, lookback),
                self.model,
                session_slices,
                listed=offset_columns,
            )
            if not session_slices.cuts:
                # Stage the responses: they are read twice, and no lookahead pass has materialized them.
                responses = staged(responses, "answers")
            sinks.write(
                union_outcomes(responses, messages.filter("reject IS NOT NULL")),
                batch.id,
            )
            context_buffer.extend(responses.filter("kept"), batch.id)

    def _enrich_at_once(
        self,
        context_buffer: LookbackBuffer,
        sinks: OutcomeSinks,
        batch: NewBatch,
        messages: DataFrame,
    ) -> None:
        model = self.model.narrowed_to(batch.offsets)
        needs_inference = col("reject").isNull() & is_context_eligible(
            model, self.context
        )
        with cached(model.prepare(messages)) as prepared:
            if not batch.measure(prepared):
                return
            eligible_messages = prepared.filter(needs_inference)
            session_slices = slice_sessions(eligible_messages, batch.largest_partition)
            lookback = context_buffer.of(eligible_messages, batch.rows)
            with_context = seen_context(
                union_with_lookback(eligible_messages, lookback),
                session_slices,
                context_offsets=col("msg_offset"),
            )
            sinks.write(
                model.ask(with_context.filter("NOT carried")),
                batch.id,
                unasked=prepared.filter(~needs_inference),
            )
            context_buffer.extend(eligible_messages, batch.id)


def decode_published_events(
    envelopes: DataFrame, fields: Sequence[str] = EVENT_FIELDS
) -> DataFrame:
    """Decode ``fields`` from published events, with their source lineage, ``status`` and ``context_offsets``."""
    return with_lineage(decode_enriched_events(envelopes, fields))


def _require_same_context_mode(
    spark: SparkSession, checkpoint_dir: str, mode: str
) -> None:
    """Reject a restart in a different mode, which would silently run without the saved context."""
    files = Files(spark, checkpoint_dir)
    mode_path = f"{checkpoint_dir}/way.json"
    if not files.exists(mode_path):
        files.create_json(mode_path, mode)
    if (saved_mode := files.read_json(mode_path)) != mode:
        raise ValueError(
            f"{checkpoint_dir} belongs to a job that asked {saved_mode}; asking {mode} needs a new folder."
        )
