"""Per-message outcomes of a micro-batch and the sinks they are written to."""

from __future__ import annotations

import logging
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    current_timestamp,
    expr,
    lit,
    when,
)
from pyspark.sql.types import StructType

from tablescribe.files import Files
from tablescribe.models.recorded import record_calls
from tablescribe.operators.enrichment import apply_fallback, project_enriched
from tablescribe.operators.events import encode_events
from tablescribe.operators.messages import extract_rejects
from tablescribe.session import short_lived_tables, staged
from tablescribe.sources.logs import Log
from tablescribe.sources.versioned import BatchId
from tablescribe.streaming.running import print_lines

STATUSES = ("ok", "fallback", "dropped", "rejected")

_DROPPED_TEXT = "left(raw_text, 60)"
_DETAIL_EXPR = f"CASE status WHEN 'rejected' THEN NULL WHEN 'dropped' THEN {_DROPPED_TEXT} ELSE dm_hint END"
_TRACE_SCHEMA = """
    topic_partition int, msg_offset bigint, status string, error string, session_id string, event_time string,
    detail string, batch_no bigint, batch_count bigint
"""

# Lineage headers: each event's source message, fallback status and context offsets.
_HEADERS_EXPR = """map(
    'source_partition', string(topic_partition),
    'source_offset', string(msg_offset),
    'status', status,
    'context_offsets', to_json(context_offsets)
)"""

_CONSOLE_LINE_EXPR = f"""format_string('%-8s %d/%d %s', status, topic_partition, msg_offset, to_json(CASE status
    WHEN 'rejected' THEN array(get_json_object(reject, '$.status'))
    WHEN 'dropped' THEN array(event_time, {_DROPPED_TEXT})
    WHEN 'fallback' THEN array(event_time, `character`, party_risk, dm_hint, error)
    ELSE array(event_time, `character`, party_risk, dm_hint)
END))"""


@dataclass(frozen=True)
class Trace:
    """An audit table with one row per message, including dropped and malformed ones, and per-batch status counts."""

    folder: str

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all trace rows. ``batch_count`` is the number of rows with the same status in the same batch."""
        Files(spark, self.folder).make_folder(self.folder)
        return spark.read.schema(_TRACE_SCHEMA).parquet(
            self.folder, recursiveFileLookup=True, pathGlobFilter="*.parquet"
        )

    def counts(self, spark: SparkSession) -> DataFrame:
        """Return each ``batch_no`` with one count column per status, without scanning the trace rows."""
        Files(spark, self.folder).make_folder(self.folder)
        schema = ", ".join(f"{name} bigint" for name in ("batch_no", *STATUSES))
        return spark.read.json(
            self.folder, schema, recursiveFileLookup=True, pathGlobFilter="*.json"
        )

    def write(
        self, outcomes: DataFrame, counts: dict[str, int], batch: BatchId
    ) -> None:
        """Atomically append a batch's rows and counts, unless the batch was already written."""
        columns = {
            "error": expr("if(error = 'bad_body', 'unreadable', error)"),
            "detail": expr(_DETAIL_EXPR),
            "batch_no": lit(batch.number),
            "batch_count": coalesce(
                *(when(col("status") == status, n) for status, n in counts.items())
            ),
        }
        files = Files(outcomes.sparkSession, self.folder)
        with files.draft(self.folder) as staging_dir:
            outcomes.withColumns(columns).to(
                StructType.fromDDL(_TRACE_SCHEMA)
            ).write.parquet(staging_dir)
            files.create_json(
                f"{staging_dir}/counts.json", {"batch_no": batch.number, **counts}
            )
            files.adopt(staging_dir, f"{self.folder}/{batch}")


@dataclass(frozen=True, eq=False)
class OutcomeSinks:
    """The sinks for a batch's outcomes. Outcomes are materialized first, so no sink triggers extra model calls."""

    sink: Log
    quarantine: str
    clock: Column | None = None
    calls: str | None = None
    trace: Trace | None = None
    echo: bool = False

    def write(
        self, responses: DataFrame, batch: BatchId, unasked: DataFrame | None = None
    ) -> None:
        """Publish events from decoded messages and their model responses, and report every message's outcome.

        A caller that has cached the batch can pass all malformed messages and known table talk separately as
        ``unasked``. These have no response to parse or stage, so the quarantine and trace read them directly.
        """
        observation = Observation()
        status = col("status")
        with short_lived_tables():
            outcomes = staged(
                _observe_status_counts(self._outcomes(responses), observation),
                "outcomes",
            )
            counts = Counter(dict.fromkeys(STATUSES, 0) | observation.get)
            if self.calls:
                record_calls(outcomes, self.calls)
            if counts["ok"] or counts["fallback"]:
                events = outcomes.filter(status.isin("ok", "fallback")).withColumn(
                    "sent_at", col("stamped_at")
                )
                self.sink.append(
                    encode_events(events).withColumn("headers", expr(_HEADERS_EXPR)),
                    batch,
                )
            if unasked is not None:
                skipped_outcomes = _build_skipped_outcomes(unasked)
                counts.update(self._set_aside(skipped_outcomes, batch))
                outcomes = union_outcomes(outcomes, skipped_outcomes)
            elif counts["rejected"]:
                self._set_aside(outcomes, batch)
            if any(counts.values()):
                self._report(outcomes, counts, batch)

    def _outcomes(self, responses: DataFrame) -> DataFrame:
        timestamped = responses.withColumn(
            "stamped_at", current_timestamp() if self.clock is None else self.clock
        )
        with_status = apply_fallback(timestamped).withColumns(
            {
                "status": expr("if(reject IS NULL, status, 'rejected')"),
                "error": expr("if(reject IS NULL, error, NULL)"),
            }
        )
        call_columns = [
            name
            for name in ("answer", "superseded")
            if self.calls and name in responses.columns
        ]
        passthrough_columns = [
            "topic_partition",
            "msg_offset",
            "sent_at",
            "stamped_at",
            "context_offsets",
            "error",
            "reject",
            *call_columns,
        ]
        return project_enriched(with_status, col("stamped_at"), passthrough_columns)

    def _set_aside(self, outcomes: DataFrame, batch: BatchId) -> dict[str, int]:
        """Quarantine any malformed messages and count all ``outcomes`` by status in the same pass."""
        files = Files(outcomes.sparkSession, self.quarantine)
        observation = Observation()
        with files.draft(self.quarantine) as staging_dir:
            extract_rejects(
                _observe_status_counts(outcomes, observation)
            ).write.parquet(staging_dir)
            counts = observation.get
            if counts.get("rejected"):
                files.adopt(staging_dir, f"{self.quarantine}/batch={batch}")
        return counts

    def _report(
        self, outcomes: DataFrame, counts: dict[str, int], batch: BatchId
    ) -> None:
        summary = f"batch {batch.number}: {', '.join(f'{count} {status}' for status, count in counts.items())}"
        logging.getLogger(__name__).info(summary)
        if self.trace:
            self.trace.write(outcomes, counts, batch)
        if self.echo:
            print_lines(
                outcomes.orderBy("topic_partition", "msg_offset").selectExpr(
                    _CONSOLE_LINE_EXPR
                )
            )
            print(summary)


def union_outcomes(responses: DataFrame, unasked: DataFrame) -> DataFrame:
    """Union messages with and without a model response. Response columns are null for ``unasked`` rows."""
    return responses.unionByName(unasked, allowMissingColumns=True)


def _observe_status_counts(outcomes: DataFrame, observation: Observation) -> DataFrame:
    return outcomes.observe(
        observation,
        *(count_if(col("status") == status).alias(status) for status in STATUSES),
    )


def _build_skipped_outcomes(unasked: DataFrame) -> DataFrame:
    """Build outcome rows for decoded messages that were not sent to the model."""
    status_expr = "if(reject IS NULL, 'dropped', 'rejected') AS status"
    utterance_exprs = ("t AS event_time", "session_id", "text AS raw_text")
    return unasked.selectExpr(
        "topic_partition",
        "msg_offset",
        "sent_at",
        "reject",
        status_expr,
        *utterance_exprs,
    )
