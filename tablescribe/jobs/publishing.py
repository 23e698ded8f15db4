"""Bulk-publish transcripts to the raw log and events to the enriched log, with no delay between messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    replace,
    struct,
    substring_index,
    url_decode,
    when,
)

from tablescribe.operators import transcripts
from tablescribe.operators.events import encode_events
from tablescribe.operators.recordings import (
    assign_recording_sessions,
    clean_segments,
    clip_segments,
    explode_segments,
    recording_session_id,
)
from tablescribe.session import staged
from tablescribe.sources.logs import Log
from tablescribe.sources.transcripts import read_lines, recording_of_line
from tablescribe.vocabulary import DEFAULT_CAMPAIGN, DEFAULT_SESSION, LINE_ID


def publish_transcripts(
    lines: DataFrame,
    sink: Log,
    quarantine_path: str,
    settings: DataFrame | None = None,
    default_session: str | Column = DEFAULT_SESSION,
    default_campaign: str = DEFAULT_CAMPAIGN,
) -> None:
    """Publish every utterance to the raw log, keyed by session and ordered by file and line.

    ``settings`` can override ``session_id`` and ``campaign`` per file. A line that is neither
    blank nor a JSON object is appended to ``quarantine_path`` with its file and line number.
    """
    is_malformed = col("status") == "malformed"
    parsed = transcripts.parse_lines(lines).withColumn(
        "own_session", lit(default_session)
    )
    parsed = staged(
        parsed.withColumn("line_text", when(is_malformed, col("line_text"))), "lines"
    )
    parsed.filter(is_malformed).select(*lines.columns).hint("rebalance").write.mode(
        "append"
    ).parquet(quarantine_path)
    valid_lines = parsed.filter(~is_malformed).select(
        *LINE_ID, "t", "text", "own_session"
    )
    tagged = transcripts.tag_session(
        valid_lines, settings, col("own_session"), default_campaign
    )
    sink.publish(transcripts.to_messages(tagged), order=LINE_ID)


def publish_folder(
    spark: SparkSession,
    folder: str,
    sink: Log,
    quarantine_path: str,
    settings: DataFrame | None = None,
    session: str | None = None,
    campaign: str = DEFAULT_CAMPAIGN,
) -> None:
    """Publish the JSON Lines files under a folder.

    ``settings`` can override ``session_id`` and ``campaign`` by ``file_name``; if a name has several rows, the
    smallest ``(session_id, campaign)`` is used. Other lines are assigned to ``session``. If that is not set, each
    recording gets its own session, and only lines with no recording use the default session.
    """
    lines = read_lines(spark, folder)
    if settings is not None:
        basename = url_decode(
            replace(substring_index("file_name", "/", -1), lit("+"), lit("%2B"))
        )
        overrides = settings.groupBy("file_name").agg(
            F.min(struct("session_id", "campaign")).alias("chosen")
        )
        files = lines.select("file_id", basename.alias("file_name")).distinct()
        settings = files.join(overrides, "file_name").select("file_id", "chosen.*")
    default_session = coalesce(
        recording_session_id(recording_of_line()), lit(DEFAULT_SESSION)
    )
    publish_transcripts(
        lines, sink, quarantine_path, settings, session or default_session, campaign
    )


def publish_recordings(recordings: DataFrame, sink: Log) -> None:
    """Clean and clip recordings, then publish them directly to the raw log with one session per recording."""
    utterances = explode_segments(
        clip_segments(clean_segments(assign_recording_sessions(recordings)))
    )
    lines = utterances.withColumns(
        {"file_id": col("recording_id"), "line_no": col("seq") + 1}
    )
    sink.publish(transcripts.to_messages(lines), order=LINE_ID)


def publish_events(events: DataFrame, sink: Log) -> None:
    """Republish stored events to an enriched log, each with a ``doc_id`` header, to populate a new store or view."""
    messages = encode_events(events).withColumn(
        "headers", expr("map('doc_id', string(doc_id))")
    )
    sink.publish(messages, order=["ts", "doc_id"])
