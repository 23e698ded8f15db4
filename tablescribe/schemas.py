"""Explicit schemas, so that no job relies on schema inference."""

from __future__ import annotations

from pyspark.sql.types import StructType

_EVENT_COLUMNS = """
    event_time string, session_id string, campaign string, raw_text string, character string,
    action string, roll int, roll_type string, party_risk string, dm_hint string, ingest_ts string
"""

# Schemas of the archive tables, keyed by table name.
TABLE_SCHEMAS = {
    "recordings": """
        recording_id bigint, origin string, is_link boolean, clip_start string, clip_end string,
        campaign string, recorded_at timestamp, segments array<struct<start: double, text: string>>
    """,
    "transcript_files": """
        file_id bigint, file_name string, session_id string, campaign string, speed double
    """,
    "transcript_lines": "file_id bigint, line_no bigint, line_text string",
    "raw_messages": """
        msg_offset bigint, topic_partition int, msg_key binary, msg_value binary, sent_at timestamp
    """,
    "model_responses": """
        call_id bigint, topic_partition int, msg_offset bigint, model_name string,
        finished_at timestamp, latency_ms int, http_status int, body string
    """,
    "model_prices": "model_name string, input_cents int, output_cents int",
    "enriched_messages": "msg_offset bigint, msg_value binary, sent_at timestamp",
    "stored_events": f"doc_id bigint, store_name string, ts timestamp, {_EVENT_COLUMNS}",
}

# Message envelope shared by all log backends.
ENVELOPE_SCHEMA = """
    topic_partition int, msg_offset bigint, msg_key binary, msg_value binary, sent_at timestamp,
    headers map<string, string>
"""

# Previous utterances passed to the model as context, oldest first.
CONTEXT_TYPE = "array<struct<t: string, text: string>>"

# Event store row: the event fields plus lineage and maintenance metadata.
STORED_EVENT_SCHEMA = f"""
    doc_id bigint, ts timestamp, {_EVENT_COLUMNS},
    topic_partition int, msg_offset bigint, sent_at timestamp, headers map<string, string>, ts_parsed boolean,
    last_change string, copies bigint
"""


def extend_schema(schema: StructType, columns_ddl: str) -> StructType:
    """Return a new schema with the columns in ``columns_ddl`` appended."""
    return StructType([*schema, *StructType.fromDDL(columns_ddl)])
