"""Decode, validate and order messages from the raw log.

A log may deliver a message more than once. Deliveries with the same partition and offset are duplicates
and count as one message; identical content at a different offset is a separate message.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    from_json,
    greatest,
    lit,
    unix_micros,
)

from tablescribe.functions.clock import clock_to_seconds
from tablescribe.functions.expressions import integer_divide
from tablescribe.functions.strict_json import is_json
from tablescribe.operators.ordered import (
    Slices,
    preceding_max,
    previous_value,
    row_number,
    running_total,
)
from tablescribe.operators.parsing import RECORD_COL, with_parsed_record
from tablescribe.vocabulary import MESSAGE_FIELDS, MESSAGE_ID

# Offsets are ordered only within a partition, so a session ID found in two partitions counts as two sessions.
SESSION_KEYS = ("topic_partition", "session_id")

# The message value as a string, or null if it is not valid UTF-8.
VALUE_TEXT_EXPR = "try_validate_utf8(cast(msg_value AS string))"

_STATUS_EXPR = f"""CASE
    WHEN {RECORD_COL} IS NOT NULL THEN 'ok'
    WHEN msg_value IS NULL OR length(msg_value) = 0 THEN 'empty'
    WHEN {is_json(VALUE_TEXT_EXPR)} THEN 'not_object'
    ELSE 'malformed'
END"""
_REJECT_SCHEMA = (
    "msg_key binary, msg_value binary, headers map<string, string>, status string"
)


def decode_messages(
    deliveries: DataFrame, fields: Sequence[str] = MESSAGE_FIELDS
) -> DataFrame:
    """Decode the given fields from well-formed batch or streaming deliveries, without deduplicating."""
    decoded = with_parsed_record(deliveries, VALUE_TEXT_EXPR, fields).filter(
        f"{RECORD_COL} IS NOT NULL"
    )
    return decoded.selectExpr(
        "topic_partition", "msg_offset", "sent_at", *map(_field_expr, fields)
    )


def deduplicate_messages(
    deliveries: DataFrame, fields: Sequence[str] = MESSAGE_FIELDS
) -> DataFrame:
    """Decode and deduplicate well-formed messages. Only the given fields are parsed and shuffled."""
    return decode_messages(deliveries, fields).dropDuplicates(list(MESSAGE_ID))


def rejected(deliveries: DataFrame) -> DataFrame:
    """Return deliveries that are not JSON objects, with their raw bytes and the rejection reason in ``status``."""
    malformed = with_parsed_record(deliveries, VALUE_TEXT_EXPR, []).filter(
        f"{RECORD_COL} IS NULL"
    )
    return malformed.withColumn("status", expr(_STATUS_EXPR)).drop(RECORD_COL)


def decode_with_rejects(deliveries: DataFrame) -> DataFrame:
    """Decode all batch or streaming deliveries in a single pass, including malformed ones.

    Malformed rows have null fields and a ``reject`` payload for :func:`extract_rejects`. Valid rows have a null ``reject``.
    """
    raw_columns = [
        name
        for name in ("msg_key", "msg_value", "headers")
        if name in deliveries.columns
    ]
    reject_expr = f"if({RECORD_COL} IS NULL, to_json(struct({', '.join(raw_columns)}, {_STATUS_EXPR} AS status)), NULL) AS reject"
    decoded = with_parsed_record(deliveries, VALUE_TEXT_EXPR, MESSAGE_FIELDS)
    return decoded.selectExpr(
        "topic_partition",
        "msg_offset",
        "sent_at",
        *map(_field_expr, MESSAGE_FIELDS),
        reject_expr,
    )


def extract_rejects(decoded: DataFrame) -> DataFrame:
    """Extract malformed rows from :func:`decode_with_rejects` output, in the format of :func:`rejected`."""
    rejects = decoded.filter("reject IS NOT NULL").withColumn(
        "reject", from_json("reject", _REJECT_SCHEMA)
    )
    return rejects.select("topic_partition", "msg_offset", "sent_at", "reject.*")


def quarantine_rejected(deliveries: DataFrame, quarantine_path: str) -> None:
    """Append a batch's rejected deliveries to ``quarantine_path`` as Parquet, rebalancing to avoid small files."""
    rejected(deliveries).hint("rebalance").write.mode("append").parquet(quarantine_path)


def decode_events(deliveries: DataFrame) -> DataFrame:
    """Decode each message with its delivery count, parse status and whether its key matches its session ID."""
    delivery_counts = deliveries.groupBy(*MESSAGE_ID, "msg_key", "msg_value").agg(
        count("*").alias("deliveries")
    )
    key_matches = f"coalesce(msg_key = cast({RECORD_COL}.session_id AS binary), false)"
    return with_parsed_record(
        delivery_counts, VALUE_TEXT_EXPR, MESSAGE_FIELDS
    ).selectExpr(
        "topic_partition",
        "msg_offset",
        "deliveries",
        f"{_STATUS_EXPR} AS status",
        *map(_field_expr, MESSAGE_FIELDS),
        f"CASE WHEN {RECORD_COL} IS NOT NULL THEN {key_matches} END AS key_matches",
    )


def join_by_message(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    """Join two aggregates on message ID. A sort-merge join reuses their shuffles; both are too large to broadcast."""
    return left.join(right.hint("merge"), list(MESSAGE_ID), how)


def slice_sessions(messages: DataFrame, max_session_size: int | None = None) -> Slices:
    """Build session slices ordered by offset. ``max_session_size`` is a known upper bound on messages per session, if any."""
    return Slices.of(
        messages,
        SESSION_KEYS,
        ["msg_offset"],
        row_id=MESSAGE_ID,
        largest_group=max_session_size,
    )


def order_events(deliveries: DataFrame) -> DataFrame:
    """Return each message's sequence number in its session and its lag behind the latest preceding send time."""
    messages = deduplicate_messages(deliveries, ["session_id", "t"])
    sessions = slice_sessions(messages)
    sent_micros = unix_micros("sent_at")
    numbered = sessions.running(
        sessions.settle(messages), place=row_number(), latest=preceding_max(sent_micros)
    )
    return numbered.select(
        "topic_partition",
        "msg_offset",
        "session_id",
        (col("place") - 1).alias("seq"),
        "t",
        greatest(integer_divide(col("latest") - sent_micros, 1000), lit(0)).alias(
            "late_ms"
        ),
    )


def replay_runs(deliveries: DataFrame) -> DataFrame:
    """Split each session into runs wherever its game clock decreases, which indicates a replay under the same ID."""
    messages = deduplicate_messages(deliveries, ["session_id", "t"])
    sessions = slice_sessions(messages)
    timed = messages.select(
        *SESSION_KEYS, "msg_offset", clock_to_seconds(col("t")).alias("t_sec")
    )
    timed = timed.filter(col("t_sec").isNotNull())
    with_previous = sessions.running(
        sessions.settle(timed), before=previous_value(col("t_sec"))
    )
    is_run_start = col("before").isNull() | (col("t_sec") < col("before"))
    numbered = sessions.running(
        sessions.settle(with_previous), run_no=running_total(is_run_start.cast("int"))
    )
    return numbered.groupBy(*SESSION_KEYS, "run_no").agg(
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
        F.min("t_sec").alias("first_sec"),
        F.max("t_sec").alias("last_sec"),
        count("*").alias("messages"),
    )


def _field_expr(name: str) -> str:
    if name == "text":
        return f"CASE WHEN {RECORD_COL} IS NOT NULL THEN coalesce({RECORD_COL}.text, '') END AS text"
    return f"{RECORD_COL}.{name} AS {name}"
