"""Encode and decode events for the enriched log, and convert them to documents for a store."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    format_string,
    from_json,
    lit,
    raise_error,
    shiftleft,
    shiftright,
    when,
)

from tablescribe.functions.instants import parse_ingest_ts
from tablescribe.functions.strict_json import extract_int_field
from tablescribe.functions.text import hash_texts, encode_json
from tablescribe.operators.messages import VALUE_TEXT_EXPR
from tablescribe.operators.parsing import RECORD_COL, with_parsed_record
from tablescribe.vocabulary import EVENT_FIELDS, UTTERANCE_ID

# The partition is stored in the low bits of a document ID, so IDs sort in offset order.
_PARTITION_BITS, _OFFSET_BITS = 12, 51


def encode_events(events: DataFrame) -> DataFrame:
    """Serialize the eleven event fields to a JSON ``msg_value`` with a null key. Other columns are preserved."""
    message_columns = {
        "msg_key": lit(None).cast("binary"),
        "msg_value": encode_json(*EVENT_FIELDS).cast("binary"),
    }
    return events.withColumns(message_columns).drop(*EVENT_FIELDS)


def decode_enriched_events(
    deliveries: DataFrame, fields: Sequence[str] = EVENT_FIELDS
) -> DataFrame:
    """Decode the given event fields from well-formed batch or streaming deliveries, without deduplicating.

    Other payload fields are ignored, which removes transport fields such as ``event`` and
    ``@version``. ``ts`` is the time axis of all charts. It is parsed from ``ingest_ts`` where
    possible (flagged by ``ts_parsed``) and falls back to the message timestamp.
    """
    field_exprs = {name: f"{RECORD_COL}.{name}" for name in fields} | {
        "roll": extract_int_field(RECORD_COL, VALUE_TEXT_EXPR, "roll")
    }
    return (
        with_parsed_record(deliveries, VALUE_TEXT_EXPR, [*fields, "ingest_ts"])
        .filter(f"{RECORD_COL} IS NOT NULL")
        .withColumn("_stamped", parse_ingest_ts(col(f"{RECORD_COL}.ingest_ts")))
        .selectExpr(
            "*",
            *(f"{field_exprs[name]} AS `{name}`" for name in fields),
            "coalesce(_stamped, sent_at) AS ts",
            "_stamped IS NOT NULL AS ts_parsed",
        )
        .drop(RECORD_COL, "_stamped", "msg_key", "msg_value")
    )


def with_lineage(events: DataFrame) -> DataFrame:
    """Extract the source partition and offset, ``status`` and ``context_offsets`` from enriched event headers."""
    headers = col("headers")
    return events.withColumns(
        {
            "topic_partition": headers["source_partition"].cast("int"),
            "msg_offset": headers["source_offset"].cast("bigint"),
            "status": headers["status"],
            "context_offsets": from_json(headers["context_offsets"], "array<bigint>"),
        }
    )


def get_sample_offset(deliveries: DataFrame) -> int:
    """Return the offset of an arbitrary message in the log, or 0 if the log is empty."""
    return next((row.msg_offset for row in deliveries.select("msg_offset").take(1)), 0)


def to_documents(
    events: DataFrame, store_name: str, reference_offset: int = 0
) -> DataFrame:
    """Add ``store_name`` and a deterministic ``doc_id`` derived from each event's partition and offset.

    IDs can encode 4,096 partitions and the block of 2**51 offsets containing ``reference_offset``. An event
    outside those ranges fails the job to prevent ID collisions.
    """
    offset = col("msg_offset").cast("bigint")
    partition = col("topic_partition")
    packed_id = shiftleft(offset, _PARTITION_BITS).bitwiseOR(partition)
    in_other_block = (
        shiftright(offset, _OFFSET_BITS) != reference_offset >> _OFFSET_BITS
    )
    is_out_of_range = in_other_block | (shiftright(partition, _PARTITION_BITS) != 0)
    error_message = format_string(
        "Offset %d of partition %d does not fit into a doc_id.", offset, partition
    )
    doc_id = when(is_out_of_range, raise_error(error_message)).otherwise(packed_id)
    return events.withColumns({"doc_id": doc_id, "store_name": lit(store_name)})


def utterance_digest() -> Column:
    """Return a hash that identifies an event's utterance, as a compact key for shuffles and state."""
    return hash_texts(*UTTERANCE_ID)
