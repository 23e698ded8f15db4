"""Stateful streaming inference, where each model request depends on the previous responses.

As in :mod:`tablescribe.operators.feedback`, a session's calls must run sequentially. Here the context
is kept in Spark's state store, which suits the small, frequent batches of live play.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from datetime import timedelta

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    struct,
    timestamp_micros,
    to_json,
    unix_micros,
    when,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tablescribe.models.base import RESPONSE_COLUMNS, ModelResponse, RowModel, Utterance
from tablescribe.models.conversation import Conversation, Turn
from tablescribe.operators.messages import SESSION_KEYS
from tablescribe.schemas import extend_schema
from tablescribe.vocabulary import CONTEXT_SIZE

_ROWS_PER_CHUNK = 10_000
_SKIPPED_TURN = Turn((), ModelResponse(), kept=False)
_STATE_SCHEMA = "last_offset bigint, offsets array<bigint>, clocks array<string>, texts array<string>"


def infer_with_session_state(
    messages: DataFrame, model: RowModel, state_ttl: timedelta | None = None
) -> DataFrame:
    """Add ``answer`` and ``context_offsets`` to a decoded message stream, calling the model once per valid message.

    Session state holds the most recently accepted utterances and the last offset seen. Each partition
    arrives in offset order, so a message at or below that offset is a duplicate. A partition's
    malformed messages are grouped as a separate session, so they are deduplicated too.
    """
    # Use epoch microseconds to avoid time zone conversion in pandas.
    input_df = messages.withColumn("sent_at", unix_micros("sent_at"))
    output_schema = extend_schema(
        input_df.schema, f"{RESPONSE_COLUMNS}, context_offsets array<bigint>"
    )
    respond = model.responder()

    def process_session(
        _: tuple, chunks: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        last_offset, saved_offsets, event_times, texts = (
            state.get if state.exists else (None, [], [], [])
        )
        conversation = Conversation(
            respond, CONTEXT_SIZE, map(Utterance, event_times, texts)
        )
        context_offsets = deque(saved_offsets, CONTEXT_SIZE)
        output_rows = []
        for message in _get_new_messages(chunks, last_offset):
            last_offset = message["msg_offset"]
            utterance = Utterance(message["t"], message["text"])
            _, response, is_accepted = (
                _SKIPPED_TURN if message["reject"] else conversation.take(utterance)
            )
            output_rows.append((*message.values(), *response, list(context_offsets)))
            if is_accepted:
                context_offsets.append(last_offset)
            if len(output_rows) == _ROWS_PER_CHUNK:
                yield pd.DataFrame(
                    output_rows, columns=output_schema.names, dtype=object
                )
                output_rows = []
        context = conversation.context
        state.update(
            (
                last_offset,
                list(context_offsets),
                [utterance.t for utterance in context],
                [utterance.text for utterance in context],
            )
        )
        if state_ttl:
            state.setTimeoutDuration(state_ttl // timedelta(milliseconds=1))
        yield pd.DataFrame(output_rows, columns=output_schema.names, dtype=object)

    # Spark converts each input column separately for every group, so pack them into two to reduce overhead.
    session_key = struct(
        *SESSION_KEYS, when(col("reject").isNotNull(), True).alias("malformed")
    )
    packed_df = input_df.select(
        to_json(session_key).alias("session"), struct("*").alias("message")
    )
    timeout = (
        GroupStateTimeout.ProcessingTimeTimeout
        if state_ttl
        else GroupStateTimeout.NoTimeout
    )
    responses = packed_df.groupBy("session").applyInPandasWithState(
        process_session, output_schema, _STATE_SCHEMA, "append", timeout
    )
    restored_columns = {
        "sent_at": timestamp_micros("sent_at"),
        "answer": struct(*ModelResponse._fields),
    }
    return responses.withColumns(restored_columns).drop(*ModelResponse._fields)


def _get_new_messages(
    chunks: Iterator[pd.DataFrame], last_offset: int | None
) -> list[dict]:
    """Return a session's messages in this batch after ``last_offset``, deduplicated and sorted by offset."""
    messages_by_offset = {
        message["msg_offset"]: message
        for chunk in chunks
        for message in chunk["message"]
    }
    return [
        messages_by_offset[offset]
        for offset in sorted(messages_by_offset)
        if last_offset is None or offset > last_offset
    ]
