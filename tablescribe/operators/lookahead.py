"""Speculative inference with the accepted context, for sessions too long to process sequentially.

All slices of a session first run in parallel from an empty context. Once the preceding keep/drop
decisions are known, a slice is reprocessed, calling the model again for rows that had the wrong
context. Incorrect entries soon leave the context window, so this costs only a few calls per slice.
Every final response is based on the correct context. Each pass finalizes at least one more slice
per session, and all slices usually converge on the second pass.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator, Mapping
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, broadcast, col, desc, expr, struct

from tablescribe.functions.expressions import alias_columns
from tablescribe.models.base import RESPONSE_TYPE, RowModel, Utterance, context_from
from tablescribe.models.conversation import Conversation
from tablescribe.operators.context import with_accepted_context
from tablescribe.operators.feedback import (
    ContextColumns,
    ContextAccumulator,
    ask_in_turn,
    columns_to_lists,
    with_context_contributions,
)
from tablescribe.operators.ordered import Slices
from tablescribe.operators.relational import null_safe_join, top_n_per_group
from tablescribe.session import staged

# A slice of this size takes a minute or two with a live model and adds a few extra calls.
LOOKAHEAD_SLICE_ROWS = 100


def ask_ahead(
    utterances: DataFrame,
    model: RowModel,
    sessions: Slices,
    size: int,
    listed: ContextColumns | None = None,
) -> DataFrame:
    """Run speculative inference, adding the same columns as :func:`tablescribe.operators.feedback.ask_in_turn`.

    ``superseded`` lists an utterance's earlier responses that were based on an incorrect context.
    All responses are materialized, so actions on the result trigger no further model calls.
    """
    if listed is None:
        # Add the context texts with a window, so they are computed only when needed and never stored.
        return with_accepted_context(
            ask_ahead(utterances, model, sessions, size, {}), sessions, size
        )
    slices = Slices((*sessions.keys, "slice_no"), sessions.order)
    # Store both columns with the responses to keep the slice boundaries out of downstream query plans.
    sliced = utterances.withColumns(
        {"slice_no": sessions.slice_of(utterances), "is_cut": sessions.is_cut()}
    )
    answered = ask_in_turn(sliced, model, slices, size, listed)
    first_pass = staged(
        answered.withColumn("superseded", array().cast(f"array<{RESPONSE_TYPE}>")),
        "turns",
    )
    unsplit_rows = first_pass.filter("NOT is_cut")
    split_rows = first_pass.filter("is_cut")
    empty_context = array().cast(
        split_rows.select(array(_build_context_entry(listed))).schema[0].dataType
    )
    starts = (
        split_rows.select(*slices.keys).distinct().withColumn("context", empty_context)
    )
    starts = _resolve_start_contexts(starts, split_rows, sessions, size, listed)
    while not (stale_starts := starts.filter("context != shown")).isEmpty():
        # Safe to broadcast: there are at most twice as many slices as split points.
        stale_keys = broadcast(stale_starts.select(*slices.keys))
        reprocessed = _revised(
            stale_starts,
            null_safe_join(split_rows, stale_keys, slices.keys, "semi"),
            model,
            slices,
            size,
            listed,
        )
        split_rows = staged(
            reprocessed.unionByName(
                null_safe_join(split_rows, stale_keys, slices.keys, "anti")
            ),
            "turns",
        )
        starts = _resolve_start_contexts(starts, split_rows, sessions, size, listed)
    return unsplit_rows.unionByName(split_rows).drop("slice_no", "is_cut")


def _build_context_entry(listed: ContextColumns) -> Column:
    """Build the struct that represents one utterance in a slice's starting context."""
    return struct("t", "text", *alias_columns(dict(listed)))


def _resolve_start_contexts(
    starts: DataFrame,
    answered: DataFrame,
    sessions: Slices,
    size: int,
    listed: ContextColumns,
) -> DataFrame:
    """Recompute each slice's starting ``context`` from earlier accepted rows, keeping the previous one as ``shown``."""
    keys = [*sessions.keys, "slice_no"]
    accepted = answered.filter("kept").select(
        *keys, *sessions.order, _build_context_entry(listed).alias("heard"), "kept"
    )
    latest_accepted = top_n_per_group(
        accepted, keys, [desc(name) for name in sessions.order], size, "_back"
    )
    boundary_rows = starts.select(*keys, col("context").alias("shown")).unionByName(
        latest_accepted, allowMissingColumns=True
    )
    # The slice count is bounded and each slice contributes only a few rows, so this window needs no splitting.
    session_window = Slices(sessions.keys, ("slice_no", *sessions.order))
    with_context = session_window.recent(
        boundary_rows, size, among=col("kept"), context=col("heard")
    )
    return staged(
        with_context.filter("shown IS NOT NULL").select(*keys, "context", "shown"),
        "starts",
    )


def _revised(
    starts: DataFrame,
    answered: DataFrame,
    model: RowModel,
    slices: Slices,
    size: int,
    listed: ContextColumns,
) -> DataFrame:
    """Rerun inference on each slice until its corrected and previous contexts match. Later responses are reused."""
    responder = model.responder()
    column_names = list(listed)

    def reprocess_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        conversation = Conversation(responder, size)
        previous_context = deque()
        accumulator = ContextAccumulator(column_names, size)
        for batch in batches:
            new_responses = {}
            reset_mask = batch["shown"].is_valid().to_numpy(zero_copy_only=False)
            clocks, texts, carried_flags, keep_flags = columns_to_lists(
                batch, "t", "text", "carried", "kept"
            )
            for index, is_start in enumerate(reset_mask):
                if is_start:
                    conversation = Conversation(
                        responder, size, context_from(batch["context"][index].as_py())
                    )
                    previous_context = deque(
                        context_from(batch["shown"][index].as_py()), size
                    )
                elif conversation.context != previous_context:
                    utterance = Utterance(clocks[index], texts[index])
                    if keep_flags[index]:
                        previous_context.append(utterance)
                    _, new_responses[index], keep_flags[index] = conversation.take(
                        utterance, carried_flags[index]
                    )
            keep_mask = np.array(keep_flags, bool)
            updated_batch = batch.set_column(
                batch.schema.get_field_index("kept"), "kept", pa.array(keep_mask)
            )
            yield accumulator.fill(
                _patch_column(updated_batch, "answer", new_responses),
                keep_mask | reset_mask,
                reset_mask,
            )

    # Seed rows have null ordering columns, so they sort first within their slice.
    seed_rows = starts.withColumns(
        {name: col("context")[name] for name in column_names}
    )
    rows = with_context_contributions(answered, listed).unionByName(
        seed_rows, allowMissingColumns=True
    )
    sorted_rows = rows.repartition(*slices.keys).sortWithinPartitions(
        *slices.keys, *slices.order
    )
    sorted_rows = sorted_rows.withColumn("earlier", col("answer"))
    reprocessed = sorted_rows.mapInArrow(
        reprocess_partition, sorted_rows.schema
    ).filter("shown IS NULL")
    superseded = expr(
        "if(answer <=> earlier, superseded, array_append(superseded, earlier))"
    )
    return reprocessed.withColumn("superseded", superseded).drop(
        "context", "shown", "earlier"
    )


def _patch_column(
    batch: pa.RecordBatch, name: str, values: Mapping[int, Any]
) -> pa.RecordBatch:
    """Return the batch with one column's values replaced at the given row indices."""
    indices = np.arange(len(batch))
    indices[list(values)] = len(batch) + np.arange(len(values))
    column = pa.concat_arrays(
        [batch[name], pa.array(list(values.values()), batch[name].type)]
    ).take(indices)
    return batch.set_column(batch.schema.get_field_index(name), name, column)
