"""Sequential inference, where each request depends on the model's earlier responses.

Only accepted utterances enter the context, and in general a model's keep/drop decision is known only
after it is called. Calls within a session therefore cannot run concurrently unless some utterances
are reprocessed, as in :mod:`tablescribe.operators.lookahead`.

Sessions run in parallel, each streaming through a task that holds only its context. A very long
session runs in stages: each stage is written to the shared directory and passes its last accepted
utterances to the next. No task processes the whole session, and losing an executor repeats at most
one stage of paid calls.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, desc, lit, struct

from tablescribe.models.base import (
    RESPONSE_TYPE,
    ARROW_RESPONSE_TYPE,
    RowModel,
    Utterance,
)
from tablescribe.models.conversation import Conversation
from tablescribe.operators.ordered import Slices
from tablescribe.operators.relational import top_n_per_group
from tablescribe.schemas import extend_schema
from tablescribe.session import create_temp_dir

# Maps each output column name to a non-null expression collected over a row's context utterances, oldest first.
ContextColumns = Mapping[str, Column]


def ask_in_turn(
    utterances: DataFrame,
    model: RowModel,
    sessions: Slices,
    size: int,
    listed: ContextColumns | None = None,
) -> DataFrame:
    """Add ``context``, ``answer`` and ``kept`` to prepared utterances, calling the model once per row in order.

    Rows flagged as ``carried`` were accepted earlier and enter the context without a model call. The ``listed``
    columns, if given, replace ``context``, which duplicates every text ``size`` times.
    """
    listed = {"context": struct("t", "text")} if listed is None else listed
    stages = sessions.legs(utterances)
    if len(stages) > 1:
        return _infer_in_stages(stages, model, sessions, size, listed)
    return _infer_sequentially(stages[0], model, sessions, size, listed)


def with_context_contributions(
    utterances: DataFrame, listed: ContextColumns
) -> DataFrame:
    """Initialize each ``listed`` column with the row's own contribution, as input to :class:`ContextAccumulator`."""
    return utterances.withColumns(
        {name: array(value) for name, value in listed.items()}
    )


class ContextAccumulator:
    """Replaces each row's context contribution with its preceding context, across a task's sorted batches."""

    def __init__(self, column_names: Sequence[str], size: int) -> None:
        self._held: dict[str, list[pa.Array]] = {name: [] for name in column_names}
        self._size = size

    def fill(
        self, batch: pa.RecordBatch, include_mask: np.ndarray, reset_mask: np.ndarray
    ) -> pa.RecordBatch:
        """Populate the next batch's context columns, given masks for rows that enter or reset the context."""
        for name, buffer in self._held.items():
            contributions = batch[name]
            values = pa.concat_arrays(
                [*buffer, contributions.filter(include_mask).flatten()]
            )
            added_counts = contributions.value_lengths().to_numpy() * include_mask
            end_offsets = sum(map(len, buffer)) + np.cumsum(added_counts) - added_counts
            lower_bounds = np.maximum.accumulate(np.where(reset_mask, end_offsets, 0))
            indices = end_offsets[:, None] + np.arange(-self._size, 0)
            in_bounds = indices >= lower_bounds[:, None]
            list_offsets = np.append(0, np.cumsum(in_bounds.sum(axis=1)))
            contexts = type(contributions).from_arrays(
                list_offsets, values.take(indices[in_bounds]), contributions.type
            )
            batch = batch.set_column(batch.schema.get_field_index(name), name, contexts)
            buffer[:] = [
                values[max(len(values) - self._size, lower_bounds.max(initial=0)) :]
            ]
        return batch


def columns_to_lists(batch: pa.RecordBatch, *column_names: str) -> list[list]:
    """Convert string and boolean columns to lists, using NumPy to avoid creating an Arrow scalar per value."""
    return [
        batch[name].to_numpy(zero_copy_only=False).tolist() for name in column_names
    ]


def _infer_in_stages(
    stages: Sequence[DataFrame],
    model: RowModel,
    sessions: Slices,
    size: int,
    listed: ContextColumns,
) -> DataFrame:
    spark = stages[0].sparkSession
    staging_dir = create_temp_dir(spark, "relay")
    newest_first = [desc(column) for column in sessions.order]
    carryover = stages[0].limit(0)
    for stage_index, stage in enumerate(stages):
        responses = _infer_sequentially(
            stage.unionByName(carryover), model, sessions, size, listed
        )
        responses.write.parquet(f"{staging_dir}/{stage_index}")
        materialized = spark.read.schema(responses.schema).parquet(
            f"{staging_dir}/{stage_index}"
        )
        latest_accepted = top_n_per_group(
            materialized.filter(sessions.is_cut() & col("kept")),
            sessions.keys,
            newest_first,
            size,
            "_back",
        )
        carryover = latest_accepted.select(*stage.columns).withColumn(
            "carried", lit(True)
        )
    return spark.read.parquet(staging_dir, recursiveFileLookup=True)


def _infer_sequentially(
    utterances: DataFrame,
    model: RowModel,
    sessions: Slices,
    size: int,
    listed: ContextColumns,
) -> DataFrame:
    responder = model.responder()
    keys = sessions.keys
    column_names = list(listed)

    def infer_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_key = None
        conversation = None
        accumulator = ContextAccumulator(column_names, size)
        for batch in batches:
            responses = []
            keep_flags = []
            reset_mask = np.zeros(len(batch), bool)
            columns = (
                *columns_to_lists(batch, "t", "text", "carried"),
                *(batch[name].to_pylist() for name in keys),
            )
            for clock, text, is_carried, *session_key in zip(*columns):
                if session_key != current_key:
                    current_key = session_key
                    conversation = Conversation(responder, size)
                    reset_mask[len(responses)] = True
                _, response, is_kept = conversation.take(
                    Utterance(clock, text), is_carried
                )
                responses.append(response)
                keep_flags.append(is_kept)
            keep_mask = np.array(keep_flags, bool)
            output_batch = accumulator.fill(batch, keep_mask, reset_mask).append_column(
                "answer", pa.array(responses, ARROW_RESPONSE_TYPE)
            )
            yield output_batch.append_column("kept", pa.array(keep_mask))

    sorted_rows = with_context_contributions(
        utterances.repartition(*keys).sortWithinPartitions(*keys, *sessions.order),
        listed,
    )
    return sorted_rows.mapInArrow(
        infer_partition,
        extend_schema(sorted_rows.schema, f"answer {RESPONSE_TYPE}, kept boolean"),
    )
