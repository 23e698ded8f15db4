"""Build each utterance's model context from the preceding utterances in its session."""

from __future__ import annotations

from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, struct

from tablescribe.operators.ordered import Slices
from tablescribe.schemas import CONTEXT_TYPE
from tablescribe.vocabulary import CONTEXT_SIZE

# Which utterances a context includes: only those the model kept ("accepted"), or all of them ("seen").
ContextKind = Literal["accepted", "seen"]


def with_accepted_context(
    utterances: DataFrame, sessions: Slices, size: int = CONTEXT_SIZE
) -> DataFrame:
    """Add ``context``: the ``t`` and ``text`` of the previous ``size`` utterances flagged ``kept``, oldest first."""
    return sessions.recent(
        utterances, size, among=col("kept"), context=struct("t", "text")
    )


def seen_context(
    utterances: DataFrame,
    sessions: Slices,
    size: int = CONTEXT_SIZE,
    **extra_cols: Column,
) -> DataFrame:
    """Add ``context``: the previous ``size`` utterances, with no dependency on the model's decisions.

    ``extra_cols`` names additional values to collect from the same utterances.
    """
    return sessions.recent(utterances, size, context=struct("t", "text"), **extra_cols)


def with_empty_context(utterances: DataFrame) -> DataFrame:
    """Add an empty ``context``, for utterances that are classified independently."""
    return utterances.withColumn("context", array().cast(CONTEXT_TYPE))
