"""Rule-based stub models for running the jobs without a language model."""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_append, col, length, size, when

from tablescribe.functions.text import encode_json, extract_first_number
from tablescribe.models.base import (
    FunctionModel,
    Model,
    Utterance,
    build_response_column,
)


class _DiceModel(Model):
    """Classifies any text containing a digit as a game event. Returns an error for null or overlong text."""

    name: str
    longest_text = 200

    def keeps(self) -> Column:
        return self._fails() | self._is_play()

    def ask(self, requests_df: DataFrame) -> DataFrame:
        annotation = encode_json(
            self._is_play().alias("is_game_event"),
            _extract_roll(col("text")).alias("roll"),
            self._risk().alias("party_risk"),
        )
        reply = when(~self._fails(), annotation)
        error = when(self._fails(), "unreadable_text")
        return requests_df.withColumn(
            "answer",
            build_response_column(model_name=self.name, reply=reply, error=error),
        )

    @abstractmethod
    def _risk(self) -> Column:
        """Compute the party's risk level from ``text`` and ``context``."""

    def _fails(self) -> Column:
        return col("text").isNull() | (length("text") > self.longest_text)

    def _is_play(self) -> Column:
        return col("text").rlike("[0-9]")


class LowRollModel(_DiceModel):
    """Assigns higher risk to utterances that mention a lower roll."""

    name = "low-roll"

    def _risk(self) -> Column:
        roll = _extract_roll(col("text"))
        return when(roll < 10, "high").when(roll < 15, "medium").otherwise("low")


class PoorStreakModel(_DiceModel):
    """Assigns risk that increases with the number of single-digit rolls in an utterance and its context."""

    name = "poor-streak"

    def _risk(self) -> Column:
        texts = array_append(col("context.text"), col("text"))
        low_roll_count = size(
            F.filter(texts, lambda text: length(extract_first_number(text)) == 1)
        )
        return (
            when(low_roll_count <= 1, "low")
            .when(low_roll_count <= 3, "medium")
            .otherwise("high")
        )


def fresh_opening_model() -> FunctionModel:
    """Create a model that drops empty text and text with the same first word as an utterance in its context.

    Each decision therefore depends on earlier ones.
    """
    return FunctionModel(_reply_by_prefix, "fresh-opening")


def _reply_by_prefix(text: str, context: Sequence[Utterance]) -> str:
    seen_prefixes = {utterance.text.partition(" ")[0] for utterance in context}
    has_new_prefix = text and text.partition(" ")[0] not in seen_prefixes
    return '{"is_game_event": true}' if has_new_prefix else '{"is_game_event": false}'


def _extract_roll(text: Column) -> Column:
    digits = extract_first_number(text)
    return when(length(digits).between(1, 9), digits.try_cast("int"))
