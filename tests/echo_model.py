"""A fake model that echoes its context, and a reference implementation of the expected events."""

from __future__ import annotations

import json
import os
from collections import defaultdict

from pyspark import TaskContext
from pyspark.sql import SparkSession

from tablescribe.models.base import ModelResponse, ModelRequest, Responder, RowModel
from tablescribe.vocabulary import CONTEXT_SIZE, FALLBACK_HINT
from tests.samples import Row


class EchoModel(RowModel):
    """Fails on "guasto", rejects any text already in its context, and returns the context as its hint."""

    def __init__(self, spark: SparkSession, lookahead: bool = False) -> None:
        self.lookahead = lookahead
        self._calls = spark.sparkContext.accumulator(0)

    @property
    def calls(self) -> int:
        return self._calls.value

    def responder(self) -> Responder:
        calls = self._calls

        def respond(request: ModelRequest) -> ModelResponse:
            calls.add(1)
            context_texts = [utterance.text for utterance in request.context]
            if request.text == "guasto":
                return ModelResponse(error="no_answer")
            return ModelResponse(
                reply=json.dumps(
                    {
                        "is_game_event": request.text not in context_texts,
                        "dm_hint": ";".join(context_texts),
                    }
                )
            )

        return respond


class CrashingEchoModel(EchoModel):
    """Kills its worker process on "paro", but only on the task's first attempt."""

    def responder(self) -> Responder:
        echo = super().responder()

        def respond(request: ModelRequest) -> ModelResponse:
            if request.text == "paro" and TaskContext.get().attemptNumber() == 0:
                os._exit(1)
            return echo(request)

        return respond


def compute_expected_events(
    messages: list[Row], context_mode: str = "accepted"
) -> list[tuple[int, str]]:
    """Compute each expected event's offset and hint by processing the messages sequentially."""
    histories, events = defaultdict(list), []
    for message in messages:
        fields = json.loads(message["msg_value"])
        history = histories[message["topic_partition"], fields["session_id"]]
        text = fields["text"]
        context_texts = history[-CONTEXT_SIZE:]
        is_accepted = text == "guasto" or text not in context_texts
        if is_accepted:
            events.append(
                (
                    message["msg_offset"],
                    FALLBACK_HINT if text == "guasto" else ";".join(context_texts),
                )
            )
        if is_accepted or context_mode == "seen":
            history.append(text)
    return sorted(events)
