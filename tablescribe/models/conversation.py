"""Sequential model calls for one session's utterances, shared by batch and streaming jobs."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Sequence
from functools import lru_cache
from typing import NamedTuple

from tablescribe.models.base import ModelResponse, ModelRequest, Responder, Utterance
from tablescribe.models.replies import lets_through


class Turn(NamedTuple):
    """The context sent with an utterance, the model's response, and whether the utterance is kept."""

    context: Sequence[Utterance]
    answer: ModelResponse
    kept: bool


class Conversation:
    """Tracks a session's ``context``, the last ``context_size`` accepted utterances, as its only session state."""

    def __init__(
        self, respond: Responder, context_size: int, earlier: Iterable[Utterance] = ()
    ) -> None:
        self.context = deque(earlier, context_size)
        self._respond = respond
        self._lets_through = lru_cache(lets_through)

    def take(self, utterance: Utterance, already_accepted: bool = False) -> Turn:
        """Call the model on an utterance, and append it to the context unless it is classified as out-of-game talk.

        If ``already_accepted`` is set, append it without calling the model.
        """
        context = tuple(self.context)
        response = (
            ModelResponse()
            if already_accepted
            else self._respond(ModelRequest(utterance.text, context))
        )
        is_kept = self._lets_through(response.reply)
        if is_kept:
            self.context.append(utterance)
        return Turn(context, response, is_kept)
