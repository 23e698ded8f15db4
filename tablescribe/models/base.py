"""Model interfaces and request/response types used for enrichment."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, struct

from tablescribe.schemas import extend_schema

RESPONSE_COLUMNS = (
    "model_name string, http_status int, reply string, error string, exchange string"
)
RESPONSE_TYPE = f"struct<{RESPONSE_COLUMNS}>"


class Utterance(NamedTuple):
    """An utterance's timestamp and text."""

    t: str | None
    text: str


def context_from(listed: Iterable[Mapping[str, str]]) -> tuple[Utterance, ...]:
    """Convert a ``context`` column value to a tuple of utterances."""
    return tuple(Utterance(entry["t"], entry["text"]) for entry in listed)


class ModelRequest(NamedTuple):
    """The text to annotate and its context of preceding utterances, oldest first."""

    text: str
    context: Sequence[Utterance]


class ModelResponse(NamedTuple):
    """The result of one model call. Exactly one of ``reply`` and ``error`` is set.

    A call that was sent to a service also has an ``exchange``: a JSON object with the response's
    ``body``, ``finished_at`` and ``latency_ms``.
    """

    model_name: str | None = None
    http_status: int | None = None
    reply: str | None = None
    error: str | None = None
    exchange: str | None = None


ARROW_RESPONSE_TYPE = pa.struct(
    dict.fromkeys(ModelResponse._fields, pa.string()) | {"http_status": pa.int32()}
)

Responder = Callable[[ModelRequest], ModelResponse]


def build_response_column(**fields: Column | str) -> Column:
    """Build a :class:`ModelResponse` struct from columns and literals. Omitted fields are null."""
    return struct(*map(lit, ModelResponse(**fields))).cast(RESPONSE_TYPE)


class Model(ABC):
    """Runs inference on a DataFrame of requests. A failed call yields an error response and never fails the job."""

    # When False, the context column is pruned from the plan, and sessions need not be sliced to compute it.
    reads_context = True

    def narrowed_to(self, offsets: range) -> Model:
        """Return the model restricted to a micro-batch's message offsets, where that saves work."""
        return self

    def prepare(self, utterances: DataFrame) -> DataFrame:
        """Add any columns the model needs besides text and context."""
        return utterances

    def keeps(self) -> Column | None:
        """Return a predicate for keeping a prepared utterance, or None if that cannot be decided without context.

        A predicate lets a window function compute the contexts, so calls run in parallel even within a session.
        """
        return None

    @abstractmethod
    def ask(self, requests_df: DataFrame) -> DataFrame:
        """Add an ``answer`` column to prepared rows with ``text`` and ``context``, making one call per row."""


class UnavailableModel(Model):
    """Fallback for a model that cannot be called. Keeps every utterance so that it can be repaired later."""

    reads_context = False

    def keeps(self) -> Column:
        return lit(True)

    def ask(self, requests_df: DataFrame) -> DataFrame:
        return requests_df.withColumn(
            "answer", build_response_column(error="not_configured")
        )


class RowModel(Model):
    """A model that handles requests row by row in Python."""

    # Maximum concurrent calls per task when requests are independent.
    concurrency = 1

    # Whether a batch job may send a few utterances twice in order to parallelize a long session's calls.
    lookahead = False

    @abstractmethod
    def responder(self) -> Responder:
        """Return the request handler to run on executors. It raises only if misconfiguration prevents all calls."""

    def ask(self, requests_df: DataFrame) -> DataFrame:
        respond = self.responder()
        concurrency = self.concurrency

        def add_responses(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            with ThreadPoolExecutor(concurrency) as pool:
                map_fn = pool.map if concurrency > 1 else map
                for batch in batches:
                    requests = map(
                        ModelRequest,
                        batch["text"].to_pylist(),
                        map(context_from, batch["context"].to_pylist()),
                    )
                    yield batch.append_column(
                        "answer",
                        pa.array(list(map_fn(respond, requests)), ARROW_RESPONSE_TYPE),
                    )

        return requests_df.mapInArrow(
            add_responses, extend_schema(requests_df.schema, f"answer {RESPONSE_TYPE}")
        )


@dataclass(frozen=True)
class FunctionModel(RowModel):
    """Wraps a function that maps text and context to a reply. An exception counts as a failed call."""

    function: Callable[[str, Sequence[Utterance]], str]
    name: str = "function"
    lookahead: bool = False

    def responder(self) -> Responder:
        function, name = self.function, self.name

        def respond(request: ModelRequest) -> ModelResponse:
            try:
                return ModelResponse(
                    name, reply=function(request.text, request.context)
                )
            except Exception as exc:
                return ModelResponse(name, error=type(exc).__name__)

        return respond
