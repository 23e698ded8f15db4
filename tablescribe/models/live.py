"""HTTP client for a language model served through a Messages API endpoint."""

from __future__ import annotations

import json
import os
import time
import urllib.request
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from datetime import UTC, datetime

from tablescribe.functions.annotation import HTTP_OK
from tablescribe.functions.prompt import INSTRUCTIONS, MAX_TOKENS, PROMPT_FORMAT
from tablescribe.functions.text import WHITE_SPACE
from tablescribe.models.base import ModelResponse, ModelRequest, Responder, RowModel
from tablescribe.models.replies import reply_of

URL_ENV_VAR = "TABLESCRIBE_MODEL_URL"
MODEL_NAME_ENV_VAR = "TABLESCRIBE_MODEL_NAME"
API_KEY_ENV_VAR = "TABLESCRIBE_MODEL_KEY"
HEADERS_ENV_VAR = "TABLESCRIBE_MODEL_HEADERS"

# Default to a small model on the public Messages API, which requires the version header.
DEFAULT_URL = "https://api.anthropic.com/v1/messages"
DEFAULT_MODEL_NAME = "claude-haiku-4-5"
VERSION_HEADER = {"anthropic-version": "2023-06-01"}

# Substrings that identify a placeholder API key left over from a config template.
_PLACEHOLDERS = ("INSERISCI", "CHANGEME", "YOUR_KEY", "YOUR-KEY")

# Takes (url, headers, body, timeout in seconds) and returns (status, body). Any exception is reported as "no_answer".
Transport = Callable[[str, Mapping[str, str], bytes, float], tuple[int, bytes]]


class ModelSetupError(RuntimeError):
    """The model configuration is missing or invalid."""


def post(
    url: str, headers: Mapping[str, str], body: bytes, timeout: float
) -> tuple[int, bytes]:
    """Send an HTTP POST. Redirects are not followed, as they could leak the API key to another host."""
    opener = urllib.request.OpenerDirector()
    for handler in (
        urllib.request.ProxyHandler,
        urllib.request.HTTPHandler,
        urllib.request.HTTPSHandler,
    ):
        opener.add_handler(handler())
    with opener.open(
        urllib.request.Request(url, body, dict(headers)), timeout=timeout
    ) as response:
        return response.status, response.read()


@dataclass(frozen=True)
class LiveModel(RowModel):
    """Makes one HTTP call per request with no retries, since failed events can be repaired later.

    Each executor reads the API key from its own environment, keeping it out of plans, tasks, rows and logs.
    A missing key on an executor fails the job, so that fallback results cannot mask a misconfiguration.
    """

    url: str = DEFAULT_URL
    name: str = DEFAULT_MODEL_NAME
    extra_headers: Mapping[str, str] = field(default_factory=dict)
    instructions: str = INSTRUCTIONS
    timeout_seconds: float = 30
    concurrency: int = 8
    lookahead: bool = False
    transport: Transport = post

    @classmethod
    def from_environment(cls, transport: Transport = post) -> LiveModel:
        """Configure the model from the ``TABLESCRIBE_MODEL_*`` variables, and validate it before any call is made."""
        model = cls(
            url=os.environ.get(URL_ENV_VAR, DEFAULT_URL),
            name=os.environ.get(MODEL_NAME_ENV_VAR, DEFAULT_MODEL_NAME),
            extra_headers=json.loads(os.environ.get(HEADERS_ENV_VAR, "{}")),
            transport=transport,
        )
        if config_error := model.setup_problem():
            raise ModelSetupError(config_error)
        return model

    def setup_problem(self) -> str | None:
        """Validate this process's API key and the URL. Return an error message, or None if both pass."""
        api_key = os.environ.get(API_KEY_ENV_VAR, "").strip()
        if not api_key or any(
            placeholder in api_key.upper() for placeholder in _PLACEHOLDERS
        ):
            return f"{API_KEY_ENV_VAR} is missing or still a placeholder."
        if not (api_key.isascii() and api_key.isprintable()):
            return f"{API_KEY_ENV_VAR} holds characters that no header may."
        if not self.url.startswith(("https://", "http://")):
            return f"{URL_ENV_VAR} is not an HTTP address."
        return None

    def request_body(self, request: ModelRequest) -> bytes:
        """Build the request body, matching the output of :func:`tablescribe.functions.prompt.build_request`."""
        context = json.dumps(
            [utterance._asdict() for utterance in request.context], ensure_ascii=False
        )
        message = {"role": "user", "content": PROMPT_FORMAT % (context, request.text)}
        body = {
            "model": self.name,
            "max_tokens": MAX_TOKENS,
            "system": self.instructions,
            "messages": [message],
        }
        return json.dumps(body).encode()

    def responder(self) -> Responder:
        return self._call

    def _call(self, request: ModelRequest) -> ModelResponse:
        if config_error := self.setup_problem():
            raise ModelSetupError(f"On an executor, {config_error}")
        api_key = os.environ[API_KEY_ENV_VAR].strip()
        headers = {
            "content-type": "application/json",
            "x-api-key": api_key,
            **VERSION_HEADER,
            **self.extra_headers,
        }
        start_time = time.monotonic()
        try:
            status, body = self.transport(
                self.url, headers, self.request_body(request), self.timeout_seconds
            )
        except Exception:
            status, body = None, None
        exchange = {
            # Redact the API key, which a service may echo back when rejecting it.
            "body": (
                None
                if body is None
                else body.decode(errors="replace").replace(api_key, "[key]")
            ),
            "finished_at": datetime.now(UTC).isoformat(),
            "latency_ms": round(1000 * (time.monotonic() - start_time)),
        }
        return self._read(status, body)._replace(exchange=json.dumps(exchange))

    def _read(self, status: int | None, body: bytes | None) -> ModelResponse:
        if status != HTTP_OK:
            return ModelResponse(
                self.name, status, error="no_answer" if status is None else "http_error"
            )
        reply = reply_of(body)
        if reply is None:
            return ModelResponse(self.name, status, error="bad_body")
        # JSON can encode unpaired surrogates, which are invalid in Spark strings.
        return ModelResponse(
            self.name,
            status,
            reply.encode(errors="replace").decode().strip(WHITE_SPACE),
        )
